"""Counting unigram tokens without producing them.

A unigram tokenizer picks the segmentation with the highest total score. To
count its tokens, an Aho-Corasick automaton lists every vocabulary piece that
ends at each character, and dynamic programming carries only the best score and
the number of pieces so far. Among equal scores the piece that starts earliest
wins, as in the tokenizer itself.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import map_batches, read_table

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 600_000
_COUNTERS: dict[str, "PieceCounter"] = {}


class PieceCounter(dict):
    """Token counts of text between spaces, remembered.

    ``pieces`` maps pieces to scores. A character that no piece covers costs
    one token per UTF-8 byte. Texts are cut before spaces and around line feeds
    if no piece reaches across them, which leaves the best path unchanged.
    """

    def __init__(self, pieces: dict[str, float]):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - _UNKNOWN_PENALTY
        reaching = any(SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1 for p in pieces)
        self.cut = re.compile(r"(?s:.+)" if reaching else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def __missing__(self, text: str) -> int:
        ends = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ends[end].append(piece)
        best, count = [0.0], [0]
        for i, found in enumerate(ends):
            top, number = None, 0
            for size, score in found:  # longest first
                score += best[i + 1 - size]
                if top is None or score > top:
                    top, number = score, count[i + 1 - size] + 1
            if text[i] not in self.characters and (top is None or best[i] + self.unknown > top):
                top, number = best[i] + self.unknown, count[i] + len(text[i].encode())
            best.append(top)
            count.append(number)
        if len(self) > _CACHED_WORDS:
            self.clear()
        if len(text) < 100:
            self[text] = count[-1]
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a space is put before it."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.cut.findall(SPACE + text.replace(" ", SPACE))))


def piece_scores(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a sentencepiece vocabulary and their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


def piece_counter(model_file: str) -> PieceCounter:
    """One counter per file and Python process, shared by its tasks."""
    if model_file not in _COUNTERS:
        _COUNTERS[model_file] = PieceCounter(piece_scores(model_file))
    return _COUNTERS[model_file]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of unigram tokens of every whole text.

    Returns ``id_col`` and ``n_tokens``, one row per input row; null and empty
    texts have no tokens. ``model_file`` must be readable on every worker.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def prepare():
        counter = piece_counter(model_file)

        def count(batch):
            numbers = [counter.count(text) for text in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers, pa.int64())], ["id", "n_tokens"])

        return count

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, n_tokens long", prepare).withColumnRenamed("id", id_col)


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_pieces())
