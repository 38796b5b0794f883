"""Packing documents into training sequences without padding.

The token count of each document is written in binary, and the document is cut
into pieces of those lengths: as many full-context pieces as fit, then one for
each set bit, longest first. Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding; batches are drawn from
sequences of equal length. Cutting needs no shuffle.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import map_batches, read_table

CONTEXT = 2048
END_OF_TEXT = 1
_CACHED_WORDS = 600_000
_CODERS: dict[str, "WordCoder"] = {}
_MARKS = "\"!#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordCoder(dict):
    """Token ids (little-endian 32-bit) of text between spaces, remembered.

    The vocabulary never joins tokens across white space, so a text's ids are
    those of its words in a row. Words of plain letters skip normalization
    and splitting, which leave them as they are; all others go through the
    whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) > _CACHED_WORDS:
            self.clear()
            self[""] = b""
        core = word.rstrip(_MARKS)
        plain = core.isalpha() and max(core) < "ɐ" and core.islower() and unicodedata.is_normalized("NFC", core)
        if plain and core != word:
            return self[core] + self[word[len(core):]]
        if plain:
            ids = [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, core.encode())))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = coded = np.array(ids, "<u4").tobytes()
        return coded

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # may name a special token, which is case-sensitive
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.encode().lower().decode().replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def word_coder(path: str) -> WordCoder:
    """One coder per file and Python process, shared by its tasks."""
    if path not in _CODERS:
        _CODERS[path] = WordCoder(path)
    return _CODERS[path]


def binary_lengths(n: int, context: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``context``, longest first."""
    rest = n % context
    return [context] * (n // context) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, context: int = CONTEXT, end_id: int = END_OF_TEXT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every whole document into sequences of power-of-two length.

    A document is its token ids followed by ``end_id``; a null or empty text
    is that one id. ``context`` must be a power of two. Returns one row per
    piece: ``id_col``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (binary, little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (always 0, as a piece fills its sequence).
    Sequence ids are unique and ordered by length, so sorting or
    range-partitioning by them buckets sequences of equal length. Repeated
    rows are packed each on their own.
    """
    if context < 1 or context & context - 1:
        raise ValueError("context must be a power of two")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def prepare():
        coder, task, made = word_coder(tokenizer_file), TaskContext.get().partitionId(), [0]

        def pack(batch):
            row, start, length, ids, total, sequence = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                coded = coder.encode(text or "") + end
                n, at = len(coded) // 4, 0
                for size in binary_lengths(n, context):
                    row.append(i)
                    start.append(at)
                    length.append(size)
                    ids.append(coded[4 * at:4 * (at + size)])
                    total.append(n)
                    sequence.append((size.bit_length() << 22 | task) << 36 | made[0])
                    at += size
                    made[0] += 1
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(total, pa.int64()), pa.array(sequence, pa.int64()),
                 pa.array(np.zeros(len(row), np.int64))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        return pack

    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return map_batches(rows, schema, prepare).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 of their ids in place of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return piece_digests(pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer()))
