"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams (one to three
characters, the blended spectrum) that occur in both: ``|X & Y| / sqrt(|X| |Y|)``
over the sets of n-grams present. A Nystroem map through a few landmark texts
turns this kernel into a small vector per text, and kernel ridge regression
learns one linear scorer per language on it. Texts are scored in batches, as
two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import id_remainder, map_batches, read_table

UNDETERMINED = "und"
GRAM_SPACE = 1 << 16
_BATCH = 128


def gram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams of one to three characters occur in the whole text.

    Letter case is folded, and every ASCII character that is not a letter
    counts as a space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 128)), np.uint32(32), codes)
    seen = np.zeros(GRAM_SPACE, bool)
    gram = codes
    for order in range(3):
        if order:
            gram = gram[:-1] * np.uint32(0x01000193) + codes[order:]
        seen[(gram * np.uint32(0x9E3779B1) + np.uint32(order)) >> np.uint32(16)] = True
    return seen


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Landmark texts and the ridge weights of each language over them."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row per text with a score from 0 to 1 for each language."""
        present = np.empty((len(texts), len(self.columns)), np.float32)
        sizes = np.empty(len(texts), np.float32)
        for i, text in enumerate(texts):
            seen = gram_presence(text)
            present[i] = seen[self.columns]
            sizes[i] = np.count_nonzero(seen)
        kernel = present @ self.landmarks.T
        kernel /= np.sqrt(np.maximum(sizes, 1)[:, None] * self.sizes)
        return np.clip(kernel @ self.weights, 0, 1)


def _fit(presence: np.ndarray, labels: list[str], languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """``presence``: packed bits, a row per text, in random order."""
    wanted = np.array([languages.index(x) for x in labels])
    # Landmarks take turns among the languages.
    turn = np.empty(len(wanted), int)
    for k in range(len(languages)):
        own = wanted == k
        turn[own] = np.arange(own.sum())
    chosen = np.argsort(turn, kind="stable")[:landmarks]
    basis = np.unpackbits(presence[chosen], axis=1).astype(np.float32)
    columns = np.flatnonzero(basis.any(axis=0))
    sizes = basis.sum(axis=1)
    basis = np.ascontiguousarray(basis[:, columns])
    kernel = np.empty((len(wanted), len(chosen)))
    for i in range(0, len(wanted), 256):
        rows = np.unpackbits(presence[i:i + 256], axis=1)
        kernel[i:i + 256] = rows[:, columns].astype(np.float32) @ basis.T
        kernel[i:i + 256] /= np.sqrt(rows.sum(axis=1)[:, None] * sizes)
    values, vectors = np.linalg.eigh(kernel[chosen])
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel @ root
    targets = (wanted[:, None] == np.arange(len(languages))).astype(float)
    weights = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ targets)
    return LanguageModel(languages, columns, basis, sizes.astype(np.float32), (root @ weights).astype(np.float32))


def fit_language_model(train: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample: int = 2000, landmarks: int = 192, ridge: float = 0.1) -> LanguageModel | None:
    """Learn languages from labelled texts.

    The model is fitted on at most about ``sample`` texts, spread evenly over
    the languages and picked by a hash of the id; only their packed n-gram
    sets (8 KB each) reach the driver. Texts without letters and rows
    without a language teach nothing. Returns None if no row is left.
    """
    rows = train.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()}
    if not counts:
        return None
    each = max(1, sample // len(counts))
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, each / n)))])
    rows = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def packed(batch):
        kept = [(i, x, t) for i, x, t in zip(*(batch.column(n).to_pylist() for n in ("id", "lang", "text"))) if has_letter(t)]
        return pa.RecordBatch.from_arrays([
            pa.array([str(i) for i, _, _ in kept], pa.string()), pa.array([x for _, x, _ in kept], pa.string()),
            pa.array([np.packbits(gram_presence(t)).tobytes() for _, _, t in kept], pa.binary())], ["id", "lang", "grams"])

    got = map_batches(rows, "id string, lang string, grams binary", lambda: packed).collect()
    if not got:
        return None
    got.sort(key=lambda r: (r["id"], r["lang"], bytes(r["grams"])))
    got = [got[i] for i in np.random.default_rng(7).permutation(len(got))]
    labels = [r["lang"] for r in got]
    presence = np.frombuffer(b"".join(bytes(r["grams"]) for r in got), np.uint8).reshape(len(got), -1)
    return _fit(presence, labels, [x for x in counts if x in set(labels)], landmarks, ridge)


def _identify(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    rows = [i for i, t in enumerate(texts) if has_letter(t)] if model else []
    for at in range(0, len(rows), _BATCH):
        part = rows[at:at + _BATCH]
        found = model.scores([texts[i] for i in part])
        for i, best, row in zip(part, found.argmax(axis=1), found):
            names[i], scores[i] = model.languages[best], float(row[best])
    return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``id_col``, ``lang_pred`` and ``score`` (0 to 1), one row per
    input row; other columns are left out. A null text, or one without any
    letter, is ``und`` with score 0. Equal scores go to the language with
    more training rows. Without a model every text is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def label(batch):
        names, scores = _identify(shared.value, batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, lang_pred string, score double", lambda: label).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", min_score: float = 0.1) -> DataFrame:
    """Only the rows whose text is in one of the model's languages.

    Rejected are texts without letters and texts whose best score stays below
    ``min_score``: they share hardly any n-grams with any known language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batch):
        names, scores = _identify(shared.value, batch.column(at).to_pylist())
        return batch.filter(pa.array([n != UNDETERMINED and s >= min_score for n, s in zip(names, scores)]))

    return map_batches(docs, docs.schema, lambda: keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose id has a CRC-32 remainder of 1 by three are held out from
    learning, so their predictions measure the model.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(id_remainder("doc_id", 3) != 1))
    return (identify_languages(docs, model)
            .select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))
