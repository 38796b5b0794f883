"""Text quality from a generalised additive model with pairwise interactions.

Each text is described by a few measures of its form. Every measure is cut into
quantile bins, and boosting with shallow trees, one measure after the other in
cycles, learns one table of log-odds per measure. The pairs of measures that
explain most of what is left get a two-way table each. A text's score is the
sum of its bins' entries, so every part of it can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import id_remainder, map_batches, read_table
from churnlab.llm.words import NON_SPACE, byte_class, hashed_words, text_slices, utf8

BINS, COARSE = 32, 8
PAIRS = 6
_SLICE_BYTES = 4 << 20
_LINES = byte_class((0, 9), (11, 255))
#: Shares of a text's bytes that fall into each class.
_SHARES = {
    "upper_case": byte_class((65, 90)),
    "lower_case": byte_class((97, 122)),
    "digits": byte_class((48, 57)),
    "sentence_marks": byte_class((44, 44), (46, 46), (58, 59), (63, 63)),
    "exclamation_marks": byte_class((33, 33)),
    "separators": byte_class((124, 124)),
    "symbols": byte_class((35, 38), (42, 43), (60, 62), (64, 64), (91, 96), (123, 123), (125, 126)),
    "beyond_ascii": byte_class((128, 255)),
}
MEASURES = ["length", "word_length", "distinct_words", "distinct_pairs", "line_words", "distinct_lines", *_SHARES]


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of measures per whole text; null and empty texts give zeros."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), len(MEASURES)))
    for top, bottom in text_slices(data, offsets, _SLICE_BYTES):
        part = offsets[top:bottom + 1] - offsets[top]
        text = data[offsets[top]:offsets[bottom]]
        size = np.maximum(np.diff(part), 1)
        words, bounds = hashed_words(text, part, NON_SPACE)
        lines, line_bounds = hashed_words(text, part, _LINES)
        pairs = words[:-1] * np.uint64(3) + words[1:]
        rows = out[top:bottom]
        n_words, n_lines = np.diff(bounds), np.diff(line_bounds)
        rows[:, 0] = np.log1p(np.diff(part))
        rows[:, 4] = n_words / np.maximum(n_lines, 1)
        for i, (a, b, c, d) in enumerate(zip(bounds[:-1], bounds[1:], line_bounds[:-1], line_bounds[1:])):
            if b > a:
                rows[i, 2] = len(np.unique(words[a:b])) / (b - a)
                rows[i, 3] = len(np.unique(pairs[a:b - 1])) / (b - a)
                rows[i, 5] = len(np.unique(lines[c:d])) / max(d - c, 1)
        for k, table in enumerate(_SHARES.values()):
            counts = np.concatenate([[0], np.cumsum(table[text], dtype=np.int64)])[part]
            rows[:, 6 + k] = np.diff(counts) / size
        spaces = np.concatenate([[0], np.cumsum(~NON_SPACE[text], dtype=np.int64)])[part]
        rows[:, 1] = (np.diff(part) - np.diff(spaces)) / np.maximum(n_words, 1)
    return out


def _tree(gradient: np.ndarray, curve: np.ndarray, least: float) -> np.ndarray:
    """A tree of up to three leaves over ordered bins, as one value per bin."""
    total_g, total_h = np.cumsum(gradient), np.cumsum(curve)

    def split(a: int, b: int):
        g, h = total_g[a:b] - (total_g[a - 1] if a else 0), total_h[a:b] - (total_h[a - 1] if a else 0)
        left_h, right_h = h[:-1], h[-1] - h[:-1]
        gain = g[:-1] ** 2 / (left_h + 1) + (g[-1] - g[:-1]) ** 2 / (right_h + 1) - g[-1] ** 2 / (h[-1] + 1)
        gain = np.where((left_h >= least) & (right_h >= least), gain, 0)
        return (float(gain.max()), a + int(gain.argmax()) + 1) if len(gain) else (0.0, b)

    n = len(gradient)
    gain, cut = split(0, n)
    cuts = [0, n]
    if gain > 0:
        cuts = [0, cut, n]
        gain, more = max(split(0, cut), split(cut, n))
        cuts = sorted({*cuts, more}) if gain > 0 else cuts
    out = np.zeros(n)
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[a:b] = gradient[a:b].sum() / (curve[a:b].sum() + 1)
    return out


def _quarters(gradient: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid in both directions, and one value per cell."""
    g, h = gradient.cumsum(0).cumsum(1), curve.cumsum(0).cumsum(1)
    parts = []
    for m in (g, h):
        corner = m[:-1, :-1]
        parts.append([corner, m[:-1, -1:] - corner, m[-1:, :-1] - corner, m[-1, -1] - m[:-1, -1:] - m[-1:, :-1] + corner])
    gain = sum(a ** 2 / (b + 1) for a, b in zip(*parts))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = [a[i, j] / (b[i, j] + 1) for a, b in zip(*parts)]
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


@dataclass
class QualityModel:
    """Log-odds tables: one per measure, and one per chosen pair of measures."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] * COARSE // BINS, bins[:, j] * COARSE // BINS]
        return total

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(text_measures(column))), -40, 40)))


def boost(measures: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1) -> QualityModel:
    """Learn the tables from labelled measures."""
    n, width = measures.shape
    edges = [np.unique(np.quantile(measures[:, k], np.arange(1, BINS) / BINS)) for k in range(width)]
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = QualityModel(float(np.log(share / (1 - share))), edges, [np.zeros(BINS) for _ in range(width)])
    bins = model.bins(measures)
    total = model.log_odds(bins)
    least = max(1.0, n / 1000)

    def slopes():
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(width):
            gradient, curve = slopes()
            step = rate * _tree(np.bincount(bins[:, k], gradient, BINS), np.bincount(bins[:, k], curve, BINS), least)
            model.tables[k] += step
            total += step[bins[:, k]]

    coarse = bins * COARSE // BINS

    def grid(i: int, j: int):
        gradient, curve = slopes()
        cell = coarse[:, i] * COARSE + coarse[:, j]
        return _quarters(*(np.bincount(cell, x, COARSE * COARSE).reshape(COARSE, COARSE) for x in (gradient, curve)))

    chosen = sorted(combinations(range(width), 2), key=lambda p: -grid(*p)[0])[:PAIRS]
    model.pairs = {p: np.zeros((COARSE, COARSE)) for p in chosen}
    for _ in range(rounds // 4):
        for i, j in chosen:
            step = rate * grid(i, j)[1]
            model.pairs[i, j] += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", sample: int = 20_000) -> QualityModel | None:
    """Learn quality from labelled texts.

    ``labels`` holds ids and 0/1 labels; rows with a null label are ignored. At
    most ``sample`` labelled texts, picked by a hash of the id, are learned
    from; only their measures reach the driver. Returns None without any.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label IN (0, 1)")
    picked = labels.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(picked), "id").select("text", "label", F.xxhash64("id").alias("order")))

    def measure(batch):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(text_measures(batch.column(0))), pa.list_(pa.float64())), batch.column(1), batch.column(2)],
            ["measures", "label", "order"])

    got = map_batches(rows, "measures array<double>, label int, order long", lambda: measure).toArrow().sort_by("order")
    if not got.num_rows:
        return None
    return boost(np.array(got["measures"].to_pylist()), got["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is of good quality.

    Returns ``id_col`` and ``score``, one row per input row. Null and empty
    texts are scored by their measures, all 0. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batch):
        scores = shared.value.probabilities(batch.column(1)) if shared.value else np.full(batch.num_rows, 0.5)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, score double", lambda: score).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels.

    Documents whose id has a CRC-32 remainder of 0 by five are held out.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels.filter(id_remainder("doc_id", 5) != 0))
    return (score_quality(docs, model)
            .select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
