"""Toxicity scores from two Kneser-Ney language models.

One bigram model is learned from texts labelled toxic and one from ordinary
texts. A text is scored by the difference of its log-likelihoods under the two,
divided by its length. Both models discount what they have seen and give the
rest to lower orders: from a pair of words to the word, then to its stem (its
first bytes), and at last to an order that both models share: how many contexts
a stem or word has in the whole corpus, labelled or not. A rare word is judged
by its stem, and what has no evidence of its own weighs nothing.

A context is a preceding word in one document, so a passage repeated within a
document counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import id_remainder, map_batches, read_table
from churnlab.llm.words import ALPHANUMERIC, hashed_word_starts, mix, text_slices, utf8
from churnlab.session import stored

DISCOUNT = 0.75
EVIDENCE = 40
STEM_BYTES = (7, 5, 4)
EXTRA_LENGTH = 20
MARGIN = 1.5
_SLICE_BYTES = 4 << 20
_FILTER = np.uint64((1 << 22) - 1)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _words_and_contexts(column: pa.Array):
    """For slices of rows: first row, word bounds, words and their stems (coarsest
    last), and the words before them.

    The word before a text's first one is 0.
    """
    data, offsets = utf8(column)
    for top, bottom in text_slices(data, offsets, _SLICE_BYTES):
        part = offsets[top:bottom + 1]
        units, bounds = hashed_word_starts(data[part[0]:part[-1]], part - part[0], ALPHANUMERIC, STEM_BYTES)
        before = np.zeros_like(units[0])
        before[1:] = units[0][:-1]
        before[bounds[:-1][bounds[:-1] < len(before)]] = 0
        yield top, bounds, units, before


def _once_per_row(bounds: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Positions of each row's distinct pairs."""
    row = np.repeat(np.arange(1, len(bounds), dtype=np.uint64), np.diff(bounds))
    return np.unique(pairs + mix(row), return_index=True)[1]


class Weights:
    """Values by 64-bit key, 0 for unknown keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known keys, and their places in the table."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not hasattr(self, "maybe"):
            self.maybe = np.zeros(int(_FILTER) + 1, bool)
            self.maybe[self.keys & _FILTER] = True
        at = np.flatnonzero(self.maybe[keys & _FILTER])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        good = self.keys[place] == keys[at]
        return at[good], place[good]

    def __getstate__(self):
        return {"keys": self.keys, "values": self.values}

    def of(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.float32)
        at, place = self.find(keys)
        out[at] = self.values[place]
        return out


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) of words, stems and pairs.

    A word scores its own ratio, or else that of its longest known stem;
    ``pairs`` holds what known pairs add. ``slope`` and ``shift`` turn a text's
    mean ratio into a probability.
    """

    units: list[Weights]
    pairs: Weights
    slope: float = 1.0
    shift: float = 0.0

    def mean_ratios(self, column: pa.Array) -> np.ndarray:
        out = np.zeros(len(column))
        for top, bounds, units, before in _words_and_contexts(column):
            ratio = self.pairs.of(_pair_keys(before, units[0]))
            known = np.zeros(len(before), bool)
            for table, keys in zip(self.units, units):
                at, place = table.find(keys)
                at, place = at[~known[at]], place[~known[at]]
                ratio[at] += table.values[place]
                known[at] = True
            sums = np.concatenate([[0], np.cumsum(ratio, dtype=float)])[bounds]
            out[top:top + len(bounds) - 1] = np.diff(sums) / (np.diff(bounds) + EXTRA_LENGTH)
        return out

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.mean_ratios(column) + self.shift, -40, 40)))


def _columns(df: DataFrame) -> list[np.ndarray]:
    table = df.toArrow()
    return [table[c].to_numpy() for c in df.columns]


def _class_pairs(sample: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each pair of words occurs.

    ``v`` is the word before, ``u0`` the word, and ``u1`` on are its stems.
    """
    names = ["v", *(f"u{k}" for k in range(len(STEM_BYTES) + 1)), "toxic"]

    def pairs(batch):
        toxic, found = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), []
        for top, bounds, units, before in _words_and_contexts(batch.column(0)):
            once = _once_per_row(bounds, _pair_keys(before, units[0]))
            row = top + np.searchsorted(bounds, once, "right") - 1
            found.append([*(x[once].view(np.int64) for x in (before, *units)), toxic[row]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names)

    rows = map_batches(sample.select("text", "toxic"), ", ".join(f"{n} long" for n in names), lambda: pairs)
    return rows.groupBy(*names[:-1]).agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))


def corpus_contexts(docs: DataFrame, units: list[np.ndarray], text_col: str = "text") -> tuple[list[np.ndarray], int]:
    """Contexts of each given word or stem, and of all words, over every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast([Weights(keys, np.zeros(len(keys))) for keys in units])

    def count(batches):
        tables, total = shared.value, 0
        counts = [np.zeros(len(table.keys), np.int64) for table in tables]
        for batch in batches:
            for _, bounds, found, before in _words_and_contexts(batch.column(0)):
                once = _once_per_row(bounds, _pair_keys(before, found[0]))
                total += len(once)
                for table, keys, sums in zip(tables, found, counts):
                    sums += np.bincount(table.find(keys[once])[1], minlength=len(sums))
        keys = np.concatenate([np.zeros(1, np.int64), *(table.keys.view(np.int64) for table in tables)])
        counts = np.concatenate([[total], *counts])
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(counts[some])], ["unit", "n"])

    rows = docs.select(text_col).mapInArrow(count, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    found, n = _columns(rows)
    if not len(n):
        return [np.zeros(len(keys)) for keys in units], 0
    places = [_places(found, keys.view(np.int64)) for keys in units]
    return [np.where(known, n[place], 0).astype(float) for place, known in places], int(n[found == 0].sum())


def _leaning(ratio: np.ndarray, lower: np.ndarray | float, seen: np.ndarray) -> np.ndarray:
    """Log ratios drawn towards those of the lower order, the more the less was seen.

    However rare a word or pair is, it keeps a weight of its own.
    """
    return lower + (ratio - lower) * seen ** 2 / (seen ** 2 + EVIDENCE ** 2)


def _beyond_margin(ratio: np.ndarray) -> np.ndarray:
    """Shrink log ratios towards 0.

    Small differences between the classes say what the labelled texts happen
    to be about, such as their mix of languages, and would add up in long texts.
    """
    return np.sign(ratio) * np.maximum(np.abs(ratio) - MARGIN, 0)


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    order = np.argsort(keys)
    place = order[np.minimum(np.searchsorted(keys, wanted, sorter=order), len(keys) - 1)]
    return place, keys[place] == wanted


def _interpolated(toxic, ordinary, all_toxic, all_ordinary, kinds, lower_toxic, lower_ordinary):
    """Discounted class frequencies, with the rest left to a lower order.

    Both classes leave the same share, so what neither has seen is neutral.
    """
    rest = np.minimum(DISCOUNT * kinds / (all_toxic + all_ordinary), 0.9)
    return ((1 - rest) * np.maximum(toxic - DISCOUNT, 0) / np.maximum(all_toxic, 1) + rest * np.maximum(lower_toxic, 1e-12),
            (1 - rest) * np.maximum(ordinary - DISCOUNT, 0) / np.maximum(all_ordinary, 1) + rest * np.maximum(lower_ordinary, 1e-12))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", sample: int = 6000) -> ToxicityModel | None:
    """Learn the two language models from labelled texts.

    ``labels`` holds ids and 0/1 labels; rows with a null label are ignored.
    Equally many texts of each class, at most ``sample`` and picked by a hash of
    the id, are learned from: three quarters give the counts, the rest set the
    probabilities. The shared lowest order is counted over all of ``docs``.
    Returns None unless both classes occur.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return None
    each = min(sample, *shares.values())
    picked = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(each) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learned = stored(texts.join(F.broadcast(picked[0].union(picked[1])), "id"), "labelled")
    checking = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(4)) == 0
    pairs = stored(_class_pairs(learned.filter(~checking)), "pairs")

    if pairs.agg(F.least(F.sum("t"), F.sum("o"))).first()[0] in (None, 0):
        return None
    toxic, ordinary = F.count_if(F.col("t") > 0), F.count_if(F.col("o") > 0)
    names = [f"u{k}" for k in range(len(STEM_BYTES) + 1)]
    levels = []
    for k, name in enumerate(names):
        units = pairs.groupBy(*names[k:]).agg(toxic.alias("t"), ordinary.alias("o"))
        totals = units.agg(F.sum("t"), F.sum("o"), F.count_if(F.col("t") > 0) + F.count_if(F.col("o") > 0)).first()
        levels.append((_columns(units), totals))
    everywhere, total = corpus_contexts(docs, [columns[0].view(np.uint64) for columns, _ in levels], text_col)

    # From the coarsest stems to whole words, each level leans on the next.
    tables: list[Weights] = []
    coarser = None
    for (columns, totals), counts in reversed(list(zip(levels, everywhere))):
        keys, t, o = columns[0].view(np.uint64), *columns[-2:]
        low_t = low_o = counts / max(total, 1)
        lower = 0.0
        if coarser is not None:
            stems, stem_t, stem_o, stem_counts, stem_ratio = coarser
            place, known = _places(stems, columns[1].view(np.uint64))
            within = counts / np.maximum(stem_counts[place], 1) if len(stems) else counts
            low_t = np.where(known, stem_t[place] * within, low_t) if len(stems) else low_t
            low_o = np.where(known, stem_o[place] * within, low_o) if len(stems) else low_o
            lower = stem_ratio[place]
        high_t, high_o = _interpolated(t, o, *totals, low_t, low_o)
        ratio = _leaning(_beyond_margin(np.log(high_t / high_o)), lower, t + o)
        coarser = keys, high_t, high_o, counts, ratio
        tables.insert(0, Weights(keys, ratio))

    order = np.argsort(coarser[0])
    shared = docs.sparkSession.sparkContext.broadcast([x[order] for x in coarser[:3]])
    contexts = pairs.groupBy("v").agg(F.sum("t").alias("vt"), F.sum("o").alias("vo"), (toxic + ordinary).alias("kinds"))

    def gains(batch):
        v, word, t, o, *context = (x.to_numpy() for x in batch.columns)
        words, word_t, word_o = shared.value
        place = np.searchsorted(words, word.view(np.uint64))
        high_t, high_o = _interpolated(t, o, *context, word_t[place], word_o[place])
        gain = _beyond_margin(np.log(high_t / high_o) - np.log(word_t[place] / word_o[place]))
        keys = _pair_keys(v.view(np.uint64), word.view(np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(_leaning(gain, 0.0, t + o).astype(np.float32))], ["pair", "gain"])

    seen = pairs.join(contexts, "v").select("v", "u0", "t", "o", "vt", "vo", "kinds")
    keys, gain = _columns(map_batches(seen, "pair long, gain float", lambda: gains).filter("gain <> 0"))
    model = ToxicityModel(tables, Weights(keys.view(np.uint64), gain))
    _calibrate(model, learned.filter(checking), shares)
    return model


def _calibrate(model: ToxicityModel, checked: DataFrame, shares: dict[int, int]) -> None:
    """Fit a logistic curve on texts that gave no counts, at the labels' odds."""
    shared = checked.sparkSession.sparkContext.broadcast(model)

    def ratios(batch):
        return pa.RecordBatch.from_arrays([pa.array(shared.value.mean_ratios(batch.column(0))), batch.column(1)], ["x", "toxic"])

    x, y = _columns(map_batches(checked.select("text", "toxic"), "x double, toxic int", lambda: ratios))
    if len(np.unique(y)) < 2:
        model.slope, model.shift = 30.0, float(np.log(shares[1] / shares[0]))
        return
    center, scale = x.mean(), x.std() + 1e-9
    inputs = np.stack([(x - center) / scale, np.ones(len(x))], axis=1)
    weight = np.where(y == 1, shares[1] / (y == 1).sum(), shares[0] / (y == 0).sum())
    weight *= len(y) / weight.sum()
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - 0.1 * beta * [1, 0]
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + np.diag([0.1, 1e-6])
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.slope, model.shift = float(beta[0] / scale), float(beta[1] - beta[0] * center / scale)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic.

    Returns ``id_col`` and ``score``, one row per input row. Null and empty
    texts have no words and get the score of a mean ratio of 0. Without a
    model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batch):
        scores = shared.value.probabilities(batch.column(1)) if shared.value else np.zeros(batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, score double", lambda: score).withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels.

    Documents whose id has a CRC-32 remainder of 2 by four are held out.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity_model(docs, labels.filter(id_remainder("doc_id", 4) != 2))
    return (score_toxicity(docs, model)
            .select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
