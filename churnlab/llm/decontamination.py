"""Benchmark decontamination with a full-text index of each training shard.

Test items are cut into windows of consecutive words. Each shard of training
text is indexed once (suffix order, Burrows-Wheeler transform, wavelet matrix
for ranks, sampled suffix positions), all windows are searched backwards in it
together, and their occurrences are merged into spans to remove.

A window can only occur where every word is a word of some item, so a shard's
index holds just those stretches of its text; nothing else could match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import map_batches, read_table
from churnlab.llm.words import ALPHANUMERIC, hashed_words, text_slices, utf8

WINDOW_WORDS = 13
#: A text is contaminated if at least one word in so many is hit.
LEAST_SHARE = 20
SHARD_BYTES = 8 << 20
BLOCK_CHARS = 8 << 20
_SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` by the suffix that starts there.

    Zeros end a stretch; each counts as smaller than every other symbol and
    as different from all other zeros, so comparisons stop there. The order is
    refined by doubling the compared length.
    """
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + ends.sum())
    _, rank = np.unique(rank, return_inverse=True)
    span = 1
    while n and rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-span] = rank[span:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        span *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class ShardIndex:
    """A full-text index of stretches of word numbers, each ended by 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        row = self.last
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            row = np.concatenate([row[~ones], row[ones]])
        sampled = (order % _SAMPLE == 0) | (self.last == 0)
        self.sampled = sampled
        self.samples_before = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, zeros_before, zeros in self.levels:
            ones = (symbol >> bit & 1).astype(bool)
            row = np.where(ones, zeros + row - zeros_before[row], zeros_before[row])
            start = np.where(ones, zeros + start - zeros_before[start], zeros_before[start])
        return row - start

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows (from, to) that begin with each phrase, last word first."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.last))
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > step) & (high > low))
            symbol = words[starts[live] + lengths[live] - 1 - step]
            low[live] = self.first[symbol] + self._rank(symbol, low[live])
            high[live] = self.first[symbol] + self._rank(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to a sampled position."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        going = np.flatnonzero(~self.sampled[row])
        while len(going):
            symbol = self.last[row[going]]
            row[going] = self.first[symbol] + self._rank(symbol, row[going])
            steps[going] += 1
            going = going[~self.sampled[row[going]]]
        return self.samples[self.samples_before[row]] + steps


@dataclass
class Phrases:
    """Windows of a block of test items, as runs of word numbers (from 1)."""

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: list

    @classmethod
    def of(cls, items: list, texts: list[str | None], window: int) -> Phrases:
        hashes, bounds = hashed_words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
        vocabulary, words = np.unique(hashes, return_inverse=True)
        starts, lengths, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                own = np.arange(a, max(a + 1, b - window + 1))
                starts.append(own)
                lengths.append(np.full(len(own), min(window, b - a)))
                owners.append(np.full(len(own), i))
        return cls(vocabulary, words + 1, *map(np.concatenate, (starts, lengths, owners)), items)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of hashes; 0 for words that no item has."""
        low_bits = np.uint64((1 << 20) - 1)
        maybe = np.zeros(1 << 20, bool)
        maybe[self.vocabulary & low_bits] = True
        numbers = np.zeros(len(hashes), np.int64)
        rows = np.flatnonzero(maybe[hashes & low_bits])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[rows]), len(self.vocabulary) - 1)
        numbers[rows] = np.where(self.vocabulary[at] == hashes[rows], at + 1, 0)
        return numbers

    def occurrences(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of each window found in the rows' words."""
        none = np.zeros(0, np.int64)
        if not len(self.starts) or not len(hashes):
            return none, none, none
        numbers = self.number(hashes)
        known = numbers > 0
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        rows = bounds[:-1][bounds[:-1] < len(hashes)]
        begins[rows] = known[rows]
        ends = known.copy()
        ends[:-1] &= ~known[1:] | begins[1:]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        wide = ends - begins >= self.lengths.min()
        begins, sizes = begins[wide], (ends - begins)[wide] + 1
        if not len(begins):
            return none, none, none
        # Each stretch is copied with one more place for the zero that ends it.
        offsets = np.cumsum(sizes) - sizes
        source = np.arange(sizes.sum()) + np.repeat(begins - offsets, sizes)
        stops = offsets + sizes - 1
        text = numbers[np.minimum(source, len(numbers) - 1)]
        text[stops] = 0
        index = ShardIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.words, self.starts, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        row = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return source[index.locate(row)], self.lengths[phrase], self.owners[phrase]


def _phrase_blocks(items: DataFrame, window: int):
    """Broadcast the windows of test items, a bounded block of text at a time."""
    spark = items.sparkSession
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield spark.sparkContext.broadcast(Phrases.of([r["item"] for r in rows], [r["text"] for r in rows], window))


def _search(phrases: Phrases, column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]], list[np.ndarray]]:
    """Words, hit words, items found and edges of the merged hit spans, per row."""
    data, offsets = utf8(column)
    n_words, n_hit, found, edges = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
    for top, bottom in text_slices(data, offsets, SHARD_BYTES):
        part = offsets[top:bottom + 1]
        hashes, bounds = hashed_words(data[part[0]:part[-1]], part - part[0], ALPHANUMERIC)
        change = np.zeros(len(hashes) + 1, np.int64)
        names = [set() for _ in range(bottom - top)]
        first, length, owner = phrases.occurrences(hashes, bounds)
        np.add.at(change, first, 1)
        np.add.at(change, first + length, -1)
        row = np.searchsorted(bounds, first, "right") - 1
        for pair in np.unique(row * len(phrases.items) + owner).tolist():
            i, item = divmod(pair, len(phrases.items))
            if phrases.items[item] is not None:
                names[i].add(phrases.items[item])
        hit = np.cumsum(change)[:-1] > 0
        hits = np.concatenate([[0], np.cumsum(hit)])
        n_words.append(np.diff(bounds))
        n_hit.append(hits[bounds[1:]] - hits[bounds[:-1]])
        found += [sorted(x) for x in names]
        edges += [np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]))) if any_hit else np.zeros(0, np.int64)
                  for a, b, any_hit in zip(bounds[:-1], bounds[1:], n_hit[-1])]
    return np.concatenate(n_words), np.concatenate(n_hit), found, edges


def _benchmark(items: DataFrame, item_col: str, text_col: str, window: int) -> list:
    known = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return list(_phrase_blocks(known.filter("text IS NOT NULL").distinct(), window))


def _found_in(rows: DataFrame, block) -> DataFrame:
    """What one block of items has in common with each text; all columns but the text are kept."""
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])

    def search(batch):
        n_words, n_hit, found, edges = _search(block.value, batch.column(0))
        spans = [[{"first": a, "last": b} for a, b in zip(x[::2].tolist(), x[1::2].tolist())] for x in edges]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(n_words), pa.array(n_hit), pa.array(found, pa.list_(pa.string())),
             pa.array(spans, pa.list_(span))], [*batch.schema.names[1:], "n_words", "n_hit", "items", "spans"])

    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return map_batches(rows, kept + "n_words long, n_hit long, items array<string>, spans array<struct<first: long, last: long>>",
                       lambda: search)


def _joined_spans(spans: Column) -> Column:
    """Sorted ranges with those that overlap or touch made one."""
    last = F.lit(-1)

    def add(done: Column, span: Column) -> Column:
        end = F.try_element_at(done, last)
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], span["last"]).alias("last"))
        return (F.when(span["first"] <= end["last"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(spans, F.array().cast("array<struct<first: bigint, last: bigint>>"), add)


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Where test items occur in whole training texts.

    Words are runs of letters, digits and non-ASCII characters, A-Z folded. A
    window is ``window`` consecutive words of an item; an item with fewer
    words is one window, and one without words has none. Returns per input
    row: ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (distinct ids, as text, of items with an occurring window) and
    ``spans`` (merged ranges of hit words to remove, ``first`` to before
    ``last``, counted from 0). Null and empty texts have no words. Repeated
    items count once. Words of an item without an id are hit like others, but the
    item is not listed. Other columns are ignored.

    Items are sent out in blocks of about 8 million characters and texts are
    indexed in shards of about 8 MB. A task holds one block, so memory does not
    depend on either table; what several blocks find in a text is put together.
    """
    blocks = _benchmark(items, item_col, item_text_col, window)
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    if len(blocks) == 1:
        return _found_in(rows, blocks[0]).withColumnRenamed("id", id_col)
    rows = rows.withColumn("digest", F.xxhash64("text"))
    parts = [_found_in(rows, block).withColumn("block", F.lit(k)) for k, block in enumerate(blocks)]
    joined = (reduce(DataFrame.union, parts).groupBy("id", "digest")
              .agg(F.count_if(F.col("block") == 0).alias("copies"), F.max("n_words").alias("n_words"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                   F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"))
              .withColumn("spans", _joined_spans(F.col("spans")))
              .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return joined.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "items", "spans")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows whose text is contaminated (see ``is_contaminated``)."""
    blocks, at = _benchmark(items, item_col, item_text_col, window), docs.columns.index(text_col)
    if len(blocks) > 1:
        digest = F.sha2(F.col(text_col).cast("binary"), 256)
        texts = docs.select(digest.alias("digest"), F.col(text_col).alias("text"))
        spoiled = (find_benchmark_text(texts, items, "digest", "text", item_col, item_text_col, window)
                   .filter(is_contaminated()).select(F.col("digest").alias("__digest")).distinct())
        return docs.join(spoiled, digest == F.col("__digest"), "left_anti")

    def keep(batch):
        n_words, n_hit, _, _ = _search(blocks[0].value, batch.column(at))
        return batch.filter(pa.array((n_hit == 0) | (LEAST_SHARE * n_hit < n_words)))

    return map_batches(docs, docs.schema, lambda: keep)


def is_contaminated():
    """At least a twentieth of the words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and which documents they spoil."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
