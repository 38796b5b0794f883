"""Removing passages that an earlier document already has.

1. Every window of consecutive words has an anchor: the smallest hash among its
   shorter word sequences. Equal windows have equal anchors, so only text around
   anchors that several documents hold can repeat.
2. The first document with an anchor owns it, at some place. Stretches of a text
   whose anchors have the same owner and lie near each other there are cut out.
   Wherever a passage is copied, it is cut alike and meets its other copies.
3. Cut-outs with the same owner and place are one reference shard. It is held as
   a suffix automaton, and the documents' cut-outs stream past it, smallest id
   first. Matching statistics say how long a passage, ending at each word, the
   documents before have too; then the cut-out joins the automaton.
4. Spans of matches as long as a window or longer are removed from the texts.

Equal cut-outs are put together before they reach a shard, so a passage that a
third of all documents copied costs no more than one copy.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import map_batches, read_table
from churnlab.llm.words import NON_SPACE, SAME, hashed_words, mix, text_slices, utf8
from churnlab.session import stored

WINDOW_WORDS = 13
#: Windows of an owner's text that are looked at together.
SHARD_WINDOWS = 64
_SLICE_BYTES = 4 << 20
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


class SuffixAutomaton:
    """All passages of the word sequences added so far.

    A state stands for passages that end at the same places. ``longest`` is the
    length of its longest one; ``shorter`` leads to the state of the longest
    suffix that also ends elsewhere.
    """

    def __init__(self):
        self.following, self.shorter, self.longest = [{}], [-1], [0]

    def _state(self, following: dict, shorter: int, longest: int) -> int:
        self.following.append(following)
        self.shorter.append(shorter)
        self.longest.append(longest)
        return len(self.longest) - 1

    def _split(self, state: int, word: bytes, old: int) -> int:
        """The state of the passage that ``word`` continues ``state`` to; it may have to be set apart."""
        if self.longest[old] == self.longest[state] + 1:
            return old
        new = self._state(dict(self.following[old]), self.shorter[old], self.longest[state] + 1)
        self.shorter[old] = new
        while state >= 0 and self.following[state].get(word) == old:
            self.following[state][word] = new
            state = self.shorter[state]
        return new

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            known = self.following[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            state, last = last, self._state({}, 0, self.longest[last] + 1)
            while state >= 0 and word not in self.following[state]:
                self.following[state][word] = last
                state = self.shorter[state]
            if state >= 0:
                self.shorter[last] = self._split(state, word, self.following[state][word])

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest known passage that ends with it."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.following[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word in self.following[state]:
                state = self.following[state][word]
                length += 1
            found.append(length)
        return found


def matched_spans(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Ranges of words covered by matches of at least ``window`` words."""
    spans = []
    for end, length in enumerate(lengths, 1):
        if length >= window:
            start = end - length
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    return spans


def window_anchors(data: np.ndarray, offsets: np.ndarray, window: int):
    """The anchor of each window of each text, in order."""
    hashes, bounds = hashed_words(data, offsets, NON_SPACE, SAME)
    size = max(1, window // 2)
    grams = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + mix(hashes[k:k + len(grams)])
    grams = mix(grams).astype(np.int64)
    lowest = grams[:max(0, len(hashes) - window + 1)].copy()
    for k in range(1, window - size + 1):
        np.minimum(lowest, grams[k:k + len(lowest)], out=lowest)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield lowest[a:max(a, b - window + 1)]


def _slices(column: pa.Array):
    data, offsets = utf8(column)
    for top, bottom in text_slices(data, offsets, _SLICE_BYTES):
        part = offsets[top:bottom + 1]
        yield top, data[part[0]:part[-1]], part - part[0]


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    """Each anchor of each text, with its first window there."""

    def find(batch):
        row, anchor, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for top, data, offsets in _slices(batch.column(1)):
            for i, own in enumerate(window_anchors(data, offsets, window), top):
                known, first = np.unique(own, return_index=True)
                row.append(np.full(len(known), i))
                anchor.append(known)
                at.append(first)
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(row))), pa.array(np.concatenate(anchor)),
                                           pa.array(np.concatenate(at))], ["id", "anchor", "at"])

    return map_batches(texts.select("id", "text"), "id long, anchor long, at long", lambda: find)


def _owned_anchors(texts: DataFrame, window: int) -> DataFrame:
    """For each text, its anchors that other texts have too: who had them first, and where."""
    anchors = _anchors(texts, window)
    shared = (anchors.groupBy("anchor").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"))
              .filter("first.id < last")
              .select("anchor", F.col("first.id").alias("owner"), F.floor(F.col("first.at") / SHARD_WINDOWS).alias("place")))
    return (anchors.select("anchor", "id").join(shared, "anchor")
            .groupBy("id").agg(F.collect_list(F.struct("anchor", "owner", "place")).alias("owned")))


def _cut_outs(texts: DataFrame, window: int) -> DataFrame:
    """The stretches of each text that may repeat, by the owner and place of their anchors."""
    rows = texts.join(_owned_anchors(texts, window), "id").select("id", "digest", "text", "owned")

    def cut(batch):
        made = []
        anchors, owner, place = (c.to_numpy() for c in batch.column(3).flatten().flatten())
        ends = np.concatenate([[0], np.cumsum(batch.column(3).value_lengths().to_numpy())])
        texts = batch.column(2)
        for top, data, offsets in _slices(texts):
            for i, own in enumerate(window_anchors(data, offsets, window), top):
                known = slice(ends[i], ends[i + 1])
                order = np.argsort(anchors[known])
                table = anchors[known][order]
                at = np.minimum(np.searchsorted(table, own), len(table) - 1)
                held = table[at] == own
                whose, where = owner[known][order][at], place[known][order][at]
                new = np.ones(len(own), bool)
                new[1:] = (whose[1:] != whose[:-1]) | (where[1:] != where[:-1]) | (held[1:] != held[:-1])
                starts = np.flatnonzero(new)
                stops = np.append(starts[1:], len(own))
                words = texts[i].as_py().encode().split()
                made += [(i, int(whose[a]), int(where[a]), a, b + window - 1, b" ".join(words[a:b + window - 1]))
                         for a, b in zip(starts.tolist(), stops.tolist()) if held[a]]
        row, whose, where, first, last, passage = zip(*made) if made else [()] * 6
        row = pa.array(row, pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(1).take(row), pa.array(whose, pa.int64()), pa.array(where, pa.int64()),
             pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(passage, pa.binary())],
            ["id", "digest", "owner", "place", "first", "last", "passage"])

    return map_batches(rows, "id long, digest long, owner long, place long, first long, last long, passage binary", lambda: cut)


def _shard_matches(cut_outs: DataFrame, window: int) -> DataFrame:
    """Which words of each passage's first copy the documents before have too."""
    shards = (cut_outs.groupBy("owner", "place", "passage").agg(F.min("id").alias("id"))
              .repartition("owner", "place").sortWithinPartitions("owner", "place", "id")
              .select("owner", "place", "id", "passage", F.xxhash64("passage").alias("mark")))

    def match(batches):
        made = []

        def table():
            id_, mark, spans = zip(*made) if made else [()] * 3
            made.clear()
            return pa.RecordBatch.from_arrays([pa.array(id_, pa.int64()), pa.array(mark, pa.int64()), pa.array(spans, _SPANS)],
                                              ["id", "mark", "spans"])

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, shard in groupby(rows, itemgetter(0, 1)):
            automaton = SuffixAutomaton()
            for document, own in groupby(shard, itemgetter(2)):
                own = [(mark, passage.split()) for *_, passage, mark in own]
                for mark, words in own:
                    spans = matched_spans(automaton.matches(words), window)
                    made.append((document, mark, [{"first": a, "last": b} for a, b in spans]))
                for _, words in own:
                    automaton.add(words)
            if len(made) > 5000:
                yield table()
        yield table()

    return shards.mapInArrow(match, "id long, mark long, spans array<struct<first: long, last: long>>")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove passages of ``window`` words or more that a document with a smaller id has too.

    Words are separated by ASCII white space. Texts are compared as they came
    in, not with what is left of them, and never with themselves. Returns per
    input row ``id_col`` (a bigint), ``n_words``, ``n_removed``, ``spans`` (merged
    ranges of removed words, ``first`` to before ``last``, counted from 0) and
    ``kept`` (the other words, joined by one space). Null and empty texts have no
    words. Rows without an id lose nothing and count for no other row; rows with
    the same id are never compared with each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("digest", F.xxhash64("text"))
    cut_outs = stored(_cut_outs(texts.filter("id IS NOT NULL AND text IS NOT NULL"), window), "cut_outs")
    moved = F.transform("spans", lambda s: F.struct((s["first"] + F.col("first")).alias("first"), (s["last"] + F.col("first")).alias("last")))
    whole = F.array(F.struct("first", "last"))
    repeated = (cut_outs.select("id", "digest", "first", "last", F.xxhash64("passage").alias("mark"))
                .join(_shard_matches(cut_outs, window), ["id", "mark"], "left")
                .select("id", "digest", F.coalesce(moved, whole).alias("spans")).filter(F.size("spans") > 0)
                .groupBy("id", "digest").agg(F.flatten(F.collect_list("spans")).alias("spans")))

    def remove(batch):
        n_words, n_removed, merged, kept = [], [], [], []
        for text, spans in zip(*(c.to_pylist() for c in batch.columns[1:])):
            words = (text or "").encode().split()
            edges, left, at = [], [], 0
            for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                if edges and first <= edges[-1]["last"]:
                    edges[-1]["last"] = max(last, edges[-1]["last"])
                else:
                    edges.append({"first": first, "last": last})
            for edge in edges:
                left += words[at:edge["first"]]
                at = edge["last"]
            left += words[at:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            merged.append(edges)
            kept.append(b" ".join(left))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(merged, _SPANS),
             pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "spans", "kept"])

    rows = texts.join(repeated, ["id", "digest"], "left").select("id", "text", "spans")
    schema = "id long, n_words long, n_removed long, spans array<struct<first: long, last: long>>, kept string"
    return map_batches(rows, schema, lambda: remove).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
