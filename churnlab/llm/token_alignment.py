"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Two tokens are linked where their bytes overlap. For each pair of token ids an
inverted list says which documents hold it linked: one compressed bitmap of
documents for each binary digit of the number of links in them. The union of a
pair's bitmaps, counted, is its number of documents; the digits give its links.
Reading the lists once more with the finished counts returns scores to the
documents.
"""

from __future__ import annotations

import os
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import map_batches, read_table
from churnlab.session import stored

SPACE = "▁"
#: Documents of one bitmap.
BLOCK = 8192
_CACHED_PARTS = 400_000
_LEARNT_AT_ONCE = 10_000
_SLICE_CHARS = 2_000_000
#: Inverted lists unpacked at once.
_LISTS = 256
_ALIGNERS: dict[tuple[str, str], "TokenAligner"] = {}
#: A space after a visible character; no token of either kind reaches across its start.
#: One that ends the text stays with the part before it, as no part may be empty.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
_WIDE = re.compile(r"\s ")
#: White space for Python, but not for the byte-level tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAligner(dict):
    """Aligned tokens of text between spaces, numbered and remembered.

    For each numbered part of a text it keeps the number of tokens of both kinds,
    groups and links, the groups as text, and the linked pairs of ids. The sizes
    are negative if a tokenizer does not give the part's own bytes back.
    """

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core already has a task of its own
        letters = byte_letters()
        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        names = self.first.get_vocab(with_added_tokens=False)
        first = [b""] * (1 + max(names.values()))
        for name, i in names.items():
            first[i] = bytes(letters.get(c, 0) for c in name)
        self.second = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                  for i, p in enumerate(pieces)]
        self.bytes = first, second
        self.lengths = tuple(np.array([len(t) for t in tokens]) for tokens in self.bytes)
        self.names = [str(i) for i in range(max(map(len, self.bytes)))]
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new, self.groups = [], []
        self.sizes, self.pairs, self.ends = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number

    def learn(self) -> None:
        """Align the new parts, a bounded number at a time, as encodings take much more room than texts."""
        parts, self.new = self.new, []
        learnt = [self._learn(parts[at:at + _LEARNT_AT_ONCE]) for at in range(0, len(parts), _LEARNT_AT_ONCE)]
        if learnt:
            sizes, pairs = zip(*learnt)
            self.sizes = np.concatenate([self.sizes, *sizes])
            self.pairs = np.concatenate([self.pairs, *pairs])
            self.ends = np.concatenate([[0], np.cumsum(np.maximum(self.sizes[:, 3], 0))])

    def _learn(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and linked pairs of parts, each with a space before it."""
        whole = [b" " + p.encode() for p in parts]
        ids = ([e.ids for e in self.first.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)],
               self.second.encode(parts, num_threads=1))
        same = [b"".join(map(self.bytes[0].__getitem__, a)) == w == b"".join(map(self.bytes[1].__getitem__, b))
                for a, b, w in zip(*ids, whole)]
        counts = [np.array([len(x) if ok else 0 for x, ok in zip(own, same)]) for own in ids]
        token = [np.fromiter(chain.from_iterable(compress(own, same)), np.int64, int(n.sum())) for own, n in zip(ids, counts)]
        # All parts in a row: tokens overlap if their bytes do.
        end_a, end_b = (np.cumsum(length[t]) for length, t in zip(self.lengths, token))
        begin_a = end_a - self.lengths[0][token[0]]
        first = np.searchsorted(end_b, begin_a, "right")
        overlaps = np.searchsorted(end_b, end_a) - first + 1
        pairs = np.repeat(token[0], overlaps) << 32 | token[1][ranges(first, overlaps)]
        borders = np.intersect1d(end_a, end_b, assume_unique=True)
        of_part = [np.concatenate([[0], np.cumsum(n)]) for n in counts]
        bytes_before = np.cumsum([len(w) if ok else 0 for w, ok in zip(whole, same)])
        links = np.concatenate([[0], np.cumsum(overlaps)])[of_part[0]]
        groups = np.diff(np.searchsorted(borders, np.concatenate([[0], bytes_before]), "right"))
        sizes = np.stack([*counts, groups, np.diff(links)], axis=1)
        sizes[~np.array(same)] = -1
        self.groups += self._group_texts(token, (end_a, end_b), borders, groups)
        return sizes, pairs

    def _group_texts(self, token, ends, borders: np.ndarray, groups: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2`` for each part, from all its groups."""
        group = np.concatenate([np.searchsorted(borders, e) for e in ends])
        kind = np.repeat([0, 1], [len(t) for t in token])
        order = np.argsort(2 * group + kind, kind="stable")
        group, kind, token = group[order], kind[order], np.concatenate(token)[order]
        mark = np.zeros(len(token), np.int64)
        last = np.flatnonzero(np.append(changes(group, kind)[1:], True)) if len(token) else mark
        mark[last] = np.where(kind[last] == 0, 1, 2)
        full = np.cumsum(groups)
        closing = np.searchsorted(group, full[groups > 0], "left") - 1
        mark[closing] = 3
        words = [None] * (2 * len(token))
        words[::2] = map(self.names.__getitem__, token.tolist())
        words[1::2] = map((",", "|", ";", "\n").__getitem__, mark.tolist())
        texts = iter("".join(words).split("\n"))
        return [next(texts) if n else "" for n in groups.tolist()]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Align whole texts, each with a space before it.

        Returns per text the four sizes and the groups, and per text and pair of
        ids (in this order) the text's place, the pair and its number of links.
        """
        if len(self) > _CACHED_PARTS:
            self.forget()
        owned = []
        for text in texts:
            if not text:
                parts = []
            elif not self.cuts or _SEPARATORS.search(text):
                parts = [text]
            else:
                outer = text[0] == " " or text[-1] == " "
                parts = _CUT.split(text) if outer or _WIDE.search(text) else text.split(" ")
            owned.append(list(map(self.__getitem__, parts)))
        self.learn()
        counts = np.array([len(own) for own in owned])
        numbers = np.fromiter(chain.from_iterable(owned), np.int64, int(counts.sum()))
        sizes = self.sizes[numbers]
        if len(sizes) and sizes.min() < 0:
            for row in set(np.repeat(np.arange(len(texts)), counts)[sizes[:, 0] < 0].tolist()):
                owned[row] = []
            counts = np.array([len(own) for own in owned])
            numbers = np.fromiter(chain.from_iterable(owned), np.int64, int(counts.sum()))
            sizes = self.sizes[numbers]
        groups = [";".join(map(self.groups.__getitem__, own)) for own in owned]
        before = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes, axis=0)])
        sizes = np.diff(before[np.concatenate([[0], np.cumsum(counts)])], axis=0)
        known = len(self) + 1
        part, times = np.unique(np.repeat(np.arange(len(texts)), counts) * known + numbers, return_counts=True)
        text, part = part // known, part % known
        first, count = self.ends[part], np.diff(self.ends)[part]
        pair, text, times = self.pairs[ranges(first, count)], np.repeat(text, count), np.repeat(times, count)
        order = np.lexsort((pair, text))
        text, pair = text[order], pair[order]
        starts = np.flatnonzero(changes(text, pair))
        return sizes, groups, text[starts], pair[starts], np.add.reduceat(times[order], starts) if len(starts) else times


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``count`` says."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def slices(texts: list[str | None]):
    """Ranges of texts with about ``_SLICE_CHARS`` characters each, at least one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size >= _SLICE_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    yield start, len(texts)


def token_aligner(byte_file: str, piece_file: str) -> TokenAligner:
    """One aligner per pair of files and Python process, shared by its tasks."""
    key = byte_file, piece_file
    if key not in _ALIGNERS:
        _ALIGNERS[key] = TokenAligner(*key)
    return _ALIGNERS[key]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens that a byte-level and a sentencepiece tokenizer make of each whole text.

    A space is put before every text. Special tokens inside texts are plain text.
    Null and empty texts have no tokens, nor have those whose bytes one of the
    tokenizers does not give back. Returns per input row ``id_col``, ``n_a``,
    ``n_b``, ``n_groups`` (cut wherever tokens of both kinds end), ``n_links``
    (pairs of tokens whose bytes overlap), ``groups`` (``a1,a2|b1;a3|b2`` with the
    ids of each group), ``links`` (``a``, ``b`` and their number of links ``n``)
    and ``row``, a number that no other row has. Repeated rows each count.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def prepare():
        aligner, made = token_aligner(byte_file, piece_file), [TaskContext.get().partitionId() << 33]

        def align(batch):
            texts, found = batch.column(1).to_pylist(), []
            for top, bottom in slices(texts):
                sizes, groups, text, pair, times = aligner.align(texts[top:bottom])
                found.append((sizes, groups, text + top, pair, times))
            sizes, groups, text, pair, times = zip(*found)
            sizes, text, pair, times = map(np.concatenate, (sizes, text, pair, times))
            groups = list(chain.from_iterable(groups))
            first = made[0]
            made[0] += len(groups)
            links = pa.StructArray.from_arrays([pa.array((pair >> 32).astype(np.int32)), pa.array(pair.astype(np.int32)),
                                                pa.array(times, pa.int64())], ["a", "b", "n"])
            ends = np.searchsorted(text, np.arange(len(groups) + 1)).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in np.ascontiguousarray(sizes.T)), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends), links), pa.array(np.arange(first, made[0]))],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "row"])

        return align

    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "links array<struct<a: int, b: int, n: long>>, row long")
    return map_batches(rows, schema, prepare).withColumnRenamed("id", id_col)


def pair_bitmaps(aligned: DataFrame) -> DataFrame:
    """Inverted lists: in which aligned rows each pair of token ids is linked.

    Returns ``a``, ``b``, ``block`` (of ``BLOCK`` row numbers) and ``digits``: a
    bitmap for each binary digit of the number of links, lowest first, with the
    rows that have it set. A block whose rows lie in several batches has several
    lists, each for its own rows.
    """

    def invert(batch):
        links = batch.column(1)
        a, b, times = (c.to_numpy() for c in links.flatten().flatten())
        row = np.repeat(batch.column(0).to_numpy(), links.value_lengths().to_numpy())
        order = np.lexsort((row, b, a))
        a, b, row, times = a[order], b[order], row[order], times[order]
        block = row // BLOCK
        new = changes(a, b, block)
        starts, owner = np.flatnonzero(new), np.cumsum(new) - 1
        highest = np.maximum.reduceat(times, starts) if len(starts) else times
        digits = np.frexp(highest.astype(float))[1].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(digits)])
        plane, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for digit in range(int(digits.max(initial=0))):
            held = times >> digit & 1 == 1
            plane.append(ends[owner[held]] + digit)
            place.append(row[held] % BLOCK)
        plane, place = np.concatenate(plane), np.concatenate(place)
        order = np.argsort(plane, kind="stable")
        bitmaps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), compressed(plane[order], place[order], int(ends[-1])))
        return pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(block[starts]), bitmaps],
                                          ["a", "b", "block", "digits"])

    return map_batches(aligned.select("row", "links"), "a int, b int, block long, digits array<binary>", lambda: invert)


def compressed(owner: np.ndarray, place: np.ndarray, owners: int) -> pa.Array:
    """One bitmap of places below ``BLOCK`` for each owner; both are sorted together.

    A bitmap is a list of 16-bit places, or ``BLOCK`` bits where that is no longer.
    """
    ends = np.searchsorted(owner, np.arange(owners + 1))
    dense = np.flatnonzero(np.diff(ends) * 16 >= BLOCK)
    if not len(dense):
        return pa.Array.from_buffers(pa.binary(), owners, [None, pa.py_buffer((2 * ends).astype(np.int32)),
                                                           pa.py_buffer(place.astype("<u2"))])
    bitmaps, raw = [], place.astype("<u2").tobytes()
    wide = set(dense.tolist())
    for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        if k in wide:
            bits = np.zeros(BLOCK, bool)
            bits[place[a:b]] = True
            bitmaps.append(np.packbits(bits, bitorder="little").tobytes())
        else:
            bitmaps.append(raw[2 * a:2 * b])
    return pa.array(bitmaps, pa.binary())


def places(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in all bitmaps, and how many each has."""
    parts = [np.flatnonzero(np.unpackbits(np.frombuffer(x, np.uint8), bitorder="little")).astype(np.uint16)
             if 8 * len(x) == BLOCK else np.frombuffer(x, "<u2") for x in bitmaps.to_pylist()]
    return np.concatenate([np.zeros(0, np.uint16), *parts]), np.array([len(p) for p in parts], np.int64)


def _unpacked(batch: pa.RecordBatch, at: int):
    """Inverted lists a few at a time: their range, and list, place and digit of each bit."""
    for top in range(0, batch.num_rows, _LISTS):
        digits = batch.column(at).slice(top, _LISTS)
        sizes = digits.value_lengths().to_numpy()
        place, held = places(digits.flatten())
        digit = np.repeat(ranges(np.zeros_like(sizes), sizes), held)
        yield top, top + len(sizes), np.repeat(np.repeat(np.arange(len(sizes)), sizes), held), place.astype(np.int64), digit


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """How many documents hold each pair linked, and its links in all of them.

    Returns ``a``, ``b``, ``n_documents`` and ``n_links``.
    """

    def count(batch):
        documents, links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for top, bottom, entry, place, digit in _unpacked(batch, 2):
            union = np.unique(entry * BLOCK + place)
            documents.append(np.bincount(union // BLOCK, minlength=bottom - top))
            total = np.zeros(bottom - top, np.int64)
            np.add.at(total, entry, 1 << digit)
            links.append(total)
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(documents)), pa.array(np.concatenate(links))],
                                          ["a", "b", "n_documents", "n_links"])

    counted = map_batches(bitmaps.select("a", "b", "digits"), "a int, b int, n_documents long, n_links long", lambda: count)
    return counted.groupBy("a", "b").agg(F.sum("n_documents").alias("n_documents"), F.sum("n_links").alias("n_links"))


def returned_scores(bitmaps: DataFrame, scores: DataFrame) -> DataFrame:
    """For every aligned row, sums of its links' scores.

    ``scores`` has ``a``, ``b`` and any number of bigint columns. Returns ``row``
    and one sum for each of them; rows without links are left out.
    """
    names = [c for c in scores.columns if c not in ("a", "b")]
    lists = bitmaps.join(scores, ["a", "b"]).select("block", "digits", *names)

    def add(batch):
        blocks, score = batch.column(0).to_numpy(), np.stack([c.to_numpy() for c in batch.columns[2:]])
        known, own = np.unique(blocks, return_inverse=True)
        sums = np.zeros((len(names), len(known) * BLOCK), np.int64)
        for top, bottom, entry, place, digit in _unpacked(batch, 1):
            for total, values in zip(sums, score[:, top:bottom]):
                np.add.at(total, own[top:bottom][entry] * BLOCK + place, values[entry] << digit)
        held = np.flatnonzero(sums.any(axis=0))
        row = known[held // BLOCK] * BLOCK + held % BLOCK
        return pa.RecordBatch.from_arrays([pa.array(row), *(pa.array(s[held]) for s in sums)], ["row", *names])

    ordered = lists.repartition("block").sortWithinPartitions("block")
    parts = map_batches(ordered, "row long" + "".join(f", {n} long" for n in names), lambda: add)
    return parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names))


def default_files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents, with corpus-wide counts of their linked pairs.

    ``n_best`` are the links whose pair is in as many documents as any other pair
    with the same first token.
    """
    aligned = align_tokens(read_table(spark, data_dir, "documents"), *default_files())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    bitmaps = stored(pair_bitmaps(aligned), "pair_bitmaps")
    counts = stored(pair_counts(bitmaps), "pair_counts")
    highest = counts.groupBy("a").agg(F.max("n_documents").alias("most"))
    scores = counts.join(highest, "a").select("a", "b", (F.col("n_documents") == F.col("most")).cast("long").alias("n_best"),
                                              F.col("n_documents").alias("count_sum"))
    return (aligned.drop("links").join(returned_scores(bitmaps, scores), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
