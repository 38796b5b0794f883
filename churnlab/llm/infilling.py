"""Fill-in-the-middle training texts: cut a text in three and move the middle last.

Where a text may be cut depends on its unit: characters, words or lines. Every
byte gets one of four classes, and a wavelet matrix over the classes answers how
often a class occurs before any position. The ranks of all classes that begin a
unit add up to the number of units before a position. Both cuts are found by
bisection on these counts, for all texts of a batch together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import map_batches, read_table
from churnlab.llm.words import ALPHANUMERIC, text_slices, utf8

#: The lowest class that begins a unit. A line's first byte also begins a word
#: and a character, a word's first byte also begins a character.
UNITS = {"characters": 1, "words": 2, "lines": 3}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SLICE_BYTES = 8 << 20
_LINE_FEED = 10


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0 inside a character, 1 at a character, 2 at a word's and 3 at a line's first character."""
    classes = np.ones(len(data), np.uint8)
    classes[data & 0xC0 == 0x80] = 0
    word = ALPHANUMERIC[data]
    classes[1:][word[1:] & ~word[:-1]] = 2
    classes[1:][data[:-1] == _LINE_FEED] = 3
    classes[offsets[:-1][offsets[:-1] < offsets[1:]]] = 3
    return classes


class WaveletMatrix:
    """Ranks of small symbols: one bit vector for each bit of a symbol.

    Each level is stably sorted by the bit before it. A level keeps its bits in
    64-bit words and the number of ones before each word, a quarter of a byte
    for each position.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.levels, row = bits, [], symbols
        for bit in range(bits - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(row) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(row) - int(before[-1])))
            row = np.concatenate([row[~ones], row[ones]])

    def rank(self, symbol: int, position: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position."""
        start, end = np.zeros_like(position), position
        for bit, (words, before, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            ones = []
            for at in (start, end):
                low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones.append(before[at >> 6] + np.bitwise_count(words[at >> 6] & low))
            start, end = (zeros + ones[0], zeros + ones[1]) if symbol >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start


class UnitIndex:
    """Counts and finds the units of each text of a batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        self.matrix = WaveletMatrix(byte_classes(data, offsets), 2)
        self.starts = range(UNITS[unit], 4)
        self.offsets = offsets
        before = self.before(offsets)
        self.first, self.counts = before[:-1], np.diff(before)

    def before(self, position: np.ndarray) -> np.ndarray:
        """Units that begin before each position."""
        return sum(self.matrix.rank(symbol, position) for symbol in self.starts)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Where each text has to be cut to have so many units before the cut."""
        low, high = self.offsets[:-1].copy(), self.offsets[1:].copy()
        wanted = self.first + units
        # The last position with at most the wanted number of units before it.
        while np.any(low < high):
            middle = (low + high + 1) // 2
            fits = self.before(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _draws(id_col: str, seed: int) -> Column:
    """Four 32-bit numbers from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def infill_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "characters", seed: int = 1,
                     plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange whole texts so that a model learns to fill in their middle.

    Two cuts are drawn from all places between units, by a hash of ``seed`` and
    the id, so a run can be repeated and a row does not depend on others.
    ``form`` says what ``output`` holds: ``psm`` is prefix, suffix, middle, and
    ``spm`` is suffix, prefix, middle, each part after its mark; ``plain`` is the
    text itself. Plain are ``plain_percent`` of the texts, empty texts and those
    that hold a mark. Null texts count as empty, null ids as an empty id, and
    repeated rows are all treated alike.

    Returns ``id_col``, ``n`` (units of the text), ``form``, ``prefix_units``
    and ``middle_units`` (null if plain) and ``output``, one row per input row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _draws(id_col, seed).alias("draws"))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(batch):
        data, offsets = utf8(batch.column(1))
        draws = batch.column(2).flatten().to_numpy().reshape(-1, 4)
        counts, forms, prefixes, middles, outputs = [], [], [], [], []
        for top, bottom in text_slices(data, offsets, _SLICE_BYTES):
            part = offsets[top:bottom + 1] - offsets[top]
            own = data[offsets[top]:offsets[bottom]]
            index, drawn, raw = UnitIndex(own, part, unit), draws[top:bottom], own.tobytes()
            first = np.sort(drawn[:, :2] % (index.counts + 1)[:, None], axis=1)
            cuts = zip(part[:-1].tolist(), index.cut(first[:, 0]).tolist(), index.cut(first[:, 1]).tolist(), part[1:].tolist(),
                       first.tolist(), drawn[:, 2:].tolist())
            counts.append(index.counts)
            for a, b, c, d, (before, until), (form, order) in cuts:
                text = raw[a:d]
                if not text or form % 100 >= 100 - plain_percent or any(m in text for m in marks):
                    forms.append("plain")
                    prefixes.append(None)
                    middles.append(None)
                    outputs.append(text)
                    continue
                head, tail = marks[0] + raw[a:b], marks[1] + raw[c:d]
                suffix_first = order % 100 < suffix_first_percent
                forms.append("spm" if suffix_first else "psm")
                prefixes.append(before)
                middles.append(until - before)
                outputs.append((tail + head if suffix_first else head + tail) + marks[2] + raw[b:c])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.concatenate(counts or [np.zeros(0, np.int64)])), pa.array(forms, pa.string()),
             pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.string())],
            ["id", "n", "form", "prefix_units", "middle_units", "output"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, form string, prefix_units long, middle_units long, output string"
    return map_batches(rows, schema, lambda: arrange).withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an arranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut between characters, with digests of the result and of the text rebuilt from it."""
    arranged = infill_documents(read_table(spark, data_dir, "documents"))
    return arranged.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
