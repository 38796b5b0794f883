"""Near-duplicate documents: MinHash banding, Bayesian pruning, exact checks.

1. Every text becomes its set of five-word shingles. Texts with equal sets are
   one class from here on, so thousands of copies cost no more than one.
2. MinHash signatures are cut into bands. Classes that agree in a band are
   candidates. Within a band's bucket, each class is compared with one other
   (a star), never all with all.
3. A candidate's signatures are compared batch by batch. It is dropped as soon
   as the posterior probability of reaching the threshold, given the
   agreements so far, falls below a chosen miss probability.
4. Survivors are confirmed on their full shingle sets.
5. Buckets that the confirmed links leave in more than one group are compared
   across the groups in blocks of bounded size, so no link is lost to the stars.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.tables import map_batches, read_table
from churnlab.llm.words import NON_SPACE, hashed_words, mix, text_slices, utf8
from churnlab.session import stored

SHINGLE_WORDS = 5
HASHES = 120
BAND_MISS = 1e-4
BATCH_HASHES = 12
MISS_PROBABILITY = 1e-6
BLOCK_ROWS = 1024
_SLICE_BYTES = 4 << 20
_PLACES = np.random.default_rng(5).integers(1 << 62, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PERMUTE = np.random.default_rng(11).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray):
    """Sorted distinct 64-bit shingle hashes of each row's text.

    A text with fewer than five words has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes, bounds = hashed_words(data, offsets, NON_SPACE)
    n = len(hashes) - SHINGLE_WORDS + 1
    full = np.zeros(max(n, 0), np.uint64)
    for k, place in enumerate(_PLACES):
        full += hashes[k:k + len(full)] * place
    full = mix(full)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(full[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            few = np.sum(hashes[a:b] * _PLACES[:b - a], dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([few], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the permuted hashes over a non-empty set."""
    lowest = np.full(len(_PERMUTE), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        lowest = np.minimum(lowest, np.multiply.outer(_PERMUTE, shingles[at:at + 1024]).min(axis=1))
    return lowest


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands the hashes are cut into, and the hashes in each.

    Longer bands give fewer false candidates. They are as long as they can be
    while a pair at the threshold shares no band with a chance of at most
    ``BAND_MISS``, which holds from 8 percent up.
    """
    rows = 1
    while rows < HASHES and (1 - (percent / 100) ** (rows + 1)) ** (HASHES // (rows + 1)) <= BAND_MISS:
        rows += 1
    return HASHES // rows, rows


def _sketches(texts: DataFrame, percent: int) -> DataFrame:
    """Set size, set fingerprint, signature and band keys of each text."""
    n_bands, rows = band_shape(percent)

    def sketch(batch):
        data, offsets = utf8(batch.column(1))
        sizes, one, two, signatures, keys = [], [], [], [], []
        bands = np.arange(n_bands, dtype=np.uint64)
        for top, bottom in text_slices(data, offsets, _SLICE_BYTES):
            part = offsets[top:bottom + 1]
            for shingles in shingle_sets(data[part[0]:part[-1]], part - part[0]):
                sizes.append(len(shingles))
                one.append(np.sum(shingles, dtype=np.uint64))
                two.append(np.sum(mix(shingles + np.uint64(1)), dtype=np.uint64))
                if len(shingles):
                    lowest = signature(shingles)
                    signatures.append((mix(lowest) >> np.uint64(48)).astype("<u2").tobytes())
                    mixed = mix(lowest[:n_bands * rows].reshape(n_bands, rows) + np.arange(rows, dtype=np.uint64))
                    keys.append(mix(mixed.sum(axis=1, dtype=np.uint64) + bands).astype(np.int64))
                else:
                    signatures.append(None)
                    keys.append(None)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).astype(np.int64)),
             pa.array(np.array(two, np.uint64).astype(np.int64)), pa.array(signatures, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))],
            ["id", "size", "one", "two", "signature", "keys"])

    return map_batches(texts, "id long, size long, one long, two long, signature binary, keys array<long>", lambda: sketch)


def fewest_agreements(threshold: float, miss: float) -> list[tuple[int, int]]:
    """After each batch: hashes compared, and agreements needed to go on.

    With a uniform prior on the similarity, ``m`` agreements in ``n`` hashes
    leave a posterior Beta(m + 1, n - m + 1); its mass above the threshold is
    a binomial sum. Fewer agreements than returned leave less than ``miss``.
    """
    needed = []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def _alike(left: np.ndarray, right: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """Rows whose signatures are not ruled out, compared batch by batch."""
    rows, agreed, done = np.arange(len(left)), np.zeros(len(left), int), 0
    for n, least in needed:
        agreed = agreed + np.count_nonzero(left[rows, done:n] == right[rows, done:n], axis=1)
        going = agreed >= least
        rows, agreed, done = rows[going], agreed[going], n
    return rows


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), HASHES)


def _prune(pairs: DataFrame, classes: DataFrame, needed: list[tuple[int, int]]) -> DataFrame:
    signatures = classes.select("id", "signature")
    rows = (pairs.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b").select("a", "b", "sa", "sb"))

    def test(batch):
        kept = _alike(_matrix(batch.column(2)), _matrix(batch.column(3)), needed)
        return batch.select(["a", "b"]).take(pa.array(kept))

    return map_batches(rows, "a long, b long", lambda: test)


def _shingle_table(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the texts with the wanted ids, and of few others.

    Moving every text to join it with the wanted ids would cost more than all
    other steps. Instead the ids' hashes are marked in a bitmap of fixed size
    (4 MB), which is small enough to send everywhere, and texts are filtered by
    it where they are read.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(1 << 25))
    marks = (wanted.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")))
    place = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_marked = (F.bitmap_bucket_number(spot) == F.col("part")) & (F.floor(byte / F.pow(F.lit(2.0), place % 8)) % 2 == 1)
    rows = texts.join(F.broadcast(marks), is_marked, "left_semi")

    def sets(batch):
        data, offsets = utf8(batch.column(1))
        found = []
        for top, bottom in text_slices(data, offsets, _SLICE_BYTES):
            part = offsets[top:bottom + 1]
            found += [x.tobytes() for x in shingle_sets(data[part[0]:part[-1]], part - part[0])]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    return stored(map_batches(rows, "id long, shingles binary", lambda: sets), "shingles")


def _overlap(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _confirm(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Keep pairs whose full shingle sets reach the threshold."""
    rows = pairs.join(shingles.toDF("a", "sa"), "a").join(shingles.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")

    def test(batch):
        kept = [_overlap(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent)
                for pair in zip(batch.column(2), batch.column(3))]
        return batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return map_batches(rows, "a long, b long", lambda: test)


def _across_groups(buckets: DataFrame, classes: DataFrame, groups: DataFrame, shingles: DataFrame,
                   needed: list[tuple[int, int]], percent: int) -> DataFrame:
    """Links between different groups that share a bucket.

    Members outside a bucket's largest group are compared with all members,
    in blocks: the smaller groups are cut into ``i`` blocks and the whole
    bucket into ``j``, and each pair of blocks is one unit of work. A pair is
    compared in the first band it shares, and a member needs one confirmed link
    to each other group of a block, not all of them.
    """
    member = (buckets.join(groups.toDF("id", "component"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    share = member.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = (share.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"))
             .filter("most.n < n")
             .select("key", F.col("most.component").alias("main"), F.ceil((F.col("n") - F.col("most.n")) / BLOCK_ROWS).alias("i"),
                     F.ceil(F.col("n") / BLOCK_ROWS).alias("j")))
    rows = member.join(mixed, "key")
    spot = F.xxhash64("id", "key")
    left = (rows.filter("component <> main")
            .select("key", F.pmod(spot, "i").alias("i"), F.explode(F.sequence(F.lit(0), F.col("j") - 1)).alias("j"),
                    F.lit(0).alias("side"), "id", "component"))
    right = rows.select("key", F.explode(F.sequence(F.lit(0), F.col("i") - 1)).alias("i"), F.pmod(spot, "j").alias("j"),
                        F.lit(1).alias("side"), "id", "component")
    blocks = (left.union(right).withColumn("block", F.xxhash64("key", "i", "j"))
              .join(classes.select("id", "signature", "keys"), "id").join(shingles, "id")
              .repartition("block").sortWithinPartitions("block", "side")
              .select("block", "side", "key", "id", "component", "signature", "keys", "shingles"))

    def links(table: pa.Table):
        side, key, ids, group = (table[n].to_numpy() for n in ("side", "key", "id", "component"))
        signatures = _matrix(table["signature"].combine_chunks())
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
        middle = int(np.searchsorted(side, 1))
        for x in range(middle):
            other = middle + np.flatnonzero(group[middle:] != group[x])
            first = keys[other, (keys[other] == keys[x]).argmax(axis=1)]
            other = other[first == key[x]]
            linked = set()
            for y in other[_alike(np.broadcast_to(signatures[x], (len(other), HASHES)), signatures[other], needed)]:
                if group[y] not in linked and _overlap(sets[x], sets[y], percent):
                    linked.add(group[y])
                    yield min(ids[x], ids[y]), max(ids[x], ids[y])

    def compare(batches):
        rest = None
        for batch in _with_end(batches):
            parts = [x for x in (rest, batch) if x is not None]
            if not parts:
                continue
            table = pa.Table.from_batches(parts)
            key = table["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            if batch is not None:  # the last block may go on in the next batch
                rest = table.slice(cuts[-2]).combine_chunks().to_batches()[0]
                cuts.pop()
            found = [pair for a, b in zip(cuts[:-1], cuts[1:]) for pair in links(table.slice(a, b - a))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return blocks.mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches):
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                          miss: float = MISS_PROBABILITY) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by ``percent``.

    Words are separated by ASCII white space, A-Z folded. Two documents are
    linked if ``100 * |common| >= percent * |union|``; groups are the
    connected components of all links. Returns per input row ``id_col``
    (a bigint), ``n_shingles`` and ``component_id`` (the group's smallest id,
    its own without links). Null, empty and blank texts have no shingles and
    are linked with nothing. Ids should be unique; rows that repeat an id
    belong to one group only if their texts say so.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, percent), "sketches")
    same = ["size", "one", "two"]
    sets = sketches.filter("size > 0")
    classes = stored(sets.groupBy(*same).agg(F.min(F.struct("id", "signature", "keys")).alias("c"))
                     .select(*same, "c.*"), "classes")
    buckets = classes.select("id", F.explode("keys").alias("key"))
    order = F.xxhash64("id", "key")
    shared = (buckets.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(order.alias("o"), "id")).alias("hub"))
              .filter("n > 1"))
    buckets = stored(buckets.join(shared, "key").select("key", "id", "n", F.col("hub.id").alias("hub")), "buckets")
    needed = fewest_agreements(percent / 100, miss)
    stars = buckets.filter("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    pairs = stored(_prune(stars, classes, needed), "pairs")
    crowded = buckets.filter("n > 2").select("key", "id")
    shingles = _shingle_table(texts, pairs.select("a").union(pairs.select("b")).union(crowded.select("id")).toDF("id"))
    links = stored(_confirm(pairs, shingles, percent), "links")
    groups = stored(connected_components(links), "groups")
    more = _across_groups(crowded, classes, groups, shingles, needed, percent)
    groups = stored(connected_components(links.union(more)), "groups")
    of_class = (classes.select(*same, "id").join(groups.toDF("id", "component"), "id", "left")
                .select(*same, F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", *same).join(of_class, same, "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
