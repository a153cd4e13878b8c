"""Near-duplicate groups by MinHash banding, exact verification and connected components.

1. Each text becomes the set of its five-word shingles. 288 universal hash functions
   give one minimum each; 48 bands of six minima are the keys under which two texts
   can meet. Two sets of similarity 0.75 miss each other in all bands once in 12,000
   cases, sets of 0.8 once in 1,900,000.
2. Texts with the same set are one node, so exact copies cost nothing further.
3. In each bucket one member is the hub: the one that meets most others over all its
   buckets. Every node is compared with the hub it meets most often. That joins a
   group of near copies by one comparison for each copy.
4. Members of buckets that still hold several components are compared with a few random
   others. This joins copies that differ more from the hub than from one another, again
   by a fixed number of comparisons for each.
5. What then is still apart in a bucket is compared across components by signature: in
   small buckets by a join, in large ones in blocks of a bounded size. A block also holds
   the full sets and gives only the links that join its components, so many texts that
   are alike but not linked make no table of pairs.
6. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.llm.components import connected_components
from simguard.llm.storage import save
from simguard.llm.words import mix, shingle_hashes, text_blocks, word_hashes

BANDS, ROWS = 48, 6
PERCENT = 75
# Of 256 signature bits, sets of similarity 0.75 differ in 32 on average, with a standard deviation of 5.3.
MOST_BITS = 60
RING_STEPS, RING_ROWS = 2, 1_000
# Of 288 minima, such sets share 216 on average, with a standard deviation of 7.3. Both limits are 5.3 deviations off.
LEAST_MARKS = 177
SMALL_BUCKET, BLOCK_ROWS, BLOCK_SHINGLES = 40, 1_000, 1_000_000
MOST_SENT_IDS = 1_000_000
SIGNATURE = ["s0", "s1", "s2", "s3"]
COMPARED = ["n_shingles", *SIGNATURE]


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of the universal hash functions, the same in every task."""
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    seeds = (seeds >> np.uint64(32)).astype(np.uint32)
    return seeds[::2] | np.uint32(1), seeds[1::2]


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of minima for each hash function, one column for each text."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    multipliers, offsets = _hash_functions()
    out = np.empty((len(multipliers), len(starts)), dtype=np.uint32)
    hashed = np.empty_like(x)
    for k, (a, b) in enumerate(zip(multipliers, offsets)):
        np.multiply(x, a, out=hashed)
        np.add(hashed, b, out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, raw, offsets in text_blocks(batch.column(1)):
            shingles, at = shingle_hashes(*word_hashes(raw, offsets))
            sizes = np.zeros(end - first, dtype=np.int64)
            digests = np.zeros((end - first, 2), dtype=np.int64)
            for i in np.flatnonzero(np.diff(at)):
                own = np.unique(shingles[at[i]:at[i + 1]])
                sizes[i] = len(own)
                digests[i] = np.frombuffer(hashlib.blake2b(own, digest_size=16).digest(), dtype=np.int64)
            full = np.flatnonzero(sizes)
            bands = np.zeros((end - first, BANDS), dtype=np.uint64)
            bits = np.zeros((end - first, 4), dtype=np.int64)
            marks = np.zeros((end - first, BANDS * ROWS), dtype=np.uint8)
            if len(full):
                minima = _minima(shingles, at[full])
                key = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), axis=1)
                for row in minima.reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
                bands[full] = key.T
                marks[full] = (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).T
                bits[full] = np.packbits(np.ascontiguousarray(marks[full, :256] & 1), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(sizes), pa.array(digests[:, 0]),
                 pa.array(digests[:, 1]), *(pa.array(bits[:, k]) for k in range(4)),
                 pa.array([m.tobytes() for m in marks], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, BANDS * (end - first) + 1, BANDS, dtype=np.int32),
                                          pa.array(bands.view(np.int64).ravel()))],
                names=["id", "n_shingles", "d0", "d1", *SIGNATURE, "marks", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, raw, offsets in text_blocks(batch.column(1)):
            shingles, at = shingle_hashes(*word_hashes(raw, offsets))
            sets = [np.unique(shingles[at[i]:at[i + 1]]).view(np.int64) for i in range(end - first)]
            sizes = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first),
                 pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(sets)))], names=["id", "shingles"])


def _candidate_sets(met: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, shingles) of every text that meets another one."""
    named = save(met.select("id").distinct(), "named")
    # A list of known size spares the texts a shuffle; beyond it, both sides are joined by id.
    if named.count() <= MOST_SENT_IDS:
        named = F.broadcast(named)
    return save(texts.join(named, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    # b differs from pair to pair, so its set travels; a may be the hub of very many.
    both = (pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return both.where(100 * F.col("common") >= PERCENT * union).select("a", "b")


def _hub_pairs(met: DataFrame) -> DataFrame:
    """For each node, the hub that it meets in most of its buckets."""
    reach = met.groupBy("id").agg(F.sum("n").alias("reach"))
    hubs = (met.join(reach, "id").groupBy("key")
            .agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("hub")))
    votes = met.join(hubs, "key").where("id != hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
    return votes.groupBy("id").agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("a")).select(
        "a", F.col("id").alias("b"))


def _may_be_linked() -> Column:
    """Whether the sizes of the sets a and b allow the similarity and few enough signature bits differ."""
    differing = sum((F.bit_count(F.col(f"{s}a").bitwiseXOR(F.col(f"{s}b"))) for s in SIGNATURE), F.lit(0))
    sizes = [F.col("n_shinglesa"), F.col("n_shinglesb")]
    return (100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes)) & (differing <= MOST_BITS)


def _open_buckets(met: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component, with the component of each."""
    placed = met.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return save(placed.join(several.select("key"), "key", "left_semi"), "open")


def _ring_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the next ones in a pseudo-random order, if they are in other components.

    Large buckets are cut at random into rings of about a thousand.
    """
    ring = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / RING_ROWS))
    within = Window.partitionBy("key", "ring").orderBy(F.xxhash64("id", "key"), "id")
    row = F.struct("id", "component", *COMPARED)
    pairs = members.withColumn("ring", ring).select(
        row.alias("x"), F.array(*[F.lead(row, k).over(within) for k in range(1, RING_STEPS + 1)]).alias("next")).select("x", F.explode("next").alias("y"))
    named = pairs.where("x.component != y.component").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), *[F.col(f"{side}.{s}").alias(f"{s}{x}") for side, x in (("x", "a"), ("y", "b")) for s in COMPARED])
    return named.where(_may_be_linked()).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _block_links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links between a block's rows and those of another (or the same) block, one for each two components they join.

    Rows that share enough minima are compared on their full sets at once, so that pairs which
    come close to the similarity without reaching it, however many, never leave the block. Two
    texts that meet in several buckets are compared only in that of their first common band.
    """
    left, right = (rows[rows["block"] == k] for k in (key[1], key[2]))
    marks = np.frombuffer(b"".join(right["marks"]), np.uint8).reshape(len(right), -1)
    ids, sizes, sets = (right[c].to_numpy() for c in ("id", "n_shingles", "shingles"))
    bands = np.array(right["bands"].tolist(), dtype=np.int64).reshape(len(right), -1)
    own_components, components = (side["component"].to_numpy(copy=True) for side in (left, right))
    found = []
    for i, (own, own_id, size, own_set, own_bands) in enumerate(
            zip(left["marks"], left["id"], left["n_shingles"], left["shingles"], left["bands"])):
        near = (np.count_nonzero(marks == np.frombuffer(own, np.uint8), axis=1) >= LEAST_MARKS) & (components != own_components[i])
        near &= 100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size)
        if key[1] == key[2]:
            near &= ids > own_id
        near = np.flatnonzero(near)
        near = near[own_bands[np.argmax(bands[near] == own_bands, axis=1)] == key[0]]
        if not len(near):
            continue
        # Sets are sorted as unsigned numbers.
        own_set, shingles = own_set.view(np.uint64), np.concatenate(sets[near]).view(np.uint64)
        place = np.minimum(np.searchsorted(own_set, shingles), size - 1)
        common = np.add.reduceat(own_set[place] == shingles, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        for k in near[100 * common >= PERCENT * (sizes[near] + size - common)]:
            if (joined := components[k]) != own_components[i]:
                found.append((min(own_id, ids[k]), max(own_id, ids[k])))
                for side in (own_components, components):
                    side[side == joined] = own_components[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs of a small bucket's members in different components whose signatures are close."""
    small = members.where(F.col("n") <= SMALL_BUCKET)
    left, right = (small.select("key", F.col("id").alias(x), F.col("component").alias(f"c{x}"), *[F.col(s).alias(f"{s}{x}") for s in COMPARED])
                   for x in "ab")
    return left.join(right, (left["key"] == right["key"]) & (F.col("ca") < F.col("cb")) & _may_be_linked()).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_bucket_links(members: DataFrame, marks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join all components of large buckets which any link joins."""
    large = members.where(F.col("n") > SMALL_BUCKET).select("key", "id", "component", "n")
    # The sets of long texts take more room, so their buckets are cut into more blocks.
    room = large.join(marks.select("id", "n_shingles"), "id").groupBy("key").agg(F.sum("n_shingles").alias("room"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("room") / BLOCK_SHINGLES))
    # Each row goes to the meetings of its block with every block of the bucket.
    placed = (large.join(room, "key").select("key", "id", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block"))
              .join(marks.drop("n_shingles"), "id").join(sets.withColumn("n_shingles", F.size("shingles").cast("long")), "id")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    return placed.groupBy("key", "i", "j").applyInPandas(_block_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of five-word shingles share at least 75 % of
    their union; ``component_id`` is the smallest id reachable over links, and the
    document with that id is the one kept. Null and empty texts have no shingles and
    are linked with nothing. Equal texts are always linked. Rows that repeat an id are
    returned as often as they come; rows without an id are left out. Other columns are
    ignored, an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = "id long, n_shingles long, d0 long, d1 long, s0 long, s1 long, s2 long, s3 long, marks binary, bands array<long>"
    signed = save(texts.mapInArrow(_signatures, schema), "signatures")
    full = signed.where("n_shingles > 0")
    nodes = save(full.groupBy("d0", "d1").agg(F.min("id").alias("node")), "nodes")

    # From here on, a node stands for all documents with its set.
    single = full.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    banded = single.select("id", F.explode(F.array_distinct("bands")).alias("key"))
    crowded = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = save(banded.join(crowded, "key"), "buckets")
    sets = _candidate_sets(met, texts)
    joined = save(connected_components(save(_confirmed(_hub_pairs(met), sets), "links")), "joined")
    members = _open_buckets(met.join(single.select("id", *COMPARED), "id"), joined)
    compared = save(_ring_pairs(members), "candidates")
    links = save(_confirmed(compared, sets), "links")
    if not links.isEmpty():
        joined = save(connected_components(joined.toDF("a", "b").union(links)), "joined")
        members = _open_buckets(members.drop("component"), joined)
    # What the first comparison has refuted is not looked at again.
    pairs = save(_small_bucket_pairs(members).join(compared, ["a", "b"], "left_anti"), "candidates")
    marks = single.select("id", "n_shingles", "marks", "bands")
    links = save(_confirmed(pairs, sets).union(_large_bucket_links(members, marks, sets)), "links")
    if not links.isEmpty():
        joined = save(connected_components(joined.toDF("a", "b").union(links)), "joined")

    named = nodes.join(joined, "node", "left").select("d0", "d1", F.coalesce("component", "node").alias("component"))
    return (signed.select("id", "n_shingles", "d0", "d1").join(named, ["d0", "d1"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
