"""Exact duplicates by a cuckoo-filter index of live text digests.

The index is a table in hash segments. A segment holds the digests of the live texts
(one row each) and a cuckoo filter over them. A digest that the filter does not know
is new and goes in; a hit is verified against the stored digests of the segment, so
false positives of the filter cost a lookup and nothing else. Deleting the last copy
of a text takes its fingerprint out again. A filter that overflows is rebuilt at twice
its size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.llm.storage import save

SLOTS = 4
MOST_ROUNDS = 200
SEGMENT_DIGESTS = 50_000
LOOKUP_ROWS = 100_000
INDEX_SCHEMA = "segment int, digest binary, keep_id long, copies long, filter binary"


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four, each with one alternative bucket."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def _places(self, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint (never 0, which marks a free slot) and both buckets of each digest."""
        words = np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(len(digests), -1)
        prints = (words[:, 1] % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
        first = (words[:, 2] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, digests: list[bytes]) -> np.ndarray:
        prints, first, second = self._places(digests)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, digests: list[bytes]) -> bool:
        """Place all digests; False if the filter overflows, which leaves it to be rebuilt."""
        prints, here, other = self._places(digests)
        rng = np.random.default_rng(len(digests))
        for attempt in range(MOST_ROUNDS):
            # One fingerprint a bucket and round; the rest wait or try their other bucket.
            _, turn = np.unique(here, return_index=True)
            free = self.table[here[turn]] == 0
            fits = free.any(axis=1)
            slot = np.where(fits, free.argmax(axis=1), rng.integers(0, SLOTS, len(turn)))
            if attempt < 2 * SLOTS:
                turn, slot = turn[fits], slot[fits]
            evicted = self.table[here[turn], slot]
            self.table[here[turn], slot] = prints[turn]
            prints[turn] = evicted
            waiting = prints != 0
            prints, here = prints[waiting], here[waiting]
            if not len(prints):
                return True
            here = self._other(here, prints)
        return False

    def delete(self, digests: list[bytes]) -> None:
        """Take out one fingerprint of each digest, all of which must be in the filter."""
        for mark, *buckets in zip(*self._places(digests)):
            bucket, slot = next((b, s) for b in buckets for s in range(SLOTS) if self.table[b, s] == mark)
            self.table[bucket, slot] = 0


class Segment:
    """One segment of the index while it takes changes."""

    def __init__(self, stored: pd.DataFrame):
        keys = stored[stored["digest"].notna()]
        self.live = {d: [k, n] for d, k, n in zip(keys["digest"], keys["keep_id"], keys["copies"])}
        filters = stored["filter"].dropna()
        self.filter = CuckooFilter.from_bytes(filters.iloc[0]) if len(filters) else CuckooFilter.sized(64)

    def _add(self, new: list[bytes]) -> None:
        if new and not self.filter.insert(new):
            self.filter = CuckooFilter.sized(2 * len(self.live))
            while not self.filter.insert(list(self.live)):
                self.filter = CuckooFilter.sized(8 * len(self.filter.table))

    def insert(self, rows: pd.DataFrame) -> None:
        """Count copies of known digests and take in the others; ``rows`` names each digest once."""
        digests = list(rows["digest"])
        hits, new = self.filter.contains(digests), []
        for digest, hit, row_id, copies in zip(digests, hits, rows["id"], rows["copies"]):
            known = self.live.get(digest) if hit else None
            if known:
                known[0] = min(known[0], row_id)
                known[1] += copies
            else:
                self.live[digest] = [row_id, copies]
                new.append(digest)
        self._add(new)

    def delete(self, rows: pd.DataFrame) -> None:
        """Take copies away; a digest without any leaves the index. Unknown digests change nothing."""
        digests, gone = list(rows["digest"]), []
        for digest, hit, copies in zip(digests, self.filter.contains(digests), rows["copies"]):
            known = self.live.get(digest) if hit else None
            if known:
                known[1] -= copies
                if known[1] <= 0:
                    gone.append(digest)
                    del self.live[digest]
        if gone:
            self.filter.delete(gone)

    def rows(self, segment: int) -> pd.DataFrame:
        keys = pd.DataFrame([(segment, d, k, n, None) for d, (k, n) in self.live.items()],
                            columns=["segment", "digest", "keep_id", "copies", "filter"])
        head = pd.DataFrame([(segment, None, 0, 0, self.filter.table.tobytes())], columns=keys.columns)
        return pd.concat([head, keys.astype(object)])


def normalised_text(text: Column) -> Column:
    """The text with every run of white space turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, digest): the SHA-256 of each normalised text."""
    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.unhex(F.sha2(normalised_text(F.col(text_column)), 256)).alias("digest"))


def _copies_in_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each digest of a batch, so that a text with very many copies sends few rows on."""
    for batch in batches:
        yield batch.groupby("digest", as_index=False).agg(id=("id", "min"), copies=("id", "size"))


def new_index(digests: DataFrame, segment_digests: int = SEGMENT_DIGESTS) -> DataFrame:
    """An empty index with enough segments for the rows of ``digests``."""
    segments = max(1, -(-digests.count() // segment_digests))
    return digests.sparkSession.range(segments).selectExpr(
        "int(id) AS segment", "binary(null) AS digest", "bigint(0) AS keep_id", "bigint(0) AS copies",
        "binary(null) AS filter")


def _segment_of(digest: str, segments: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(segments)).cast("int")


def update_index(index: DataFrame, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The index after taking out the digests of ``deleted`` and taking in those of ``inserted``.

    Both are (id, digest) rows. ``keep_id`` of a digest is the smallest id that was
    inserted since the digest came in; ``copies`` counts the live rows.
    """
    segments = index.select("segment").distinct().count()
    changes = None
    for rows, sign in ((deleted, -1), (inserted, 1)):
        if rows is not None:
            part = (rows.select("id", "digest").where("id is not null")
                    .mapInPandas(_copies_in_batch, "digest binary, id long, copies long")
                    .withColumn("sign", F.lit(sign)))
            changes = part if changes is None else changes.union(part)
    if changes is None:
        return index
    changes = changes.withColumn("segment", _segment_of("digest", segments))

    def absorb(key, stored: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        segment = Segment(stored)
        for sign, apply in ((-1, segment.delete), (1, segment.insert)):
            own = changed[changed["sign"] == sign]
            if len(own):
                apply(own.groupby("digest", as_index=False).agg(id=("id", "min"), copies=("copies", "sum")))
        return segment.rows(int(key[0]))

    return save(index.groupBy("segment").cogroup(changes.groupBy("segment")).applyInPandas(absorb, INDEX_SCHEMA), "index")


def look_up(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, digest, keep_id, copies) of the (id, digest) rows of ``wanted`` whose text is live.

    Each row asks the filter of its segment, and the stored digests verify the hits. The
    rows of a busy segment are cut into parts that each meet a copy of the segment, so
    that a text with very many copies is spread over tasks.
    """
    placed = wanted.select("id", "digest", _segment_of("digest", index.select("segment").distinct().count()).alias("segment"))
    # One row for each segment.
    parts = placed.groupBy("segment").agg(F.ceil(F.count("*") / LOOKUP_ROWS).alias("parts"))
    asked = placed.join(F.broadcast(parts), "segment").select(
        "segment", "id", "digest", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    copied = index.join(F.broadcast(parts.toDF("segment", "copies_needed")), "segment").select(
        *index.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies_needed") - 1)).alias("part"))

    def find(stored: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        segment = Segment(stored)
        hits = rows[segment.filter.contains(list(rows["digest"]))] if len(rows) else rows
        found = [(i, d, *segment.live[d]) for i, d in zip(hits["id"], hits["digest"]) if d in segment.live]
        return pd.DataFrame(found, columns=["id", "digest", "keep_id", "copies"])

    return copied.groupBy("segment", "part").cogroup(asked.groupBy("segment", "part")).applyInPandas(
        find, "id long, digest binary, keep_id long, copies long")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they differ in white space only; null equals empty. The row
    with the smallest id of each group stays. Rows that repeat an id count as copies
    and come back as often as they came; rows without an id are left out. Other
    columns are ignored, and an empty table gives an empty result.
    """
    digests = save(text_digests(docs, id_column, text_column).where("id is not null"), "digests")
    return look_up(update_index(new_index(digests), digests), digests).select(
        F.col("id").alias(id_column), "keep_id", F.col("copies").alias("group_size"),
        (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark, data_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
