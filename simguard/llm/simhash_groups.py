"""Near-duplicate groups by 64-bit SimHash fingerprints.

Two fingerprints are linked when few of their bits differ. Candidates come from an
embedding in which distance can only shrink: each segment of two bits is replaced by the
number of its set bits. The Manhattan distance of these counts is at most the number of
differing bits.

With four differing bits allowed, the counts of one half of the segments are at most two
apart in all. A fingerprint therefore visits, for each half, its own cell in the grid of
counts and every cell one step away; two fingerprints within two steps meet in a cell.
All that meet are compared bit by bit. Cells with very many visitors are cut into blocks,
and every pair of blocks is compared by a task of its own.

Of the links in a cell only those are returned that join something new, so a group of
near copies makes as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simguard.llm.components import connected_components
from simguard.llm.pieces import text_runs
from simguard.llm.storage import save

SHINGLE_WORDS, SEED = 4, 42
MOST_BITS = 4
SOME_SHINGLES = 1 << 16
SEGMENTS = 16  # in each half
BLOCK_ROWS = 1 << 14
MOST_SENT_NODES = 1_000_000

_BYTE_LANES = np.arange(8, dtype=np.uint64)
_LOW_BITS = np.uint64(0x0101010101010101)
_EVEN_BITS = np.uint64(0x5555555555555555)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, from the lowest bit on."""
    total = np.zeros((8, 8), np.int64)
    for first in range(0, len(hashes), 255):  # a byte holds counts up to 255
        lanes = ((hashes[first:first + 255, None] >> _BYTE_LANES) & _LOW_BITS).sum(axis=0, dtype=np.uint64)
        total += lanes.view(np.uint8).reshape(8, 8)
    return total.T.ravel()


def fingerprint(text: str) -> int:
    """The fingerprint of a whole text; 0 if it has no words."""
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - SHINGLE_WORDS + 1)]
    ends = ends[SHINGLE_WORDS - 1:] if len(words) >= SHINGLE_WORDS else ends[-1:]
    counts = np.zeros(64, np.int64)
    for first in range(0, len(starts), SOME_SHINGLES):
        places = zip(starts[first:first + SOME_SHINGLES].tolist(), (ends[first:first + SOME_SHINGLES] - 1).tolist())
        counts += _bit_counts(np.array([digest(joined[a:b], SEED) for a, b in places], np.uint64))
    return sum(1 << int(k) for k in np.flatnonzero(2 * counts > len(starts)))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_runs(batch.column(1)):
            found = np.array([fingerprint(t.as_py()) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(found.view(np.int64))], names=["id", "fingerprint"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, fingerprint) for every cell that a fingerprint visits."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        counts = (prints & _EVEN_BITS) + ((prints >> np.uint64(1)) & _EVEN_BITS)
        for half in (0, 1):
            own = (counts >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).view(np.int64)
            visited = [own], [prints]
            for k in range(SEGMENTS):
                count = own >> 2 * k & 3
                for there, step in ((count < 2, 1), (count > 0, -1)):
                    visited[0].append(own[there] + (step << 2 * k))
                    visited[1].append(prints[there])
            cells, who = map(np.concatenate, visited)
            yield pa.RecordBatch.from_arrays([pa.array(cells + (half << 32)), pa.array(who.view(np.int64))], names=["cell", "fingerprint"])


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after linking a[i] with b[i]; each label is the smallest index of its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _links(cells: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of each cell which can be joined; rows are sorted by cell."""
    distinct, who = np.unique(prints, return_inverse=True)
    labels = np.arange(len(distinct))
    found: tuple[list, list] = ([], [])
    step, left = 1, np.flatnonzero(cells[1:] == cells[:-1])
    while len(left):
        near = np.bitwise_count(prints[left] ^ prints[left + step]) <= MOST_BITS
        a, b = who[left[near]], who[left[near] + step]
        new = labels[a] != labels[b]
        if new.any():
            found[0].append(distinct[a[new]])
            found[1].append(distinct[b[new]])
            labels = _join(labels, a[new], b[new])
        step += 1
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(found[0] or empty), np.concatenate(found[1] or empty)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) links among the rows (cell, fingerprint), which come sorted by cell."""
    cells, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def linked(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in _links(cells, prints)], names=["a", "b"])

    for batch in batches:
        cells = np.concatenate([cells, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on in the next batch
        if whole:
            yield linked(cells[:whole], prints[:whole])
            cells, prints = cells[whole:], prints[whole:]
    yield linked(cells, prints)


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """(a, b) links that connect all fingerprints reachable from one another.

    ``nodes`` has one column of distinct fingerprints.
    """
    visits = nodes.mapInArrow(_cells, "cell long, fingerprint long")
    # A cell counts as crowded from BLOCK_ROWS visitors on, so the list is that much shorter than the visits.
    crowded = visits.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    # Each row goes to the meetings of its block with every block of the cell.
    meetings = F.when(F.col("n").isNull(), F.array(F.col("cell"))).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other))))
    dealt = visits.join(crowded, "cell", "left").select(F.explode(meetings).alias("cell"), "fingerprint")
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compared, "a long, b long")


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, ``fingerprint`` and ``component_id``.

    A bit of the fingerprint is set if it is set in over half the hashes of the text's
    four-word shingles, repeats included. Texts whose fingerprints differ in at most four
    bits are linked, and ``component_id`` is the smallest id reachable over links. Null
    and empty texts have fingerprint zero and are linked like any other. Rows that repeat
    an id are returned as often as they come; rows without an id are left out. Other
    columns are ignored, an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    printed = save(texts.mapInArrow(_fingerprints, "id long, fingerprint long"), "fingerprints")
    nodes = save(printed.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")), "nodes")
    joined = connected_components(save(fingerprint_links(nodes.select("fingerprint")), "links")).withColumnRenamed("node", "fingerprint")
    placed = save(nodes.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "placed")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("n").alias("size"))
    # A document alone in its group needs no look-up.
    named = save(placed.join(least.where("size > 1"), "component").select("fingerprint", "component_id"), "named")
    if named.count() <= MOST_SENT_NODES:
        named = F.broadcast(named)
    return printed.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"))


def document_simhashes(spark, data_dir: str) -> DataFrame:
    """SimHash groups of the ``documents`` table."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
