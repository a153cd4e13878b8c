"""Short codes for embedding vectors: one codebook entry for each part of a vector.

A vector is cut into equal parts, and each part position has a codebook of its own,
fitted by Lloyd's algorithm. The parts live with the owner of their nearest entry:
tables are dealt by (position, entry, salt), the salt splitting entries that very many
parts share. In each round the owners sum up the parts that live with them, which gives
the new entries. A part then looks for its nearest new entry. Only parts that change
entry are sent on by the next shuffle; all others stay in the files they are in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.llm.storage import discard, save

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
OWNER_PARTS = 1_000_000
CHUNK = 8_192
MOST_SENT_LABELS = 1_000_000
MEMBERS = "position int, entry int, moved boolean, members array<long>"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the lowest of several, and its squared distance."""
    index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for first in range(0, len(parts), CHUNK):
        some = parts[first:first + CHUNK]
        squares = (entries ** 2).sum(axis=1) - 2 * (some @ entries.T)
        best = squares.argmin(axis=1)
        index[first:first + CHUNK] = best
        distance[first:first + CHUNK] = squares[np.arange(len(some)), best] + (some ** 2).sum(axis=1)
    return index, distance


def _integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled integer components as (vector, part, component)."""
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    return values.reshape(len(vectors), parts, -1)


def _members(found: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows of ``MEMBERS`` from (position, parts, entries, moved) groups: one row for each position, entry and flag."""
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    for position, parts, entries, moved in found:
        order = np.lexsort((moved, entries))
        entries, moved = entries[order], moved[order]
        new = np.flatnonzero(np.concatenate([[True], (entries[1:] != entries[:-1]) | (moved[1:] != moved[:-1])])) if len(order) else order
        sizes = np.diff(np.append(new, len(order))) * parts.shape[1]
        for column, values in zip(columns, (np.full(len(new), position), entries[new], moved[new], sizes, parts[order].ravel())):
            column.append(values)
    position, entry, moved, sizes, values = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))
    return pa.RecordBatch.from_arrays([pa.array(position.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(moved.astype(bool)), lists],
                                      names=["position", "entry", "moved", "members"])


def _dealt(members: DataFrame, salts: int) -> DataFrame:
    """The rows sent to the owners of their entries."""
    return members.repartition("position", "entry", F.pmod(F.xxhash64("members"), F.lit(salts)))


def _centres(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """New entries: the floor of the mean of the parts that live with each owner; an entry without parts stays."""
    positions, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions * entries, width + 1), np.int64)
        for batch in batches:
            owner = batch.column(0).to_numpy().astype(np.int64) * entries + batch.column(1).to_numpy()
            sizes = batch.column(3).value_lengths().to_numpy() // width
            parts = batch.column(3).flatten().to_numpy().reshape(-1, width)
            np.add.at(total, np.repeat(owner, sizes), np.column_stack([np.ones(len(parts), np.int64), parts]))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])

    # One row for each number in the codebooks, however many vectors there are.
    rows = members.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(positions * entries * (width + 1), np.int64)
    total[rows["cell"].to_numpy()] = rows["total"].to_numpy()
    total = total.reshape(positions, entries, width + 1)
    counts = total[:, :, :1]
    return np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), books)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position, entry, component) for a table (id, vector) of finite vectors of one length.

    They start as the parts of the vectors with the smallest ids. Fewer vectors than
    ``entries`` make smaller codebooks.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    books = _integers(first["vector"].combine_chunks(), parts).transpose(1, 0, 2)
    salts = 1 + vectors.count() // OWNER_PARTS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _integers(batch.column(0), parts)
            yield _members([(p, values[:, p], nearest(values[:, p], books[p])[0], np.ones(len(values), bool)) for p in range(parts)])

    def move(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).value_lengths().to_numpy() // books.shape[2]
            values = batch.column(3).flatten().to_numpy().reshape(-1, books.shape[2])
            position, entry = (np.repeat(batch.column(k).to_numpy(), sizes) for k in (0, 1))
            found = []
            for p in np.unique(position):
                own = position == p
                to = nearest(values[own], books[p])[0]
                found.append((p, values[own], to, to != entry[own]))
            yield _members(found)

    tables = [save(_dealt(vectors.select("vector").mapInArrow(place, MEMBERS), salts), "members")]
    members = tables[0]
    for k in range(rounds):
        books = _centres(members, books)
        if k + 1 < rounds:
            checked = save(members.mapInArrow(lambda batches, books=books: move(batches, books), MEMBERS), "members")
            arrived = save(_dealt(checked.where("moved"), salts), "members")
            members = checked.where("not moved").union(arrived)
            discard(*tables)
            tables = [checked, arrived]
    discard(*tables)
    return books


def _finite(vector: Column) -> Column:
    # NaN counts as larger than every number.
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def encode_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Fit codebooks and return each vector's id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components are scaled by 256 and rounded down. ``code`` holds two hexadecimal digits
    for each part, ``error`` the squared distances to the entries, ``label_error`` their
    sum over all vectors with the same label, null being one more label.

    Left out are null and empty vectors, those with a null, NaN or infinite component, and
    those of another length than the vector with the smallest id, which ``parts`` must
    divide. Repeated rows and ids count each time; null ids come last. Components should
    stay below 2**20, so that all sums fit 64 bits. Other columns are ignored, and a table
    without usable vectors gives an empty result.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label")).where(_finite(F.col("vector")))
    head = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector").alias("n")).first()
    length = head["n"] if head else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    books = fit_codebooks(rows.select("id", "vector"), parts, entries, rounds) if head else np.zeros((parts, 0, 1), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _integers(batch.column(1), parts)
            found = [nearest(values[:, p], books[p]) for p in range(parts)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = pa.array([digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), codes, pa.array(sum(d for _, d in found))],
                                             names=["id", "label", "code", "error"])

    types = dict(rows.dtypes)
    coded = save(rows.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error long"), "codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    if labels.count() <= MOST_SENT_LABELS:
        labels = F.broadcast(labels)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
