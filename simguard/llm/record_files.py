"""Token sequences in length-delimited binary record files with a separate offset index.

A record is, in little-endian order:

    uint64  length of the data in bytes
    uint32  masked CRC-32 of the length
    bytes   the token ids, two bytes each (four if the vocabulary needs them)
    uint32  masked CRC-32 of the data

Masking rotates a checksum right by 15 bits and adds A282EAD8 (hex), so that files that
hold checksums keep sound ones. The index, a Parquet table, names the file, offset and
length of each record; a training job can shuffle its rows and read records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simguard.llm.pieces import PieceEncoder, byte_level_encoder, cut, joined, text_runs
from simguard.llm.storage import new_path, save

END_ID = 2
HEAD, TAIL = struct.Struct("<QI"), struct.Struct("<I")
INDEX_SCHEMA = "id long, part int, file string, offset long, length long, n_tokens long, before long, width int"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(data))
    return length + TAIL.pack(masked_checksum(length)) + data + TAIL.pack(masked_checksum(data))


def unframe(record: bytes) -> bytes:
    """The data of one record; ValueError if it is damaged."""
    length, check = HEAD.unpack_from(record)
    data = record[HEAD.size:HEAD.size + length]
    if (masked_checksum(record[:8]) != check or len(data) != length
            or TAIL.unpack_from(record, HEAD.size + length)[0] != masked_checksum(data)):
        raise ValueError("damaged record")
    return data


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[PieceEncoder, int, tuple[str, ...]]:
    """An encoder of pieces to id bytes, the bytes for each id and the special tokens; kept by the Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4

    encode = byte_level_encoder(tokenizer)

    def encode_all(pieces: list[str]) -> list[bytes]:
        return [np.array(ids, dtype=f"<u{width}").tobytes() for ids in encode(pieces)]

    return PieceEncoder(encode_all), width, tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, write record files in ascending id order and return their index.

    Each file holds a range of ids; a task writes it under a name of its own and reports
    the name in its index rows, so a repeated task can't disturb an earlier one. Null
    counts as empty; such a text has the end id only. Rows without an id are left out,
    other columns are ignored, and an empty table writes no records.
    """
    spark = docs.sparkSession
    folder = folder or new_path(spark, "records")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())  # a vocabulary file, a few MB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width, special = _encoder(tokenizer.value)
        end = end_id.to_bytes(width, "little")
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.records"
        offset = before = 0
        with store.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                for first, texts in text_runs(batch.column(1)):
                    pieces, at = cut(texts, special)
                    values, places = encoder(pieces)
                    rows = []
                    for data in joined(values, places, at, pa.binary(), b"").to_pylist():
                        record, n = frame(data + end), len(data) // width + 1
                        out.write(record)
                        rows.append((part, name, offset, len(record), n, before, width))
                        offset, before = offset + len(record), before + n
                    columns = [pa.array(c) for c in zip(*rows)]
                    columns[0], columns[6] = columns[0].cast(pa.int32()), columns[6].cast(pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(rows)), *columns],
                        names=["id", "part", "file", "offset", "length", "n_tokens", "before", "width"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = texts.repartitionByRange(parts, "id").sortWithinPartitions("id")
    return save(ranged.mapInArrow(write, INDEX_SCHEMA).withColumn("folder", F.lit(folder)), "record-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """(id, tokens) for the rows of an index, each read from its file at its offset and checked."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (folder, name), rows in batch.groupby(["folder", "file"], sort=False):
                store, base = fs.FileSystem.from_uri(folder)
                with store.open_input_file(f"{base}/{name}") as file:
                    for first in range(0, len(rows), 500):
                        some = rows.iloc[first:first + 500]
                        yield pd.DataFrame({"id": some["id"], "tokens": [
                            np.frombuffer(unframe(file.read_at(n, at)), dtype=f"<u{w}").astype("<u4").tobytes()
                            for n, at, w in zip(some["length"], some["offset"], some["width"])]})

    return index.mapInPandas(read, "id long, tokens binary")


def token_positions(index: DataFrame) -> DataFrame:
    """The index with ``start``: the number of ids in all records before, over all files."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, however large the files are.
    starts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return index.join(F.broadcast(starts), "part").withColumn("start", F.col("first") + F.col("before")).drop("first")


def document_records(spark, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ``documents`` table as record files and describe each document from what they hold.

    ``tokenizer_path`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    stored = read_token_files(index).select(
        "id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
    return token_positions(index).select("id", "start").join(stored, "id").select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
