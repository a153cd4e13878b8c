"""Alignment of the tokens that two tokenizers cut the same text into.

Tokenizer A is a byte-level vocabulary, tokenizer B a SentencePiece model that puts a
space in front of a text; A gets the same space. Both lists of token ends are then
offsets into the same bytes. The ends of the shorter list are looked up in the longer one
by galloping: doubling steps, then a binary search within the last step. Ends found in
both cut the tokens into groups; how far the rank moves from one end to the next gives
the range of tokens that overlap.

Neither tokenizer joins a word to the space after it, so texts are cut there. Each
distinct piece of a run of texts is aligned once, all of them in the same array operations.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simguard.llm.pieces import SPACE, PieceEncoder, byte_level_encoder, byte_symbols, cut, text_runs
from simguard.llm.storage import save

# Other white space may be joined to the words around it, and a run of white space to the word behind it.
_CUTS = re.compile(f"(?<=[^{SPACE}])(?=[ \n])")
MOST_SENT_PAIRS = 4_000_000
SOME_LINKS = TEXT_BYTES = 1 << 20
MOST_REMEMBERED = 100_000


def gallop(ends: np.ndarray, others: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each of ``ends``, how many of the sorted ``others`` are below it; at least ``low`` are.

    All searches run side by side: steps double until they pass the end, then halve.
    """
    low, high, step = low.copy(), low.copy(), 1
    going = np.arange(len(ends))
    while len(going):
        high[going] = np.minimum(low[going] + step, len(others))
        going = going[(high[going] > low[going]) & (others[high[going] - 1] < ends[going])]
        low[going] = high[going]
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        below = others[middle] < ends[going]
        low[going[below]], high[going[~below]] = middle[below] + 1, middle[~below]
        going = going[low[going] < high[going]]
    return low


def overlaps(ends: np.ndarray, others: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last of the ``others`` that each token overlaps, and whether it ends where the last one does.

    Tokens are given by where they end in the same bytes; both lists have the same last end.
    """
    last = gallop(ends, others, low)
    same = others[last] == ends
    return np.concatenate([[0], (last + same)[:-1]]), last, same


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def link_type(tokens_a: int, tokens_b: int) -> str:
    """The smallest type that holds every pair of ids; there are very many links."""
    return "int" if tokens_a * tokens_b < 1 << 31 else "long"


class PairAligner:
    """Encodes pieces of text by both tokenizers and aligns the tokens."""

    def __init__(self, byte_level_json: str, sentence_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(byte_level_json)
        tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.encode_a = byte_level_encoder(tokenizer)
        self.encode_b = SentencePieceProcessor(model_proto=sentence_model)
        self.space = self.encode_b.piece_to_id("▁")
        of = {s: b for b, s in enumerate(byte_symbols())}
        tokens_a = [b""] * tokenizer.get_vocab_size()
        for token, i in json.loads(byte_level_json)["model"]["vocab"].items():
            tokens_a[i] = bytes(of[c] for c in token) if all(c in of for c in token) else b""
        tokens_b = []
        for i in range(self.encode_b.get_piece_size()):
            piece = self.encode_b.id_to_piece(i)
            tokens_b.append(bytes([int(piece[3:5], 16)]) if self.encode_b.is_byte(i) else piece.replace("▁", " ").encode())
        self.tokens = [pa.array(t, pa.large_binary()) for t in (tokens_a, tokens_b)]
        self.sizes = [np.array([len(x) for x in t]) for t in (tokens_a, tokens_b)]
        self.digits = pa.array([str(i) for i in range(max(len(tokens_a), len(tokens_b)))], pa.large_string())
        self.stride = len(tokens_b)
        self.code = np.int32 if link_type(len(tokens_a), len(tokens_b)) == "int" else np.int64
        self.encoder = PieceEncoder(self._encode, MOST_REMEMBERED)

    def _encode(self, pieces: list[str]) -> list[tuple[bytes, bytes]]:
        """The ids of both tokenizers for each piece, four bytes each."""
        out = []
        # B puts a space in front of every piece; where the piece has none, it is a token of its own.
        for piece, a, b in zip(pieces, self.encode_a(pieces), self.encode_b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)):
            if piece[0] != " ":
                b = b[1:]
            elif piece == " ":
                b = [self.space]
            out.append((array("i", a).tobytes(), array("i", b).tobytes()))
        return out

    def align(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array, pa.ListArray, np.ndarray]:
        """Aligns the distinct ones of ``pieces``.

        Returns (whether the tokens give the piece back, tokens of A, of B and groups) as
        rows, the groups' text, the links as A id * ``stride`` + B id, and each piece's place.
        """
        coded = pieces.dictionary_encode()
        values, places = self.encoder(coded)
        raw = coded.dictionary.cast(pa.large_binary())
        ids, good = [], np.ones(len(values), bool)
        for side in (0, 1):
            own = [v[side] for v in values]
            flat, at = np.frombuffer(b"".join(own), np.int32), _offsets(np.array([len(x) // 4 for x in own], np.int64))
            back = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(at), self.tokens[side].take(pa.array(flat))), pa.scalar(b"", pa.large_binary()))
            good &= pc.equal(back, raw).to_numpy(zero_copy_only=False)
            ids.append((flat, at))
        ids = [(flat[np.repeat(good, np.diff(at))], _offsets(np.diff(at) * good)) for flat, at in ids]
        ends = [np.cumsum(size[flat]) for size, (flat, _) in zip(self.sizes, ids)]
        short = int(len(ends[1]) < len(ends[0]))
        (flat, at), (other, other_at) = ids[short], ids[1 - short]
        if len(flat):
            first, last, same = overlaps(ends[short], ends[1 - short], np.repeat(other_at[:-1], np.diff(at)))
        else:
            first, last, same = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        n = last - first + 1
        begin = _offsets(n)
        pair = [np.repeat(flat, n).astype(np.int64), other[np.arange(begin[-1]) + np.repeat(first - begin[:-1], n)].astype(np.int64)]
        links = _lists(begin[at], pa.array((pair[short] * self.stride + pair[1 - short]).astype(self.code)))
        # A group ends where a token of each side does.
        own, others = (np.concatenate([[0], x[same] + 1]) for x in (np.arange(len(flat)), last))
        sides = [pc.binary_join(pa.LargeListArray.from_arrays(pa.array(cut_at), self.digits.take(pa.array(flat))), pa.scalar(",", pa.large_string()))
                 for cut_at, (flat, _) in zip((others, own) if short else (own, others), ids)]
        groups_at = _offsets(same)[at]
        text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(groups_at), pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))),
                              pa.scalar(";", pa.large_string()))
        return np.stack([good, np.diff(ids[0][1]), np.diff(ids[1][1]), np.diff(groups_at)]), text, links, places


def vocabulary_size(path: str) -> int:
    """The number of tokens of a vocabulary file, of either tokenizer."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size() if path.endswith(".json") else SentencePieceProcessor(model_file=path).get_piece_size()


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, sentence_model: bytes) -> PairAligner:
    """Kept by the Python worker, with the pieces that it has met."""
    return PairAligner(byte_level_json, sentence_model)


def align_texts(docs: DataFrame, byte_level_path: str, sentence_path: str, id_column: str = "doc_id", text_column: str = "text",
                digests: bool = False) -> DataFrame:
    """Each document's id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.

    ``groups`` lists the token ids of both sides (``a1,a2|b1;a3|b2,b3``), or its SHA-256
    with ``digests``; ``links`` holds every overlapping pair of tokens as A id * size of B + B id.
    Special tokens are plain text. Null and empty texts, and texts that the tokens of
    either side don't give back, have no tokens. Repeated and null ids are kept. Other
    columns are ignored, and an empty table gives an empty result.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(sentence_path, "rb") as b:
        texts = a.read(), b.read()
    sizes = vocabulary_size(byte_level_path), vocabulary_size(sentence_path)
    files = docs.sparkSession.sparkContext.broadcast(texts)  # vocabulary files, a few MB

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for first, texts in text_runs(batch.column(1), TEXT_BYTES):
                some = pc.greater(pc.binary_length(texts), 0)
                pieces, at = cut(pc.if_else(some, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())), texts),
                                 find=_CUTS.split)
                full = pc.greater(pc.binary_length(pieces), 0)
                at = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[at]
                counts, groups, links, places = aligner.align(pieces.filter(full))
                sums = [np.diff(_offsets(n[places])[at]) for n in counts]
                whole = sums[0] == np.diff(at)
                groups = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(at), groups.take(pa.array(places))), pa.scalar(";", pa.large_string())).to_pylist()
                groups = [x if ok else "" for x, ok in zip(groups, whole)]
                if digests:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                taken = links.take(pa.array(places))
                sizes = _offsets(taken.value_lengths().to_numpy())
                pairs, sizes = taken.flatten(), np.diff(sizes[at])
                if not whole.all():
                    pairs = pairs.filter(pa.array(np.repeat(whole, sizes)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(n * whole) for n in sums[1:]), pa.array(sizes * whole), pa.array(groups, pa.string()),
                     _lists(_offsets(sizes * whole), pairs)],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(aligned, f"id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<{link_type(*sizes)}>")
            .withColumnRenamed("id", id_column))


def _row_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SOME_LINKS`` links."""
    ends = np.cumsum(batch.column("links").value_lengths().to_numpy())
    first = 0
    while first < batch.num_rows:
        end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SOME_LINKS, side="right")))
        yield batch.slice(first, end - first)
        first = end


def pair_counts(aligned: DataFrame, stride: int) -> DataFrame:
    """(pair, n, best) for every linked pair: how many rows hold it, and the highest such number of its A id.

    A pair is A id * ``stride`` + B id.
    """

    def once_a_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (run for whole in batches for run in _row_runs(whole)):
            rows = np.repeat(np.arange(batch.num_rows), batch.column(0).value_lengths().to_numpy())
            pairs, code = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
            held = np.unique(code * batch.num_rows + rows) // max(batch.num_rows, 1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(np.bincount(held, minlength=len(pairs)))], names=["pair", "n"])

    counts = save(aligned.select("links").mapInArrow(once_a_row, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    a = F.floor(F.col("pair") / stride)
    best = counts.groupBy(a.alias("a")).agg(F.max("n").alias("best"))  # a row for each token of A
    return counts.withColumn("a", a).join(F.broadcast(best), "a").select("pair", "n", "best")


def add_link_counts(aligned: DataFrame, stride: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up the counts of a row's links; ``n_best`` is how many of them have
    the highest count of their A id. ``stride`` is the size of vocabulary B. The counts go
    to the tasks in parts of a bounded size.
    """
    counts = save(pair_counts(aligned, stride), "pair-counts")
    parts = 1 + counts.count() // MOST_SENT_PAIRS
    result = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(parts):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == k).orderBy("pair").toArrow()
        sent = aligned.sparkSession.sparkContext.broadcast((rows["pair"].to_numpy(), rows["n"].to_numpy(), (rows["n"].to_numpy() == rows["best"].to_numpy())))

        def add(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            pairs, n, best = sent.value
            for batch in (run for whole in batches for run in _row_runs(whole)):
                links = batch.column("links")
                distinct, code = np.unique(links.flatten().to_numpy(), return_inverse=True)
                place = np.minimum(np.searchsorted(pairs, distinct), max(len(pairs) - 1, 0))
                found = pairs[place] == distinct if len(pairs) else np.zeros(len(distinct), bool)
                ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
                for name, values in (("n_best", best), ("count_sum", n)):
                    own = (np.where(found, values[place], 0) if len(pairs) else np.zeros(len(distinct), np.int64)).astype(np.int64)[code]
                    sums = np.diff(np.concatenate([[0], np.cumsum(own)])[ends])
                    index = batch.schema.get_field_index(name)
                    batch = batch.set_column(index, name, pa.array(batch.column(index).to_numpy() + sums))
                yield batch

        result = result.mapInArrow(add, result.schema)
    return result.drop("links")


def document_alignment(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of the ``documents`` table.

    ``tokenizer_dir`` holds the vocabulary files and defaults to the folder TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = save(align_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), *paths, digests=True), "alignment")
    return add_link_counts(aligned, vocabulary_size(paths[1])).withColumnRenamed("groups", "groups_sha256")
