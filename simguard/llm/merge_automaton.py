"""Byte-pair encoding by a tokenization automaton.

The automaton reads token labels and accepts exactly the sequences that byte-pair
encoding produces. It starts with the base symbols, any of which may follow any other.
Each merge (u, v) -> w then adds one gadget, in order of rank:

* a new state for w, with the arcs that v's state has at that moment;
* the arc v leaves u's state, as u followed by v is now always merged;
* every state with an arc u gets an arc w.

A word has one accepted path, so encoding follows the table of arcs along the word and
needs no merge loop. The full table has billions of cells; an arc is therefore worked
out from the gadgets that concern it when it is first asked for, and kept. Decoding
follows the ids and emits the labels of their arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simguard.llm.pieces import SPACE, PieceEncoder, byte_symbols, cut, joined, text_runs

WORD_END = "</w>"
# How the vocabulary's normalised text is split into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
MOST_ARCS = 1 << 19


class MergeAutomaton:
    """The automaton of a list of merges, over the tokens of ``vocabulary`` (token -> id)."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.rank = {(vocabulary[u], vocabulary[v]): k for k, (u, v) in enumerate(merges)}
        self.born = {vocabulary[u + v]: (k, vocabulary[u], vocabulary[v]) for k, (u, v) in enumerate(merges)}
        self.longest = max(map(len, vocabulary))
        self.opening = {token[:k] for token in vocabulary for k in range(1, len(token) + 1)}
        self.arcs: dict[int, bool] = {}

    def _arc_at(self, x: int, y: int, gadgets: int) -> bool:
        """Whether x's state has the arc y once the first ``gadgets`` merges are in."""
        while True:
            if self.rank.get((x, y), gadgets) < gadgets:
                return False
            born_x, born_y = self.born.get(x), self.born.get(y)
            if not born_x and not born_y:
                return True
            if not born_x or born_y and born_y[0] > born_x[0]:
                y, gadgets = born_y[1], born_y[0] + 1  # the arc came with the first part of y
            elif x == y:
                x, y, gadgets = born_x[2], born_x[1], born_x[0]
            else:
                x, gadgets = born_x[2], born_x[0]  # x's state was copied from that of its second part

    def arc(self, x: int, y: int) -> bool:
        """Whether token y may follow token x."""
        found = self.arcs.get(x << 32 | y)
        if found is None:
            if len(self.arcs) >= MOST_ARCS:
                self.arcs.clear()
            found = self.arcs[x << 32 | y] = self._arc_at(x, y, len(self.rank))
        return found

    def encode(self, symbols: str) -> list[str]:
        """The tokens of one word, given in byte symbols without its end mark."""
        ids, opening, size = self.ids, self.opening, len(symbols)
        last: list[tuple[int, int] | None] = [(-1, 0)] + [None] * size  # for each prefix, the last token of its path and where it starts
        for start in range(size):
            if last[start] is None:
                continue
            before = last[start][0]
            for end in range(start + 1, size):
                label = symbols[start:end]
                if label not in opening:
                    break
                token = ids.get(label)
                if token is not None and last[end] is None and (start == 0 or self.arc(before, token)):
                    last[end] = (token, start)
            if size - start <= self.longest:
                token = ids.get(symbols[start:] + WORD_END)
                if token is not None and (start == 0 or self.arc(before, token)):
                    last[size] = (token, start)
                    break
        tokens, end = [], size
        while end:
            start = last[end][1]
            tokens.append(symbols[start:end] + (WORD_END if end == size else ""))
            end = start
        return tokens[::-1]


class WordEncoder:
    """Encodes the text between white space as a vocabulary file of the ``tokenizers`` format describes it."""

    def __init__(self, tokenizer_json: str):
        data = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.automaton = MergeAutomaton(data["model"]["vocab"], [tuple(m) for m in data["model"]["merges"]])
        self.symbols = byte_symbols()

    def tokens(self, piece: str) -> list[str]:
        parts = self.splitter.split(piece) if self.splitter else [piece]
        out: list[str] = []
        for part in parts:
            if part in self.special:
                out.append(part)
                continue
            # Letter by letter: the lower case of a letter doesn't depend on those around it here.
            plain = part.lower() if part.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            for word in WORDS.findall(plain):
                out += self.automaton.encode("".join([self.symbols[b] for b in word.encode()]))
        return out

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, four bytes each."""
        ids = self.automaton.ids | self.special
        return [array("i", [ids[t] for t in self.tokens(piece)]).tobytes() for piece in pieces]


def arc_labels(tokenizer_json: str) -> pa.Array:
    """The label of every id of a vocabulary file, null for ids without one."""
    data = json.loads(tokenizer_json)
    ids = data["model"]["vocab"] | {t["content"]: t["id"] for t in data["added_tokens"]}
    labels: list[str | None] = [None] * (1 + max(ids.values(), default=-1))
    for label, i in ids.items():
        labels[i] = label
    return pa.array(labels, pa.large_string())


def decode_ids(ids: pa.LargeListArray, labels: pa.Array) -> pa.Array:
    """The texts of lists of ids: their labels joined by spaces, as the vocabulary defines no other decoder.

    An id that the vocabulary doesn't have is an error.
    """
    taken = labels.take(ids.flatten())
    if taken.null_count:
        raise ValueError("ids without a token")
    return pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, taken), pa.scalar(" ", pa.large_string()))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[PieceEncoder, pa.Array, pa.Array]:
    """An encoder of pieces and the label and digits of every id; kept by the Python worker."""
    labels = arc_labels(tokenizer_json)
    return PieceEncoder(WordEncoder(tokenizer_json).encode), labels, pa.array(map(str, range(len(labels))), pa.large_string())


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 digests: bool = False) -> DataFrame:
    """Each document's id, ``n_tokens``, ``ids`` and ``decoded`` text.

    ``ids`` are decimal and joined by single spaces; ``decoded`` is decoded from them. With
    ``digests`` both are given as lower-case hexadecimal SHA-256. Null counts as empty
    and has no tokens. Rows are independent: repeated ids and null ids are kept. Other
    columns are ignored, and an empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, labels, digits = _encoder(tokenizer.value)
        for batch in batches:
            for first, texts in text_runs(batch.column(1)):
                pieces, at = cut(texts)
                values, places = encoder(pc.utf8_trim(pieces, SPACE))
                data = joined(values, places, at, pa.large_binary(), b"")
                offsets = np.concatenate([[0], np.cumsum(pc.binary_length(data).to_numpy() // 4)])
                ids = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(data.to_pylist()), np.int32)))
                texts_of = [decode_ids(ids, digits), decode_ids(ids, labels)]
                if digests:
                    texts_of = [pa.array([hashlib.sha256(t.encode()).hexdigest() for t in c.to_pylist()], pa.string()) for c in texts_of]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(np.diff(offsets)), *(c.cast(pa.string()) for c in texts_of)],
                    names=["id", "n_tokens", "ids", "decoded"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(encode, "id long, n_tokens long, ids string, decoded string").withColumnRenamed("id", id_column))


def document_tokens(spark, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table; the results are given as digests.

    ``tokenizer_path`` defaults to the lower-case word vocabulary in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), path, digests=True)
    return coded.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
