"""Text encoding by distinct pieces.

Tokenizers treat the pieces between white space independently, and a corpus repeats
most of them. A batch of texts is cut into pieces, each distinct piece is encoded once
and remembered for later batches, and the results are put together again by Arrow.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_REMEMBERED = 300_000
LONGEST_REMEMBERED = 100
BLOCK_BYTES = 1 << 21

# White space as Unicode defines it; \s would also take the separators 1C to 1F.
SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# A run of white space leaves its last character to the word that follows if that is a space.
_PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
# Texts in which single spaces and newlines are the only white space are cut in front of each of them.
_UNUSUAL = f"[{SPACE.replace(' ', '', 1).replace(chr(10), '')}]|[ \n][ \n]"
# Marks that a byte-level vocabulary takes together; an apostrophe may start a piece of its own.
_MARKS = punctuation.replace("'", "")


def text_runs(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first, texts) runs of about ``limit`` bytes; null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, pc.fill_null(texts.slice(first, end - first), "").cast(pa.large_string())
        first = end


def cut(texts: pa.Array, special: tuple[str, ...] = (), find: Callable[[str], list[str]] = _PIECES.findall) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts in order, each with the white space in front of it, and the texts' offsets in them.

    ``special`` strings, which must not hold white space, are pieces of their own, and a text ends in front of them.
    ``find`` gives the pieces of texts with other white space than single spaces and newlines.
    """
    unusual = pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False)
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n")
    for string in ("\x00", *special):
        unusual |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
    if unusual.any():
        lists = pc.split_pattern(pc.if_else(pa.array(unusual), pa.scalar("", pa.large_string()), marked), "\x00").to_pylist()
        for i in np.flatnonzero(unusual):
            text = texts[int(i)].as_py()
            parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text) if special else [text]
            lists[i] = [p for part in parts for p in ([part] if part in special else find(part))]
        lists = pa.array(lists, pa.list_(pa.large_string()))
    else:
        lists = pc.split_pattern(marked, "\x00")
    return lists.flatten(), np.asarray(lists.offsets) - lists.offsets[0].as_py()


class PieceEncoder:
    """Encodes pieces by ``encode_all`` (a function of a list of distinct pieces) and remembers the results.

    What it remembers is bounded in number and length, as Python workers outlive their tasks. Half of it at a time makes
    room, except for pieces that have come again since.
    """

    def __init__(self, encode_all: Callable[[list[str]], list], most: int = MOST_REMEMBERED):
        self.encode_all = encode_all
        self.most = most
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def __call__(self, pieces: pa.Array) -> tuple[list, np.ndarray]:
        """The results of the distinct pieces, and each piece's place among them."""
        coded = pieces if isinstance(pieces, pa.DictionaryArray) else pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        results = list(map(self.known.get, distinct))
        missing = [i for i, found in enumerate(results) if found is None]
        new = []
        for i in missing:
            found = results[i] = self.older.get(distinct[i])
            if found is None:
                new.append(i)
            else:
                self.known[distinct[i]] = found
        for i, result in zip(new, self.encode_all([distinct[i] for i in new]) if new else []):
            results[i] = result
            if len(distinct[i]) <= LONGEST_REMEMBERED:
                self.known[distinct[i]] = result
        if len(self.known) > self.most // 2:
            self.known, self.older = {}, self.known
        return results, coded.indices.to_numpy(zero_copy_only=False)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on in byte order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def byte_level_encoder(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Token ids of pieces by a byte-level vocabulary of the ``tokenizers`` library.

    Most pieces are a word and perhaps some marks after it, which the vocabulary's own split would part in the same way.
    They go straight to its merges, which takes half the time.
    """
    merge, symbols = tokenizer.model.tokenize, {b: s for b, s in enumerate(byte_symbols())}
    space = symbols[32]

    def ids(part: str) -> list[int]:
        return [t.id for t in merge(part.encode().decode("latin-1").translate(symbols))]

    marks = lru_cache(maxsize=10_000)(ids)

    def encode_all(pieces: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        others = []
        for piece in pieces:
            word = piece.rstrip(_MARKS)
            letters = word[1:] if word[:1] == " " else word
            # Letters up to U+024F are letters in every version of Unicode.
            if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
                found = [t.id for t in merge(space + letters if word[0] == " " else word)] if letters.isascii() else ids(word)
                out.append(found + marks(piece[len(word):]) if len(word) < len(piece) else found)
            else:
                others.append(len(out))
                out.append([])
        for first in range(0, len(others), 20_000):
            some = others[first:first + 20_000]
            for i, found in zip(some, tokenizer.encode_batch_fast([pieces[i] for i in some], add_special_tokens=False)):
                out[i] = found.ids
        return out

    return encode_all


def joined(values: list, places: np.ndarray, offsets: np.ndarray, kind: pa.DataType, separator: str | bytes) -> pa.Array:
    """For each text, the values of its pieces joined by ``separator``."""
    taken = pa.array(values, kind).take(pa.array(places))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), taken), pa.scalar(separator, kind))
