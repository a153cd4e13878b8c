"""Encoders against the tokenizers library, text by text, and the record format."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from simguard.llm.merge_automaton import arc_labels, decode_ids, encode_texts
from simguard.llm.record_files import frame, read_token_files, token_positions, unframe, write_token_files


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def made_up_texts():
    """Made-up texts with all kinds of white space, letters, marks, special tokens and long runs."""
    rnd = random.Random(3)
    spaces = [" "] * 30 + ["\n"] * 5 + ["  ", " \n", "\n ", "\n\n", "\t", " \t ", "\r\n", "\xa0", " \xa0", "　", "\x1c", "\x85", "   "]
    words = ["the", "The", "isn't", "I'LL", "don't!", "...", "naïve", "ΟΔΟΣ", "İstanbul", "日本語", "12345", "½", "é", "🙂🙂",
             "<|endoftext|>", "a<|startoftext|>b", "thandhering", "\x00", "ß", "Ǆ", "'s", "''", "_x_", "aaaa", "inininin"]
    texts = [None, "", " ", "\n", "  ", "a", " a", "a ", "a\n", "a  ", "x" * 3000, "ab" * 4000, "a\x00 b"]
    for _ in range(300):
        made = ["".join(rnd.choice("abcdefghinorstuäéßT") for _ in range(rnd.randrange(1, 14))) for _ in range(8)]
        texts.append("".join(rnd.choice(words + made) + rnd.choice(spaces) for _ in range(rnd.randrange(1, 40))))
    return texts


def test_automaton_encodes_and_decodes_as_the_library(spark):
    path, texts = vocabulary("word_bpe_49k.json"), made_up_texts()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_tokens"], r["ids"], r["decoded"]) for r in encode_texts(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)), repr(text)
    row = encode_texts(docs.where("doc_id = 20"), path, digests=True).first()
    assert row["ids"] == hashlib.sha256(got[20][1].encode()).hexdigest()


def test_record_files_hold_the_library_ids_in_order(spark):
    path, texts = vocabulary("byte_bpe_50k.json"), made_up_texts()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(5 * i - 40, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    index = write_token_files(docs, path)
    got = {r["id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in read_token_files(index).collect()}
    starts = {r["id"]: r["start"] for r in token_positions(index).collect()}
    total = 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[5 * i - 40] == ids, repr(text)
        assert starts[5 * i - 40] == total
        total += len(ids)
    assert write_token_files(docs.limit(0), path).count() == 0


def test_damaged_records_are_found():
    record = frame(b"some data")
    assert unframe(record) == b"some data"
    assert int.from_bytes(record[:8], "little") == 9 and zlib.crc32(b"some data") != int.from_bytes(record[-4:], "little")
    for at in range(len(record)):
        with pytest.raises(Exception):
            unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


def test_decoding_follows_the_ids():
    labels = arc_labels(open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read())
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids = [[320, 2368, 49406], [], [320, 2369]]
    lists = pa.array(ids, pa.large_list(pa.int32()))
    assert decode_ids(lists, labels).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in ids]
    with pytest.raises(Exception):
        decode_ids(pa.array([[10_000_000]], pa.large_list(pa.int32())), labels)
