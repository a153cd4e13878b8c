"""Token alignment against an alignment of whole texts, token by token."""

import hashlib
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from simguard.llm.pieces import byte_symbols
from simguard.llm.token_alignment import add_link_counts, align_texts, gallop
from tests.llm.test_tokens import made_up_texts, vocabulary


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends))


def test_gallop_counts_what_is_below():
    others = np.array([2, 3, 5, 8, 13, 21, 34, 55])
    ends = np.array([0, 2, 4, 5, 14, 55, 99])
    assert gallop(ends, others, np.zeros(7, np.int64)).tolist() == np.searchsorted(others, ends).tolist()
    assert gallop(ends[4:], others, np.array([3, 7, 8])).tolist() == [5, 7, 8]
    assert not len(gallop(ends[:0], others, others[:0]))


def test_alignment_matches_whole_texts(spark):
    path_a, path_b = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    of = {s: k for k, s in enumerate(byte_symbols())}
    # Made-up texts; the last ones hold what tokenizer B reads as a space, and marks that look like its tokens.
    texts = [*made_up_texts(), "a▁b", "<0x41> </s> <s>", "▁", "the end \n", "\n\nthe end"]
    want, links_of = {}, {}
    for i, text in enumerate(texts):
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts_a = [bytes(of[c] for c in a.id_to_token(x)) for x in ids_a]
        parts_b = [bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode() for x in ids_b]
        if not text or b"".join(parts_a) != (" " + text).encode() or b"".join(parts_b) != (" " + text).encode():
            want[i], links_of[i] = (0, 0, 0, 0, ""), []
            continue
        spans_a, spans_b = spans(parts_a), spans(parts_b)
        common = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = ["|".join(",".join(str(x) for x, (_, end) in zip(ids, at) if start < end <= stop) for ids, at in ((ids_a, spans_a), (ids_b, spans_b)))
                  for start, stop in zip([0, *common], common)] if len(text) < 500 else None
        first, links = 0, []
        for x, (start, end) in zip(ids_a, spans_a):
            while spans_b[first][1] <= start:
                first += 1
            k = first
            while k < len(ids_b) and spans_b[k][0] < end:
                links.append((x, ids_b[k]))
                k += 1
        want[i], links_of[i] = (len(ids_a), len(ids_b), len(common), len(links), groups and ";".join(groups)), links
    assert sum(not w[0] for w in want.values()) == 4  # null, empty and the two with U+2581
    held = Counter(pair for links in links_of.values() for pair in set(links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    aligned = align_texts(docs, path_a, path_b)
    for r in add_link_counts(aligned, b.get_piece_size()).collect():
        i, links = r["doc_id"], links_of[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == want[i][:4], repr(texts[i])
        assert want[i][4] is None or r["groups"] == want[i][4]
        assert (r["n_best"], r["count_sum"]) == (sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links))
    row = align_texts(docs.where("doc_id = 20"), path_a, path_b, digests=True).first()
    assert row["groups"] == hashlib.sha256(want[20][4].encode()).hexdigest()
    assert add_link_counts(align_texts(docs.limit(0), path_a, path_b), b.get_piece_size()).count() == 0
