"""SimHash groups against fingerprints and links worked out one by one."""

import random
import re

import numpy as np
import xxhash

from simguard.llm import simhash_groups
from simguard.llm.components import connected_components
from simguard.llm.simhash_groups import fingerprint, fingerprint_links
from simguard.llm.simhash_groups import simhash_groups as group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Each fingerprint's smallest index that is reachable over links."""
    prints, least = np.array(prints, np.uint64), np.arange(len(prints))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    while True:
        new = np.array([least[n].min() for n in near])
        if (new == least).all():
            return least.tolist()
        least = new


def test_fingerprints_of_all_kinds_of_texts():
    rnd = random.Random(5)
    texts = ["", " \n", "One", "ÀB c", "a b c", "a b c D", "x\x1cy z\x0bw v", "same " * 40] + [
        " ".join(rnd.choice("abcdefgh") * rnd.randrange(1, 4) for _ in range(rnd.randrange(1, 700))) for _ in range(40)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    long = " ".join(str(i % 977) for i in range(simhash_groups.SOME_SHINGLES + 500))
    assert fingerprint(long) == plain_fingerprint(long)


def test_links_join_what_is_reachable(spark, monkeypatch):
    """Chains, dense groups and lone fingerprints; small blocks split the crowded cells."""
    monkeypatch.setattr(simhash_groups, "BLOCK_ROWS", 40)
    rnd = random.Random(11)
    prints = {0, (1 << 64) - 1}
    for _ in range(25):
        base = rnd.getrandbits(64)
        for _ in range(60):
            x = base
            for _ in range(rnd.randrange(9)):
                x ^= 1 << rnd.randrange(64)
            prints.add(x)
            if rnd.random() < 0.1:
                base = x
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long").repartition(3))
    assert all((a ^ b) % (1 << 64) and ((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links.collect())
    component = {r["node"]: r["component"] for r in connected_components(links).collect()}
    of = {}
    for p, least in zip(signed, plain_groups(prints)):
        of.setdefault(least, set()).add(component.get(p, p))
    assert all(len(found) == 1 for found in of.values()) and len(set.union(*of.values())) == len(of)


def test_groups_of_documents(spark):
    words = "the cat and the dog went to that thing with this and came back over the hill at night".split()
    texts = [None, "", " \t", "word", "Word\n", " ".join(words), " ".join(words).upper()]
    texts += [" ".join(words * 30 + [str(i)]) for i in range(30)]
    rows = [(7 * (len(texts) - i), t, "x", 0) for i, t in enumerate(texts)] + [(7, texts[-1], "x", 0), (None, "a b", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, first int").repartition(3)
    known = sorted((i, t or "") for i, t, *_ in rows if i is not None)
    prints = [plain_fingerprint(t) for _, t in known]
    want = [(i, f"{p:016x}", known[k][0]) for (i, _), p, k in zip(known, prints, plain_groups(prints))]
    assert sorted(map(tuple, group(docs).collect())) == want
    assert group(docs.limit(0)).count() == 0
