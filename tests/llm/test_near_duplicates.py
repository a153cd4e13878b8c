"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

from simguard.llm import near_duplicates as nd
from simguard.llm.components import connected_components
from simguard.llm.near_duplicates import near_duplicates


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_corpus(seed=1):
    """Made-up texts: families of edited copies around the threshold, exact copies and odd rows."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "straße", "naïve"]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "A  b\nc\td", "a b c d e", "x" * 70_000]
    shared = [rnd.choice(vocabulary) for _ in range(40)]
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([12, 60, 200, 900]))]
        for _ in range(rnd.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rnd.randrange(0, max(2, len(base) // 18))):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts += [" ".join(copy)] * rnd.choice([1, 1, 3])
    for _ in range(15):
        texts.append(" ".join(shared + [rnd.choice(vocabulary) for _ in range(30)]))
    rnd.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, a int, key string")
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs.repartition(3)).collect()}
    assert got == brute_force(rows)


def test_bucket_of_several_blocks_equals_brute_force(spark):
    """Made-up texts that share a passage; only those with few words of their own are linked."""
    rnd = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    rows = [(i, " ".join(passage + [f"w{rnd.randrange(10_000)}" for _ in range(rnd.randrange(3, 16))])) for i in range(1_500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_many_alike_texts_without_links_make_few_pairs(spark, monkeypatch):
    """Made-up texts that share most of a passage, each with words of its own: nearly all pairs come close, few are linked."""
    rnd = random.Random(3)
    passage = [f"p{i}" for i in range(200)]
    rows = [(i, " ".join(passage + [f"w{rnd.randrange(10_000)}" for _ in range(rnd.randrange(33, 43))])) for i in range(300)]
    written, save = [], nd.save

    def counted(df, name):
        saved = save(df, name)
        written.append((name, saved.count()))
        return saved

    monkeypatch.setattr(nd, "save", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs).collect()} == brute_force(rows)
    assert [n for name, n in written if name == "candidates"][-1] < 10 * len(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
