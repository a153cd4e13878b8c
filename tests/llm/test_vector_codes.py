"""Vector codes against Lloyd's algorithm written out in plain Python."""

import hashlib
import math
import random

import pytest

from simguard.llm import vector_codes
from simguard.llm.vector_codes import encode_vectors


def plain_codes(rows, parts, entries, rounds):
    """(id, code, error, label_error, codebooks digest) of usable rows, sorted by id."""
    scaled = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    width = len(scaled[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in scaled]
    books = [[cut[k][p] for k in range(min(entries, len(cut)))] for p in range(parts)]

    def near(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            owned = [near(v[p], books[p])[1] for v in cut]
            for k in range(len(books[p])):
                own = [v[p] for v, o in zip(cut, owned) if o == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    errors, of_label = [sum(d for d, _ in f) for f in found], {}
    for (_, _, label), e in zip(scaled, errors):
        of_label[label] = of_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in f), e, of_label[label], digest) for (i, _, label), f, e in zip(scaled, found, errors)]


@pytest.mark.parametrize("rounds", [0, 2, 4])
def test_codes_match_plain_lloyd(spark, monkeypatch, rounds):
    monkeypatch.setattr(vector_codes, "OWNER_PARTS", 50)  # several owners for each entry
    rnd = random.Random(rounds)
    rows = [(i, [rnd.choice((-0.5, 0.1, rnd.gauss(0, 1))) for _ in range(6)], rnd.choice((None, 1, 2))) for i in range(-40, 200)]
    rows += [(500 + i, rows[0][1], 1) for i in range(120)]  # repeated vectors
    bad = [(-99, None, 1), (-98, [], 1), (-97, [1.0, None] * 3, 1), (-96, [float("nan")] * 6, 1), (-95, [float("-inf")] * 6, 2)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rnd.sample(rows + bad, len(rows) + 5)],
                                  "vec_id long, embedding array<float>, label int, code string, position int").repartition(3)
    exact = [(i, v, label) for i, v, label in sorted((r["vec_id"], r["embedding"], r["label"]) for r in table.collect() if r["vec_id"] > -90)]
    got = encode_vectors(table, parts=3, entries=8, rounds=rounds).collect()
    assert sorted(map(tuple, got)) == plain_codes(exact, 3, 8, rounds)


def test_small_and_unusable_tables(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert encode_vectors(spark.createDataFrame([], schema)).count() == 0
    assert encode_vectors(spark.createDataFrame([(1, None, 1)], schema)).count() == 0
    one = encode_vectors(spark.createDataFrame([(None, [0.25] * 16, None)], schema)).collect()
    assert [(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in one] == [(None, "00" * 16, 0, 0)]
    with pytest.raises(ValueError):
        encode_vectors(spark.createDataFrame([(1, [1.0] * 17, 1)], schema))
