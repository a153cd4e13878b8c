"""Exact duplicates, source mix, shards, fingerprints, language model and tags, and revisits on small made-up tables."""

import datetime as dt
import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from simguard.llm.class_model import fit_class_model, score_texts
from simguard.llm.curve_shards import curve_position, curve_shards, write_shards
from simguard.llm.exact_duplicates import CuckooFilter, exact_duplicates, look_up, new_index, text_digests, update_index
from simguard.llm.fingerprints import edited_fingerprints, merge, merge_groups, resemblance, sketch
from simguard.llm.language_tags import fit_language_model, forward_backward, tag_languages
from simguard.llm.source_mix import mix_sources
from simguard.llm.web_revisits import resolve_revisits
from simguard.llm.words import hash_spans, word_endings

SCHEMA = "doc_id long, text string, lang string, source string, size string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, empty and long texts, copies, and columns named like results."""
    english, french = "the cat and the dog went to that thing with this", "le chat et la souris dans une maison avec les autres"
    rows = [(None, None, None), ("", "en", "b"), (" \n", "en", "b"), ("12 34!", "en", "a"), ("word " * 9_000, "en", "a")]
    for i in range(60):
        base, lang = ((english, "en"), (french, "fr"))[i % 2]
        words = base.split()
        rows.append((" ".join(words[(i * k) % len(words)] for k in range(1, 20 + i)), lang, "abc"[i % 3]))
    rows += [("x  y\tz", "en", "a"), ("x y z", None, "c"), ("x\ny z", "fr", None)] * 3
    return spark.createDataFrame([(3 * i, t, lang, s, "k", "k") for i, (t, lang, s) in enumerate(rows)], SCHEMA).repartition(3).cache()


def test_exact_duplicates_match_grouping_in_python(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or ""), []).append(r["doc_id"])
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_digests_leave_the_index_with_their_last_copy(docs):
    digests = text_digests(docs)
    index = update_index(new_index(digests, segment_digests=20), digests)
    live = index.where("digest is not null").count()
    assert live == digests.select("digest").distinct().count()
    removed = digests.where("id >= 60")
    left = update_index(index, deleted=removed)
    want = digests.where("id < 60").select("digest").distinct()
    assert left.where("digest is not null").select("digest").exceptAll(want).count() == 0
    assert left.where("digest is not null").count() == want.count()
    assert update_index(left, inserted=removed).where("digest is not null").count() == live


def test_lookup_asks_the_filter_and_verifies_its_hits(spark, docs, monkeypatch):
    monkeypatch.setattr("simguard.llm.exact_duplicates.LOOKUP_ROWS", 3)
    digests = text_digests(docs).where("id is not null")
    index = update_index(new_index(digests, segment_digests=20), digests)
    found = look_up(index, digests).collect()
    assert len(found) == digests.count() and all(r["keep_id"] <= r["id"] for r in found)
    unknown = spark.createDataFrame([(2**60 + 1, bytearray(range(32)))], "id long, digest binary")
    assert look_up(index, unknown).count() == 0
    known = update_index(index, inserted=unknown)
    assert [tuple(r) for r in look_up(known, unknown).select("id", "keep_id", "copies").collect()] == [(2**60 + 1, 2**60 + 1, 1)]
    # Without its row, a digest still hits the filter, but nothing verifies it.
    assert look_up(known.where(F.coalesce(F.col("keep_id") != 2**60 + 1, F.lit(True))), unknown).count() == 0
    # Filters that know nothing hide every live text.
    blank = F.when(F.col("filter").isNotNull(), F.lit(bytes(2 * 4 * 4)))
    assert look_up(index.withColumn("filter", blank), digests).count() == 0


def test_cuckoo_filter_inserts_finds_deletes_and_overflows():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3_000)]
    cuckoo = CuckooFilter.sized(2_000)
    assert cuckoo.insert(keys[:2_000]) and cuckoo.contains(keys[:2_000]).all()
    assert cuckoo.contains(keys[2_000:]).mean() < 0.01
    cuckoo.delete(keys[:1_000])
    assert cuckoo.contains(keys[1_000:2_000]).all() and cuckoo.contains(keys[:1_000]).mean() < 0.01
    assert not CuckooFilter.sized(100).insert(keys)


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    again = {r["doc_id"]: r["copies"] for r in mix_sources(docs.repartition(5)).collect()}
    assert len(rows) == docs.count() and {r["doc_id"]: r["copies"] for r in rows} == again
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    total, targets = sum(r["size"] for r in rows), {}
    for r in rows:
        assert r["taken"] == r["size"] * r["copies"] <= 3 * r["size"] or r["size"] == 0
        targets[source[r["doc_id"]]] = (r["target"], r["source_size"])
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values())
    free = [t / w for (name, (t, s)), w in zip(sorted(targets.items(), key=lambda x: (x[0] is None, x[0])), (5, 2, 1, 5)) if t < 3 * s - 1e-6]
    assert max(free) == pytest.approx(min(free))
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("first,short,other", [(0, 399, 8), (5_000, 399, 1_700), (70_000, 160, 60)])
def test_mix_meets_its_targets_with_one_very_long_document(spark, first, short, other):
    """Whether the long document fits the target of its source or not."""
    # Made-up texts: source "a" has short ones only, "b" one very long and many short ones.
    texts = spark.range(first, first + 1 + short + other).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") <= first + short, "b").otherwise("a").alias("source"),
        F.repeat(F.lit("w "), F.when(F.col("id") == first, 100_000).otherwise(250).cast("int")).alias("text"))
    rows = mix_sources(texts, weights=(1, 1)).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert len(rows) == 2 and all(abs(r["taken"] - r["target"]) <= 250 and r["most"] <= 3 for r in rows)


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_curve_visits_neighbouring_cells(spark, dims, bits):
    cells = spark.range(1 << dims * bits).select(*[F.shiftright("id", k * bits).bitwiseAND(F.lit((1 << bits) - 1)).alias(f"c{k}") for k in range(dims)])
    rows = sorted(cells.withColumn("at", curve_position([F.col(f"c{k}") for k in range(dims)], bits)).collect(), key=lambda r: r["at"])
    assert [r["at"] for r in rows] == list(range(1 << dims * bits))
    assert all(sum(abs(a[k] - b[k]) for k in range(dims)) == 1 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_are_even_and_gapless(docs, law):
    sized = docs.select("doc_id", "source", "lang", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n"))
    placed = curve_shards(sized.where("n < 40000"), ["source", "lang", "n"], "doc_id", "n", shards=4, law=law).collect()
    shards = [sorted(r["slot"] for r in placed if r["shard"] == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in shards)
    sizes = [len(s) if law == "rows" else sum(r["n"] for r in placed if r["shard"] == k) for k, s in enumerate(shards)]
    assert max(sizes) - min(sizes) <= (1 if law == "rows" else 2 * max(r["n"] for r in placed))


def test_filters_skip_most_files_of_the_shards(spark, tmp_path):
    rows = spark.range(4_096).selectExpr("id AS doc_id", "id % 64 AS x", "id div 64 AS y", "1L AS size")
    write_shards(rows, curve_shards(rows, ["x", "y"], "doc_id", "size"), "doc_id", str(tmp_path / "shards"), 64)
    assert spark.read.parquet(str(tmp_path / "shards")).select("doc_id").distinct().count() == 4_096
    files = [pq.read_metadata(f) for f in (tmp_path / "shards").glob("shard=*/*.parquet")]
    assert len(files) >= 48 and max(f.num_rows for f in files) < 4_096 / 16
    for column in ("x", "y"):
        at = files[0].schema.names.index(column)
        bounds = [f.row_group(0).column(at).statistics for f in files]
        needed = [sum(b.min <= value <= b.max for b in bounds) for value in range(64)]
        assert max(needed) <= len(files) / 3


def test_fingerprints_of_edited_texts(docs):
    got = {r["doc_id"]: r for r in edited_fingerprints(docs).collect()}
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    prints = {}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i]["n_chars"] == len(text) and got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, got[i]["fingerprint"]) == got[i]["fingerprint"]
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1


def test_sketches_merge_and_estimate_resemblance(spark):
    a, b = (" ".join(f"w{i}" for i in range(*r)) for r in ((0, 3000), (1000, 4000)))
    df = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, c string").select(*[sketch(F.col(c)).alias(c) for c in "abc"])
    assert df.select(resemblance(F.col("a"), F.col("b"))).first()[0] == pytest.approx(0.5, abs=0.15)
    both = df.select(merge(F.col("a"), F.col("b")).alias("m")).first()["m"]
    rows = df.select(F.lit(1).alias("k"), F.explode(F.array("a", "b")).alias("s"))
    assert merge_groups(rows, "k", "s").first()["s"] == both and len(both) == 128


def test_class_model_beats_single_words_and_counts_all_tokens(docs):
    texts = docs.select("doc_id", "text")
    train = docs.where("doc_id % 4 != 1").select("text")
    model, counts = fit_class_model(train, rounds=3)
    tokens = {r["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower()) + ["<end>"] for r in docs.collect()}
    seen = {}
    for i, words in tokens.items():
        for w in words if i % 4 != 1 else []:
            seen[w] = seen.get(w, 0) + 1
    total = sum(seen.values())
    rows = score_texts(texts, model, counts).collect()
    for r in rows:
        words = tokens[r["id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in seen for w in words))
        assert r["base_score"] == pytest.approx(sum(np.log10((seen.get(w, 0) + 1) / (total + len(seen) + 1)) for w in words))
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


@pytest.mark.parametrize("most", [20, 1_000_000])
def test_class_model_scores_word_by_word(spark, docs, monkeypatch, most):
    """The score of each text equals the sum over its words, worked out from the model's definition."""
    monkeypatch.setattr("simguard.llm.class_model.MOST_NEIGHBOURS", most)  # few neighbours make frequent words have several rows
    model, vocabulary = fit_class_model(docs.where("doc_id % 4 != 1").select("text"), rounds=2, sent_share=200)
    rows = {r["word"]: r for r in vocabulary.collect()}
    # Each class divides its probability between the words that it has and those not seen.
    for k in {r["class"] for r in rows.values()}:
        seen = [r["n"] for r in rows.values() if r["class"] == k]
        assert sum(n - 0.6 for n in seen) / sum(seen) + 10 ** model.unseen[k] == pytest.approx(1)
    assert np.allclose((10 ** model.transitions).sum(axis=1), 1)

    def of(word):
        if word is None:
            return 1, 0
        raw = word.encode()
        bytes_ = np.frombuffer(raw, np.uint8)
        at = np.array([0]), np.array([len(raw)])
        return int(hash_spans(bytes_, *at).view(np.int64)[0]), int(word_endings(bytes_, *at)[0])

    want = {}
    for r in docs.collect():
        before, score = of(None), 0.0
        for token in [*map(of, re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())), of(None)]:
            context = model.contexts.classes[model.contexts.codes(np.array([before[0]]).view(np.uint64), np.array([before[1]]))[0]]
            row = rows.get(token[0])
            k = row["class"] if row else model.endings[token[1]]
            score += model.transitions[context, k] + (np.log10((row["n"] - 0.6) / model.sizes[k]) if row else model.unseen[k])
            before = token
        want[r["doc_id"]] = score
    assert {r["id"]: r["score"] for r in score_texts(docs.select("doc_id", "text"), model, vocabulary).collect()} == pytest.approx(want)


def test_class_model_takes_empty_tables_and_rows_without_an_id(spark, docs):
    model, vocabulary = fit_class_model(docs.select("text"), rounds=1)
    texts = spark.createDataFrame([(None, "the cat"), (None, None), ("a", "the dog"), ("a", "x")], "id string, text string")
    assert {r["id"]: r["n_tokens"] for r in score_texts(texts, model, vocabulary).collect()} == {None: 4, "a": 5}
    assert score_texts(texts.limit(0), model, vocabulary).count() == 0
    nothing = fit_class_model(docs.limit(0).select("text"), rounds=1)
    assert all(r["n_known"] == 0 and np.isfinite(r["score"]) for r in score_texts(texts, *nothing).collect())


def test_rare_words_get_their_classes_from_their_neighbours(spark):
    # Made-up words: each stands twice among 120,000 tokens, and all end in the same two letters.
    lines = [f"the {'n' if k % 2 else 'm'}{k % 300}xx sleeps" if k % 4 < 2 else f"they v{k % 300}xx quickly" for k in range(600)]
    texts = spark.createDataFrame([(k, t) for k, t in enumerate(lines + ["the cat sleeps", "they run quickly"] * 15_000)], "id long, text string").cache()
    model, vocabulary = fit_class_model(texts.select("text"), rounds=4)
    rare = vocabulary.where("n = 2")
    assert rare.count() == 300 and rare.select("class").distinct().count() == 2
    few, table = fit_class_model(texts.select("text"), rounds=4, sent_share=20)
    assert len(few.sent) < 10 and table.select("word", "class").exceptAll(vocabulary.select("word", "class")).count() == 0
    scores = [{r["id"]: tuple(r)[1:] for r in score_texts(texts.where("id < 610"), *m).collect()} for m in ((model, vocabulary), (few, table))]
    assert all(scores[0][i] == pytest.approx(scores[1][i]) for i in range(610))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    scores, transitions = rng.normal(size=(150, 2)), rng.normal(size=(2, 2))
    found, _ = forward_backward(scores, np.array([0, 5, 5, 150]), transitions)
    weights = {}
    for path in np.ndindex(*[2] * 5):
        # Any first label can be entered from either label.
        start = np.logaddexp(*transitions[:, path[0]])
        weights[path] = np.exp(start + sum(scores[k, path[k]] for k in range(5)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
    for k in range(5):
        assert found[k, 0] == pytest.approx(sum(w for p, w in weights.items() if p[k] == 0) / sum(weights.values()))
    assert np.allclose(found.sum(axis=1), 1)


def test_languages_and_switches_are_found(docs):
    model = fit_language_model(docs.where("doc_id % 3 = 0 and doc_id > 12"))
    tags = {r["doc_id"]: r for r in tag_languages(docs, model).collect()}
    for r in docs.collect():
        if not re.search("[a-z]", r["text"] or ""):
            assert (tags[r["doc_id"]]["lang_pred"], tags[r["doc_id"]]["score"]) == ("und", 0)
        elif r["doc_id"] in range(15, 195):
            assert tags[r["doc_id"]]["lang_pred"] == r["lang"]
    mixed = docs.sparkSession.createDataFrame([(1, "the dog went to that thing with this le chat dans une maison avec les autres")], "doc_id long, text string")
    spans = tag_languages(mixed, model).first()["spans"]
    assert [s["lang"] for s in spans] == ["en", "fr"] and abs(spans[0]["end"] - 8) <= 1
    assert {r["lang_pred"] for r in tag_languages(docs, None).collect()} == {"und"}


def test_unlabelled_documents_with_letters_are_kept(spark):
    rows = [(1, "the cat", None), (2, "12 34!", None), (3, None, None), (4, "кот", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    captures = [
        (1, "http://www.A.org/x/", day(1), 200, {"etag": '"1"', "content-type": "text/html", "date": "d1"}, "one"),
        (2, "https://a.org/x", day(3), 200, {"etag": '"2"', "content-type": "text/html"}, "two"),
        (3, "http://a.org/x#top", day(2), 304, {"etag": 'W/"1"', "date": "d2", "content-type": "no"}, None),
        (4, "http://a.org:80/x", day(4), 304, {"etag": '"1"'}, None),
        (5, "http://a.org/y", day(4), 304, None, None), (6, None, None, 304, {}, None), (7, "http://a.org/x", day(5), 304, None, None)]
    df = spark.createDataFrame(captures, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    got = {r["record_id"]: r for r in resolve_revisits(df).collect()}
    assert {i: (r["source_id"], r["outcome"], r["body"]) for i, r in got.items()} == {
        3: (1, "resolved", "one"), 4: (2, "changed", None), 5: (None, "no_source", None), 6: (None, "no_source", None), 7: (2, "resolved", "two")}
    assert got[3]["headers"] == {"etag": 'W/"1"', "date": "d2", "content-type": "text/html"}
