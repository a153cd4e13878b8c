"""All stages of the corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_documents():
    rnd = random.Random(3)
    words = {"en": "the cat and dog went to that thing with this while nobody would have known".split(),
             "fr": "le chat et la souris dans une maison avec les autres quand personne ne savait".split()}
    rows = [(None, "en", "a"), ("", "en", "a"), ("12 34", None, "b")]
    for i in range(80):
        lang = ("en", "fr")[i % 2]
        rows.append((" ".join(rnd.choice(words[lang]) for _ in range(40)), lang, ("a", "b", None)[i % 3]))
    long = [rnd.choice(words["en"]) for _ in range(120)]
    rows += [(" ".join(long), "en", "a"), ("  ".join(long), "en", "b"), (" ".join(long[:-2]), None, "a")]
    return [(i, *r) for i, r in enumerate(rows)]


def test_each_stage_takes_effect(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept[name] = [r["doc_id"] for r in docs.collect()]
    clean, copies = set(range(3, 83)), {83, 84, 85}
    assert set(kept["language identification"]) == clean | copies
    assert set(kept["exact duplicates"]) == clean | {83, 85}
    assert set(kept["near duplicates"]) == clean | {83}
    assert set(kept["source mix"]) <= clean | {83}


@pytest.mark.parametrize("rows", [made_up_documents(), []])
def test_whole_run_returns_ids_and_texts(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r[0]: r[1] for r in rows}
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(out) == bool(rows)
    assert all(r["doc_id"] in texts and r["n_tokens"] > 0 for r in out)
