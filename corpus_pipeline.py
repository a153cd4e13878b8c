"""The corpus pipeline: from raw documents to token ids.

Each stage takes what the one before it kept, and its result is written as Parquet and
read again. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.llm.exact_duplicates import exact_duplicates
from simguard.llm.language_tags import UNKNOWN, fit_language_model, held_out, tag_languages
from simguard.llm.merge_automaton import encode_texts
from simguard.llm.near_duplicates import near_duplicates
from simguard.llm.source_mix import mix_sources
from simguard.llm.storage import save

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language covers for the most part.

    If no document with a language label is there to learn from, all documents with a letter are kept.
    """
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    tags = tag_languages(docs, model, spans=False)
    known = tags.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return docs.join(known.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def repeat_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy"))
    return docs.join(copies, "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and decoded text of every document of the mix."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", keep_first_copies),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", repeat_to_weights),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
