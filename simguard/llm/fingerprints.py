"""Document fingerprints: bottom-k sketches of shingle hashes, in built-in functions only.

A sketch holds the k smallest hashes of a text's distinct five-word shingles. The
sketch of a union of texts is the k smallest of the union of their sketches, so
sketches of parts merge into that of the whole. From two sketches follow the
resemblance and containment of the texts, and from one the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.functions.columns import one_row
from simguard.functions.ordering import global_rank
from simguard.llm.storage import save

SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest hashes of the text's shingles, ascending.

    Words are split at ASCII white space. A text with fewer than five words has one
    shingle, its whole sequence; null, empty and blank texts have an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        # Five rows of word hashes, each one word further, read side by side.
        last = F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))
        runs = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(
            *[F.coalesce(F.try_element_at(h, i + k), F.lit(0).cast("long")) for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(h) > 0, F.slice(F.sort_array(F.array_distinct(runs)), 1, size)).otherwise(
            F.array().cast("array<bigint>"))

    return F.element_at(F.transform(F.array(hashed), shingles), 1)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_groups(sketches: DataFrame, key: str, column: str, size: int = SIZE) -> DataFrame:
    """One merged sketch for each ``key``; only the smallest hashes of each task are exchanged."""
    hashes = sketches.select(key, F.explode(column).alias("_hash"))
    rank = F.dense_rank().over(Window.partitionBy(key).orderBy("_hash"))
    least = hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
    return least.groupBy(key).agg(F.sort_array(F.collect_set("_hash")).alias(column))


def distinct_shingles(s: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(s, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(s) < size, F.size(s).cast("double")).otherwise((size - 1) / share)


def _common(a: Column, b: Column, size: int) -> tuple[Column, Column]:
    union = merge(a, b, size)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)), F.size(union)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles in all shingles of both texts; two empty texts are alike."""
    common, union = _common(a, b, size)
    return F.when(union > 0, common / union).otherwise(1.0)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) > 0, F.least(common / distinct_shingles(a, size), F.lit(1.0))).otherwise(1.0)


def as_text(s: Column) -> Column:
    """The sketch as a string of 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _following(docs: DataFrame) -> DataFrame:
    """(id, next_id): the document after each one by descending id, the first one after the last."""
    ranked = save(global_rank(docs.select("id"), [F.col("id").desc()], "place"), "places")
    last = one_row(ranked.agg(F.max("place").alias("n")))["n"] or 1
    before = ranked.select(F.col("id").alias("next_id"), F.when(F.col("place") == 1, last).otherwise(F.col("place") - 1).alias("place"))
    return ranked.join(before, "place").select("id", "next_id")


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike the sketches find them.

    The edited version replaces the last half of the text, rounded down, by as many
    first characters of the next document by descending id. Null counts as empty. Ids
    must be unique; rows without an id are left out. Other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id is not null")
    order = save(_following(texts).join(texts.select("id", F.length("text").alias("n_chars")), "id"), "order")
    heads = order.join(texts.withColumnRenamed("id", "next_id"), "next_id").select(
        "id", "n_chars", F.substring("text", F.lit(1), F.floor(F.col("n_chars") / 2).cast("int")).alias("head"),
        sketch(F.col("text")).alias("next_sketch"))
    edited = texts.join(heads, "id").withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.ceil(F.col("n_chars") / 2).cast("int")), "head"))
    sketched = edited.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("text")).alias("own"),
                             sketch(F.col("edited")).alias("changed"), "next_sketch")
    return sketched.select(
        F.col("id").alias(id_column), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table."""
    return edited_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
