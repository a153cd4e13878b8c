"""Mixing sources to target weights by entropy balancing.

Among all ways to weight the documents so that each source has its target number of
words, entropy balancing picks the one closest to the corpus as it is (least relative
entropy, counted by word). The solution has the form exp(multiplier of the source), and
the multipliers solve a smooth convex problem, the dual, which Newton steps reach: each
step sums current words over the documents and corrects every source's multiplier.
Rates then turn into whole copies of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.functions.columns import one_row
from simguard.functions.ordering import global_rank, running_sums
from simguard.llm.storage import save

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
TOLERANCE = 1e-9
MOST_STEPS = 60
CORRECTIONS = 3


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): the sources' shares of all words by weight.

    Weights repeat along the sources by code point, null last. A target stops at
    ``most`` times the source's size, and the excess goes to the others by weight. So a
    target is min(most * size, level * weight) with one level for all, the one at which
    the targets add up to all words.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(w) for w in weights])
    weighed = save(ranked.select("source", "source_size", (F.col("source_size") * most).alias("ceiling"),
                                 F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int")).cast("long").alias("weight")),
                   "sources")
    whole = one_row(weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
                                F.coalesce(F.sum("weight"), F.lit(1)).alias("weight")))
    # With the first k sources at their ceilings, the rest would need this level; the largest is the true one.
    order = [F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last()]
    stopped = running_sums(weighed, order, ["ceiling", "weight"]).where(F.col("cum_weight") < whole["weight"])
    level = one_row(stopped.agg(F.max((whole["words"] - F.col("cum_ceiling")) / (whole["weight"] - F.col("cum_weight"))).alias("x")))["x"]
    level = max(level or 0.0, whole["words"] / whole["weight"])
    return weighed.select("source", "source_size",
                          F.least(F.col("ceiling").cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def balanced_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, rate): Newton steps on the dual until every source meets its target.

    The step for a source is (target - current) / current, as gradient and curvature are
    both sums of its current words. Sources without words keep rate 1.
    """
    state = save(targets.withColumn("multiplier", F.lit(0.0)), "multipliers")
    for _ in range(MOST_STEPS):
        current = (sizes.join(state.select(F.col("source").alias("_s"), "multiplier"), F.col("source").eqNullSafe(F.col("_s")))
                   .groupBy("source").agg(F.sum(F.col("size") * F.exp("multiplier")).alias("current"))
                   .withColumnRenamed("source", "_s"))
        stepped = state.join(current, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        gap = F.when(F.col("current") > 0, (F.col("target") - F.col("current")) / F.col("current")).otherwise(0.0)
        state = save(stepped.withColumn("gap", gap).select(
            "source", "source_size", "target", (F.col("multiplier") + F.col("gap")).alias("multiplier"), "gap"), "multipliers")
        worst = one_row(state.agg(F.max(F.abs("gap")).alias("gap")))["gap"]
        if worst is None or worst < math.sqrt(TOLERANCE):  # the error after a Newton step is the gap's square
            break
        state = state.drop("gap")
    return state.select("source", "source_size", "target", F.exp("multiplier").alias("rate"))


def whole_copies(sizes: DataFrame, rates: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Turn the ``rate`` of each source into whole ``copies`` of its documents (id, source, size; no nulls).

    Documents are dealt with from the longest to the shortest, in classes whose sizes
    differ by less than a factor of two. Each class gets its share of the words that are
    still to give: every document the whole part of the rate, and the first ones in a fixed
    pseudo-random order one copy more. The next class makes up for what whole documents
    leave over, so a class never leaves more words than the shorter documents can give, nor
    takes more than there are, unless no choice of it does. The documents that best match
    what remains at the end then gain or lose a copy, one a source and correction.
    """
    ranked = save(running_sums(sizes.withColumn("band", F.length(F.bin("size"))), [F.xxhash64("id"), F.col("id")], ["size"],
                               by=["source", "band"]), "ranked")
    shorter = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = save(ranked.groupBy("source", "band").agg(F.sum("size").alias("words"))
                 .withColumn("shorter", F.coalesce(F.sum("words").over(shorter), F.lit(0))), "bands")
    aims = bands.groupBy("source").agg(F.sum("words").alias("words")).join(rates, "source").select(
        "source", (F.col("words") * F.col("rate")).alias("aim"))
    state = save(aims.select("source", "aim", F.col("aim").alias("left"),
                             F.expr("cast(array() as array<struct<band:int,base:int,upto:bigint>>)").alias("given")), "given")
    # There are at most 64 bands, as sizes are longs.
    for band in sorted((r["band"] for r in bands.select("band").distinct().collect()), reverse=True):
        rate = F.col("left") / F.greatest(F.col("words") + F.col("shorter"), F.lit(1))
        base = F.least(F.greatest(F.floor(rate + TOLERANCE), F.lit(0)), F.lit(most)).cast("int")
        now = (state.join(bands.where(F.col("band") == band), "source").withColumn("base", base)
               .withColumn("rest", F.col("left") - F.col("base") * F.col("words"))
               .withColumn("share", rate * F.col("words") - F.col("base") * F.col("words"))
               .select("source", "base", "words", "shorter", "rest", "share"))

        def choice(taken: Column) -> Column:
            left = F.col("rest") - taken
            beyond = F.greatest(-left, left - F.col("shorter") * most, F.lit(0.0))
            return F.struct(beyond.alias("beyond"), F.abs(taken - F.col("share")).alias("off"), taken.cast("long").alias("upto"))

        further = (ranked.where(F.col("band") == band).select("source", "cum_size").join(now.where(F.col("base") < most), "source")
                   .groupBy("source").agg(F.min(choice(F.col("cum_size"))).alias("further")))
        chosen = now.join(further, "source", "left").select(
            "source", "base", "rest", F.least(choice(F.lit(0)), F.col("further"))["upto"].alias("upto"))
        step = F.struct(F.lit(band).alias("band"), F.col("base"), F.col("upto"))
        state = save(state.join(chosen, "source", "left").select(
            "source", "aim", F.coalesce(F.col("rest") - F.col("upto"), F.col("left")).alias("left"),
            F.when(F.col("base").isNotNull(), F.array_append("given", step)).otherwise(F.col("given")).alias("given")), "given")
    steps = state.select("source", "aim", F.inline("given"))
    given = save(ranked.join(steps, ["source", "band"]).select(
        "id", "source", "size", "aim", "base", ((F.col("cum_size") <= F.col("upto")) & (F.col("upto") > 0)).cast("int").alias("extra")), "copies")
    for _ in range(CORRECTIONS):
        left = given.groupBy("source").agg((F.max("aim") - F.sum((F.col("base") + F.col("extra")) * F.col("size"))).alias("left"))
        change = F.when(F.col("extra") == 0, F.col("size")).otherwise(-F.col("size"))
        miss = F.abs(F.col("left") - change)
        best = (given.where(F.col("base") < most).join(left, "source").where(miss < F.abs("left") - TOLERANCE)
                .groupBy("source").agg(F.min_by("id", F.struct(miss, "id")).alias("_best")).select("_best"))
        given = save(given.join(best, F.col("id") == F.col("_best"), "left").select(
            "id", "source", "size", "aim", "base",
            F.when(F.col("_best").isNotNull(), 1 - F.col("extra")).otherwise(F.col("extra")).alias("extra")), "copies")
    return given.select("id", "source", "size", (F.col("base") + F.col("extra")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row for each document: id, ``size`` (words), ``source_size``, ``target``, ``taken`` and ``copies``.

    The mix takes a document ``copies`` times, 0 to ``most``, and ``taken`` words of it.
    Null is a source of its own, after all others. Null and empty texts have no words
    and are taken once. Ids must be unique; rows without an id are left out. Other
    columns are ignored, and an empty table gives an empty result.
    """
    sizes = save(docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"),
                             word_count(F.col(text_column)).alias("size")).where("id is not null"), "sizes")
    # A key that is never null, for the joins and running sums by source.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source")
    rates = save(balanced_rates(sizes, source_targets(sizes, weights, most)).select(key, "source_size", "target", "rate"), "rates")
    copies = whole_copies(sizes.select("id", key, "size"), rates.select("source", "rate"), most)
    return copies.join(rates, "source").select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.when(F.col("size") > 0, F.col("copies")).otherwise(1).alias("copies"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table mixed to the standard source weights."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
