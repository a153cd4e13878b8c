"""Dashboard figures, ranked suspect lists, pages, search and lookups.

Orderings always end with ``msisdn`` so that ranks and pages are total and
repeatable. Top-k and pages plan as a distributed ``TakeOrderedAndProject`` (each
task keeps its best rows); whole-list ranks use the range-partitioned ranking of
:mod:`simguard.functions.ordering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.functions.columns import exact_ratio, one_row
from simguard.functions.ordering import global_rank
from simguard.operators.key_search import with_keys
from simguard.schemas import SUBSCRIBER_FEATURES


def kpis(features: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Headline figures: subscribers, suspects, fraud percent and mean traffic per subscriber.

    Means are exact: integer sums divided by counts with half-away rounding; the mean
    of MO mean durations works on integer hundredths so the stored 2-decimal values
    are averaged exactly. A NULL mean reads as 0.
    """
    f = features.agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum(F.col("out_calls") + F.col("in_calls")).alias("_calls"),
        F.sum("out_calls").alias("_out"),
        F.sum("in_calls").alias("_in"),
        F.sum("locations").alias("_loc"),
        F.sum(F.round(F.col("out_avg_secs") * 100).cast("long")).alias("_avg_h"),
        F.count("out_avg_secs").alias("_avg_n"),
    )
    suspects = one_row(blacklist.agg(F.count(F.lit(1)).alias("suspects")))["suspects"]

    def mean0(total: str, count: str, decimals: int, scale_down: int = 1) -> Column:
        return F.coalesce(exact_ratio(F.col(total), F.col(count) * scale_down, decimals), F.lit(0.0))

    return f.withColumn("suspects", F.lit(suspects).cast("long")).select(
        "subscribers",
        "suspects",
        exact_ratio("suspects", "subscribers", 4, scale=100).alias("fraud_pct"),
        mean0("_calls", "subscribers", 0).alias("avg_calls"),
        mean0("_out", "subscribers", 0).alias("avg_out"),
        mean0("_in", "subscribers", 0).alias("avg_in"),
        mean0("_avg_h", "_avg_n", 1, 100).alias("avg_out_secs"),
        mean0("_loc", "subscribers", 0).alias("avg_locations"),
    )


MO_BANDS = [("1-10", 1, 10), ("11-50", 11, 50), ("51-100", 51, 100), ("101-500", 101, 500),
            ("501-1000", 501, 1000), ("1000+", 1001, None)]


def call_distribution(features: DataFrame) -> DataFrame:
    """Subscribers with outgoing calls per band of outgoing-call count, by band minimum; empty bands absent."""
    band = None
    low = None
    for name, lo, hi in MO_BANDS:
        cond = F.col("out_calls") >= lo if hi is None else F.col("out_calls").between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
        low = F.when(cond, F.lit(lo)) if low is None else low.when(cond, F.lit(lo))
    return (
        features.filter(F.col("out_calls") > 0)
        .groupBy(band.alias("band"), low.alias("_low"))
        .agg(F.count(F.lit(1)).alias("subscribers"))
        .orderBy("_low")
        .select("band", "subscribers")
    )


def _top(blacklist: DataFrame, k: int) -> DataFrame:
    top = blacklist.orderBy(F.col("out_calls").desc_nulls_last(), F.col("msisdn").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("out_calls").desc_nulls_last(), F.col("msisdn").asc_nulls_first())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_suspects(blacklist: DataFrame, k: int = 10) -> DataFrame:
    """The k highest outgoing-call counts; the key is cut to its last six characters."""
    return _top(blacklist, k).select(
        "rank", F.expr("right(msisdn, 6)").alias("msisdn_tail"), "out_calls", "out_diversity", "locations", "devices"
    ).orderBy("rank")


def review_queue(blacklist: DataFrame, k: int = 50) -> DataFrame:
    """The k highest outgoing-call counts with full keys, diversity NULL shown as 0."""
    return _top(blacklist, k).select(
        "rank", "msisdn", "out_calls", F.coalesce("out_diversity", F.lit(0.0)).alias("out_diversity"),
        "locations", "devices"
    ).orderBy("rank")


RANK_MODES = ("default", "min_duree", "max_variance", "both")


def suspect_order(mode: str) -> list[Column]:
    """Sort keys of a ranking mode; an unknown mode means ``default``.

    ``both`` ranks by diversity minus mean MO duration, computed on integer
    hundredths of the 2-decimal values so equal values stay equal.
    """
    key = F.col("msisdn").asc_nulls_first()
    calls_desc = F.col("out_calls").desc_nulls_last()
    if mode == "min_duree":
        return [F.col("out_avg_secs").asc_nulls_last(), calls_desc, key]
    if mode == "max_variance":
        return [F.col("out_diversity").desc_nulls_first(), calls_desc, key]
    if mode == "both":
        diff = F.round(F.col("out_diversity") * 100).cast("long") - F.round(F.col("out_avg_secs") * 100).cast("long")
        return [diff.desc_nulls_first(), calls_desc, key]
    return [calls_desc, key]


def rank_suspects(blacklist: DataFrame, mode: str = "default") -> DataFrame:
    """The whole list with a 1-based rank in one of the four suspicion orders."""
    ranked = global_rank(blacklist.select("msisdn", *SUBSCRIBER_FEATURES), suspect_order(mode))
    return ranked.select("rank", "msisdn", *SUBSCRIBER_FEATURES).orderBy("rank")


def search(df: DataFrame, text: str = "") -> DataFrame:
    """Rows whose key matches ``%text%`` with LIKE semantics; an empty text keeps every row."""
    if not text:
        return df
    return df.filter(F.col("msisdn").like(f"%{text}%"))


def page(df: DataFrame, order: list[Column], page_no: int = 1, per_page: int = 20) -> DataFrame:
    """One page of ``df`` in ``order`` with rank, filtered total and page count.

    The first page is a top-k. Later ones are cut from the global rank, so that no task
    gathers the rows before them. Where ``df`` has a ``rank`` already (a stored ranking),
    the page is a range of it, which the file statistics find without a sort. The filtered
    total is counted first and attached as a literal.
    """
    page_no = max(int(page_no), 1)
    start = (page_no - 1) * per_page
    if start or "rank" in df.columns:
        ranked = df if "rank" in df.columns else global_rank(df, order)
        rows = ranked.where(F.col("rank").between(start + 1, start + per_page))
    else:
        rows = df.orderBy(*order).limit(per_page).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    total = one_row(df.agg(F.count(F.lit(1)).alias("total")))["total"]
    pages = -(-total // per_page)
    return rows.withColumn("total", F.lit(total).cast("long")).withColumn("pages", F.lit(pages).cast("long"))


def page_suspects(blacklist: DataFrame, page_no: int = 1, per_page: int = 20, text: str = "",
                  mode: str = "default") -> DataFrame:
    """Search, rank and page the blacklist; NULL means and diversities show as 0 after sorting."""
    rows = page(search(blacklist, text), suspect_order(mode), page_no, per_page)
    return rows.select(
        "rank", "msisdn", "out_calls",
        F.coalesce("out_avg_secs", F.lit(0.0)).alias("out_avg_secs"),
        F.coalesce("out_diversity", F.lit(0.0)).alias("out_diversity"),
        "locations", "devices", "total", "pages",
    ).orderBy("rank")


TRAIN_PAGE_COLUMNS = ["out_calls", "in_calls", "out_diversity", "in_diversity", "out_secs", "in_secs", "locations",
                      "active_hours", "devices", "callees", "callers", "active_days"]


TRAIN_ORDER, TEST_ORDER = "out_calls", "score"


def by_falling(value: str) -> list[Column]:
    """From the largest ``value`` to the smallest, then by key."""
    return [F.col(value).desc_nulls_last(), F.col("msisdn").asc_nulls_first()]


def page_train_suspects(train_list: DataFrame, page_no: int = 1, per_page: int = 20, text: str = "") -> DataFrame:
    """Page the training blacklist by outgoing calls; diversities NULL shown as 0."""
    rows = page(search(train_list, text), by_falling(TRAIN_ORDER), page_no, per_page)
    cols = [F.coalesce(c, F.lit(0.0)).alias(c) if c in ("out_diversity", "in_diversity") else F.col(c)
            for c in TRAIN_PAGE_COLUMNS]
    return rows.select("rank", "msisdn", *cols, "total", "pages").orderBy("rank")


def page_test_suspects(test_list: DataFrame, page_no: int = 1, per_page: int = 20, text: str = "") -> DataFrame:
    """Page the predicted test blacklist by fraud score descending."""
    rows = page(search(test_list, text), by_falling(TEST_ORDER), page_no, per_page)
    cols = [F.coalesce(c, F.lit(0.0)).alias(c) if c in ("out_diversity", "in_diversity") else F.col(c)
            for c in TRAIN_PAGE_COLUMNS]
    return rows.select("rank", "msisdn", *cols, F.coalesce("score", F.lit(0.0)).alias("score"),
                       "total", "pages").orderBy("rank")


def lookup(features: DataFrame, requests: DataFrame, key: str = "msisdn", found_label: str = "found") -> DataFrame:
    """Match requested keys, trimmed of all Unicode white space, exactly against the feature table.

    outcome is ``empty`` for a NULL or blank key, ``not_found`` for an unknown one and
    ``found_label`` otherwise; found rows carry the 16 features as doubles with NULL read
    as 0. The request table is joined to the features by key (left outer join); few
    requested keys are also sent to the scan of the features.
    """
    req = requests.withColumn("msisdn_key", F.regexp_replace(key, r"(?U)^\s+|\s+$", ""))
    feats = features.select(
        F.col("msisdn").alias("_fkey"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SUBSCRIBER_FEATURES],
    ).filter(F.col("_fkey").isNotNull())
    feats = with_keys(feats, "_fkey", req.select("msisdn_key"))
    joined = req.join(feats, (req["msisdn_key"] == feats["_fkey"]) & (F.col("msisdn_key") != ""), "left")
    outcome = (
        F.when(F.col("msisdn_key").isNull() | (F.col("msisdn_key") == ""), F.lit("empty"))
        .when(F.col("_fkey").isNull(), F.lit("not_found"))
        .otherwise(F.lit(found_label))
    )
    return joined.select("*", outcome.alias("outcome")).drop("_fkey")


def subscriber_lookup(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: trimmed key, outcome and the features of a found subscriber."""
    return lookup(features, requests).select("request_id", "msisdn_key", "outcome", *SUBSCRIBER_FEATURES)


def severity_bands(blacklist: DataFrame) -> DataFrame:
    """Severity of each displayed blacklist value, as analysts see it."""
    def band(cond_high: Column, cond_medium: Column | None = None) -> Column:
        b = F.when(cond_high, F.lit("high"))
        if cond_medium is not None:
            b = b.when(cond_medium, F.lit("medium"))
        return b.otherwise(F.lit("low"))

    diversity = F.coalesce(F.col("out_diversity"), F.lit(0.0))
    return blacklist.select(
        "msisdn",
        band(F.col("out_calls") > 100, F.col("out_calls") > 30).alias("out_calls_band"),
        band(diversity >= 85, diversity >= 50).alias("diversity_band"),
        band(F.coalesce(F.col("locations") <= 3, F.lit(False))).alias("locations_band"),
        band(F.coalesce(F.col("active_hours") <= 3, F.lit(False))).alias("hours_band"),
        band(F.coalesce(F.col("devices") >= 3, F.lit(False))).alias("devices_band"),
    )


def score_bands(scored: DataFrame, high: float = 0.90) -> DataFrame:
    """``high`` when the fraud score is at least 0.90, else ``medium``."""
    return scored.select("msisdn", F.when(F.col("score") >= high, F.lit("high")).otherwise(F.lit("medium"))
                         .alias("score_band"))
