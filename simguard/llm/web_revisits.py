"""Web-archive revisits: fill in "not modified" answers from the full response they refer to.

A crawler that is told "304 Not Modified" stores a revisit record without a body. Its
content is that of the latest full response for the same canonical address before it, if
the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.llm.storage import save

# Headers that a 304 answer may renew; all others stay as the full response had them (RFC 9110, 15.4.5, and RFC 9111, 3.2).
RENEWED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """The address with lower-case scheme and host, without fragment, default port, www. and closing slash."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    origin = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(plain, F.length(origin) + 1, F.length(plain))
    host = F.regexp_replace(F.regexp_replace(F.regexp_replace(origin, r"^https?://", ""), r"^www\.", ""), ":(80|443)$", "")
    return F.concat(host, F.regexp_replace(rest, "/+$", ""))


def _latest_full(captures: DataFrame) -> DataFrame:
    """(record_id, source_id): for each revisit, the latest earlier full response of its address.

    Captures of an address are cut into ranges of time, so an address with very many
    captures is worked on by several tasks; the last full response of the earlier ranges
    is carried into each range.
    """
    order = ["url_key", "captured_at", "is_revisit", "record_id"]
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = save(captures.select(*order).repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "captures")
    full = F.when(~F.col("is_revisit"), F.struct("captured_at", "record_id"))
    rows = Window.partitionBy("url_key", "part").orderBy("captured_at", "is_revisit", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    near = ranged.withColumn("near", F.last(full, ignorenulls=True).over(rows)).where("is_revisit")
    before = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("url_key", "part").agg(F.max(full).alias("latest")).select(
        "url_key", "part", F.max("latest").over(before).alias("carried"))
    return near.join(carried, ["url_key", "part"]).select(
        "record_id", F.coalesce("near", "carried")["record_id"].alias("source_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit: record_id, url, captured_at, source_id, outcome, headers and body.

    ``captures`` has record_id, url, captured_at, status, headers (a map with lower-case
    names) and body; a status of 304 is a revisit, 200 a full response, and others take
    no part. ``outcome`` is

    * ``resolved``: body and headers come from the full response, with the headers that a
      304 answer may renew taken from the revisit;
    * ``changed``: an ETag (compared weakly) or, without ETags on both sides, a
      Last-Modified differs, so the content is unknown;
    * ``no_source``: there is no earlier full response.

    A full response at the same moment counts as earlier. Of several at one moment, the
    one with the largest id counts. Null addresses and times have no source. Ids must be
    unique; rows without an id are left out, and other columns are ignored.
    """
    known = captures.select("record_id", "url", "captured_at", "status", "headers", "body").where("record_id is not null")
    keyed = known.where("status in (200, 304)").withColumn("url_key", canonical_url(F.col("url"))).withColumn("is_revisit", F.col("status") == 304)
    sources = _latest_full(keyed.where("url_key is not null and captured_at is not null"))
    old = known.select(F.col("record_id").alias("source_id"), F.col("headers").alias("old_headers"), F.col("body").alias("old_body"))
    joined = known.where("status = 304").drop("body").join(sources, "record_id", "left").join(old, "source_id", "left")

    def validator(headers: str, name: str) -> Column:
        return F.regexp_replace(F.try_element_at(F.col(headers), F.lit(name)), "^W/", "")

    def differs(name: str) -> Column:
        return validator("headers", name) != validator("old_headers", name)

    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    renewed = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, _: k.isin(RENEWED_HEADERS))
    kept = F.map_filter(F.coalesce("old_headers", F.create_map().cast("map<string,string>")), lambda k, _: ~F.map_contains_key(renewed, k))
    return joined.withColumn("outcome", F.when(F.col("source_id").isNull(), "no_source").when(changed, "changed").otherwise("resolved")).select(
        "record_id", "url", "captured_at", "source_id", "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("old_body")).alias("body"))
