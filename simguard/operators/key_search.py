"""Finding few keys in a large table without reading all of it.

Two ways in: a short list of keys becomes a filter of the scan, where file statistics and
Bloom filters rule out most row groups; and an inverted index of three-character pieces
turns a search text into the keys that can contain it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 3
MOST_PUSHED = 500


def with_keys(rows: DataFrame, key: str, wanted: DataFrame, most: int = MOST_PUSHED) -> DataFrame:
    """The ``rows`` whose ``key`` is in the one column of ``wanted``; NULL matches nothing.

    Up to ``most`` keys are sent to the scan as a filter. More of them are joined.
    """
    name = wanted.columns[0]
    distinct = wanted.filter(F.col(name).isNotNull()).distinct()
    few = [r[0] for r in distinct.limit(most + 1).collect()]
    if len(few) <= most:
        return rows.filter(F.col(key).isin(few))
    return rows.join(distinct.select(F.col(name).alias("_wanted")), F.col(key) == F.col("_wanted"), "left_semi")


def piece_index(rows: DataFrame, key: str = "msisdn") -> DataFrame:
    """(piece, key) for every run of three characters in a key; shorter keys have none."""
    places = F.sequence(F.lit(1), F.length(key) - (PIECE - 1))
    keys = rows.select(F.col(key)).filter(F.length(key) >= PIECE).distinct()
    return keys.select(F.explode(F.array_distinct(F.transform(places, lambda i: F.substring(F.col(key), i, F.lit(PIECE))))).alias("piece"), F.col(key))


def search_pieces(text: str) -> list[str]:
    """The pieces that every match of ``%text%`` contains; none if the wildcards leave only shorter parts.

    A backslash changes the meaning of what follows it, so a text with one has no pieces.
    """
    if "\\" in text:
        return []
    return sorted({part[i:i + PIECE] for part in re.split("[%_]", text) for i in range(len(part) - PIECE + 1)})


def search_keys(index: DataFrame, text: str) -> DataFrame | None:
    """The keys that have all pieces of a search text, or None if it has no pieces to look up.

    They may have the pieces in another order, so the text itself is still to be compared.
    """
    pieces = search_pieces(text)
    if not pieces:
        return None
    piece, key = index.columns
    return index.filter(F.col(piece).isin(pieces)).groupBy(key).agg(F.count("*").alias("n")).filter(F.col("n") == len(pieces)).select(key)
