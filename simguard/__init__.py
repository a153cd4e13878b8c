"""simguard: SIM-box fraud analytics on Spark.

Call detail records become per-subscriber behaviour features; detection rules,
outlier detectors and boosted-tree classifiers turn those into ranked suspect
lists, evaluation records and analyst review tables. Every operator is a
DataFrame-in / DataFrame-out function, so jobs compose with ``df.transform``.
"""

__version__ = "0.1.0"
