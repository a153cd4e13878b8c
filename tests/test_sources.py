"""Sources and sinks: JDBC round trip (embedded in-memory Derby), CSV and JSON records."""


from pyspark.sql import types as T

from simguard.operators import evaluation as ev
from simguard.sources import tables


def test_jdbc_partitioned_read_round_trip(spark):
    # Made-up rows; the database lives inside the Spark JVM and disappears with it.
    url = "jdbc:derby:memory:simguard_test;create=true"
    rows = [(i, f"+999{i:04d}", i * 3) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "id int, msisdn string, calls int")
    tables.write_jdbc(df, url, "CALLS", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    back = tables.read_jdbc(spark, url, "CALLS", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
                            partition_column="ID", lower=1, upper=40, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_csv_round_trip_keeps_nulls_and_types(spark, tmp_path):
    schema = T.StructType([T.StructField("msisdn", T.StringType()), T.StructField("calls", T.LongType()),
                           T.StructField("pct", T.DoubleType())])
    rows = [("+9991", 3, 12.5), ("0099", None, None), (None, 0, 100.0), ("", 1, 1.0), ("  padded\t ", 2, 2.0), ('"a",b', 4, 4.0)]
    tables.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    back = tables.read_csv(spark, str(tmp_path / "out"), schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_metrics_record_survives_json_compact_and_indented(spark, tmp_path):
    record = spark.createDataFrame([(10, 2, 5, 1, 1, 1.0, 1.0, 1.0, 0.75, (3, 0, 0, 1))], ev.METRICS_SCHEMA)
    tables.write_json_record(record, str(tmp_path / "compact"))
    tables.write_indented_json(record, str(tmp_path / "indented"))
    schema = T._parse_datatype_string(ev.METRICS_SCHEMA)
    for folder in ("compact", "indented"):
        assert tables.read_json_record(spark, str(tmp_path / folder), schema).collect() == record.collect()


def test_csv_keeps_line_breaks_backslashes_and_null_markers(spark, tmp_path):
    """Made-up keys that the file format could take for something else."""
    keys = ["a\nb", "a\r\nb", "\\N", "\\", "\\n", "\\\\N", '"', '\\"', 'a"b,c', "", " x ", None, "\n"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "n int, msisdn string")
    tables.write_csv(rows, str(tmp_path / "csv"))
    assert {r["n"]: r["msisdn"] for r in tables.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()} == dict(enumerate(keys))
