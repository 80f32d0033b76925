"""Replacing a stored table: what stays when a check or the last step fails."""

import pytest
from pyspark.sql import functions as F

from starmart.session import scratch_path
from starmart.sinks import datasets
from starmart.sources import json_records as jr


def rows(spark, path):
    return sorted(r.id for r in datasets.read_dataset(spark, path).collect())


def test_replaces_and_keeps_the_old_table_on_failure(spark, monkeypatch):
    path = scratch_path(spark, "replaced")
    datasets.replace_gated(spark, spark.range(3), path)
    datasets.replace_gated(spark, spark.range(5), path)
    assert rows(spark, path) == [0, 1, 2, 3, 4]

    def refuse(_):
        raise ValueError("refused")

    with pytest.raises(ValueError):
        datasets.replace_gated(spark, spark.range(1), path, refuse)
    assert rows(spark, path) == [0, 1, 2, 3, 4]
    with pytest.raises(Exception, match="broken"):
        datasets.replace_gated(spark, spark.range(2).withColumn("id", F.raise_error(F.lit("broken")).cast("bigint")), path)
    assert rows(spark, path) == [0, 1, 2, 3, 4]

    rename = datasets.rename

    def fail_on_staged(session, source, target):
        if ".staged-" in source:
            raise OSError("storage failed")
        rename(session, source, target)

    monkeypatch.setattr(datasets, "rename", fail_on_staged)
    with pytest.raises(OSError):
        datasets.replace_gated(spark, spark.range(1), path)
    assert rows(spark, path) == [0, 1, 2, 3, 4]


# Log lines made up for this test.
@pytest.mark.parametrize("line,good", [
    ('{"ts":1}', True), (' {"ts":[1]} ', True), ('{"a":[{"b":1}]}', True), ('{"ts":1}]', False),
    ('{"ts":1}] junk', False), ('{"ts":1}],[{"ts":2}', False), ('{"ts":1} {"ts":2}', False), ('[{"ts":1}]', False),
    ('{"ts":1', False),
])
def test_only_text_of_one_object_is_a_record(spark, line, good):
    [row] = spark.createDataFrame([(line,)], "line string").select(jr.one_object("line").isNotNull().alias("good")).collect()
    assert row.good is good


@pytest.mark.parametrize("text,kind,value", [
    ("1e3", "bigint", 1000), ("1.5418E12", "bigint", 1541800000000), ("12.0", "bigint", 12), ("12.5", "bigint", None),
    ("9223372036854775807", "bigint", 9223372036854775807), ("9223372036854775808", "bigint", None), ("", "bigint", None),
    ("1.5", "double", 1.5), ("1.5d", "double", None), ("NaN", "double", None), ("inf", "double", None), ("-2e-1", "double", -0.2),
])
def test_numbers_convert_exactly_or_not_at_all(spark, text, kind, value):
    [row] = spark.createDataFrame([(text,)], "t string").select(jr.typed_value(F.col("t"), kind).alias("v")).collect()
    assert row.v == value
