"""Datasets of very many small partitions."""

import os

from starmart.session import scratch_path
from starmart.sinks import datasets


def test_small_partitions_come_back_with_one_file_each(spark):
    names = ["007", "a/b", "50%", "é ñ", "x=y:z", "", None, "A1"]
    rows = [(f"s{i}", None if i % 5 == 0 else i / 4, 1990 + i % 3 if i % 7 else None, names[i % 8]) for i in range(400)]
    df = spark.createDataFrame(rows, "song_id string, duration double, year bigint, artist_id string")
    path = f"{scratch_path(spark, 'small-partitions')}/songs"
    for _ in range(2):  # the second time replaces the first
        stored = datasets.replace_gated(spark, df, path, partition_by=["year", "artist_id"], many_values=True)
        assert sorted(map(repr, stored.select(*df.columns).toLocalIterator())) == sorted(
            map(repr, df.replace("", None, "artist_id").toLocalIterator()))
    files = [f for _, _, own in os.walk(path.removeprefix("file://")) for f in own]
    assert len(files) == len({(year, artist or None) for _, _, year, artist in rows})


def test_no_rows_leave_an_empty_dataset(spark):
    df = spark.createDataFrame([], "song_id string, year bigint")
    path = scratch_path(spark, "small-partitions")
    assert datasets.replace_gated(spark, df, path, partition_by=["year"], many_values=True).count() == 0
