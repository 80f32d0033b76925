import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import estimates, layout, model
from starmart.session import scratch_path
from tests.compare import duckdb_rows


def _shares(files, low, high, values):
    """The mean share of files whose range holds each value."""
    return sum(sum(f[low] is not None and f[low] <= v <= f[high] for f in files) for v in values) / len(values) / len(files)


def test_few_files_hold_a_day_or_a_user(spark, sf01):
    files = layout.fact_clustered_by_time_and_user(spark, sf01).collect()
    fact = model.fact_plays_warehouse(spark, sf01).select("start_time", "user_id").collect()
    assert len(files) <= 64 and sum(f.rows for f in files) == len(fact)
    assert _shares(files, "min_user_id", "max_user_id", {r.user_id for r in fact}) <= 1 / 3
    days = [{"low": f.min_start_time.date(), "high": f.max_start_time.date()} for f in files if f.min_start_time]
    assert _shares(days, "low", "high", {r.start_time.date() for r in fact if r.start_time}) <= 1 / 3


@pytest.mark.parametrize("hot", ["day", "user", "both"])
def test_the_bound_holds_for_uneven_rows(spark, hot):
    # made-up plays: ten users on ten days, most of them of one user, on one day, or both
    rows = [(dt.datetime(2020, 1, 1 + i % 10), 1 + i // 10, i) for i in range(100)] + [
        (dt.datetime(2020, 1, 3 if hot != "user" else 1 + i % 10), 4 if hot != "day" else 1 + i % 10, i) for i in range(2000)]
    rows.append((None, 4, 0))
    path = scratch_path(spark, "clustered")
    layout.write_clustered(spark.createDataFrame(rows, "start_time timestamp_ntz, user_id int, n int"), path, "start_time", "user_id")
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(
        F.count("*").alias("rows"), F.min("user_id").alias("u0"), F.max("user_id").alias("u1"),
        F.min("start_time").alias("t0"), F.max("start_time").alias("t1")).collect()
    assert len(files) <= 64 and sum(f.rows for f in files) == len(rows)
    assert max(f.rows for f in files) < (1000 if hot == "both" else 500)
    assert _shares(files, "u0", "u1", range(1, 11)) <= 1 / 3
    assert _shares(files, "t0", "t1", [dt.datetime(2020, 1, d) for d in range(1, 11)]) <= 1 / 3


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_top_songs_are_within_their_error(spark, data_root, size):
    found = {(r.song, r.artist): r.plays_est for r in estimates.approx_top_songs(spark, f"{data_root}/{size}").collect()}
    _, counted = duckdb_rows(f"{data_root}/{size}", """SELECT song, artist, count(*) FROM play_log
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL""")
    plays = {(song, artist): n for song, artist, n in counted}
    total = sum(plays.values())
    assert {s for s, n in plays.items() if n >= 0.002 * total} <= set(found)
    assert all(plays[s] >= 0.0005 * total and plays[s] <= n <= plays[s] + 0.0005 * total for s, n in found.items())
