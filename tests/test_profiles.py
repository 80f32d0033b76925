"""Jobs that compare, reset or erase what the three profiles store."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest

from starmart.plans import erasure, hourly_schema, reconcile
from starmart.session import scratch_path
from starmart.sinks import datasets
from starmart.specs import raw_log_schema
from tests.compare import assert_same_rows

CASES = [
    ("reconcile_profiles_daily", reconcile.reconcile_profiles_daily, reconcile.RECONCILE_PROFILES_DAILY_SQL),
    ("reset_hourly_schema", hourly_schema.reset_hourly_schema, hourly_schema.RESET_HOURLY_SCHEMA_SQL),
    ("erase_cancelled_users", erasure.erase_cancelled_users, erasure.ERASE_CANCELLED_USERS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


def test_lake_rows_of_plays_that_look_alike(spark):
    # made-up plays: one user plays two songs in the same second, and both titles have the same song id
    log = "ts bigint, userId string, level string, sessionId bigint, userAgent string, song string, artist string, length double"
    plays = spark.createDataFrame([(1000, "7", "free", 1, "x", "A", "Ann", 1.0), (1500, "7", "free", 1, "x", "B", "Ann", 1.0),
                                   (1500, "8", "free", 1, "x", "B", "Ann", 1.0), (None, "8", "free", 1, "x", "B", "Ann", 1.0)], log).selectExpr(
        "*", "'F' AS gender", "'f' AS firstName", "'l' AS lastName")
    songs = ("song_id string, title string, artist_id string, artist_name string, artist_location string, artist_latitude double, "
             "artist_longitude double, year int, duration double")
    catalogue = spark.createDataFrame([("S1", "A", "A1", "Ann", None, None, None, 0, 1.0), ("S1", "B", "A1", "Ann", None, None, None, 0, 2.0),
                                       ("S2", "B", "A2", "Ann", None, None, None, 0, 1.0)], songs)
    found = {str(r.play_date): (r.plays, r.lake_rows, r.lake_lost) for r in reconcile.reconcile(plays, catalogue).collect()}
    assert found == {"1970-01-01": (3, 8, 0), "None": (1, 0, 1)}


def _files(path):
    return {os.path.join(d, f): hashlib.md5(open(os.path.join(d, f), "rb").read()).hexdigest()
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_erasure_rewrites_only_files_with_erased_users(spark, monkeypatch):
    path = scratch_path(spark, "erasure-test")
    # made-up records: user 7 cancelled, and is in two of three files
    record = lambda file, user, page="Home": (file, *[
        {"userId": user, "page": page, "firstName": f"name-{user}", "ts": 5}.get(c) for c in raw_log_schema().names[1:]])
    log = spark.createDataFrame([record("a.json", "7"), record("a.json", "8"), record("b.json", "7", "Cancellation Confirmation"),
                                 record("c.json", "77"), record("c.json", None), record("c.json", "", "Cancellation Confirmation")],
                                raw_log_schema())
    erasure.store_log(log, path)
    before = _files(path)

    def fail(*_):
        raise OSError("stopped on purpose")

    users = erasure.cancelled_users(erasure.read_log(spark, path))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(datasets, "read_dataset", fail)
        erasure.erase_users(spark, path, users)
    assert _files(path) == before
    assert erasure.erase_users(spark, path, users) == ["a.json", "b.json"]
    after = _files(path)
    assert {f for f in before if "c.json" in f} == {f for f in before if after.get(f) == before[f]}
    stored = [row for f in after for row in pq.ParquetFile(f).read().to_pylist()]
    assert sorted(str(r["userId"]) for r in stored) == ["", "77", "8", "None", "None", "None"]
    assert "name-7" not in {r["firstName"] for r in stored} and all(r["ts"] == 5 for r in stored)
    assert erasure.erase_users(spark, path, erasure.cancelled_users(erasure.read_log(spark, path))) == []
