from collections import Counter

import pytest

from starmart.operators.identity import dense_identity
from starmart.plans import model, staging
from starmart.plans import primitives as pr
from tests.compare import assert_same_rows


def test_dense_identity_handles_a_hot_group_of_copies(spark):
    # made-up rows for the test: one row repeated far more often than all others
    rows = [("hot", 1)] * 3000 + [("b", None)] * 3 + [("c", 2), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = dense_identity(df, "id", start=5, rows_per_bucket=2, copies_per_chunk=500).collect()
    assert sorted(r.id for r in out) == list(range(5, 5 + len(rows)))
    assert Counter((r.k, r.v) for r in out) == Counter(rows)
    again = dense_identity(df.repartition(7), "id", start=5, rows_per_bucket=2,
                           copies_per_chunk=500).collect()
    assert {(r.k, r.v): r.id for r in out if r.k != "hot"} == \
        {(r.k, r.v): r.id for r in again if r.k != "hot"}


def test_numbered_rows_are_spread_again_only_if_very_many_are_equal(spark, capsys):
    rows = spark.createDataFrame([(i % 50,) for i in range(200)], "v int")
    for copies, spread in ((4, False), (3, True)):
        out = dense_identity(rows, "id", copies_per_chunk=copies)
        assert sorted(r.id for r in out.collect()) == list(range(200))
        capsys.readouterr()
        out.explain()
        done = capsys.readouterr().out.split("== Initial Plan ==")[0]
        assert "Final Plan" in done and ("hashpartitioning(_first" in done) == spread


def test_identity_key_is_dense(spark, sf001):
    ids = [r.event_id for r in pr.identity_key(spark, sf001).select("event_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_limit_rows_gives_the_first_ten(spark, sf001):
    first = [tuple(r)[1:] for r in pr.limit_rows(spark, sf001).collect()]
    rows = [tuple(r)[1:] for r in model.star_report(spark, sf001).collect()]
    assert first == sorted(rows, key=lambda r: [(v is not None, v) for v in r])[:10]


def test_table_lifecycle(spark, sf001):
    created = pr.create_table(spark, sf001).collect()
    tables = {r.table_name for r in created}
    assert tables == {"staging_events", "staging_songs", "songplays", "users", "songs",
                      "artists", "time"}
    assert all(r.row_count > 0 for r in created)
    dropped = pr.drop_table(spark, sf001).collect()
    assert len(dropped) == 7 and not any(r.exists_after for r in dropped)
    reset = pr.reset_schema(spark, sf001).collect()
    assert {r.table_name for r in reset} == tables and all(r.row_count == 0 for r in reset)


def test_insert_by_column_names(spark, sf01):
    named = pr.insert_named_columns(spark, sf01)
    ids = [r.songplay_id for r in named.select("songplay_id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    assert_same_rows(named.drop("songplay_id"), sf01, model.FACT_PLAYS_WAREHOUSE_SQL)


def test_reload_keeps_one_copy(spark, sf01):
    staged = Counter(tuple(r) for r in pr.stage_reload(spark, sf01).collect())
    assert staged == Counter(tuple(r) for r in staging.stage_events_by_path(spark, sf01).collect())
