import pytest

from starmart.plans import model
from tests.compare import assert_same_rows

CASES = [
    ("users_dim", model.users_dim, model.USERS_DIM_SQL),
    ("songs_dim", model.songs_dim, model.SONGS_DIM_SQL),
    ("artists_dim", model.artists_dim, model.ARTISTS_DIM_SQL),
    ("time_dim_warehouse", model.time_dim_warehouse, model.TIME_DIM_WAREHOUSE_SQL),
    ("time_dim_lake", model.time_dim_lake, model.TIME_DIM_LAKE_SQL),
    ("fact_plays_warehouse", model.fact_plays_warehouse, model.FACT_PLAYS_WAREHOUSE_SQL),
    ("fact_plays_lake", model.fact_plays_lake, model.FACT_PLAYS_LAKE_SQL),
    ("fact_plays_hourly", model.fact_plays_hourly, model.FACT_PLAYS_HOURLY_SQL),
    ("time_dim_hourly", model.time_dim_hourly, model.TIME_DIM_HOURLY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, sf01, name, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


def test_star_report_matches_sql(spark, sf01):
    report = model.star_report(spark, sf01)
    ids = [r.songplay_id for r in report.select("songplay_id").collect()]
    assert None not in ids and report.columns[0] == "songplay_id"
    assert_same_rows(report.drop("songplay_id"), sf01, model.STAR_REPORT_SQL)
