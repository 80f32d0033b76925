import math
from collections import Counter

import pytest

from starmart.plans import curation as c
from starmart.plans import estimates as e
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("catalogue_conflicts_report", c.catalogue_conflicts_report, c.CATALOGUE_CONFLICTS_REPORT_SQL),
    ("artist_variants_report", c.artist_variants_report, c.ARTIST_VARIANTS_REPORT_SQL),
    ("play_log_dedup", c.play_log_dedup, c.PLAY_LOG_DEDUP_SQL),
    ("unmatched_plays_report", c.unmatched_plays_report, c.UNMATCHED_PLAYS_REPORT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[x[0] for x in CASES])
def test_curation_matches_sql(spark, sf01, name, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


def test_distinct_listeners_within_five_percent(spark, sf01):
    got = {(r.song, r.artist): r for r in e.approx_distinct_listeners_per_song(spark, sf01).collect()}
    _, exact = duckdb_rows(sf01, e.APPROX_DISTINCT_LISTENERS_PER_SONG_SQL)
    assert len(got) == len(exact)
    for song, artist, plays, listeners in exact:
        r = got[(song, artist)]
        assert r.plays == plays
        assert abs(r.listeners_est - listeners) <= max(0.05 * listeners, 2)


def test_session_quantiles_rank_error(spark, sf01):
    sql = """
    WITH s AS (SELECT sessionId, arg_max(level, (ts, level = 'paid')) AS level,
                      coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS seconds
               FROM play_log WHERE sessionId IS NOT NULL GROUP BY 1)
    SELECT level, list(seconds ORDER BY seconds) FROM s WHERE level IS NOT NULL GROUP BY 1"""
    _, rows = duckdb_rows(sf01, sql)
    values = dict(rows)
    out = e.approx_session_length_quantiles(spark, sf01).collect()
    assert len(out) == 3 * len(values)
    for r in out:
        vs = values[r.level]
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if abs(v - r.value) < 1e-9]
        assert any((r.q - 0.01) * n <= k <= (r.q + 0.01) * n + 1 for k in ranks), (r, n)


def test_top_songs_bounds(spark, sf01):
    _, exact = duckdb_rows(sf01, e.APPROX_DISTINCT_LISTENERS_PER_SONG_SQL)
    n = sum(r[2] for r in exact)
    got = {(r.song, r.artist): r.plays_est for r in e.approx_top_songs(spark, sf01).collect()}
    for song, artist, plays, _ in exact:
        if plays >= 0.002 * n:
            assert (song, artist) in got
        if plays < 0.0005 * n:
            assert (song, artist) not in got
        if (song, artist) in got:
            assert plays <= got[(song, artist)] <= plays + 0.0005 * n


def test_sample_is_reproducible_and_stratified(spark, sf01):
    a = e.sample_plays_by_level(spark, sf01, seed=7)
    b = e.sample_plays_by_level(spark, sf01, seed=7)
    assert Counter(a.collect()) == Counter(b.collect())
    _, totals = duckdb_rows(sf01, "SELECT level, count(*) FROM play_log WHERE page = 'NextSong' GROUP BY 1")
    got = Counter(r.level for r in a.collect())
    for level, n in totals:
        expect = 0.01 * n
        assert abs(got.get(level, 0) - expect) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2
