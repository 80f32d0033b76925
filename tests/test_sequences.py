import pytest

from starmart.plans import sequences as s
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("sessionize_by_gap", s.sessionize_by_gap, s.SESSIONIZE_BY_GAP_SQL),
    ("song_transition_pairs", s.song_transition_pairs, s.SONG_TRANSITION_PAIRS_SQL),
    ("next_song_suggestions", s.next_song_suggestions, s.NEXT_SONG_SUGGESTIONS_SQL),
    ("level_change_events", s.level_change_events, s.LEVEL_CHANGE_EVENTS_SQL),
    ("users_level_history", s.users_level_history, s.USERS_LEVEL_HISTORY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_sequences_match_sql(spark, sf01, name, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


def test_artist_rank_is_the_pagerank_fixed_point(spark, sf001):
    """Brute force: power iteration in plain Python over the same edges."""
    from starmart.plans.sequences import _ordered_plays, artist_transitions
    from starmart.sources.tables import play_log

    log = play_log(spark, sf001)
    nodes = [r[0] for r in _ordered_plays(log, ["artist"]).select("artist").distinct().collect()]
    edges = [(r.src, r.dst, r.weight) for r in artist_transitions(log).collect()]
    n = len(nodes)
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0.0) + w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dang = sum(rank[v] for v in nodes if v not in out)
        new = {v: 0.15 / n + 0.85 * dang / n for v in nodes}
        for a, b, w in edges:
            new[b] += 0.85 * rank[a] * w / out[a]
        rank = new
    got = {r.artist: r.rank for r in s.artist_transition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) < 1e-9
