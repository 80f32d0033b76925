from collections import Counter, defaultdict

import pytest

from starmart.operators import similar_sets
from starmart.operators.ranking import number_by
from starmart.plans import suggestions
from starmart.session import scratch_path
from tests.compare import duckdb_rows


def _checked_recall(found, similar, best=5):
    """The share of best rows found; fails on any row, count or rank that is wrong."""
    by_item = defaultdict(dict)
    for item, other, common, similarity in similar:
        by_item[item][other] = (common, similarity)
    rows = defaultdict(list)
    for item, other, common, similarity, rank in sorted(found, key=lambda r: (r[0], r[4])):
        assert by_item[item][other] == (common, pytest.approx(similarity))
        rows[item].append((rank, similarity, other))
    wanted = got = 0
    for item, own in by_item.items():
        order = sorted((s for _, s in own.values()), reverse=True)[:best]
        wanted += len(order)
        got += sum(s >= order[-1] - 1e-12 for _, s, _ in rows[item])
    for own in rows.values():
        assert [r[0] for r in own] == list(range(1, len(own) + 1)) and len(own) <= best
        assert [r[1] for r in own] == sorted((r[1] for r in own), reverse=True)
        assert len({r[2] for r in own}) == len(own)
    return got / max(1, wanted)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_similar_songs_have_exact_counts_and_few_are_missing(spark, data_root, size):
    found = suggestions.similar_songs(spark, f"{data_root}/{size}")
    assert found.columns == ["song", "artist", "similar_song", "similar_artist", "common_listeners", "similarity", "rank"]
    _, similar = duckdb_rows(f"{data_root}/{size}", suggestions.SONG_SIMILARITIES_SQL)
    recall = _checked_recall([((r[0], r[1]), (r[2], r[3]), *r[4:]) for r in found.collect()],
                             [((r[0], r[1]), (r[2], r[3]), *r[4:]) for r in similar])
    assert recall >= 0.97


@pytest.mark.parametrize("shelf", [256, 8])
def test_crowded_pairs_and_equal_sets(spark, monkeypatch, shelf):
    monkeypatch.setattr(similar_sets, "SHELF", shelf)
    # made-up listeners: two of them play everything, and many songs have exactly these two
    sets = {f"song{i}": {"ann", "bob", *(f"u{j}" for j in range(i % 7))} for i in range(60)}
    sets |= {f"other{i}": {f"v{i}", f"v{i + 1}", f"v{i + 2}"} for i in range(20)} | {"alone": {"ann"}}
    rows = [(name, user) for name, users in sets.items() for user in users] * 2
    found = similar_sets.most_similar(spark.createDataFrame(rows, "name string, user string"), ["name"], "user").collect()
    similar = [(a, b, len(x & y), len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items()
               if a != b and len(x & y) >= 2 and len(x & y) / len(x | y) >= 0.3]
    assert _checked_recall([tuple(r) for r in found], similar) >= (1 if shelf == 256 else 0.9)


def test_members_are_counted_for_large_sets_only_if_they_look_alike(spark, monkeypatch):
    counted = []
    candidates = similar_sets._candidates
    monkeypatch.setattr(similar_sets, "_candidates", lambda *a: counted.append(candidates(*a)) or counted[0])
    # made-up listeners: all songs share 20 of 100, and two songs share 80
    sets = {f"song{i}": {f"u{j}" for j in range(20)} | {f"u{i}-{j}" for j in range(80)} for i in range(20)}
    sets["song1"] = {u for u in sets["song1"] if u in sets["song0"]} | set(sorted(sets["song0"] - sets["song1"])[:60]) | {
        f"v{j}" for j in range(20)}
    rows = [(name, user) for name, users in sets.items() for user in users]
    found = similar_sets.most_similar(spark.createDataFrame(rows, "name string, user string"), ["name"], "user").collect()
    assert {(r.name, r.similar_name, r.common) for r in found} == {("song0", "song1", 80), ("song1", "song0", 80)}
    assert counted[0].count() <= 10


def test_no_plays_give_no_similar_items(spark):
    assert similar_sets.most_similar(spark.createDataFrame([], "name string, user string"), ["name"], "user").count() == 0


def test_recommended_songs_are_new_and_often_played_later(spark, sf01, caplog):
    caplog.set_level("INFO", "starmart.plans.suggestions")
    rows = suggestions.song_recommendations(spark, sf01).collect()
    _, played = duckdb_rows(sf01, """
        SELECT CAST(userId AS INTEGER), song, artist, ts >= 1546300800000 FROM play_log
        WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
          AND song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL""")
    earlier, later = ({r[:3] for r in played if r[3] == after} for after in (False, True))
    plays = Counter(r[1:3] for r in played if not r[3])
    by_user = defaultdict(list)
    for r in sorted(rows):
        by_user[r.user_id].append(r)
    assert set(by_user) == {r[0] for r in earlier}
    hits = comparison = 0
    for user, own in by_user.items():
        songs = {(r.song, r.artist) for r in own}
        assert len(songs) == 10 and [r.rank for r in own] == list(range(1, 11)) and songs <= set(plays)
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        assert not any((user, *s) in earlier for s in songs)
        hits += sum((user, *s) in later for s in songs)
        most = sorted((s for s in plays if (user, *s) not in earlier), key=lambda s: -plays[s])[:10]
        comparison += sum((user, *s) in later for s in most)
    assert hits >= 0.6 * comparison > 0
    assert f"hits={hits}" in caplog.text


def test_users_get_what_is_left_if_few_songs_are_new(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "POPULAR", 10)
    # made-up plays: one user has played nearly everything
    plays = [(1, f"s{i}", "a") for i in range(25)] + [(2, f"s{i}", "a") for i in range(22, 28)] + [(3, "s0", "a")] * 3
    earlier = spark.createDataFrame(plays, "user_id int, song string, artist string")
    chosen = suggestions.recommend(earlier, scratch_path(spark, "few-songs")).where("rank <= 10").collect()
    assert {r.song for r in chosen if r.user_id == 1} == {"s25", "s26", "s27"}
    assert len({r.song for r in chosen if r.user_id == 3} - {"s0"}) == 10


def test_numbers_follow_the_value_and_have_no_gaps(spark):
    rows = [(i, i % 7) for i in range(300)]
    found = number_by(spark.createDataFrame(rows, "id int, plays int"), "plays", ["id"], "place", rows_per_bucket=50).collect()
    assert sorted(r.place for r in found) == list(range(1, 301))
    assert [r.plays for r in sorted(found, key=lambda r: r.place)] == sorted((p for _, p in rows), reverse=True)


def test_no_plays_give_no_recommendations(spark):
    nobody = spark.createDataFrame([], "user_id int, song string, artist string")
    assert suggestions.recommend(nobody, scratch_path(spark, "no-plays")).count() == 0
