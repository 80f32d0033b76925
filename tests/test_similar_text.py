import random

import pytest

from starmart.operators.similar_text import closest_pairs
from starmart.plans import curation


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def nearest(asked, listed, errors):
    out = set()
    for a in asked:
        near = {b: distance(a[0], b[0]) + distance(a[1], b[1]) for b in listed}
        least = min(near.values(), default=errors + 1)
        out |= {(*a, *b, d) for b, d in near.items() if d == least <= errors}
    return out


@pytest.mark.parametrize("errors", [0, 1, 2, 3])
def test_no_pair_within_the_limit_is_missed(spark, errors):
    rng = random.Random(errors)
    word = lambda: "".join(rng.choices("abé漢", k=rng.choice([0, 1, 2, 3, 5, 9])))

    def typed_wrong(text):
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", "a", "漢"]) + text[i + rng.randrange(2):]
        return text

    listed = {(word(), word()) for _ in range(150)}
    asked = {(typed_wrong(a), typed_wrong(b)) for a, b in listed} | {(word(), word()) for _ in range(50)}
    table = lambda rows: spark.createDataFrame([*rows, *list(rows)[:9], (None, "a"), ("a", None)], "song string, artist string")
    found = [tuple(r) for r in closest_pairs(table(asked), table(listed), ("song", "artist"), errors).collect()]
    assert len(found) == len(set(found)) and set(found) == nearest(asked, listed, errors)


def test_suggestions_for_misspelt_songs(spark):
    # made-up songs: the same but for case, blanks and accents; one and two errors; three errors; known
    plays = [(" LET  it\tbe", "Café")] * 2 + [("Yesterdy", "Café"), ("Yestrdy", "café"), ("Yesrdy", "Cafe"), ("Yesterday", "Café"),
                                                   (None, "Café")]
    entries = [("Let it be", "Café"), ("let it be", "Café"), ("Yesterday", "Café"), ("Yesterday", None)]
    found = curation.suggest_matches(spark.createDataFrame(plays, "song string, artist string"),
                                     spark.createDataFrame(entries, "title string, artist_name string"))
    assert found.columns == ["song", "artist", "title", "artist_name", "distance", "plays"]
    assert {tuple(r) for r in found.collect()} == {
        (*plays[0], *entries[0], 0, 2), (*plays[0], *entries[1], 0, 2), (*plays[2], *entries[2], 1, 1), (*plays[3], *entries[2], 2, 1)}


def test_suggestions_equal_a_comparison_with_every_entry(spark, sf001):
    from starmart.functions.unicode import fold_text
    found = curation.suggest_catalogue_matches(spark, sf001)
    fold = lambda text: " ".join(fold_text.func(__import__("pandas").Series([text]))[0].split())
    entries = {tuple(r) for r in curation.song_catalog(spark, sf001).select("title", "artist_name").dropna().collect()}
    plays = {tuple(r) for r in curation.play_log(spark, sf001).where("page = 'NextSong'").select("song", "artist").dropna().collect()}
    folded = {}
    for e in entries:
        folded.setdefault(tuple(map(fold, e)), []).append(e)
    expected = set()
    for play in plays - entries:
        for *_, title, artist, d in nearest([tuple(map(fold, play))], folded, curation.MOST_ERRORS):
            expected |= {(*play, *e, d) for e in folded[title, artist]}
    assert {tuple(r)[:5] for r in found.collect()} == expected
