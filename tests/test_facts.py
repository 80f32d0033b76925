"""Song-play facts over small made-up plays and catalogues."""

import re

from pyspark.sql import functions as F

from starmart.operators import facts
from starmart.plans import primitives

PLAY = ("page string, ts bigint, userId string, firstName string, lastName string, gender string, level string, "
        "sessionId bigint, location string, userAgent string, song string, artist string")
SONG = "song_id string, title string, artist_id string, year int, duration double"
ARTIST = "artist_id string, name string, location string, latitude double, longitude double"
CATALOGUE = ("song_id string, title string, artist_id string, year bigint, duration double, artist_name string, "
             "artist_location string, artist_latitude double, artist_longitude double")


def play(song, artist, ts=1541121934796):
    return ("NextSong", ts, "7", "Ann", "Lee", "F", "free", 12, "Bay", "x", song, artist)


def shuffled_after_joins(df):
    """Whether the plan deals out rows again that hold both a song and an artist of the catalogue."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return bool(re.match(r"(Project.*\n[+:\- ]*)*(Aggregate|Distinct)", plan))


def test_lake_plays_that_give_equal_rows_count_once(spark, tmp_path):
    # one song under two titles and one artist under two names, both heard in one second
    plays = [play("Tide", "Ebb"), play("Tide (Live)", "Ebb & Co"), play("Tide", "Ebb"), play("Tide", "Ebb", 1541121999000)]
    catalogue = [("S1", "Tide", "A1", 0, 61.5, "Ebb", None, None, None),
                 ("S1", "Tide (Live)", "A1", 0, 61.5, "Ebb & Co", None, None, None),
                 ("S2", "Tide", "A2", 0, 60.0, "Ebb", None, None, None)]
    spark.createDataFrame(plays, PLAY).write.parquet(str(tmp_path / "play_log.parquet"))
    spark.createDataFrame(catalogue, CATALOGUE).write.parquet(str(tmp_path / "song_catalog.parquet"))
    log, songs = (spark.read.parquet(str(tmp_path / f"{n}.parquet")) for n in ("play_log", "song_catalog"))
    fact = facts.fact_plays_lake(log, songs, songs.withColumnRenamed("artist_name", "name"))
    in_sql = primitives.sql_over_views(spark, str(tmp_path))
    want = sorted((start, song, artist) for start in ("2018-11-02 01:25:34", "2018-11-02 01:26:39")
                  for song in ("S1", "S2") for artist in ("A1", "A2"))
    for df in (fact, in_sql):
        assert sorted((r.start_time, r.song_id, r.artist_id) for r in df.collect()) == want
        assert not shuffled_after_joins(df)  # combinations can far outnumber the plays


def test_warehouse_repeats_are_made_after_the_joins(spark):
    plays = spark.createDataFrame([play("Tide", "Ebb"), play("Tide", "Flow")], PLAY)
    users = spark.createDataFrame([(7, "free"), (7, "paid"), (8, "free")], "user_id int, level string")
    songs = spark.createDataFrame([("S1", "Tide", "A1", 0, 61.5), ("S1", "Tide", "A1", 0, 62.0), ("S2", "Tide", "A1", 0, 1.0)], SONG)
    artists = spark.createDataFrame([("A1", "Ebb", place, None, None) for place in ("Bay", "Cove", None)], ARTIST)
    fact = facts.fact_plays_warehouse(plays, users, songs, artists)
    counts = {r.song_id: r["count"] for r in fact.groupBy("song_id").count().collect()}
    assert counts == {"S1": 2 * 2 * 3, "S2": 2 * 1 * 3}
    assert "Generate explode" in fact._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
