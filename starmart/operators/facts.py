"""Song-play facts of the three profiles.

* warehouse: plays joined to users by id, to songs by title, and to artists by that song's
  artist id and the played artist name; every variant multiplies rows (inner joins).
* lake: plays with a time and a user id, joined to songs by title and to artists by name,
  independently of each other, then deduplicated.
* hourly: every play left-joined to raw catalogue rows by title, artist name and the rounded
  length; unmatched plays keep null ids, and a hash of session and second keys the row.

All joins are equi-joins, so null keys never match.  None forces a broadcast: adaptive
execution broadcasts a side only after measuring it, and splits skewed partitions (one
artist may hold a large share of all plays) in sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import play_hash_key, user_id_int
from starmart.functions.numbers import round_whole
from starmart.functions.time import epoch_ms_to_text, epoch_ms_to_whole_second

WAREHOUSE_FACT_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
    "user_agent",
]
LAKE_FACT_COLUMNS = [
    "start_time", "year", "month", "userId", "level", "song_id", "artist_id", "sessionId",
    "userAgent",
]
HOURLY_FACT_COLUMNS = [
    "playid", "start_time", "userid", "level", "songid", "artistid", "sessionid", "location",
    "user_agent",
]


def fact_plays_warehouse(plays: DataFrame, users: DataFrame, songs: DataFrame,
                         artists: DataFrame) -> DataFrame:
    """One row per combination of a play, a users row with its user id, a songs row with its
    title, and an artists row with that song's artist id and the played artist name.

    Rows of a dimension that the fact can't tell apart are joined as one row with their number,
    and a play's repeats are made after the last join, so that no shuffle carries them."""
    s = songs.groupBy("song_id", "title", "artist_id").agg(F.count("*").alias("same_songs"))
    a = artists.groupBy("artist_id", "name").agg(F.count("*").alias("same_artists"))
    song_artist = s.join(a, "artist_id")
    p = plays.select(
        epoch_ms_to_whole_second("ts").alias("start_time"),
        user_id_int("userId").alias("play_user_id"), "level",
        F.col("sessionId").try_cast("int").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "song", "artist",
    )
    u = users.groupBy("user_id").agg(F.count("*").alias("same_users"))
    joined = (
        p.join(u, p.play_user_id == u.user_id)
        .join(song_artist, (p.song == song_artist.title) & (p.artist == song_artist.name))
    )
    repeats = F.col("same_users") * F.col("same_songs") * F.col("same_artists")
    return joined.select(*WAREHOUSE_FACT_COLUMNS, F.explode(F.sequence(F.lit(1), repeats)).alias("copy")).drop("copy")


def fact_plays_lake(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct rows over every combination of a play, a song with its title and an artist with
    its name.

    The time and user tables hold every non-null ``ts`` and ``userId`` of the plays, so joining
    them could only drop nulls; a filter does that, and the time columns follow from ``ts``.
    Songs that share a title times artists that share a name can far outnumber the plays, so no
    shuffle carries the combinations.  Only plays that differ in nothing but song or artist can
    give equal ones, and only theirs are compared."""
    t = epoch_ms_to_whole_second("ts")
    p = plays.where(F.col("ts").isNotNull() & F.col("userId").isNotNull()).select(
        epoch_ms_to_text("ts").alias("start_time"), F.year(t).alias("year"),
        F.month(t).alias("month"), "userId", "level", "sessionId", "userAgent", "song", "artist")
    kept = p.columns[:-2]
    p = p.repartition(*kept).distinct().withColumn("heard", F.count("*").over(Window.partitionBy(*kept)))
    s = songs.select("title", "song_id").distinct()
    a = artists.select(F.col("name").alias("artist_name"), "artist_id").distinct()

    def combined(some: DataFrame) -> DataFrame:
        # songs last: more of them share a title than artists share a name
        named = some.join(a, some.artist == a.artist_name)
        return named.join(s, named.song == s.title).select(*LAKE_FACT_COLUMNS)

    return combined(p.where("heard = 1")).unionByName(combined(p.where("heard > 1")).distinct())


def catalogue_match_keys(catalogue: DataFrame, keep: list[Column] | None = None) -> DataFrame:
    """Raw catalogue rows as match keys of the hourly profile: title, artist name and the
    duration rounded to whole seconds (halves away from zero); repeats are kept."""
    return catalogue.select(
        F.col("title").alias("c_title"), F.col("artist_name").alias("c_artist"),
        round_whole("duration").alias("c_duration"), F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"), *keep or [],
    )


def fact_plays_hourly(plays: DataFrame, catalogue: DataFrame, extra_columns: list[str] | None = None,
                      song_file: str | None = None) -> DataFrame:
    """Every play left-joined to raw catalogue rows on title, artist and rounded length.

    ``extra_columns`` of the plays are kept; ``song_file`` names a column for the file of the
    matching catalogue row, null if there is none.

    A play yields one row per matching catalogue row (repeats kept) or one row with null ids.
    playid is the MD5 of the session id's text and the start second; it is null when either
    is null, and two plays of one session in one second share it."""
    extra = extra_columns or []
    p = plays.select(
        play_hash_key("sessionId", "ts").alias("playid"),
        epoch_ms_to_whole_second("ts").alias("start_time"),
        user_id_int("userId").alias("userid"), "level",
        F.col("sessionId").try_cast("int").alias("sessionid"), "location",
        F.col("userAgent").alias("user_agent"), "song", "artist",
        round_whole("length").alias("p_length"), *extra,
    )
    c = catalogue_match_keys(catalogue, [F.col("src_file").alias(song_file)] if song_file else [])
    cond = (p.song == c.c_title) & (p.artist == c.c_artist) & (p.p_length == c.c_duration)
    return p.join(c, cond, "left").select(*HOURLY_FACT_COLUMNS, *extra, *[song_file] if song_file else [])
