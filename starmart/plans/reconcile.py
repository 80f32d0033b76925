"""Compares the three profiles' song-play facts with the log, day by day.

The facts themselves are not built.  A join returns, for each play, as many rows as both sides hold for
its key, so the numbers of rows per key are counted once and multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import user_id_int
from starmart.functions.numbers import round_whole
from starmart.functions.time import epoch_ms_to_whole_second
from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.plans.model import FACT_PLAYS_HOURLY_SQL, FACT_PLAYS_LAKE_SQL, FACT_PLAYS_WAREHOUSE_SQL
from starmart.session import use_utc
from starmart.sources.tables import play_log, song_catalog


def _held(table: DataFrame, keys: dict[str, str | Column], name: str) -> DataFrame:
    """The number of rows of a table for each key."""
    return table.groupBy(*[(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in keys.items()]).agg(
        F.count("*").alias(name))


def lake_rows_by_date(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Rows of the lake fact for each date.

    Its rows are distinct, and don't show what was played.  So products count them only where all plays that
    look alike are of one song; the few others are joined."""
    second = epoch_ms_to_whole_second("ts")
    look = ["second", "userId", "level", "sessionId", "userAgent"]
    alike = plays.where(F.col("ts").isNotNull() & F.col("userId").isNotNull()).withColumn("second", second).groupBy(*look).agg(
        F.min(F.struct("song", "artist")).alias("first"), F.max(F.struct("song", "artist")).alias("last"),
        F.min("ts").alias("ts"))
    one = alike.where(F.col("first").eqNullSafe(F.col("last"))).select("second", F.col("first.song").alias("song"), F.col("first.artist").alias("artist"))
    s = _held(songs.select("title", "song_id").distinct(), {"song": "title"}, "songs")
    a = _held(artists.select("name", "artist_id").distinct(), {"artist": "name"}, "artists")
    counted = one.groupBy(F.to_date("second").alias("play_date"), "song", "artist").agg(F.count("*").alias("n")).join(
        s, "song").join(a, "artist").select("play_date", (F.col("n") * F.col("songs") * F.col("artists")).alias("lake_rows"))
    several = alike.where(~F.col("first").eqNullSafe(F.col("last"))).select(*look)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"q.{c}")) for c in look]
    theirs = plays.withColumn("second", second).alias("p").join(several.alias("q"), same, "left_semi")
    joined = facts.fact_plays_lake(theirs, songs, artists).select(
        F.to_date("start_time").alias("play_date"), F.lit(1).cast("bigint").alias("lake_rows"))
    return counted.unionAll(joined).groupBy("play_date").agg(F.sum("lake_rows").alias("lake_rows"))


def reconcile(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row for each date with plays: the rows that each fact has for it, and the plays it lost."""
    users, songs, artists = dims.users_dim(plays), dims.songs_dim(catalogue), dims.artists_dim(catalogue)
    pairs = songs.select("title", "artist_id").join(artists.select("artist_id", "name"), "artist_id")
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    counted = plays.groupBy(
        F.to_date(epoch_ms_to_whole_second("ts")).alias("play_date"), user_id_int("userId").alias("user_id"),
        (F.col("ts").isNotNull() & F.col("userId").isNotNull()).alias("in_lake"), "song", "artist",
        round_whole("length").alias("seconds")).agg(F.count("*").alias("plays"))
    joined = (counted.join(_held(users, {"user_id": "user_id"}, "u"), "user_id", "left")
              .join(_held(pairs, {"song": "title", "artist": "name"}, "w"), ["song", "artist"], "left")
              .join(_held(catalogue, {"song": "title", "artist": "artist_name", "seconds": round_whole("duration")}, "h"),
                    ["song", "artist", "seconds"], "left")
              .join(_held(songs, {"song": "title"}, "s"), "song", "left")
              .join(_held(artists, {"artist": "name"}, "a"), "artist", "left"))
    n, warehouse = F.col("plays"), count("u") * count("w")
    lake = F.col("in_lake") & F.col("s").isNotNull() & F.col("a").isNotNull()
    daily = joined.groupBy("play_date").agg(
        F.sum("plays").alias("plays"), F.sum(n * warehouse).alias("warehouse_rows"),
        F.sum(F.when(warehouse == 0, n).otherwise(0)).alias("warehouse_lost"),
        F.sum(F.when(lake, 0).otherwise(n)).alias("lake_lost"),
        F.sum(n * F.greatest(count("h"), F.lit(1))).alias("hourly_rows"),
        F.sum(F.when(F.col("h").isNull(), n).otherwise(0)).alias("hourly_unmatched"))
    return daily.join(lake_rows_by_date(plays, songs, artists), "play_date", "left").select(
        "play_date", "plays", "warehouse_rows", "warehouse_lost", count("lake_rows").alias("lake_rows"), "lake_lost",
        "hourly_rows", "hourly_unmatched")


def reconcile_profiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which plays each profile's fact loses or repeats, for each UTC date."""
    use_utc(spark)
    return reconcile(dims.song_plays(play_log(spark, data_dir)), song_catalog(spark, data_dir))


RECONCILE_PROFILES_DAILY_SQL = f"""
WITH p AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS play_date FROM play_log WHERE page = 'NextSong'),
w AS (SELECT CAST(start_time AS DATE) AS d, count(*) AS n FROM ({FACT_PLAYS_WAREHOUSE_SQL}) GROUP BY 1),
l AS (SELECT CAST(start_time AS DATE) AS d, count(*) AS n FROM ({FACT_PLAYS_LAKE_SQL}) GROUP BY 1),
h AS (SELECT CAST(start_time AS DATE) AS d, count(*) AS n FROM ({FACT_PLAYS_HOURLY_SQL}) GROUP BY 1),
m AS (SELECT DISTINCT title, artist_name, round(duration) AS seconds FROM song_catalog),
t AS (SELECT DISTINCT s.title, a.artist_name FROM song_catalog s JOIN song_catalog a USING (artist_id)),
g AS (SELECT play_date, count(*) AS plays,
             count(*) FILTER (WHERE TRY_CAST(trim(userId) AS INTEGER) IS NULL OR t.title IS NULL) AS warehouse_lost,
             count(*) FILTER (WHERE ts IS NULL OR userId IS NULL OR song IS NULL OR artist IS NULL
                              OR song NOT IN (SELECT title FROM song_catalog WHERE title IS NOT NULL)
                              OR artist NOT IN (SELECT artist_name FROM song_catalog WHERE artist_name IS NOT NULL)) AS lake_lost,
             count(*) FILTER (WHERE m.title IS NULL) AS hourly_unmatched
      FROM p LEFT JOIN t ON t.title = song AND t.artist_name = artist
      LEFT JOIN m ON m.title = song AND m.artist_name = artist AND m.seconds = round(length) GROUP BY 1)
SELECT g.play_date, plays, coalesce(w.n, 0) AS warehouse_rows, warehouse_lost, coalesce(l.n, 0) AS lake_rows, lake_lost,
       coalesce(h.n, 0) AS hourly_rows, hourly_unmatched
FROM g LEFT JOIN w ON w.d IS NOT DISTINCT FROM play_date LEFT JOIN l ON l.d IS NOT DISTINCT FROM play_date
LEFT JOIN h ON h.d IS NOT DISTINCT FROM play_date
"""
