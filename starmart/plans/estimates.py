"""Cheap answers for big logs: sketch-based distinct counts and quantiles, heavy hitters,
and a reproducible sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import song_plays
from starmart.sources.tables import play_log

QUANTILES = [0.5, 0.9, 0.99]


def _song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_plays(play_log(spark, data_dir)).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull())


def approx_distinct_listeners_per_song(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Exact plays and a HyperLogLog++ estimate of distinct listeners per (song, artist).

    A relative standard deviation of 1% keeps every estimate well within 5% while each
    group's sketch stays a fixed few kilobytes."""
    p = _song_plays(spark, data_dir)
    listener = F.when(F.col("userId") != "", F.col("userId"))
    return p.groupBy("song", "artist").agg(
        F.count("*").alias("plays"),
        F.approx_count_distinct(listener, rsd).cast("double").alias("listeners_est"))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of listening seconds per session, per session level.

    A session's level is that of its latest record (ties: paid).  The quantiles come from
    Greenwald-Khanna summaries merged across tasks, with rank error about 1/accuracy."""
    log = play_log(spark, data_dir).where(F.col("sessionId").isNotNull())
    order = F.struct(F.col("ts"), (F.col("level") == "paid"))
    sessions = log.groupBy("sessionId").agg(
        F.max_by("level", order).alias("level"),
        F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("length"))), F.lit(0.0))
        .alias("seconds"))
    q = sessions.where(F.col("level").isNotNull()).groupBy("level").agg(
        F.percentile_approx("seconds", QUANTILES, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"),
                         F.col("values").alias("value"))
    return q.select("level", F.inline(pairs)).select("level", F.col("q").cast("double"),
                                                     F.col("value").cast("double"))


def approx_top_songs(spark: SparkSession, data_dir: str, support: float = 0.001,
                     tracked: int = 1 << 14) -> DataFrame:
    """Songs whose plays reach about ``support`` of all plays (default 0.1%), with estimated counts.

    One pass fills a summary of fixed size that follows at most ``tracked`` songs; summaries of different
    tasks are merged.  A count is never too low, and too high by at most 3.5 / ``tracked`` of all plays
    (0.02%), so every song at 0.2% or more is reported and none below 0.05%."""
    p = _song_plays(spark, data_dir)
    song = F.to_json(F.struct("song", "artist"))
    most = int(2 / support)
    summary = p.select(song.alias("song")).agg(F.expr(f"approx_top_k(song, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    top = summary.select("n", F.inline("top")).where(F.col("count") >= F.lit(support) * F.col("n"))
    return top.select(F.from_json("item", "song string, artist string").alias("s"), "count").select(
        "s.song", "s.artist", F.col("count").cast("double").alias("plays_est"))


def sample_plays_by_level(spark: SparkSession, data_dir: str, seed: int = 42,
                          fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of plays: each play is kept with probability ``fraction``,
    decided by a hash of the seed and the whole row, so every level is sampled at the same
    rate and the same seed always yields the same rows, whatever the partitioning."""
    log = play_log(spark, data_dir)
    p = song_plays(log)
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in log.columns]), F.lit(1 << 30))
    chosen = p.where(draw < F.lit(int(fraction * (1 << 30))))
    return chosen.select("src_file", "sessionId", "itemInSession", "ts", "userId", "level",
                         "song", "artist")


APPROX_DISTINCT_LISTENERS_PER_SONG_SQL = """
SELECT song, artist, count(*) AS plays,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS DOUBLE) AS listeners_est
FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL
"""
