"""Dimensions of the star schema: users, songs, artists and three kinds of time dimension.

Every dimension is the set of distinct whole rows of its columns (nulls equal nulls, text
compared exactly).  A user seen with two levels, a song delivered with two durations and an
artist listed with two locations each keep one row per variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import user_id_int
from starmart.functions.text import truncate_utf8
from starmart.functions.time import (
    epoch_ms_to_text, epoch_ms_to_whole_second, iso_week, weekday_from_one, weekday_from_zero,
)
from starmart.specs import PLAY_PAGE


def song_plays(log: DataFrame) -> DataFrame:
    """Log records whose page is exactly ``NextSong``; a null page is not a play."""
    return log.where(F.col("page") == PLAY_PAGE)


def users_dim(plays: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) of plays; the id is an integer."""
    return plays.select(
        user_id_int("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()


def users_dim_text_id(plays: DataFrame) -> DataFrame:
    """Lake users: distinct (userId, firstName, lastName, gender, level), the id kept as text."""
    return plays.select("userId", "firstName", "lastName", "gender", "level").distinct()


def songs_dim(catalogue: DataFrame, text_bytes: int | None = None) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of the catalogue; year as int.

    ``text_bytes`` cuts text to that many UTF-8 bytes first, as the warehouse load does."""
    cut = (lambda c: truncate_utf8(c, text_bytes)) if text_bytes else F.col
    return catalogue.select(
        cut("song_id").alias("song_id"), cut("title").alias("title"),
        cut("artist_id").alias("artist_id"), F.col("year").try_cast("int").alias("year"),
        F.col("duration").cast("double").alias("duration"),
    ).distinct()


def artists_dim(catalogue: DataFrame, text_bytes: int | None = None) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude): one row per artist variant."""
    cut = (lambda c: truncate_utf8(c, text_bytes)) if text_bytes else F.col
    return catalogue.select(
        cut("artist_id").alias("artist_id"), cut("artist_name").alias("name"),
        cut("artist_location").alias("location"),
        F.col("artist_latitude").cast("double").alias("latitude"),
        F.col("artist_longitude").cast("double").alias("longitude"),
    ).distinct()


def _calendar(t) -> list:
    return [
        F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"), iso_week(t).alias("week"),
        F.month(t).alias("month"), F.year(t).alias("year"),
    ]


def time_dim_warehouse(plays: DataFrame) -> DataFrame:
    """One row per distinct play second: start_time and its hour, day, ISO week, month, year
    and weekday (Sunday 0).  The second is deduplicated before its parts are derived."""
    seconds = plays.select(epoch_ms_to_whole_second("ts").alias("start_time")).distinct()
    t = F.col("start_time")
    return seconds.select("start_time", *_calendar(t), weekday_from_zero(t).alias("weekday"))


def time_dim_lake(plays: DataFrame) -> DataFrame:
    """One row per distinct play millisecond, keeping ``ts``; start_time is whole-second UTC
    text and weekday counts Sunday as 1."""
    ms = plays.select("ts").distinct()
    t = epoch_ms_to_whole_second("ts")
    return ms.select(
        "ts", epoch_ms_to_text("ts").alias("start_time"), *_calendar(t),
        weekday_from_one(t).alias("weekday"),
    )


def time_dim_hourly(fact: DataFrame, keep_null: bool = False) -> DataFrame:
    """Calendar parts of every fact row, repeats included; month and weekday (Sunday '0') as
    text.  Rows without a start time are left out unless ``keep_null``."""
    rows = fact if keep_null else fact.where(F.col("start_time").isNotNull())
    t = F.col("start_time")
    return rows.select(
        "start_time", F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"),
        iso_week(t).alias("week"), F.month(t).cast("string").alias("month"),
        F.year(t).alias("year"), weekday_from_zero(t).cast("string").alias("weekday"),
    )


def users_dim_hourly(plays: DataFrame) -> DataFrame:
    """Hourly users: distinct (userid, first_name, last_name, gender, level) of plays."""
    return users_dim(plays).withColumnRenamed("user_id", "userid")


def songs_dim_hourly(catalogue: DataFrame) -> DataFrame:
    """Hourly songs: distinct (songid, title, artistid, year, duration), the duration
    rounded to whole seconds (halves away from zero), as the hourly staging stores it."""
    return catalogue.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
        F.col("year").try_cast("int").alias("year"),
        F.col("duration").cast("decimal(18,0)").alias("duration"),
    ).distinct()


def artists_dim_hourly(catalogue: DataFrame) -> DataFrame:
    """Hourly artists: distinct (artistid, name, location, latitude, longitude), with the
    coordinates rounded to whole degrees."""
    return catalogue.select(
        F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("decimal(18,0)").alias("latitude"),
        F.col("artist_longitude").cast("decimal(18,0)").alias("longitude"),
    ).distinct()
