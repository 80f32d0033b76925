"""Star-schema tables built straight from the parsed log and catalogue.

A play is a log record whose page is exactly ``NextSong``.  Each function reads only the
columns it needs; filters on ``page`` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.identity import with_identity
from starmart.operators.report import star_report as join_star_report
from starmart.session import scratch_path, use_utc
from starmart.sinks import datasets
from starmart.sources.tables import play_log, song_catalog


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return dims.song_plays(play_log(spark, data_dir))


def users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user attribute rows of song plays; one row per variant (e.g. both levels)."""
    return dims.users_dim(_plays(spark, data_dir))


def songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct song rows of the catalogue; a song with two durations keeps two rows."""
    return dims.songs_dim(song_catalog(spark, data_dir))


def artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist rows of the catalogue, one per name/location/coordinate variant."""
    return dims.artists_dim(song_catalog(spark, data_dir))


def time_dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each distinct play second (Sunday = 0)."""
    return dims.time_dim_warehouse(_plays(spark, data_dir))


def time_dim_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each distinct play millisecond, keeping ``ts`` (Sunday = 1), stored
    by year and month and read back."""
    rows, path = dims.time_dim_lake(_plays(spark, data_dir)), scratch_path(spark, "time-by-month")
    datasets.overwrite(rows, path, ["year", "month"])
    return datasets.read_dataset(spark, path, rows.schema).select(*rows.columns)


def fact_plays_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _plays(spark, data_dir)
    cat = song_catalog(spark, data_dir)
    return facts.fact_plays_warehouse(plays, dims.users_dim(plays), dims.songs_dim(cat),
                                      dims.artists_dim(cat))


def fact_plays_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _plays(spark, data_dir)
    cat = song_catalog(spark, data_dir)
    return facts.fact_plays_lake(plays, dims.songs_dim(cat), dims.artists_dim(cat))


def fact_plays_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_plays_hourly(_plays(spark, data_dir), song_catalog(spark, data_dir))


def time_dim_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every hourly fact row with a start time, repeats kept."""
    return dims.time_dim_hourly(fact_plays_hourly(spark, data_dir))


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who played which song, by whom and when: the numbered warehouse fact joined to its
    four dimensions.  All rows are returned."""
    plays = _plays(spark, data_dir)
    cat = song_catalog(spark, data_dir)
    users, songs, artists = dims.users_dim(plays), dims.songs_dim(cat), dims.artists_dim(cat)
    fact = with_identity(facts.fact_plays_warehouse(plays, users, songs, artists), "songplay_id")
    return join_star_report(fact, dims.time_dim_warehouse(plays), users, songs, artists)


# Reference SQL of the same results, over views named after the input tables.
USERS_DIM_SQL = """
SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong'
"""

SONGS_DIM_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_catalog
"""

ARTISTS_DIM_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

TIME_DIM_WAREHOUSE_SQL = """
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time
           FROM play_log WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM s
"""

TIME_DIM_LAKE_SQL = """
WITH s AS (SELECT DISTINCT ts FROM play_log WHERE page = 'NextSong'),
t AS (SELECT ts, make_timestamp((ts // 1000) * 1000000) AS st FROM s)
SELECT ts, strftime(st, '%Y-%m-%d %H:%M:%S') AS start_time, CAST(hour(st) AS INTEGER) AS hour,
       CAST(day(st) AS INTEGER) AS day, CAST(weekofyear(st) AS INTEGER) AS week,
       CAST(month(st) AS INTEGER) AS month, CAST(year(st) AS INTEGER) AS year,
       CAST(dayofweek(st) + 1 AS INTEGER) AS weekday
FROM t
"""

_PLAYS_SQL = "(SELECT * FROM play_log WHERE page = 'NextSong')"

FACT_PLAYS_WAREHOUSE_SQL = f"""
WITH p AS {_PLAYS_SQL},
u AS ({USERS_DIM_SQL}), s AS ({SONGS_DIM_SQL}), a AS ({ARTISTS_DIM_SQL})
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, u.user_id, p.level, s.song_id,
       a.artist_id, TRY_CAST(p.sessionId AS INTEGER) AS session_id, p.location,
       p.userAgent AS user_agent
FROM p JOIN u ON u.user_id = TRY_CAST(trim(p.userId) AS INTEGER)
JOIN s ON s.title = p.song
JOIN a ON a.artist_id = s.artist_id AND a.name = p.artist
"""

FACT_PLAYS_LAKE_SQL = f"""
WITH p AS {_PLAYS_SQL},
t AS ({TIME_DIM_LAKE_SQL}),
u AS (SELECT DISTINCT userId, firstName, lastName, gender, level FROM p),
s AS ({SONGS_DIM_SQL}), a AS ({ARTISTS_DIM_SQL})
SELECT DISTINCT t.start_time, t.year, t.month, p.userId, p.level, s.song_id, a.artist_id,
       p.sessionId, p.userAgent
FROM p JOIN t ON t.ts = p.ts JOIN u ON u.userId = p.userId
JOIN s ON s.title = p.song JOIN a ON a.name = p.artist
"""

FACT_PLAYS_HOURLY_SQL = f"""
WITH p AS {_PLAYS_SQL}
SELECT md5(CAST(p.sessionId AS VARCHAR) ||
           strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS playid,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       TRY_CAST(trim(p.userId) AS INTEGER) AS userid, p.level, c.song_id AS songid,
       c.artist_id AS artistid, TRY_CAST(p.sessionId AS INTEGER) AS sessionid, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN song_catalog c
  ON c.title = p.song AND c.artist_name = p.artist
 AND CAST(round(c.duration) AS DECIMAL(18,0)) = CAST(round(p.length) AS DECIMAL(18,0))
"""

TIME_DIM_HOURLY_SQL = f"""
WITH f AS ({FACT_PLAYS_HOURLY_SQL})
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f WHERE start_time IS NOT NULL
"""

#: The star report without the fact's generated key.
STAR_REPORT_SQL = f"""
WITH f AS ({FACT_PLAYS_WAREHOUSE_SQL}), t AS ({TIME_DIM_WAREHOUSE_SQL}), u AS ({USERS_DIM_SQL}),
s AS ({SONGS_DIM_SQL}), a AS ({ARTISTS_DIM_SQL})
SELECT f.session_id, f.start_time, t.week, t.weekday, f.location, f.user_agent, u.first_name AS user_name,
       u.gender AS user_gender, u.level, s.title AS song_title, a.name AS artist_name
FROM f JOIN t USING (start_time) JOIN u USING (user_id)
JOIN s ON s.song_id = f.song_id AND s.artist_id = f.artist_id JOIN a ON a.artist_id = f.artist_id
"""
