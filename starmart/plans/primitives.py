"""The building blocks of the loads, each as a query over the whole input tables.

Projections, the play filter, derived columns, lateral aliases, the three join shapes,
whole-row distinct, row counts and a top-ten sample; the scalar conversions (epoch times,
calendar parts, week and weekday numbering, text keys and hashes, dense identity numbers,
byte-width cutting, whole-number rounding); Parquet and catalog-table reads and writes; and
the table lifecycle (create, insert by column list or position, replace, append, drop,
reset).  Each returns what the operation produced, read back where it was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import play_hash_key, user_id_int
from starmart.functions.numbers import round_whole
from starmart.functions.text import truncate_utf8
from starmart.functions.time import (
    epoch_ms_to_text, epoch_ms_to_whole_second, iso_week, weekday_from_one, weekday_from_zero,
)
from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.identity import dense_identity, with_identity
from starmart.operators.report import star_report as join_star_report
from starmart.plans import hourly, staging, warehouse
from starmart.session import scratch_path, use_utc
from starmart.sinks import catalog, datasets
from starmart.sources.tables import (
    LOG_JSON_PATHS, LOG_LINES, PLAY_LOG, SONG_CATALOG, SONG_FILES, play_log, read_table,
    song_catalog,
)
from starmart.specs import HOURLY_TABLES, LOG_FIELDS, WAREHOUSE_TABLES, WAREHOUSE_TEXT_BYTES


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return dims.song_plays(play_log(spark, data_dir))


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- projections and filters

def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist columns of every catalogue row, picked and renamed."""
    return song_catalog(spark, data_dir).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records whose page is exactly 'NextSong' (a null page is not a play)."""
    return _plays(spark, data_dir)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its whole-second start time added in front of the other columns."""
    p = _plays(spark, data_dir)
    return p.select(epoch_ms_to_whole_second("ts").alias("start_time"), *p.columns)


def lateral_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each play second in Spark SQL, reusing the start-time alias later
    in the same select list."""
    view = _name("plays")
    _plays(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, ts div 1000)
                   AS start_time,
               hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
               month(start_time) AS month, year(start_time) AS year,
               dayofweek(start_time) - 1 AS weekday
        FROM {view} WHERE ts IS NOT NULL""")


# ---------------------------------------------------------------- joins, distinct, counts

def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play joined to every users row with its integer user id; duplicate keys
    multiply rows and null ids never match."""
    p = _plays(spark, data_dir)
    users = dims.users_dim(p)
    j = p.select("ts", "sessionId", user_id_int("userId").alias("play_user")).join(
        users, F.col("play_user") == F.col("user_id"))
    return j.select("ts", "sessionId", "user_id", "first_name", "last_name", "gender", "level")


def join_inner_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play joined to the songs with its title whose artist has the played name: the
    second key comes from a different table than the first."""
    p = _plays(spark, data_dir)
    cat = song_catalog(spark, data_dir)
    song_artist = dims.songs_dim(cat).select("song_id", "title", "artist_id").join(
        dims.artists_dim(cat).select("artist_id", "name"), "artist_id")
    j = p.select("ts", "sessionId", "song", "artist").join(
        song_artist, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("name")))
    return j.select("ts", "sessionId", "song_id", "artist_id")


def join_left_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play left-joined to raw catalogue rows on title, artist name and whole-second
    duration; unmatched plays keep null ids."""
    p = _plays(spark, data_dir).select("ts", "sessionId", "song", "artist",
                                       round_whole("length").alias("p_length"))
    c = facts.catalogue_match_keys(song_catalog(spark, data_dir))
    cond = (p.song == c.c_title) & (p.artist == c.c_artist) & (p.p_length == c.c_duration)
    return p.join(c, cond, "left").select("ts", "sessionId", "songid", "artistid")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole log records over the 18 fields (nulls equal), not by key."""
    return play_log(spark, data_dir).select(*LOG_FIELDS).distinct()


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five input tables."""
    parts = [read_table(spark, data_dir, t).agg(F.count("*").alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count")
             for t in (PLAY_LOG, LOG_LINES, SONG_CATALOG, SONG_FILES, LOG_JSON_PATHS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the star report, the first in a total order of its columns; a top-k,
    so only k rows per task travel to the final sort."""
    plays = _plays(spark, data_dir)
    cat = song_catalog(spark, data_dir)
    users, songs, artists = dims.users_dim(plays), dims.songs_dim(cat), dims.artists_dim(cat)
    fact = with_identity(facts.fact_plays_warehouse(plays, users, songs, artists), "songplay_id")
    report = join_star_report(fact, dims.time_dim_warehouse(plays), users, songs, artists)
    order = [c for c in report.columns if c != "songplay_id"] + ["songplay_id"]
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


# ---------------------------------------------------------------- scalar conversions

def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's epoch-ms time as a UTC timestamp without the milliseconds."""
    return play_log(spark, data_dir).select("ts", epoch_ms_to_whole_second("ts").alias("start_time"))


def epoch_ms_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's time as whole-second UTC text."""
    use_utc(spark)
    return play_log(spark, data_dir).select("ts", epoch_ms_to_text("ts").alias("start_time"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month and calendar year of each record's time (UTC)."""
    t = epoch_ms_to_whole_second("ts")
    return play_log(spark, data_dir).select(
        "ts", F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"), F.month(t).alias("month"),
        F.year(t).alias("year"))


def iso_week_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week of each record's time beside its calendar year."""
    t = epoch_ms_to_whole_second("ts")
    return play_log(spark, data_dir).select("ts", F.year(t).alias("year"), iso_week(t).alias("week"))


def weekday_zero_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday of each record's time, Sunday 0 to Saturday 6."""
    t = epoch_ms_to_whole_second("ts")
    return play_log(spark, data_dir).select("ts", weekday_from_zero(t).alias("weekday"))


def weekday_one_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday of each record's time, Sunday 1 to Saturday 7."""
    t = epoch_ms_to_whole_second("ts")
    return play_log(spark, data_dir).select("ts", weekday_from_one(t).alias("weekday"))


def concat_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session id and start second concatenated as text with no separator; null if either
    is null."""
    t = F.date_format(epoch_ms_to_whole_second("ts"), "yyyy-MM-dd HH:mm:ss")
    return play_log(spark, data_dir).select(
        "sessionId", "ts", F.concat(F.col("sessionId").cast("string"), t).alias("session_time"))


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32-character hex play key of each play: MD5 of session id and start second."""
    return _plays(spark, data_dir).select("sessionId", "ts",
                                          play_hash_key("sessionId", "ts").alias("playid"))


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play numbered densely from 0, deterministically whatever the partitioning."""
    p = _plays(spark, data_dir).select("src_file", *LOG_FIELDS)
    return dense_identity(p, "event_id")


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue text cut to 500 UTF-8 bytes at a character boundary."""
    cut = WAREHOUSE_TEXT_BYTES
    return song_catalog(spark, data_dir).select(
        "src_file", *[truncate_utf8(c, cut).alias(c) for c in
                      ("song_id", "title", "artist_id", "artist_name", "artist_location")])


def round_to_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue durations and coordinates rounded to whole numbers, halves away from zero."""
    return song_catalog(spark, data_dir).select(
        "src_file", round_whole("duration").alias("duration"),
        round_whole("artist_latitude").alias("artist_latitude"),
        round_whole("artist_longitude").alias("artist_longitude"))


# ---------------------------------------------------------------- Parquet reads and writes

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist dimension written as an unpartitioned dataset and read back."""
    path = f"{scratch_path(spark, 'artists')}/artists"
    datasets.overwrite(dims.artists_dim(song_catalog(spark, data_dir)), path)
    return datasets.read_dataset(spark, path)


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension overwritten twice into one dataset: read back, it holds each row
    once."""
    path = f"{scratch_path(spark, 'users')}/users"
    users = dims.users_dim(_plays(spark, data_dir))
    datasets.overwrite(users, path)
    datasets.overwrite(users, path)
    return datasets.read_dataset(spark, path)


def write_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse time dimension written partitioned by year and month, read from the
    dataset root so the partition columns come back."""
    path = f"{scratch_path(spark, 'time')}/time"
    time = dims.time_dim_warehouse(_plays(spark, data_dir))
    datasets.overwrite(time, path, ["year", "month"])
    return datasets.read_dataset(spark, path, time.schema).select(*time.columns)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension stored as a catalog table and read by name."""
    db = _warehouse_db(spark)
    catalog.create_tables(spark, db, {"users": WAREHOUSE_TABLES["users"]})
    catalog.insert(dims.users_dim(_plays(spark, data_dir)), db, "users")
    return spark.table(f"`{db}`.`users`")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake song-play fact in Spark SQL over five temporary views: plays, time, users,
    songs and artists."""
    use_utc(spark)
    plays = _plays(spark, data_dir)
    cat = song_catalog(spark, data_dir)
    names = {k: _name(k) for k in ("plays", "time", "users", "songs", "artists")}
    plays.createOrReplaceTempView(names["plays"])
    dims.time_dim_lake(plays).createOrReplaceTempView(names["time"])
    dims.users_dim_text_id(plays).createOrReplaceTempView(names["users"])
    dims.songs_dim(cat).createOrReplaceTempView(names["songs"])
    dims.artists_dim(cat).createOrReplaceTempView(names["artists"])
    kept = "start_time, year, month, userId, level, sessionId, userAgent"
    # only plays that differ in nothing but song or artist can give equal rows, so only theirs are compared
    return spark.sql(f"""
        WITH heard AS (
            SELECT DISTINCT t.start_time, t.year, t.month, p.userId, p.level, p.sessionId, p.userAgent,
                   p.song, p.artist
            FROM {names['plays']} p
            JOIN {names['time']} t ON t.ts = p.ts
            JOIN (SELECT DISTINCT userId FROM {names['users']}) u ON u.userId = p.userId),
        counted AS (SELECT *, count(*) OVER (PARTITION BY {kept}) AS n FROM heard),
        s AS (SELECT DISTINCT title, song_id FROM {names['songs']}),
        a AS (SELECT DISTINCT name, artist_id FROM {names['artists']})
        SELECT start_time, year, month, userId, level, song_id, artist_id, sessionId, userAgent
        FROM counted JOIN a ON a.name = artist JOIN s ON s.title = song WHERE n = 1
        UNION ALL
        SELECT DISTINCT start_time, year, month, userId, level, song_id, artist_id, sessionId, userAgent
        FROM counted JOIN a ON a.name = artist JOIN s ON s.title = song WHERE n > 1""")


# ---------------------------------------------------------------- catalog-table lifecycle

def _warehouse_db(spark: SparkSession) -> str:
    db = _name("starmart")
    catalog.create_database(spark, db, scratch_path(spark, db))
    return db


def insert_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact inserted into its typed table through a column list that leaves
    out the identity, which is filled in first; the table as stored."""
    db = _warehouse_db(spark)
    catalog.create_tables(spark, db, {"songplays": WAREHOUSE_TABLES["songplays"]})
    plays = _plays(spark, data_dir)
    cat = song_catalog(spark, data_dir)
    fact = facts.fact_plays_warehouse(plays, dims.users_dim(plays), dims.songs_dim(cat),
                                      dims.artists_dim(cat))
    catalog.insert(with_identity(fact, "songplay_id"), db, "songplays",
                   columns=["songplay_id", *facts.WAREHOUSE_FACT_COLUMNS])
    return spark.table(f"`{db}`.`songplays`")


def load_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact appended by position twice into its table (no deduplication); each
    distinct row with its stored copies."""
    db = _warehouse_db(spark)
    catalog.create_tables(spark, db, {"songplays": HOURLY_TABLES["songplays"]})
    fact = hourly.loadable(facts.fact_plays_hourly(_plays(spark, data_dir),
                                                   song_catalog(spark, data_dir)))
    catalog.insert(fact, db, "songplays")
    catalog.insert(fact, db, "songplays")
    stored = spark.table(f"`{db}`.`songplays`")
    return stored.groupBy(*stored.columns).agg(F.count("*").alias("copies"))


def _users_table(spark: SparkSession, data_dir: str, overwrite: bool) -> DataFrame:
    db = _warehouse_db(spark)
    catalog.create_tables(spark, db, {"users": HOURLY_TABLES["users"]})
    users = dims.users_dim_hourly(_plays(spark, data_dir))
    catalog.insert(users, db, "users")
    catalog.insert(users, db, "users", overwrite=overwrite)
    return spark.table(f"`{db}`.`users`")


def load_dimension_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly user dimension loaded twice in replace mode: the table holds one copy."""
    return _users_table(spark, data_dir, overwrite=True)


def load_dimension_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly user dimension loaded twice in append mode: every row is stored twice."""
    return _users_table(spark, data_dir, overwrite=False)


def stage_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly events staging table reloaded twice from the raw log lines by path list,
    each load replacing the table; the table as stored."""
    db = _warehouse_db(spark)
    catalog.create_tables(spark, db, {"staging_events": HOURLY_TABLES["staging_events"]})
    from starmart.sources.tables import log_json_paths, log_lines
    paths = staging.ordered_paths(log_json_paths(spark, data_dir))
    for _ in range(2):
        loaded = staging.load_log_lines_by_path(log_lines(spark, data_dir), paths)
        catalog.insert(loaded.where(F.col("reason").isNull()).select(
            *HOURLY_TABLES["staging_events"]), db, "staging_events", overwrite=True)
    return spark.table(f"`{db}`.`staging_events`")


def _loaded_warehouse(spark: SparkSession, data_dir: str, db: str) -> None:
    """Create the seven warehouse tables and fill them from one warehouse load."""
    catalog.create_tables(spark, db, WAREHOUSE_TABLES, if_not_exists=False)
    root = scratch_path(spark, "warehouse")
    warehouse.run(spark, play_log(spark, data_dir), song_catalog(spark, data_dir), root)
    for name, columns in WAREHOUSE_TABLES.items():
        stored = datasets.read_dataset(spark, f"{root}/{name}").select(*columns)
        catalog.insert(stored, db, name)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven warehouse tables created from their specs (an existing table is an error)
    and filled by one load: every table's columns, types and row count."""
    db = _warehouse_db(spark)
    _loaded_warehouse(spark, data_dir, db)
    return catalog.observed_tables(spark, db)


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven warehouse tables created, filled, then dropped if they exist: per table,
    the rows it held and whether it still exists."""
    db = _warehouse_db(spark)
    _loaded_warehouse(spark, data_dir, db)
    before = catalog.observed_tables(spark, db).select("table_name", "row_count").distinct()
    before = before.checkpoint(eager=True)
    catalog.drop_tables(spark, db, list(WAREHOUSE_TABLES))
    remaining = set(catalog.stored_tables(spark, db))
    return before.withColumn("exists_after", F.col("table_name").isin(*remaining)
                             if remaining else F.lit(False))


def reset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven warehouse tables filled by one load, then dropped and created again: every
    table present, typed and empty."""
    db = _warehouse_db(spark)
    _loaded_warehouse(spark, data_dir, db)
    catalog.reset_schema(spark, db, WAREHOUSE_TABLES)
    return catalog.observed_tables(spark, db)


# Reference SQL of the building blocks.
PROJECT_RENAME_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM song_catalog
"""
FILTER_PLAYS_SQL = "SELECT * FROM play_log WHERE page = 'NextSong'"
DERIVE_COLUMN_SQL = """
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, * FROM play_log WHERE page = 'NextSong'
"""
_T = "make_timestamp((ts // 1000) * 1000000)"
LATERAL_ALIAS_SQL = f"""
SELECT {_T} AS start_time, CAST(hour({_T}) AS INTEGER) AS hour, CAST(day({_T}) AS INTEGER) AS day,
       CAST(weekofyear({_T}) AS INTEGER) AS week, CAST(month({_T}) AS INTEGER) AS month,
       CAST(year({_T}) AS INTEGER) AS year, CAST(dayofweek({_T}) AS INTEGER) AS weekday
FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL
"""
JOIN_INNER_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
u AS (SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name,
             lastName AS last_name, gender, level FROM p)
SELECT p.ts, p.sessionId, u.user_id, u.first_name, u.last_name, u.gender, u.level
FROM p JOIN u ON u.user_id = TRY_CAST(trim(p.userId) AS INTEGER)
"""
JOIN_INNER_COMPOSITE_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog)
SELECT p.ts, p.sessionId, s.song_id, s.artist_id
FROM p JOIN s ON s.title = p.song JOIN a ON a.artist_id = s.artist_id AND a.name = p.artist
"""
JOIN_LEFT_COMPOSITE_SQL = """
SELECT p.ts, p.sessionId, c.song_id AS songid, c.artist_id AS artistid
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p LEFT JOIN song_catalog c
  ON c.title = p.song AND c.artist_name = p.artist
 AND CAST(round(c.duration) AS DECIMAL(18,0)) = CAST(round(p.length) AS DECIMAL(18,0))
"""
DISTINCT_ROWS_SQL = f"SELECT DISTINCT {', '.join(LOG_FIELDS)} FROM play_log"
COUNT_ROWS_SQL = """
SELECT 'play_log' AS table_name, count(*) AS row_count FROM play_log
UNION ALL SELECT 'log_lines', count(*) FROM log_lines
UNION ALL SELECT 'song_catalog', count(*) FROM song_catalog
UNION ALL SELECT 'song_files', count(*) FROM song_files
UNION ALL SELECT 'log_json_paths', count(*) FROM log_json_paths
"""
EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT ts, {_T} AS start_time FROM play_log"
EPOCH_MS_TO_STRING_SQL = f"SELECT ts, strftime({_T}, '%Y-%m-%d %H:%M:%S') AS start_time FROM play_log"
DATE_PARTS_SQL = f"""
SELECT ts, CAST(hour({_T}) AS INTEGER) AS hour, CAST(day({_T}) AS INTEGER) AS day,
       CAST(month({_T}) AS INTEGER) AS month, CAST(year({_T}) AS INTEGER) AS year FROM play_log
"""
ISO_WEEK_SQL = f"""
SELECT ts, CAST(year({_T}) AS INTEGER) AS year, CAST(weekofyear({_T}) AS INTEGER) AS week FROM play_log
"""
WEEKDAY_FROM_ZERO_SQL = f"SELECT ts, CAST(dayofweek({_T}) AS INTEGER) AS weekday FROM play_log"
WEEKDAY_FROM_ONE_SQL = f"SELECT ts, CAST(dayofweek({_T}) + 1 AS INTEGER) AS weekday FROM play_log"
CONCAT_AS_TEXT_SQL = f"""
SELECT sessionId, ts, CAST(sessionId AS VARCHAR) || strftime({_T}, '%Y-%m-%d %H:%M:%S') AS session_time
FROM play_log
"""
HASH_KEY_SQL = f"""
SELECT sessionId, ts, md5(CAST(sessionId AS VARCHAR) || strftime({_T}, '%Y-%m-%d %H:%M:%S')) AS playid
FROM play_log WHERE page = 'NextSong'
"""
ROUND_TO_WHOLE_SQL = """
SELECT src_file, CAST(round(duration) AS DECIMAL(18,0)) AS duration,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude FROM song_catalog
"""
LOAD_DIMENSION_REPLACE_SQL = """
SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS userid, firstName AS first_name,
       lastName AS last_name, gender, level FROM play_log WHERE page = 'NextSong'
"""
LOAD_DIMENSION_APPEND_SQL = f"""
SELECT * FROM ({LOAD_DIMENSION_REPLACE_SQL}) UNION ALL SELECT * FROM ({LOAD_DIMENSION_REPLACE_SQL})
"""
