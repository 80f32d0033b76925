"""The hourly profile's seven tables in the session catalog: created, loaded and reset to empty."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.plans import hourly
from starmart.plans.model import FACT_PLAYS_HOURLY_SQL
from starmart.session import scratch_path, use_utc
from starmart.sinks import catalog
from starmart.sources.tables import play_log, song_catalog
from starmart.specs import HOURLY_REQUIRED, HOURLY_TABLES


def load_checked(rows: DataFrame, database: str, table: str) -> tuple[int, int]:
    """Insert the rows that have all required columns; the numbers of rows loaded and refused."""
    complete = F.lit(True)
    for column in HOURLY_REQUIRED.get(table, []):
        complete = complete & F.col(column).isNotNull()
    catalog.insert(rows.where(complete), database, table)
    loaded = rows.sparkSession.table(f"`{database}`.`{table}`").count()
    return loaded, rows.where(~complete).count()


def load_tables(spark: SparkSession, database: str, log: DataFrame, catalogue: DataFrame) -> dict[str, tuple[int, int]]:
    """Load all seven tables, the time dimension from the plays that were loaded."""
    plays = dims.song_plays(log)
    offered = {
        "staging_events": lambda: hourly.staged_events(log),
        "staging_songs": lambda: hourly.staged_songs(catalogue),
        "songplays": lambda: facts.fact_plays_hourly(plays, catalogue),
        "users": lambda: dims.users_dim_hourly(plays),
        "songs": lambda: dims.songs_dim_hourly(catalogue),
        "artists": lambda: dims.artists_dim_hourly(catalogue),
        "time": lambda: dims.time_dim_hourly(spark.table(f"`{database}`.`songplays`"), keep_null=True),
    }
    return {table: load_checked(rows(), database, table) for table, rows in offered.items()}


def reset_hourly_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, load them, and drop and create them again; per table, the rows loaded, those
    refused for a missing required value, and those left after the reset."""
    use_utc(spark)
    database = f"hourly_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, database, scratch_path(spark, database))
    catalog.reset_schema(spark, database, HOURLY_TABLES)
    counts = load_tables(spark, database, play_log(spark, data_dir), song_catalog(spark, data_dir))
    catalog.reset_schema(spark, database, HOURLY_TABLES)
    return spark.createDataFrame(
        [(table, *n, spark.table(f"`{database}`.`{table}`").count()) for table, n in counts.items()],
        "table_name string, rows_loaded bigint, rows_refused bigint, rows_after_reset bigint")


RESET_HOURLY_SCHEMA_SQL = f"""
WITH f AS ({FACT_PLAYS_HOURLY_SQL}),
g AS (SELECT count(*) FILTER (WHERE playid IS NOT NULL AND start_time IS NOT NULL AND userid IS NOT NULL) AS loaded, count(*) AS n FROM f),
u AS (SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS id, firstName, lastName, gender, level FROM play_log WHERE page = 'NextSong'),
s AS (SELECT DISTINCT song_id AS id, title, artist_id, year, round(duration) FROM song_catalog),
a AS (SELECT DISTINCT artist_id AS id, artist_name, artist_location, round(artist_latitude), round(artist_longitude) FROM song_catalog)
SELECT 'staging_events' AS table_name, count(*) AS rows_loaded, 0 AS rows_refused, 0 AS rows_after_reset FROM play_log
UNION ALL SELECT 'staging_songs', count(*), 0, 0 FROM song_catalog
UNION ALL SELECT 'songplays', loaded, n - loaded, 0 FROM g
UNION ALL SELECT 'users', count(id), count(*) - count(id), 0 FROM u
UNION ALL SELECT 'songs', count(id), count(*) - count(id), 0 FROM s
UNION ALL SELECT 'artists', count(id), count(*) - count(id), 0 FROM a
UNION ALL SELECT 'time', loaded, 0, 0 FROM g
"""
