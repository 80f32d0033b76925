"""Storage layouts for fast reads: the song dimension bucketed by artist and the song-play fact
clustered by time and user; and catalogue songs that were played before their file arrived
(loaded without song ids)."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators import dimensions as dims
from starmart.plans.merges import new_song_files
from starmart.plans.model import fact_plays_warehouse
from starmart.session import scratch_path
from starmart.sinks import datasets
from starmart.sources import json_records as jr
from starmart.sources.tables import play_log, song_catalog, song_files

SONG_BUCKETS = 16
CLUSTERED_FILES = 64
_BUCKET_OF_FILE = r"_(\d{5})(\.c\d{3})?\.[^/]*$"


def songs_bucketed_by_artist(spark: SparkSession, data_dir: str,
                             buckets: int = SONG_BUCKETS) -> DataFrame:
    """Write the song dimension as a table bucketed by artist_id and sorted by year within
    buckets; per artist, the songs read back and the number of buckets holding them (1
    for every artist, so a join or aggregation by artist needs no shuffle)."""
    name = f"songs_by_artist_{uuid.uuid4().hex[:12]}"
    path = f"{scratch_path(spark, 'songs-bucketed')}/{name}"
    songs = dims.songs_dim(song_catalog(spark, data_dir))
    datasets.write_bucketed(songs, name, path, "artist_id", buckets, sort_by=["year"])
    stored = spark.table(name)
    bucket = F.regexp_extract(F.col("_metadata.file_name"), _BUCKET_OF_FILE, 1).cast("int")
    return stored.groupBy("artist_id").agg(F.count("*").alias("songs"),
                                           F.count_distinct(bucket).cast("int").alias("buckets"))


def songs_played_before_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """New catalogue songs (from newly arrived files, absent from the catalogue) that plays
    already name exactly, with their plays and first and last play time."""
    new = jr.good(new_song_files(song_files(spark, data_dir))).where(
        F.col("song_id").isNotNull()).select("song_id", "title", "artist_name").distinct()
    known = song_catalog(spark, data_dir).select("song_id").where(F.col("song_id").isNotNull())
    new = new.join(known, "song_id", "left_anti")
    # plays reduced per (title, artist) before meeting the few new songs
    per_pair = dims.song_plays(play_log(spark, data_dir)).groupBy("song", "artist").agg(
        F.count("*").alias("plays"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    j = new.join(per_pair, (new.title == per_pair.song) & (new.artist_name == per_pair.artist))
    out = j.groupBy("song_id").agg(F.sum("plays").alias("plays"), F.min("first_ts").alias("f"),
                                   F.max("last_ts").alias("l"))
    return out.select("song_id", "plays", epoch_ms_to_timestamp("f").alias("first_play"),
                      epoch_ms_to_timestamp("l").alias("last_play"))


def _slice_of(column: Column, cuts: list) -> Column:
    """The number of cut points that a value lies above; 0 for null."""
    above = [F.when(column > F.lit(cut), 1).otherwise(0) for cut in cuts]
    return sum(above[1:], above[0]) if above else F.lit(0)


def write_clustered(df: DataFrame, path: str, time: str, key: str, files: int = CLUSTERED_FILES) -> None:
    """Store rows in at most ``files`` files, each with a narrow range of times and of keys.

    The dates and the keys that occur are each cut into slices of equally many values, and a pair of slices
    makes a cell.  However unevenly the rows lie, a date or key is then in one slice only.  About a quarter of the
    files is left to divide cells with many rows.  Null times lie in the first slice."""
    slices = max(1, math.isqrt(files * 3 // 4))
    shares = [i / slices for i in range(1, slices)]
    date = F.to_date(time)

    def cuts(column: Column) -> list:
        values = df.select(column.alias("v")).distinct().agg(F.percentile_approx("v", shares or [0.5], 10_000)).first()[0]
        return sorted(set(values or [])) if shares else []

    cell = _slice_of(F.datediff(date, F.lit("1970-01-01")), cuts(F.datediff(date, F.lit("1970-01-01")))) * slices + _slice_of(
        F.col(key), cuts(F.col(key)))
    rows = df.withColumn("cell", cell)
    sizes = {r.cell: r["count"] for r in rows.groupBy("cell").count().collect()}  # one row for each cell
    spare, total = files - slices * slices, max(1, sum(sizes.values()))
    parts = F.create_map(*[F.lit(x) for c, n in sizes.items() for x in (c, 1 + spare * n // total)]) if sizes else None
    if parts is not None:
        part = F.pmod(F.xxhash64(*df.columns), parts[F.col("cell")])
        rows = rows.withColumn("cell", F.col("cell") * files + part)
    rows.repartition(files, "cell").sortWithinPartitions("cell", time, key).write.partitionBy("cell").parquet(path)


def fact_clustered_by_time_and_user(spark: SparkSession, data_dir: str, files: int = CLUSTERED_FILES) -> DataFrame:
    """Store the warehouse fact so that reading a few days and reading a few users both skip most of its
    files; each file's name below the dataset's folder, rows and ranges."""
    path = scratch_path(spark, "fact-clustered")
    fact = fact_plays_warehouse(spark, data_dir)
    write_clustered(fact, path, "start_time", "user_id", files)
    return datasets.read_dataset(spark, path, fact.schema).groupBy(F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0).alias("file")).agg(
        F.count("*").alias("rows"), F.min("start_time").alias("min_start_time"), F.max("start_time").alias("max_start_time"),
        F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"))


SONGS_PLAYED_BEFORE_ARRIVAL_SQL = """
WITH n AS (SELECT DISTINCT json_extract_string(body, '$.song_id') AS song_id,
                  json_extract_string(body, '$.title') AS title,
                  json_extract_string(body, '$.artist_name') AS artist_name
           FROM song_files WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
m AS (SELECT * FROM n WHERE song_id IS NOT NULL
      AND song_id NOT IN (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL))
SELECT m.song_id, count(*) AS plays, make_timestamp(min(p.ts) * 1000) AS first_play,
       make_timestamp(max(p.ts) * 1000) AS last_play
FROM m JOIN play_log p ON p.page = 'NextSong' AND p.song = m.title AND p.artist = m.artist_name
GROUP BY 1
"""

SONGS_BUCKETED_BY_ARTIST_SQL = """
SELECT artist_id, count(*) AS songs, 1 AS buckets
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog) GROUP BY 1
"""
