"""Catalogue and log curation reports: conflicting deliveries, artist variants, repeated
log records, plays that match no catalogue song, and the entries spelled most like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.unicode import fold_text
from starmart.operators.dimensions import song_plays
from starmart.operators.similar_text import closest_pairs
from starmart.session import scratch_path, use_utc
from starmart.sources.tables import play_log, song_catalog
from starmart.specs import LOG_FIELDS

SONG_VALUE_COLUMNS = ["title", "artist_id", "year", "duration"]
#: Typing errors that a played title and artist may have together, compared with a catalogue entry.
MOST_ERRORS = 2
ARTIST_VALUE_COLUMNS = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def catalogue_conflicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs delivered more than once with differing (title, artist_id, year, duration).

    The first aggregation collapses repeated equal deliveries, so the second one sees at
    most one row per variant of a song."""
    cat = song_catalog(spark, data_dir).where(F.col("song_id").isNotNull())
    per_variant = cat.groupBy("song_id", *SONG_VALUE_COLUMNS).agg(F.count("*").alias("n"))
    per_song = per_variant.groupBy("song_id").agg(
        F.count("*").alias("variants"), F.sum("n").alias("files"),
        F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"),
        F.count_distinct("title").alias("titles"))
    return per_song.where(F.col("variants") > 1)


def artist_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids listed with several (name, location, coordinates), and names shared by
    several artist ids."""
    cat = song_catalog(spark, data_dir)
    by_id = (cat.where(F.col("artist_id").isNotNull())
             .select("artist_id", *ARTIST_VALUE_COLUMNS).distinct()
             .groupBy("artist_id").agg(F.count("*").alias("count"))
             .where(F.col("count") > 1)
             .select(F.lit("artist_id").alias("kind"), F.col("artist_id").alias("value"), "count"))
    by_name = (cat.where(F.col("artist_name").isNotNull() & F.col("artist_id").isNotNull())
               .select("artist_name", "artist_id").distinct()
               .groupBy("artist_name").agg(F.count("*").alias("count"))
               .where(F.col("count") > 1)
               .select(F.lit("artist_name").alias("kind"), F.col("artist_name").alias("value"),
                       "count"))
    return by_id.unionByName(by_name)


def play_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct log record (all 18 fields, nulls equal), with the first file
    (in name order) that delivered it; copies re-sent in a later file are dropped."""
    log = play_log(spark, data_dir)
    return log.groupBy(*LOG_FIELDS).agg(F.min("src_file").alias("src_file")).select(
        "src_file", *LOG_FIELDS)


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (song, artist) pairs with no exact catalogue song, with plays, listeners, and
    hints: is the title known, and does a folded (NFC, trimmed, lower-case) match exist."""
    use_utc(spark)
    plays = song_plays(play_log(spark, data_dir))
    cat = song_catalog(spark, data_dir)
    pairs = plays.groupBy("song", "artist").agg(
        F.count("*").alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"))
    known_pairs = cat.select(F.col("title").alias("k_title"),
                             F.col("artist_name").alias("k_artist")).distinct()
    unmatched = pairs.join(known_pairs, (pairs.song == known_pairs.k_title)
                           & (pairs.artist == known_pairs.k_artist), "left_anti")
    titles = cat.select(F.col("title").alias("t_title")).distinct().withColumn("title_known",
                                                                                F.lit(True))
    folded_cat = known_pairs.select(fold_text("k_title").alias("f_title"),
                                    fold_text("k_artist").alias("f_artist")).distinct() \
        .withColumn("near_match", F.lit(True))
    u = unmatched.withColumn("u_title", fold_text("song")).withColumn("u_artist",
                                                                      fold_text("artist"))
    out = (u.join(titles, u.song == titles.t_title, "left")
           .join(folded_cat, (u.u_title == folded_cat.f_title)
                 & (u.u_artist == folded_cat.f_artist), "left"))
    return out.select("song", "artist", "plays", "users",
                      F.coalesce("title_known", F.lit(False)).alias("title_known"),
                      F.coalesce("near_match", F.lit(False)).alias("near_match"))


def suggest_matches(plays: DataFrame, catalogue: DataFrame, errors: int = MOST_ERRORS) -> DataFrame:
    """The catalogue entries spelled most like each played (song, artist) that no entry equals.

    Letter case, ways to write accents and surplus white space cost nothing.  A played pair with no
    entry within ``errors`` characters has no row; entries equally near all have one.  Rows with a null
    song, artist, title or artist name take no part."""
    spark, folder = plays.sparkSession, scratch_path(plays.sparkSession, "catalogue-matches")

    def stored(pairs: DataFrame, song: str, artist: str) -> DataFrame:
        # folding runs in Python, so it is done once, on distinct pairs
        path = f"{folder}/{song}"
        one_blank = lambda c: F.regexp_replace(fold_text(c), r"(?U)\s+", " ")
        pairs.withColumns({"folded_song": one_blank(song), "folded_artist": one_blank(artist)}).write.parquet(path)
        return spark.read.parquet(path)

    entries = catalogue.select("title", "artist_name").dropna().distinct()
    counts = plays.select("song", "artist").dropna().groupBy("song", "artist").agg(F.count("*").alias("plays"))
    unknown = stored(counts.join(entries, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")),
                                 "left_anti"), "song", "artist")
    listed = stored(entries, "title", "artist_name")
    folded = ("folded_song", "folded_artist")
    near = closest_pairs(unknown, listed, folded, errors)
    listed = listed.withColumnsRenamed({c: f"near_{c}" for c in folded})
    return near.join(unknown, [*folded]).join(listed, [f"near_{c}" for c in folded]).select(
        "song", "artist", "title", "artist_name", "distance", "plays")


def suggest_catalogue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For played songs missing from the catalogue, the entries they were probably meant to be."""
    return suggest_matches(song_plays(play_log(spark, data_dir)), song_catalog(spark, data_dir))


CATALOGUE_CONFLICTS_REPORT_SQL = """
WITH v AS (SELECT song_id, title, artist_id, year, duration, count(*) AS n
           FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT song_id, count(*) AS variants, CAST(sum(n) AS BIGINT) AS files, min(duration) AS min_duration,
       max(duration) AS max_duration, count(DISTINCT title) AS titles
FROM v GROUP BY 1 HAVING count(*) > 1
"""

ARTIST_VARIANTS_REPORT_SQL = """
SELECT 'artist_id' AS kind, artist_id AS value, count(*) AS count
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog WHERE artist_id IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'artist_name', artist_name, count(DISTINCT artist_id)
FROM song_catalog WHERE artist_name IS NOT NULL GROUP BY 2 HAVING count(DISTINCT artist_id) > 1
"""

PLAY_LOG_DEDUP_SQL = f"""
SELECT min(src_file) AS src_file, {", ".join(LOG_FIELDS)}
FROM play_log GROUP BY ALL
"""

UNMATCHED_PLAYS_REPORT_SQL = """
WITH p AS (SELECT song, artist, count(*) AS plays,
                  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
           FROM play_log WHERE page = 'NextSong' GROUP BY ALL),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist))
SELECT song, artist, plays, users,
       EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = u.song) AS title_known,
       EXISTS (SELECT 1 FROM song_catalog c
               WHERE lower(trim(nfc_normalize(c.title))) = lower(trim(nfc_normalize(u.song)))
                 AND lower(trim(nfc_normalize(c.artist_name))) = lower(trim(nfc_normalize(u.artist)))) AS near_match
FROM u
"""
