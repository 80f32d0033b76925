"""What to listen to next: songs with similar listeners, and songs recommended to each user.

Recommendations come from user and song factors learned from play counts.  Scoring every song for
every user would cost their product, so each user gets a bounded set of songs to score: the most
played ones that are new to them, and the most played ones of their favourite artists.
"""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import user_id_strict
from starmart.operators.dimensions import song_plays
from starmart.operators.ranking import number_by
from starmart.operators.similar_sets import most_similar
from starmart.session import scratch_path
from starmart.sources.tables import play_log

#: Plays before this time (2019-01-01 UTC, epoch ms) are learned from, later ones test the result.
AS_OF_MS = 1_546_300_800_000
RECOMMENDED = 10
#: Most played songs scored for each user besides as many as the user has played already.
POPULAR = 100
#: Favourite artists of a user, and songs of each that are scored.
ARTISTS, SONGS_OF_ARTIST = 5, 20
FACTORS, TURNS, PULL, CONFIDENCE = 8, 10, 0.1, 1.0

log = logging.getLogger(__name__)


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five songs most alike each song by their sets of listeners, for "fans also like" lists.

    Two songs are alike if they share at least two listeners and 30% of the listeners of either."""
    listened = song_plays(play_log(spark, data_dir)).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & (F.col("userId") != ""))
    return most_similar(listened, ["song", "artist"], "userId").select(
        "song", "artist", "similar_song", "similar_artist", F.col("common").alias("common_listeners"),
        "similarity", F.col("rank").cast("int").alias("rank"))


SONG_SIMILARITIES_SQL = """
WITH l AS (SELECT DISTINCT song, artist, userId FROM play_log
           WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT song, artist, count(*) AS n FROM l GROUP BY ALL),
c AS (SELECT a.song, a.artist, b.song AS similar_song, b.artist AS similar_artist, count(*) AS common_listeners
      FROM l a JOIN l b ON a.userId = b.userId AND (a.song, a.artist) <> (b.song, b.artist)
      GROUP BY ALL HAVING count(*) >= 2)
SELECT c.*, common_listeners / (x.n + y.n - common_listeners) AS similarity
FROM c JOIN n x ON x.song = c.song AND x.artist = c.artist
JOIN n y ON y.song = similar_song AND y.artist = similar_artist
WHERE common_listeners / (x.n + y.n - common_listeners) >= 0.3
"""


def user_song_plays(plays: DataFrame) -> DataFrame:
    """(user_id, song, artist, ts) of plays by users with a numeric id."""
    return plays.select(user_id_strict("userId").alias("user_id"), "song", "artist", "ts").dropna()


def _to_score(counts: DataFrame, songs: DataFrame) -> DataFrame:
    """(user_id, place) of the songs to score for each user, none of them played by that user.

    A user who has played n songs gets the n + POPULAR most played ones, less the own ones, so at
    least RECOMMENDED remain if there are as many.  The rows grow with the log, not with users times songs."""
    places = songs.count()
    popular = counts.groupBy("user_id").agg(F.count("*").alias("n")).select("user_id", F.explode(
        F.sequence(F.lit(1), F.least(F.col("n") + POPULAR, F.lit(places)).cast("int"))).alias("place"))
    most = Window.partitionBy("user_id").orderBy(F.desc("plays"), "artist")
    favourites = counts.groupBy("user_id", "artist").agg(F.sum("plays").alias("plays")).withColumn(
        "n", F.row_number().over(most)).where(F.col("n") <= ARTISTS).select("user_id", "artist")
    known = songs.withColumn("n", F.row_number().over(Window.partitionBy("artist").orderBy("place"))).where(
        F.col("n") <= SONGS_OF_ARTIST).select("artist", "place")
    both = popular.unionByName(favourites.join(known, "artist").select("user_id", "place")).distinct()
    return both.join(counts, ["user_id", "place"], "left_anti")


def recommend(earlier: DataFrame, folder: str) -> DataFrame:
    """Ten songs for every user of ``earlier`` (user_id, song, artist) that somebody else has played.

    Returns user_id, rank, song, artist, score and ``by_plays``, the song's place among the scored songs
    if they were ordered by plays alone.  Working tables are kept in ``folder``."""
    spark = earlier.sparkSession
    number_by(earlier.groupBy("song", "artist").agg(F.count("*").alias("plays")), "plays", ["song", "artist"], "place").select(
        "song", "artist", F.col("place").cast("int").alias("place")).write.parquet(f"{folder}/songs")
    songs = spark.read.parquet(f"{folder}/songs")
    earlier.groupBy("user_id", "song", "artist").agg(F.count("*").alias("plays")).join(
        songs, ["song", "artist"]).select("user_id", "place", "artist", "plays").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    if counts.isEmpty():  # nothing to learn from
        return spark.createDataFrame([], "user_id int, rank int, song string, artist string, score double, by_plays int")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = ALS(userCol="user_id", itemCol="place", ratingCol="plays", implicitPrefs=True, rank=FACTORS, maxIter=TURNS,
                regParam=PULL, alpha=CONFIDENCE, seed=1, numUserBlocks=blocks, numItemBlocks=blocks).fit(counts)
    users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("taste"))
    factors = model.itemFactors.select(F.col("id").alias("place"), F.col("features").alias("kind"))
    score = F.aggregate(F.zip_with("taste", "kind", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda a, b: a + b)
    scored = _to_score(counts, songs).join(users, "user_id").join(factors, "place").select("user_id", "place", score.alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    ranked = scored.withColumns({"rank": F.row_number().over(best),
                                 "by_plays": F.row_number().over(Window.partitionBy("user_id").orderBy("place"))})
    chosen = ranked.where((F.col("rank") <= RECOMMENDED) | (F.col("by_plays") <= RECOMMENDED))
    return chosen.join(songs, "place").select("user_id", "rank", "song", "artist", "score", "by_plays")


def recommendation_hits(chosen: DataFrame, later: DataFrame) -> DataFrame:
    """One row: hits of the recommended songs, and of the most played songs new to each user."""
    heard = later.select("user_id", "song", "artist").distinct()
    return chosen.join(heard, ["user_id", "song", "artist"]).agg(
        F.count_if(F.col("rank") <= RECOMMENDED).alias("hits"),
        F.count_if(F.col("by_plays") <= RECOMMENDED).alias("comparison_hits"))


def song_recommendations(spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Ten songs for every user that they haven't played, learned from all plays before a moment.

    How many of them the users did play later is stored beside the result, and logged."""
    folder = scratch_path(spark, "recommendations")
    plays = user_song_plays(song_plays(play_log(spark, data_dir)))
    recommend(plays.where(F.col("ts") < as_of_ms), folder).write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")
    recommendation_hits(chosen, plays.where(F.col("ts") >= as_of_ms)).write.parquet(f"{folder}/hits")
    log.info("recommended songs played later, and most played songs played later: %s",
             spark.read.parquet(f"{folder}/hits").first())
    return chosen.where(F.col("rank") <= RECOMMENDED).select("user_id", F.col("rank").cast("int").alias("rank"), "song", "artist", "score")
