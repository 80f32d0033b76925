"""Reports that depend on the order of records in time: sessions re-derived from gaps, song
and artist transitions, subscription level changes and level history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import user_id_int, user_id_strict
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.sequence import gap_sessions, with_next, with_previous
from starmart.session import scratch_path, use_utc
from starmart.sinks import datasets
from starmart.sources.tables import play_log
from starmart.specs import CANCEL_PAGE, LOG_FIELDS, PLAY_PAGE

SESSION_GAP_MS = 30 * 60 * 1000
LEVEL_EVENT_PAGES = ["Submit Upgrade", "Submit Downgrade", CANCEL_PAGE]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return play_log(spark, data_dir)


def sessionize_by_gap(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per user re-derived from event times: a new one starts after more than
    ``gap_ms`` (30 minutes) without a record."""
    r = _log(spark, data_dir).where((F.col("userId") != "") & F.col("ts").isNotNull())
    r = r.select(user_id_int("userId").alias("user_id"), "ts", "page")
    s = gap_sessions(r, "user_id", "ts", gap_ms, [
        F.count("*").alias("records"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays")])
    return s.select("user_id", "session_seq",
                    epoch_ms_to_timestamp("session_start").alias("session_start"),
                    epoch_ms_to_timestamp("session_end").alias("session_end"), "records", "plays")


def _ordered_plays(log: DataFrame, need: list[str]) -> DataFrame:
    """Plays with non-null session, time and ``need`` columns; a record delivered again (equal
    in all fields but the file) counts once."""
    p = log.where(F.col("page") == PLAY_PAGE)
    for c in ["sessionId", "ts", *need]:
        p = p.where(F.col(c).isNotNull())
    return p.select(*LOG_FIELDS).distinct()


def song_transitions(log: DataFrame) -> DataFrame:
    """Every pair of consecutive plays in a session, ordered by ts then itemInSession."""
    p = _ordered_plays(log, ["song", "artist"]).select("sessionId", "ts", "itemInSession",
                                                         "song", "artist")
    p = with_previous(p, ["sessionId"], "ts", ["ts", "itemInSession"], ["song", "artist"])
    return p.where(F.col("prev_song").isNotNull())


def song_transition_pairs(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """How often one song directly follows another in a session (pairs seen at least twice)."""
    t = song_transitions(_log(spark, data_dir))
    return (t.groupBy(F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
                      F.col("song").alias("to_song"), F.col("artist").alias("to_artist"))
            .agg(F.count("*").alias("transitions"))
            .where(F.col("transitions") >= min_count))


def next_song_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` songs that most often follow each song directly in a session; a song's repeats
    of itself are left out, and ties go to the smaller title, then artist."""
    p = _ordered_plays(_log(spark, data_dir), ["song", "artist"])
    last = F.coalesce("itemInSession", F.lit((1 << 63) - 1))  # plays without a position come last
    p = with_previous(p.select("sessionId", "ts", last.alias("position"), "song", "artist"),
                      ["sessionId"], "ts", ["ts", "position"], ["song", "artist"])
    moved = (F.col("prev_song") != F.col("song")) | (F.col("prev_artist") != F.col("artist"))
    pairs = p.where(F.col("prev_song").isNotNull() & moved).groupBy(
        F.col("prev_song").alias("song"), F.col("prev_artist").alias("artist"),
        F.col("song").alias("next_song"), F.col("artist").alias("next_artist")).agg(
            F.count("*").alias("transitions"))
    order = Window.partitionBy("song", "artist").orderBy(F.desc("transitions"), "next_song", "next_artist")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def artist_transitions(log: DataFrame) -> DataFrame:
    """Weighted edges between the artists of consecutive plays in a session, when they differ."""
    p = _ordered_plays(log, ["artist"]).select("sessionId", "ts", "itemInSession", "artist",
                                               "song")
    p = with_previous(p, ["sessionId"], "ts", ["ts", "itemInSession"], ["artist", "song"])
    edges = p.where(F.col("prev_artist").isNotNull() & (F.col("prev_artist") != F.col("artist")))
    return edges.groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst")).agg(
        F.count("*").cast("double").alias("weight"))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of artists over listening transitions between consecutive plays."""
    from starmart.operators.graph import pagerank
    log = _log(spark, data_dir)
    nodes = _ordered_plays(log, ["artist"]).select(F.col("artist").alias("node")).distinct()
    ranks = pagerank(nodes, artist_transitions(log))
    return ranks.select(F.col("node").alias("artist"), "rank")


def level_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's upgrades, downgrades and cancellations with the level before (the record's
    own) and after (the level of the user's next record with a later time)."""
    r = _log(spark, data_dir).where((F.col("userId") != "") & F.col("ts").isNotNull())
    r = r.withColumn("user_id", user_id_int("userId"))
    # one level per (user, time): the first record of that millisecond
    at = r.groupBy("user_id", "ts").agg(
        F.min_by("level", F.struct("itemInSession", "level")).alias("level_at"))
    at = with_next(at, ["user_id"], "ts", ["ts"], ["level_at"])
    events = r.where(F.col("page").isin(*LEVEL_EVENT_PAGES)).select(
        "user_id", "ts", "page", F.col("level").alias("level_before")).distinct()
    out = events.join(at.select("user_id", "ts", F.col("next_level_at").alias("level_after")),
                      ["user_id", "ts"], "left")
    return out.select("user_id", epoch_ms_to_timestamp("ts").alias("event_time"), "page",
                      "level_before", "level_after")


def level_history(records: DataFrame) -> DataFrame:
    """Validity intervals of each user's level: one row per run of equal levels in time order
    (ts, then itemInSession, then level); the last run is open (``valid_to`` null)."""
    r = records.select("user_id", "ts", "itemInSession", "level")
    r = with_previous(r, ["user_id"], "ts", ["ts", "itemInSession", "level"], ["level"])
    starts = r.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    w = Window.partitionBy("user_id").orderBy("ts", "itemInSession", "level")
    runs = starts.select("user_id", "level", F.col("ts").alias("from_ts"),
                         F.lead("ts").over(w).alias("to_ts"))
    return runs.select("user_id", "level", epoch_ms_to_timestamp("from_ts").alias("valid_from"),
                       epoch_ms_to_timestamp("to_ts").alias("valid_to"),
                       F.col("to_ts").isNull().alias("is_current"))


HISTORY_BUCKETS = 64


def level_records(log: DataFrame) -> DataFrame:
    """(user_id, ts, itemInSession, level) of records with a digit user id, a time and a
    level, once each, with the user's storage bucket."""
    r = log.select(user_id_strict("userId").alias("user_id"), "ts", "itemInSession", "level")
    r = r.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    return r.distinct().withColumn("bucket", F.pmod(F.col("user_id"), F.lit(HISTORY_BUCKETS)))


def merge_level_history(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Merge a batch of log records into the stored level history below ``root``.

    The store keeps each user's level records (partitioned by user bucket) beside the
    history; a late record can split or join intervals, so the history of every bucket the
    batch touches is derived again from its records and replaces that bucket only."""
    records, history = f"{root}/level_records", f"{root}/level_history"
    batch_records = level_records(batch)
    # the buckets this batch touches: a small list, taken before the records are replaced
    touched = [r[0] for r in batch_records.select("bucket").distinct().collect()]
    merged = batch_records
    if datasets.exists(spark, records):
        stored = datasets.read_dataset(spark, records).where(F.col("bucket").isin(*touched))
        merged = stored.unionByName(batch_records).distinct()
    datasets.replace_partitions(spark, merged, records, ["bucket"])
    recs = datasets.read_dataset(spark, records).where(F.col("bucket").isin(*touched))
    hist = level_history(recs).withColumn("bucket", F.pmod(F.col("user_id"),
                                                           F.lit(HISTORY_BUCKETS)))
    datasets.replace_partitions(spark, hist, history, ["bucket"])


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of each user's subscription level as validity intervals, merged into the
    stored history one delivery month at a time, newest first: late records are placed by
    their time, not by arrival."""
    from starmart.plans.merges import batches_by_month
    use_utc(spark)
    root = scratch_path(spark, "level-history")
    for batch in batches_by_month(play_log(spark, data_dir)):
        merge_level_history(spark, batch, root)
    return datasets.read_dataset(spark, f"{root}/level_history").select(
        "user_id", "level", "valid_from", "valid_to", "is_current")


SESSIONIZE_BY_GAP_SQL = """
WITH r AS (SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, ts, page FROM play_log
           WHERE userId <> '' AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS s FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS seq FROM g)
SELECT user_id, CAST(seq AS INTEGER) AS session_seq, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS records,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY user_id, seq
"""

SONG_TRANSITION_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT {", ".join(LOG_FIELDS)} FROM play_log
           WHERE page = 'NextSong' AND sessionId IS NOT NULL AND ts IS NOT NULL
             AND song IS NOT NULL AND artist IS NOT NULL),
t AS (SELECT lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist,
             song AS to_song, artist AS to_artist
      FROM p WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, song, artist))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions
FROM t WHERE from_song IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

NEXT_SONG_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT {", ".join(LOG_FIELDS)} FROM play_log
           WHERE page = 'NextSong' AND sessionId IS NOT NULL AND ts IS NOT NULL
             AND song IS NOT NULL AND artist IS NOT NULL),
t AS (SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
      FROM p WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession NULLS LAST, song, artist)),
c AS (SELECT song, artist, next_song, next_artist, count(*) AS transitions FROM t
      WHERE next_song IS NOT NULL AND (song <> next_song OR artist <> next_artist) GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY song, artist
                                  ORDER BY transitions DESC, next_song, next_artist) AS INTEGER) AS rank
FROM c QUALIFY rank <= 5
"""

LEVEL_CHANGE_EVENTS_SQL = """
WITH r AS (SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, ts, itemInSession, page, level
           FROM play_log WHERE userId <> '' AND ts IS NOT NULL),
a AS (SELECT user_id, ts, arg_min(level, (itemInSession, level)) AS level_at FROM r GROUP BY ALL),
n AS (SELECT user_id, ts, lead(level_at) OVER (PARTITION BY user_id ORDER BY ts) AS level_after FROM a),
e AS (SELECT DISTINCT user_id, ts, page, level AS level_before FROM r
      WHERE page IN ('Submit Upgrade', 'Submit Downgrade', 'Cancellation Confirmation'))
SELECT e.user_id, make_timestamp(e.ts * 1000) AS event_time, e.page, e.level_before, n.level_after
FROM e LEFT JOIN n USING (user_id, ts)
"""

USERS_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT CAST(userId AS INTEGER) AS user_id, ts, itemInSession, level FROM play_log
           WHERE regexp_matches(userId, '^[0-9]+$') AND ts IS NOT NULL AND level IS NOT NULL),
p AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, itemInSession, level) AS prev FROM r),
s AS (SELECT * FROM p WHERE prev IS NULL OR prev <> level),
x AS (SELECT user_id, level, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, itemInSession, level) AS to_ts FROM s)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from, make_timestamp(to_ts * 1000) AS valid_to,
       to_ts IS NULL AS is_current FROM x
"""
