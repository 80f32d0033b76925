from starmart.session import scratch_path
from starmart.streaming import streams

DAY = streams.DAY_MS
COLS = "src_file string, ts bigint, page string"


def _kept(rows):
    return sorted((r.src_file, r.ts) for r in rows.collect())


def test_per_file_watermark_within_and_across_batches(spark):
    progress = f"{scratch_path(spark, 'watermark')}/progress"
    # made-up records for the test: three files in one batch, then a late file
    first = spark.createDataFrame([
        ("f1", 10 * DAY, "NextSong"), ("f1", 1 * DAY, "NextSong"),
        ("f2", 7 * DAY, "NextSong"),          # 3 days behind f1's max: late for f2
        ("f2", 9 * DAY, "Home"),
        ("f3", 8 * DAY + 1, "NextSong"),      # f3's watermark is 10d - 2d = 8d
        ("f3", 8 * DAY - 1, "NextSong"),
        ("f3", None, "NextSong"),
    ], COLS)
    kept = streams.on_time(spark, first, 0, progress, 2 * DAY)
    assert _kept(kept) == [("f1", 1 * DAY), ("f1", 10 * DAY), ("f2", 9 * DAY),
                           ("f3", 8 * DAY + 1)]
    second = spark.createDataFrame([
        ("f4", 8 * DAY, "NextSong"), ("f4", 8 * DAY - 1, "NextSong"), ("f4", 20 * DAY, "x"),
    ], COLS)
    kept = streams.on_time(spark, second, 1, progress, 2 * DAY)
    assert _kept(kept) == [("f4", 8 * DAY), ("f4", 20 * DAY)]
    # a replayed batch sees only the batches before it
    again = streams.on_time(spark, second, 1, progress, 2 * DAY)
    assert _kept(again) == _kept(kept)
    assert streams.prior_max(spark, progress, 2) == 20 * DAY
