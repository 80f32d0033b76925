import datetime as dt

import pytest

from starmart.plans import archive
from starmart.session import scratch_path
from starmart.sinks import datasets
from starmart.sources.tables import play_log
from starmart.specs import LOG_FIELDS
from tests.compare import assert_same_rows

# Made-up log lines for the test, with the fields that each one fills, or why it is set aside.
LINES = {
    '{"ts":1541105830796,"userId":"12","song":"a","length":"2.50"}': {"ts": 1541105830796, "userId": "12", "song": "a", "length": 2.5},
    '{"song":"a", "length":2.5, "userId":12, "ts":"1541105830796", "clientVersion":true}': {},  # the same record
    '{"UserID":5,"userId":1.50,"sessionId":""}': {"userId": "1.50"},
    '{"userId":"guest-7","userAgent":"%s"}' % ("é" * 900): {"userId": "guest-7", "userAgent": "é" * 900},
    '{"artist":true}': "bad_value",
    '{"song":{"title":"x"}}': "bad_value",
    '{"ts":"soon"}': "bad_value",
    '{"ts":1}{"ts":2}': "malformed",
    '{"ts":1,"song":"cut o': "malformed",
    "  ": {},
}


def test_archive_matches_sql(spark, sf01):
    found = archive.etl_log_archive(spark, sf01)
    assert found.columns == [*LOG_FIELDS, "event_date"]
    assert_same_rows(found, sf01, archive.ETL_LOG_ARCHIVE_SQL)


@pytest.mark.parametrize("lines_first", [True, False])
def test_merging_in_any_order_and_again_gives_the_same_archive(spark, sf001, lines_first):
    root = scratch_path(spark, "archive")
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)], "src_file string, line_no int, line string")
    log = play_log(spark, sf001).where("ts < 1541203200000 or ts is null")  # a few records are enough
    merges = [lambda: archive.merge_lines(spark, lines, root), lambda: archive.merge_records(spark, log, root)]
    for merge in merges if lines_first else merges[::-1]:
        merge()
    files = lambda: set(datasets.read_dataset(spark, f"{root}/records").inputFiles())
    rows = lambda name: sorted(map(str, datasets.read_dataset(spark, f"{root}/{name}").collect()))
    before = rows("records"), rows("set_aside")
    stored = files()
    for merge in merges:
        merge()
    assert (rows("records"), rows("set_aside")) == before and stored <= files()

    found = {tuple(r) for r in datasets.read_dataset(spark, f"{root}/records").select(*LOG_FIELDS, "event_date").collect()}
    own = {tuple(r) for r in log.select(*LOG_FIELDS).collect()}
    day = lambda ts: ts and dt.date(1970, 1, 1) + dt.timedelta(days=ts // 86_400_000)
    expected = own | {tuple(v.get(f) for f in LOG_FIELDS) for v in LINES.values() if isinstance(v, dict) and v}
    assert found == {(*r, day(r[LOG_FIELDS.index("ts")])) for r in expected}
    assert len(before[0]) == len(found)
    aside = datasets.read_dataset(spark, f"{root}/set_aside").collect()
    assert {(r.src_file, r.line_no, r.reason) for r in aside} == {
        ("f", i, v) for i, v in enumerate(LINES.values()) if isinstance(v, str)}
