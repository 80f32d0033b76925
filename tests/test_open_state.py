import json
import os

from pyspark.sql import functions as F

from starmart.operators.sequence import merge_sessions
from starmart.session import scratch_path
from starmart.streaming import streams

COLS = "user_id int, session_start bigint, session_end bigint, records bigint"


def test_late_rows_join_open_sessions_and_old_ones_leave_the_state(spark):
    job = scratch_path(spark, "open-state")
    state = streams.OpenState(spark, job)
    # made-up sessions: (user, start, end, records), a gap of 10, and what later rows can still reach
    batches = [([(1, 0, 5, 2), (1, 30, 40, 3), (2, 8, 9, 1)], 0), ([(1, 12, 20, 1), (1, 100, 101, 1)], 15),
               ([(1, 48, 90, 1), (2, 100, 100, 4)], 60), ([(1, 200, 200, 1)], 150)]

    def run(i):
        rows, reach = batches[i]
        state.merge(i, spark.createDataFrame(rows, COLS), lambda r: merge_sessions(r, "user_id", 10, ["records"]),
                    F.col("session_end") + 10 >= reach)

    for i in range(4):
        run(i)
        if i == 2:
            run(i)  # a repeated batch changes nothing
    found = sorted(tuple(r) for r in state.entries().collect())
    assert found == [(1, 0, 101, 8), (1, 200, 200, 1), (2, 8, 9, 1), (2, 100, 100, 4)]
    assert [tuple(r) for r in spark.read.parquet(streams.batch_path(state.open, 3)).collect()] == [(1, 200, 200, 1)]
    assert not os.path.exists(streams.batch_path(state.open, 0))


def test_sessions_inside_and_beside_each_other(spark):
    rows = [(1, 0, 100, 1), (1, 20, 30, 1), (1, 109, 109, 1), (1, 120, 121, 1), (None, 5, 6, 1), (None, 7, 9, 1)]
    merged = merge_sessions(spark.createDataFrame(rows, COLS), "user_id", 10, ["records"]).collect()
    assert sorted(map(tuple, merged), key=str) == sorted([(1, 0, 109, 3), (1, 120, 121, 1), (None, 5, 9, 2)], key=str)
