"""The last match per group over records that arrive in several batches."""

from __future__ import annotations

from vectorlab.session import new_work_dir
from vectorlab.streaming.common import SnapshotTable
from vectorlab.streaming.records import streaming_last_match

SCHEMA = "record_id long, trial int, key int, hostname string, time long"


def test_every_batch_aggregates_its_records_once(spark, monkeypatch):
    plans, write = [], SnapshotTable.write

    def watched(self, state, batch_id):
        plans.append(state._jdf.queryExecution().executedPlan().toString())
        write(self, state, batch_id)

    monkeypatch.setattr(SnapshotTable, "write", watched)
    root = new_work_dir(spark, "test-last-match")
    waves = [
        [(0, 1, 1, "a", 50), (1, 1, 2, "b", 60), (2, 1, 3, "a", 10), (3, None, 1, "a", 20)],
        # An earlier match, a first match, a group's record from another host or none, a new group, and no trial again.
        [(4, 1, 1, "a", 40), (5, 1, 2, "a", 70), (6, 1, 3, None, 90), (7, 2, 1, "b", 5), (8, None, 1, "b", 30)],
        [(9, 1, 1, "a", 80)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/landing")
        found = streaming_last_match(stream, "a", 100, f"{root}/state", f"{root}/checkpoint")
    assert [plan.count("Scan ExistingRDD") for plan in plans] == [1, 1, 1]
    # Records without a trial belong to no group, so each batch adds a row of its own for them.
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 1, 20, True),
        (1, 2, 30, True),
        (1, 3, 90, True),
        (2, 1, 0, False),
        (None, 1, 80, True),
        (None, 1, 80, True),
    ]
