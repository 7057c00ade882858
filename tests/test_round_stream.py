"""Round totals from a stream: late rows and new lengths replace rounds that were already emitted."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from vectorlab.session import new_work_dir
from vectorlab.streaming.rounds import latest_round_totals, streaming_round_totals

SCHEMA = "run_name string, round int, part int, sent_at timestamp, features array<double>"
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_late_rows_replace_emitted_rounds_across_restarts(spark):
    root = new_work_dir(spark, "round-stream")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{root}/landing")

    def run(*rows):
        """Land made-up rows of (run, round, minute, features) as one file and go on with the stream."""
        sent = [(run, number, 0, START + timedelta(minutes=at), features) for run, number, at, features in rows]
        spark.createDataFrame(sent, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/landing")
        totals = streaming_round_totals(
            stream, f"{root}/out", f"{root}/state", f"{root}/checkpoint", final_after_ms=60_000
        )
        found = [tuple(r) for r in totals.collect()]
        assert len({r[:2] for r in found}) == len(found)
        return {r[:2]: r[2:] for r in found}

    found = run(("a", 0, 0, [1.0, 2.0]), ("a", 0, 5, [3.0, 4.0]), ("b", 0, 8, None))
    assert found == {("a", 0): ([4.0, 6.0], 2, 0), ("b", 0): (None, 0, 0)}
    # A stop within round 0 of run a loses and repeats nothing; minute 30 then makes it final.
    found = run(("a", 0, 9, [1.0, 1.0]), ("a", 1, 30, [5.0, 5.0, 5.0]))
    assert found == {("a", 0): ([5.0, 7.0], 3, 0), ("a", 1): (None, 0, 0), ("b", 0): (None, 0, 0)}
    # Late rows are counted after the round was emitted, valid or not.
    found = run(("a", 0, 300, [1.0, 1.0]), ("a", 0, 301, None), ("b", 0, 302, [1.0]))
    assert found[("a", 0)] == ([5.0, 7.0], 3, 2)
    assert found[("b", 0)] == (None, 0, 1)
    # Longer vectors become the usual ones of run a, which changes its emitted rounds.
    found = run(*(("a", 2, 400, [1.0, 0.0, 0.0]) for _ in range(5)))
    assert found == {
        ("a", 0): (None, 0, 2),
        ("a", 1): ([5.0, 5.0, 5.0], 1, 0),
        ("a", 2): ([5.0, 0.0, 0.0], 5, 0),
        ("b", 0): (None, 0, 1),
    }
    stored = latest_round_totals(spark.read.parquet(f"{root}/out")).collect()
    assert {(r.run_name, r.round) for r in stored} == {("a", 0), ("a", 1), ("b", 0)}
