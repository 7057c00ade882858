"""Gathering keyed records, last-match ages and integer means."""

from __future__ import annotations

from pyspark.sql import functions as F

from vectorlab.operators import records as rec


def keyed(spark):
    rows = [(0, 1, "a", 100), (0, 2, "b", 110), (0, 3, "a", 130), (1, 1, "b", 100)]
    return spark.createDataFrame(rows, "key int, seq int, hostname string, time bigint")


def test_gather_keeps_every_record_in_order(spark):
    got = {r["key"]: r for r in rec.gather_by_key(keyed(spark), ["key"], ["seq", "hostname"], ["seq"]).collect()}
    assert [x["seq"] for x in got[0]["records"]] == [1, 2, 3]
    assert got[0]["n_records"] == 3 and got[1]["n_records"] == 1


def test_last_match_keeps_unmatched_groups(spark):
    df = keyed(spark)
    got = {
        r["key"]: (r["elapsed_ms"], r["matched"])
        for r in rec.last_match_elapsed(df, ["key"], F.col("hostname") == "a", "time", 200, ["seq"]).collect()
    }
    assert got == {0: (70, True), 1: (0, False)}


def test_mean_truncates(spark):
    a = spark.createDataFrame([(70,), (0,)], "elapsed_ms bigint")
    assert rec.mean_elapsed(a).first()["mean_ms"] == 35
    b = spark.createDataFrame([(1,), (2,), (2,), (2,)], "elapsed_ms bigint")
    assert rec.mean_elapsed(b).first()["mean_ms"] == 1
    c = spark.createDataFrame([(-7,), (0,)], "elapsed_ms bigint")
    assert rec.mean_elapsed(c).first()["mean_ms"] == -3


def test_wide_payload_gathers_whole(spark):
    rows = [(0, i, list(range(16000))) for i in range(4)]
    df = spark.createDataFrame(rows, "key int, seq int, payload array<int>")
    g = rec.gather_by_key(df, ["key"], ["payload"], ["seq"]).first()
    assert sum(sum(r["payload"]) for r in g["records"]) == 511_968_000


def test_chunked_gather_keeps_order_and_bounds_chunks(spark):
    import random

    rnd = random.Random(4)
    rows = [(0, rnd.randint(0, 5000), i) for i in range(3000)]
    rows += [(1, rnd.randint(0, 50), 10_000 + i) for i in range(40)]
    rows += [(2, 7, 20_000 + i) for i in range(500)]  # one repeated time: stays in one chunk
    df = spark.createDataFrame(rows, "key int, time int, id int")
    out = rec.gather_by_key_chunked(df, ["key"], ["id", "time"], ["time", "id"], records_per_chunk=400)
    got = {}
    for r in out.collect():
        got.setdefault(r["key"], []).append((r["chunk"], r["records"], r["n_records"]))
    for key in (0, 1, 2):
        chunks = sorted(got[key], key=lambda c: c[0])
        flat = [(x["time"], x["id"]) for _, recs, _ in chunks for x in recs]
        assert flat == sorted((t, i) for k, t, i in rows if k == key)
    assert max(n for _, _, n in got[0]) <= 600
    assert len(got[0]) >= 6
