"""Bursts of edits found by a stream equal a plain replay of the whole feed, in any order of
arrival and across restarts. The changes are made up for the test."""

import datetime as dt
import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from folio.streaming.bursts import read_burst_alerts, start_burst_alerts
from folio.streaming.edits import EDIT_FEED_SCHEMA

START = dt.datetime(2021, 6, 1)
PAUSE = dt.timedelta(hours=72)


def replay(changes):
    times, out = defaultdict(list), set()
    for _, key, op, at in set(changes):
        times[key].append((at, op))
    for key, rows in times.items():
        rows.sort()
        runs = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            runs.append([row]) if row[0] - before[0] > PAUSE else runs[-1].append(row)
        out |= {(key, r[0][0], r[-1][0], len(r), sum(op == "delete" for _, op in r)) for r in runs if len(r) >= 3}
    return out


def test_bursts_equal_a_replay_after_every_restart(spark, tmp_path):
    r = random.Random(4)
    changes = [(i, f"k{r.randrange(12)}", r.choice(["upsert", "upsert", "delete"]), START + dt.timedelta(hours=r.randrange(2000))) for i in range(220)]
    exact = [(900 + i, "edge", "upsert", START + i * PAUSE) for i in range(3)] + [(910 + i, "past", "upsert", START + i * (PAUSE + dt.timedelta(microseconds=1))) for i in range(3)]
    changes = changes + exact
    arrived = changes + r.sample(changes, 60)  # some are delivered again
    r.shuffle(arrived)
    for n, part in enumerate((arrived[:100], arrived[100:180], arrived[180:])):
        rows = [(i, key, op, 1, at, at, *[None] * 6) for i, key, op, at in part]
        spark.createDataFrame(rows, EDIT_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/staged")
        start_burst_alerts(spark, f"{tmp_path}/staged", f"{tmp_path}/out", f"{tmp_path}/checkpoint", state_partitions=3).awaitTermination()
        got = read_burst_alerts(spark, f"{tmp_path}/out").collect()
        seen = arrived[: (100, 180, len(arrived))[n]]
        assert len(got) == len(replay(seen)) and {tuple(x) for x in got} == replay(seen)
    assert ("edge", START, START + 2 * PAUSE, 3, 0) in replay(changes) and not any(x[0] == "past" for x in replay(changes))


def test_many_editions_are_followed_quickly(spark, tmp_path):
    # Made-up changes: three to every edition, a day apart.
    changes = spark.range(600_000).select(
        F.col("id").alias("change_id"),
        F.concat(F.lit("k"), F.floor(F.col("id") / 3)).alias("key"),
        F.lit("upsert").alias("op"),
        F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id") % 3 * 86_400).alias("changed_at"),
    )
    changes.coalesce(4).write.parquet(f"{tmp_path}/staged")
    start = time.monotonic()
    start_burst_alerts(spark, f"{tmp_path}/staged", f"{tmp_path}/out", f"{tmp_path}/checkpoint", state_partitions=4).awaitTermination()
    bursts = read_burst_alerts(spark, f"{tmp_path}/out").groupBy("change_count", "delete_count").count().collect()
    assert [tuple(x) for x in bursts] == [(3, 0, 200_000)]
    assert time.monotonic() - start < 40
