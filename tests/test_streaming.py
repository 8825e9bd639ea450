"""Streaming jobs reach the same results as the batch operators, survive a
restart and ignore repeated input."""

from pyspark.sql import functions as F

from folio.operators import changes as CH
from folio.sources.json_lines import parse_dump_lines
from folio.sources.tables import read_table
from folio.streaming import dump_ingest, edits


def as_set(df):
    return sorted(map(repr, df.collect()))


def test_dump_ingest_stream_matches_batch_and_restarts(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "dump_lines")
    staged = str(tmp_path / "staged")
    # Stage half of the dump files, run, then stage the rest plus a repeat of one file.
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first, rest = names[: len(names) // 2], names[len(names) // 2:]
    lines.where(F.col("file_name").isin(first)).repartition(2, "file_name").write.mode("append").parquet(staged)
    paths = dump_ingest.DumpIngestPaths(*(str(tmp_path / p) for p in ("raw", "quar", "ledger", "cp")))
    dump_ingest.start_dump_ingest(spark, staged, paths, files_per_trigger=1).awaitTermination()
    lines.where(F.col("file_name").isin(rest)).repartition(2, "file_name").write.mode("append").parquet(staged)
    lines.where(F.col("file_name") == first[0]).write.mode("append").parquet(staged)
    dump_ingest.start_dump_ingest(spark, staged, paths, files_per_trigger=1).awaitTermination()
    good, bad = parse_dump_lines(lines)
    assert as_set(dump_ingest.read_raw_table(spark, paths)) == as_set(good.select(*dump_ingest.read_raw_table(spark, paths).columns))
    assert spark.read.parquet(paths.quarantine).drop("batch_id").count() == bad.count()


def winners_batch(feed):
    w = CH.winning_changes(CH.dedup_change_feed(feed), ["op", "title", "number_of_pages"])
    return w.where(F.col("op") == "upsert").select("key", "revision", "title", "number_of_pages", "changed_at")


def stage_in_delivery_order(feed, staged, chunks=4):
    us = F.unix_micros("received_at")
    cuts = feed.select(us.alias("t")).approxQuantile("t", [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (us <= F.lit(int(hi)))
        feed.where(cond).coalesce(1).write.mode("append").parquet(staged)


def test_latest_editions_stream(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "edition_changes")
    staged = str(tmp_path / "staged")
    stage_in_delivery_order(feed, staged)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    edits.start_latest_editions(spark, staged, out, cp, files_per_trigger=1).awaitTermination()
    # Redeliver everything once more: the winners must not change.
    feed.coalesce(1).write.mode("append").parquet(staged)
    edits.start_latest_editions(spark, staged, out, cp, files_per_trigger=1).awaitTermination()
    assert as_set(edits.read_latest_editions(spark, out)) == as_set(winners_batch(feed))


def test_hourly_counts_stream(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "edition_changes")
    staged = str(tmp_path / "staged")
    stage_in_delivery_order(feed, staged)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    edits.start_hourly_change_counts(spark, staged, out, cp, files_per_trigger=1).awaitTermination()
    want = (
        feed.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "op")
        .agg(F.count_distinct("change_id").alias("change_count"))
    )
    assert as_set(edits.read_hourly_change_counts(spark, out)) == as_set(want.select("window_start", "op", "change_count"))


def test_hourly_counts_survive_restart_and_redelivery(spark, sf_small, tmp_path):
    feed = read_table(spark, sf_small, "edition_changes")
    us = F.unix_micros("received_at")
    cut = feed.select(us.alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    staged, out, cp = (str(tmp_path / p) for p in ("staged", "out", "cp"))
    feed.where(us <= F.lit(int(cut))).coalesce(1).write.mode("append").parquet(staged)
    edits.start_hourly_change_counts(spark, staged, out, cp).awaitTermination()
    later = feed.where(us > F.lit(int(cut)))
    later.coalesce(1).write.mode("append").parquet(staged)
    feed.limit(50).coalesce(1).write.mode("append").parquet(staged)  # redelivered changes
    edits.start_hourly_change_counts(spark, staged, out, cp).awaitTermination()
    want = (
        feed.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "op")
        .agg(F.count_distinct("change_id").alias("change_count"))
    )
    assert as_set(edits.read_hourly_change_counts(spark, out)) == as_set(want.select("window_start", "op", "change_count"))


def test_compacted_changelog_reads_the_same(spark, odd_dir, tmp_path):
    from folio.streaming import changelog

    feed = read_table(spark, odd_dir, "edition_changes")
    staged = str(tmp_path / "staged")
    stage_in_delivery_order(feed, staged)
    out, cp, packed = str(tmp_path / "out"), str(tmp_path / "cp"), str(tmp_path / "packed")
    edits.start_latest_editions(spark, staged, out, cp, files_per_trigger=1).awaitTermination()
    changelog.compact(spark, out, ["key"], "w", packed)
    assert as_set(edits.read_latest_editions(spark, packed)) == as_set(edits.read_latest_editions(spark, out))
    assert spark.read.parquet(packed).count() == spark.read.parquet(packed).select("key").distinct().count()
