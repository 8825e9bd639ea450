"""The edition change feed: redeliveries, conflicts, lateness, validation and
merging the feed into the edition records.

A redelivered change repeats its whole row, so a change is identified by its
change_id alone. The winning change of a key is the one with the highest
revision, then the latest changed_at, then the highest change_id; it is picked
with ``max`` over a struct in that order, an aggregate that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import publish_year
from folio.operators.relational import semi_join

CHANGE_FIELDS = ["key", "op", "revision", "changed_at", "received_at"]
VALUE_FIELDS = ["title", "authors", "genres", "number_of_pages", "publish_date", "publishers"]


def dedup_change_feed(changes: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies collapse)."""
    return changes.dropDuplicates(["change_id"])


def winning_order(prefix: str = "") -> list:
    return [F.col(prefix + "revision"), F.col(prefix + "changed_at"), F.col(prefix + "change_id")]


def winning_changes(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Per key, the winning change's ``fields`` (highest revision, then latest
    changed_at, then highest change_id). Redeliveries do not change a max."""
    w = F.max(F.struct(*winning_order(), *[F.col(f) for f in fields if f not in ("revision", "changed_at", "change_id")]))
    picked = changes.groupBy("key").agg(w.alias("_w"))
    return picked.select("key", "_w.*")


def change_conflicts(changes: DataFrame) -> DataFrame:
    """(key, revision) pairs claimed by two or more distinct changes."""
    return (
        dedup_change_feed(changes)
        .groupBy("key", "revision")
        .agg(F.count(F.lit(1)).alias("change_count"))
        .where(F.col("change_count") >= 2)
    )


def late_changes(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Changes delivered more than ``threshold_seconds`` after they happened."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (
        dedup_change_feed(changes)
        .where(delay_us > threshold_seconds * 1_000_000)
        .select(
            "change_id",
            "key",
            "changed_at",
            "received_at",
            F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def key_change_activity(changes: DataFrame) -> DataFrame:
    """Per edition key: distinct changes, first/last event time, and whether the
    winning change deletes the record."""
    winner = F.max(F.struct(*winning_order(), F.col("op")))
    return (
        dedup_change_feed(changes)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("change_count"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
            (winner["op"] == "delete").alias("deleted"),
        )
    )


def change_reason(publish_after: int = 1950, pages_above: int = 20):
    """The first cleaning rule an upsert breaks, or NULL for a valid change."""
    missing = F.lit(False)
    for c in ["title", "authors", "number_of_pages", "publish_date"]:
        missing = missing | F.col(c).isNull()
    tail = F.substring(F.col("publish_date"), -4, 4)
    good_year = tail.rlike("^[0-9]{4}$") & (publish_year(F.col("publish_date")) > publish_after)
    return (
        F.when(F.col("op") == "delete", F.lit(None).cast("string"))
        .when(missing, "missing_field")
        .when(F.col("genres").isNull(), "no_genres")
        .when(~F.coalesce(good_year, F.lit(False)), "publish_year")
        .when(F.col("number_of_pages") <= pages_above, "pages")
        .when(F.col("title") == "", "title")
    )


def edition_revision_history(editions: DataFrame, changes: DataFrame) -> DataFrame:
    """Every revision of an edition key in the dump or the feed, and at the last one how the merge ends.

    Both tables are reduced to one row per key and revision before revisions are numbered.
    """
    dump = editions.select("key", "revision", F.lit(True).alias("dumped"), F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint,op:string>").alias("c"))
    feed = dedup_change_feed(changes).select("key", "revision", F.lit(False).alias("dumped"), F.struct("changed_at", "change_id", "op").alias("c"))
    found = dump.unionByName(feed).groupBy("key", "revision").agg(
        F.max("dumped").alias("in_dump"), F.count("c").alias("change_count"), F.max("c").alias("c")
    )
    by_revision = Window.partitionBy("key").orderBy("revision")
    end = F.when(F.col("change_count") == 0, "base").when(F.col("c.op") == "delete", "deleted").otherwise("change")
    return found.select(
        "key", "revision", F.row_number().over(by_revision).alias("position"), "in_dump", "change_count",
        "c.op", "c.changed_at", F.when(F.lead("key").over(by_revision).isNull(), end).alias("outcome"),
    )


def validate_change_feed(changes: DataFrame) -> DataFrame:
    """Per distinct change: valid flag and the reason an upsert fails, if any."""
    checked = dedup_change_feed(changes).select("change_id", change_reason().alias("reason"))
    return checked.select("change_id", F.col("reason").isNull().alias("valid"), "reason")


def latest_base_records(editions: DataFrame, fields: list[str]) -> DataFrame:
    """Per edition key, the highest-revision row.

    Rows tied on the highest revision are resolved by the largest field values
    in ``fields`` order (``max`` over a struct), so recomputing after a failure
    always picks the same row.
    """
    others = [f for f in fields if f not in ("key", "revision")]
    picked = editions.groupBy("key").agg(F.max(F.struct("revision", *others)).alias("_b"))
    return picked.select("key", *[F.col(f"_b.{f}").alias(f) for f in others], F.col("_b.revision").alias("revision"))


def upsert_edition_changes(editions: DataFrame, changes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Merge the feed into the newest revision of each edition record.

    A key's winning change applies when the key has no base row or the change's
    revision is at least the base revision: a delete removes the key, an upsert
    replaces the six value fields and the revision (NULLs included). Otherwise
    the base row stays. ``carry`` names extra base columns kept on every row
    (NULL for keys that only exist in the feed, but their first change is their creation).

    Both sides are reduced to one row per key before the full outer join, so the
    join is one-to-one and a key with many changes cannot skew it.
    """
    carry = carry or []
    base = latest_base_records(editions, ["key", *VALUE_FIELDS, *carry, "revision"])
    win = winning_changes(changes, ["op", *VALUE_FIELDS])
    b = base.select("key", *[F.col(c).alias(f"b_{c}") for c in base.columns if c != "key"])
    w = win.select("key", *[F.col(c).alias(f"w_{c}") for c in win.columns if c != "key"])
    if "created" in carry:
        w = w.join(changes.groupBy("key").agg(F.min("changed_at").alias("w_first")), "key")
    joined = b.join(w, "key", "full_outer")
    applies = F.col("w_op").isNotNull() & (
        F.col("b_revision").isNull() | (F.col("w_revision") >= F.col("b_revision"))
    )
    kept = joined.where(~(applies & (F.col("w_op") == "delete")))
    out = [F.col("key")]
    for c in [*VALUE_FIELDS, "revision"]:
        out.append(F.when(applies, F.col(f"w_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    out.append(F.when(applies, F.lit("change")).otherwise(F.lit("base")).alias("source"))
    for c in carry:
        value = F.col(f"b_{c}")
        if c == "created":
            first = F.date_format(F.to_utc_timestamp("w_first", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            new = F.struct(F.lit("/type/datetime").alias("type"), first.alias("value"))
            value = F.when(F.col("b_revision").isNull(), new).otherwise(value)
        out.append(value.alias(c))
    return kept.select(*out)


def edit_field_changes(editions: DataFrame, changes: DataFrame) -> DataFrame:
    """Which fields each change really changed, against the state that the record had before it.

    That is the record at the highest revision below the change's own, in the dump or in the feed; where
    both have it, the feed's last change counts. Rows of the dump may differ at one revision, and
    then a field has changed only if none of them holds the new value. A deleted or unknown record has no values.
    """
    none = F.struct(*[F.lit(None).cast(changes.schema[f].dataType).alias(f) for f in VALUE_FIELDS])
    feed = dedup_change_feed(changes).withColumn("new", F.when(F.col("op") == "delete", none).otherwise(F.struct(*VALUE_FIELDS)))
    feed = feed.select("change_id", "key", "op", "revision", "changed_at", "new")
    edited = feed.groupBy("key", "revision").agg(F.array(F.max_by("new", F.struct("changed_at", "change_id"))).alias("edited"))
    dumped = semi_join(editions, feed.select("key").distinct(), "key").groupBy("key", "revision").agg(F.collect_set(F.struct(*VALUE_FIELDS)).alias("dumped"))
    states = edited.join(dumped, ["key", "revision"], "full").select("key", "revision", F.coalesce("edited", "dumped").alias("states"))
    in_order = Window.partitionBy("key").orderBy("revision")
    before = states.select("key", "revision", F.lag("revision").over(in_order).alias("previous_revision"), F.lag("states").over(in_order).alias("before"))
    rows = feed.join(before, ["key", "revision"]).withColumn("before", F.coalesce("before", F.array(none)))

    def changed(field):
        kept = F.exists("before", lambda state: state[field].eqNullSafe(F.col("new")[field]))
        return F.when(~kept, F.lit(field))

    fields = F.array_compact(F.array(*map(changed, sorted(VALUE_FIELDS))))
    return rows.select("change_id", "key", "op", "previous_revision", fields.alias("changed_fields"))
