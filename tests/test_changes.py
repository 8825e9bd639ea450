"""Change-feed operations on a small made-up feed and on the staged feed."""

import datetime as dt


from folio.operators import changes as CH
from folio.sources.tables import read_table

T0 = dt.datetime(2021, 6, 1, 0, 0, 0)

FEED_SCHEMA = (
    "change_id bigint, key string, op string, revision bigint, changed_at timestamp, received_at timestamp, "
    "title string, authors array<struct<key:string>>, genres array<string>, number_of_pages bigint, "
    "publish_date string, publishers array<string>"
)
BASE_SCHEMA = (
    "key string, title string, authors array<struct<key:string>>, genres array<string>, number_of_pages bigint, "
    "publish_date string, publishers array<string>, revision bigint"
)


def feed(spark, rows):
    full = [
        (cid, key, op, rev, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h + lag), title, None, None, pages, None, None)
        for cid, key, op, rev, h, lag, title, pages in rows
    ]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_upsert_rules(spark):
    base = spark.createDataFrame(
        [
            ("k1", "old1", None, None, 100, "1990", None, 3),
            ("k1", "older1", None, None, 90, "1990", None, 2),
            ("k2", "old2", None, None, 100, "1990", None, 5),
            ("k3", "old3", None, None, 100, "1990", None, 1),
            ("k4", "old4", None, None, 100, "1990", None, 1),
        ],
        BASE_SCHEMA,
    )
    changes = feed(spark, [
        (1, "k1", "upsert", 3, 1, 0, "new1", 200),     # same revision as base: applies
        (1, "k1", "upsert", 3, 1, 0, "new1", 200),     # redelivery
        (2, "k2", "upsert", 4, 1, 0, "stale2", 200),   # older than base: base stays
        (3, "k3", "delete", 2, 1, 0, None, None),      # delete wins
        (4, "k5", "upsert", 1, 1, 0, "new5", 300),     # new key
        (5, "k4", "upsert", 2, 1, 0, "a4", 1),         # tie on revision: later changed_at wins
        (6, "k4", "upsert", 2, 2, 0, "b4", 2),
    ])
    got = {r.key: (r.title, r.number_of_pages, r.revision, r.source) for r in CH.upsert_edition_changes(base, changes).collect()}
    assert got == {
        "k1": ("new1", 200, 3, "change"),
        "k2": ("old2", 100, 5, "base"),
        "k4": ("b4", 2, 2, "change"),
        "k5": ("new5", 300, 1, "change"),
    }
    again = CH.upsert_edition_changes(base, changes.unionByName(changes))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, CH.upsert_edition_changes(base, changes).collect()), key=repr)


def test_late_and_conflicts(spark):
    changes = feed(spark, [
        (1, "k1", "upsert", 2, 0, 2, "a", 30),
        (2, "k1", "upsert", 2, 1, 0, "b", 30),
        (3, "k2", "delete", 1, 0, 1, None, None),
        (3, "k2", "delete", 1, 0, 1, None, None),
    ])
    assert [(r.key, r.revision, r.change_count) for r in CH.change_conflicts(changes).collect()] == [("k1", 2, 2)]
    late = {r.change_id: r.delay_seconds for r in CH.late_changes(changes).collect()}
    assert late == {1: 7200}
    act = {r.key: (r.change_count, r.deleted) for r in CH.key_change_activity(changes).collect()}
    assert act == {"k1": (2, False), "k2": (1, True)}


def test_validation_reasons(spark):
    rows = [
        (1, "k", "delete", 1, None, None, None, None),
        (2, "k", "upsert", 1, None, [{"key": "a"}], ["g"], 100, "1999"),
        (3, "k", "upsert", 1, "t", [{"key": "a"}], None, 100, "1999"),
        (4, "k", "upsert", 1, "t", [{"key": "a"}], ["g"], 100, "1950"),
        (5, "k", "upsert", 1, "t", [{"key": "a"}], ["g"], 20, "1999"),
        (6, "k", "upsert", 1, "", [{"key": "a"}], ["g"], 100, "1999"),
        (7, "k", "upsert", 1, "t", [], [], 100, "c1999"),
    ]
    full = [(cid, key, op, rev, T0, T0, title, authors, genres, pages, pd_, None) for cid, key, op, rev, title, authors, genres, pages, *rest in [r + (None,) * (9 - len(r)) for r in rows] for pd_ in [rest[0]]]
    df = spark.createDataFrame(full, FEED_SCHEMA)
    got = {r.change_id: (r.valid, r.reason) for r in CH.validate_change_feed(df).collect()}
    assert got == {
        1: (True, None), 2: (False, "missing_field"), 3: (False, "no_genres"), 4: (False, "publish_year"),
        5: (False, "pages"), 6: (False, "title"), 7: (True, None),
    }


def test_staged_feed_dedup(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "edition_changes")
    assert CH.dedup_change_feed(feed_df).count() == feed_df.select("change_id").distinct().count()
