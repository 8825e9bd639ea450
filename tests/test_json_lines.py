"""Parsing staged dump lines: good records, quarantine and schema discovery."""

from pyspark.sql import functions as F

from folio.sources.json_lines import dump_quality_by_file, discover_schema, parse_dump_lines, scan_json

# Made-up dump lines covering each kind of bad line.
LINES = [
    ("f1", 1, '{"key": "/books/E1M", "title": "A", "number_of_pages": 12, "authors": [{"key": "/people/P1A"}], "genres": ["Fiction"], "created": {"type": "t", "value": "2008-04-01T00:00:00"}, "revision": 1, "extra": [1, 2.5]}'),
    ("f1", 2, ""),
    ("f1", 3, "   "),
    ("f1", 4, '{"key": "/books/E2M", "number_of_pages": "12"}'),
    ("f1", 5, '{"key": "/books/E3M", "authors": ["/people/P1A"]}'),
    ("f1", 6, '[{"key": "/books/E4M"}]'),
    ("f1", 7, '{"key": "/books/E5M", "title": "trunc'),
    ("f1", 8, '{"key": "/books/E1M", "title": "A", "number_of_pages": 12, "authors": [{"key": "/people/P1A"}], "genres": ["Fiction"], "created": {"type": "t", "value": "2008-04-01T00:00:00"}, "revision": 1, "extra": [1, 2.5]}'),
    ("f2", 1, '{"key": "/books/E6M", "title": 5}'),
    ("f2", 2, '{"key": "/books/E7M", "number_of_pages": 1.5}'),
    ("f2", 3, '{"key": "/books/E8M", "created": {"type": "t", "value": 7}}'),
    ("f2", 4, '{"key": "/books/E9M", "genres": ["a", null], "authors": [{"key": null}, null], "publishers": null}'),
    ("f2", 5, '"just text"'),
    ("f2", 6, '{"key": "/books/E10M"} trailing'),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_good_and_bad_lines(spark):
    good, bad = parse_dump_lines(lines_df(spark))
    assert sorted((r.file_name, r.line_no) for r in good.collect()) == [("f1", 1), ("f1", 8), ("f2", 4)]
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [
        ("f1", 4), ("f1", 5), ("f1", 6), ("f1", 7), ("f2", 1), ("f2", 2), ("f2", 3), ("f2", 5), ("f2", 6)
    ]
    rec = good.where("line_no = 1").first()
    assert rec.number_of_pages == 12 and rec.authors[0].key == "/people/P1A" and rec.created.value.startswith("2008")


def test_quality_by_file(spark):
    got = {r.file_name: tuple(r)[1:] for r in dump_quality_by_file(lines_df(spark)).collect()}
    assert got == {"f1": (8, 2, 2, 4, 1), "f2": (6, 0, 1, 5, 0)}


def test_discover_schema_kinds(spark):
    got = {r.field_path: (r.kinds, r.lines) for r in discover_schema(lines_df(spark)).collect()}
    assert got["number_of_pages"] == ("integer,number,string", 4)
    assert got["authors[]"] == ("null,object,string", 4)
    assert got["extra[]"] == ("integer,number", 2)
    assert got["created.value"] == ("integer,string", 3)
    assert got["key"] == ("string", 8)


def test_scan_json_keeps_corrupt_lines(spark, tmp_path):
    p = tmp_path / "d.jsonl"
    p.write_text('{"key": "a", "number_of_pages": 3}\n{"key": \n')
    df = scan_json(spark, str(p)).cache()
    assert df.count() == 2
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == 1
