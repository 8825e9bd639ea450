"""A 23-record catalog that trips every cleaning rule (all records made up)."""

import json

from folio.sources.json_lines import EDITION_RECORD_SCHEMA

RECORDS = [
    {"key": "r01", "title": "Atlas", "authors": [{"key": "A1"}, {"key": "A2"}], "genres": ["Fiction", "History"], "number_of_pages": 900, "publish_date": "1965", "publishers": ["P1"], "created": {"value": "2008-04-01T03:28:50.625462"}},
    {"key": "r02", "title": "Atlas", "authors": [{"key": "A1"}, {"key": "A2"}], "genres": ["Fiction", "History"], "number_of_pages": 900, "publish_date": "1965", "publishers": ["P1"], "created": {"value": "2008-04-01T03:28:50.625462"}},
    {"key": "r03", "title": "Atlas", "authors": [{"key": "A2"}, {"key": "A1"}], "genres": ["Fiction"], "number_of_pages": 300, "publish_date": "March 1965", "publishers": ["P2"], "created": {"value": "2008-04-02T00:00:00"}},
    {"key": "r04", "title": "Birch", "authors": [{"key": "A1"}], "genres": ["Fiction", "Fiction", "Poetry"], "number_of_pages": 900, "publish_date": "23 Sept 1970", "created": {"value": "2008-04-30T23:59:59"}},
    {"key": "r05", "title": "Cedar", "authors": [{"key": "A3"}], "genres": ["Fiction.", "Drama"], "number_of_pages": 21, "publish_date": "March 5, 1951", "publishers": ["P1"], "created": {"value": "2009-12-11T01:57:19"}},
    {"key": "r06", "title": " ", "authors": [], "genres": [], "number_of_pages": 100, "publish_date": "c1984", "publishers": ["P1"], "created": {"value": "2021-12-31T23:59:59"}},
    {"key": "r07", "title": "Elm", "authors": [{"key": "A4"}, {"key": "A4"}, {"key": "A5"}, {"key": "A6"}], "genres": ["Travel", "History"], "number_of_pages": 50, "publish_date": "9999", "publishers": ["P3"], "created": {"value": "1950-01-01T00:00:00"}},
    {"key": "r08", "title": "Fir", "authors": [{"key": "A1"}, {"key": "A2"}], "genres": ["History"], "number_of_pages": 120, "publish_date": "12 Mar 1965", "publishers": ["P1"], "created": {"value": "2008-04-15T12:00:00"}},
    {"key": "r09", "title": "X09", "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1980", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r10", "title": "X10", "authors": [{"key": "A9"}], "genres": ["Drama"], "publish_date": "1980", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r11", "title": "X11", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r12", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1980", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r13", "title": "X13", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1980"},
    {"key": "r14", "title": "X14", "authors": [{"key": "A9"}], "number_of_pages": 5000, "publish_date": "1980", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r15", "title": "X15", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "June 1950", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r16", "title": "X16", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "19uu", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r17", "title": "X17", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1965-03-15", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r18", "title": "X18", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1999.", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r19", "title": "X19", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 20, "publish_date": "1980", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r20", "title": "", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1980", "created": {"value": "2008-04-01T00:00:00"}},
    {"key": "r21", "title": "X21", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1980", "created": {"value": "2022-01-01T00:00:00"}},
    {"key": "r22", "title": "X22", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1980", "created": {"value": "1949-12-31T23:59:59"}},
    {"key": "r23", "title": "X23", "authors": [{"key": "A9"}], "genres": ["Drama"], "number_of_pages": 99, "publish_date": "1980", "created": {"value": "unknown"}},
]


def edge_editions(spark, tmp_path):
    """Write the records as JSON Lines and read them with the explicit schema."""
    path = tmp_path / "edge.jsonl"
    path.write_text("\n".join(json.dumps(r) for r in RECORDS) + "\n")
    return spark.read.schema(EDITION_RECORD_SCHEMA).json(str(path))
