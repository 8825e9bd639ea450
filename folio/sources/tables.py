"""Reading the staged catalog tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDITIONS = "editions"
AUTHORS = "authors"
EDITION_CHANGES = "edition_changes"
DUMP_LINES = "dump_lines"
SHELF_LINES = "shelf_lines"

_AUTHOR_KEYS = "authors ARRAY<STRUCT<key: STRING>>"
_STAMPS = "created STRUCT<type: STRING, value: STRING>, last_modified STRUCT<type: STRING, value: STRING>"
SCHEMAS = {
    EDITIONS: f"""key STRING, title STRING, subtitle STRING, {_AUTHOR_KEYS}, genres ARRAY<STRING>,
        number_of_pages BIGINT, publish_date STRING, publishers ARRAY<STRING>, languages ARRAY<STRUCT<key: STRING>>,
        physical_format STRING, subjects ARRAY<STRING>, works ARRAY<STRUCT<key: STRING>>, {_STAMPS},
        revision BIGINT, latest_revision BIGINT, notes STRING, source_records ARRAY<STRING>, ocaid STRING""",
    AUTHORS: f"""key STRING, name STRING, personal_name STRING, birth_date STRING, death_date STRING,
        alternate_names ARRAY<STRING>, {_STAMPS}, bio STRING, revision BIGINT""",
    EDITION_CHANGES: f"""change_id BIGINT, key STRING, op STRING, revision BIGINT, changed_at TIMESTAMP,
        received_at TIMESTAMP, title STRING, {_AUTHOR_KEYS}, genres ARRAY<STRING>, number_of_pages BIGINT,
        publish_date STRING, publishers ARRAY<STRING>""",
    DUMP_LINES: "file_name STRING, line_no BIGINT, line STRING",
    SHELF_LINES: "line_no BIGINT, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan a staged Parquet table; column pruning and filter pushdown
    reach the scan because callers select and filter declaratively. The catalog's
    tables have a declared schema, so no file is opened to find it."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
