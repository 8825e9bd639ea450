"""JSON Lines dumps: explicit-schema parsing with quarantine, and schema discovery.

Parsing stays in the JVM. ``from_json`` with the catalog schema gives typed
values and flags lines whose numbers or nesting do not fit; a second, cheap
parse into Spark's VARIANT type checks that text fields really hold JSON
strings (``from_json`` would quietly turn a number into text) and that the line
is one JSON object rather than an array or a bare value.
"""

from __future__ import annotations

import json

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors may not have this package installed; shipping this module's
# functions by value lets its Arrow UDFs run on any worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The raw edition record as the dump writes it (fields the jobs use).
EDITION_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StructType([T.StructField("key", T.StringType())]))),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("number_of_pages", T.LongType()),
        T.StructField("publish_date", T.StringType()),
        T.StructField("publishers", T.ArrayType(T.StringType())),
        T.StructField(
            "created",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("value", T.StringType())]),
        ),
        T.StructField("revision", T.LongType()),
    ]
)
CORRUPT = "_corrupt_record"
RECORD_FIELDS = [f.name for f in EDITION_RECORD_SCHEMA.fields]


def scan_json(spark: SparkSession, path: str, schema: T.StructType = EDITION_RECORD_SCHEMA) -> DataFrame:
    """Read JSON Lines files with an explicit schema (no inference scan).

    Malformed lines are kept as rows with NULL fields and their text in
    ``_corrupt_record``.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )


def _kind(v: Column, path: str) -> Column:
    """Spark's type name of the JSON value at ``path`` (NULL when absent)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _string_ok(kind: Column) -> Column:
    return kind.isNull() | kind.isin("STRING", "VOID")


def _fields_conform(v: Column) -> dict[str, Column]:
    """For each field with text in it: true when all its text positions hold a JSON string or null."""
    ok = {f: _string_ok(_kind(v, f"$.{f}")) for f in ("key", "title", "publish_date")}
    for f in ("genres", "publishers"):
        k = _kind(v, f"$.{f}")
        ok[f] = k.isNull() | k.isin("VOID", "ARRAY<STRING>", "ARRAY<VOID>")
    created = _kind(v, "$.created")
    ok["created"] = (
        created.isNull()
        | (created == "VOID")
        | (created.startswith("OBJECT<") & _string_ok(_kind(v, "$.created.type")) & _string_ok(_kind(v, "$.created.value")))
    )
    elems = F.try_variant_get(v, "$.authors", "array<variant>")

    def author_ok(e: Column) -> Column:
        ek = F.schema_of_variant(e)
        key_kind = F.schema_of_variant(F.variant_get(e, "$.key", "variant"))
        return e.isNull() | (ek == "VOID") | (ek.startswith("OBJECT<") & _string_ok(key_kind))

    authors = _kind(v, "$.authors")
    ok["authors"] = authors.isNull() | (authors == "VOID") | F.coalesce(F.forall(elems, author_ok), F.lit(False))
    return ok


def _kinds_conform(v: Column) -> Column:
    """True when every text-typed position of an object holds a JSON string or null."""
    ok = F.schema_of_variant(v).startswith("OBJECT<")
    for fits in _fields_conform(v).values():
        ok = ok & fits
    return F.coalesce(ok, F.lit(False))


def _with_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose costly value is worked out once for each row, however often later steps use it.

    Spark copies plain columns into the filters and columns that use them, but not generated ones."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _with_only_value(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``_value``, the JSON value of a line that holds exactly one, else NULL.

    Spark's JSON readers stop after the first value. Put into a list with one more
    element, a line that holds anything but one value is no longer two elements.
    """
    rows = _with_once(rows, "_listed", F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))), "$", "array<variant>"))
    alone = (F.size("_listed") == 2) & (F.try_variant_get(F.get("_listed", F.lit(1)), "$", "string") == "end")
    return _with_once(rows, "_value", F.when(alone, F.get("_listed", F.lit(0)))).drop("_listed")


def _is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def read_leniently(lines: DataFrame) -> DataFrame:
    """Every line that is not blank as a record, in which only what cannot be read is NULL.

    A field counts as a whole: one part of the wrong type makes it NULL and leaves the others.
    """
    rows = _with_only_value(lines.where(~_is_blank(F.col("line"))), F.col("line"))
    v = F.col("_value")
    fits = _fields_conform(v)

    def value(field: T.StructField) -> Column:
        kind = _kind(v, f"$.{field.name}")
        ok = fits.get(field.name, kind == "BIGINT") & F.schema_of_variant(v).startswith("OBJECT<")
        return F.when(ok, F.try_variant_get(v, f"$.{field.name}", field.dataType.simpleString())).alias(field.name)

    return rows.select("file_name", "line_no", *[value(f) for f in EDITION_RECORD_SCHEMA])


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_status`` (blank, good or bad) and the parsed ``_rec`` struct."""
    with_corrupt = T.StructType(EDITION_RECORD_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    text = F.col(line_col)
    parsed = F.from_json(text, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    rows = _with_once(_with_only_value(lines, text), "_rec", parsed)
    good = F.col("_rec").isNotNull() & F.col(f"_rec.{CORRUPT}").isNull() & _kinds_conform(F.col("_value"))
    return rows.withColumn("_status", F.when(_is_blank(text), "blank").when(good, "good").otherwise("bad")).drop("_value")


def parse_dump_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged dump lines into (good records, quarantined bad lines).

    Good records carry file_name, line_no and the parsed fields; bad lines carry
    file_name, line_no and the line text. Blank lines give nothing. A line that
    repeats under another number gives its own row.
    """
    classified = classify_lines(lines)
    good = classified.where(F.col("_status") == "good").select(
        "file_name", "line_no", *[F.col(f"_rec.{f}").alias(f) for f in RECORD_FIELDS]
    )
    bad = classified.where(F.col("_status") == "bad").select("file_name", "line_no", "line")
    return good, bad


def dump_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per staged file: total, blank, good and bad lines, plus good lines whose
    text repeats an earlier good line of the same file."""
    classified = classify_lines(lines).select("file_name", "line", "_status")
    good = F.col("_status") == "good"
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("_status") == "blank").alias("blank_lines"),
        F.count_if(good).alias("good_lines"),
        F.count_if(F.col("_status") == "bad").alias("bad_lines"),
        (F.count_if(good) - F.count_distinct(F.when(good, F.col("line")))).alias("repeated_lines"),
    )


def _kind_name(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _walk(value, path: str, out: set) -> None:
    if isinstance(value, dict):
        for name, child in value.items():
            p = f"{path}.{name}" if path else name
            out.add((p, _kind_name(child)))
            _walk(child, p, out)
    elif isinstance(value, list):
        p = f"{path}[]"
        for child in value:
            out.add((p, _kind_name(child)))
            _walk(child, p, out)


def _reject_constant(name):
    raise ValueError(name)


def _once(pairs):
    """An object's fields; a repeated name makes the line unreadable, as it does for ingest."""
    if len({name for name, _ in pairs}) < len(pairs):
        raise ValueError("repeated name")
    return dict(pairs)


def _paths_of_line(line):
    try:
        value = json.loads(line, parse_constant=_reject_constant, object_pairs_hook=_once)
    except (ValueError, TypeError):
        return None
    if not isinstance(value, dict):
        return None
    out: set = set()
    _walk(value, "", out)
    kinds: dict = {}
    for path, kind in sorted(out):
        kinds.setdefault(path, []).append(kind)
    return [{"field_path": p, "kinds": ",".join(k)} for p, k in kinds.items()]


@F.pandas_udf(
    T.ArrayType(T.StructType([T.StructField("field_path", T.StringType()), T.StructField("kinds", T.StringType())]))
)
def json_field_kinds(lines: pd.Series) -> pd.Series:
    """Every field path of each line that is one object, with its JSON kinds there."""
    return lines.map(_paths_of_line, na_action="ignore")


def discover_schema(lines: DataFrame) -> DataFrame:
    """Every nested field path of the dump with the JSON kinds seen there and
    the number of lines holding it.

    Each line, one row of ``lines``, yields each of its paths once in an Arrow-batched
    helper; tasks count them before anything is shuffled.
    """
    pairs = lines.select(F.explode(json_field_kinds(F.col("line"))).alias("p")).select("p.*")
    counted = pairs.groupBy("field_path", "kinds").agg(F.count(F.lit(1)).alias("lines"))
    return counted.groupBy("field_path").agg(
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.split("kinds", ","))))), ",").alias("kinds"),
        F.sum("lines").alias("lines"),
    )
