"""Column expressions used by the cleaning rules and reports (all JVM-side
except the Unicode normalizers in :mod:`folio.functions.text`)."""

from folio.functions.dates import (
    birth_year,
    created_date,
    created_timestamp,
    publish_month,
    publish_year,
    standalone_year,
)
from folio.functions.arrays import author_keys, distinct_present, pair_rows

__all__ = [
    "birth_year",
    "created_date",
    "created_timestamp",
    "publish_month",
    "publish_year",
    "standalone_year",
    "author_keys",
    "distinct_present",
    "pair_rows",
]
