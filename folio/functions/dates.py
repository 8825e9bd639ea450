"""Tolerant parsing of the catalog's free-text dates.

Every parser returns NULL for text it cannot read instead of raising, so the
cleaning rules behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-name prefixes recognised in free-text publish dates, January first.
MONTH_PREFIXES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publish_year(publish_date) -> Column:
    """Year from the last four characters of a free-text publish date.

    The last four code points (or the whole text if shorter) lose white space of any kind at both ends; if what
    remains is an optional sign and ASCII digits that fit an int, that is the
    year, else NULL. So ``c1987`` gives 1987, ``9999`` gives 9999, while
    ``1987-03-05`` ('3-05'), ``[1987]`` and ``1999.`` give NULL.
    """
    c = _col(publish_date)
    tail = F.substring(c, -4, 4)
    trimmed = F.regexp_replace(tail, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int")).cast("int")


# An ISO date at the start of the text: yyyy, yyyy-m(m) or yyyy-m(m)-d(d); a full
# date may be followed by 'T' or a space and anything (a time of day).
_ISO_DATE = r"^\s*([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[T ](?s:.*))?)?)?)\s*$"


def created_date(created) -> Column:
    """Calendar date read from ISO text; impossible dates and other text give NULL."""
    c = _col(created)
    text = F.regexp_extract(c, _ISO_DATE, 1)
    return F.when(text != "", F.try_to_date(text))


# Zone-less ISO date-time: date (yyyy, yyyy-m(m), yyyy-m(m)-d(d)) optionally
# followed by 'T' or a space and h(h), optional :m(m), :s(s) and a fraction.
_ZONELESS = (
    r"^\s*[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}"
    r"(?:[T ][0-9]{1,2}(?::[0-9]{1,2}(?::[0-9]{1,2}(?:\.[0-9]+)?)?)?)?)?)?\s*$"
)


def created_timestamp(created) -> Column:
    """Instant read from ISO timestamp text; text without a zone is read as UTC.

    Zone-less text is first read as a wall-clock time without zone semantics
    (``timestamp_ntz``), printed back in full (``yyyy-MM-dd HH:mm:ss[.ffffff]``)
    and read with ``Z``, so the result never depends on the session time zone;
    text that names a zone (``Z``, ``+05:30``, ...) is read as written.
    Impossible dates and times give NULL.
    """
    c = F.trim(_col(created))
    wall = c.try_cast("timestamp_ntz")
    as_utc = F.try_to_timestamp(F.concat(wall.cast("string"), F.lit("Z")))
    return F.when(c.rlike(_ZONELESS), as_utc).when(c.rlike(r"^[0-9]{4}(-|$)"), F.try_to_timestamp(c))


def publish_month(publish_date) -> Column:
    """Month number of the first month-name prefix that begins a word, else NULL.

    The text is lower-cased; a prefix begins a word when it is at the start or
    follows a character that is neither a letter nor a digit.
    """
    pattern = r"(^|[^\p{L}\p{N}])(" + "|".join(MONTH_PREFIXES) + ")"
    found = F.regexp_extract(F.lower(_col(publish_date)), pattern, 2)
    months = F.array(*[F.lit(m) for m in MONTH_PREFIXES])
    pos = F.array_position(months, found).cast("int")
    return F.when(pos > 0, pos)


def standalone_year(text) -> Column:
    """First run of exactly four ASCII digits not inside a longer digit run."""
    found = F.regexp_extract(_col(text), r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(found != "", found.cast("int"))


def birth_year(birth_date) -> Column:
    """Year of a free-text birth date: the first that stands alone."""
    return standalone_year(birth_date)
