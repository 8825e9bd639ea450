"""Property tests: the date parsers agree with direct Python versions of their
rules on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions import dates

# Characters that matter to the rules: digits, signs, separators, spaces, letters, a non-ASCII digit.
ALPHABET = "0123456789+-.T :Zc[]\t ١é"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=20, max_size=120)
iso_like = st.lists(
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m}-{d}{tail}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["", "T03:00:00", " 12:00", "Tjunk", "  ", "x", "-1"]),
    ),
    min_size=20, max_size=120,
)


def py_publish_year(s):
    if s is None:
        return None
    t = s[-4:].strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    return None


def py_created_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\s*", s, flags=re.S | re.A)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_publish_year_rule(spark, values):
    assert run(spark, values, dates.publish_year) == [py_publish_year(v) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=iso_like)
def test_created_date_rule(spark, values):
    assert run(spark, values, dates.created_date) == [py_created_date(v) for v in values]
