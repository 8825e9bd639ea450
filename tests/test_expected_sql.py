"""Every query with an expected-result SQL statement returns the same rows as that SQL."""

import pytest

from folio.plans import queries
from folio.plans.queries_sql import EXPECTED_RESULT_SQL
from tests.helpers import duck_rows, spark_rows


BATCH = sorted(n for n in EXPECTED_RESULT_SQL if hasattr(queries, n))


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_expected_sql(spark, name, which, sf_small, odd_dir):
    data_dir = sf_small if which == "sf0.01" else odd_dir
    got = spark_rows(getattr(queries, name)(spark, data_dir))
    want = duck_rows(data_dir, EXPECTED_RESULT_SQL[name])
    assert len(got) == len(want)
    assert got == want
