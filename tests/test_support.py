"""Test that the shared ``assert_rows`` helper detects missing, extra and mismatched rows."""

from math import inf, nan

import pytest

from tests.support.compare import assert_rows

ROWS = [("a", 1.0), ("a", 1.0), ("b", nan), (None, inf)]


@pytest.mark.parametrize(
    "different",
    [
        ROWS[1:],
        [*ROWS, ("z", 0.0)],
        [("a", 1.001), *ROWS[1:]],
        [*ROWS[:3], (None, -inf)],
        [*ROWS[:2], ("b", None), ROWS[3]],
    ],
)
def test_assert_rows_detects_mismatches(spark, different):
    df = spark.createDataFrame(ROWS, "name string, value double")
    assert_rows(df, reversed(ROWS))
    with pytest.raises(AssertionError):
        assert_rows(df, different)
