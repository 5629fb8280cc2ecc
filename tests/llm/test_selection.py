"""Tests for histogram-based order statistics, using a full sort as the reference."""

import math
import random

import pytest

from skyledger.llm.selection import BINS, nth_smallest
from tests.llm.corpus import table

VALUES = "group string, value double, n int"


@pytest.mark.parametrize("bins", [8, BINS])
def test_nth_smallest_is_exact_for_clustered_and_tied_values(spark, bins):
    rng = random.Random(3)
    cases = {
        "even": ([rng.random() for _ in range(2000)], 777),
        "crowded": ([0.0, 1.0, *(0.5 + rng.random() * 1e-9 for _ in range(1000))], 400),
        "tied": ([0.0] * 900 + [rng.random() for _ in range(100)], 900),
        "after the ties": ([0.0] * 900 + [1e-300, 0.3], 901),
        "adjacent": ([0.25, math.nextafter(0.25, 1)] * 300, 301),
        "highest": ([0.2, 1.0, 0.9], 3),
        None: ([0.4], 1),
    }
    df = table(
        spark,
        VALUES,
        [(group, value, n) for group, (values, n) in cases.items() for value in values],
    )
    with nth_smallest(df, bins) as result:
        assert result.count() == len(cases)
        assert dict(result.select("group", "low").collect()) == {
            group: sorted(values)[n - 1] for group, (values, n) in cases.items()
        }


def test_empty_input_returns_no_groups(spark):
    with nth_smallest(table(spark, VALUES, [])) as result:
        assert result.isEmpty()
