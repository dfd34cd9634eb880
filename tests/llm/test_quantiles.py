"""Tests for exact quantiles against a sort-based reference."""

import math
import random

import pytest

from barrelbook.llm.quantiles import compute_exact_quantiles
from tests.support import create_dataframe

SCHEMA = "name string, score double"


@pytest.mark.parametrize("percent", [0, 7, 90, 100])
def test_quantiles_match_sort_based_reference(spark, percent):
    rng = random.Random(1)
    groups = {
        "long tail": [rng.lognormvariate(0, 5) for _ in range(30_001)],
        "ties": rng.choices([-1.5, 2.0, math.nextafter(2.0, 3)], k=3000),
        "hundred": [float(number) for number in range(100)],
        "alone": [4.0],
    }
    rows = [(name, score) for name, scores in groups.items() for score in scores]
    rows += [
        (None, 1.0),
        ("none", None),
        *[("alone", invalid) for invalid in (None, math.nan, math.inf)],
    ]
    quantiles_df = compute_exact_quantiles(
        create_dataframe(spark, SCHEMA, rows), "name", "score", percent / 100
    )
    assert dict(quantiles_df.collect()) == {
        name: sorted(scores)[max(-(-len(scores) * percent // 100), 1) - 1]
        for name, scores in groups.items()
    }


def test_empty_input_returns_no_quantiles(spark):
    assert (
        compute_exact_quantiles(
            create_dataframe(spark, SCHEMA, []), "name", "score", 0.5
        ).collect()
        == []
    )


def test_rejects_out_of_range_quantile(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_exact_quantiles(
            create_dataframe(spark, SCHEMA, []), "name", "score", 90
        )
