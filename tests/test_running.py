"""Test block-wise running aggregates against plain Python reference implementations."""

import random

import pytest
from pyspark.sql.functions import col, lit

from mirrorline.operators.running import (
    block_id,
    number_rows_by_hash,
    compute_order_statistics,
    with_row_number,
    with_running_max,
    with_running_totals,
)
from tests.support import to_multiset, create_df

RNG = random.Random(0)
RECORDS = [
    (RNG.choice("aaab"), position, RNG.choice([None, -70_000, 0, 3, 3, 1 << 40]))
    for position in RNG.sample(range(-300_000, 300_000), 200)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, RECORDS, "name string, position bigint, value bigint")


def values(group_name, before_position=float("inf")):
    return [
        value
        for name, position, value in RECORDS
        if name == group_name and position < before_position and value is not None
    ]


def test_running_totals(rows):
    result_df = with_running_totals(
        rows, ["name"], ["position"], block_id("position"), sum="value"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, sum(values(*row[:2])), sum(values(row[0]))) for row in RECORDS
    )


def test_running_max(rows):
    result_df = with_running_max(
        rows, ["name"], ["position"], block_id("position"), col("value")
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, max(values(*row[:2]), default=None)) for row in RECORDS
    )


def test_row_number(rows):
    expected = [
        (*row, sum(other[0] == row[0] and other[1] <= row[1] for other in RECORDS))
        for row in RECORDS
    ]
    assert to_multiset(
        with_row_number(rows, ["name"], "position", "number")
    ) == to_multiset(expected)


def test_order_statistics(rows):
    ranks = {
        "least": lambda size: lit(1),
        "twentieth": lambda size: lit(20),
        "greatest": lambda size: size,
    }
    groups = {name: sorted(values(name)) for name in "ab"}
    expected = [
        (name, len(ordered), ordered[0], ordered[19], ordered[-1])
        for name, ordered in groups.items()
    ]
    assert to_multiset(
        compute_order_statistics(rows.dropna(), ["name"], "value", ranks)
    ) == to_multiset(expected)


def test_hash_row_numbers_are_contiguous_and_independent_of_input_order(rows):
    numbered_df = number_rows_by_hash(rows, [], "position")
    assert sorted(row.line_no for row in numbered_df.collect()) == list(
        range(1, len(RECORDS) + 1)
    )
    assert to_multiset(
        number_rows_by_hash(
            rows.repartition(3).sortWithinPartitions("value"), [], "position"
        )
    ) == to_multiset(numbered_df)
