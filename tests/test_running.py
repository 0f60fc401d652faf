"""Running aggregates, with groups above and below the size from which they are cut into ranges."""

import random

import pytest
from pyspark.sql import functions as F

from landledger.operators.running import before_each, ranked

SCHEMA = "id long, owner long, area double, seen long"


@pytest.fixture(scope="module")
def many_ranges(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield spark
    spark.conf.unset(setting)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    owners = [7] * 300 + [None] * 60 + [1, 2, 2, 3, 3, 3]
    return [
        (i, owner, draw.choice([None, 0.0, 0.0, 1.5, 2.5]), draw.choice([None, *range(90)]))
        for i, owner in enumerate(owners)
    ]


def in_order(rows):
    """Rows of each owner by area, the largest first and nulls last, then by id."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0])):
        groups.setdefault(row[1], []).append(row)
    return groups


def order():
    return [F.col("area").desc_nulls_last(), F.col("id").asc()]


@pytest.mark.parametrize("large", [50, 1000])
def test_ranks_equal_positions(many_ranges, rows, large):
    table = many_ranges.createDataFrame(rows, SCHEMA)
    found = {r["id"]: r["rank"] for r in ranked(table, "owner", order(), large).collect()}
    assert found == {r[0]: i for group in in_order(rows).values() for i, r in enumerate(group, 1)}


def test_running_minimum_skips_nulls(many_ranges, rows):
    table = many_ranges.createDataFrame(rows, SCHEMA)
    found = before_each(table, "owner", order(), "least", F.col("seen"), F.min, F.least, large=50)
    expected = {}
    for group in in_order(rows).values():
        least = None
        for row in group:
            expected[row[0]] = least
            least = min((x for x in (least, row[3]) if x is not None), default=None)
    assert {r["id"]: r["least"] for r in found.collect()} == expected


def test_no_rows(many_ranges):
    assert ranked(many_ranges.createDataFrame([], SCHEMA), "owner", order()).count() == 0
