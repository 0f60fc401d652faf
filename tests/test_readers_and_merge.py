"""Readers of exported text formats, and merging sources repeatedly."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from landledger.operators.field import merge_sources
from landledger.operators.rollup import holding_totals
from landledger.plans import inputs, integration
from landledger.sources.tables import scan_subparcels
from tests.conftest import scale_dir

ROWS = [("1", "a", "Olive", 1.5), ("1", "b", None, None), ("2", "c", "Vine", 2.0)]
NAMES = ["parcel_ref", "subparcel_no", "cover_class", "area_ha"]


def test_csv_header_is_not_a_row(spark, scratch_dir):
    path = Path(scratch_dir, "patches.csv")
    path.write_text("\n".join(",".join("" if v is None else str(v) for v in row) for row in [NAMES, *ROWS]))
    assert sorted(map(tuple, scan_subparcels(spark, str(path), "csv").collect()), key=str) == sorted(ROWS, key=str)


def test_json_with_rarely_filled_columns(spark, scratch_dir):
    path = Path(scratch_dir, "patches.json")
    lines = [{"parcel_ref": str(i), "subparcel_no": "a"} for i in range(200)]
    lines[150] |= {"cover_class": "Olive", "area_ha": 1.0}
    path.write_text("\n".join(map(json.dumps, lines)))
    rows = scan_subparcels(spark, str(path), "json")
    assert (rows.count(), rows.filter("area_ha is not null").count()) == (200, 1)


def test_missing_columns_of_all_tables_are_named_at_once(spark, scratch_dir):
    lacking = {"parcels": "parish", "subparcels": "area_ha", "cover_classes": None}
    for name, column in lacking.items():
        table = spark.read.parquet(f"{scale_dir('sf0.001')}/{name}.parquet")
        table.drop(*filter(None, [column])).write.parquet(f"{scratch_dir}/lacking/{name}.parquet")
    with pytest.raises(ValueError, match=r"parcels\.parish, subparcels\.area_ha$"):
        inputs.exact_rollup(spark, f"{scratch_dir}/lacking")


def test_second_merge_keeps_labels(spark):
    folder = scale_dir("sf0.001")
    field = integration._harmonised(spark, folder)
    once = merge_sources(inputs.exact_rollup(spark, folder), field)
    counts = {r["source"]: r["count"] for r in once.groupBy("source").count().collect()}
    twice = {r["source"]: r["count"] for r in merge_sources(once, field).groupBy("source").count().collect()}
    assert set(counts) == {"parcels", "field"} and twice == counts


def test_residual_is_rounded_on_exact_sums(spark):
    row = (1, "h", "p", Decimal("0.82754"), Decimal("0.99249"), 1, 1)
    exact = "decimal(38,10)"
    rollup = spark.createDataFrame([row], (
        f"holding_id long, holding_name string, parcel_id string, _eligible_dec {exact}, _total_dec {exact},"
        " n_subparcels long, n_eligible_subparcels long"
    ))
    assert holding_totals(rollup).select("non_eligible_ha").first()[0] == 0.165  # 0.16495 is a tie
