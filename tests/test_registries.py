"""Registries under any column names, and layers delivered as GeoJSON."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landledger.operators import registries as R
from landledger.plans import inputs, integration
from landledger.sources.geojson import read_geojson
from landledger.sources.tables import scan_parcels, scan_subparcels
from tests.conftest import scale_dir

KINDS = {"record_id": "long", "recorded_at": "timestamp", "area": "double", "lon": "double", "lat": "double"}


def registry(spark, name, rows, prefix="", per_hectare=1.0):
    """A made-up registry; ``rows`` give plot, tax number and area, later ones are later visits."""
    day = datetime(2020, 1, 1)
    values = [(plot, i, day, tax, "owner", "São Pedro", "M", "Olive", area, -8.0, 40.0) for i, (plot, tax, area) in enumerate(rows)]
    columns = {v: prefix + v for v in R.VISIT_COLUMNS}
    schema = ", ".join(f"`{columns[v]}` {KINDS.get(v, 'string')}" for v in R.VISIT_COLUMNS)
    return R.PlotRegistry(name, spark.createDataFrame(values, schema), columns, per_hectare)


@pytest.fixture()
def lists(spark):
    return (
        spark.createDataFrame([("São Pedro",)], "parish_name string"),
        spark.createDataFrame([("Olive", True)], "class_name string, eligible boolean"),
    )


def test_first_registry_that_knows_a_holding_wins(spark, lists):
    first = registry(spark, "first", [("p", "PT 100000001", 9.0), ("p", "100000001", 2.0), ("q", None, 1.0)])
    second = registry(spark, "second", [("p", "100000001", 50_000.0), ("r", "100000002", 30_000.0)], "x.y ", 10_000)
    third = registry(spark, "third", [("s", "100000003", 4.0), ("t", "100000002", 7.0)], "z")
    rollups = [(r.name, R.registry_rollup(r, *lists)) for r in (first, second, third)]
    found = R.holdings_by_precedence(rollups)
    assert sorted(found.select("holding_id", "source", "total_ha", "eligible_ha", "n_parcels", "seat_parcel_id").collect()) == [
        (100000001, "first", 2.0, 2.0, 1, "FP:p"), (100000002, "second", 3.0, 3.0, 1, "FP:r"), (100000003, "third", 4.0, 4.0, 1, "FP:s")]
    again = R.holdings_by_precedence([*rollups, ("again", rollups[0][1])])
    assert sorted(again.collect(), key=str) == sorted(found.collect(), key=str)


def test_a_plot_is_located_by_its_first_outline(spark, lists):
    square = [[[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]]]
    drawn = spark.createDataFrame([(7, "p", []), (8, "q", square), (9, "q", [])], "outline_id long, plot_code string, geom array<array<array<array<double>>>>")
    plots = R.registry_rollup(registry(spark, "r", [("p", None, 1.0), ("q", None, 1.0)]), *lists, outlines=drawn).collect()
    points = {r["parcel_name"]: (r["lat"], r["lon"]) for r in plots}
    assert points["p"] == (40.0, -8.0) and points["q"] == (39.668303, -8.13305)  # 5 m north and east of the origin


def test_all_missing_mapped_columns_are_named_at_once(spark):
    first, second = registry(spark, "a", [("p", None, 1.0)]), registry(spark, "b", [("p", None, 1.0)], "old.")
    lacking = [
        R.PlotRegistry("a", first.rows.drop("owner", "lat"), first.columns),
        R.PlotRegistry("b", second.rows, {k: v for k, v in second.columns.items() if k != "crop"} | {"area": "size"}),
    ]
    with pytest.raises(ValueError, match=r"a\.owner, a\.lat, b: nothing mapped to crop, b\.size$"):
        R.require_mapped(lacking)
    R.require_mapped([first, second])


def test_two_registries_give_the_integrated_holdings(spark):
    folder = scale_dir("odd")
    columns = {v: v for v in R.VISIT_COLUMNS} | {"area": "area_m2"}
    field = R.PlotRegistry("field", inputs.field_plots(spark, folder), columns, 10_000)
    lists = inputs.parishes(spark, folder), inputs.cover_classes(spark, folder)
    found = R.holdings_by_precedence([("parcels", inputs.exact_rollup(spark, folder)), ("field", R.registry_rollup(field, *lists))])
    expected = integration.integrated_holdings(spark, folder)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and not found.isEmpty()


def test_tables_under_other_column_names(spark, scratch_dir):
    names = {"parcel_ref": "N. parcel", "area_ha": "size"}
    parcels = spark.read.parquet(f"{scale_dir('sf0.001')}/parcels.parquet")
    parcels.withColumnsRenamed(names).write.parquet(f"{scratch_dir}/parcels")
    renamed = scan_parcels(spark, f"{scratch_dir}/parcels", columns=names)
    assert renamed.schema == parcels.schema and renamed.exceptAll(parcels).isEmpty()
    with pytest.raises(ValueError, match=r"parcel_ref, area_ha$"):
        scan_parcels(spark, f"{scratch_dir}/parcels")
    Path(scratch_dir, "patches.csv").write_text("key,subparcel_no,cover_class,area_ha\n1,a,Olive,1.5\n")
    rows = scan_subparcels(spark, f"{scratch_dir}/patches.csv", "csv", columns={"parcel_ref": "key"})
    assert [tuple(r) for r in rows.collect()] == [("1", "a", "Olive", 1.5)]


PROPERTIES = {
    "fid": "object_id", "par.cel": "parcel_ref", "nif": "holder_tax_no", "nome": "holder_name", "no": "parcel_no",
    "área": "area_ha", "freguesia": "parish", "concelho": "municipality",
}


def feature(geometry, **properties):
    return json.dumps({"type": "Feature", "geometry": geometry, "properties": properties}, ensure_ascii=False)


def test_geojson_features(spark, scratch_dir):
    ring, hole = [[0.1, 100000.00000000001], [5, 0], [5.5, 5], [0.1, 100000.00000000001]], [[1, 1], [2, 1], [2, 2], [1, 1]]
    common = {"nome": " José\t", "no": "01", "freguesia": "x", "concelho": "y", "extra": {"a": [1]}, "par.cel": " 123 "}
    lines = [feature({"type": "Polygon", "coordinates": [ring, hole]}, fid=9007199254740993, **common)]
    lines += [feature({"type": "MultiPolygon", "coordinates": [[ring], [hole]]}, fid=i) for i in range(300)]
    lines += [feature({"coordinates": [], "type": "MultiPolygon"}, fid=300, nif=100000001), feature(None, fid=301, **{"área": 1.1e-7}), ""]
    Path(scratch_dir, "layer.geojsonl").write_text("\n".join(lines))
    rows = {r["object_id"]: r for r in read_geojson(spark, f"{scratch_dir}/layer.geojsonl", PROPERTIES).collect()}
    assert len(rows) == 303
    assert tuple(rows[9007199254740993]) == (
        9007199254740993, " 123 ", None, " José\t", "01", None, "x", "y", [[ring, hole]])
    assert rows[5]["geom"] == [[ring], [hole]] and rows[5]["parcel_ref"] is None
    assert (rows[300]["geom"], rows[300]["holder_tax_no"]) == ([], 100000001)
    assert (rows[301]["geom"], rows[301]["area_ha"]) == (None, 1.1e-7)


def test_geojson_names_all_properties_that_are_missing(spark, scratch_dir):
    path = Path(scratch_dir, "layer.geojsonl")
    path.write_text(feature(None, fid=1, nome="a") + "\n" + feature(None, nif=None, no="1", freguesia="x", concelho="y"))
    with pytest.raises(ValueError, match=r": par\.cel, área$"):
        read_geojson(spark, str(path), PROPERTIES)
    with pytest.raises(ValueError, match=r"mapped to object_id$"):
        read_geojson(spark, str(path), {k: v for k, v in PROPERTIES.items() if v != "object_id"})
    path.write_text("")
    assert read_geojson(spark, str(path), PROPERTIES).filter(F.lit(True)).count() == 0
