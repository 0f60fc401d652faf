"""Writers round-trip: CSV with byte-order mark, GeoJSON features and collections."""

import glob
import json
import os

from landledger.plans import baseline as B
from landledger.sources import scan_parcels, scan_subparcels
from landledger.sources.sinks import BOM
from tests.conftest import scale_dir


def test_holdings_outputs_round_trip(spark, scratch_dir):
    data = scale_dir("sf0.001")
    out = os.path.join(scratch_dir, "out")
    B.write_holdings_outputs(spark, data, out)
    table = {r.holding_id: r for r in spark.read.parquet(f"{out}/holdings").collect()}

    parts = sorted(glob.glob(f"{out}/holdings_csv/part-*.csv"))
    lines = []
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            text = fh.read()
        if text:
            assert text.startswith(BOM + "holding_id,holding_name,eligible_ha")
            lines.extend(text.splitlines()[1:])
    assert len(lines) == len(table)
    import csv

    rows = list(csv.reader(lines))
    by_id = {int(r[0]): r for r in rows}
    for hid, r in table.items():
        row = by_id[hid]
        assert float(row[2]) == r.eligible_ha
        assert (row[10] == "") == (r.seat_parish is None)

    feats = []
    for p in glob.glob(f"{out}/seat_points_geojsonl/part-*"):
        with open(p, encoding="utf-8") as fh:
            feats.extend(json.loads(line) for line in fh if line.strip())
    located = [r for r in table.values() if r.lat is not None and r.lon is not None]
    assert len(feats) == len(located)
    for f in feats:
        r = table[f["properties"]["holding_id"]]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert f["geometry"]["coordinates"] == [r.lon, r.lat]
        assert len(f["properties"]) == 18 and "lat" not in f["properties"]

    docs = glob.glob(f"{out}/seat_points_geojson/shard=*/part-*")
    total = 0
    for p in docs:
        with open(p, encoding="utf-8") as fh:
            doc = json.load(fh)
        assert doc["type"] == "FeatureCollection"
        assert doc["crs"]["properties"]["name"] == "urn:ogc:def:crs:OGC:1.3:CRS84"
        total += len(doc["features"])
    assert total == len(located)


def test_non_ascii_text_is_not_escaped(spark):
    data = scale_dir("sf0.001")
    feats = [r.feature for r in B.seat_points_geojson(spark, data).collect()]
    assert any(any(ord(ch) > 127 for ch in f) for f in feats)
    assert not any("\\u00" in f for f in feats)


def test_scans_enforce_schema_and_report_missing(spark, scratch_dir):
    data = scale_dir("sf0.001")
    p = scan_parcels(spark, f"{data}/parcels.parquet")
    assert p.columns[:3] == ["object_id", "parcel_ref", "holder_tax_no"]
    # A copy of the sub-parcels in JSON with an extra geometry column and one
    # required column removed.
    path = os.path.join(scratch_dir, "subs_json")
    spark.read.parquet(f"{data}/subparcels.parquet").selectExpr(
        "parcel_ref", "cover_class", "area_ha", "array(1.0, 2.0) AS geometry"
    ).write.json(path)
    try:
        scan_subparcels(spark, path, fmt="json")
        raise AssertionError("expected a missing-column error")
    except ValueError as err:
        assert "subparcel_no" in str(err)
    full = os.path.join(scratch_dir, "subs_json_full")
    spark.read.parquet(f"{data}/subparcels.parquet").selectExpr("*", "array(1.0) AS geometry").write.json(full)
    s = scan_subparcels(spark, full, fmt="json")
    assert s.columns == ["parcel_ref", "subparcel_no", "cover_class", "area_ha"]
    assert s.count() == spark.read.parquet(f"{data}/subparcels.parquet").count()
