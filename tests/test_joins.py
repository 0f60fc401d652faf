"""Joins of parcels with patches and changes: keys without a partner, repeated and null keys."""
from landledger.operators.rollup import join_subparcels


def test_every_parcel_row_meets_every_patch_of_its_key(spark):
    parcels = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "B"), (4, None)], "object_id long, parcel_id string"
    )
    patches = spark.createDataFrame(
        [("A", "1", "Olival", 1.0, True), ("A", "2", None, 2.0, None), ("C", "3", "Mato", 3.0, False),
         (None, "4", "Mato", 4.0, False)],
        "parcel_id string, subparcel_no string, cover_class string, sub_area_ha double, eligible boolean",
    )
    rows = sorted(map(tuple, join_subparcels(parcels, patches).collect()), key=str)
    assert rows == [
        (1, "A", "1", "Olival", 1.0, True), (1, "A", "2", None, 2.0, False),
        (2, "A", "1", "Olival", 1.0, True), (2, "A", "2", None, 2.0, False),
        (3, "B", None, None, None, False),
    ]
