"""A hand-built registry whose holdings results are worked out by hand.

All names, numbers and keys are made up for the tests.  Rows include the odd
cases the rules must handle: padded keys, a key repeated on two parcels, a
parcel without holding, an orphan patch, null classes and areas, a class that
differs only by case, ties at both seat levels.
"""

from pyspark.sql import SparkSession

from landledger.sources.tables import COVER_CLASSES, PARCELS, SUBPARCELS


def square(i, size=100.0):
    x0, y0 = -50000.0 + 1000.0 * i, 200000.0 + 500.0 * i
    ring = [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]
    return [[ring]]


PARCEL_ROWS = [
    (1, " A1 ", 1, "Alfa", "a1", 2.0, "Norte", "M1"),
    (2, "A2", 1, "Alfa", "a2", 1.5, "Norte", "M1"),
    (3, "A3", 1, "Alfa", "a3", 3.0, "Sul", "M2"),
    (4, "B2", 2, "Beta", "b2", 1.0, "Sul", "M2"),
    (5, "B9", 2, "Beta", "b9", 0.5, "Norte", "M1"),
    (6, "B10", 2, "Beta", "b10", 0.5, "Norte", "M1"),
    (7, "C1", 3, None, None, 2.0, "Sul", "M2"),
    (8, "C2", 3, "Gama", "c2", 1.0, "Sul", "M2"),
    (9, "D1", 4, "Delta", "d1", 1.0, None, None),
    (10, "E1", 5, "Épsilon", "e1", 1.0, "Norte", "M1"),
    (11, "E1\t", 5, "Épsilon", "e1b", 0.4, "Sul", "M2"),
    (12, "G1", 6, "Zeta", "g1", 0.0, "Norte", "M1"),
    (13, "H1", None, None, "h1", 1.0, "Norte", "M1"),
    (14, "J1", 7, "Eta", "j1", 1.0, "Norte", "M1"),
    (15, "J2", 7, "Eta", "j2", 0.75, "Sul", "M2"),
    (16, "J3", 7, "Eta", "j3", 1.25, "Sul", "M2"),
]

SUB_ROWS = [
    ("A1", "1", "Vinha", 1.0),
    ("A1", "2", "Floresta", 1.0),
    ("\tA2", "1", "Olival", 1.5),
    ("A3", "1", "Vinha", 2.0),
    ("B9", "1", "Viveiros", 0.5),
    ("B10", "1", None, 0.5),
    ("C1", "1", "Vinha", 2.0),
    ("C2", "1", "Vinha", 0.5),
    ("D1", "1", "Olival", 1.25),
    ("E1", "1", "Vinha", 0.5),
    ("G1", None, "Vinha", None),
    ("H1", "1", "Vinha", 1.0),
    ("J1", "1", "Vinha", 1.0),
    ("J2", "1", "Vinha", 0.5),
    ("J3", "1", "Vinha", 0.5),
    ("J3", "2", "vinha", 0.25),
    ("Z9", "1", "Vinha", 9.0),
]

CLASS_ROWS = [
    (1, "Vinha", True, True),
    (2, "Olival", True, True),
    (3, "Viveiros", False, True),
    (4, "Floresta", False, True),
    (5, "vinha", False, False),
]

# holding -> (name, eligible, total, residual, pct, parcels, eligible parcels,
#             patches, eligible patches, seat parish, parish eligible, parish total,
#             parish parcels, seat parcel, seat name, seat eligible, seat total)
EXPECTED = {
    1: ("Alfa", 4.5, 6.5, 2.0, 69.23, 3, 3, 4, 3, "Norte", 2.5, 3.5, 2, "A2", "a2", 1.5, 1.5),
    2: ("Beta", 0.0, 2.0, 2.0, 0.0, 3, 0, 2, 0, "Norte", 0.0, 1.0, 2, "B10", "b10", 0.0, 0.5),
    3: ("Gama", 2.5, 3.0, 0.5, 83.33, 2, 2, 2, 2, "Sul", 2.5, 3.0, 2, "C1", "c2", 2.0, 2.0),
    4: ("Delta", 1.25, 1.0, -0.25, 125.0, 1, 1, 1, 1) + (None,) * 8,
    5: ("Épsilon", 1.0, 1.0, 0.0, 100.0, 1, 1, 2, 2, "Norte", 1.0, 1.0, 1, "E1", "e1", 1.0, 1.0),
    6: ("Zeta", 0.0, 0.0, 0.0, None, 1, 1, 0, 1, "Norte", 0.0, 0.0, 1, "G1", "g1", 0.0, 0.0),
    7: ("Eta", 2.0, 3.0, 1.0, 66.67, 3, 3, 4, 3, "Sul", 1.0, 2.0, 2, "J3", "j3", 0.5, 1.25),
}


def golden_tables(spark: SparkSession):
    parcels = spark.createDataFrame(
        [r + (None if r[0] == 7 else square(r[0]),) for r in PARCEL_ROWS],
        ", ".join(f"{c} {t.simpleString()}" for c, t in PARCELS.columns),
    )
    subs = spark.createDataFrame(
        SUB_ROWS, ", ".join(f"{c} {t.simpleString()}" for c, t in SUBPARCELS.columns)
    )
    classes = spark.createDataFrame(
        CLASS_ROWS, ", ".join(f"{c} {t.simpleString()}" for c, t in COVER_CLASSES.columns)
    )
    return parcels, subs, classes
