"""Versions of parcels and monthly figures against states computed one by one, and the survey draw."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from landledger.operators import history
from landledger.operators.conform import conform_parcels
from landledger.operators.rollup import parcel_rollup_exact
from landledger.operators.survey import survey_sample
from landledger.plans import inputs, integration
from landledger.sources.tables import PARCEL_CHANGES, PARCELS
from tests.conftest import scale_dir


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_versions_of_one_key(spark):
    day = lambda n: datetime(2026, 1, n)
    feed = spark.createDataFrame([
        (1, " k", "upsert", 5, "a", 1.0, "p", "m", day(2), day(2)), (2, "k", "upsert", 6, None, 2.0, "p", "m", day(2), day(9)),
        (2, "k", "upsert", 6, None, 2.0, "p", "m", day(2), day(9)), (3, "k ", "delete", None, None, None, None, None, day(5), day(3)),
        (4, "k", "upsert", 7, "b", None, "p", "m", day(7), day(8)), (5, "new", "upsert", 8, "c", 1.0, "p", "m", day(1), day(1)),
    ], ", ".join(f"{c} {t.simpleString()}" for c, t in PARCEL_CHANGES.columns))
    parcels = spark.createDataFrame([(i, key, 1, "h", str(i), 3.0, "p", "m", []) for i, key in ((9, "k"), (8, "k"), (7, None))],
                                    ", ".join(f"{c} {t.simpleString()}" for c, t in PARCELS.columns))
    rows = history.parcel_history(parcels, feed).select("parcel_ref", "change_id", "object_id", "valid_from", "valid_to", "holder_tax_no")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("k", None, 9, None, day(2), 1), ("k", None, 8, None, day(2), 1), (None, None, 7, None, None, 1),
        ("k", 2, 8, day(2), day(5), 6), ("k", 4, 8, day(7), None, 7), ("new", 5, None, day(1), None, 8)], key=str)


def test_no_changes_give_no_months(spark):
    folder = scale_dir("sf0.001")
    feed = inputs.parcel_changes(spark, folder).limit(0)
    assert history.territory_history(inputs.exact_rollup(spark, folder), inputs.flagged_patches(spark, folder), feed).count() == 0


def test_survey_weights_add_up_to_the_strata(spark):
    folder = scale_dir("odd")
    sums = integration.survey_sample(spark, folder).groupBy("municipality", "band").agg(F.round(F.sum("weight")).cast("long"))
    assert same(sums, integration.survey_strata(spark, folder).select("municipality", "band", "n_holdings"))
