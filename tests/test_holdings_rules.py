"""Holdings rules on the hand-built registry, plus invariants on the scale data."""

import pytest

from landledger.operators import conform as C
from landledger.operators import quality as Q
from landledger.operators import rollup as R
from landledger.operators import seat as S
from landledger.plans import baseline as B
from tests.conftest import scale_dir
from tests.golden import EXPECTED, golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    parcels, subs, classes = golden_tables(spark)
    pc = C.conform_parcels(parcels)
    patches = C.flag_eligible(C.conform_subparcels(subs), classes)
    rollup = R.parcel_rollup_exact(pc, patches)
    return parcels, subs, classes, pc, patches, rollup


def test_golden_baseline(golden):
    *_, pc, patches, rollup = golden
    rows = {r.holding_id: r for r in S.holdings_from_rollup(rollup).collect()}
    assert set(rows) == set(EXPECTED)
    cols = S.BASELINE_COLUMNS[1:18]
    for h, exp in EXPECTED.items():
        got = tuple(getattr(rows[h], c) for c in cols)
        assert got == exp, (h, got)


def test_golden_seat_point_is_filled_from_runner_up(golden):
    *_, pc, patches, rollup = golden
    base = {r.holding_id: r for r in S.holdings_from_rollup(rollup).collect()}
    pts = {r.parcel_id: (r.lat, r.lon) for r in pc.collect()}
    assert pts["C1"] == (None, None)
    assert (base[3].lat, base[3].lon) == pts["C2"]
    assert (base[1].lat, base[1].lon) == pts["A2"]
    unfilled = {r.holding_id: r for r in S.seat_parcel(rollup, S.dominant_parish(rollup), fill=False).collect()}
    assert unfilled[3].seat_parcel_name is None and unfilled[3].lat is None


def test_golden_diagnostics(spark, golden):
    parcels, subs, classes, pc, patches, rollup = golden
    prof = Q.input_profile(parcels, subs).collect()[0]
    assert (prof.parcel_rows, prof.holdings, prof.null_parcel_keys, prof.duplicated_parcel_keys) == (16, 7, 0, 1)
    assert (prof.subparcel_rows, prof.subparcel_keys) == (17, 15)
    keys = pc.select("parcel_id")
    cov = Q.join_coverage(keys, patches).collect()[0]
    assert tuple(cov) == (18, 2, 16, 13, 1, 1)
    comp = Q.parcel_composition(R.parcel_rollup_public(rollup)).collect()[0]
    assert tuple(comp) == (15, 10, 2, 3)
    hb = S.holdings_from_rollup(rollup)
    assert tuple(Q.stage_counts(hb).collect()[0]) == (6, 6, 7, 5, 6)
    z = Q.zone_summary(hb).collect()[0]
    assert z.eligible_ha_sum == pytest.approx(11.25) and z.eligible_ha_max == 4.5
    assert z.eligible_ha_mean == pytest.approx(11.25 / 7) and z.total_ha_sum == pytest.approx(16.5)
    assert z.eligible_pct_mean == pytest.approx(444.23 / 6)
    unrev = Q.unreviewed_classes(C.conform_subparcels(subs), classes).collect()
    assert [(r.cover_class, r.n_rows, r.area_ha) for r in unrev] == [("vinha", 1, 0.25)]


def test_golden_dedupe_collapses_repeated_keys(golden):
    parcels, subs, classes, pc, patches, _ = golden
    rollup = R.parcel_rollup_exact(pc, patches, dedupe=True)
    rows = {r.holding_id: r for r in S.holdings_from_rollup(rollup).collect()}
    assert rows[5].eligible_ha == 0.5 and rows[5].n_subparcels == 1


def test_missing_columns_are_all_named(spark, golden):
    parcels, subs, *_ = golden
    with pytest.raises(ValueError) as err:
        C.conform_parcels(parcels.drop("parish", "geom"))
    assert "parish" in str(err.value) and "geom" in str(err.value)
    with pytest.raises(ValueError) as err:
        C.conform_subparcels(subs.drop("subparcel_no"))
    assert "subparcel_no" in str(err.value)


def test_strip_is_unicode_aware(spark):
    from landledger.functions.text import strip_ws

    # Made-up keys with assorted white space; the zero-width space must stay.
    rows = [("\u3000\u00a0 12 \t",), ("\u200b12\u2007",), ("\u2003 ",), (None,), ("\x1c7\x1f",)]
    df = spark.createDataFrame(rows, "k string")
    assert [r.s for r in df.select(strip_ws("k").alias("s")).collect()] == [
        "12", "\u200b12", "", None, "7",
    ]


def test_baseline_invariants_on_scale_data(spark):
    data = scale_dir("odd")
    hb = B.holdings_baseline(spark, data)
    rows = hb.collect()
    ids = [r.holding_id for r in rows]
    assert len(ids) == len(set(ids)) and None not in ids
    # Seat parcel lies in the seat parish; seats exist exactly with a parish.
    rollup = {r.parcel_id: r for r in B.parcel_rollup(spark, data).collect()}
    for r in rows:
        if r.seat_parcel_id is not None:
            assert rollup[r.seat_parcel_id].parish == r.seat_parish
            assert rollup[r.seat_parcel_id].holding_id == r.holding_id
        else:
            assert r.seat_parish is None
    # Holding totals equal the parcel totals.
    tot = sum(r.eligible_ha for r in rows)
    ptot = sum(p.eligible_ha for p in rollup.values() if p.holding_id is not None)
    assert tot == pytest.approx(ptot, rel=1e-12)


def test_repartitioning_changes_nothing(spark):
    data = scale_dir("odd")
    a = sorted(B.holdings_baseline(spark, data).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(B.holdings_baseline(spark, data).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_golden_parishes_are_ranked(golden):
    *_, rollup = golden
    rows = S.holding_parish_rollup(rollup).select(
        "holding_id", "rank", "parish", "eligible_ha", "total_ha", "n_parcels"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, "Norte", 2.5, 3.5, 2), (1, 2, "Sul", 2.0, 3.0, 1),
        (2, 1, "Norte", 0.0, 1.0, 2), (2, 2, "Sul", 0.0, 1.0, 1),  # equal areas: by name
        (3, 1, "Sul", 2.5, 3.0, 2),
        (5, 1, "Norte", 1.0, 1.0, 1),
        (6, 1, "Norte", 0.0, 0.0, 1),
        (7, 1, "Sul", 1.0, 2.0, 2), (7, 2, "Norte", 1.0, 1.0, 1),  # equal eligible area
    ]


@pytest.mark.parametrize("large", [1, 1000])
def test_golden_seat_candidates_are_ranked(golden, large):
    *_, rollup = golden
    rows = S.seat_candidates(rollup, S.dominant_parish(rollup), large).select("holding_id", "rank", "parcel_id").collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, "A2"), (1, 2, "A1"), (2, 1, "B10"), (2, 2, "B9"), (3, 1, "C1"), (3, 2, "C2"),
        (5, 1, "E1"), (6, 1, "G1"), (7, 1, "J3"), (7, 2, "J2"),
    ]


def test_golden_steps_agree_with_the_baseline(golden):
    *_, rollup = golden
    dominant = S.dominant_parish(rollup)
    assert {r[0]: tuple(r[1:]) for r in dominant.collect()} == {
        h: row[9:13] for h, row in EXPECTED.items() if row[9]
    }
    seats = {r.holding_id: r for r in S.seat_parcel(rollup, dominant).collect()}
    base = {r.holding_id: r for r in S.holdings_from_rollup(rollup).collect()}
    assert set(seats) == {h for h, row in EXPECTED.items() if row[13]}
    for holding, seat in seats.items():
        found = (seat.seat_parcel_id, seat.seat_parcel_name, seat.seat_parcel_eligible_ha, seat.seat_parcel_total_ha)
        assert found == EXPECTED[holding][13:]
        assert (seat.lat, seat.lon) == (base[holding].lat, base[holding].lon)
    totals = R.holding_totals(rollup).collect()
    assert {r[0]: tuple(r[1:]) for r in totals} == {h: row[:9] for h, row in EXPECTED.items()}
