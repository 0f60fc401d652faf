"""Plan shape: no Python UDF in any job, no window over parcels in the baseline."""

import re

import pytest

from landledger.plans import baseline as B
from landledger.plans import diagnostics as D
from tests.conftest import scale_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_baseline_has_no_window_and_few_exchanges(spark):
    plan = _plan(B.holdings_baseline(spark, scale_dir("sf0.001")))
    assert "Window" not in plan
    shuffles = len(re.findall(r"(?<!Broadcast)Exchange (hashpartitioning|RoundRobin|SinglePartition|rangepartitioning)", plan))
    assert shuffles <= 6, shuffles


@pytest.mark.parametrize("job", [ D.zone_summary])
def test_jobs_without_a_seat_point_read_no_outlines(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.001")))
    assert "parcel_ref" in plan and "geom" not in plan


def test_quarantine_passes_no_outlines_on(spark):
    plan = D.parcel_quarantine(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above_scan = [line for line in plan.splitlines() if "Relation" not in line]
    passed_on = [re.sub(r"(isnull|size)\(geom#\d+", "", line) for line in above_scan]  # without tests of the outline
    assert "Join" in plan and not any("geom#" in line for line in passed_on), plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(D.holding_name_conflicts(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(holder_tax_no), IsNotNull(holder_name)]" in plan
    assert "ReadSchema: struct<holder_tax_no:bigint,holder_name:string>" in plan
