"""Physical-plan properties: pushdown, pruning, broadcasts, no Python or cartesian steps."""

from __future__ import annotations

import pytest

from tidemark.catalog import JOBS
from tests.conftest import physical_plan


def _plan(df) -> str:
    return physical_plan(df)


def test_box_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(JOBS["positions_in_box"](spark, sf0001))
    # The plan text shortens long filter lists, so check both lists the scan reports.
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x,5000.0), LessThan(x,7000.0)" in plan
    assert "(y#" in plan and ">= 7000.0)" in plan and "< 9000.0)" in plan
    assert "ReadSchema: struct<pos_id:bigint,plate_num:string,x:double,y:double>" in plan
    assert "Exchange" not in plan


def test_traffic_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(JOBS["hourly_traffic"](spark, sf0001))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,value:string>" in plan


@pytest.mark.parametrize("name", ["zone_contains_positions", "zone_intersects_routes", "zone_overlaps_zones",
                                  "zone_occupancy_hourly"])
def test_spatial_joins_are_equi_joins_on_cells(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


# The parsed records feed two aggregates here; the exchange is reused at run time.
SHARED = {"heavy_users_approx"}


@pytest.mark.parametrize("name", sorted(SHARED))
def test_shared_parse_is_reused(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    df.collect()
    assert "ReusedExchange" in _plan(df)
