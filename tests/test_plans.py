"""Physical plan shapes: broadcast lookups, pruned scans, no Python UDFs or Cartesian products."""

from __future__ import annotations

from lakeshift.plans import profiles, shipments, trips
from lakeshift.plans import shipments_jobs
from lakeshift.storage import Layers


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_gold_daily_broadcasts_every_lookup(spark, source_dir, capsys):
    silver = trips.silver_rows(trips.read_trips(spark, source_dir), [("2020", "01")])
    plan = plan_of(trips.gold_daily(trips.enrich_trips(spark, silver, trips.read_zones(spark, source_dir))), capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "Cartesian" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(month,01)" in plan


def test_silver_read_prunes_partitions(spark, source_dir, capsys):
    path = Layers.fresh(spark, "test-plan").path("silver", "trips")
    trips.build_silver(spark, trips.read_trips(spark, source_dir), path)
    plan = plan_of(trips.read_silver(spark, path, [("2021", "06")]), capsys)
    assert "PartitionFilters" in plan and "(month#" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_shipment_order_filters_lines_before_grouping(spark, source_dir, capsys):
    so = shipments.shipment_order(
        shipments_jobs.read_despatch(spark, source_dir), shipments_jobs.read_shipments(spark, source_dir), shipments_jobs.read_orders(spark, source_dir)
    )
    plan = plan_of(so, capsys)
    tree = plan.split("\n\n")[0]
    below = tree[tree.index("LeftSemi") :]
    below = below[: below.index("Scan")]  # from the semi-join down to the despatch lines
    assert "partial_sum(qty" in plan and "Aggregate" not in below and "Exchange" not in below
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_merge_has_no_full_outer_join(spark, source_dir, capsys):
    merged = profiles.merged_profiles(profiles.read_purchases(spark, source_dir), profiles.read_preferences(spark, source_dir))
    plan = plan_of(merged, capsys)
    assert "FullOuter" not in plan and "Cartesian" not in plan
    assert "LeftAnti" in plan and "BatchEvalPython" not in plan
