"""Race reports from the feeds, the championship by round, and layers published as tables."""

from __future__ import annotations

import pytest

from lakeshift.plans import profiles_jobs, race_laps, report_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", [race_laps.race_strategy_report, race_laps.race_lead_stints, profiles_jobs.product_interest_report])
def test_reports(spark, source_dir, duck, job):
    assert_same_rows(job(spark, source_dir), duck, report_sql(job.__name__))


def test_stints_end_when_the_leader_changes(spark):
    laps = [(1, 7, 1, 1), (1, 7, 2, 1), (1, 9, 3, 1), (1, 7, 4, 1), (1, 7, 6, 1), (1, 9, 4, 2), (1, 9, 1, None)]
    rows = spark.createDataFrame([(*lap, "2025-01-05") for lap in laps], "raceId long, driverId long, lap int, position int, file_date string")
    found = sorted(tuple(r) for r in race_laps.lead_stints(rows.union(rows)).collect())
    assert found == [(1, 1, 7, 1, 2, 2), (1, 2, 9, 3, 3, 1), (1, 3, 7, 4, 4, 1), (1, 4, 7, 6, 6, 1)]
