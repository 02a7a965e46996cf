"""The fact that scheduled refreshes leave, and its repair."""

from datetime import datetime

import pytest
from mobiflow.operators.refreshes import STATION_HOUR, with_refreshes
from mobiflow.plans import inputs, repairs

END = datetime(9999, 1, 1)


def _rows(df):
    def plain(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(map(plain, r)) for r in df.collect()), key=str)


def test_reports_are_not_compared_with_every_refresh(spark, data_dir):
    """Hours and load runs are compared with the refreshes once each; a report only looks up the result."""
    reports = inputs.status_reports(spark, f"{data_dir}/sf0.001")
    plan = with_refreshes(reports, repairs.REFRESHES)._jdf.queryExecution().optimizedPlan().toString()
    assert "make_timestamp_ntz(" in plan
    assert not [line for line in plan.splitlines() if "make_timestamp_ntz(" in line and "CASE WHEN" in line]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_makes_the_fact_equal_a_full_build(spark, data_dir, tmp_path, folder):
    root, table = f"{data_dir}/{folder}", str(tmp_path / "fact")
    history = inputs.history(spark, root)
    hours = repairs.store_refreshed_fact(spark, root, repairs.REFRESHES, history, table)
    full = inputs.station_fact(spark, root, hist=history)
    stale = set(_rows(full)) ^ set(_rows(spark.read.parquet(table).select(*full.columns)))
    changes = repairs.repair_station_hours(spark, table, repairs.recomputed_hours(spark, root, hours, history), hours)
    listed = {tuple(r) for r in changes.select(*STATION_HOUR).collect()}
    assert listed == {r[:2] for r in stale}
    assert _rows(spark.read.parquet(table).select(*full.columns)) == _rows(full)
    again = repairs.repair_station_hours(spark, table, repairs.recomputed_hours(spark, root, hours, history), hours)
    assert again.count() == 0
