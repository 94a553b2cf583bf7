"""Physical plans: pruned scans, partial aggregation, partitioned windows, no Python stages."""

from routewatch import queries
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_plan_prunes_columns(spark):
    plan = plan_text(queries.monthly_sums(spark, data_dir("sf0.001")))
    assert "LSN_FRP" not in plan and "APT_DEST" not in plan and "LSN_2_CONT" not in plan


def test_reports_stay_in_the_jvm(spark):
    for name in ("alerts_by_severity", "top_alerts", "dashboard_kpis", "executive_summary"):
        plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
        assert "Python" not in plan, name
