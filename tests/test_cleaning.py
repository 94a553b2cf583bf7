"""Cleaning rules on hand-built raw records (all content made up)."""

import pytest
from pyspark.sql import functions as F

from routewatch.operators import cleaning
from tests.helpers import raw_table, record


def master_of(spark, rows):
    return cleaning.traffic_master(raw_table(spark, rows))


def test_repeats_are_kept_and_summed(spark):
    rows = [record("202401", "1 234"), record("202401", "1 234")]
    m = master_of(spark, rows)
    assert m.count() == 2 and m.agg(F.sum("passengers")).first()[0] == 2468.0


def test_unreadable_measures_become_zero(spark):
    rows = [record("202401", "1.234,5", peq="n/d", flights="abc"), record("202401", None, flights="")]
    got = master_of(spark, rows).select("LSN_PAX", "passengers", "commercial_units", "direct_flights").collect()
    assert [tuple(r) for r in got] == [(None, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0)]


def test_master_columns(spark):
    cols = master_of(spark, [record("202401", 5)]).columns
    assert cols[:12] == ["ANMOIS", "LSN_SEG", "LSN_1", "LSN_2", "LSN_2_CONT", "LSN_PAX", "LSN_PEQ", "LSN_DRT",
                         "LSN_FRP", "APT_ORIG", "APT_DEST", "source_file"]
    assert cols[12:] == list(cleaning.MASTER_DERIVED)


def test_required_columns_checked_first(spark):
    raw = raw_table(spark, [record("202401", 5)]).drop("LSN_DRT")
    with pytest.raises(ValueError, match="LSN_DRT"):
        cleaning.traffic_master(raw)


def test_bad_period_fails_only_on_kept_rows(spark):
    with pytest.raises(Exception, match="invalid period"):
        master_of(spark, [record("202413", 5)]).collect()
    assert master_of(spark, [record("202413", 5, seg=None), record("202401", 5)]).count() == 1


def test_quarantine_reasons(spark):
    rows = [record("202401", 5, seg=None), record("202401", "x", origin="_T"), record("202401", "n/d"),
            record("202401", 5, frp="1.234,5"), record("202401", 5), record("202401", "NA")]
    got = sorted(r.reason for r in cleaning.record_quarantine(raw_table(spark, rows)).collect())
    assert got == ["missing_segment", "total_row", "unreadable_measure", "unreadable_measure"]
