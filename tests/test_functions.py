"""Scalar expressions on small hand-built rows, odd ones included."""

import math

import pytest
from pyspark.sql import functions as F

from routewatch.functions import (
    abs_or_zero, alert_annotation, alert_level, alert_reason, format_month, format_thousands, null_if_missing,
    origin_zone, parse_french_number, parse_period, percent_deviation, ratio_change_percent, round_percent,
    route_label, segment_label, title_case, trend_direction,
)

NNBSP = "\u202f"
NBSP = "\u00a0"


def col_values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case_restarts_after_every_non_letter(spark):
    cases = {
        "ÉTATS-UNIS": "États-Unis",
        "CÔTE D'IVOIRE": "Côte D'Ivoire",
        "NON_RENSEIGNE": "Non_Renseigne",
        "république de saloa": "République De Saloa",
        "HAVÈSE-SAOR ": "Havèse-Saor ",
        "1st place": "1St Place",
        "ÉTATS": "ÉTats",
        "": "",
        "a  b": "A  B",
    }
    got = col_values(spark, list(cases), title_case)
    assert got == list(cases.values())


def test_title_case_laws(spark):
    texts = ["ÉTATS-UNIS", "états-unis", "Côte d'ivoire", "x_y-z'w", "ÎLES  PHOAND "]
    once = col_values(spark, texts, title_case)
    twice = col_values(spark, once, title_case)
    assert once == twice
    assert once[0] == once[1]


def test_title_case_null(spark):
    assert col_values(spark, [None], title_case) == [None]


def test_parse_french_number(spark):
    cases = {
        f"12{NNBSP}345": 12345.0, "12 345": 12345.0, f"1{NNBSP}234,5": 1234.5, "-3,5": -3.5, "1e3": 1000.0,
        "7e0": 7.0, "13 100,5": 13100.5, "1.234,5": None, f"1{NBSP}234": None, "1d": None, "abc": None,
        "": None, "n/d": None, "inf": None, "nan": None, "0x1p3": None, "NA": None, None: None,
        "total 1 234 (voir note)": None,
    }
    got = col_values(spark, list(cases), parse_french_number)
    assert got == list(cases.values())


def test_null_if_missing_tokens(spark):
    got = col_values(spark, ["NA", "N/A", "", "nan", "None", "NULL", "na", "x", " NA"], null_if_missing)
    assert got == [None, None, None, None, None, None, "na", "x", " NA"]


def test_parse_period_valid(spark):
    got = col_values(spark, ["202412", "199001"], lambda c: format_month(parse_period(c)))
    assert got == ["2024-12", "1990-01"]


@pytest.mark.parametrize("bad", ["202413", "abc", "20241", "2024-12", "202400"])
def test_parse_period_rejects(spark, bad):
    with pytest.raises(Exception, match="invalid period"):
        col_values(spark, [bad], parse_period)


def test_labels(spark):
    df = spark.createDataFrame([("INTL", "MÉTROPOLE"), ("NAT", "OUTRE-MER"), ("CHARTER", "Métropole"),
                                ("intl", "NON_RENSEIGNE")], "s string, o string")
    rows = df.select(segment_label("s"), origin_zone("o"), route_label("o", "s")).collect()
    assert [tuple(r) for r in rows] == [
        ("International", "Metropole", "MÉTROPOLE -> INTL"), ("National", "Outre-mer", "OUTRE-MER -> NAT"),
        ("CHARTER", "Métropole", "Métropole -> CHARTER"), ("intl", "NON_RENSEIGNE", "NON_RENSEIGNE -> intl")]


def test_percent_deviation_zero_base(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (5.0, None), (150.0, 100.0)], "v double, b double")
    got = [r[0] for r in df.select(percent_deviation("v", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(50.0)


def test_ratio_change_and_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (-0.125,), (float("inf"),), (None,), (2.675,)], "p double")
    got = [r[0] for r in df.select(round_percent("p")).collect()]
    assert got[:3] == [0.12, 1.01, -0.12]
    assert got[3] == math.inf and got[4] is None and got[5] == 2.68  # 2.675 * 100 is exactly 267.5
    df2 = spark.createDataFrame([(3.0, 0.0), (0.0, 0.0), (110.0, 100.0)], "v double, b double")
    got2 = [r[0] for r in df2.select(ratio_change_percent("v", "b")).collect()]
    assert got2[0] == math.inf and got2[1] is None and got2[2] == pytest.approx(10.0)


def test_alert_rules_are_inclusive(spark):
    rows = [
        (20000.0, -25.0, None), (19999.0, 99.0, 50.0), (20000.0, 24.9, 20.0), (20000.0, 24.9, -20.0),
        (30000.0, float("inf"), 0.0), (30000.0, float("-inf"), 0.0), (30000.0, None, None), (25000.0, -25.0, 30.0),
    ]
    df = spark.createDataFrame(rows, "p double, y double, g double")
    got = [tuple(r) for r in df.select(alert_level("p", "y", "g"), alert_reason("y", "g")).collect()]
    assert got == [
        ("watch", "Baisse marquee vs N-1"), ("normal", "Hausse marquee vs N-1"),
        ("watch", "Au-dessus du rythme recent"), ("watch", "Sous le rythme recent"),
        ("watch", "Hausse marquee vs N-1"), ("watch", "Baisse marquee vs N-1"),
        ("normal", "RAS"), ("watch", "Baisse marquee vs N-1")]


def test_abs_or_zero(spark):
    got = col_values(spark, [None, -3.0, float("-inf")], abs_or_zero, "double")
    assert got == [0.0, 3.0, math.inf]


def test_format_thousands(spark):
    got = col_values(spark, [13478650.0, 999.0, 1000.9, -1234.5, 0.0], format_thousands, "double")
    assert got == ["13 478 650", "999", "1 000", "-1 234", "0"]


def test_annotation_and_direction(spark):
    df = spark.createDataFrame([(76.0446, "R"), (-35.24, "R"), (None, "R"), (float("inf"), "R"),
                                (float("-inf"), "R"), (0.25, "R"), (-0.04, "R")], "y double, r string")
    got = [tuple(r) for r in df.select(alert_annotation("y", "r"), trend_direction("y")).collect()]
    assert got == [("+76.0% | R", "up"), ("-35.2% | R", "down"), ("+nan% | R", "up"), ("+inf% | R", "up"),
                   ("-inf% | R", "down"), ("+0.2% | R", "up"), ("-0.0% | R", "down")]
