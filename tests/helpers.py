"""Builders of small raw route-record tables for tests (all content made up)."""

from routewatch.config import RAW_COLUMNS

RAW_DDL = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def record(period, pax, seg="INTL", origin="MÉTROPOLE", dest="URANIE", cont="ASIE", flights="1",
           peq=None, frp=None, source=None):
    return (period, seg, origin, dest, cont, None if pax is None else str(pax), peq, flights, frp,
            "QAAA", "XBBB", source or f"{period[:4]}.csv")


def months(start, count, skip=()):
    """``count`` consecutive YYYYMM periods from ``start`` (a YYYYMM text), minus ``skip``."""
    y, m = int(start[:4]), int(start[4:])
    out = []
    for _ in range(count):
        p = f"{y:04d}{m:02d}"
        if p not in skip:
            out.append(p)
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def series(values, start="201901", skip=(), **kw):
    periods = months(start, len(values) + len(skip), skip)
    return [record(p, v, **kw) for p, v in zip(periods, values)]


def raw_table(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)
