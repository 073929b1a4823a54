"""Report lines over the stored tables against straightforward Python renderings."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import data_root

from equity_trends.plans import reports
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts


def java_double(x):
    """A double as the JVM prints it: plain between 1e-3 and 1e7, else d.dddE±n."""
    if x is None:
        return "null"
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = format(Decimal(repr(x)), "f")
        return text if "." in text else text + ".0"
    _, digits, exp = Decimal(repr(abs(x))).normalize().as_tuple()
    ds = "".join(map(str, digits))
    return ("-" if x < 0 else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(len(ds) - 1 + exp)


def two_decimals(x):
    if x is None:
        return "NaN"
    return format(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), "f")


def test_java_double_rendering_examples():
    assert [java_double(v) for v in (100.0, 110.00000000000001, 1e7, 5e-4, 0.001, -52.5)] == [
        "100.0", "110.00000000000001", "1.0E7", "5.0E-4", "0.001", "-52.5"
    ]
    assert [two_decimals(v) for v in (2.675, -0.001, 5.5, None)] == ["2.68", "-0.00", "5.50", "NaN"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ticker_report_lines(spark, sf):
    root = data_root(sf)
    ranked = ts.run_rank_by_change(spark, root).collect()
    want = {
        r["rank"]: "({},{},{},{},{})".format(
            r["ticker"], java_double(r["pct_change"]), java_double(r["min_price"]), java_double(r["max_price"]), r["avg_volume"]
        )
        for r in ranked
    }
    got = {r["rank"]: r["line"] for r in reports.run_ticker_report(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sector_timeline_and_report(spark, sf):
    root = data_root(sf)
    trends = st.run_sector_trends(spark, root).collect()
    entries = {}
    for r in sorted(trends, key=lambda r: r["year"]):
        entries.setdefault(r["sector"], []).append(
            "Per l' anno {} : Volume annuale medio: {} , Percentuale annuale media: {}, Quotazione giornaliera media: {}".format(
                r["year"], two_decimals(r["avg_volume"]), two_decimals(r["avg_pct_change"]), two_decimals(r["avg_close"])
            )
        )
    want = {sector: " - ".join(parts) for sector, parts in entries.items()}
    got = {r["sector"]: r["timeline"] for r in reports.run_sector_timeline(spark, root).collect()}
    assert got == want
    lines = {r["sector"]: r["line"] for r in reports.run_sector_report(spark, root).collect()}
    assert lines == {s: f"Risultati per il settore : {s if s is not None else ''}: {t}" for s, t in want.items()}
