"""Printed result lines of the three analyses, as DataFrames of text.

Each report is a column expression over an analysis result, so it is built
where the rows are; callers ``show()`` it or write it with ``write.text``.
The wording and punctuation below are the established output formats of
the analyses and must stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.functions import double_text, signed_percent, two_decimals
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.sources import load_listings, load_prices

# Output formats (text fixed by the reports' readers):
# a sector's yearly entry, the prefix of a sector line, and the separators.
SECTOR_ENTRY = "Per l' anno %d : Volume annuale medio: %s , Percentuale annuale media: %s, Quotazione giornaliera media: %s"
SECTOR_LINE_PREFIX = "Risultati per il settore : "
SECTOR_ENTRY_SEPARATOR = " - "
COMPANY_SEPARATOR = "; "
BRACES_COMPANY_SEPARATOR = ", "


def ticker_report(ranked: DataFrame) -> DataFrame:
    """``(ticker,pct_change,min_price,max_price,avg_volume)`` per ranked ticker."""
    line = F.format_string(
        "(%s,%s,%s,%s,%d)",
        F.col("ticker"),
        double_text("pct_change"),
        double_text("min_price"),
        double_text("max_price"),
        F.col("avg_volume"),
    )
    return ranked.select("rank", line.alias("line"))


def sector_timeline(trends: DataFrame) -> DataFrame:
    """Per sector, its yearly entries in year order joined by `` - ``.

    A sector has one entry per year, so the collected list is bounded by the
    number of years.
    """
    entry = F.format_string(
        SECTOR_ENTRY,
        F.col("year"),
        two_decimals("avg_volume"),
        two_decimals("avg_pct_change"),
        two_decimals("avg_close"),
    )
    per_sector = trends.groupBy("sector").agg(F.sort_array(F.collect_list(F.struct("year", entry.alias("entry")))).alias("e"))
    timeline = F.array_join(F.transform("e", lambda x: x["entry"]), SECTOR_ENTRY_SEPARATOR)
    return per_sector.select("sector", timeline.alias("timeline"))


def sector_report(trends: DataFrame) -> DataFrame:
    """One line per sector: its prefix, the sector (empty when NULL) and its timeline."""
    timelines = sector_timeline(trends)
    line = F.concat(F.lit(SECTOR_LINE_PREFIX), F.coalesce(F.col("sector"), F.lit("")), F.lit(": "), F.col("timeline"))
    return timelines.select("sector", line.alias("line"))


def trend_labels(years: tuple[int, ...] = tg.YEARS) -> list:
    return [signed_percent(y, F.col(f"pct_{y}")) for y in years]


def company_trend_labels(companies: DataFrame, years: tuple[int, ...] = tg.YEARS) -> DataFrame:
    """Per company, its values as ``2016: +10%,2017: -2%,2018: 0%``."""
    return companies.select("name", F.concat_ws(",", *trend_labels(years)).alias("label"))


def trend_line(years: tuple[int, ...] = tg.YEARS):
    """``((2016: +10%,2017: -2%,2018: 0%),A; B)`` for a trend group."""
    return F.concat(
        F.lit("(("),
        F.concat_ws(",", *trend_labels(years)),
        F.lit("),"),
        F.array_join("companies", COMPANY_SEPARATOR),
        F.lit(")"),
    )


def trend_report(groups: DataFrame, years: tuple[int, ...] = tg.YEARS) -> DataFrame:
    """One tuple line per trend group."""
    return groups.select(*tg.pct_columns(years), trend_line(years).alias("line"))


def trend_report_braces(groups: DataFrame, years: tuple[int, ...] = tg.YEARS) -> DataFrame:
    """``{A, B}: 2016:+10%, 2017:-2%, 2018:0%`` per trend group."""
    labels = [signed_percent(y, F.col(f"pct_{y}"), separator=":") for y in years]
    line = F.concat(
        F.lit("{"),
        F.array_join("companies", BRACES_COMPANY_SEPARATOR),
        F.lit("}: "),
        F.concat_ws(", ", *labels),
    )
    return groups.select(*tg.pct_columns(years), line.alias("line"))


# Runs over the stored tables under ``root``.


def run_ticker_report(spark: SparkSession, root: str) -> DataFrame:
    return ticker_report(ts.rank_by_change(ts.ticker_stats(load_prices(spark, root))))


def run_sector_timeline(spark: SparkSession, root: str) -> DataFrame:
    return sector_timeline(st.sector_trends(load_prices(spark, root), load_listings(spark, root)))


def run_sector_report(spark: SparkSession, root: str) -> DataFrame:
    return sector_report(st.sector_trends(load_prices(spark, root), load_listings(spark, root)))


def run_company_trend_labels(spark: SparkSession, root: str) -> DataFrame:
    return company_trend_labels(tg.company_trend(load_prices(spark, root), load_listings(spark, root)))


def run_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return trend_report(tg.trend_groups(load_prices(spark, root), load_listings(spark, root)))


def run_trend_report_braces(spark: SparkSession, root: str) -> DataFrame:
    return trend_report_braces(tg.trend_groups(load_prices(spark, root), load_listings(spark, root)))


# The same results stated in SQL (DuckDB), used as test oracles.

_LABEL = "format('{{}}: {{}}{{}}%', {y}, CASE WHEN pct_{y} > 0 THEN '+' ELSE '' END, pct_{y})"
_BRACE_LABEL = "format('{{}}:{{}}{{}}%', {y}, CASE WHEN pct_{y} > 0 THEN '+' ELSE '' END, pct_{y})"


def _labels(template: str, years: tuple[int, ...]) -> list[str]:
    return [template.format(y=y) for y in years]


COMPANY_TREND_LABELS_SQL = tg.grid_cte() + "SELECT name, concat_ws(',', {}) AS label FROM c".format(
    ", ".join(_labels(_LABEL, tg.YEARS))
)

TREND_REPORT_SQL = tg.grid_cte() + """
SELECT pct_2016, pct_2017, pct_2018,
       '((' || concat_ws(',', {}) || '),' || array_to_string(companies, '; ') || ')' AS line
FROM s WHERE n_companies >= 2
""".format(", ".join(_labels(_LABEL, tg.YEARS)))

TREND_REPORT_BRACES_SQL = tg.grid_cte() + """
SELECT pct_2016, pct_2017, pct_2018,
       '{{' || array_to_string(companies, ', ') || '}}: ' || concat_ws(', ', {}) AS line
FROM s WHERE n_companies >= 2
""".format(", ".join(_labels(_BRACE_LABEL, tg.YEARS)))
