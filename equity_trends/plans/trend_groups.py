"""Groups of companies that followed the same multi-year trend.

For three calendar years (2016-2018 by default): each ticker's yearly change
is ``(last - first) / first * 100`` over its closes in that year.  A company
is an exact listing name and owns the tickers listed under it that have a
row in the years.  Its value for a year is the mean of its tickers' changes
rounded to a whole number with halves up -- but 0 when any of its tickers
lacks a change that year (no rows, or a zero first close), so 0 can mean
"no data".  Companies with the same values in every year form a group.

Plan: prices in the year span reduce to one summary per (ticker, year)
before the join, the join pairs those with the listing names, and each
following step is one aggregation: per (company, ticker), per company, then
per signature.  Group members are collected with partial aggregation, so a
signature many companies share (such as all zeros) is assembled from
per-partition pieces.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.functions import round_half_up
from equity_trends.operators import date_window, join_company, shared_trends_only, ticker_year_summaries, top_k
from equity_trends.operators.filters import year_span
from equity_trends.operators.summaries import summary_change
from equity_trends.sources import load_listings, load_prices

YEARS = (2016, 2017, 2018)


def pct_columns(years: tuple[int, ...]) -> list[str]:
    return [f"pct_{y}" for y in years]


def ticker_year_changes(prices: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """(ticker, year, pct) for every ticker-year with rows in the span."""
    start, end = year_span(years)
    summaries = ticker_year_summaries(date_window(prices, start, end))
    return summaries.select("ticker", "year", summary_change().alias("pct"))


def grid_from_changes(changes: DataFrame, listings: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """One row per (name, ticker) with the ticker's change in each year (NULL if missing).

    A (ticker, name) pair listed twice pairs twice, but both copies carry the
    same changes and collapse in the per-(name, ticker) aggregation.
    """
    paired = changes.join(listings.select("ticker", "name"), "ticker", "inner")
    return paired.groupBy("name", "ticker").agg(
        *[F.max(F.when(F.col("year") == y, F.col("pct"))).alias(f"pct_{y}") for y in years]
    )


def ticker_trend_grid(prices: DataFrame, listings: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Dense grid of each company's tickers against the years."""
    return grid_from_changes(ticker_year_changes(prices, years), listings, years)


def company_trend_from_grid(grid: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Per company: the rounded mean change per year, 0 when any ticker lacks one."""

    def value(column: str) -> Column:
        complete = F.count(column) == F.count(F.lit(1))
        return F.when(complete, round_half_up(F.avg(column))).otherwise(F.lit(0)).cast("bigint").alias(column)

    return grid.groupBy("name").agg(*[value(c) for c in pct_columns(years)])


def company_trend(prices: DataFrame, listings: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    return company_trend_from_grid(ticker_trend_grid(prices, listings, years), years)


def company_trend_gaps(prices: DataFrame, listings: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Company-years whose value is 0 only because some ticker lacks a change."""
    grid = ticker_trend_grid(prices, listings, years)
    counts = grid.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        *[(F.count(F.lit(1)) - F.count(f"pct_{y}")).alias(f"missing_{y}") for y in years],
    )
    per_year = F.explode(
        F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"missing_{y}").alias("n_missing")) for y in years])
    )
    long = counts.select("name", "n_tickers", per_year.alias("g"))
    return long.select("name", F.col("g.year").alias("year"), "n_tickers", F.col("g.n_missing").alias("n_missing")).where(
        F.col("n_missing") > 0
    )


def group_by_trend(companies: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Every signature of yearly values with its companies (sorted by code point)."""
    return companies.groupBy(*pct_columns(years)).agg(
        F.count(F.lit(1)).alias("n_companies"), F.sort_array(F.collect_list("name")).alias("companies")
    )


def trend_groups(prices: DataFrame, listings: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Signatures shared by two or more companies."""
    return shared_trends_only(group_by_trend(company_trend(prices, listings, years), years))


def trend_group_members(companies: DataFrame, years: tuple[int, ...] = YEARS, min_companies: int = 2) -> DataFrame:
    """One row per company in a signature shared by ``min_companies`` or more.

    The long form of ``trend_groups``: no group is gathered into one row or
    one task.  Group sizes come from a partial-aggregated count per signature
    joined back to the companies (one small row per signature), not from a
    window that would hold a large group in one task.
    """
    signature = pct_columns(years)
    sizes = companies.groupBy(*signature).agg(F.count(F.lit(1)).alias("n_companies"))
    shared = sizes.where(F.col("n_companies") >= min_companies)
    return companies.join(shared, signature, "inner").select(*signature, "name", "n_companies")


def group_order(years: tuple[int, ...] = YEARS) -> list[Column]:
    """Largest groups first, then by signature: a total order on groups."""
    return [F.col("n_companies").desc(), *[F.col(c).asc() for c in pct_columns(years)]]


def first_groups(groups: DataFrame, k: int = 10, years: tuple[int, ...] = YEARS) -> DataFrame:
    """The first ``k`` groups in ``group_order`` with ranks 1..k."""
    return top_k(groups, group_order(years), k)


def first_company_groups(companies: DataFrame, k: int = 10, years: tuple[int, ...] = YEARS) -> DataFrame:
    """``first_groups`` of the shared trends, straight from the companies.

    Groups are counted and the first ``k`` picked before any names are
    gathered, so only the members of those ``k`` are collected.
    """
    signature = pct_columns(years)
    sizes = companies.groupBy(*signature).agg(F.count(F.lit(1)).alias("n_companies"))
    first = top_k(shared_trends_only(sizes), group_order(years), k)
    # At most k rows.
    members = companies.join(F.broadcast(first), signature)
    return members.groupBy("rank", *signature, "n_companies").agg(
        F.sort_array(F.collect_list("name")).alias("companies")
    )


def near_trend_groups(companies: DataFrame, years: tuple[int, ...] = YEARS, apart: int = 1) -> DataFrame:
    """Every two different trends at most ``apart`` points apart in each year, with their numbers of companies.

    Each trend asks for its possible neighbours by their exact values, so an
    ordinary equi-join finds them: companies are counted first, and no trend is
    compared with all others.  The smaller trend comes first, as a_<year>.
    """
    signature = pct_columns(years)
    sizes = companies.groupBy(*signature).agg(F.count(F.lit(1)).alias("n"))
    steps = [s for s in product(range(-apart, apart + 1), repeat=len(years)) if s > (0,) * len(years)]
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step")
    named = lambda side: [F.col(c).alias(f"{side}_{y}") for c, y in zip(signature, years)] + [F.col("n").alias(f"n_{side}")]
    smaller, larger = sizes.select(*named("a"), step), sizes.select(*named("b"))
    asked = smaller.select("*", *[(F.col(f"a_{y}") + F.col("step")[i]).alias(f"b_{y}") for i, y in enumerate(years)])
    values = [f"{side}_{y}" for side in "ab" for y in years]
    return asked.join(larger, [f"b_{y}" for y in years]).select(*values, "n_a", "n_b")


def latest_years(prices: DataFrame, n: int = 3) -> tuple[int, ...]:
    """The last ``n`` calendar years up to the year of the latest price date.

    Without any dated row these are the last ``n`` of ``YEARS``.

    One scalar aggregation; the years name the result's columns, so they are
    needed before the plan is built.
    """
    latest = prices.agg(F.max("date").alias("d")).first()["d"]
    last = latest.year if latest else YEARS[-1]
    return tuple(range(last - n + 1, last + 1))


def trend_groups_latest(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Trend groups over the last three calendar years present in the prices."""
    return trend_groups(prices, listings, latest_years(prices))


# Runs over the stored tables under ``root``.


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load_prices(spark, root), load_listings(spark, root)


def run_trend_groups(spark: SparkSession, root: str) -> DataFrame:
    return trend_groups(*_tables(spark, root))


def run_join_company(spark: SparkSession, root: str) -> DataFrame:
    return join_company(*_tables(spark, root))


def run_ticker_trend_grid(spark: SparkSession, root: str) -> DataFrame:
    return ticker_trend_grid(*_tables(spark, root))


def run_company_trend(spark: SparkSession, root: str) -> DataFrame:
    return company_trend(*_tables(spark, root))


def run_company_trend_gaps(spark: SparkSession, root: str) -> DataFrame:
    return company_trend_gaps(*_tables(spark, root))


def run_group_by_trend(spark: SparkSession, root: str) -> DataFrame:
    return group_by_trend(company_trend(*_tables(spark, root)))


def run_trend_group_members(spark: SparkSession, root: str) -> DataFrame:
    return trend_group_members(company_trend(*_tables(spark, root)))


def run_first_groups(spark: SparkSession, root: str) -> DataFrame:
    return first_company_groups(company_trend(*_tables(spark, root)))


def run_near_trend_groups(spark: SparkSession, root: str) -> DataFrame:
    return near_trend_groups(company_trend(*_tables(spark, root)))


def run_trend_groups_latest(spark: SparkSession, root: str) -> DataFrame:
    return trend_groups_latest(*_tables(spark, root))


# The same results stated in SQL (DuckDB), used as test oracles.

_GRID_CTE = """
WITH t AS (
  SELECT ticker, year(date) AS year,
         (last(close ORDER BY date, close) - first(close ORDER BY date, close))
           / nullif(first(close ORDER BY date, close), 0) * 100 AS pct
  FROM daily_prices WHERE date BETWEEN DATE '{start}-01-01' AND DATE '{end}-12-31'
  GROUP BY ticker, year(date)
), o AS (
  SELECT DISTINCT ticker, name FROM stock_listings
), g AS (
  SELECT o.name, t.ticker,
         max(CASE WHEN year = {y0} THEN pct END) AS pct_{y0},
         max(CASE WHEN year = {y1} THEN pct END) AS pct_{y1},
         max(CASE WHEN year = {y2} THEN pct END) AS pct_{y2}
  FROM t JOIN o ON t.ticker = o.ticker GROUP BY o.name, t.ticker
), c AS (
  SELECT name,
         CASE WHEN count(pct_{y0}) = count(*) THEN CAST(floor(avg(pct_{y0}) + 0.5) AS BIGINT) ELSE 0 END AS pct_{y0},
         CASE WHEN count(pct_{y1}) = count(*) THEN CAST(floor(avg(pct_{y1}) + 0.5) AS BIGINT) ELSE 0 END AS pct_{y1},
         CASE WHEN count(pct_{y2}) = count(*) THEN CAST(floor(avg(pct_{y2}) + 0.5) AS BIGINT) ELSE 0 END AS pct_{y2}
  FROM g GROUP BY name
), s AS (
  SELECT pct_{y0}, pct_{y1}, pct_{y2}, count(*) AS n_companies, list(name ORDER BY name) AS companies
  FROM c GROUP BY pct_{y0}, pct_{y1}, pct_{y2}
)
"""


def grid_cte(years: tuple[int, ...] = YEARS) -> str:
    y0, y1, y2 = years
    return _GRID_CTE.format(start=y0, end=y2, y0=y0, y1=y1, y2=y2)


JOIN_COMPANY_SQL = """
SELECT d.ticker, d.close, d.date, l.name FROM daily_prices d JOIN stock_listings l ON d.ticker = l.ticker
"""

TICKER_TREND_GRID_SQL = grid_cte() + "SELECT name, ticker, pct_2016, pct_2017, pct_2018 FROM g"

COMPANY_TREND_SQL = grid_cte() + "SELECT name, pct_2016, pct_2017, pct_2018 FROM c"

COMPANY_TREND_GAPS_SQL = grid_cte() + """
, m AS (
  SELECT name, count(*) AS n_tickers,
         count(*) - count(pct_2016) AS m16, count(*) - count(pct_2017) AS m17, count(*) - count(pct_2018) AS m18
  FROM g GROUP BY name
)
SELECT name, year, n_tickers, n_missing FROM (
  SELECT name, 2016 AS year, n_tickers, m16 AS n_missing FROM m
  UNION ALL SELECT name, 2017, n_tickers, m17 FROM m
  UNION ALL SELECT name, 2018, n_tickers, m18 FROM m
) WHERE n_missing > 0
"""

GROUP_BY_TREND_SQL = grid_cte() + "SELECT * FROM s"

TREND_GROUPS_SQL = grid_cte() + "SELECT * FROM s WHERE n_companies >= 2"

TREND_GROUP_MEMBERS_SQL = grid_cte() + """
SELECT c.pct_2016, c.pct_2017, c.pct_2018, c.name, s.n_companies
FROM c JOIN s USING (pct_2016, pct_2017, pct_2018) WHERE s.n_companies >= 2
"""

NEAR_TREND_GROUPS_SQL = grid_cte() + """
SELECT a.pct_2016 AS a_2016, a.pct_2017 AS a_2017, a.pct_2018 AS a_2018,
       b.pct_2016 AS b_2016, b.pct_2017 AS b_2017, b.pct_2018 AS b_2018,
       a.n_companies AS n_a, b.n_companies AS n_b
FROM s a JOIN s b ON (a.pct_2016, a.pct_2017, a.pct_2018) < (b.pct_2016, b.pct_2017, b.pct_2018)
 AND abs(a.pct_2016 - b.pct_2016) <= 1 AND abs(a.pct_2017 - b.pct_2017) <= 1 AND abs(a.pct_2018 - b.pct_2018) <= 1
"""

FIRST_GROUPS_SQL = grid_cte() + """
SELECT CAST(row_number() OVER (ORDER BY n_companies DESC, pct_2016, pct_2017, pct_2018) AS BIGINT) AS rank,
       pct_2016, pct_2017, pct_2018, n_companies, companies
FROM s WHERE n_companies >= 2
ORDER BY rank LIMIT 10
"""

TREND_GROUPS_LATEST_SQL = grid_cte((2017, 2018, 2019)) + "SELECT * FROM s WHERE n_companies >= 2"
