"""Stock-market analytics on Spark DataFrames.

The package answers three questions about a daily price history and a table
of company listings, each as a lazy DataFrame plan:

* ``plans.ticker_stats``: per ticker over a date window, the percent change
  from first to last close, the close range and the mean volume, ranked.
* ``plans.sector_trends``: per sector and calendar year, mean volume, mean
  close and mean yearly percent change.
* ``plans.trend_groups``: groups of companies whose rounded yearly percent
  changes agree in each of three years.

Around them sit ingest of raw landed CSV lines (``sources``), data-quality
reports and merges (``operators``), end-to-end jobs that store their results
(``plans.jobs``) and incremental versions fed by Structured Streaming
(``streaming``).  Every operator is a function from DataFrames to a DataFrame
built from Spark's built-in expressions, and no result depends on row order
or partitioning.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
