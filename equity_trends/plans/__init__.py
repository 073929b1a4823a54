"""The analyses and jobs built from the operators.

* ``ticker_stats``: per-ticker statistics over a window, ranks and top-k.
* ``sector_trends``: yearly sector trends and their variants, counts and sketches.
* ``trend_groups``: companies sharing a multi-year trend.
* ``reports``: the printed result lines.
* ``data_quality``: reports on ties, copies, unlisted and duplicate listings.
* ``drops``: landed files parsed, checked, merged and analysed after merging.
* ``jobs``: the three analyses end to end, as run from the command line.

Each module pairs DataFrame functions with ``run_<name>(spark, root)``
functions over the stored tables, and states the same results in SQL where
SQL can, as test oracles.
"""
