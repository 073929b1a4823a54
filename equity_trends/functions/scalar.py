"""Column expressions used across the analyses.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(first: Column | str, last: Column | str) -> Column:
    """Percent change ``(last - first) / first * 100``; NULL when ``first`` is 0.

    ``try_divide`` keeps a zero first close from failing the query under ANSI
    mode and turns it into a missing value instead of an infinity.
    """
    first, last = _col(first), _col(last)
    return F.try_divide(last - first, first) * F.lit(100.0)


def round_half_up(x: Column | str) -> Column:
    """Round to a whole number with halves toward positive infinity, as BIGINT.

    2.5 gives 3 and -2.5 gives -2.  ``round`` (halves away from zero) and
    ``bround`` (halves to even) both differ.  The fractional part of a double
    is exact, so this never suffers the ``floor(x + 0.5)`` carry error.
    """
    x = _col(x)
    return F.when(x - F.floor(x) >= F.lit(0.5), F.ceil(x)).otherwise(F.floor(x))


def trade_year(date: Column | str = "date") -> Column:
    """Calendar year of a DATE column, as INT."""
    return F.year(_col(date))


def signed_percent(year: Column | str | int, value: Column | str, separator: str = ": ") -> Column:
    """A year label such as ``2016: +10%``; zero and negatives carry no ``+``."""
    year = F.lit(year) if isinstance(year, int) else _col(year)
    value = _col(value)
    sign = F.when(value > 0, F.lit("+")).otherwise(F.lit(""))
    return F.format_string(f"%d{separator}%s%d%%", year, sign, value)


def two_decimals(x: Column | str) -> Column:
    """Text with exactly two decimals, half up, dot as decimal mark, no grouping.

    NULL prints as ``NaN``.  Java's formatter rounds from the shortest decimal
    text of the double, so 2.675 gives 2.68; ``format_number`` would add
    grouping commas.
    """
    x = _col(x)
    return F.when(x.isNull(), F.lit("NaN")).otherwise(F.format_string("%.2f", x))


def double_text(x: Column | str) -> Column:
    """A double as Java prints it (``100.0``, ``1.0E7``, ``5.0E-4``); NULL as ``null``."""
    return F.coalesce(_col(x).cast("string"), F.lit("null"))
