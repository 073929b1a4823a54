"""Columns derived from an array of found spans: struct<kind, start, end>, code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def written(spans: Column) -> Column:
    """All spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counts(spans: Column, kinds: list[str]) -> list[Column]:
    """A column n_<kind> for each kind."""
    return [F.size(of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
