"""Straightforward single-machine versions of the ingest rules, for checking results."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pandas as pd

PRICE_FIELDS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
LISTING_FIELDS = ["ticker", "exchange", "name", "sector", "industry"]

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPECIAL = re.compile(r"[+-]?(NaN|Infinity)")


def fields(line: str) -> list[str]:
    rows = list(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))
    return rows[0] if rows and rows[0] else [""]


def to_double(text):
    if text is None:
        return None
    if _DECIMAL.fullmatch(text) or _SPECIAL.fullmatch(text):
        return float(text.replace("Infinity", "inf"))
    return None


def to_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def to_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def parse_price(line: str) -> dict | None:
    """Typed fields of a price line, or None for a header line."""
    f = fields(line) + [None] * 8
    text = {name: (f[i] if f[i] != "" else None) for i, name in enumerate(PRICE_FIELDS)}
    if text["ticker"] == "ticker" or text["date"] == "date":
        return None
    return {
        "ticker": text["ticker"],
        **{c: to_double(text[c]) for c in ["open", "close", "adj_close", "low", "high"]},
        "volume": to_long(text["volume"]),
        "date": to_date(text["date"]),
    }


def _missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NaT


def reason(row: dict) -> str | None:
    """First failing check; a NaN close fails like a missing one."""
    if _missing(row["ticker"]):
        return "ticker"
    if _missing(row["close"]):
        return "close"
    if _missing(row["volume"]):
        return "volume"
    if _missing(row["date"]):
        return "date"
    return None


def parsed_prices(drops: pd.DataFrame) -> pd.DataFrame:
    out = []
    for r in drops.itertuples(index=False):
        p = parse_price(r.line)
        if p is not None:
            out.append({"file_name": r.file_name, "line_no": r.line_no, "landed_at": r.landed_at, **p, "line": r.line})
    return pd.DataFrame(out, columns=["file_name", "line_no", "landed_at", *PRICE_FIELDS, "line"])


def parsed_listings(drops: pd.DataFrame) -> pd.DataFrame:
    out = []
    for r in drops.itertuples(index=False):
        f = fields(r.line)
        if f[0] == "ticker":
            continue
        padded = f + [None] * 5
        values = {name: (padded[i] if padded[i] != "" else None) for i, name in enumerate(LISTING_FIELDS)}
        out.append(
            {"file_name": r.file_name, "line_no": r.line_no, "landed_at": r.landed_at, **values, "n_fields": len(f)}
        )
    return pd.DataFrame(out, columns=["file_name", "line_no", "landed_at", *LISTING_FIELDS, "n_fields"])


def upsert_prices(prices: pd.DataFrame, valid: pd.DataFrame) -> pd.DataFrame:
    if valid.empty:
        return prices[PRICE_FIELDS]
    best = valid.sort_values(["landed_at", "file_name"]).groupby(["ticker", "date"]).tail(1)
    winners = best[["ticker", "date", "landed_at", "file_name"]]
    chosen = valid.merge(winners, on=["ticker", "date", "landed_at", "file_name"])
    keys = set(zip(winners.ticker, winners.date))
    kept = prices[[(t, d) not in keys for t, d in zip(prices.ticker, prices.date)]]
    return pd.concat([kept[PRICE_FIELDS], chosen[PRICE_FIELDS]], ignore_index=True)


def upsert_listings(listings: pd.DataFrame, parsed: pd.DataFrame) -> pd.DataFrame:
    valid = parsed[(parsed.n_fields == 5) & parsed.ticker.notna()]
    best = valid.sort_values(["landed_at", "file_name", "line_no"]).groupby("ticker").tail(1)
    kept = listings[~listings.ticker.isin(set(best.ticker))]
    return pd.concat([kept[LISTING_FIELDS], best[LISTING_FIELDS]], ignore_index=True)
