"""Row filters on decoded events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_client_id(events: DataFrame, column: str = "clt") -> DataFrame:
    """Drop rows whose client id is NULL or empty; blanks are not trimmed, so ' ' is kept."""
    c = F.col(column)
    return events.where(c.isNotNull() & (c != F.lit("")))


def expand_map_fields(df: DataFrame, column: str, keys: list[str], drop: bool = True) -> DataFrame:
    """Turn chosen keys of a map column into columns named by the keys (missing key gives NULL)."""
    out = df.select("*", *[F.col(column)[k].alias(k) for k in keys])
    return out.drop(column) if drop else out


def all_predicates(predicates: list[str | None]) -> Column | None:
    """AND of the non-NULL SQL predicates; None when there are none (keep every row)."""
    exprs = [F.expr(p) for p in predicates if p is not None]
    if not exprs:
        return None
    return reduce(lambda a, b: a & b, exprs)


def apply_predicates(events: DataFrame, predicates: list[str | None]) -> DataFrame:
    """Keep rows for which every predicate is true; a NULL or false result drops the row."""
    cond = all_predicates(predicates)
    return events if cond is None else events.where(F.coalesce(cond, F.lit(False)))
