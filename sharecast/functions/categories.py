"""Category expressions driven by the small configuration tables.

``flag_groups`` orders the one-hot flag columns of each group; ``popularity_tiers`` holds the
share-count ranges of the six popularity tiers. Both are a handful of rows, so they are read on
the driver once and turned into ``CASE WHEN`` expressions that run inside code generation,
instead of joining every article row against them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.sources.tables import config_rows


@dataclass(frozen=True)
class FlagGroup:
    name: str
    flags: tuple[str, ...]  # flag columns, lowest position first
    values: tuple[str, ...]  # category value of each flag


@dataclass(frozen=True)
class Tier:
    tier_id: int
    name: str
    lower: float | None  # inclusive; None = unbounded
    upper: float | None  # exclusive; None = unbounded


def load_flag_groups(flag_groups: DataFrame) -> dict[str, FlagGroup]:
    rows = config_rows(flag_groups.select("group_name", "position", "flag_column", "value").distinct())
    groups: dict[str, list] = {}
    for r in rows:
        if r["flag_column"] not in C.FLAGS:
            raise ValueError(f"flag group {r['group_name']!r} names {r['flag_column']!r}, which is no flag column of the article table")
        groups.setdefault(r["group_name"], []).append(r)
    out = {}
    for name, members in groups.items():
        members.sort(key=lambda r: r["position"])
        out[name] = FlagGroup(name, tuple(r["flag_column"] for r in members), tuple(r["value"] for r in members))
    return out


def load_tiers(table: DataFrame) -> list[Tier]:
    rows = config_rows(table.select("tier_id", "tier_name", "lower_shares", "upper_shares"))
    tiers = [
        Tier(r["tier_id"], r["tier_name"], r["lower_shares"], r["upper_shares"])
        for r in sorted(rows, key=lambda r: r["tier_id"])
    ]
    by_range = sorted(tiers, key=lambda t: -math.inf if t.lower is None else t.lower)
    for below, above in zip(by_range, by_range[1:]):
        if below.upper is None or above.lower is None or below.upper > above.lower:
            raise ValueError(f"popularity tiers {below.name!r} and {above.name!r} overlap")
    return tiers


def decode_one_hot(group: FlagGroup) -> Column:
    """Value of the lowest-position flag equal to 1; null when none is (a null flag is not 1)."""
    expr = None
    for flag, value in zip(group.flags, group.values):
        cond = F.col(flag) == 1
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def count_set(group: FlagGroup, null_if_any_null: bool = False) -> Column:
    """Number of the group's flags equal to 1.

    With ``null_if_any_null`` a row with a null flag gives null; otherwise a null flag counts as 0.
    """
    terms = [(F.col(f) == 1).cast("int") for f in group.flags]
    if null_if_any_null:
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total
    total = F.coalesce(terms[0], F.lit(0))
    for t in terms[1:]:
        total = total + F.coalesce(t, F.lit(0))
    return total


def _in_tier(value: Column, tier: Tier) -> Column:
    cond = F.lit(True)
    if tier.lower is not None:
        cond = cond & (value >= F.lit(tier.lower))
    if tier.upper is not None:
        cond = cond & (value < F.lit(tier.upper))
    return cond


def tier_name(value: Column, tiers: list[Tier]) -> Column:
    """Tier whose range holds the value; null stays null, NaN sorts above every cut."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for t in tiers:
        expr = expr.when(_in_tier(value, t), F.lit(t.name))
    return expr


def tier_id(value: Column, tiers: list[Tier]) -> Column:
    expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for t in tiers:
        expr = expr.when(_in_tier(value, t), F.lit(t.tier_id))
    return expr
