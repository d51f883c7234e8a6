"""Scalar column expressions.

Every function returns a ``Column`` built from Spark SQL built-ins, so it stays inside
whole-stage code generation and runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_int(c: Column | str) -> Column:
    """Truncate toward zero to ``int``; NaN, infinities and out-of-range values give null.

    ``try_cast`` does exactly this for doubles: 2.7 -> 2, -0.7 -> 0, NaN -> null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")


def trimmed(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends); case is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_bucket(key: Column | str, seed: int, buckets: int = 10_000) -> Column:
    """Bucket of a key: first 8 hex digits of md5('<seed>:<key>') as unsigned, modulo ``buckets``.

    Depends only on the key and the seed, never on partitioning or row order.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def row_hash_uniform_bucket(cols: list[str], seed: int, buckets: int = 10_000) -> Column:
    """A pseudo-random bucket of a whole row, seeded; equal rows share a bucket.

    Used for the seeded random split: one pass, no sort, and the same rows land in the same
    part however the table is partitioned or re-read after a lost executor.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def utc_weekday_index(ts: Column | str) -> Column:
    """Weekday of a timestamp in UTC, 0 = Monday ... 6 = Sunday, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    # 1970-01-01 was a Thursday (index 3).
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")), "month")
