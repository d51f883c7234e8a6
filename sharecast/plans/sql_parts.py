"""Fragments of the DuckDB reference SQL that states what several jobs return.

The reference SQL lives beside each job as a constant and is compared with the Spark result in
the tests. These helpers spell out the shared parts once: integer truncation, the cleaned
table, the keyed split bucket and the tier lookup.
"""

from __future__ import annotations

from sharecast import columns as C


def truncate_sql(col: str) -> str:
    """Truncation toward zero to INTEGER; NaN, infinities and out-of-range values give NULL."""
    return (
        f"CASE WHEN isnan({col}) OR isinf({col}) OR trunc({col}) < -2147483648 OR trunc({col}) > 2147483647 "
        f"THEN NULL ELSE CAST(trunc({col}) AS INTEGER) END"
    )


def typed_select(cols: list[str]) -> str:
    return ", ".join(f"{truncate_sql(c)} AS {c}" if c in C.INT_COLUMNS else c for c in cols)


TYPED_RECORDS = f"SELECT {typed_select(list(C.RECORD_COLUMNS))} FROM article_records"

CLEANED_CTE = f"""typed AS (SELECT {typed_select(C.CLEAN_COLUMNS)} FROM article_records),
cleaned AS (
  SELECT DISTINCT * FROM typed
  WHERE NOT EXISTS (SELECT 1 FROM typed WHERE n_tokens_content = 0) OR n_tokens_content > 10
)"""


def bucket_sql(key: str, seed: int = 1) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"


def decode_sql(flags: list[str], values: list[str]) -> str:
    whens = " ".join(f"WHEN {f} = 1 THEN '{v}'" for f, v in zip(flags, values))
    return f"CASE {whens} END"


CHANNEL_VALUES = ["lifestyle", "entertainment", "bus", "socmed", "tech", "world"]
WEEKDAY_VALUES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
CHANNEL_SQL = decode_sql(C.CHANNEL_FLAGS, CHANNEL_VALUES)
WEEKDAY_SQL = decode_sql(C.WEEKDAY_FLAGS, WEEKDAY_VALUES)


def tier_join(value: str, alias: str = "t") -> str:
    return (
        f"LEFT JOIN popularity_tiers {alias} ON ({alias}.lower_shares IS NULL OR {value} >= {alias}.lower_shares) "
        f"AND ({alias}.upper_shares IS NULL OR {value} < {alias}.upper_shares)"
    )


def not_null_sql(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)
