"""Train/test splits.

* ``keyed_split`` puts every row of one key in the same part, from an md5 bucket of the key;
  it needs no shuffle and no sort and does not depend on partitioning or row order.
* ``seeded_split`` is the seeded random 70/30 split: each row independently, from a seeded hash
  of the whole row. Unlike ``randomSplit`` it needs no per-partition sort and gives the same
  parts when the table is re-read after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharecast.functions.expressions import row_hash_uniform_bucket, split_bucket

BUCKETS = 10_000


def with_keyed_split(df: DataFrame, key: str, seed: int, train_share: float = 0.7) -> DataFrame:
    """Add ``bucket`` (0..9999) and ``is_train`` (bucket < 7000 for a 70% share)."""
    cut = int(round(train_share * BUCKETS))
    return df.withColumn("bucket", split_bucket(key, seed, BUCKETS)).withColumn(
        "is_train", F.col("bucket") < F.lit(cut)
    )


def with_seeded_split(df: DataFrame, seed: int, train_share: float = 0.7, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``is_train`` from a seeded hash of the row (of ``cols`` when given)."""
    cut = int(round(train_share * BUCKETS))
    cols = list(cols) if cols is not None else [c for c in df.columns if c != "is_train"]
    return df.withColumn("is_train", row_hash_uniform_bucket(cols, seed, BUCKETS) < F.lit(cut))
