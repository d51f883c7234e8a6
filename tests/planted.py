"""Made-up article tables whose shares follow a known rule."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

from sharecast import columns as C


def planted_articles(n: int = 1500, seed: int = 3) -> pd.DataFrame:
    """``n`` crawls of two thirds as many articles over eight months.

    shares = 2000 + 60 num_imgs + 900 global_subjectivity + 400 on Mondays + noise of deviation 100; no
    other feature matters.
    """
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame({C.KEY: rng.integers(0, 2 * n // 3, n)})
    rows[C.URL] = "http://a/" + rows[C.KEY].astype(str)
    days = rng.integers(0, 240, n)
    rows[C.CRAWLED_AT] = [dt.datetime(2025, 1, 1) + dt.timedelta(days=int(d), seconds=i) for i, d in enumerate(days)]
    rows["published_at"], rows["timedelta"] = rows[C.CRAWLED_AT] - dt.timedelta(days=3), 3.0
    for c in C.FEATURES:
        rows[c] = rng.uniform(size=n) if c not in C.INT_COLUMNS else rng.integers(11, 60, n).astype(float)
    for flags in (C.CHANNEL_FLAGS, C.WEEKDAY_FLAGS):
        chosen = rng.integers(0, 7, n)  # 6 is no channel
        for i, flag in enumerate(flags):
            rows[flag] = (chosen == i).astype(float)
    rule = 2000 + 60 * rows.num_imgs + 900 * rows.global_subjectivity + 400 * rows.weekday_is_monday
    rows[C.TARGET] = (rule + rng.normal(0, 100, n)).round(2)
    return rows[C.RECORD_COLUMNS]


def write_articles(spark, rows: pd.DataFrame, folder, configuration: str | None = None) -> str:
    """Write the rows as a table folder's records; the small fixed tables come from ``configuration``."""
    frame = spark.createDataFrame(rows)
    frame.write.parquet(os.path.join(str(folder), "article_records.parquet"))
    for name in ("popularity_tiers", "flag_groups", "model_runs") if configuration else ():
        spark.read.parquet(os.path.join(configuration, f"{name}.parquet")).write.parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)
