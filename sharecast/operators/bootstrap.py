"""How much a comparison of models owes to the articles that happened to be tested."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2_000
BLOCK_ARTICLES, MOST_BLOCKS = 20_000, 2_000


def error_draws(errors: DataFrame, runs: Sequence[str], key: str, draws: int = DRAWS, seed: int = 1) -> np.ndarray:
    """Root mean squared error of each run, [draw, run], on as many keys as there are, drawn with replacement.

    ``errors`` has one row per ``key`` with its number of rows ``n`` and, under each run's name, its sum
    of squared errors. Row 0 of the result is not drawn: every key counts once. All runs share a draw.

    Keys are dealt into blocks by their hash. How many of a draw's keys come from each block is drawn
    first, so the blocks can be drawn from independently and only their sums leave the tasks.
    """
    n_keys = errors.count()
    if not n_keys:
        return np.full((1, len(runs)), np.nan)
    blocks = min(math.ceil(n_keys / BLOCK_ARTICLES), MOST_BLOCKS)
    dealt = errors.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    sizes = np.zeros(blocks)
    for r in dealt.groupBy("block").count().toLocalIterator():
        sizes[r["block"]] = r["count"]
    from_block = np.random.default_rng(seed).multinomial(n_keys, sizes / n_keys, draws).astype(np.int32)
    summed = ["n", *runs]

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(key)  # the same draw if the task runs again
        block, values = int(group["block"].iloc[0]), group[summed].to_numpy(np.float64)
        random = np.random.default_rng([seed, block])
        sums = np.empty((draws + 1, len(summed)))
        sums[0] = values.sum(0)
        for i, taken in enumerate(from_block[:, block], 1):
            times = np.bincount(random.integers(0, len(values), taken), minlength=len(values))
            # Column by column in the same order, so that equal runs keep equal sums.
            sums[i] = (values * times[:, None]).sum(0)
        return pd.DataFrame(sums, columns=summed).assign(draw=np.arange(draws + 1))

    schema = ", ".join(f"`{c}` double" for c in summed) + ", draw int"
    drawn = dealt.groupBy("block").applyInPandas(draw, schema).groupBy("draw").agg(*[F.sum(f"`{c}`").alias(c) for c in summed])
    totals = np.array([[r[c] for c in summed] for r in drawn.orderBy("draw").toLocalIterator()])
    return np.sqrt(totals[:, 1:] / totals[:, :1])
