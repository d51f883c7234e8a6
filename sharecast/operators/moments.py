"""Counts, means and centred cross-products of many columns, which add up over parts of a table.

One pass over the rows gives the figures of every part (a fold, a month). Linear models of any union
of parts are then solved from these small matrices, without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """``products[i, j]`` sums the products of columns i and j, each taken from its mean."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not (self.n and other.n):
            return self if self.n else other
        apart = other.mean - self.mean
        return Moments(
            self.columns, n, self.mean + apart * (other.n / n),
            self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n),
        )

    def at(self, names: Sequence[str]) -> list[int]:
        return [self.columns.index(name) for name in names]


def no_moments(columns: Sequence[str]) -> Moments:
    return Moments(tuple(columns), 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns))))


def total(parts: Iterable[Moments], columns: Sequence[str]) -> Moments:
    return reduce(Moments.__add__, parts, no_moments(columns))


def moments_by(rows: DataFrame, columns: Sequence[str], part: Column) -> dict[object, Moments]:
    """The moments of each part; as many results reach the driver as there are parts.

    A first aggregate gives the means, so that the products are summed around them and a few extreme
    values cost no precision elsewhere. Each task then adds up its own rows and hands on one small
    matrix per part. Rows hold no null; the parts are few (folds, months).
    """
    columns, k = tuple(columns), len(columns)
    rows = rows.select(part.alias("part"), *columns)
    means = {r["part"]: (r["n"], np.array(r["means"])) for r in rows.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in columns]).alias("means")).toLocalIterator()}
    numbered = {key: i for i, key in enumerate(means)}
    upper = np.triu_indices(k)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns]).astype(np.float64)
            keys = batch.column("part").dictionary_encode()
            codes = keys.indices.fill_null(len(keys.dictionary)).to_numpy(zero_copy_only=False)
            for code, key in enumerate([*keys.dictionary.to_pylist(), None]):
                own = values[codes == code]
                if len(own):
                    own = own - means[key][1]
                    sums[key] = sums.get(key, 0) + own.T @ own
        at = pa.array([numbered[key] for key in sums], pa.int32())
        yield pa.RecordBatch.from_arrays([at, pa.array([s[upper] for s in sums.values()], pa.list_(pa.float64()))], names=["part", "sums"])

    added = rows.mapInArrow(add_up, "part int, sums array<double>").select("part", F.posexplode("sums").alias("place", "value"))
    sums = np.zeros((len(means), len(upper[0])))
    for r in added.groupBy("part", "place").agg(F.sum("value").alias("value")).toLocalIterator():
        sums[r["part"], r["place"]] = r["value"]
    out = {}
    for key, (n, mean) in means.items():
        products = np.zeros((k, k))
        products[upper] = sums[numbered[key]]
        out[key] = Moments(columns, n, mean, products + np.triu(products, 1).T)
    return out
