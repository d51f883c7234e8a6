"""Compressed vectors: every part of a vector becomes the number of a codebook entry near it.

Each round assigns all parts to their nearest entries and moves every entry to the mean of its
parts. Most parts keep their entry from round to round, and a bound proves it without looking at the
other entries: when a part was last compared with all of them, the second nearest was some distance
away, and since then no entry has moved further than from that round's place to its present one. The
codebooks of all rounds are kept for this net movement, which is at most the sum of the single moves,
and each bound carries the round it dates from. Only parts whose bound fails are compared again.

Components are whole numbers, so that distances are exact. Between rounds the vectors lie in a
written table; only codebooks and their sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharecast.llm.storage import written
from sharecast.sources.tables import read_table

SCALE = 256
# Larger components are held at this bound, so that sums of squares stay exact in doubles.
LARGEST = 2**20
BLOCK_ROWS = 4096
STATE = "points array<int>, codes array<int>, seconds array<double>, stamps array<int>, error bigint, moved array<bigint>"


def _lists(values: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _net_movement(history: np.ndarray) -> np.ndarray:
    """[round, part, entry]: the furthest that any other entry has moved from that round to the last one."""
    moved = np.sqrt(((history - history[-1]) ** 2).sum(-1, dtype=np.float64))
    ranked = np.sort(moved, axis=-1)
    second = ranked[..., -2:-1] if ranked.shape[-1] > 1 else 0.0
    return np.where(moved == ranked[..., -1:], second, ranked[..., -1:])


def assign(points: np.ndarray, history: np.ndarray, codes: np.ndarray, seconds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
    """Move every part to its nearest entry of the last codebook; return the squared distances.

    ``points`` is [vector, part, component], ``history`` [round, part, entry, component]. Per vector
    and part, ``codes`` holds the entry, ``seconds`` the distance of the second nearest one when all
    were last compared and ``stamps`` the round of that, negative if never; they are updated in place.
    """
    book, now = history[-1].astype(np.float64), len(history) - 1
    movement = _net_movement(history)
    distances = np.empty(codes.shape)
    for part in range(points.shape[1]):
        own, code, stamp = points[:, part].astype(np.float64), codes[:, part], stamps[:, part]
        near = ((own - book[part][code]) ** 2).sum(1)
        # A little more than the true reach, so that rounding never keeps a part wrongly.
        reach = (np.sqrt(near) + movement[stamp, part, code]) * (1 + 1e-9)
        again = np.flatnonzero((stamp < 0) | (reach >= seconds[:, part]))
        if len(again):
            at = own[again]
            all_near = (at**2).sum(1)[:, None] - 2 * at @ book[part].T + (book[part] ** 2).sum(1)
            best = all_near.argmin(1)
            rows = np.arange(len(again))
            near[again] = all_near[rows, best]
            all_near[rows, best] = np.inf
            codes[again, part], seconds[again, part], stamps[again, part] = best, np.sqrt(all_near.min(1)), now
        distances[:, part] = near
    return distances


def _part_sums(points: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """[part, entry, 1 + component]: number and sum of the parts assigned to each entry."""
    n, parts, width = points.shape
    slots = (codes + np.arange(parts) * entries).ravel()
    flat = points.reshape(n * parts, width)
    columns = [np.bincount(slots, minlength=parts * entries)]
    columns += [np.bincount(slots, flat[:, i], minlength=parts * entries) for i in range(width)]
    return np.stack(columns, 1).astype(np.int64).ravel()


def _assigned(rows: DataFrame, history: np.ndarray, state: str) -> DataFrame:
    """One round over all rows; the first row of each block also carries the block's sums."""
    parts, entries = history.shape[1:3]
    carried = [c for c in rows.columns if c in ("id", "kept")]
    schema = T.StructType([rows.schema[c] for c in carried] + T._parse_datatype_string(STATE).fields)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                if "vector" in batch.schema.names:
                    scaled = np.floor(_matrix(batch.column("vector")).astype(np.float64) * SCALE)
                    points = np.clip(scaled, -LARGEST, LARGEST).astype(np.int32)
                    codes = np.zeros((len(batch), parts), np.int32)
                    seconds, stamps = np.zeros(codes.shape), np.full(codes.shape, -1, np.int32)
                else:
                    points, codes, seconds, stamps = (_matrix(batch.column(c)).copy() for c in ("points", "codes", "seconds", "stamps"))
                cut = points.reshape(len(batch), parts, -1)
                error = assign(cut, history, codes, seconds, stamps).sum(1).astype(np.int64)
                moved = pa.array([_part_sums(cut, codes, entries)] + [None] * (len(batch) - 1), pa.list_(pa.int64()))
                columns = [_lists(points), _lists(codes), _lists(seconds), _lists(stamps), pa.array(error), moved]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *columns], names=schema.names)

    return written(rows.mapInArrow(step, schema), state)


def _next_codebook(assigned: DataFrame, book: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; unused entries stay."""
    sums = assigned.where("moved is not null").select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col").alias("total"))
    # As many rows as the codebooks have numbers.
    totals = np.array([r.total for r in sums.orderBy("pos").toLocalIterator()], np.int64).reshape(*book.shape[:2], -1)
    counts = totals[..., :1]
    return np.where(counts > 0, totals[..., 1:] // np.maximum(counts, 1), book)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
                   parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(id, ``kept`` struct of the ``keep`` columns, codes, error) per vector, and the codebooks.

    The codebooks are [part, entry, component] and start as the vectors of the smallest ids, equal
    ids by their components. Components are multiplied by 256 and rounded down; those beyond 2**20
    count as that. ``error`` is the squared distance of a vector from its entries.

    Vectors are left out if they are null, hold a null or non-finite component, or differ in length
    from the first one that splits into the parts. Fewer vectors than entries give as many entries as
    there are vectors; none give no rows and empty codebooks. Repeated rows are coded each.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None).cast("string")
    rows = vectors.select(F.col(id_col).alias("id"), kept.alias("kept"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0) & usable)
    in_order = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = rows.orderBy(*in_order).select(F.size("vector").alias("length")).first()
    length = first.length if first else parts
    rows = rows.where(F.size("vector") == length)
    start = np.array([r.vector for r in rows.orderBy(*in_order).limit(entries).toLocalIterator()], np.float64).reshape(-1, parts, length // parts)
    book = np.clip(np.floor(start * SCALE), -LARGEST, LARGEST).astype(np.int64).transpose(1, 0, 2)
    if not book.shape[1]:
        return spark.createDataFrame([], T.StructType([rows.schema["id"], rows.schema["kept"], *T._parse_datatype_string("codes array<int>, error bigint").fields])), book

    history = [book]
    for done in range(rounds):
        rows = _assigned(rows, np.stack(history), f"vector_round_{done}")
        history.append(_next_codebook(rows, history[-1]))
    rows = _assigned(rows, np.stack(history), "vector_codes")
    return rows.select("id", "kept", "codes", "error"), history[-1]


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of every label's vectors, and a digest of the codebooks."""
    coded, books = encode_vectors(read_table(spark, base_dir, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("kept.label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    # Written, so that Spark knows the number of labels and sends them to all tasks only if they are few.
    by_label = written(by_label, "label_errors")
    return coded.join(by_label, F.col("kept.label").eqNullSafe(F.col("of_label")), "left").select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
