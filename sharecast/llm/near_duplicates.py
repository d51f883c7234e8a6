"""Near-duplicate documents by MinHash.

Each text becomes a set of word shingles. One-permutation hashing puts the set's hashes into bins
and keeps the smallest of each; an empty bin borrows from another one in a fixed random order of
its own (optimal densification), so short texts get independent values too. Values are banded into
buckets. Within a bucket only star-shaped pairs are made, from one centre to the others, and every
pair is confirmed on the full shingle sets.

A star leaves pairs between its leaves untested. They only matter while a bucket still holds
documents of several groups, so stars are repeated around more and more of the documents outside
the bucket's largest group, until no bucket has an untested pair across groups. Parity bits of the
sets rule out most pairs that are not similar before they are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharecast.llm.storage import written
from sharecast.llm.text_arrays import blocks, mix, text_bytes, word_bounds, word_hashes
from sharecast.sources.tables import read_table

# 48 bands of 8 values find a pair at similarity 0.8 with probability 0.9998, at 0.3 with 0.003.
BANDS, BAND_ROWS = 48, 8
BINS = BANDS * BAND_ROWS
# 64-bit words of a set's parity bits.
PARITY_WORDS = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_rng = np.random.default_rng(20240501)
_BORROW_ORDER = np.argsort(_rng.random((BINS, BINS)), axis=1).argsort(axis=1).astype(np.int32)
_BAND_FACTORS = _rng.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a shorter text is one shingle."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    starts, ends = word_bounds(_WORD[data], offsets)
    hashes = word_hashes(data, starts, ends)
    begin = np.searchsorted(starts, offsets)
    for i in range(len(texts)):
        own = hashes[begin[i] : begin[i + 1]]
        n = max(1, len(own) - words + 1) if len(own) else 0
        shingles = np.full(n, np.uint64(min(len(own), words)))
        for k in range(min(len(own), words)):
            shingles = mix(shingles + own[k : k + n])
        yield np.unique(shingles)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of a non-empty, sorted shingle set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    filled, first = np.unique(bins.astype(np.int64), return_index=True)
    smallest = np.zeros(BINS, np.uint64)
    smallest[filled] = shingles[first]
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    smallest[empty] = smallest[filled[_BORROW_ORDER[np.ix_(empty, filled)].argmin(axis=1)]]
    # Mixed before summing, so that a key depends on which bin a value is in.
    bands = (mix(smallest.reshape(BANDS, BAND_ROWS)) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 hash classes, whether the set has an odd number of shingles in it, as 64-bit words.

    Two sets differ in at least as many shingles as their bits differ.
    """
    odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def may_be_similar(percent: int) -> Column:
    """Whether sets of n and centre_n shingles can still be ``percent`` similar, given their parity bits.

    With T shingles in both and S of them not shared, similarity is (T - S) / (T + S). The bits and the
    sizes each give a least S, so no similar pair is refused.
    """
    unlike = sum(F.bit_count(F.col(f"parity{i}").bitwiseXOR(F.col(f"centre_parity{i}"))) for i in range(PARITY_WORDS))
    least = F.greatest(unlike.cast("bigint"), F.abs(F.col("n") - F.col("centre_n")))
    return (100 + percent) * least <= (100 - percent) * (F.col("n") + F.col("centre_n"))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, set_key, bands, parity) per row; the key names the whole set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sizes, keys, bands, parity = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                both = (mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                keys.append(f"{len(shingles):x}.{int(both[0]):x}.{int(both[1]):x}")
                bands.append(band_keys(shingles) if len(shingles) else np.zeros(0, np.int64))
                parity.append(parity_bits(shingles))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (bands, parity)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys), *lists],
                names=["id", "n", "set_key", "bands", "parity"],
            )

    return docs.mapInArrow(sketch, "id bigint, n bigint, set_key string, bands array<bigint>, parity array<bigint>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles) per row."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(full, "id bigint, shingles array<bigint>")


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group) for the ends of ``links`` (a, b): the smallest id that each can reach.

    Every round hooks each node to its smallest neighbour, from larger neighbours (large star) and
    then from smaller ones (small star); both are joins and minimums, so a node with very many
    links is no task's burden. Rounds end when the links form stars.
    """
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        after = written(small.unionByName(down.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = digest(after)
        if now == before:
            return after.select(F.col("a").alias("id"), F.col("b").alias("group"))
        links, before = after, now


def find_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Per document id: size of its shingle set, and the smallest id it is linked to, directly or not.

    Two documents are linked when the sets' intersection is at least ``percent`` of their union.
    A text without words has an empty set and is linked to nothing. Rows that repeat an id must
    agree in text and give one row; rows without an id are left out, as nothing could name them.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = written(_sketches(docs, shingle_words), "sketches")
    # Equal sets are one node from here on, whatever their number.
    firsts = sketches.where("n > 0").groupBy("set_key").agg(F.min("id").alias("node"))
    firsts = written(firsts, "distinct_sets")
    nodes = sketches.join(firsts.select(F.col("node").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    placed = nodes.select(F.explode("bands").alias("bucket"), "id")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("centre")).where("size > 1").drop("size")
    buckets = written(placed.join(shared, "bucket"), "buckets")
    candidates = buckets.select("id").distinct()
    marks = ["n", *(f"parity{i}" for i in range(PARITY_WORDS))]
    marked = nodes.select("id", "n", *(F.col("parity")[i].alias(f"parity{i}") for i in range(PARITY_WORDS)))
    sets = written(_sets(docs.join(candidates, "id", "left_semi").dropDuplicates(["id"]), shingle_words), "shingle_sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        fits = F.least(F.size("x"), F.size("y")) * 100 >= F.greatest(F.size("x"), F.size("y")) * percent
        common = F.size(F.array_intersect("x", "y"))
        linked = 100 * common >= percent * (F.size("x") + F.size("y") - common)
        return pairs.join(left, "a").join(right, "b").where(fits & linked).select("a", "b")

    # First one pair per document, to the smallest centre it meets: this already ties most copies.
    pairs = buckets.where("id != centre").groupBy(F.col("id").alias("a")).agg(F.min("centre").alias("b"))
    groups = connected_groups(confirmed(pairs))
    rows, done, stars = buckets.select("bucket", "id"), None, 4
    while True:
        grouped = rows.join(groups, "id", "left").select("bucket", "id", F.coalesce("group", "id").alias("group"))
        sizes = grouped.groupBy("bucket", "group").agg(F.count("*").alias("size"))
        largest = sizes.groupBy("bucket").agg(F.max(F.struct("size", "group")).alias("largest"), F.count("*").alias("parts"))
        outside = grouped.join(largest.where("parts > 1"), "bucket").where("group != largest.group")
        if done is not None:
            outside = outside.join(done, ["bucket", "id"], "left_anti")
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy("id"))
        centres = outside.withColumn("rank", rank).where(F.col("rank") <= stars)
        centres = written(centres.select("bucket", F.col("id").alias("centre"), F.col("group").alias("centre_group")), "centres")
        if centres.isEmpty():
            break
        still_open = grouped.join(centres.select("bucket").distinct(), "bucket", "left_semi")
        rows = written(still_open.join(marked, "id"), "open_buckets")
        around = centres.join(rows.select("bucket", F.col("id").alias("centre"), *(F.col(m).alias(f"centre_{m}") for m in marks)), ["bucket", "centre"])
        pairs = rows.join(around, "bucket").where((F.col("group") != F.col("centre_group")) & may_be_similar(percent))
        pairs = pairs.select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()
        found = confirmed(pairs).unionByName(groups.select(F.col("id").alias("a"), F.col("group").alias("b")))
        groups = connected_groups(found)
        compared = centres.select("bucket", F.col("centre").alias("id"))
        done = compared if done is None else done.unionByName(compared)
        # The first stars tie most of what is similar; what is left is mostly ruled out by its parity bits.
        rows, stars = rows.select("bucket", "id"), 16 * stars

    members = sketches.select("id", "n", "set_key").distinct().join(firsts, "set_key", "left")
    named = members.join(groups.withColumnRenamed("id", "node"), "node", "left")
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("group", "node", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shared word pairs; the smallest id of each is kept."""
    found = find_near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
