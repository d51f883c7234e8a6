"""Removing text that already occurred: every byte inside a string of MIN_BYTES that starts earlier.

Suffixes that can match are first brought together. Every window of MIN_BYTES bytes is assigned to
its anchor, the GRAM-byte gram with the smallest hash in it; equal windows have equal anchors.
Neighbouring windows with one anchor form a passage, and only passages whose anchor occurs more
than once are looked at. Equal passages are one from then on, whatever their number.

Different passages around one anchor go into an enhanced suffix array. A stack scan over its
common prefixes builds the tree of prefix intervals; an interval whose suffixes differ in the byte
to their left is a maximal repeat, and all its occurrences but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.storage import written
from sharecast.llm.text_arrays import blocks, mix, powers, text_bytes
from sharecast.sources.tables import read_table

MIN_BYTES, GRAM = 100, 24
SPAN = MIN_BYTES - GRAM + 1  # grams in a window; a passage has at most this many windows
LONGEST = MIN_BYTES + SPAN - 1
# An anchor with more different passages than this is compared window by window instead.
CROWDED = 2_000
_ORDER = Decimal(2**31)  # a place is id * 2**31 + offset, which sorts by document, then offset


def _window_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages of all texts: text number, first window, number of windows, anchor hash."""
    n = len(data) - MIN_BYTES + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none.astype(np.uint64)
    letters = (data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[: len(data)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters)])
    # Dividing by the power at its start makes a gram's hash independent of where it stands.
    least = mix((total[GRAM:] - total[:-GRAM]) * powers(len(data), inverse=True)[: len(total) - GRAM])
    at = np.arange(len(least))
    size = 1
    while size < SPAN:  # the leftmost smallest hash of 2, 4, 8, ... and at last SPAN grams
        hop = min(size, SPAN - size)
        later = least[hop:] < least[:-hop]
        at = np.where(later, at[hop:], at[:-hop])
        least = np.where(later, least[hop:], least[:-hop])
        size += hop
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    window = np.flatnonzero(np.arange(n) + MIN_BYTES <= offsets[text + 1])
    change = np.flatnonzero(np.concatenate([[True], (at[window][1:] != at[window][:-1]) | (text[window][1:] != text[window][:-1])])) if len(window) else none
    first = window[change]
    return text[first], first - offsets[text[first]], np.diff(np.append(change, len(window))), least[first]


def _anchors(docs: DataFrame) -> DataFrame:
    """(anchor, id, passage) with the passage packed as offset * 256 + number of windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            text, first, windows, anchor = _window_anchors(*text_bytes(batch.column("text")))
            ids = batch.column("id").take(pa.array(text))
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), ids, pa.array(first * 256 + windows)], names=["anchor", "id", "passage"])

    return docs.mapInArrow(find, "anchor bigint, id bigint, passage bigint")


def _passages(rows: DataFrame) -> DataFrame:
    """(anchor, bytes, place) of the marked passages of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 19):
            data, offsets = text_bytes(batch.column("text"))
            raw, anchors, found, places = data.tobytes(), [], [], []
            marked = batch.column("marked").to_pylist()
            for i, doc in enumerate(batch.column("id").to_pylist()):
                for m in marked[i]:
                    first, windows = divmod(m["passage"], 256)
                    start = int(offsets[i]) + first
                    anchors.append(m["anchor"])
                    found.append(raw[start : start + windows + MIN_BYTES - 1])
                    places.append(doc * _ORDER + first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(found, pa.binary()), pa.array(places, pa.decimal128(38, 0))], names=["anchor", "bytes", "place"]
            )

    return rows.mapInArrow(cut, "anchor bigint, bytes binary, place decimal(38,0)")


def maximal_repeats(texts: list[bytes], min_length: int = MIN_BYTES, longest: int = LONGEST) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Groups (length, [(text number, offset), ...]) of maximal repeats in texts of at most ``longest`` bytes.

    A text's start counts as different from every other left neighbour.
    """
    sizes = np.array([len(t) for t in texts])
    padded = np.frombuffer(b"".join(t.ljust(2 * longest, b"\0") for t in texts), np.uint8)
    count = np.maximum(sizes - min_length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = owner * 2 * longest + offset
    suffixes = np.ndarray((len(padded) - longest + 1,), f"S{longest}", padded, strides=(1,))[start]
    order = np.argsort(suffixes, kind="stable")
    letters = suffixes[order].view(np.uint8).reshape(-1, longest)
    differs = letters[1:] != letters[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), longest)
    rest = (sizes[owner] - offset)[order]
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1]))
    left = np.where(offset, padded[np.maximum(start, 1) - 1], 256 + owner)[order]

    # Runs of suffixes that share min_length bytes; those all preceded by one byte hold no maximal repeat.
    border = np.flatnonzero(np.concatenate([[True], common < min_length]))
    lowest, highest = np.minimum.reduceat(left, border), np.maximum.reduceat(left, border)
    ends = np.append(border[1:], len(order))
    for run in np.flatnonzero(lowest != highest):
        begin, end = int(border[run]), int(ends[run])
        prefixes, lefts = common[begin : end - 1].tolist() + [0], left[begin:end].tolist()
        stack: list[list[int]] = []  # prefix length, first suffix, smallest and largest left byte
        for i, length in enumerate(prefixes):
            interval = [length, i, lefts[i], lefts[i]]
            while stack and stack[-1][0] > length:
                top = stack.pop()
                top[2:] = min(top[2], interval[2]), max(top[3], interval[3])
                if top[2] != top[3]:
                    members = order[begin + top[1] : begin + i + 1]
                    yield top[0], list(zip(owner[members].tolist(), offset[members].tolist()))
                interval[1:] = top[1:]
            if stack and stack[-1][0] == length:
                stack[-1][2:] = min(stack[-1][2], interval[2]), max(stack[-1][3], interval[3])
            elif length:
                stack.append(interval)


def _repeats_between(passages: DataFrame) -> DataFrame:
    """(place, again): windows of each passage, as offset * 256 + number, that occurred earlier."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: list[tuple]) -> pa.RecordBatch:
            rows.sort(key=lambda r: r[2])
            again: list[list[int]] = [[] for _ in rows]
            for length, found in maximal_repeats([r[1] for r in rows]):
                earliest = min(found)
                for text, offset in found:
                    if (text, offset) != earliest:
                        again[text].append(offset * 256 + length - MIN_BYTES + 1)
            return pa.RecordBatch.from_arrays(
                [pa.array([r[2] for r in rows], pa.decimal128(38, 0)), pa.array(again, pa.list_(pa.int64()))], names=["place", "again"]
            )

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "bytes", "place"))):
                if len(held) >= CROWDED and held[-1][0] != row[0]:  # only between anchors
                    yield flush(held)
                    held = []
                held.append(row)
        if held:
            yield flush(held)

    grouped = passages.repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(scan, "place decimal(38,0), again array<bigint>")


def _repeats_of_windows(passages: DataFrame) -> DataFrame:
    """The same by comparing single windows, for anchors with too many passages for one task."""
    windows = passages.select(
        "place", F.explode(F.expr(f"sequence(0, octet_length(bytes) - {MIN_BYTES})")).alias("offset"), "bytes"
    ).select("place", "offset", F.expr(f"substring(bytes, offset + 1, {MIN_BYTES})").alias("window"), (F.col("place") + F.col("offset")).cast("decimal(38,0)").alias("at"))
    firsts = written(windows.groupBy("window").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1"), "first_windows")
    again = windows.join(firsts, "window").where("at != first").groupBy("place").agg(F.collect_list(F.expr("offset * 256L + 1")).alias("again"))
    return passages.select("place").join(again, "place", "left").withColumn("again", F.coalesce("again", F.expr("cast(array() as array<bigint>)")))


def find_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, the removed runs (``spans``: start, end) and the hash of what is left.

    A byte goes when a string of MIN_BYTES bytes around it, inside one document, also starts
    earlier: in a document with a smaller id or further up in the same one. Null texts are empty.
    Ids must be unique non-negative integers; rows without one are left out.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    repeated = _anchors(docs).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = written(repeated, "repeated_anchors")
    marked = _anchors(docs).join(repeated, "anchor", "left_semi").groupBy("id").agg(F.collect_list(F.struct("anchor", "passage")).alias("marked"))
    marked = written(marked, "marked_passages")
    passages = _passages(docs.join(marked, "id")).groupBy("anchor", "bytes").agg(F.min("place").alias("place"))
    passages = written(passages, "passages")
    crowded = written(passages.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("anchor"), "crowded_anchors")
    again = _repeats_between(passages.join(crowded, "anchor", "left_anti")).unionByName(
        _repeats_of_windows(passages.join(crowded, "anchor", "left_semi"))
    )
    order = F.lit(_ORDER).cast("decimal(38,0)")
    firsts = again.select(F.expr("cast(place div 2147483648 as bigint)").alias("id"), (F.col("place") % order).cast("bigint").alias("offset"), "again")
    # Of a document's passages, those that are the first of their kind have the repeats found
    # above; all others are copies and go entirely.
    per_doc = firsts.groupBy("id").agg(
        F.collect_list("offset").alias("firsts"),
        F.flatten(F.collect_list(F.expr("transform(again, a -> offset * 256 + a)"))).alias("again"),
    )
    offsets = marked.select("id", F.expr("transform(marked, m -> m.passage)").alias("passages"))
    rows = docs.join(offsets.join(per_doc, "id", "left"), "id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            lists = [batch.column(c).to_pylist() for c in ("passages", "firsts", "again")]
            spans, digests = [], []
            for i in range(len(batch)):
                text = data[offsets[i] : offsets[i + 1]]
                passages, firsts, again = (np.array(c[i] or [], np.int64) for c in lists)
                gone = np.concatenate([passages[~np.isin(passages // 256, firsts)], again])
                step = np.zeros(len(text) + 1, np.int64)
                np.add.at(step, gone // 256, 1)
                np.add.at(step, gone // 256 + gone % 256 + MIN_BYTES - 1, -1)
                covered = np.concatenate([[0], np.cumsum(step)[:-1] > 0, [0]]).astype(np.int8)
                edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
                spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
                digests.append(hashlib.sha256(text[covered[1:-1] == 0].tobytes()).hexdigest())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(spans, span), pa.array(digests)], names=["id", "n_bytes", "spans", "kept_sha256"]
            )

    found = rows.mapInArrow(remove, "id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string")
    return found.withColumnRenamed("id", id_col)


def document_repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text."""
    found = find_repeated_text(read_table(spark, base_dir, "documents"))
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
