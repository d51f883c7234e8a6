"""The tree of all conversation beginnings, to see what can be computed or stored once.

Every distinct sequence of first turns is a node. Conversations are sorted by their turns and dealt
over shards by range, so a shard holds whole subtrees but for the paths at its two ends. A shard
writes its tree as balanced parentheses: a node opens, its children follow, it closes. The excess of
open parentheses, with minima over blocks of 2, 4, 8 ... parentheses, finds where a node closes, and
all figures of its subtree are then differences of two running counts. Nodes on the end paths
(the spine) can have parts in several shards; their figures are merged afterwards.

Texts are replaced by digests before anything is shuffled. Equal conversations travel as one row per
65,536 ids, so a conversation that repeats without end is no burden to a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharecast.llm.storage import written

# A shard is closed once it holds this many turns.
SHARD_TURNS = 1_000_000
IDS_PER_ROW = 65_536
NO_ENDS = hashlib.sha256(b"").hexdigest()
NOBODY = np.iinfo(np.int64).max
FIGURES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NODES = f"{FIGURES}, prefix string, parent_prefix string, turn_bytes bigint"


class ParenthesesTree:
    """A tree as balanced parentheses: +1 opens a node, -1 closes it."""

    def __init__(self, parentheses: np.ndarray):
        self.opens = np.flatnonzero(parentheses > 0)
        excess = np.cumsum(parentheses, dtype=np.int64)
        self.minima = [excess]  # level k: the least excess of each block of 2**k parentheses
        while len(self.minima[-1]) > 1:
            below = self.minima[-1]
            if len(below) % 2:
                below = self.minima[-1] = np.append(below, NOBODY)
            self.minima.append(np.minimum(below[::2], below[1::2]))
        leaf = np.zeros(len(parentheses) + 1, np.int64)
        leaf[1:-1] = (parentheses[:-1] > 0) & (parentheses[1:] < 0)
        self.leaves_before = np.cumsum(leaf)

    def closes(self) -> np.ndarray:
        """Where each node closes: the first place after its opening with a smaller excess."""
        target = self.minima[0][self.opens]
        block, found = self.opens.copy(), np.full(len(self.opens), -1)
        for level, least in enumerate(self.minima[:-1]):  # climb until the block to the right goes low enough
            right = np.minimum(block + 1, len(least) - 1)
            here = (found < 0) & (block % 2 == 0) & (least[right] < target)
            found[here] = level
            block = np.where(here, right, np.where(found < 0, block // 2, block))
        for level in range(len(self.minima) - 1, 0, -1):  # descend to the first place in it
            inside = found >= level
            left = 2 * block[inside]
            block[inside] = left + (self.minima[level - 1][left] >= target[inside])
        return block


def _least_in_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The least value of each span, from minima over runs of doubling length."""
    least, run = np.empty(len(starts), values.dtype), 1
    while len(values):
        now = np.flatnonzero((lengths >= run) & (lengths < 2 * run))
        least[now] = np.minimum(values[starts[now]], values[starts[now] + lengths[now] - run])
        values, run = np.minimum(values[:-run], values[run:]), 2 * run
    return least


@dataclass
class Shard:
    """Distinct conversations in order, until their tree is written."""

    paths: list[np.ndarray] = field(default_factory=list)  # digests of the turns, two numbers each
    sizes: list[np.ndarray] = field(default_factory=list)
    copies: list[int] = field(default_factory=list)
    first_ids: list[int] = field(default_factory=list)
    ends: list = field(default_factory=list)  # running digest of the ids
    n_turns: int = 0

    def add(self, path: np.ndarray, sizes: np.ndarray, ids: str, copies: int, first_id: int) -> None:
        if self.paths and self.is_last(path):
            self.ends[-1].update(f",{ids}".encode())
            self.copies[-1] += copies
            self.first_ids[-1] = min(self.first_ids[-1], first_id)
            return
        self.paths.append(path)
        self.sizes.append(sizes)
        self.copies.append(copies)
        self.first_ids.append(first_id)
        self.ends.append(hashlib.sha256(ids.encode()))
        self.n_turns += len(path)

    def is_last(self, path: np.ndarray) -> bool:
        return np.array_equal(self.paths[-1], path)

    def nodes(self) -> pa.RecordBatch:
        """One row per node. Those on the spine have a ``prefix`` and count only what hangs off the spine."""
        lengths = np.array([len(p) for p in self.paths])
        turns, sizes = np.concatenate(self.paths), np.concatenate(self.sizes)
        starts = np.cumsum(lengths) - lengths
        of_path = np.repeat(np.arange(len(lengths)), lengths)
        depth = np.arange(len(turns)) - starts[of_path]
        # A turn is shared with the path before if all turns up to it are.
        before = starts[of_path - 1] + depth
        comparable = (of_path > 0) & (depth < lengths[of_path - 1])
        equal = comparable & (turns[np.where(comparable, before, 0)] == turns).all(1)
        shared = lengths.copy()
        np.minimum.at(shared, of_path[~equal], depth[~equal])
        new = depth >= shared[of_path]

        path, depth = of_path[new], np.append(0, depth[new] + 1)  # node 0 is the root
        n, sizes = len(depth), np.append(0, sizes[new])
        node = np.arange(n)
        first_new = np.searchsorted(path, np.arange(len(lengths))) + 1
        closed = first_new - 1 - shared
        parentheses = np.full(2 * n, -1, np.int8)
        parentheses[np.append(0, node[1:] + closed[path])] = 1
        tree = ParenthesesTree(parentheses)
        closes = tree.closes()
        below = (closes - tree.opens + 1) // 2  # nodes of the subtree, which follow each other
        leaves = tree.leaves_before[closes + 1] - tree.leaves_before[tree.opens]

        last_node = np.where(lengths > 0, np.searchsorted(path, np.arange(len(lengths)), "right"), 0)
        ending, first_ids = np.zeros(n, np.int64), np.full(n, NOBODY)
        ending[last_node], first_ids[last_node] = self.copies, self.first_ids
        total = lambda values: np.append(0, np.cumsum(values))
        running = total(ending)
        n_convs = running[node + below] - running[node]
        first_ids = _least_in_spans(first_ids, node, below)
        running = total((n_convs - 1) * sizes)
        saved = running[node + below] - running[node]

        by_depth = np.argsort(depth, kind="stable")
        parent = by_depth[np.searchsorted(depth[by_depth] * n + by_depth, (depth - 1) * n + node) - 1]
        parent[0] = 0
        children = np.bincount(parent[1:], minlength=n)

        spine = (node <= lengths[0]) | (node + below == n)
        prefixes = np.full(n, None, object)
        for turns_of_path, nodes in ((self.paths[0], np.arange(lengths[0] + 1)), (self.paths[-1], np.flatnonzero(node + below == n))):
            digest = hashlib.md5()
            prefixes[nodes[0]] = digest.hexdigest()
            for turn, at in zip(turns_of_path, nodes[1:]):
                digest.update(turn.tobytes())
                prefixes[at] = digest.hexdigest()
        hanging = np.flatnonzero(~spine & spine[parent])
        for figure, own in ((leaves, leaves), (saved, saved), (children, np.ones(n, np.int64))):
            parts = np.zeros(n, np.int64)
            np.add.at(parts, parent[hanging], own[hanging])
            figure[spine] = parts[spine]

        ends = np.full(n, NO_ENDS, object)
        ends[last_node] = [digest.hexdigest() for digest in self.ends]
        parent_prefix = np.where(node > 0, prefixes[parent], None)
        parent_ids = pa.array(first_ids[parent], mask=spine | spine[parent])
        figures = [first_ids, depth, parent_ids, n_convs, children, leaves, saved, ends, prefixes, parent_prefix, sizes]
        names = [c.split()[0] for c in NODES.split(", ")]
        return pa.RecordBatch.from_arrays([f if isinstance(f, pa.Array) else pa.array(f) for f in figures], names=names)


def _shard_nodes(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The trees of sorted conversations, one batch of nodes per shard."""
    shard = Shard()
    for batch in batches:
        rows = batch.column("path")
        at = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        turns = rows.flatten()
        digests = np.frombuffer(b"".join(turns.field("digest").to_pylist()), np.int64).reshape(-1, 2)
        sizes = turns.field("size").to_numpy()
        for i, (ids, copies, first_id) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ids", "copies", "first_id")))):
            path = digests[at[i] : at[i + 1]]
            if shard.n_turns >= shard_turns and not shard.is_last(path):
                yield shard.nodes()
                shard = Shard()
            shard.add(path, sizes[at[i] : at[i + 1]], ids, copies, first_id)
    if shard.paths:
        yield shard.nodes()


def _spine_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the merged spine from its deepest nodes to the root."""
    spine = pa.Table.from_batches(batches).to_pandas() if (batches := list(batches)) else pd.DataFrame()
    if spine.empty:
        return
    parent = pd.Index(spine.prefix).get_indexer(spine.parent_prefix)
    inner = np.flatnonzero(parent >= 0)
    children, leaves, saved = (spine[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, parent[inner], 1)
    leaves += children == 0
    saved += (spine.n_convs - 1).to_numpy() * spine.turn_bytes.to_numpy()
    depth = spine.depth.to_numpy()
    by_depth = inner[np.argsort(-depth[inner], kind="stable")]
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    ids = spine.conv_id.to_numpy()
    columns = [ids, depth, pa.array(ids[parent], mask=parent < 0), spine.n_convs, children, leaves, saved, spine.ends_sha256, spine.prefix]
    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                     names=[c.split()[0] for c in FIGURES.split(", ")] + ["prefix"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node has its smallest member ``conv_id``, ``depth`` (turns; the root has none), the parent's
    ``parent_conv_id`` (null for the root), the members ``n_convs``, ``n_children``, the childless
    nodes ``n_leaves`` of its subtree (itself included), ``saved_tokens`` (bytes of text that members
    beyond the first repeat, over the subtree) and ``ends_sha256``, a digest of the ids that end here,
    in order and comma-joined.

    Turns are taken in the order of ``turn``, null first, equal ones in any fixed order. A null role
    or text is empty; repeated rows are turns of their own; rows without a conv_id are left out.
    ``conversations`` (conv_id) names the conversations to take, those without turns included; they
    are members of the root only. No conversations give no nodes, not even a root. A task holds the
    digests of one conversation's turns at least, never their texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("said", F.lit(None).cast(rows.schema["said"].dataType)))
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("said"), F.count_if(F.col("said").isNull()).alias("named")
    )
    if conversations is not None:
        paths = paths.where("named > 0")
    path = F.transform("said", lambda s: F.struct(s["digest"].alias("digest"), s["size"].alias("size")))
    # One row per distinct conversation and block of ids; the ids of a block are distinct, so it is bounded.
    groups = paths.select("conv_id", path.alias("path"), F.floor(F.col("conv_id") / IDS_PER_ROW).alias("block")).groupBy("path", "block").agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"), F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("first_id")
    )
    # Written first, because dealing by range reads the rows twice.
    groups = written(groups, "conversation_groups")
    dealt = groups.repartitionByRange("path").sortWithinPartitions("path", "block")
    nodes = written(dealt.mapInArrow(lambda batches: _shard_nodes(batches, shard_turns), NODES), "trie_nodes")

    parts = nodes.where("prefix is not null").groupBy("prefix").agg(
        F.max("parent_prefix").alias("parent_prefix"), F.max("depth").alias("depth"), F.max("turn_bytes").alias("turn_bytes"),
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    # At most two paths per shard, so one task can add them up.
    spine = written(parts.repartition(1).mapInArrow(_spine_figures, f"{FIGURES}, prefix string"), "trie_spine")
    figures = [c.split()[0] for c in FIGURES.split(", ")]
    inner = nodes.where("prefix is null")
    parents = spine.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("spine_id"))
    hanging = inner.where("parent_prefix is not null").join(parents, "parent_prefix").withColumn("parent_conv_id", F.col("spine_id"))
    return inner.where("parent_prefix is null").select(figures).unionByName(hanging.select(figures)).unionByName(spine.select(figures))
