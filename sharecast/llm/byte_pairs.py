"""Byte-pair encoding and decoding of whole texts with a file of merge ranks.

A text is split by the vocabulary's pattern and every piece is merged by itself: the neighbouring
pair of lowest rank first, the leftmost of equals. All new pieces of a block of texts lie in one
linked list, with stops between them. A queue keeps a bucket of list positions per rank and finds
the lowest rank that holds any from a bitmap in two levels. A merge does not search the buckets for
the pairs that it ends; they are skipped when their turn comes. The cost therefore grows with the
number of merges and not with the length of a piece, however long it is.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.text_arrays import blocks
from sharecast.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary splits texts before merging: contractions, letters, digits, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces that a worker remembers before it starts afresh, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64
WORD_BITS = 256
PAIR_SHIFT = 24
STOP = (1 << PAIR_SHIFT) - 1
NO_PAIR, MERGED = -1, -2


class RankQueue:
    """Buckets of positions by rank. ``words`` has a bit per rank in use and ``top`` one per used word."""

    def __init__(self, n_ranks: int):
        self.top = 0
        self.words = [0] * (n_ranks // WORD_BITS + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.fill(rank, [position])
        else:
            bucket.append(position)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        word = rank // WORD_BITS
        self.words[word] |= 1 << rank % WORD_BITS
        self.top |= 1 << word

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank in use with its positions from left to right."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        return rank, sorted(self.buckets.pop(rank))


class BytePairEncoder:
    """Encodes and decodes with the ranks of one file: lines of a base64 token and its rank, which is its id."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        import regex

        self.split = regex.compile(split)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.n_ranks = max(self.ranks.values()) + 1
        self.surfaces = [b""] * self.n_ranks
        self.merges: dict[int, int] = {}
        for token, rank in self.ranks.items():
            self.surfaces[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left << PAIR_SHIFT | right] = rank
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.first_pairs = np.full((256, 256), NO_PAIR, np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.first_pairs[token[0], token[1]] = rank
        self.known: dict[str, bytes] = {}

    def _merged(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The packed ids of every piece, all merged through one queue."""
        raw = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        stops = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
        first = self.single[raw]
        first[stops] = STOP
        pairs = np.append(self.first_pairs[raw[:-1], raw[1:]], NO_PAIR).astype(np.int32)
        pairs[stops] = pairs[stops[1:] - 1] = NO_PAIR

        queue = RankQueue(self.n_ranks)
        order = np.argsort(pairs, kind="stable")[np.count_nonzero(pairs == NO_PAIR) :]
        for group in np.split(order, np.flatnonzero(np.diff(pairs[order])) + 1):
            if len(group):
                queue.fill(int(pairs[group[0]]), group.tolist())

        # Compact arrays, since one piece can be as long as a text.
        places = np.arange(len(raw), dtype=np.int64)
        ids, pair = array("i", first.tobytes()), array("i", pairs.tobytes())
        after, before = array("q", (places + 1).tobytes()), array("q", (places - 1).tobytes())
        merges, push = self.merges.get, queue.push
        while queue.top:
            rank, positions = queue.pop()
            for done, at in enumerate(positions, 1):
                if pair[at] != rank:
                    continue  # an earlier merge ended this pair
                gone = after[at]
                right, left = after[gone], before[at]
                ids[at], pair[gone] = rank, MERGED
                after[at], before[right] = right, at
                pair[at] = with_right = merges(rank << PAIR_SHIFT | ids[right], NO_PAIR)
                pair[left] = with_left = merges(ids[left] << PAIR_SHIFT | rank, NO_PAIR)
                if with_right >= 0:
                    push(with_right, at)
                if with_left >= 0:
                    push(with_left, left)
                if 0 <= with_right < rank or 0 <= with_left < rank:
                    if done < len(positions):
                        queue.fill(rank, positions[done:])
                    break  # the new pair comes first

        left_over = np.frombuffer(pair, np.int32) != MERGED
        left_over[stops] = False
        packed = np.frombuffer(ids, np.int32)[left_over].astype("<u4").tobytes()
        ends = 4 * np.concatenate([[0], np.cumsum(left_over)])[stops]
        return (packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist()))

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids (little-endian, 32 bits each) of every text."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        split = [self.split.findall(text) for text in texts]
        new = [piece for piece in set(chain.from_iterable(split)) if piece not in known]
        to_merge = []
        for piece in new:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                to_merge.append(piece)
            else:
                known[piece] = whole.to_bytes(4, "little")
        if to_merge:
            known.update(zip(to_merge, self._merged([piece.encode() for piece in to_merge])))
        packed = [b"".join([known[piece] for piece in pieces]) for pieces in split]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del known[piece]
        return packed

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.surfaces.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder per worker process and vocabulary, kept from task to task."""
    return BytePairEncoder(rank_file)


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens, n_tokens) per row; ``tokens`` packs the ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Repeated rows and null ids are kept as they come; of the
    columns only the id is carried along. Markers of special tokens are ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            tokens = encoder(rank_file).encode_all(batch.column("text").to_pylist())
            counts = pa.array([len(t) // 4 for t in tokens], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(tokens, pa.binary()), counts], names=["id", "tokens", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, tokens binary, n_tokens bigint").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The rows of :func:`encode_texts` with the UTF-8 bytes that their tokens stand for, as ``decoded``."""
    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [encoder(rank_file).decode(tokens) for tokens in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)


def default_ranks() -> bytes:
    """The rank file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def document_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the bytes that they decode to."""
    ranks = default_ranks()
    restored = decode_tokens(encode_texts(read_table(spark, base_dir, "documents"), ranks), ranks)
    return restored.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
