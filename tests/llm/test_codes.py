"""Byte pairs, vector codes and the prefix trie, against the public library or brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharecast.llm.byte_pairs import SPLIT, decode_tokens, default_ranks, encode_texts, encoder
from sharecast.llm.prefix_trie import NO_ENDS, prefix_trie
from sharecast.llm.vector_codes import assign, encode_vectors

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=encoder(default_ranks()).ranks, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(8)
    texts = ["", " ", "a" * 3000, "ab" * 2000 + "a", "<|endoftext|>", "you'll  see\n\n it's\t 12345 №", "你好 😀\0é", "\r\n  x "]
    texts += ["".join(rng.choice("abtheéin ,.\n'1 ß") for _ in range(rng.randrange(150))) for _ in range(400)]
    return texts + ["".join(rng.choice("abtheinorsgl") for _ in range(5000))]


@needs_vocabulary
def test_byte_pairs_equal_the_library_and_decode_exactly(spark, library):
    texts = [*odd_texts(), None, "twice", "twice"]
    rows = [(i if i % 9 else None, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = decode_tokens(encode_texts(docs, default_ranks()), default_ranks()).collect()
    expected = [((i, library.encode_ordinary(t or ""), (t or "").encode())) for i, t, _ in rows]
    order = lambda row: (row[0] is None, row[0], row[2], row[1])
    assert sorted(((r.doc_id, np.frombuffer(r.tokens, "<u4").tolist(), bytes(r.decoded)) for r in got), key=order) == sorted(expected, key=order)
    assert all(r.n_tokens == len(r.tokens) // 4 for r in got)
    assert encode_texts(docs.limit(0), default_ranks()).isEmpty()


@needs_vocabulary
def test_a_merge_that_allows_an_earlier_one_waits_for_it():
    """A small made-up vocabulary in which merging opens pairs of lower rank."""
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    tokens = [bytes([b]) for b in range(256)] + [b"xab", b"abab", b"ba", b"ab", b"xa", b"bx", b"abx", b"aa", b"xx", b"aab"]
    file = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    library = tiktoken.Encoding("small", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng, small = random.Random(5), encoder(file)
    texts = ["".join(rng.choice("abx") for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    assert [np.frombuffer(t, "<u4").tolist() for t in small.encode_all(texts)] == [library.encode_ordinary(t) for t in texts]


def test_bounds_never_change_an_assignment_and_save_most_of_the_work():
    rng = np.random.default_rng(1)
    points = np.floor(rng.normal(0, 40, (3000, 2, 3))).astype(np.int32)
    history, codes = [rng.integers(-60, 60, (2, 20, 3))], np.zeros((3000, 2), np.int32)
    seconds, stamps = np.zeros(codes.shape), np.full(codes.shape, -1, np.int32)
    for step in range(8):
        near = assign(points, np.stack(history), codes, seconds, stamps)
        apart = ((points[:, :, None] - history[-1][None]) ** 2).sum(-1)
        assert (codes == apart.argmin(2)).all() and (near == apart.min(2)).all()
        if step:
            assert (stamps < step).mean() > 0.3
        history.append(history[-1] + rng.integers(-1, 2, history[-1].shape))


def test_vector_codes_match_brute_force(spark):
    rng, parts, entries = np.random.default_rng(3), 4, 8
    rows = [(int(i), [float(x) for x in rng.normal(0, 0.5, 8)], int(i) % 3 or None) for i in rng.permutation(200)]
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] + [0.0] * 7, 1), (904, [], 1), (905, [1.0] * 4, 1)]
    rows += [rows[0]]  # repeated
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, codes int")
    got, books = encode_vectors(table, keep=["codes"], parts=parts, entries=entries)
    kept = sorted((r for r in table.collect() if r.vec_id < 900), key=lambda r: r.vec_id)
    points = np.array([[math.floor(256 * x) for x in r.embedding] for r in kept]).reshape(-1, parts, 2)
    book = points[:entries].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        apart = ((points[:, :, None] - book[None]) ** 2).sum(-1)
        if not last:
            for p in range(parts):
                for e in range(entries):
                    own = points[apart[:, p].argmin(1) == e, p]
                    if len(own):
                        book[p, e] = [int(x) // len(own) for x in own.sum(0)]
    expected = sorted((r.vec_id, r.codes, c, int(e)) for r, c, e in zip(kept, apart.argmin(2).tolist(), apart.min(2).sum(1)) if r.codes)
    assert (books == book).all()
    assert sorted((r.id, r.kept.codes, list(r.codes), r.error) for r in got.collect() if r.kept.codes) == expected
    none, books = encode_vectors(table.where("vec_id > 899"), parts=16)
    assert none.isEmpty() and books.shape[:2] == (16, 0)


def brute_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(talks):
        for depth in range(len(talks[c]) + 1):
            members[tuple(talks[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in own if len(talks[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items()
    )


@pytest.mark.parametrize("shard_turns", [1_000_000, 25, 1])
def test_prefix_trie_matches_brute_force(spark, shard_turns):
    """Made-up talks that branch at every depth, with copies, odd turns and talks without a turn."""
    rng = random.Random(shard_turns)
    turns, talks = [], {}
    for c in range(0, 400_000, 2_000):  # ids over several blocks
        said = [("user" if i % 2 else "", rng.choice(["", "é", "yes"])) for i in range(rng.choice([0, 1, 2, 3, 6]))] if c % 3 else [("user", "hello")] * 5
        talks[c] = said
        turns += [(c, None if i == 0 else i, role or None, text or None, "x") for i, (role, text) in enumerate(said)]
    rng.shuffle(turns)
    turns += [(None, 1, "user", "lost", "x"), (7, 1, "user", "not asked for", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(table, ids, shard_turns).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == brute_trie(talks)


def test_prefix_trie_of_little(spark):
    table = spark.createDataFrame([(5, 1, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert prefix_trie(table.limit(0)).isEmpty()
    root, turn = sorted(map(tuple, prefix_trie(table).collect()), key=lambda r: r[1])
    assert root == (5, 0, None, 1, 1, 1, 0, NO_ENDS) and turn[:7] == (5, 1, 5, 1, 0, 1, 0)
    silent = prefix_trie(table.limit(0), table.select("conv_id")).collect()
    assert [tuple(r)[:7] for r in silent] == [(5, 0, None, 1, 0, 1, 0)]


def test_prefix_trie_of_a_very_long_conversation(spark):
    table = spark.range(30_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("go on").alias("text"))
    top = prefix_trie(table).agg(F.max("depth"), F.max("n_leaves"), F.count("*")).first()
    assert tuple(top) == (30_000, 1, 30_001)
