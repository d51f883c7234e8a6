"""Subword encoding and decoding as a weighted finite-state transducer.

The model file is compiled into an automaton that reads a text once, a character per step. A state
stands for the longest piece or beginning of a piece that the text read so far ends with, and lists
all pieces that end there; characters without a piece fall back to their bytes. Composed with a text
this gives a graph of all its segmentations, and the encoding is its shortest path in the tropical
semiring (add along a path, take the least over paths). In a unigram model a piece weighs its
negative log-probability. In a byte-pair model the weight sits between pieces: zero if merging leaves
the pair as it is, infinite if not, which leaves exactly the path that the merges produce.

Of normalisation only the marking of blanks is supported; a model with a character map or white-space
removal is refused.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.text_arrays import blocks
from sharecast.sources.tables import read_table

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Encoded words, steps and pairs of pieces that a worker remembers before it starts afresh.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64
FALLBACK_WEIGHT = 100.0
CHAR_BITS, PIECE_BITS = 21, 24
# On a path, the start of the text and a character without a piece; neither ever merges.
START, UNKNOWN = (1 << PIECE_BITS) - 1, (1 << PIECE_BITS) - 2


class SubwordTransducer:
    def __init__(self, pieces: dict[str, int], scores: dict[str, float], bytes_: list[int], names: list[str], merges: bool, blank_first: bool):
        self.pieces, self.scores, self.bytes_, self.names = pieces, scores, bytes_, names
        self.merges, self.blank_first = merges, blank_first
        # If no piece has a blank behind other characters, no path crosses there: words are separate.
        apart = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.split = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+" if apart else r"(?s).+")
        self.surfaces = [name.replace(BLANK, " ").encode() for name in names]
        for byte, i in enumerate(bytes_):
            self.surfaces[i] = bytes([byte])
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.histories: dict[int, list[tuple[float, str, str]]] = {}
        self._compile()

    def _compile(self) -> None:
        """States are the beginnings of pieces. ``ends`` lists the (piece, length) that end in each, longest first."""
        self.arcs: list[dict[str, int]] = [{}]
        own: list[tuple[int, int] | None] = [None]
        for piece, i in self.pieces.items():
            state = 0
            for char in piece:
                if char not in self.arcs[state]:
                    self.arcs[state][char] = len(self.arcs)
                    self.arcs.append({})
                    own.append(None)
                state = self.arcs[state][char]
            own[state] = (i, len(piece))
        self.shorter = [0] * len(self.arcs)  # the state of the longest proper ending
        self.ends: list[tuple[tuple[int, int], ...]] = [()] * len(self.arcs)
        self.steps: dict[int, int] = {}
        waiting = deque([0])
        while waiting:
            state = waiting.popleft()
            for char, after in self.arcs[state].items():
                if state:
                    self.shorter[after] = self._next(self.shorter[state], char)
                self.ends[after] = (() if own[after] is None else (own[after],)) + self.ends[self.shorter[after]]
                waiting.append(after)

    def _next(self, state: int, char: str) -> int:
        while state and char not in self.arcs[state]:
            state = self.shorter[state]
        return self.arcs[state].get(char, 0)

    def _history(self, piece: int) -> list[tuple[float, str, str]]:
        """How merging builds a piece: the next merge's score with the first and last part before it.

        The best-scored pair merges first, the leftmost of equals; minus infinity ends the list.
        """
        known = self.histories.get(piece)
        if known is None:
            parts, known = list(self.names[piece]), []
            while True:
                scores = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores, default=-math.inf)
                known.append((best, parts[0], parts[-1]))
                if best == -math.inf:
                    break
                i = scores.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.histories[piece] = known
        return known

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Both are built side by side, in the order of the scores; the pair falls if the parts that
        meet at the border are ever the best pair to merge.
        """
        b = self._history(right)
        if b[-1][1] != self.names[right]:
            return False  # merging never makes this piece
        if left in (START, UNKNOWN):
            return True
        a, i, j = self._history(left), 0, 0
        while True:
            across = self.scores.get(a[i][2] + b[j][1], -math.inf)
            if across > a[i][0] and across >= b[j][0]:
                return False
            if a[i][0] == b[j][0] == -math.inf:
                return True
            if a[i][0] >= b[j][0]:
                i += 1
            else:
                j += 1

    def _merged_path(self, word: str) -> list[int]:
        """Ids on the one path of finite weight; ``last[j]`` is the piece that it takes to character j."""
        steps, pairs, ends, state = self.steps, self.pairs, self.ends, 0
        last, lengths = [START], [0]
        for at, char in enumerate(word, 1):
            step = state << CHAR_BITS | ord(char)
            state = steps.get(step)
            if state is None:
                state = steps[step] = self._next(step >> CHAR_BITS, char)
            for piece, length in ends[state]:
                pair = last[at - length] << PIECE_BITS | piece
                stays = pairs.get(pair)
                if stays is None:
                    stays = pairs[pair] = self._stays(last[at - length], piece)
                if stays:
                    break
            else:
                piece, length = UNKNOWN, 1
            last.append(piece)
            lengths.append(length)
        return self._back(word, last, lengths)

    def _lightest_path(self, word: str) -> list[int]:
        """Ids on the path of least weight, ``best[j]`` being the weight up to character j."""
        state, best, last, lengths = 0, [0.0], [START], [0]
        for at, char in enumerate(word, 1):
            state = self._next(state, char)
            options = [(best[at - length] - self.scores[self.names[piece]], length, piece) for piece, length in self.ends[state]]
            if char not in self.pieces:
                options.append((best[-1] + FALLBACK_WEIGHT, 1, UNKNOWN))
            weight, length, piece = min(options)
            best.append(weight)
            last.append(piece)
            lengths.append(length)
        return self._back(word, last, lengths)

    def _back(self, word: str, last: list[int], lengths: list[int]) -> list[int]:
        ids: list[int] = []
        at = len(word)
        while at:
            if last[at] == UNKNOWN:
                ids += [self.bytes_[b] for b in reversed(word[at - 1].encode())]
            else:
                ids.append(last[at])
            at -= lengths[at]
        return ids[::-1]

    def pack(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, end to end."""
        for memory in (self.words, self.pairs, self.steps):
            if len(memory) > REMEMBERED:
                memory.clear()
        text = ((BLANK if self.blank_first and text else "") + text).replace(" ", BLANK)
        path, known, packed = self._merged_path if self.merges else self._lightest_path, self.words, []
        for word in self.split.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = np.array(path(word), np.int32).tobytes()
                if len(word) <= REMEMBERED_LENGTH:
                    known[word] = ids
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.pack(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.blank_first else text


@lru_cache(maxsize=2)
def compile_model(file: bytes) -> SubwordTransducer:
    """A transducer from the content of a SentencePiece model file; each worker process compiles it once.

    The model must normalise nothing but blanks and have byte fallback.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(file)
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
        raise ValueError("only models of identity normalisation with byte fallback are supported")
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
    return SubwordTransducer(
        normal, {p: model.pieces[i].score for p, i in normal.items()}, [i for i, p in enumerate(model.pieces) if p.type == p.BYTE],
        [p.piece for p in model.pieces], model.trainer_spec.model_type == 2, rules.add_dummy_prefix,
    )


def encode_texts(docs: DataFrame, model_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``token_ids`` per row, their number, and whether decoding them gives the text back.

    Null and empty texts have no tokens. Rows are kept as they come; of their columns only the id
    is carried along. A text that holds the blank mark U+2581 itself decodes to a space there.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = compile_model(model_file)
        for batch in blocks(batches, "text"):
            texts = batch.column("text").to_pylist()
            packed = [model.pack(t) for t in texts]
            counts = np.array([len(p) // 4 for p in packed])
            ids = np.frombuffer(b"".join(packed), np.int32)
            same = [model.decode(np.frombuffer(p, np.int32).tolist()) == t for p, t in zip(packed, texts)]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(counts), pa.array(same, pa.bool_())],
                                             names=["id", "token_ids", "n_tokens", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids array<int>, n_tokens bigint, restored boolean").withColumnRenamed("id", id_col)


def default_model() -> bytes:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {MODEL_FILE}")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subword tokens of every document."""
    return encode_texts(read_table(spark, base_dir, "documents"), default_model())
