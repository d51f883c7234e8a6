"""Language identification by a linear-chain conditional random field over words.

Every word gets a score per language from its character n-grams, its affixes (n-grams that touch
the word's edge) and itself as a lexicon entry; learned transitions tie neighbouring words
together. Forward-backward then gives each word its language probabilities, so a text may switch
languages midway; the text's language is the one with most probability mass over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharecast.llm.text_arrays import blocks, mix, text_bytes, word_bounds, word_hashes
from sharecast.sources.tables import read_table

UNKNOWN = "und"
# Training texts per language at most. All their words are used, in stretches of so many, of which
# four random ones make a training chain.
MAX_TEXTS_PER_LANGUAGE = 50
STRETCH_WORDS, CHAIN_STRETCHES = 24, 4
GRAMS = (2, 3, 4)
TABLE_BITS = 16
SEGMENT = 64  # words that one step of the parallel forward-backward handles together

# Letters of lower-case UTF-8 text: a-z and every byte of a longer character.
_LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass
class WordFeatures:
    """Weight-table rows per word: all features end to end, and where each word's begin."""

    rows: np.ndarray
    first: np.ndarray
    text: np.ndarray  # the text that each word belongs to


def word_features(texts: pa.Array) -> WordFeatures:
    """Features of all words of lower-case texts."""
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(_LETTERS[data], offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    if not len(starts):
        return WordFeatures(np.zeros(0, np.int64), np.zeros(0, np.int64), text)
    # Words end to end with one blank before each and some behind the last: an n-gram belongs to
    # the word it starts in and may touch a blank at its edge only.
    size = ends - starts + 1
    first = np.concatenate([[0], np.cumsum(size)[:-1]])
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    letters = np.where(place, data[np.repeat(starts, size) + np.maximum(place, 1) - 1], 32).astype(np.uint64)
    letters = np.concatenate([letters, np.full(max(GRAMS), 32, np.uint64)])
    left = np.repeat(size, size) - place  # letters from here to the blank behind the word
    shift = np.uint64(64 - TABLE_BITS)
    columns = [np.zeros(len(place), np.int64)]
    columns[0][first] = 1 + (mix(word_hashes(data, starts, ends)) >> shift).astype(np.int64)
    packed = letters[: len(place)]
    for n in range(1, max(GRAMS)):
        packed = (packed << np.uint64(8)) | letters[n : n + len(place)]
        if n + 1 in GRAMS:
            row = 1 + ((n << TABLE_BITS) | (mix(packed + np.uint64(n)) >> shift).astype(np.int64))
            columns.append(np.where(left >= n, row, 0))  # row 0 stays zero
    return WordFeatures(np.stack(columns, axis=1).ravel(), first * len(columns), text)


def _table_size() -> int:
    return 1 + (max(GRAMS) << TABLE_BITS)


def marginals(scores: np.ndarray, text: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Language probabilities of every word by forward-backward over each text's words.

    Texts are cut into segments. The products of each segment's steps are found for all segments
    at once, carried over segment borders, and opened up again inside the segments.
    """
    n, labels = scores.shape
    begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    length = np.diff(np.append(begin, n))
    place = np.arange(n) - np.repeat(begin, length)
    per_text = -(-length // SEGMENT)
    first_segment = np.cumsum(per_text) - per_text
    segment, step = np.repeat(first_segment, length) + place // SEGMENT, place % SEGMENT
    order = np.arange(per_text.sum()) - np.repeat(first_segment, per_text)

    e = np.ones((per_text.sum(), SEGMENT, labels))
    e[segment, step] = np.exp(scores - scores.max(axis=1, keepdims=True))
    used = np.zeros(e.shape[:2], bool)
    used[segment, step] = True
    move = np.exp(transitions)
    unit = lambda a: a / a.sum(axis=tuple(range(1, a.ndim)), keepdims=True)

    through = np.broadcast_to(np.eye(labels), (len(e), labels, labels)).copy()
    for k in range(SEGMENT):
        on = np.flatnonzero(used[:, k])
        through[on] = unit((through[on] @ move) * e[on, k, None, :])
    ahead, behind = np.ones((len(e), labels)), np.ones((len(e), labels))
    by_order = np.argsort(order, kind="stable")
    ranks = np.searchsorted(order[by_order], np.arange(order.max() + 2))
    for r in range(1, order.max() + 1):
        now = by_order[ranks[r] : ranks[r + 1]]
        ahead[now] = unit(np.einsum("si,sij->sj", ahead[now - 1], through[now - 1]))
    for r in range(order.max(), 0, -1):
        now = by_order[ranks[r] : ranks[r + 1]]
        behind[now - 1] = unit(np.einsum("sij,sj->si", through[now], behind[now]))

    forward = np.empty_like(e)
    for k in range(SEGMENT):
        on = used[:, k]
        ahead[on] = unit((ahead[on] @ move) * e[on, k])
        forward[:, k] = ahead
    for k in reversed(range(SEGMENT)):
        on = used[:, k]
        forward[on, k] = unit(forward[on, k] * behind[on])
        behind[on] = unit((behind[on] * e[on, k]) @ move.T)
    return forward[segment, step]


def expected_moves(scores: np.ndarray, text: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each language is expected to follow each other one, over all neighbouring words."""
    begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    length = np.diff(np.append(begin, len(text)))
    place = np.arange(len(text)) - np.repeat(begin, length)
    chain = np.repeat(np.arange(len(begin)), length)
    e = np.zeros((length.max(), len(begin), scores.shape[1]))
    e[place, chain] = np.exp(scores - scores.max(axis=1, keepdims=True))
    move, unit = np.exp(transitions), lambda a: a / np.maximum(a.sum(axis=1, keepdims=True), 1e-300)
    ahead = [unit(e[0])]
    for step in e[1:]:
        ahead.append(unit((ahead[-1] @ move) * step))
    expected, behind = np.zeros_like(move), np.ones(e.shape[1:])
    for k in range(len(e) - 1, 0, -1):
        on = length > k
        arriving = e[k, on] * behind[on]
        pairs = ahead[k - 1][on, :, None] * move * arriving[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[on] = unit(arriving @ move.T)
    return expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, features: WordFeatures) -> np.ndarray:
        return np.add.reduceat(self.weights[features.rows], features.first).astype(float)

    def word_probabilities(self, features: WordFeatures) -> np.ndarray:
        if not len(features.first) or not self.languages:
            return np.zeros((len(features.first), len(self.languages)))
        return marginals(self.word_scores(features), features.text, self.transitions)

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean word probabilities per text; zeros for a text without words."""
        features = word_features(texts)
        words = self.word_probabilities(features)
        total = np.zeros((len(texts), len(self.languages)))
        for language, probability in enumerate(words.T):
            total[:, language] = np.bincount(features.text, probability, len(texts))
        return total / np.maximum(np.bincount(features.text, minlength=len(texts)), 1)[:, None]


def fit_language_model(texts: list[str], langs: list[str], epochs: int = 25, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit weights and transitions by gradient ascent on stretches of the labelled texts.

    Stretches of random texts are strung together, so the model sees languages switch.
    """
    languages = sorted(set(langs))
    rng = np.random.default_rng(seed)
    stretches, golds = [], []
    for text, lang in zip(texts, langs):
        words = text.lower().split()
        for at in range(0, len(words), STRETCH_WORDS):
            stretches.append(" ".join(words[at : at + STRETCH_WORDS]))
            golds.append(languages.index(lang))
    order = rng.permutation(len(stretches))
    features = word_features(pa.array([stretches[i] for i in order], pa.string()))
    model = LanguageModel(languages, np.zeros((_table_size(), len(languages)), np.float32), np.zeros((len(languages),) * 2))
    if not len(features.first):
        return model
    gold = np.array(golds)[order][features.text]
    chain = WordFeatures(features.rows, features.first, features.text // CHAIN_STRETCHES)
    together = chain.text[1:] == chain.text[:-1]
    seen = np.zeros((len(languages),) * 2)
    np.add.at(seen, (gold[:-1][together], gold[1:][together]), 1)
    rows, columns = np.unique(features.rows, return_inverse=True)
    per_word = np.diff(np.append(features.first, len(features.rows)))
    squares, move_squares = np.full((len(rows), len(languages)), 1e-6), np.full(seen.shape, 1e-6)
    for _ in range(epochs):
        scores = model.word_scores(features)
        missing = -marginals(scores, chain.text, model.transitions)
        missing[np.arange(len(gold)), gold] += 1
        slope = np.stack([np.bincount(columns, np.repeat(m, per_word)) for m in missing.T], axis=1)
        slope -= 0.01 * model.weights[rows]
        moves = seen - expected_moves(scores, chain.text, model.transitions) - 0.01 * model.transitions
        squares += slope**2
        move_squares += moves**2
        model.weights[rows] += rate * slope / np.sqrt(squares)
        model.weights[0] = 0
        model.transitions += rate * moves / np.sqrt(move_squares)
    return model


def train_on_documents(docs: DataFrame, max_texts: int = MAX_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``docs.lang``, from at most ``max_texts`` texts of each.

    Without such texts the model knows no language and leaves every text undetermined.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text"))
    rows = sorted(known.withColumn("rank", rank).where(F.col("rank") <= max_texts).drop("rank").collect())
    return fit_language_model([r.text for r in rows], [r.lang for r in rows])


def with_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("*",), text_col: str = "text") -> DataFrame:
    """(``row``, ``lang_pred``, ``score``) per row: the ``keep`` columns, the language and its share of the text's words.

    Null texts, texts without a letter and all texts of a model without languages are undetermined
    with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in blocks(batches, "text"):
            shares = np.column_stack([model.text_probabilities(batch.column("text")), np.zeros(len(batch))])
            best = shares.argmax(axis=1)
            score = np.minimum(shares[np.arange(len(best)), best], 1.0)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()), pa.array(np.where(lettered, score, 0.0))],
                names=["row", "lang_pred", "score"],
            )

    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.struct(*keep).alias("row"), F.lower(text).alias("text"), text.rlike(r"\p{L}").alias("lettered"))
    return rows.mapInArrow(predict, T.StructType([rows.schema["row"], *T._parse_datatype_string("lang_pred string, score double").fields]))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` of every row, as :func:`with_languages` gives them."""
    return with_languages(docs, model, [id_col], text_col).select("row.*", "lang_pred", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; the model never sees the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_on_documents(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
