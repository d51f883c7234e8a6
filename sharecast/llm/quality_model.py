"""Quality classifier: a generalised additive model with pairwise interactions.

Every text measure is cut into bins and owns a table with one value per bin; the strongest pairs
of measures own small two-way tables. Boosting visits the tables in turn and adds a shallow tree
of one measure (or of one pair) to its table, so the finished model is a sum of table look-ups
that can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.quality_rules import text_measures
from sharecast.sources.tables import read_table

# Labelled rows that a model is fitted on at most, taken in the order of a hash of their id.
MAX_TRAINING_ROWS = 20_000
MEASURES = (
    "words", "mean_word_chars", "symbols_per_word", "shouts_per_word", "stop_word_ratio", "dup_line_ratio", "repeat_ratio", "words_per_line",
)


@dataclass
class AdditiveModel:
    """``edges[f]`` cuts measure f into bins; ``tables[f]`` and ``pairs[f, g]`` hold the log-odds."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for (f, g), table in self.pairs.items():
            total += table[bins[:, f], bins[:, g]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(self.bins(x)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best split of binned gradients; place 0 means no split."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    worth = lambda a, b: a**2 / (b + ridge)
    gain = worth(left_g, left_h) + worth(g.sum() - left_g, h.sum() - left_h) - worth(g.sum(), h.sum())
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1


def _line_tree(g: np.ndarray, h: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree over one measure."""
    _, cut = _best_cut(g, h, ridge) if depth else (0.0, 0)
    if not cut:
        return np.full(len(g), g.sum() / (h.sum() + ridge))
    return np.concatenate([_line_tree(g[:cut], h[:cut], ridge, depth - 1), _line_tree(g[cut:], h[cut:], ridge, depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the first measure once and then each side by the second."""
    gain, cut = _best_cut(g.sum(axis=1), h.sum(axis=1), ridge)
    values = np.zeros_like(g)
    for rows in (slice(0, cut), slice(cut, None)):
        part_g, part_h = g[rows].sum(axis=0), h[rows].sum(axis=0)
        if part_h.sum():
            values[rows] = _line_tree(part_g, part_h, ridge, depth=1)
            gain += _best_cut(part_g, part_h, ridge)[0]
    return gain, values


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 120, pairs: int = 5, rate: float = 0.2, ridge: float = 1.0
) -> AdditiveModel:
    """Fit by cyclic boosting: first all single measures, then the pairs that still explain most."""
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, max_bins + 1)[1:-1])) for f in range(x.shape[1])]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    bins, sizes = model.bins(x), [len(e) + 1 for e in edges]
    odds = np.full(len(y), model.intercept)
    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            p = _sigmoid(odds)
            g, h = (np.bincount(bins[:, f], w, sizes[f]) for w in (y - p, p * (1 - p)))
            step = rate * _line_tree(g, h, ridge)
            table += step
            odds += step[bins[:, f]]

    def gradients(f: int, g: int) -> tuple[np.ndarray, np.ndarray]:
        p, cell = _sigmoid(odds), bins[:, f] * sizes[g] + bins[:, g]
        return tuple(np.bincount(cell, w, sizes[f] * sizes[g]).reshape(sizes[f], sizes[g]) for w in (y - p, p * (1 - p)))

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda pair: -_pair_tree(*gradients(*pair), ridge)[0])
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in ranked[:pairs]}
    for _ in range(rounds // 2):
        for (f, g), table in model.pairs.items():
            step = rate * _pair_tree(*gradients(f, g), ridge)[1]
            table += step
            odds += step[bins[:, f], bins[:, g]]
    return model


def with_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and one double column per entry of MEASURES; a text without words has zeros."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    found = {
        "words": F.col("n_words").cast("double"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "shouts_per_word": per("n_shouts", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "repeat_ratio": per("n_repeat_words", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
    }
    return text_measures(docs, id_col, text_col).select(F.col("id").alias(id_col), *(found[m].alias(m) for m in MEASURES))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn ``label`` (0 or 1) of ``labels`` from the texts of the same ``doc_id``.

    At most ``max_rows`` labelled rows are used; rows without a label or a text are left out. Where
    none remain every text scores one half; where all have one label, every score leans to it.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = with_measures(texts).join(F.broadcast(chosen), "doc_id").toPandas()
    if rows.empty:
        return AdditiveModel([np.zeros(0) for _ in MEASURES])
    rows = rows.sort_values(["doc_id", "label"])
    return fit_additive_model(rows[list(MEASURES)].to_numpy(float), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and the probability of label 1 per input row; a null text scores as an empty one."""

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.score(part[list(MEASURES)].to_numpy(float))})

    return with_measures(docs).mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document by a model of the labelled ones; a third is held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
