"""Rule-based quality filter: a threshold table compiled into Spark column expressions.

Every document is measured on length, symbols, stop words, letters and lines, and each row of
the threshold table bounds one measure. Everything is built-in Spark SQL, so the whole filter is
one projection over the scan: no shuffle, no user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.sources.tables import read_table

# Frequent function words of English, German, French and Spanish; running text has some of them.
STOP_WORDS = (
    "the of and to in is that for it with was are this be on as by at from "
    "der die das und den von zu mit ist nicht ein eine für auf im des dem "
    "le la les de des et en un une que est pour dans du qui par sur pas au "
    "el los las y un una del se por con no su para al es lo"
).split()

SYMBOLS = "#*$%&|<>"
SPACE = r"\x20\x09-\x0D"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Threshold:
    """Keep a document only while ``low <= measure <= high``, judged from ``min_words`` words on."""

    measure: str
    low: float = 0.0
    high: float = float("inf")
    min_words: int = 0


THRESHOLDS = (
    Threshold("mean_word_chars", low=2.0, high=40.0),
    Threshold("symbols_per_word", high=0.1),
    Threshold("shouts_per_word", high=0.5),
    Threshold("stop_word_ratio", low=0.01, min_words=100),
    Threshold("dup_line_ratio", high=0.5),
)


def text_measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts per document. Word windows are compared by 64-bit hash within one document."""
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = text.select(
        "id",
        "text",
        F.expr(f"array_remove(split(text, r'[{SPACE}]+'), '')").alias("words"),
        F.expr(f"filter(split(text, '\\n'), l -> l rlike r'[^{SPACE}]')").alias("lines"),
    )
    stop = ", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))
    window = ", ".join(f"h[i + {k}]" for k in range(REPEAT_WINDOW))
    counted = words.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.expr(f"regexp_count(text, '[{SYMBOLS}]')").cast("long").alias("n_symbols"),
        F.expr("length(text) - length(replace(text, '!', ''))").cast("long").alias("n_shouts"),
        F.expr(f"size(filter(words, w -> lower(w) in ({stop})))").cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
        F.expr(
            # The inner transform over a one-element array binds the word hashes once per document.
            f"""case when size(words) >= {REPEAT_WINDOW} then
                  transform(array(transform(words, w -> xxhash64(w))),
                            h -> transform(sequence(0, size(h) - {REPEAT_WINDOW}), i -> xxhash64({window})))[0]
                else array() end"""
        ).alias("windows"),
    )
    # Sorting (hash, position) pairs puts equal windows side by side; a window repeats when a
    # neighbour has its hash. The fold then counts the words that the repeated windows cover.
    repeated = f"""
        aggregate(
          array_sort(flatten(transform(
            array(array_sort(transform(windows, (h, i) -> struct(h as h, i as i)))),
            s -> filter(transform(s, (x, k) -> case when x.h = get(s, k - 1).h or x.h = get(s, k + 1).h then x.i end),
                        p -> p is not null)))),
          struct(0L as n, -{REPEAT_WINDOW} as last),
          (acc, p) -> struct(acc.n + least({REPEAT_WINDOW}, p - acc.last) as n, p as last),
          acc -> acc.n)"""
    return counted.withColumn(
        "n_repeat_words",
        F.expr(f"case when size(array_distinct(windows)) = size(windows) then 0L else {repeated} end"),
    ).drop("windows")


def _verdict(thresholds: tuple[Threshold, ...]) -> Column:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    measures = {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "shouts_per_word": per("n_shouts", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
    }
    verdict = F.lit(True)
    for t in thresholds:
        verdict = verdict & (measures[t.measure].between(t.low, t.high) | (F.col("n_words") < t.min_words))
    return verdict


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS
) -> DataFrame:
    """Measures, base check and verdict per input row.

    A document fails the base check with fewer than 10 words or with over 20% of its words in
    five-word windows that occur again in it; ``kept`` further asks every threshold to hold.
    Null and empty texts count as zero words and fail. Repeated rows give repeated results.
    Columns other than the id and the text are not carried along, so their names cannot clash.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = text_measures(docs, id_col, text_col).withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & _verdict(thresholds)).withColumnRenamed("id", id_col)


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule filter over the whole ``documents`` table."""
    return quality_rules(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines",
    )
