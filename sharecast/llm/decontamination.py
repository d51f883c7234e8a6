"""Benchmark decontamination by winnowed fingerprints.

Texts are sequences of lower-case words. From every run of ``WINDOW`` words the smallest hash of
its ``GRAM``-word grams is kept (winnowing), in documents and benchmark items alike, so any run of
``WINDOW`` shared words shares a kept hash. Matching hashes align a document with an item; the
words on each alignment are then compared one by one, which finds the full shared runs and
discards hash coincidences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.storage import written
from sharecast.sources.tables import read_table

WINDOW = 13
GRAM = 7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Benchmark fingerprints are sent to every executor up to this many (12 bytes each); those of a
# larger benchmark are joined by shuffling both sides.
BROADCAST_ROWS = 1_000_000


def _split(text: str) -> str:
    """SQL for the words of a text: letters and digits, and all characters beyond ASCII."""
    return rf"array_remove(split({text}, r'[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'), '')"


_WORDS = _split(f"translate(coalesce(text, ''), '{UPPER}', '{LOWER}')")
_N_WORDS = f"""size({_split("coalesce(text, '')")})"""


def _grams(words: str, size: int) -> str:
    """SQL for the hashes of all ``size``-word grams of an array of word hashes."""
    return (
        f"case when size({words}) >= {size} then transform(sequence(1, size({words}) - {size - 1}), "
        f"i -> xxhash64(slice({words}, i, {size}))) else cast(array() as array<bigint>) end"
    )


def _word_hashes(table: DataFrame, *keep: str) -> DataFrame:
    return table.select(*keep, F.expr(f"transform({_WORDS}, w -> xxhash64(w))").alias("words"))


def _fingerprints(short_lengths: list[int]) -> str:
    """SQL for the distinct (hash, gram) fingerprints of an array of word hashes, in one pass over it.

    They are the smallest gram hash of every run of WINDOW words, and all runs as long as a short item.
    """
    span = WINDOW - GRAM + 1
    # Bound once by the outer transform: the grams would otherwise be computed again for each run.
    winnowed = f"""transform(array({_grams("words", GRAM)}), g -> case when size(g) >= {span} then
        array_distinct(transform(sequence(1, size(g) - {span - 1}), i -> array_min(slice(g, i, {span}))))
        else cast(array() as array<bigint>) end)[0]"""
    runs = [f"transform(array_distinct({_grams('words', n)}), h -> struct(h as hash, {n} as gram))" for n in short_lengths]
    return f"concat({', '.join([f'transform({winnowed}, h -> struct(h as hash, {GRAM} as gram))', *runs])})"


def _each_print(texts: DataFrame) -> DataFrame:
    """A row per fingerprint of each text, and a row of nulls for a text without any.

    A plain explode would have Spark filter out empty arrays first, and compute the fingerprints again for that.
    """
    return texts.select("*", F.explode_outer("prints").alias("p")).select("*", "p.*")


def _item_index(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """(hash, gram, item, at) of each item's fingerprints, and the lengths of items shorter than WINDOW.

    Such an item is one window as a whole; its only fingerprint is the hash of all its words.
    """
    short = F.size("words") < WINDOW
    lengths = [r[0] for r in items.where(short).select(F.size("words")).distinct().collect()]  # 12 at most
    kept = items.where(~short).select("item", "words", F.expr(f"transform({_fingerprints([])}, p -> p.hash)").alias("kept"))
    grams = kept.select("item", "kept", F.posexplode(F.expr(_grams("words", GRAM))).alias("at", "hash"))
    places = grams.where(F.array_contains("kept", F.col("hash"))).select("hash", F.lit(GRAM).alias("gram"), "item", "at")
    whole = items.where(short).select(F.expr("xxhash64(words)").alias("hash"), F.size("words").alias("gram"), "item", F.lit(0).alias("at"))
    return places.unionByName(whole), sorted(lengths)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per document id: number of words, words inside shared windows, and the items they come from.

    A document word is hit when it lies in an occurrence of any WINDOW consecutive words of an
    item; an item of fewer words must occur whole. Null and empty texts have no words and no hits.
    Documents that repeat an id must agree in text and give one row each; rows without an id are
    counted but never hit.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    items = _word_hashes(items, "item_id").where(F.size("words") > 0).distinct()
    items = items.select(F.xxhash64("item_id", "words").alias("item"), F.col("item_id").cast("string").alias("item_id"), "words")
    items = written(items, "benchmark_items")
    index, short_lengths = _item_index(items)
    index = written(index, "benchmark_fingerprints")

    texts = _word_hashes(docs, "doc", "text").select("doc", "text", F.expr(_fingerprints(short_lengths)).alias("prints"))
    keys = written(index.select("hash", "gram").distinct(), "benchmark_hashes")
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
        # Where every task has all the keys, only texts that share a fingerprint are moved.
        texts = written(_each_print(texts).join(keys, ["hash", "gram"], "left_semi").select(texts.columns).distinct(), "sharing_texts")
    # What is left are fingerprints of shared text. They go back to their documents to be placed.
    prints = _each_print(texts).select("doc", "hash", "gram")
    places = written(prints.join(keys, ["hash", "gram"], "left_semi").distinct().join(index, ["hash", "gram"]), "shared_fingerprints")
    # An item's words travel once per document that shares text with it.
    shared_items = places.select("doc", "item").distinct().join(items, "item").groupBy("doc").agg(
        F.map_from_entries(F.collect_list(F.struct("item", F.struct("item_id", "words")))).alias("texts")
    )
    places = places.groupBy("doc").agg(F.collect_list(F.struct("hash", "gram", "item", "at")).alias("places")).join(shared_items, "doc")
    found = _extended(texts.select("doc", "text").join(places, "doc")).dropDuplicates(["doc", "digest"])
    counted = docs.select("doc", _digest(), F.expr(_N_WORDS).cast("long").alias("n_words"))
    none = lambda column: F.coalesce(column, F.array().cast(found.schema[column].dataType)).alias(column)
    return counted.join(found, ["doc", "digest"], "left").select(
        F.col("doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), none("items"), none("hits")
    )


def _digest() -> Column:
    """Tells apart the texts of rows that repeat an id."""
    return F.xxhash64("text").alias("digest")


def _extended(rows: DataFrame) -> DataFrame:
    """Align each document with the items it shares fingerprints with and compare their words."""
    rows = rows.select("doc", _digest(), F.expr(f"transform({_WORDS}, w -> xxhash64(w))").alias("words"), "places", "texts")
    # Where each shared fingerprint lies in the document gives the item's offset there.
    aligned = f"""array_distinct(flatten(transform(array_distinct(transform(places, p -> p.gram)), n ->
        flatten(transform(array(case when n = {GRAM} then {_grams("words", GRAM)} else
                 transform(sequence(1, greatest(1, size(words) - n + 1)), i -> xxhash64(slice(words, i, n))) end), g ->
          flatten(transform(filter(places, p -> p.gram = n), p ->
            transform(filter(transform(g, (h, i) -> case when h = p.hash then i end), i -> i is not null),
                      i -> struct(i - p.at as shift, p.item as item)))))))))"""
    rows = rows.select(
        "doc", "digest", "words",
        F.expr(f"""transform({aligned},
            a -> struct(a.shift as shift, texts[a.item].item_id as item_id, texts[a.item].words as item))""").alias("aligned"),
    )
    # Equal words on the alignment, cut into runs: a run counts from WINDOW words on, or when it
    # is the whole of a shorter item.
    runs = f"""flatten(transform(aligned, a -> transform(
        filter(
          aggregate(
            sequence(0, size(a.item)), struct(0 as run, cast(array() as array<struct<from: int, to: int>>) as runs),
            (acc, k) -> case
              when get(a.item, k) = get(words, a.shift + k) then struct(acc.run + 1 as run, acc.runs as runs)
              when acc.run > 0 then struct(0 as run, array_append(acc.runs, struct(a.shift + k - acc.run as from, a.shift + k as to)) as runs)
              else acc end,
            acc -> acc.runs),
          r -> r.to - r.from >= least({WINDOW}, size(a.item))),
        r -> struct(r.from as from, r.to as to, a.item_id as item_id))))"""
    rows = rows.select("doc", "digest", F.expr(runs).alias("hits"))
    # The runs sorted by start: each adds the words beyond the furthest end so far.
    n_hit = """aggregate(array_sort(hits), struct(0L as n, 0 as end),
        (acc, r) -> struct(acc.n + greatest(0, r.to - greatest(r.from, acc.end)) as n, greatest(acc.end, r.to) as end), acc -> acc.n)"""
    return rows.select(
        "doc", "digest", F.expr(n_hit).alias("n_hit"),
        F.expr("array_sort(array_distinct(filter(transform(hits, r -> r.item_id), i -> i is not null)))").alias("items"), "hits",
    )


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least one hit word, and hits make up 5% of the text or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that come from the benchmark table."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
