"""Jobs over the raw and cleaned article tables: projection, casts, the guarded filter, flag
decoding, cleaning, shape and quality audits, share summaries and flag-group checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.categories import count_set, decode_one_hot
from sharecast.functions.expressions import trimmed, truncate_to_int, utc_weekday_index
from sharecast.operators import audits
from sharecast.operators.cleaning import cast_to_int, guarded_filter, project_columns
from sharecast.operators.current import CurrentArticles, content_name, crawl_state
from sharecast.operators.features import with_categories
from sharecast.plans import inputs as I
from sharecast.plans.sql_parts import CHANNEL_SQL, CLEANED_CTE, TYPED_RECORDS, WEEKDAY_SQL, truncate_sql
from sharecast.session import fresh_dir

PERCENTILES = [0.25, 0.50, 0.75, 0.85, 0.95]
PERCENTILE_NAMES = ["p25", "p50", "p75", "p85", "p95"]


def model_column_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The columns the analysis uses, in order: url, the 36 features, shares."""
    return project_columns(I.records(spark, base_dir), C.MODEL_COLUMNS)


def count_column_truncation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 28 count, flag and keyword columns truncated to int (bad values become null)."""
    return cast_to_int(I.records(spark, base_dir).select(C.KEY, C.CRAWLED_AT, *C.INT_COLUMNS))


def short_article_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose body has fewer than ten words after the int cast."""
    n = truncate_to_int("n_tokens_content")
    return (
        I.records(spark, base_dir)
        .select(C.KEY, C.CRAWLED_AT, C.URL, n.alias("n_tokens_content"))
        .where(F.col("n_tokens_content") < 10)
    )


def empty_article_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The guarded filter on body length: drop bodies of 10 words or fewer only if some body is empty."""
    typed = I.records(spark, base_dir).select(C.KEY, C.CRAWLED_AT, truncate_to_int("n_tokens_content").alias("n_tokens_content"))
    return guarded_filter(typed, "n_tokens_content")


def _decode(spark: SparkSession, base_dir: str, group_name: str, out: str) -> DataFrame:
    group = I.flag_groups(spark, base_dir)[group_name]
    typed = I.records(spark, base_dir).select(C.KEY, C.CRAWLED_AT, *[truncate_to_int(f).alias(f) for f in group.flags])
    return typed.select(C.KEY, C.CRAWLED_AT, decode_one_hot(group).alias(out), count_set(group).alias("n_set"))


def channel_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One news channel per record from the channel flags, first set flag winning."""
    return _decode(spark, base_dir, C.CHANNEL_GROUP, "data_channel")


def weekday_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One publication weekday per record from the weekday flags, first set flag winning."""
    return _decode(spark, base_dir, C.WEEKDAY_GROUP, "weekday")


def article_cleaning(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned modelling table and return it as written.

    Beside ``articles`` lie the audits ``nulls`` and ``zeros`` of the typed records before filtering,
    and ``shapes``, the row and column counts before and after.
    """
    out = out_dir or fresh_dir(spark, "tables", "clean_articles")
    typed = I.typed_records(spark, base_dir)
    found = I.materialize(audits.content_audit(typed, C.ZERO_AUDIT_COLUMNS), "content_audit")
    for name in ("nulls", "zeros"):
        found.select(F.inline(name)).write.parquet(f"{out}/{name}")
    I.cleaned(spark, base_dir).write.parquet(f"{out}/articles")
    cleaned = spark.read.parquet(f"{out}/articles")
    raw_shape = found.select("n_rows", F.lit(len(typed.columns)).alias("n_cols"), F.lit("raw").alias("stage"))
    raw_shape.unionByName(audits.table_shape(cleaned).withColumn("stage", F.lit("clean"))).write.parquet(f"{out}/shapes")
    return cleaned


def table_shape_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts before and after cleaning."""
    raw = audits.table_shape(I.records(spark, base_dir)).select(F.lit("raw").alias("stage"), "n_rows", "n_cols")
    clean = audits.table_shape(I.cleaned(spark, base_dir)).select(F.lit("clean").alias("stage"), "n_rows", "n_cols")
    return raw.unionByName(clean).select("stage", "n_rows", F.col("n_cols").cast("int"))


def shares_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the raw share counts."""
    return audits.describe_column(I.records(spark, base_dir), C.TARGET)


def shares_exact_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact discrete percentiles of cleaned share counts."""
    return audits.exact_percentiles(I.cleaned(spark, base_dir), C.TARGET, PERCENTILES)


def shares_percentile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, min, five approximate percentiles and max of cleaned share counts."""
    s = F.col(C.TARGET)
    wide = I.cleaned(spark, base_dir).agg(
        F.count(s).cast("double").alias("count"),
        F.avg(s).alias("mean"),
        F.min(s).alias("min"),
        audits.approx_percentiles(C.TARGET, PERCENTILES).alias("q"),
        F.max(s).alias("max"),
    )
    names = ["count", "mean", "min"] + PERCENTILE_NAMES + ["max"]
    values = [F.col("count"), F.col("mean"), F.col("min")] + [F.col("q")[i] for i in range(5)] + [F.col("max")]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("stat"), v.alias("value")) for n, v in zip(names, values)])).alias("s")
    ).select("s.*")


def shares_percentiles_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate share percentiles per news channel (null channel is its own group)."""
    group = I.flag_groups(spark, base_dir)[C.CHANNEL_GROUP]
    rows = I.cleaned(spark, base_dir).where(F.col(C.TARGET).isNotNull()).withColumn("data_channel", decode_one_hot(group))
    out = rows.groupBy("data_channel").agg(
        F.count(F.lit(1)).alias("n"), audits.approx_percentiles(C.TARGET, PERCENTILES).alias("q")
    )
    return out.select("data_channel", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(PERCENTILE_NAMES)])


def column_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and null count of every column after the integer casts."""
    return audits.null_audit(I.typed_records(spark, base_dir))


def column_zero_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero counts of the fourteen columns where zero signals missing content."""
    return audits.zero_audit(I.typed_records(spark, base_dir), C.ZERO_AUDIT_COLUMNS)


def short_content_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies under ten words, empty bodies, and bodies of exactly ten words."""
    typed = I.records(spark, base_dir).select(truncate_to_int("n_tokens_content").alias("n_tokens_content"))
    return audits.threshold_audit(typed, "n_tokens_content", 10)


def _stage_metrics(df: DataFrame, stage: str, with_shares: bool) -> DataFrame:
    def metric(col: str, name: str, value):
        return F.struct(
            F.lit(stage).alias("stage"), F.lit(col).alias("column_name"), F.lit(name).alias("metric"),
            value.cast("double").alias("value"),
        )

    s = F.col(C.TARGET)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns]
    aggs += [F.count_if(F.col(c) == 0).alias(f"zero_{c}") for c in C.ZERO_AUDIT_COLUMNS]
    aggs += [F.count_if(F.col("n_tokens_content") < 10).alias("below_10")]
    if with_shares:
        aggs += [
            F.count(s).alias("s_count"), F.avg(s).alias("s_mean"), F.stddev_samp(s).alias("s_stddev"),
            F.min(s).alias("s_min"), F.max(s).alias("s_max"),
        ]
    wide = df.agg(*aggs)
    structs = [metric("*", "rows", F.col("rows")), metric("*", "columns", F.lit(len(df.columns)))]
    structs += [metric(c, "nulls", F.col(f"null_{c}")) for c in df.columns]
    structs += [metric(c, "zeros", F.col(f"zero_{c}")) for c in C.ZERO_AUDIT_COLUMNS]
    structs += [metric("n_tokens_content", "below_10", F.col("below_10"))]
    if with_shares:
        structs += [metric(C.TARGET, m, F.col(f"s_{m}")) for m in ["count", "mean", "stddev", "min", "max"]]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def article_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long data-quality report of the raw (cast) and the cleaned article tables."""
    raw = _stage_metrics(I.typed_records(spark, base_dir), "raw", True)
    clean = _stage_metrics(I.cleaned(spark, base_dir), "clean", False)
    return raw.unionByName(clean)


def duplicate_record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated records and crawl concentration before cleaning."""
    counts = audits.duplicate_counts(I.records(spark, base_dir), C.KEY, trimmed(C.URL))
    return audits.duplicate_profile(I.materialize(counts, "duplicate_counts"))


def flag_group_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records set no flag, one flag or several, per flag group (null if a flag is null)."""
    groups = I.flag_groups(spark, base_dir)
    flags = sorted({f for g in groups.values() for f in g.flags})
    typed = I.records(spark, base_dir).select(*[truncate_to_int(f).alias(f) for f in flags])
    per_row = typed.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(name).alias("group_name"), count_set(g, null_if_any_null=True).alias("n_set")) for name, g in sorted(groups.items())]
            )
        ).alias("s")
    ).select("s.*")
    return per_row.groupBy("group_name", "n_set").agg(F.count(F.lit(1)).alias("n_rows"))


def weekday_flag_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do the weekday flags agree with the UTC weekday of the publication time?"""
    flags = C.WEEKDAY_FLAGS
    typed = (
        I.records(spark, base_dir)
        .select("published_at", *[truncate_to_int(f).alias(f) for f in flags])
        .where(F.col("published_at").isNotNull())
        .dropna(subset=flags)
    )
    n_set = sum((F.col(f) == 1).cast("int") for f in flags)
    set_index = F.coalesce(*[F.when(F.col(f) == 1, F.lit(i)) for i, f in enumerate(flags)])
    checked = typed.select(n_set.alias("n_set"), set_index.alias("flag_day"), utc_weekday_index("published_at").alias("true_day"))
    one = F.col("n_set") == 1
    return checked.agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(one & (F.col("flag_day") == F.col("true_day"))).alias("n_match"),
        F.count_if(one & (F.col("flag_day") != F.col("true_day"))).alias("n_mismatch"),
        F.count_if(F.col("n_set") == 0).alias("n_no_flag"),
        F.count_if(F.col("n_set") >= 2).alias("n_multi_flag"),
    )


def numeric_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, nulls, zeros, mean, deviation and range of the 23 numeric features and shares."""
    return audits.numeric_profile(I.cleaned(spark, base_dir), C.NUMERIC_FEATURES + [C.TARGET])


def popularity_by_channel_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares by channel and publication weekday, with totals ('all'); an article counts by its latest crawl."""
    rows = with_categories(I.cleaned(spark, base_dir).where(F.col("shares").isNotNull() & ~F.isnan("shares")), I.flag_groups(spark, base_dir))
    named = [F.coalesce(c, F.lit("none")).alias(c) for c in ("data_channel", "weekday")]
    # Negated, the latest crawl and then the largest shares come first.
    first = F.min(F.struct((-F.unix_micros("crawled_at")).alias("age"), (-F.col("shares")).alias("less"), *named))
    articles = rows.groupBy("article_id").agg(first.alias("a")).select("a.data_channel", "a.weekday", (-F.col("a.less")).alias("shares"))
    all_ = F.lit("all")
    groups = F.array(*[F.struct(c.alias("data_channel"), w.alias("weekday")) for c in (F.col("data_channel"), all_) for w in (F.col("weekday"), all_)])
    counted = I.materialize(articles.select("shares", F.explode(groups).alias("g")).select("g.*", "shares").groupBy("data_channel", "weekday", "shares").agg(
        F.count(F.lit(1)).alias("cnt")), "shares_by_group")
    means = counted.groupBy("data_channel", "weekday").agg(F.sum("cnt").alias("n_articles"), (F.sum(F.col("shares") * F.col("cnt")) / F.sum("cnt")).alias("mean_shares"))
    medians = audits.percentiles_of_counts(counted.withColumnRenamed("shares", "value"), [0.5], ["data_channel", "weekday"])
    return means.join(medians, ["data_channel", "weekday"]).select("data_channel", "weekday", "n_articles", "mean_shares", F.col("value").alias("median_shares"))


def article_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty cleaned records with decoded channel and weekday, lowest article id first."""
    groups = I.flag_groups(spark, base_dir)
    rows = I.cleaned(spark, base_dir).select(
        C.KEY, C.CRAWLED_AT, "n_tokens_title",
        decode_one_hot(groups[C.CHANNEL_GROUP]).alias("data_channel"),
        decode_one_hot(groups[C.WEEKDAY_GROUP]).alias("weekday"),
        C.TARGET,
    )
    return rows.orderBy(
        F.col(C.KEY).asc_nulls_last(), F.col(C.CRAWLED_AT).asc_nulls_last(), F.col(C.TARGET).asc_nulls_last()
    ).limit(20)


def merge_records(current: CurrentArticles, records: DataFrame) -> None:
    crawls = records.select(C.KEY, C.URL, C.CRAWLED_AT, C.TARGET)
    current.merge(crawl_state(crawls), content_name(crawls))


def article_current_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every crawl record into the current-article table (one row per trimmed url) and return it.

    The table in ``table_dir`` is merged into; without one, a new table is made. Loads are known by
    their content: the same records merge once, others are added to what earlier loads brought.
    """
    current = CurrentArticles(spark, table_dir or fresh_dir(spark, "tables", "current_articles"))
    merge_records(current, I.records(spark, base_dir))
    return current.read().select("url", "article_id", "first_crawled_at", "last_crawled_at", "shares", "n_records")


# Reference SQL (DuckDB) stating what the jobs above return; the tests compare the two.

PROJECTED_COLUMNS_SQL = f"SELECT {', '.join(C.MODEL_COLUMNS)} FROM article_records"

TRUNCATED_COUNTS_SQL = f"SELECT {C.KEY}, {C.CRAWLED_AT}, " + ", ".join(
    f"{truncate_sql(c)} AS {c}" for c in C.INT_COLUMNS
) + " FROM article_records"

SHORT_ARTICLES_SQL = f"""
SELECT article_id, crawled_at, url, n FROM (
  SELECT article_id, crawled_at, url, {truncate_sql('n_tokens_content')} AS n FROM article_records
) WHERE n < 10
"""

GUARDED_BODIES_SQL = f"""
WITH t AS (SELECT article_id, crawled_at, {truncate_sql('n_tokens_content')} AS n_tokens_content FROM article_records)
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM t WHERE n_tokens_content = 0) OR n_tokens_content > 10
"""


def _decode_sql(flags: list[str], case_sql: str, out: str) -> str:
    typed = ", ".join(f"{truncate_sql(f)} AS {f}" for f in flags)
    n_set = " + ".join(f"CAST(coalesce({f} = 1, false) AS INTEGER)" for f in flags)
    return f"SELECT article_id, crawled_at, {case_sql} AS {out}, {n_set} AS n_set FROM (SELECT article_id, crawled_at, {typed} FROM article_records)"


CHANNEL_DECODE_SQL = _decode_sql(C.CHANNEL_FLAGS, CHANNEL_SQL, "data_channel")
WEEKDAY_DECODE_SQL = _decode_sql(C.WEEKDAY_FLAGS, WEEKDAY_SQL, "weekday")

CLEANED_ARTICLES_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

SHAPE_SQL = f"""
WITH {CLEANED_CTE}
SELECT 'raw' AS stage, (SELECT count(*) FROM article_records) AS n_rows, {len(C.RECORD_COLUMNS)} AS n_cols
UNION ALL
SELECT 'clean', (SELECT count(*) FROM cleaned), {len(C.CLEAN_COLUMNS)}
"""

SHARES_DESCRIBE_SQL = """
SELECT count(shares) AS n, avg(shares) AS mean, stddev_samp(shares) AS stddev, min(shares) AS min, max(shares) AS max
FROM article_records
"""

SHARES_EXACT_PERCENTILES_SQL = f"""
WITH {CLEANED_CTE},
v AS (SELECT shares, row_number() OVER (ORDER BY shares) AS pos, count(*) OVER () AS n FROM cleaned WHERE shares IS NOT NULL),
p AS (SELECT unnest([0.25, 0.5, 0.75, 0.85, 0.95]) AS p)
SELECT p.p, (SELECT shares FROM v WHERE pos = CAST(ceil(p.p * v.n - 1e-9) AS BIGINT) LIMIT 1) AS value
FROM p LEFT JOIN (SELECT DISTINCT n FROM v) v ON true
"""

ZERO_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS n_zero FROM typed" for c in C.ZERO_AUDIT_COLUMNS
)
ZERO_COUNTS_SQL = f"WITH typed AS ({TYPED_RECORDS})\n{ZERO_COUNTS_SQL}"

NULL_COUNTS_SQL = f"WITH typed AS ({TYPED_RECORDS})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{'int' if c in C.INT_COLUMNS else ('bigint' if c == C.KEY else ('string' if c == C.URL else ('timestamp' if c in (C.CRAWLED_AT, 'published_at') else 'double')))}' AS dtype, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM typed"
    for c in C.RECORD_COLUMNS
)

SHORT_CONTENT_SQL = f"""
SELECT 'n_tokens_content' AS column_name, 10 AS threshold,
  count(*) FILTER (WHERE n < 10) AS n_below, count(*) FILTER (WHERE n = 0) AS n_zero, count(*) FILTER (WHERE n = 10) AS n_at
FROM (SELECT {truncate_sql('n_tokens_content')} AS n FROM article_records)
"""

NUMERIC_PROFILE_SQL = f"WITH {CLEANED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = 0) AS n_zero, avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM cleaned"
    for c in C.NUMERIC_FEATURES + [C.TARGET]
)

DUPLICATES_SQL = """
WITH per_key AS (SELECT article_id, count(*) AS rows FROM article_records GROUP BY article_id),
top AS (SELECT article_id, rows FROM per_key ORDER BY rows DESC, article_id LIMIT 1)
SELECT (SELECT count(*) FROM article_records) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM article_records)) AS n_distinct_rows,
       (SELECT count(*) FROM article_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM article_records)) AS n_repeated,
       (SELECT count(*) FROM per_key) AS n_articles,
       (SELECT count(DISTINCT regexp_replace(url, '^\\s+|\\s+$', '', 'g')) FROM article_records) AS n_urls,
       (SELECT article_id FROM top) AS top_article_id,
       (SELECT rows FROM top) AS top_article_rows
"""


def _n_set_null(flags: list[str]) -> str:
    return " + ".join(f"CAST({truncate_sql(f)} = 1 AS INTEGER)" for f in flags)


FLAG_CONFLICTS_SQL = f"""
SELECT 'data_channel' AS group_name, {_n_set_null(C.CHANNEL_FLAGS)} AS n_set, count(*) AS n_rows FROM article_records GROUP BY 2
UNION ALL
SELECT 'weekday', {_n_set_null(C.WEEKDAY_FLAGS)}, count(*) FROM article_records GROUP BY 2
"""

WEEKDAY_CONSISTENCY_SQL = f"""
WITH t AS (
  SELECT {', '.join(f'{truncate_sql(f)} AS {f}' for f in C.WEEKDAY_FLAGS)},
         (CAST(floor(epoch_us(published_at) / 86400000000.0) AS BIGINT) + 3) % 7 AS d
  FROM article_records WHERE published_at IS NOT NULL
), c AS (
  SELECT {' + '.join(f'CAST({f} = 1 AS INTEGER)' for f in C.WEEKDAY_FLAGS)} AS n_set,
         CASE {' '.join(f'WHEN {f} = 1 THEN {i}' for i, f in enumerate(C.WEEKDAY_FLAGS))} END AS flag_day,
         CASE WHEN d < 0 THEN d + 7 ELSE d END AS true_day
  FROM t WHERE {' AND '.join(f'{f} IS NOT NULL' for f in C.WEEKDAY_FLAGS)}
)
SELECT count(*) AS n_checked,
       count(*) FILTER (WHERE n_set = 1 AND flag_day = true_day) AS n_match,
       count(*) FILTER (WHERE n_set = 1 AND flag_day <> true_day) AS n_mismatch,
       count(*) FILTER (WHERE n_set = 0) AS n_no_flag,
       count(*) FILTER (WHERE n_set >= 2) AS n_multi_flag
FROM c
"""

CURRENT_ARTICLES_SQL = """
WITH k AS (SELECT regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS key, * FROM article_records WHERE url IS NOT NULL),
last AS (SELECT key, max(crawled_at) AS last_crawled_at FROM k GROUP BY key)
SELECT k.key AS url, min(article_id) AS article_id, min(crawled_at) AS first_crawled_at, last.last_crawled_at,
       max(shares) FILTER (WHERE crawled_at = last.last_crawled_at) AS shares, count(*) AS n_records
FROM k JOIN last USING (key)
GROUP BY k.key, last.last_crawled_at
"""
