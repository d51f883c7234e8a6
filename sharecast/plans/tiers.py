"""Popularity tiers and splits: tier labels, class counts, the majority baseline and its scores,
derived tier cuts, label indexing, and the keyed and seeded train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.categories import Tier, decode_one_hot, tier_id, tier_name
from sharecast.operators import audits
from sharecast.operators.evaluation import confusion_counts, weighted_class_metrics
from sharecast.operators.features import label_index_table
from sharecast.operators.split import with_keyed_split, with_seeded_split
from sharecast.plans import inputs as I
from sharecast.plans.sql_parts import CHANNEL_SQL, CLEANED_CTE, bucket_sql, tier_join

TIER_PROBS = [0.25, 0.50, 0.75, 0.85, 0.95]


def with_tier(df: DataFrame, tiers: list[Tier], value: str = C.TARGET, name_col: str = "tier_name", id_col: str | None = "tier_id") -> DataFrame:
    cols = {name_col: tier_name(F.col(value), tiers)}
    if id_col:
        cols[id_col] = tier_id(F.col(value), tiers)
    return df.withColumns(cols)


def tier_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows with their keyed split and popularity tier."""
    rows = with_keyed_split(I.cleaned(spark, base_dir), C.KEY, I.SPLIT_SEED)
    return with_tier(rows, I.tiers(spark, base_dir))


def popularity_tier_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned record's popularity tier from the fixed share-count cuts."""
    rows = with_tier(I.cleaned(spark, base_dir), I.tiers(spark, base_dir))
    return rows.select(C.KEY, C.CRAWLED_AT, C.TARGET, "tier_name", "tier_id")


def tier_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned records per popularity tier (null tier is its own row)."""
    rows = with_tier(I.cleaned(spark, base_dir), I.tiers(spark, base_dir), id_col=None)
    return rows.groupBy("tier_name").agg(F.count(F.lit(1)).alias("n"))


def tier_counts_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier mix within each news channel: counts and within-channel fractions."""
    group = I.flag_groups(spark, base_dir)[C.CHANNEL_GROUP]
    rows = with_tier(I.cleaned(spark, base_dir), I.tiers(spark, base_dir), id_col=None).withColumn(
        "data_channel", decode_one_hot(group)
    )
    counts = rows.groupBy("data_channel", "tier_name").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("data_channel").agg(F.sum("n").alias("channel_n"))
    # One row per channel and tier pair: both sides are tiny after aggregation.
    return (
        counts.alias("c")
        .join(totals.alias("t"), F.col("c.data_channel").eqNullSafe(F.col("t.data_channel")))
        .select("c.data_channel", "c.tier_name", "c.n", (F.col("c.n") / F.col("t.channel_n")).alias("fraction"))
    )


def _training_tier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    train = tier_labels(spark, base_dir).where(F.col("is_train") & F.col("tier_name").isNotNull())
    return train.groupBy("tier_name").agg(F.count(F.lit(1)).alias("n"))


def majority_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent training tier (ties to the smallest name)."""
    return _training_tier_counts(spark, base_dir).orderBy(F.desc("n"), F.asc("tier_name")).limit(1)


def largest_tier_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of the largest training tier (null if no training row has a tier)."""
    return _training_tier_counts(spark, base_dir).agg(F.max("n").alias("max_n"))


def _majority_relabelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows with is_majority = 1.0 where the tier is the training majority, else 0.0."""
    labelled = tier_labels(spark, base_dir)
    majority = majority_tier(spark, base_dir).select("tier_name").scalar()
    test = labelled.where(~F.col("is_train"))
    return test.withColumn(
        "is_majority", F.when(F.col("tier_name") == majority, F.lit(1.0)).otherwise(F.lit(0.0))
    ).withColumn("majority_tier", majority)


def majority_tier_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline's relabelling of the test rows."""
    return _majority_relabelled(spark, base_dir).select(C.KEY, C.CRAWLED_AT, "tier_name", "is_majority")


def constant_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test record predicted 1.0, as the relabelled majority baseline does."""
    test = with_keyed_split(I.cleaned(spark, base_dir), C.KEY, I.SPLIT_SEED).where(~F.col("is_train"))
    return test.select(C.KEY, C.CRAWLED_AT, F.lit(1.0).alias("prediction"))


def majority_baseline_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of predicting the training majority tier for every test record."""
    scored = _majority_relabelled(spark, base_dir).withColumn("prediction", F.lit(1.0))
    metrics = weighted_class_metrics(confusion_counts(scored, "is_majority", "prediction"))
    header = majority_tier(spark, base_dir).select("tier_name")
    one = spark.range(1).select(F.lit(1).alias("one"))
    return (
        one.join(header, how="left")
        .join(metrics, how="left")
        .select("tier_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_test"), "accuracy", "f1")
    )


def training_tier_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier cuts derived from training percentiles of shares, with the training rows per derived tier."""
    train = with_keyed_split(I.cleaned(spark, base_dir), C.KEY, I.SPLIT_SEED).where(
        F.col("is_train") & F.col(C.TARGET).isNotNull()
    )
    cuts = audits.exact_percentiles(train, C.TARGET, TIER_PROBS).withColumn(
        "cut_no", F.round(F.col("p") * 100).cast("int")
    )
    cut_cols = {int(round(p * 100)): i + 1 for i, p in enumerate(TIER_PROBS)}
    wide = cuts.groupBy().pivot("cut_no", list(cut_cols)).agg(F.first("value"))
    tiers = spark.createDataFrame(
        [(t.tier_id, t.name) for t in I.tiers(spark, base_dir)], "tier_id int, tier_name string"
    )
    c = [None] + [F.col(f"`{k}`") for k in cut_cols]  # c[1]..c[5]
    lower = F.when(F.col("tier_id") == 1, F.lit(None).cast("double"))
    upper = F.when(F.col("tier_id") == len(c), F.lit(None).cast("double"))
    for i in range(1, len(c)):
        lower = lower.when(F.col("tier_id") == i + 1, c[i])
        upper = upper.when(F.col("tier_id") == i, c[i])
    bounds = tiers.crossJoin(wide).select("tier_id", "tier_name", lower.alias("lower_shares"), upper.alias("upper_shares"))
    in_tier = (F.col("lower_shares").isNull() | (F.col(C.TARGET) >= F.col("lower_shares"))) & (
        F.col("upper_shares").isNull() | (F.col(C.TARGET) < F.col("upper_shares"))
    )
    # Six bounds rows against the training rows: a broadcast range match, then one count per tier.
    counts = (
        train.select(C.TARGET)
        .join(F.broadcast(bounds), in_tier)
        .groupBy("tier_id")
        .agg(F.count(F.lit(1)).alias("n_train"))
    )
    return bounds.join(counts, "tier_id", "left").select(
        "tier_id", "tier_name", "lower_shares", "upper_shares", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train")
    )


def tier_label_indexing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class index of each tier name by falling training count; an extra class for missing tiers."""
    rows = with_tier(I.modelling_rows(spark, base_dir), I.tiers(spark, base_dir), id_col=None)
    return label_index_table(rows.where(F.col("is_train")), "tier_name")


def keyed_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed 70/30 split of the cleaned rows: bucket and part of each row."""
    rows = with_keyed_split(I.cleaned(spark, base_dir), C.KEY, I.SPLIT_SEED)
    return rows.select(C.KEY, C.CRAWLED_AT, "bucket", "is_train")


def seeded_random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part sizes of the seeded random 70/30 split of the cleaned rows."""
    rows = with_seeded_split(I.cleaned(spark, base_dir), seed=I.SPLIT_SEED)
    counts = rows.groupBy("is_train").agg(F.count(F.lit(1)).alias("n"))
    parts = spark.createDataFrame([("train", True), ("test", False)], "part string, is_train boolean")
    return parts.join(counts, "is_train", "left").select("part", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def split_reproducibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the seeded random split puts the same rows in each part after they are repartitioned."""
    rows = I.cleaned(spark, base_dir)
    moved = rows.repartition(2 * rows.rdd.getNumPartitions() + 1)

    def parts(df: DataFrame, after: bool) -> DataFrame:
        # Two 64-bit hashes stand for a row: the rows are distinct and too wide to shuffle whole.
        names = [F.xxhash64(*C.CLEAN_COLUMNS).alias("a"), F.xxhash64(F.lit(1), *C.CLEAN_COLUMNS).alias("b")]
        split = with_seeded_split(df, seed=I.SPLIT_SEED)
        part = F.when(F.col("is_train"), "train").otherwise("test")
        return split.select(*names, F.when(F.lit(not after), part).alias("before"), F.when(F.lit(after), part).alias("after"))

    both = parts(rows, False).unionByName(parts(moved, True)).groupBy("a", "b").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    count = lambda part: F.struct(
        F.lit(part).alias("part"),
        F.count_if(F.col("before") == part).alias("n_before"),
        F.count_if(F.col("after") == part).alias("n_after"),
        F.count_if((F.col("before") == part) & (F.col("after") == part)).alias("n_same"),
    )
    return both.agg(F.array(count("train"), count("test")).alias("parts")).select(F.explode("parts").alias("p")).select("p.*")


# Reference SQL (DuckDB) stating what the jobs above return; the tests compare the two.
_TIERED = f"""WITH {CLEANED_CTE},
tiered AS (
  SELECT c.*, t.tier_name, t.tier_id, {bucket_sql('c.article_id')} < 7000 AS is_train
  FROM cleaned c {tier_join('c.shares')}
)"""

TIER_LABELS_SQL = f"{_TIERED} SELECT article_id, crawled_at, shares, tier_name, tier_id FROM tiered"

TIER_COUNTS_SQL = f"{_TIERED} SELECT tier_name, count(*) AS n FROM tiered GROUP BY tier_name"

TIER_MIX_BY_CHANNEL_SQL = f"""{_TIERED},
c AS (SELECT {CHANNEL_SQL} AS data_channel, tier_name FROM tiered)
SELECT data_channel, tier_name, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY data_channel) AS fraction
FROM c GROUP BY data_channel, tier_name
"""

_TRAIN_TIER_COUNTS = "SELECT tier_name, count(*) AS n FROM tiered WHERE is_train AND tier_name IS NOT NULL GROUP BY tier_name"

MAJORITY_TIER_SQL = f"{_TIERED} {_TRAIN_TIER_COUNTS} ORDER BY n DESC, tier_name LIMIT 1"

LARGEST_TIER_SQL = f"{_TIERED} SELECT max(n) AS max_n FROM ({_TRAIN_TIER_COUNTS})"

MAJORITY_INDICATOR_SQL = f"""{_TIERED},
m AS ({_TRAIN_TIER_COUNTS} ORDER BY n DESC, tier_name LIMIT 1)
SELECT article_id, crawled_at, tiered.tier_name,
       CASE WHEN tiered.tier_name = (SELECT tier_name FROM m) THEN 1.0 ELSE 0.0 END AS is_majority
FROM tiered WHERE NOT is_train
"""

MAJORITY_BASELINE_SQL = f"""{_TIERED},
m AS ({_TRAIN_TIER_COUNTS} ORDER BY n DESC, tier_name LIMIT 1),
t AS (SELECT CASE WHEN tier_name = (SELECT tier_name FROM m) THEN 1.0 ELSE 0.0 END AS y FROM tiered WHERE NOT is_train),
p AS (SELECT count(*) AS n, avg(y) AS p FROM t)
SELECT (SELECT tier_name FROM m) AS tier_name, n AS n_test, p AS accuracy, 2 * p * p / (1 + p) AS f1 FROM p
"""

CONSTANT_PREDICTION_SQL = f"{_TIERED} SELECT article_id, crawled_at, 1.0 AS prediction FROM tiered WHERE NOT is_train"

KEYED_SPLIT_SQL = f"""WITH {CLEANED_CTE}
SELECT article_id, crawled_at, CAST({bucket_sql('article_id')} AS INTEGER) AS bucket, {bucket_sql('article_id')} < 7000 AS is_train
FROM cleaned
"""

DERIVED_TIER_CUTS_SQL = f"""{_TIERED},
v AS (SELECT shares, row_number() OVER (ORDER BY shares) AS pos, count(*) OVER () AS n FROM tiered WHERE is_train AND shares IS NOT NULL),
cuts AS (
  SELECT i, (SELECT shares FROM v WHERE pos = CAST(ceil(p * (SELECT max(n) FROM v) - 1e-9) AS BIGINT) LIMIT 1) AS c
  FROM (SELECT unnest([1, 2, 3, 4, 5]) AS i, unnest([0.25, 0.5, 0.75, 0.85, 0.95]) AS p)
),
b AS (
  SELECT t.tier_id, t.tier_name,
         CASE WHEN t.tier_id = 1 THEN NULL ELSE (SELECT c FROM cuts WHERE i = t.tier_id - 1) END AS lower_shares,
         CASE WHEN t.tier_id = 6 THEN NULL ELSE (SELECT c FROM cuts WHERE i = t.tier_id) END AS upper_shares
  FROM popularity_tiers t
)
SELECT b.*, (SELECT count(*) FROM v WHERE (lower_shares IS NULL OR v.shares >= lower_shares)
                                         AND (upper_shares IS NULL OR v.shares < upper_shares)) AS n_train
FROM b
"""
