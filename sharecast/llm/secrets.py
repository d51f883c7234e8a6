"""Secret scanning with a ledger of scanned content.

Every text is a blob named by its SHA-256. A scan looks only at blobs that the ledger has not yet
seen under the current rule version, and findings are joined back to every place (document, file
path, historical version) that holds the blob. Copies are therefore scanned once, and a second
run over a grown corpus scans only what is new. All of it is built-in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.storage import written
from sharecast.session import job_dir
from sharecast.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count when capture ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    # The value may match with any length and is judged afterwards: a short value still uses up
    # its text, so "token:secret:..." is one (failing) match and not a new one from "secret".
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULE_VERSION = "2"
LEDGER = "blob_id string, found array<struct<start: int, rank: int, kind: string, end: int>>, rule_version string"


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text is the empty blob."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _spans(rule: SecretRule, rank: int) -> Column:
    """Matches of one rule as (start, rank, kind, end), in code points, end exclusive.

    ``split`` gives the text between the matches and ``regexp_extract_all`` the matches, so the
    running sum of both lengths gives every offset.
    """
    regex = "r'" + rule.pattern.replace("'", r"\x27") + "'"
    span = "start: int, rank: int, kind: string, end: int"
    return F.expr(
        f"""case when text rlike {regex} then
              aggregate(
                arrays_zip(split(text, {regex}), regexp_extract_all(text, {regex}, 0), regexp_extract_all(text, {regex}, {rule.group})),
                struct(0 as at, cast(array() as array<struct<{span}>>) as found),
                -- m holds the text before a match, the match and its secret; after the last match only text is left
                (acc, m) -> struct(
                  acc.at + length(m.`0`) + coalesce(length(m.`1`), 0) as at,
                  case when length(m.`2`) >= {rule.min_chars} then array_append(acc.found, struct(
                    acc.at + length(m.`0`) as start, {rank} as rank, '{rule.kind}' as kind, acc.at + length(m.`0`) + length(m.`1`) as end))
                  else acc.found end as found),
                acc -> acc.found)
            else cast(array() as array<struct<{span}>>) end"""
    )


def scan_blobs(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Findings of each blob (``blob_id``, ``text``): ``found`` holds the spans, by start, then rule."""
    per_rule = [_spans(r, i) for i, r in enumerate(rules)]
    return blobs.select("blob_id", F.array_sort(F.flatten(F.array(*per_rule))).alias("found"))


def update_ledger(
    docs: DataFrame,
    text_col: str = "text",
    ledger: DataFrame | None = None,
    rules: tuple[SecretRule, ...] = RULES,
    rule_version: str = RULE_VERSION,
) -> DataFrame:
    """Ledger rows (``blob_id``, ``rule_version``, ``found``) for content not yet scanned.

    ``ledger`` holds earlier rows; blobs it lists under this rule version are not scanned again.
    Append the result to it. Each blob appears once, however many documents hold it.
    """
    blobs = docs.where(F.length(text_col) > 0).select(blob_id(F.col(text_col)).alias("blob_id"), F.col(text_col).alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == rule_version).select("blob_id")
        blobs = blobs.join(seen, "blob_id", "left_anti")
    return scan_blobs(blobs.dropDuplicates(["blob_id"]), rules).withColumn("rule_version", F.lit(rule_version))


def find_secrets(docs: DataFrame, text_col: str = "text", ledger: str | None = None) -> DataFrame:
    """``docs`` with a column ``secret_spans``: the findings of its text.

    Texts without findings, empty and null ones get an empty list; repeated rows stay repeated.
    A column ``secret_spans`` of the rows' own is replaced. ``ledger`` names a folder
    that keeps the findings for later calls: what it lists is not scanned again, the rest is added.
    """
    known = None
    if ledger is not None:
        spark = docs.sparkSession
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)  # makes a missing folder
        known = spark.read.schema(LEDGER).parquet(ledger)
    # Written, the findings are a small table: a blob that very many rows share is not one task's work.
    scanned = written(update_ledger(docs, text_col, known), "scanned_blobs")
    if ledger is not None:
        scanned.write.mode("append").parquet(ledger)
        # Calls that ran at the same time may have added the same blob.
        scanned = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION).dropDuplicates(["blob_id"])
    found = scanned.where(F.size("found") > 0).select("blob_id", F.col("found").alias("secret_spans"))
    found = found.withColumnRenamed("blob_id", "of_blob")
    rows = docs.drop("secret_spans")
    joined = rows.join(found, blob_id(rows[text_col]) == found["of_blob"], "left").select(rows["*"], "secret_spans")
    return joined.withColumn("secret_spans", F.coalesce("secret_spans", F.expr("array()").cast(found.schema["secret_spans"].dataType)))


def redact(text: str = "text", spans: str = "secret_spans", mask: str = "[secret]") -> Column:
    """The text with every found span replaced by ``mask``; overlapping spans share one mask."""
    return F.expr(
        f"""case when size({spans}) = 0 then {text} else
              aggregate({spans}, struct(0 as at, '' as out),
                (acc, s) -> case when s.start < acc.at
                  then struct(greatest(acc.at, s.end) as at, acc.out as out)
                  else struct(s.end as at, concat(acc.out, substring({text}, acc.at + 1, s.start - acc.at), '{mask}') as out) end,
                acc -> concat(acc.out, substring({text}, acc.at + 1))) end"""
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secret counts and spans of every document.

    The ledger lies in the shared checkpoint folder, so a later run over a grown table scans what is new.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    listed = F.expr("array_join(transform(secret_spans, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")
    rows = find_secrets(docs, ledger=job_dir(spark, "llm", "secret_ledger")).withColumn("spans", listed)
    count = lambda kind: F.expr(f"size(filter(secret_spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *(count(r.kind) for r in RULES), F.sha2("spans", 256).alias("base_sha256"), "spans")
