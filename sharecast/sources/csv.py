"""Reading comma-separated files with a header, values unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C

# Quotes inside a value are doubled, a value may hold line breaks, and white space belongs to it.
FORMAT = {
    "header": "true", "multiLine": "true", "lineSep": "\n", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, sep: str = ",", schema=None, trim_names: bool = False) -> DataFrame:
    """Read CSV files that all have the same header.

    Without a schema the types are inferred (one extra pass over the files); with one, nothing is
    inferred. ``trim_names`` removes the spaces that such files put before every header name after
    the first; two names that become equal are an error rather than a silent overwrite. A value may
    hold line breaks, so each file is read by one task.
    """
    reader = spark.read.options(**FORMAT).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if not trim_names:
        return df
    names = [c.strip() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"trimming the header names makes them collide: {names}")
    return df.toDF(*names)


def header_lines(spark: SparkSession, path: str) -> DataFrame:
    """(header, files): every different first line and the files that start with it."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at")
    )
    by_file = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return by_file.groupBy("header").agg(F.collect_list("file").alias("files"))


def csv_columns(spark: SparkSession, path: str, texts: Sequence[str], numbers: Sequence[str], sep: str = ",") -> DataFrame:
    """The named columns of all CSV files under ``path``, each file read by its own header.

    Header names count without surrounding white space or a leading byte-order mark, and files may
    order their columns differently. ``texts`` come unchanged, an empty one as null; ``numbers``
    become doubles, null where they are none. A file without one of the columns is an error. Files
    with the same header are read together, so there is one scan per different header.
    """
    wanted, parts = [*texts, *numbers], []
    for r in header_lines(spark, path).toLocalIterator():  # one row per different header
        names = [name.strip('\ufeff" \t\r') for name in r["header"].split(sep)]
        missing = [c for c in wanted if names.count(c) != 1]
        if missing:
            raise ValueError(f"{r['files'][0]} needs each of these columns once: {missing}")
        # Places keep names apart that differ only in case.
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.options(**FORMAT).option("sep", sep).schema(schema).csv([unquote(f) for f in r["files"]])
        at = {c: F.col(f"c{names.index(c)}") for c in wanted}
        parts.append(rows.select(*[F.nullif(at[c], F.lit("")).alias(c) for c in texts], *[at[c].try_cast("double").alias(c) for c in numbers]))
    if not parts:
        return spark.createDataFrame([], ", ".join([f"`{c}` string" for c in texts] + [f"`{c}` double" for c in numbers]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def article_csv(spark: SparkSession, path: str) -> DataFrame:
    """The analysis's columns of all article files under ``path``: url, the 36 features and shares."""
    return csv_columns(spark, path, [C.URL], [*C.FEATURES, C.TARGET])
