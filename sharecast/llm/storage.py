"""Tables that a job writes between its steps, under the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sharecast.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to a new shared folder and read them back.

    Later steps then start from files that every executor can read, so losing an executor costs
    a re-read instead of the whole computation.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
