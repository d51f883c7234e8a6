"""Cleaning operators: projection, integer truncation, the guarded empty-article filter, de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.expressions import truncate_to_int


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def cast_to_int(df: DataFrame, cols: Sequence[str] = C.INT_COLUMNS) -> DataFrame:
    """Truncate the columns to int in place, in one projection; bad values become null."""
    return df.withColumns({c: truncate_to_int(c) for c in cols})


def guard_holds(df: DataFrame, col: str, trigger: int = 0) -> Column:
    """A scalar-subquery column: does any row have ``col == trigger``?

    Spark runs the one-row aggregate once per query and inlines its result, so the filter that
    uses it stays one lazy plan.
    """
    return F.coalesce(df.agg(F.bool_or(F.col(col) == F.lit(trigger))).scalar(), F.lit(False))


def guarded_filter(df: DataFrame, col: str, trigger: int = 0, above: int = 10) -> DataFrame:
    """If any row has ``col == trigger`` keep only rows with ``col > above``; otherwise keep all.

    When the guard fires, rows equal to ``above`` and null rows are dropped too.
    """
    fired = guard_holds(df, col, trigger)
    return df.where(~fired | (F.col(col) > F.lit(above)))


def clean_articles(records: DataFrame) -> DataFrame:
    """The cleaned modelling table.

    Keeps key, url, crawl time, the 36 features and the target; truncates the 28 count, flag
    and keyword columns to int; drops near-empty articles with the guarded filter; collapses
    rows repeated in every kept column (nulls and NaN compare equal).
    """
    typed = cast_to_int(project_columns(records, C.CLEAN_COLUMNS))
    return guarded_filter(typed, "n_tokens_content").dropDuplicates()


def no_nulls(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is null (NaN is not null).

    Written as one array test rather than one ``IS NOT NULL`` per column: with dozens of
    columns, per-column predicates make the optimizer's constraint inference grow very large.
    """
    cols = list(cols)
    packed = F.array(*[F.col(c).cast("double") for c in cols])
    return F.size(F.array_compact(packed)) == F.lit(len(cols))


def all_finite(cols: Sequence[str]) -> Column:
    """True when every one of ``cols`` is a number: not null, NaN or infinite."""
    packed = F.array(*[F.col(c).cast("double") for c in cols])
    return F.forall(packed, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null among ``cols`` (NaN is not null)."""
    return df.where(no_nulls(cols))
