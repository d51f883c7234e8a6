"""Streams that share their output tables, and configuration tables that make no sense."""

from __future__ import annotations

import datetime as dt

import pytest

from sharecast.functions.categories import load_flag_groups, load_tiers
from sharecast.session import fresh_dir
from sharecast.streaming import current_upsert

RECORDS = "article_id long, url string, crawled_at timestamp, shares double"


def test_streams_with_separate_checkpoints_keep_each_others_rows(spark):
    landings = [fresh_dir(spark, "landing") for _ in range(2)]
    table, when = fresh_dir(spark, "current"), dt.datetime(2026, 1, 1)
    for day, landing in enumerate(landings):
        rows = [(i, f"http://a/{i}", when + dt.timedelta(days=day), 10.0 * day) for i in range(5)]
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.parquet(landing)
    schema, checkpoints = spark.createDataFrame([], RECORDS).schema, [fresh_dir(spark, "checkpoint") for _ in range(2)]
    for landing, checkpoint in [*zip(landings, checkpoints), (landings[0], checkpoints[0])]:  # the last finds nothing new
        current_upsert.run_current_upsert(spark, landing, schema, table, checkpoint)
    got = current_upsert.current_table(spark, table).collect()
    assert len(got) == 5 and all((r.n_records, r.shares, r.last_crawled_at.day) == (2, 10.0, 2) for r in got)


def test_meaningless_configuration_is_refused(spark):
    tiers = "tier_id int, tier_name string, lower_shares double, upper_shares double"
    with pytest.raises(ValueError, match="overlap"):
        load_tiers(spark.createDataFrame([(1, "low", None, 10.0), (2, "high", 9.0, None)], tiers))
    flags = "group_name string, position int, flag_column string, value string"
    with pytest.raises(ValueError, match="no flag column"):
        load_flag_groups(spark.createDataFrame([("weekday", 1, "shares", "monday")], flags))
