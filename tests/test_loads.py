"""Files and loads that arrive one after the other: nothing is lost, and nothing counts twice."""

from __future__ import annotations

import csv
import datetime as dt
import random

import pytest

from sharecast import columns as C
from sharecast.functions.categories import Tier
from sharecast.plans import articles
from sharecast.session import fresh_dir
from sharecast.sources.csv import article_csv, csv_columns
from sharecast.streaming import tier_milestones
from tests.planted import planted_articles, write_articles

NOW = dt.datetime(2026, 1, 1)


def test_csv_columns_are_found_by_each_files_own_header(spark, tmp_path):
    odd = ["plain", "a,b", 'say "hi"', "two\nlines", "cr\r\nlf", "  spaced ", "Ünï", ""]
    files = {"a.csv": ["url", " x", " extra", " y"], "b.csv": ["﻿y", " url", "x "], "c d.csv": ["url", " x", " extra", " y"]}
    expected = []
    for place, (name, header) in enumerate(files.items()):
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(header)
            for i, url in enumerate(odd):
                values = {"url": url, "x": ["", "NaN", "-1.5e3"][i % 3], "y": str(10 * place + i), "extra": "n/a"}
                writer.writerow([values[c.strip("﻿ ")] for c in header])
                expected.append((url or None, {"": "None", "NaN": "nan", "-1.5e3": "-1500.0"}[values["x"]], float(values["y"])))
    got = csv_columns(spark, str(tmp_path), ["url"], ["x", "y"])
    assert got.columns == ["url", "x", "y"]
    assert sorted(((r.url, str(r.x), r.y) for r in got.collect()), key=lambda r: r[2]) == sorted(expected, key=lambda r: r[2])
    with pytest.raises(ValueError, match="extra"):
        csv_columns(spark, str(tmp_path), ["url", "extra"], [])


def test_article_files_without_rows_give_none(spark, tmp_path):
    (tmp_path / "a.csv").write_text(", ".join([C.URL, *reversed(C.FEATURES), C.TARGET]) + "\n")
    assert article_csv(spark, str(tmp_path)).columns == C.MODEL_COLUMNS and article_csv(spark, str(tmp_path)).isEmpty()


def test_a_second_load_adds_to_the_current_articles(spark, tmp_path):
    rows, table = planted_articles(400), fresh_dir(spark, "current")
    even = rows[C.KEY] % 2 == 0
    folders = [write_articles(spark, part, tmp_path / name) for name, part in (("even", rows[even]), ("odd", rows[~even]))]
    whole = write_articles(spark, rows, tmp_path / "whole")
    for folder in [*folders, folders[0]]:  # the last load is a repeat
        got = articles.article_current_upsert(spark, folder, table)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, articles.article_current_upsert(spark, whole).collect()))


def _feature_file(urls: list[str], seed: int = 0) -> list[str]:
    """A made-up feature file whose columns are in an order of their own; one of its lines is bad."""
    names = random.Random(seed).sample(C.FEED_REQUIRED, len(C.FEED_REQUIRED))
    line = lambda url: ", ".join(url if c == C.URL else str(C.FEED_REQUIRED.index(c)) for c in names)
    return [", ".join(names), *map(line, urls), "cut, off"]


def test_milestones_do_not_depend_on_the_order_of_crawls(spark):
    tiers = [Tier(1, "low", None, 10.0), Tier(2, "middle", 10.0, 20.0), Tier(3, "high", 20.0, None)]
    day = lambda n: NOW + dt.timedelta(days=n)
    crawls = [(1, day(3), 25.0), (1, day(1), 5.0), (1, day(2), 12.0), (1, day(2), 12.0), (2, day(5), 9.0), (2, day(4), None), (2, day(1), float("nan")), (1, day(9), 1.0)]
    expected = [(1, 1, "low", day(1)), (1, 2, "middle", day(2)), (1, 3, "high", day(3)), (2, 1, "low", day(5))]
    schema = spark.createDataFrame([], "article_id long, crawled_at timestamp, shares double").schema
    for order in (crawls, crawls[::-1]):
        landing, table, checkpoint = (fresh_dir(spark, "crawls") for _ in range(3))
        for start in range(0, len(order), 3):
            spark.createDataFrame(order[start : start + 3], schema).coalesce(1).write.mode("append").parquet(landing)
            tier_milestones.run_tier_milestones(spark, landing, schema, tiers, table, checkpoint)
        assert sorted(map(tuple, tier_milestones.milestones(spark, table).collect())) == expected
