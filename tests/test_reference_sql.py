"""Each job against its reference SQL, on the sf0.01 tables and on the odd tables (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from sharecast.plans import articles, features, tiers
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "model_column_projection": (articles.model_column_projection, articles.PROJECTED_COLUMNS_SQL),
    "count_column_truncation": (articles.count_column_truncation, articles.TRUNCATED_COUNTS_SQL),
    "short_article_filter": (articles.short_article_filter, articles.SHORT_ARTICLES_SQL),
    "empty_article_guard": (articles.empty_article_guard, articles.GUARDED_BODIES_SQL),
    "channel_decode": (articles.channel_decode, articles.CHANNEL_DECODE_SQL),
    "weekday_decode": (articles.weekday_decode, articles.WEEKDAY_DECODE_SQL),
    "article_cleaning": (articles.article_cleaning, articles.CLEANED_ARTICLES_SQL),
    "table_shape_audit": (articles.table_shape_audit, articles.SHAPE_SQL),
    "shares_describe": (articles.shares_describe, articles.SHARES_DESCRIBE_SQL),
    "shares_exact_percentiles": (articles.shares_exact_percentiles, articles.SHARES_EXACT_PERCENTILES_SQL),
    "column_null_audit": (articles.column_null_audit, articles.NULL_COUNTS_SQL),
    "column_zero_audit": (articles.column_zero_audit, articles.ZERO_COUNTS_SQL),
    "short_content_audit": (articles.short_content_audit, articles.SHORT_CONTENT_SQL),
    "numeric_feature_profile": (articles.numeric_feature_profile, articles.NUMERIC_PROFILE_SQL),
    "duplicate_record_audit": (articles.duplicate_record_audit, articles.DUPLICATES_SQL),
    "flag_group_conflicts": (articles.flag_group_conflicts, articles.FLAG_CONFLICTS_SQL),
    "weekday_flag_consistency": (articles.weekday_flag_consistency, articles.WEEKDAY_CONSISTENCY_SQL),
    "article_current_upsert": (articles.article_current_upsert, articles.CURRENT_ARTICLES_SQL),
    "popularity_tier_labels": (tiers.popularity_tier_labels, tiers.TIER_LABELS_SQL),
    "tier_class_counts": (tiers.tier_class_counts, tiers.TIER_COUNTS_SQL),
    "tier_counts_by_channel": (tiers.tier_counts_by_channel, tiers.TIER_MIX_BY_CHANNEL_SQL),
    "majority_tier": (tiers.majority_tier, tiers.MAJORITY_TIER_SQL),
    "largest_tier_count": (tiers.largest_tier_count, tiers.LARGEST_TIER_SQL),
    "majority_tier_indicator": (tiers.majority_tier_indicator, tiers.MAJORITY_INDICATOR_SQL),
    "majority_baseline_scores": (tiers.majority_baseline_scores, tiers.MAJORITY_BASELINE_SQL),
    "constant_prediction": (tiers.constant_prediction, tiers.CONSTANT_PREDICTION_SQL),
    "keyed_train_test_split": (tiers.keyed_train_test_split, tiers.KEYED_SPLIT_SQL),
    "training_tier_cuts": (tiers.training_tier_cuts, tiers.DERIVED_TIER_CUTS_SQL),
    "numeric_feature_vectors": (features.numeric_feature_vectors, features.NUMERIC_VECTORS_SQL),
    "dummy_flag_vectors": (features.dummy_flag_vectors, features.FLAG_VECTORS_SQL),
    "numeric_standardization": (features.numeric_standardization, features.STANDARDIZATION_SQL),
    "category_indexing": (features.category_indexing, features.CATEGORY_INDEX_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    got = job(spark, base).collect()
    assert_same_rows(got, duck_rows(sql, base))
