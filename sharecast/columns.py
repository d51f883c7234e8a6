"""Column roles of the article feature table.

The names are those of the news-popularity feature set; every list is in table order.
"""

from __future__ import annotations

# Text, link, media and keyword-count features, before the channel flags.
CONTENT_FEATURES = [
    "n_tokens_title",
    "n_tokens_content",
    "n_unique_tokens",
    "n_non_stop_words",
    "n_non_stop_unique_tokens",
    "num_hrefs",
    "num_imgs",
    "num_videos",
    "average_token_length",
    "num_keywords",
]

# One-hot news channel flags, in decoding order.
CHANNEL_FLAGS = [
    "data_channel_is_lifestyle",
    "data_channel_is_entertainment",
    "data_channel_is_bus",
    "data_channel_is_socmed",
    "data_channel_is_tech",
    "data_channel_is_world",
]

# Keyword share statistics: {min,max,avg} of the {worst,best,average} keyword.
KEYWORD_FEATURES = [
    "kw_min_min",
    "kw_max_min",
    "kw_avg_min",
    "kw_min_max",
    "kw_max_max",
    "kw_avg_max",
    "kw_min_avg",
    "kw_max_avg",
    "kw_avg_avg",
]

# One-hot publication weekday flags, Monday first.
WEEKDAY_FLAGS = [
    "weekday_is_monday",
    "weekday_is_tuesday",
    "weekday_is_wednesday",
    "weekday_is_thursday",
    "weekday_is_friday",
    "weekday_is_saturday",
    "weekday_is_sunday",
]

# Subjectivity and polarity of body and title.
SENTIMENT_FEATURES = [
    "global_subjectivity",
    "global_sentiment_polarity",
    "title_subjectivity",
    "title_sentiment_polarity",
]

TARGET = "shares"
KEY = "article_id"
URL = "url"
CRAWLED_AT = "crawled_at"

# The 36 model features in table order.
FEATURES = CONTENT_FEATURES + CHANNEL_FLAGS + KEYWORD_FEATURES + WEEKDAY_FLAGS + SENTIMENT_FEATURES

FLAGS = CHANNEL_FLAGS + WEEKDAY_FLAGS

# The 23 continuous features (flags left out), in table order.
NUMERIC_FEATURES = [c for c in FEATURES if c not in FLAGS]

# Counts, flags and keyword statistics that the analysis truncates to int.
INT_COLUMNS = [
    "n_tokens_title",
    "n_tokens_content",
    "num_hrefs",
    "num_imgs",
    "num_videos",
    "num_keywords",
] + CHANNEL_FLAGS + KEYWORD_FEATURES + WEEKDAY_FLAGS

# Columns where a zero signals missing content or a data problem.
ZERO_AUDIT_COLUMNS = [
    "n_tokens_title",
    "n_tokens_content",
    "n_non_stop_words",
    "num_keywords",
    "shares",
] + KEYWORD_FEATURES

# Counts that may never be negative in an incoming feature file.
COUNT_COLUMNS = [c for c in FEATURES if c.startswith("n_tokens_") or c.startswith("num_")]

# Every column of the crawl record table, in order.
RECORD_COLUMNS = [KEY, URL, CRAWLED_AT, "published_at", "timedelta"] + FEATURES + [TARGET]

# What the cleaned modelling table keeps.
CLEAN_COLUMNS = [KEY, URL, CRAWLED_AT] + FEATURES + [TARGET]

# The analysis projection: url, the 36 features and the target.
MODEL_COLUMNS = [URL] + FEATURES + [TARGET]

# Names an incoming feature file must carry in its header.
FEED_REQUIRED = [URL, "timedelta"] + FEATURES + [TARGET]

# Slot names of the two vector layouts.
DUMMY_LAYOUT = NUMERIC_FEATURES + FLAGS
INDEXED_LAYOUT = NUMERIC_FEATURES + ["data_channel", "weekday"]

CHANNEL_GROUP = "data_channel"
WEEKDAY_GROUP = "weekday"
