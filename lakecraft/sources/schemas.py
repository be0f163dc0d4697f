"""Declared schemas of the raw feeds as DDL strings, so readers never need an inference pass."""

from __future__ import annotations

RAW_AD_EVENTS = (
    "ad_id string, campaignID string, event_type string, timestamp string, cost string, "
    "device_type string, car_name string, country string, source_file string, source_row bigint"
)

RAW_LOG_LINES = (
    "value string, source_file string, source_row bigint")

RAW_TRANSACTIONS = (
    "transaction_id bigint, first_name string, last_name string, car_name string, car_model string, "
    "country string, zip_code string, payment_method string, transaction_status string, amount double, "
    "car_model_year double, transaction_date string, source_file string, source_row bigint"
)

RAW_SOCIAL_POSTS = (
    "post_id string, timestamp string, action string, age_group string, gender string, location string, "
    "car_make string, car_model string, post_content string, "
    "engagement_metrics struct<likes: bigint, comments: bigint, shares: bigint>, "
    "source_file string, source_row bigint"
)

RAW_PASSENGERS = (
    "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, "
    "Parch int, Ticket string, Fare double, Cabin string, Embarked string, source_file string, source_row bigint"
)

LANDING_FILES = (
    "file_name string, arrived_at timestamp, size_bytes bigint")

SENTIMENT_LEXICON = (
    "word string, polarity int")

STOP_WORDS = (
    "word string")

# Raw table name -> declared schema.
RAW_SCHEMAS = {
    "ad_campaign_events": RAW_AD_EVENTS,
    "web_log_lines": RAW_LOG_LINES,
    "car_transactions": RAW_TRANSACTIONS,
    "social_feed": RAW_SOCIAL_POSTS,
    "passenger_list": RAW_PASSENGERS,
    "landing_files": LANDING_FILES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
}
