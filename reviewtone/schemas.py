"""Schemas for reviews, topic messages and predictions."""

from typing import NamedTuple


class ReviewField(NamedTuple):
    """A review field's column name, JSON key and Spark type."""

    column: str
    key: str
    type: str


# The nine review fields, in the order they appear in exports and messages.
REVIEW_FIELDS = (
    ReviewField("reviewer_id", "reviewerID", "string"),
    ReviewField("asin", "asin", "string"),
    ReviewField("reviewer_name", "reviewerName", "string"),
    ReviewField("helpful", "helpful", "array<double>"),
    ReviewField("review_text", "reviewText", "string"),
    ReviewField("overall", "overall", "double"),
    ReviewField("summary", "summary", "string"),
    ReviewField("unix_review_time", "unixReviewTime", "bigint"),
    ReviewField("review_time", "reviewTime", "string"),
)
REVIEW_ID = ReviewField("review_id", "review_id", "bigint")
REVIEW_COLUMNS = tuple(field.column for field in REVIEW_FIELDS)
REVIEW_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in REVIEW_FIELDS)
REVIEW_JSON_SCHEMA = ", ".join(f"{field.key} {field.type}" for field in REVIEW_FIELDS)

# Message metadata: topic position and send time. Deliveries with the same message_id are duplicates.
ENVELOPE_COLUMNS = ("message_id", "topic_partition", "topic_offset", "sent_at")
ENVELOPE_SCHEMA = (
    "message_id bigint, topic_partition int, topic_offset bigint, sent_at timestamp"
)
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, payload binary"
REJECT_COLUMNS = (*ENVELOPE_COLUMNS, "payload", "reason")
REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"

# Maps the review columns included in a prediction record to their output names.
RECORD_COLUMN_MAPPING = {
    "reviewer_id": "reviewer_id",
    "asin": "product_id",
    "reviewer_name": "reviewer_name",
    "helpful": "helpfulness_votes",
    "review_text": "review_text",
    "overall": "rating",
    "summary": "review_summary",
}
RECORD_COLUMNS = (
    *RECORD_COLUMN_MAPPING.values(),
    "predicted_sentiment",
    "prediction_timestamp",
)
RECORD_SCHEMA_WITHOUT_TIMESTAMP = (
    "reviewer_id string, product_id string, reviewer_name string, helpfulness_votes array<double>, "
    "review_text string, rating double, review_summary string, predicted_sentiment double"
)
RECORD_SCHEMA = f"{RECORD_SCHEMA_WITHOUT_TIMESTAMP}, prediction_timestamp timestamp"

# English stop words are used when ``stop_words`` is null or the column is missing.
MODEL_SCHEMA = (
    "model_name string, saved_at timestamp, num_features int, reg_param double, elastic_net double, "
    "intercepts array<double>, idf array<double>, weights_negative array<double>, "
    "weights_neutral array<double>, weights_positive array<double>, stop_words array<string>"
)

# Input tables for the jobs in ``plans``, each stored as ``<name>.parquet`` in the data directory.
TABLE_SCHEMAS = {
    "reviews": f"review_id bigint, {REVIEW_SCHEMA}",
    "review_lines": "line_id bigint, file_name string, line_text string",
    "review_messages": MESSAGE_SCHEMA,
    "prediction_log": f"prediction_id bigint, batch_id bigint, {RECORD_SCHEMA}",
    "saved_models": MODEL_SCHEMA,
    "starter_examples": "review_text string, overall double",
    "lemma_forms": "word_form string, lemma string",
    "custom_stop_words": "word string",
}
