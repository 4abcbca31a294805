"""DuckDB reference queries for the expected output of the jobs in ``streams`` once all input is consumed."""

from reviewtone.plans import reports_sql
from reviewtone.plans.inputs_sql import (
    PARSED_MESSAGES,
    RECORD_FIELDS,
    SCORED_MESSAGES,
    class_counts,
    label_sql,
    utc,
)
from reviewtone.schemas import REVIEW_COLUMNS

LIVE_SENTIMENT_COUNTS = reports_sql.OVERALL_SENTIMENT_REPORT

LIVE_DAILY_SENTIMENT = reports_sql.DAILY_SENTIMENT_REPORT

PARSE_REVIEW_MESSAGES = f"WITH {PARSED_MESSAGES} SELECT message_id, status, {', '.join(REVIEW_COLUMNS)} FROM parsed"

STREAM_REJECT_COUNTS = f"""
WITH {PARSED_MESSAGES}
SELECT sent_at::DATE AS day, status, count(*) AS deliveries,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM parsed GROUP BY ALL
"""

SCORE_STREAM_SAVED_MODEL = f"""
WITH {SCORED_MESSAGES}
SELECT message_id, {RECORD_FIELDS}, prediction AS predicted_sentiment
FROM usable JOIN (SELECT message_id, prediction FROM tuned) USING (message_id)
"""

STREAM_FAN_OUT = f"""
SELECT unnest(['store', 'preview']) AS sink, predicted_sentiment, count(*) AS records,
       count(DISTINCT message_id) AS messages
FROM ({SCORE_STREAM_SAVED_MODEL}) GROUP BY predicted_sentiment
"""

STREAM_STORE_EACH_MESSAGE_ONCE = f"""
WITH {SCORED_MESSAGES}
SELECT message_id, topic_partition, topic_offset, reviewer_id, asin AS product_id, prediction AS predicted_sentiment
FROM tuned
"""

STREAM_MODEL_ROLLOVER = f"""
WITH {SCORED_MESSAGES},
starts AS (SELECT {utc("saved_at")} AS start, min(model_name) AS model_name FROM saved_models GROUP BY 1),
assigned AS (SELECT message_id, sent_at, model_name FROM usable ASOF LEFT JOIN starts ON sent_at >= start)
SELECT assigned.*, prediction AS predicted_sentiment FROM assigned LEFT JOIN scores USING (message_id, model_name)
"""

STREAM_UPSERT_LATEST_PREDICTION = f"""
WITH {SCORED_MESSAGES}
SELECT reviewer_id, asin AS product_id, message_id, sent_at, overall AS rating, prediction AS predicted_sentiment
FROM tuned WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin ORDER BY sent_at DESC, message_id DESC) = 1
"""

LIVE_RECENT_PREDICTIONS = f"""
WITH {SCORED_MESSAGES}
SELECT prediction AS predicted_sentiment,
       row_number() OVER (PARTITION BY prediction ORDER BY sent_at DESC, message_id DESC)::INTEGER AS rank,
       message_id, sent_at, reviewer_id, asin AS product_id, overall AS rating, review_text
FROM tuned QUALIFY rank <= 20
"""

STREAM_PRODUCT_WINDOWS = f"""
WITH {SCORED_MESSAGES},
windowed AS (
  SELECT asin AS product_id, time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
         prediction
  FROM tuned WHERE asin IS NOT NULL)
SELECT product_id, window_start, {class_counts("prediction")}, negative / count(*) AS negative_share
FROM windowed GROUP BY 1, 2
"""

STREAM_SHADOW_MODELS = f"""
WITH {SCORED_MESSAGES}
SELECT model_name, sent_at::DATE AS day, count(*) AS messages, count(overall) AS rated,
       count(*) FILTER (prediction = {label_sql("overall")}) AS correct, correct / nullif(rated, 0) AS accuracy,
       count(*) FILTER (prediction = chosen) AS same_as_tuned
FROM scores JOIN (SELECT id, prediction AS chosen FROM tuned) USING (id) GROUP BY 1, 2
"""

STREAM_TO_DASHBOARD_FEEDS = f"""
WITH {SCORED_MESSAGES},
records AS (SELECT sent_at, prediction FROM usable JOIN (SELECT message_id, prediction FROM tuned) USING (message_id)),
per_class AS (
  SELECT unnest(['sentiment-data', 'overall-sentiment']) AS feed, prediction, count(*) AS count,
         row_number() OVER (ORDER BY prediction) AS place
  FROM records GROUP BY prediction),
per_day AS (SELECT strftime(sent_at, '%Y-%m-%d') AS date, {class_counts("prediction")} FROM records GROUP BY 1)
SELECT feed, prediction AS predicted_sentiment, NULL::VARCHAR AS date,
       IF(feed = 'sentiment-data', NULL, place)::INTEGER AS position, count,
       NULL::BIGINT AS negative, NULL::BIGINT AS neutral, NULL::BIGINT AS positive
FROM per_class
UNION ALL
SELECT 'sentiment-by-date', NULL, date, row_number() OVER (ORDER BY date)::INTEGER, NULL, negative, neutral, positive
FROM per_day
"""
