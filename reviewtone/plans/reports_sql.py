"""DuckDB reference queries for the expected output of the jobs in ``reports``."""

from reviewtone.plans.inputs_sql import (
    CLASSES,
    SCORING_DATE,
    SCORING_DAY,
    class_counts,
    label_sql,
    utc,
)

_CLASS_COUNTS = class_counts("predicted_sentiment")
_RATED = f"rated AS (SELECT *, {label_sql('rating')} AS label FROM prediction_log WHERE label IS NOT NULL)"

OVERALL_SENTIMENT_REPORT = """
SELECT predicted_sentiment, count(*) AS count FROM prediction_log GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

DAILY_SENTIMENT_REPORT = f"""
SELECT {SCORING_DATE} AS date, {_CLASS_COUNTS} FROM prediction_log GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

PUBLISH_DASHBOARD_FEEDS = f"""
SELECT unnest(['sentiment-data', 'overall-sentiment']) AS feed,
       replace(to_json(coalesce(list(entry ORDER BY _id NULLS FIRST), [])), 'NaN', '"NaN"') AS body
FROM ({OVERALL_SENTIMENT_REPORT}) AS entry(_id, count)
UNION ALL
SELECT 'sentiment-by-date', to_json(coalesce(list(entry ORDER BY date NULLS FIRST), []))::VARCHAR
FROM ({DAILY_SENTIMENT_REPORT}) AS entry
"""

SENTIMENT_SHARE = """
SELECT CASE predicted_sentiment WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' ELSE 'Positive' END AS sentiment,
       count(*) AS count, count(*) / (SELECT count(*) FROM prediction_log) AS share,
       count(*) FILTER ((predicted_sentiment IN (0, 1, 2)) IS NOT TRUE) AS unknown_codes
FROM prediction_log GROUP BY 1
"""

DAILY_CLASS_COUNTS = f"""
SELECT {SCORING_DATE} AS date, predicted_sentiment, count(*) AS count FROM prediction_log GROUP BY ALL
"""

DAILY_CLASS_LISTS = f"""
WITH lists AS (
  SELECT date, list(struct_pack(sentiment := predicted_sentiment, count)
                    ORDER BY predicted_sentiment NULLS FIRST) AS sentiments
  FROM ({DAILY_CLASS_COUNTS}) GROUP BY date)
SELECT lists.*, negative, neutral, positive
FROM lists JOIN ({DAILY_SENTIMENT_REPORT}) AS totals ON lists.date IS NOT DISTINCT FROM totals.date
"""

ROLLING_SENTIMENT_TREND = f"""
WITH used AS (
  SELECT {SCORING_DAY} AS scored, predicted_sentiment = 0 AS is_negative FROM prediction_log
  WHERE predicted_sentiment IN (0, 1, 2)),
calendar AS (SELECT unnest(generate_series(min(scored), max(scored), INTERVAL 1 DAY))::DATE AS day FROM used)
SELECT day, count(*) FILTER (scored = day) AS predictions, count(*) FILTER (scored = day AND is_negative) AS negative,
       count(scored) AS predictions_7d, avg(is_negative::INTEGER) AS negative_share_7d
FROM calendar LEFT JOIN used ON scored BETWEEN day - 6 AND day GROUP BY day
"""

RECENT_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY log.prediction_timestamp DESC NULLS LAST, prediction_id DESC)::INTEGER AS rank,
       * EXCLUDE (batch_id) REPLACE ({utc("prediction_timestamp")} AS prediction_timestamp)
FROM prediction_log AS log ORDER BY rank LIMIT 20
"""

MICRO_BATCH_SUMMARY = f"""
SELECT batch_id, count(*) OVER batch AS records, {utc("min(prediction_timestamp) OVER batch")} AS scored_at,
       prediction_id AS sample_prediction_id, reviewer_id AS sample_reviewer_id, predicted_sentiment AS sample_sentiment
FROM prediction_log WINDOW batch AS (PARTITION BY batch_id) QUALIFY prediction_id = min(prediction_id) OVER batch
"""

PRODUCT_SENTIMENT_SUMMARY = f"""
SELECT product_id, count(*) AS predictions, {_CLASS_COUNTS}, count(DISTINCT reviewer_id) AS reviewers,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating,
       avg(predicted_sentiment - 1) FILTER (predicted_sentiment IN (0, 1, 2)) AS net_sentiment
FROM prediction_log GROUP BY ALL
"""

MOST_HELPFUL_COMPLAINTS = """
WITH complaints AS (
  SELECT *, IF(isfinite(helpfulness_votes[1]) AND helpfulness_votes[1] > 0, helpfulness_votes[1], 0) AS helpful_votes
  FROM prediction_log WHERE predicted_sentiment = 0 AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, reviewer_id, review_text
                             ORDER BY helpful_votes DESC, prediction_id) = 1)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY helpful_votes DESC, prediction_id)::INTEGER AS rank,
       prediction_id, reviewer_id, helpful_votes, review_text
FROM complaints QUALIFY rank <= 3
"""

LOGGED_ACCURACY_BY_DAY = f"""
WITH {_RATED},
per_label AS (
  SELECT {SCORING_DAY} AS day, label, count(*) AS records, count(*) FILTER (predicted_sentiment = label) AS hits
  FROM rated GROUP BY ALL)
SELECT day, sum(records)::BIGINT AS rated, sum(hits)::BIGINT AS correct, sum(hits) / sum(records) AS accuracy,
       max(records) / sum(records) AS majority_share
FROM per_label GROUP BY day
"""

CONFUSION_MATRIX = f"""
WITH {_RATED}, {CLASSES},
pairs AS (
  SELECT label, predicted_sentiment, count(prediction_id) AS predictions
  FROM (SELECT class AS label, unnest([0, 1, 2])::DOUBLE AS predicted_sentiment FROM classes)
  LEFT JOIN rated USING (label, predicted_sentiment) GROUP BY ALL)
SELECT *, predictions / nullif(sum(predictions) OVER (PARTITION BY label), 0) AS share_of_label FROM pairs
"""
