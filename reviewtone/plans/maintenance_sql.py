"""DuckDB reference queries for the jobs in ``maintenance``."""

from reviewtone.plans.inputs_sql import (
    PARSED_MESSAGES,
    SCORED_MESSAGES,
    SCORES,
    SCORING_DATE,
    SCORING_DAY,
    class_counts,
    label_sql,
    utc,
)
from reviewtone.schemas import RECORD_COLUMNS

EXPORT_PREDICTIONS_BY_DAY = f"""
SELECT prediction_id, {SCORING_DATE} AS date,
       CASE predicted_sentiment WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive' END AS sentiment,
       * EXCLUDE (prediction_id, batch_id) REPLACE ({utc("prediction_timestamp")} AS prediction_timestamp)
FROM prediction_log
"""

COMPACT_PREDICTION_LOG = f"""
SELECT min(prediction_id) AS prediction_id, batch_id, predicted_sentiment, count(*) AS copies
FROM prediction_log GROUP BY batch_id, {", ".join(RECORD_COLUMNS)}
"""

REPAIR_SWAPPED_CLASS_CODES = f"""
WITH votes AS (
  SELECT *, {label_sql("rating")} AS label,
         IF(label IN (1, 2) AND predicted_sentiment IN (1, 2), IF(label = predicted_sentiment, -1, 1), 0) AS vote
  FROM prediction_log)
SELECT prediction_id,
       prediction_timestamp IS NOT NULL AND sum(vote) OVER (PARTITION BY {SCORING_DAY}) > 0 AS day_swapped,
       predicted_sentiment AS old_code, IF(day_swapped AND old_code IN (1, 2), 3 - old_code, old_code) AS new_code
FROM votes
"""

RESCORE_PREDICTION_LOG = f"""
WITH documents AS (SELECT prediction_id AS id, review_text FROM prediction_log WHERE review_text IS NOT NULL), {SCORES}
SELECT prediction_id, predicted_sentiment AS old_code, coalesce(prediction, old_code) AS new_code,
       old_code IS DISTINCT FROM new_code AS changed
FROM prediction_log LEFT JOIN tuned ON id = prediction_id
"""

SCORE_MISSED_MESSAGES = f"""
WITH {SCORED_MESSAGES}
SELECT message_id, sent_at, reviewer_id, asin AS product_id, prediction AS predicted_sentiment
FROM tuned ANTI JOIN prediction_log AS log
  ON log.review_text = tuned.review_text AND log.reviewer_id IS NOT DISTINCT FROM tuned.reviewer_id
     AND log.product_id IS NOT DISTINCT FROM tuned.asin
"""

MERGE_ARCHIVE_INTO_REVIEWS = f"""
WITH {PARSED_MESSAGES},
candidates AS (
  SELECT *, true AS from_corpus, review_id AS source_id FROM reviews
  UNION ALL BY NAME SELECT *, false AS from_corpus, message_id AS source_id FROM messages)
SELECT reviewer_id, asin,
       CASE WHEN from_corpus THEN 'kept'
            WHEN bool_or(from_corpus) OVER pair THEN 'updated' ELSE 'inserted' END AS action,
       source_id, review_text, overall, unix_review_time
FROM candidates WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
WINDOW pair AS (PARTITION BY reviewer_id, asin)
QUALIFY row_number() OVER (pair ORDER BY unix_review_time DESC NULLS LAST, from_corpus DESC, source_id DESC) = 1
"""

REFRESH_DAILY_REPORT = f"""
SELECT {SCORING_DATE} AS date, {class_counts("predicted_sentiment")},
       count(*) - negative - neutral - positive AS other, max(prediction_id) AS last_prediction_id
FROM prediction_log GROUP BY 1
"""
