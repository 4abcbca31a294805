"""DuckDB reference queries for the jobs in ``datasets``."""

from reviewtone.plans.inputs_sql import (
    CLASSES,
    REVIEW_DOCUMENTS,
    SPLIT,
    SPLIT_BUCKET,
    label_sql,
)

RATING_LABEL_CODINGS = f"""
SELECT review_id, {label_sql("overall")} AS label, coalesce(label, 2) AS legacy_training_code,
       (CASE WHEN isnan(overall) OR overall > 3 THEN 1 WHEN overall < 3 THEN 0 ELSE 2 END)::DOUBLE AS legacy_stream_code
FROM reviews
"""

PREPARE_EXAMPLES = f"""
WITH {REVIEW_DOCUMENTS} SELECT review_id, review_text, overall, label FROM documents WHERE label IS NOT NULL
"""

SPLIT_BY_REVIEW_ID = (
    f"SELECT review_id, {SPLIT_BUCKET} AS split_bucket, {SPLIT} AS split FROM reviews"
)

SPLIT_CLASS_BALANCE = f"""
WITH {REVIEW_DOCUMENTS}, {CLASSES},
counts AS (
  SELECT split, label, count(id) AS examples
  FROM (SELECT unnest(['train', 'validation', 'test']) AS split, class AS label FROM classes)
  LEFT JOIN documents USING (split, label) GROUP BY ALL)
SELECT *, examples / nullif(sum(examples) OVER (PARTITION BY split), 0) AS share,
       examples > 0 AND row_number() OVER (PARTITION BY split ORDER BY examples DESC, label) = 1 AS is_majority
FROM counts
"""
