"""DuckDB reference queries for the jobs in ``ingest``."""

from reviewtone.plans.inputs_sql import PARSED_LINES, REVIEW_TIME
from reviewtone.schemas import REVIEW_COLUMNS, REVIEW_FIELDS

LOAD_REVIEW_FILES = f"""
WITH {PARSED_LINES} SELECT line_id, problem IS NULL AS loaded, {", ".join(REVIEW_COLUMNS)} FROM parsed
"""

INFER_REVIEW_SCHEMA = f"""
WITH {PARSED_LINES},
members AS (
  SELECT member.key AS field_name,
         CASE WHEN member.type NOT IN ('BIGINT', 'UBIGINT') THEN nullif(member.type, 'NULL')
              WHEN try_cast(member.value AS BIGINT) IS NULL THEN 'DOUBLE' ELSE 'BIGINT' END AS kind
  FROM parsed, json_each(object) AS member)
SELECT field_name,
       CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint' WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS inferred_type,
       count(*) AS lines, count(*) - count(kind) AS null_values, count(*) FILTER (kind = 'VARCHAR') AS string_values,
       field_name IN {tuple(field.key for field in REVIEW_FIELDS)} AS declared
FROM members GROUP BY field_name
"""

VALIDATE_REVIEW_FIELDS = f"""
SELECT review_id, 'no_text' AS problem FROM reviews WHERE review_text IS NULL
UNION ALL SELECT review_id, 'no_rating' FROM reviews WHERE overall IS NULL OR isnan(overall)
UNION ALL SELECT review_id, 'rating_range' FROM reviews WHERE NOT isnan(overall) AND (overall < 1 OR overall > 5)
UNION ALL SELECT review_id, 'no_reviewer' FROM reviews WHERE reviewer_id IS NULL OR reviewer_id = ''
UNION ALL SELECT review_id, 'no_product' FROM reviews WHERE asin IS NULL OR asin = ''
UNION ALL SELECT review_id, 'bad_votes' FROM reviews
  WHERE (len(helpful) = 2 AND isfinite(helpful[2]) AND helpful[1] >= 0 AND helpful[1] <= helpful[2]) IS NOT TRUE
UNION ALL SELECT review_id, 'bad_time' FROM reviews WHERE {REVIEW_TIME} IS NULL
UNION ALL SELECT review_id, 'date_mismatch' FROM reviews
  WHERE {REVIEW_TIME} IS NOT NULL AND review_time IS DISTINCT FROM strftime({REVIEW_TIME}, '%m %-d, %Y')
"""

TOPIC_OFFSET_GAPS = """
SELECT topic_partition, previous + 1 AS first_missing, topic_offset - 1 AS last_missing,
       topic_offset - previous - 1 AS missing
FROM (SELECT *, lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS previous
      FROM review_messages)
WHERE topic_offset - previous > 1
"""
