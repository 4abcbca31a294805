"""DuckDB SQL equivalents of the jobs in ``text``."""

from reviewtone.plans.inputs_sql import (
    BUCKET_COUNTS,
    OCCURRENCES,
    PARSED_MESSAGES,
    REVIEW_DOCUMENTS,
    TERM_HASHES,
    TERMS,
    WORDS,
    bucket_sql,
)

TOKENIZE_REVIEWS = (
    f"SELECT review_id, {WORDS} AS words FROM reviews WHERE review_text IS NOT NULL"
)

REMOVE_STOP_WORDS = (
    f"SELECT review_id, {TERMS} AS terms FROM reviews WHERE review_text IS NOT NULL"
)

REMOVE_CUSTOM_STOP_WORDS = f"""
SELECT review_id, list_filter(words, lambda token: NOT list_contains(listed, token)) AS terms,
       (len(words) - len(terms))::INTEGER AS removed
FROM (SELECT *, (SELECT coalesce(list(lower(word)), []) FROM custom_stop_words WHERE word IS NOT NULL) AS listed
      FROM ({TOKENIZE_REVIEWS}))
"""

LEMMATIZE_TOKENS = f"""
WITH tokenized AS ({TOKENIZE_REVIEWS}),
positions AS (SELECT review_id, unnest(words) AS word_form, generate_subscripts(words, 1) AS place FROM tokenized),
rewritten AS (
  SELECT review_id, list(coalesce(lemma, word_form) ORDER BY place) AS lemmas,
         count(*) FILTER (lemma != word_form) AS changed
  FROM positions LEFT JOIN (SELECT word_form, min(lemma) AS lemma FROM lemma_forms GROUP BY ALL) USING (word_form)
  GROUP BY ALL)
SELECT review_id, coalesce(lemmas, []) AS lemmas, coalesce(changed, 0)::INTEGER AS changed
FROM tokenized LEFT JOIN rewritten USING (review_id)
"""

HASHED_TERM_COUNTS = f"""
WITH {REVIEW_DOCUMENTS}, {BUCKET_COUNTS} SELECT id AS review_id, bucket, term_count FROM bucket_counts
"""

FIT_IDF_WEIGHTS = f"""
WITH {REVIEW_DOCUMENTS}, {BUCKET_COUNTS},
frequencies AS (
  SELECT range::INTEGER AS bucket, count(id) AS doc_freq, (SELECT count(*) FROM documents) AS documents
  FROM range(10000) LEFT JOIN bucket_counts ON bucket = range GROUP BY range)
SELECT *, ln((documents + 1) / (doc_freq + 1)) AS idf FROM frequencies
"""

TFIDF_FEATURES = f"""
WITH {REVIEW_DOCUMENTS}, {BUCKET_COUNTS},
train AS (SELECT id FROM documents WHERE split = 'train' AND label IS NOT NULL),
frequencies AS (SELECT bucket, count(*) AS doc_freq FROM bucket_counts JOIN train USING (id) GROUP BY ALL)
SELECT id AS review_id, bucket,
       term_count * ln(((SELECT count(*) FROM train) + 1) / (coalesce(doc_freq, 0) + 1)) AS weight
FROM bucket_counts LEFT JOIN frequencies USING (bucket)
"""

HASH_COLLISIONS_BY_WIDTH = f"""
WITH {REVIEW_DOCUMENTS}, {OCCURRENCES}, {TERM_HASHES},
widths AS (SELECT unnest([1000, 5000, 10000]) AS num_features),
loads AS (
  SELECT num_features, {bucket_sql("num_features")}, count(hash) AS terms
  FROM widths LEFT JOIN hashes ON true GROUP BY ALL)
SELECT num_features, sum(terms)::BIGINT AS vocabulary, count(*) FILTER (terms > 0) AS used_buckets,
       sum(IF(terms > 1, terms, 0))::BIGINT AS colliding_terms, max(terms) AS largest_bucket
FROM loads GROUP BY ALL
"""

TOP_TERMS_BY_LABEL = f"""
WITH {REVIEW_DOCUMENTS}, {OCCURRENCES},
held AS (
  SELECT label, term, count(DISTINCT id) AS in_label FROM occurrences JOIN documents USING (id)
  WHERE term != '' AND label IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT *, (sum(in_label) OVER (PARTITION BY term) - in_label)::BIGINT AS elsewhere,
         (in_label + 1) / (elsewhere + 1) AS ratio
  FROM held)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY ratio DESC, in_label DESC, term)::INTEGER AS rank,
       term, in_label, elsewhere, ratio
FROM compared QUALIFY rank <= 25
"""

WEEKLY_FEATURE_DRIFT = f"""
WITH {PARSED_MESSAGES},
documents AS (
  SELECT date_trunc('week', sent_at)::DATE AS id, review_text FROM messages
  UNION ALL SELECT NULL, review_text FROM reviews WHERE review_text IS NOT NULL),
{BUCKET_COUNTS},
weeks AS (SELECT id, count(*) AS messages FROM documents WHERE id IS NOT NULL GROUP BY ALL),
novelty AS (
  SELECT id, count(*) AS term_count,
         avg((term NOT IN (SELECT term FROM occurrences WHERE id IS NULL))::INTEGER) AS unseen_share
  FROM occurrences GROUP BY id),
shares AS (SELECT id, bucket, term_count / sum(term_count) OVER (PARTITION BY id) AS share FROM bucket_counts),
differences AS (
  SELECT id, bucket, abs(sum(share)) AS difference
  FROM (SELECT * FROM shares UNION ALL SELECT weeks.id, bucket, -share FROM weeks JOIN shares ON shares.id IS NULL)
  GROUP BY ALL)
SELECT id AS week_start, messages, coalesce(term_count, 0) AS term_count, unseen_share,
       IF(term_count > 0 AND EXISTS (FROM shares WHERE id IS NULL), total / 2, NULL) AS distance
FROM weeks LEFT JOIN novelty USING (id)
LEFT JOIN (SELECT id, fsum(difference) AS total FROM differences GROUP BY id) USING (id)
"""
