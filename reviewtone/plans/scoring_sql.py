"""DuckDB reference queries for the expected output of the jobs in ``scoring``."""

from reviewtone.plans.inputs_sql import (
    CLASSES,
    RECORD_FIELDS,
    REVIEW_TIME,
    SCORED_REVIEWS,
    WORDS,
    class_counts,
)

SCORE_REVIEWS_BATCH = f"""
WITH {SCORED_REVIEWS}
SELECT review_id, m0 AS margin_negative, m1 AS margin_neutral, m2 AS margin_positive,
       exp(m0 - top) * confidence AS p_negative, exp(m1 - top) * confidence AS p_neutral,
       exp(m2 - top) * confidence AS p_positive, prediction
FROM tuned
"""

EXPORT_MLLIB_MODEL = f"SELECT review_id, p_negative, p_neutral, p_positive, prediction FROM ({SCORE_REVIEWS_BATCH})"

BACKFILL_PREDICTION_RECORDS = f"""
WITH {SCORED_REVIEWS}
SELECT review_id, {RECORD_FIELDS}, prediction AS predicted_sentiment, {REVIEW_TIME} AS prediction_timestamp FROM tuned
"""

MONTHLY_SENTIMENT_BY_REVIEW_TIME = f"""
WITH {SCORED_REVIEWS}
SELECT strftime({REVIEW_TIME}, '%Y-%m') AS month, {class_counts("prediction")},
       avg(overall) FILTER (isfinite(overall)) AS mean_rating
FROM tuned GROUP BY ALL
"""

COMPARE_SAVED_MODELS = f"""
WITH {SCORED_REVIEWS},
measured AS (
  SELECT model_name, count(label) FILTER (split = 'validation') AS validation_examples,
         count(*) FILTER (split = 'validation' AND prediction = label) AS correct,
         avg((prediction = label)::INTEGER) FILTER (split = 'test') AS on_test
  FROM (SELECT model_name FROM saved_models) LEFT JOIN scores USING (model_name) GROUP BY ALL)
SELECT model_name, validation_examples, correct, correct / nullif(validation_examples, 0) AS validation_accuracy,
       row_number() OVER (ORDER BY correct DESC, model_name)::INTEGER AS rank,
       IF(rank = 1, on_test, NULL) AS test_accuracy
FROM measured
"""

CLASS_PRECISION_RECALL = f"""
WITH {SCORED_REVIEWS}, {CLASSES}
SELECT model_name, class AS label, count(*) FILTER (scores.label = class) AS actual,
       count(scores.label) FILTER (prediction = class) AS predicted,
       count(*) FILTER (scores.label = class AND prediction = class) AS correct,
       correct / nullif(predicted, 0) AS precision, correct / nullif(actual, 0) AS recall,
       2 * correct / nullif(actual + predicted, 0) AS f1
FROM (SELECT model_name, class FROM saved_models, classes) LEFT JOIN scores USING (model_name)
GROUP BY model_name, class
"""

CONFIDENCE_CALIBRATION = f"""
WITH {SCORED_REVIEWS},
bins AS (
  SELECT least(floor(confidence * 10), 9)::INTEGER AS bin, count(*) AS examples, avg(confidence) AS mean_confidence,
         count(*) FILTER (prediction = label) AS correct
  FROM tuned WHERE label IS NOT NULL GROUP BY ALL)
SELECT bin, examples, mean_confidence, correct / examples AS accuracy,
       sum(examples) OVER higher / sum(examples) OVER () AS coverage_from_bin,
       sum(correct) OVER higher / sum(examples) OVER higher AS accuracy_from_bin
FROM bins WINDOW higher AS (ORDER BY bin DESC)
"""

NEGATION_ACCURACY = f"""
WITH {SCORED_REVIEWS}
SELECT label,
       len(list_filter({WORDS}, lambda word: regexp_full_match(word, '(?s)no|nor|not|cannot|.*n''t'))) > 0
         AS has_negation,
       count(*) AS examples, count(*) FILTER (prediction = label) AS correct, correct / examples AS accuracy
FROM tuned WHERE label IS NOT NULL GROUP BY 1, 2
"""

MODEL_TOP_TERMS = f"""
WITH {SCORED_REVIEWS}, {CLASSES},
strongest AS (
  SELECT class AS label, bucket, effects.effect[class::INTEGER + 1] AS strength,
         row_number() OVER (PARTITION BY class ORDER BY strength DESC, bucket)::INTEGER AS rank
  FROM effects, classes WHERE model_name = 'tuned' QUALIFY rank <= 20),
wording AS (
  SELECT bucket, first(term ORDER BY uses DESC, term) AS top_term, count(*) AS terms
  FROM (SELECT term, count(*) AS uses FROM occurrences GROUP BY ALL) JOIN term_effects USING (term)
  WHERE model_name = 'tuned' GROUP BY ALL)
SELECT label, rank, bucket, strength AS effect, top_term, coalesce(terms, 0) AS distinct_terms
FROM strongest LEFT JOIN wording USING (bucket)
"""

EXPLAIN_PREDICTIONS = f"""
WITH {SCORED_REVIEWS},
contributions AS (
  SELECT review_id, prediction, term, repeats * effect[prediction::INTEGER + 1] AS contribution
  FROM (SELECT id, term, count(*) AS repeats FROM occurrences WHERE term != '' GROUP BY ALL)
  JOIN tuned USING (id) JOIN term_effects USING (model_name, term))
SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY contribution DESC, term)::INTEGER AS rank,
       prediction, term, contribution
FROM contributions WHERE contribution > 0 QUALIFY rank <= 3
"""
