"""DuckDB SQL expressions and CTEs shared by the ``*_sql`` modules.

These are implemented independently of the Spark code, including the hash function, so the two can be cross-checked.
"""

from reviewtone.functions.text import ENGLISH_STOP_WORDS
from reviewtone.schemas import REVIEW_FIELDS


def label_sql(rating: str) -> str:
    """Return SQL that maps a star rating to its class label."""
    when_clauses = (
        f"WHEN {rating} < 3 THEN 0 WHEN {rating} = 3 THEN 1 WHEN {rating} > 3 THEN 2"
    )
    return f"(CASE WHEN isnan({rating}) THEN NULL {when_clauses} END)::DOUBLE"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def class_counts(class_col: str) -> str:
    """Return SQL for the ``negative``, ``neutral`` and ``positive`` count aggregates."""
    names = ("negative", "neutral", "positive")
    return ", ".join(
        f"count(*) FILTER ({class_col} = {code}) AS {name}"
        for code, name in enumerate(names)
    )


SPLIT_BUCKET = (
    "(('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 100)::INTEGER"
)
SPLIT = f"CASE WHEN {SPLIT_BUCKET} < 80 THEN 'train' WHEN {SPLIT_BUCKET} < 90 THEN 'validation' ELSE 'test' END"
REVIEW_TIME = "make_timestamp(IF(unix_review_time BETWEEN 0 AND 253402300799, unix_review_time, NULL) * 1000000)"
SCORING_DAY = f"{utc('prediction_timestamp')}::DATE"
SCORING_DATE = f"strftime({SCORING_DAY}, '%Y-%m-%d')"

WORDS = r"""
    CASE WHEN regexp_full_match(review_text, '[ \t-\r]+') THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(lower(review_text), '[ \t-\r]+$', ''), '[ \t-\r]') END"""
_STOP_WORDS = ", ".join(
    "'" + word.replace("'", "''") + "'" for word in ENGLISH_STOP_WORDS
)
TERMS = f"list_filter({WORDS}, lambda word: NOT list_contains([{_STOP_WORDS}], word))"

# The scoring input is always a CTE named ``documents``, with ``id`` and ``review_text`` columns.
REVIEW_DOCUMENTS = f"""
documents AS (
  SELECT *, review_id AS id, {label_sql("overall")} AS label, {SPLIT} AS split
  FROM reviews WHERE review_text IS NOT NULL)"""

OCCURRENCES = f"occurrences AS (SELECT id, unnest({TERMS}) AS term FROM documents)"

# MurmurHash3 (x86, 32 bits, seed 42) of each distinct term in ``occurrences``, as a signed integer.
TERM_HASHES = """
blocks AS (
  SELECT term, strlen(term) AS n, list_transform(range(n // 4 + 1), lambda i:
    ('0x' || x[8*i+7:8*i+8] || x[8*i+5:8*i+6] || x[8*i+3:8*i+4] || x[8*i+1:8*i+2])::BIGINT::HUGEINT
    * 3432918353 % 4294967296) AS scaled
  FROM (SELECT term, hex(encode(term)) || '00000000' AS x FROM (SELECT DISTINCT term FROM occurrences))),
mixed AS (
  SELECT term, n, list_transform(scaled, lambda v: (v * 32768 % 4294967296 + v // 131072) * 461845907 % 4294967296) AS k
  FROM blocks),
folded AS (
  SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, k[1:n // 4]), lambda h, v:
    ((xor(h, v) * 8192 % 4294967296 + xor(h, v) // 524288) * 5 + 3864292196) % 4294967296),
    k[n // 4 + 1]), n::HUGEINT) AS h0
  FROM mixed),
hashes AS (
  SELECT term, (IF(h3 >= 2147483648, h3 - 4294967296, h3))::BIGINT AS hash
  FROM (SELECT term, xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
               xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2, xor(h2, h2 // 65536) AS h3 FROM folded))"""


def bucket_sql(num_features: str | int) -> str:
    """Return SQL that maps a term's ``hash`` to its feature bucket."""
    return f"((hash % {num_features} + {num_features}) % {num_features})::INTEGER"


BUCKET_COUNTS = f"""{OCCURRENCES}, {TERM_HASHES},
bucket_counts AS (
  SELECT id, {bucket_sql(10_000)} AS bucket, count(*) AS term_count
  FROM occurrences JOIN hashes USING (term) GROUP BY ALL)"""

EFFECTS = """
effects AS (
  SELECT model_name, num_features, bucket::INTEGER AS bucket,
         [coalesce(factor * w0, 0), coalesce(factor * w1, 0), coalesce(factor * w2, 0)] AS effect
  FROM (SELECT model_name, num_features, unnest(range(num_features)) AS bucket, unnest(idf) AS factor,
               unnest(weights_negative) AS w0, unnest(weights_neutral) AS w1, unnest(weights_positive) AS w2
        FROM saved_models)
  WHERE bucket IS NOT NULL)"""

# ``scores`` has one row per document and saved model; ``tuned`` filters it to the tuned model.
SCORES = f"""{OCCURRENCES}, {TERM_HASHES}, {EFFECTS},
term_effects AS (
  SELECT model_name, term, bucket, effect
  FROM (SELECT model_name, term, {bucket_sql("num_features")} AS bucket FROM hashes, saved_models)
  JOIN effects USING (model_name, bucket)),
evidence AS (
  SELECT id, model_name, fsum(effect[1]) AS e0, fsum(effect[2]) AS e1, fsum(effect[3]) AS e2
  FROM occurrences JOIN term_effects USING (term) GROUP BY ALL),
scores AS (
  SELECT * EXCLUDE (intercepts, e0, e1, e2),
         coalesce(intercepts[1], 0) + coalesce(e0, 0) AS m0,
         coalesce(intercepts[2], 0) + coalesce(e1, 0) AS m1,
         coalesce(intercepts[3], 0) + coalesce(e2, 0) AS m2,
         greatest(m0, m1, m2) AS top,
         1 / (exp(m0 - top) + exp(m1 - top) + exp(m2 - top)) AS confidence,
         (CASE top WHEN m0 THEN 0 WHEN m1 THEN 1 ELSE 2 END)::DOUBLE AS prediction
  FROM (SELECT documents.*, model_name, intercepts FROM documents, saved_models)
  LEFT JOIN evidence USING (id, model_name)),
tuned AS (SELECT * FROM scores WHERE model_name = 'tuned')"""

_NUMBER_KINDS = "['BIGINT', 'UBIGINT', 'DOUBLE']"
_FIELD_READERS = {
    "string": "json_extract_string(object, '$.{key}')",
    "double": f"""IF(json_type(object, '$.{{key}}') IN {_NUMBER_KINDS},
        try_cast(object ->> '$.{{key}}' AS DOUBLE), NULL)""",
    "bigint": """IF(json_type(object, '$.{key}') IN ('BIGINT', 'UBIGINT'),
        try_cast(object ->> '$.{key}' AS BIGINT), NULL)""",
    "array<double>": f"""IF(json_type(object, '$.{{key}}') = 'ARRAY'
        AND list_has_all({_NUMBER_KINDS} || ['NULL'], json_type(object, '$.{{key}}[*]')),
        try_cast(object -> '$.{{key}}' AS DOUBLE[]), NULL)""",
}
_FIELDS = ",\n".join(
    f"{_FIELD_READERS[dtype].format(key=key)} AS {column}"
    for column, key, dtype in REVIEW_FIELDS
)

# Parses ``raw.text``. DuckDB accepts NaN, trailing commas and duplicate keys, so those are rejected explicitly.
_PARSED = rf"""
lenient AS (SELECT *, IF(json_valid(text), text, NULL) AS candidate FROM raw),
judged AS (
  SELECT *, CASE
      WHEN undecodable THEN 'bad_encoding'
      WHEN text IS NULL OR regexp_full_match(text, '[ \t\n\r]*') THEN 'empty'
      WHEN candidate IS NULL
        OR regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
        OR (SELECT count(*) > count(DISTINCT (parent, key)) FROM json_tree(candidate)) THEN 'not_json'
      WHEN json_type(candidate) != 'OBJECT' THEN 'not_object' END AS problem
  FROM lenient),
parsed AS (
  SELECT *, coalesce(problem, IF(review_text IS NULL, 'no_text', 'ok')) AS status
  FROM (SELECT *, {_FIELDS} FROM (SELECT *, IF(problem IS NULL, text, NULL) AS object FROM judged)))"""

PARSED_LINES = f"raw AS (SELECT *, line_text AS text, false AS undecodable FROM review_lines), {_PARSED}"
PARSED_MESSAGES = f"""
raw AS (
  SELECT * REPLACE ({utc("sent_at")} AS sent_at), try(decode(payload)) AS text,
         payload IS NOT NULL AND text IS NULL AS undecodable
  FROM review_messages), {_PARSED},
usable AS (SELECT * FROM parsed WHERE status = 'ok'),
messages AS (SELECT DISTINCT ON (message_id) * FROM usable)"""

SCORED_REVIEWS = f"{REVIEW_DOCUMENTS}, {SCORES}"
SCORED_MESSAGES = f"{PARSED_MESSAGES}, documents AS (SELECT *, message_id AS id FROM messages), {SCORES}"

RECORD_FIELDS = """reviewer_id, asin AS product_id, reviewer_name, helpful AS helpfulness_votes, review_text,
       overall AS rating, summary AS review_summary"""
CLASSES = "classes AS (SELECT range::DOUBLE AS class FROM range(3))"
