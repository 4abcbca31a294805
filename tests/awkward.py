"""Small edge-case tables for the tests. All reviews, names and corrupt messages are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from reviewtone.schemas import RECORD_COLUMN_MAPPING, REVIEW_FIELDS
from tests.support import START, message

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    "Great kettle, love it",
    "great great GREAT strap",
    "Not good, NOT bad",
    "awful hinge  broke\tagain\r\n",
    "it doesn't work and I cannot return it",
    "okay lamp, plain but decent",
    " leading and trailing ",
    "",
    "   ",
    "\t\x0b\x0c",
    "the and of",
    "ÉTÉ Straße a\u00a0b \u3000 👍",
    " \u2028",
    'quote " back\\slash ${braces} \x00',
    "awful " * 3000,
    None,
]
RATINGS = [5.0, 4.0, 3.0, 1.0, 2.0, 2.5, 3.5, 0.0, 6.0, NAN, INFINITY, None]
VOTES = [
    [1.0, 2.0],
    [0.0, 0.0],
    [7.0, 9.0],
    [3.0, 1.0],
    [-1.0, 0.0],
    [],
    [1.0],
    [None, 2.0],
    [NAN, 1.0],
    None,
]
TIMES = [
    1_615_075_200,
    1_615_161_599,
    1_700_000_000,
    0,
    -1,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    None,
]

LINES = [
    "",
    " \t\r",
    "plain text",
    '{"reviewText": "cut off',
    '{"reviewText": "trailing"} x',
    '{"reviewText": "twice"}{}',
    '{"reviewText": "comma",}',
    "{'reviewText': 'single quotes'}",
    '{"reviewText": "nan", "overall": NaN}',
    '{"reviewText": "infinite", "overall": -Infinity}',
    '{"reviewText": "repeated", "overall": 1, "overall": 5}',
    '{"reviewText": "nested repeat", "style": {"a": 1, "a": 2}}',
    '1, "x"',
    "1] [2",
    "null",
    "7",
    '"heartbeat"',
    '[{"reviewText": "in a list", "reviewerID": "U1"}]',
    "{}",
    '  {"reviewText": "padded great"}\r',
    '{"ReviewText": "wrong case", "asin": 7000000001}',
    '{"reviewText": null, "overall": 4}',
    '{"helpful": [1, "x", [2], {"overall": 1}], "reviewText": "after a bad list", "overall": 5}',
    '{"helpful": {"reviewText": "inner"}, "overall": [1], "unixReviewTime": {"a": 1}, "reviewText": "outer"}',
    '{"helpful": "2/3", "overall": "5", "unixReviewTime": "1600000000", "reviewText": "quoted numbers"}',
    '{"helpful": ["1", "2"], "overall": "NaN", "unixReviewTime": 1.0, "reviewText": "more mistypes"}',
    '{"helpful": [true], "overall": true, "unixReviewTime": 9223372036854775808, "reviewText": "too big"}',
    '{"helpful": [null, 2.5, 1e2, 3], "overall": 45e-1, "unixReviewTime": -5, "reviewText": "numbers"}',
    '{"helpful": [], "overall": "", "reviewText": 12, "reviewerID": false, "summary": {"z": [1, 2], "a": "é"}}',
    '{"helpful": [null], "review\\u0054ext": "escaped key \\ud83d\\udc4d\\n", "a.b": null, "": 1}',
]
PAYLOADS = [
    None,
    b"\xff\xfe",
    b'{"reviewText": "caf\xe9"}',
    b'{\r\n  "reviewText": "two\\nlines",\n "asin": "P1"\n}',
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all edge-case tables deterministically."""
    rng = random.Random(7)
    reviews = [{"review_id": index - 3, **_random_review(rng)} for index in range(150)]
    documents = [_as_json(review) for review in reviews[:40]] + [
        _as_json(_random_review(rng)) for _ in range(60)
    ]
    lines = [*LINES, *documents, *[documents[0]] * 30]
    payloads = [*PAYLOADS, *(line.encode() for line in lines)]
    messages = [
        message(
            index * 3 // 2,
            payload,
            hours=rng.randrange(-30, 400, 3),
            partition=index % 3,
        )
        for index, payload in enumerate(payloads)
    ]
    deliveries = messages + rng.choices(messages, k=30) + [messages[-1]] * 40
    rng.shuffle(deliveries)
    records = [_random_record(rng, review) for review in reviews[20:]]
    swapped_labels_day = {"prediction_timestamp": datetime(1970, 1, 3, tzinfo=UTC)}
    for rating, code in [
        (5.0, 1.0),
        (3.0, 2.0),
        (4.0, 2.0),
        (None, 1.0),
        (1.0, 0.0),
        (5.0, None),
    ]:
        records.append(
            records[0]
            | swapped_labels_day
            | {"rating": rating, "predicted_sentiment": code}
        )
    return {
        "reviews": reviews,
        "review_lines": [
            {
                "line_id": index,
                "file_name": f"export {index % 2}.json",
                "line_text": line,
            }
            for index, line in enumerate(lines)
        ],
        "review_messages": deliveries,
        "prediction_log": [
            {"prediction_id": index * 2 - 9, **record}
            for index, record in enumerate(records + records[:25])
        ],
        "saved_models": [
            _model(rng, "tuned", 97, hours=200),
            _model(rng, "twin", 97, hours=200),
            _model(rng, "wide", 211, hours=0),
            _model(rng, "ragged", 50, hours=99)
            | {"idf": [1.0, None] * 20, "intercepts": [None, 0.25]},
        ],
        "starter_examples": [
            {"review_text": text, "overall": rating}
            for text, rating in [
                ("great strap", 5.0),
                ("awful hinge", 1.0),
                ("okay lamp,", 3.0),
                ("", NAN),
            ]
        ],
        "lemma_forms": [
            {"word_form": form, "lemma": lemma}
            for form, lemma in [
                ("broke", "break"),
                ("broke", "Break"),
                ("Break", "snap"),
                ("été", "être"),
                ("Great", "big"),
                ("strap", "strap"),
                ("", "gap"),
                ("love", None),
                (None, "nothing"),
            ]
        ],
        "custom_stop_words": [
            {"word": word}
            for word in [
                "THE",
                "the",
                "ÉTÉ",
                " it",
                "doesn't",
                "back\\slash",
                "${braces}",
                None,
            ]
        ],
    }


def _random_review(rng: random.Random) -> dict:
    return {
        "reviewer_id": rng.choice(["U1", "U1", "U2", "u2", "", None]),
        "asin": rng.choice(["P1", "P1", "P2", " P2", "", None]),
        "reviewer_name": rng.choice(["Ann O'Nym", "", None]),
        "helpful": rng.choice(VOTES),
        "review_text": rng.choice(TEXTS),
        "overall": rng.choice(RATINGS),
        "summary": rng.choice(["Fine", "two\nlines", None]),
        "unix_review_time": rng.choice(TIMES),
        "review_time": rng.choice(["03 7, 2021", "03 07, 2021", "01 1, 1970", None]),
    }


def _as_json(review: dict) -> str:
    return json.dumps(
        {field.key: review[field.column] for field in REVIEW_FIELDS}, ensure_ascii=False
    )


def _random_record(rng: random.Random, review: dict) -> dict:
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps = [
        epoch,
        epoch - timedelta(microseconds=1),
        epoch + timedelta(days=40, hours=13),
        None,
    ]
    return {
        "batch_id": rng.choice([0, 0, 1, 5, 2**40]),
        **{target: review[source] for source, target in RECORD_COLUMN_MAPPING.items()},
        "predicted_sentiment": rng.choice(
            [0.0, 0.0, 0.0, 1.0, 1.0, 2.0, 2.0, 3.0, 0.5, -1.0, NAN, None]
        ),
        "prediction_timestamp": rng.choice(timestamps),
    }


def _model(rng: random.Random, name: str, num_features: int, hours: int) -> dict:
    def random_vector(length: int) -> list[float]:
        return [rng.uniform(-1, 1) for _ in range(length)]

    return {
        "model_name": name,
        "saved_at": START + timedelta(hours=hours),
        "num_features": num_features,
        "reg_param": 0.1,
        "elastic_net": 0.0,
        "intercepts": random_vector(3),
        "idf": [abs(factor) for factor in random_vector(num_features)],
        "weights_negative": random_vector(num_features),
        "weights_neutral": random_vector(num_features + 2),
        "weights_positive": random_vector(num_features - 2),
    }
