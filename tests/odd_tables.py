"""Small tables of edge-case rows. All posts, feed lines and logs are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.bruteforce import murmur3

START_TIME = datetime(2024, 2, 29, 23, 59, 57, tzinfo=UTC)
STOP_WORDS = ("a", "the", "not", "i", "don't")

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIMESTAMP = pa.timestamp("us", "UTC")
FEED_SCHEMA = dict(line_id=LONG, received_at=TIMESTAMP, payload=TEXT)
POSTS_SCHEMA = dict(
    row_id=LONG, batch_no=LONG, posted_at=TIMESTAMP, feature0=INT, feature1=TEXT
)
LOG_SCHEMA = dict(file_id=LONG, line_no=LONG, csv_line=TEXT)
SCHEMAS = {
    "train_feed": FEED_SCHEMA,
    "test_feed": FEED_SCHEMA,
    "train_tweets": POSTS_SCHEMA,
    "test_tweets": POSTS_SCHEMA,
    "train_log": LOG_SCHEMA,
    "test_log": LOG_SCHEMA,
    "point_log": LOG_SCHEMA,
    "stop_words": dict(word=TEXT),
    "model_weights": dict(model_id=LONG, slot=INT, feature=INT, weight=DOUBLE),
    "model_versions": dict(
        model_id=LONG,
        model=TEXT,
        feature_bits=INT,
        batch_size=LONG,
        saved_at=TIMESTAMP,
        rows_0=LONG,
        rows_1=LONG,
        intercept=DOUBLE,
    ),
}

WORDS_BY_LABEL = {
    0: "bad sad awful broken rain late tired".split(),
    4: "good love great sunny happy café yay".split(),
    None: "day work train coffee film cat дом 川上 42".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u3000",
    "the a I",
    "Great day. I DON'T mind!",
    "@bob #fun http://x.example/y well, so-so a_b",
    "GOOD\x1fgood\x85bad\u2028Café\xa0ÜBER",
    "u r 2 gr8 𠮷 𠮷川 ½² ٣٤",
    "don’t cafe\u0301 zero\u200bwidth 😀 love😀",
    "... !!! ?'?",
    "null nan",
    "good " * 3000 + "bad",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "[1, 2]",
    "connection lost",
    '{"0": {"feature0": 4, "feature1": "good"}, "1": {"feat',
    '{"0": {"feature0": 4, "feature1": "good"}} and more',
    '{"0": {"feature0": 4, "feature1": "good"}}{"0": {"feature0": 0, "feature1": "bad"}}',
    "{'0': {'feature0': 4, 'feature1': 'good'}}",
    ' {"7": {"feature1": "caf\\u00e9 good", "feature0": "4", "x": [1]}, "7": null, "3": {}} ',
    '{"0": {"feature0": 4.5, "feature1": "sad"}, "1": {"feature0": 4294967300, "feature1": ""}}',
    '{"status": "ok", "1": {"feature0": 0, "feature1": "bad rain"}}',
]


def write_table(path, schema, rows):
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(schema.values())
    ]
    pq.write_table(pa.table(columns, list(schema)), path)
    return str(path)


def write_all_tables(output_dir, tables):
    """Write every table to `output_dir`. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_envelope(records):
    return json.dumps(
        {i: {"feature0": r[0], "feature1": r[1]} for i, r in enumerate(records)}
    )


def records(rng, count, labels=(0, 4)):
    """Generate (label, text) pairs whose words are correlated with the label."""
    pairs = []
    for label in rng.choices(labels, k=count):
        pool = WORDS_BY_LABEL.get(label, []) * 3 + [
            word for words in WORDS_BY_LABEL.values() for word in words
        ]
        pairs.append((label, " ".join(rng.choices(pool, k=rng.randint(1, 7)))))
    return pairs


def _make_batches(rng):
    edge_cases = [
        (label, text)
        for text in EDGE_CASE_TEXTS
        for label in rng.sample([0, 4, 4, 2, -1, None], 3)
    ]
    return [
        [(4, None), (None, None)],
        [(4, "good"), (4, "GOOD good!"), (4, "the")],
        records(rng, 60) + edge_cases,
        records(rng, 1),
        records(rng, 5, labels=(None, 2)),
        records(rng, 320) + [(rng.choice((0, 4)), "win free coffee")] * 200,
    ]


def _make_posts(rng, first_id):
    rows = []
    for batch_no, batch in zip((-3, 0, 1, 4, 5, 2**40), _make_batches(rng)):
        for label, text in batch:
            posted_at = rng.choice(
                [None, at(3), at(602.999999), at(rng.uniform(-9e4, 4e3))]
            )
            rows.append((first_id + 3 * len(rows), batch_no, posted_at, label, text))
    rows += [(2**63 - 1, 1, at(0), 0, "sad day"), (-(2**63), 1, at(0), 4, "happy day")]
    return rng.sample(rows, len(rows))


def _feed(rng):
    lines = [(at(1.5), payload) for payload in EDGE_CASE_PAYLOADS[:7]]
    lines += [(at(3.999999), payload) for payload in EDGE_CASE_PAYLOADS]
    for second, batch in zip((0, 2, 3, 4, 7, 90), _make_batches(rng)):
        for start in range(0, len(batch), 25):
            lines.append(
                (at(second + rng.random()), make_envelope(batch[start : start + 25]))
            )
    lines.append(lines[-1])
    return [
        (line_id, *line)
        for line_id, line in enumerate(rng.sample(lines, len(lines)), -5)
    ]


def _make_models(rng):
    """Build models: timestamp ties, untrained, future-dated, single-label, and no default PA."""
    versions = [
        (9, "NB", 18, 10000, at(-50), 30, 40, 0.0),
        (2, "NB", 18, 10000, at(-20), 0, 0, 0.0),
        (3, "NB", 18, 10000, at(4e9), 70, 50, 0.0),
        (4, "NB", 4, 500, at(-20), 0, 12, 0.0),
        (5, "SGD", 18, 10000, at(-20), 10, 10, 0.5),
        (6, "SGD", 18, 10000, at(-20), 900, 800, -0.01),
        (7, "PA", 6, 10000, at(-20), 5, 5, 0.0),
        (11, "KM", 18, 5000, at(2.5), 0, 0, 0.0),
        (13, "KM", 18, 5000, at(4), 3, 2, 0.0),
        (12, "KM", 18, 5000, at(7.000001), 9, 7, 0.0),
        (14, "KM", 12, 5000, at(1), 9, 7, 0.0),
    ]
    weights = {}
    vocabulary = [word for words in WORDS_BY_LABEL.values() for word in words]
    for model_id, model, bits, _, _, *row_counts, _ in versions:
        is_linear = model in ("SGD", "PA")
        for slot in [0] if is_linear else [slot for slot in (0, 1) if row_counts[slot]]:
            for word in rng.sample(vocabulary, 15):
                low, high = {"NB": (0.4, 8), "KM": (0.01, 0.2)}.get(model, (-2, 2))
                weights[model_id, slot, murmur3(word) % 2**bits] = rng.uniform(
                    low, high
                )
    return versions, [(*key, weight) for key, weight in weights.items()]


def _make_log(rng, header, valid_lines):
    valid_line = valid_lines[0]
    fields = valid_line.split(",")
    malformed = [
        None,
        "",
        header,
        valid_line[: len(valid_line) // 2],
        valid_line + valid_line,
        valid_line.replace(",", ";"),
    ]
    for index, field in [
        (0, "0"),
        (0, "1.0"),
        (0, "9" * 20),
        (1, "nb"),
        (2, "nan"),
        (2, "?.5"),
    ]:
        malformed.append(",".join([*fields[:index], field, *fields[index + 1 :]]))
    for field in ("1e999", "Infinity", "0.5d", '"0.5"', "", "1.5", "5E-1"):
        malformed.append(",".join([*fields[:2], field, *fields[3:]]))
    lines = [*valid_lines * 3, *malformed, " " + valid_line.replace(",", " ,  ")]
    rows = [
        (file_id, line_no, line)
        for file_id in (1, 2, 30)
        for line_no, line in enumerate(rng.sample(lines, len(lines)), 1)
    ]
    return rows + rng.sample(rows, 20)


def awkward_tables():
    rng = random.Random(0)
    versions, weights = _make_models(rng)
    counts_by_metrics = {
        "0.5,0.5,0.5,0.5,0.5,0.5,0.5": "1,1,1,1",
        "1.0,0.0,1.0,0.0,1.0,nan,1.0": "0,0,0,2",
        "1.0,0.0,1.0,0.0,1.0,0.0,1.0": "0,0,0,2",
        "0.25,0.5,0.5,0.5,0.5,0.5,nan": "1,1,1,1",
        "0,0,0,0,0,nan,nan": "0,0,0,0",
    }
    metric_lines = [
        (f"{batch_no},{classifier},{metrics}", counts)
        for batch_no in (1, 2)
        for classifier in ("NB", "PA")
        for metrics, counts in counts_by_metrics.items()
    ]
    header = "batch_no,classifier,accuracy,recall_0,recall_4,precision_0,precision_4,f1_0,f1_4"
    return {
        "train_tweets": _make_posts(rng, -200),
        "test_tweets": _make_posts(rng, 5 * 10**9),
        "train_feed": _feed(rng),
        "test_feed": _feed(rng),
        "stop_words": [(word,) for word in STOP_WORDS],
        "model_versions": versions,
        "model_weights": weights,
        "train_log": _make_log(
            rng, f"{header},batch_size", [f"{line},500" for line, _ in metric_lines]
        ),
        "test_log": _make_log(
            rng,
            f"{header},features,cm00,cm04,cm40,cm44,batch_size",
            [f"{line},18,{counts},500" for line, counts in metric_lines],
        ),
        "point_log": _make_log(
            rng, "x", ["1,0.0625,-1e-05,3,0,1", "2,-0.5,.25,-2.,1,1", "2,0,0,0,2,1"]
        ),
    }
