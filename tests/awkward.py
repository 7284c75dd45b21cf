"""Small edge-case tables for testing the jobs. All text, including the malformed JSON, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FLOAT_LIST_TYPE = pa.list_(pa.float32())
TABLE_SCHEMAS = {
    "split_files": {
        "file_id": "int64",
        "dataset": "string",
        "split": "string",
        "file_text": "string",
    },
    "feedback": {
        "record_id": "int64",
        "dataset": "string",
        "split": "string",
        "sentence": "string",
        "sentiment": "string",
        "encoded_sentiment": "int32",
    },
    "topic_messages": {
        "topic": "string",
        "partition_no": "int32",
        "msg_offset": "int64",
        "msg_key": "binary",
        "msg_value": "binary",
        "sent_at": pa.timestamp("us", "UTC"),
    },
    "logged_outputs": {
        "run_id": "int64",
        "batch_no": "int64",
        "pos": "int32",
        "epoch_no": "int32",
        "gt": "int32",
        "logits": FLOAT_LIST_TYPE,
    },
    "run_configs": {
        "config_id": "int64",
        "dataset": "string",
        "run_mode": "string",
        "model_name": "string",
        "epochs": "int32",
        "batches_per_epoch": "int32",
        "num_warmup_steps": "int32",
        "lr": "double",
        "max_length": "int32",
        "add_special_tokens": "bool",
    },
    "documents": {"doc_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {"vec_id": "int64", "embedding": FLOAT_LIST_TYPE, "label": "int32"},
    "vocab_pieces": {"token_id": "int64", "piece": "string"},
    "bpe_merges": {
        "merge_rank": "int64",
        "left_piece": "string",
        "right_piece": "string",
    },
    "model_weights": {
        "model_name": "string",
        "token_id": "int64",
        "w0": "double",
        "w1": "double",
        "w2": "double",
    },
    "token_vectors": {"token_id": "int64", "embedding": FLOAT_LIST_TYPE},
    "head_weights": {
        "layer_no": "int32",
        "unit_no": "int32",
        "bias": "float",
        "weights": FLOAT_LIST_TYPE,
    },
}

DATASETS = ["main", "main", "main", "a_train", "Main", "x/y=z 100%", "007", "é😀", ""]
SPLITS = ["train"] * 5 + ["val"] * 2 + ["test"] * 3 + ["Train", "test ", "", None]
WORDS = [
    "a",
    "aa",
    "aaa",
    "aaaaa",
    "ab",
    "abab",
    "abc",
    "bca",
    "c",
    "é",
    "é",
    "😀",
    "a\xa0b",
    "<s>",
    "Z",
]
EDGE_CASE_SENTENCES = [
    None,
    "",
    " \t\n\v\f\r",
    '"a"\\ b\x01',
    "a\x1cb\x85c ",
    "null",
    "ab " * 300,
]

# Merge ranks don't follow the order in which pieces are built, and one merge produces an out-of-vocabulary piece.
MERGES = [
    ("ab", "a"),
    ("a", "a"),
    ("a", "b"),
    ("a", "b</w>"),
    ("b", "c"),
    ("aa", "a</w>"),
    ("ab", "c</w>"),
]
PIECES = ["a", "b", "c", "é", "😀", "aa", "ab", "aba"]

INVALID_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe",
    b"null",
    b"7",
    b"{}",
    b"[]",
    b'{"sentences": ["a"], "labels": ["x"], "label_ids": [1]',
    b'{"sentences": ["\xc3"], "labels": ["x"], "label_ids": [1]}',
    b'{"sentences": ["a\nb"], "labels": ["x"], "label_ids": [1]}',
    b'[{"sentences": ["a"], "labels": ["x"], "label_ids": [1]}]',
    b'{"Sentences": ["a"], "labels": ["x"], "label_ids": [1]}',
    b'{"sentences": "a", "labels": ["x"], "label_ids": [1]}',
    b'{"sentences": "", "labels": ["x"], "label_ids": [1]}',
    b'{"sentences": {"labels": []}, "labels": ["x"], "label_ids": [1]}',
    b'{"sentences": ["a"], "labels": null, "label_ids": [1]}',
    b'{"sentences": ["a"], "labels": ["x"], "label_ids": ["1"]}',
    b'{"sentences": ["a"], "labels": ["x"], "label_ids": [""]}',
    b'{"sentences": ["a"], "labels": ["x"], "label_ids": [1.0]}',
    b'{"sentences": ["a"], "labels": ["x"], "label_ids": [true]}',
    b'{"sentences": ["a"], "labels": ["x"], "label_ids": [[1]]}',
    b'{"sentences": ["a"], "labels": ["x"], "label_ids": [2147483648]}',
    b'{"label_ids": ["1"], "sentences": ["a", "b"], "labels": ["x"',
    b'{"sentences": [], "labels": [], "label_ids": []}',
    b'{"sentences": ["a", "b"], "labels": ["x"], "label_ids": [1, 2]}',
]
VALID_EDGE_CASE_PAYLOADS = [
    b' \n{"label_ids": [2, -2147483648], "labels": [2, null], "sentences": [12, "\\ud83d\\ude00"]} ',
    b'{"sentences": [null], "labels": [null], "label_ids": [null], "more": {"sentences": 1}}',
    b'{"rejected": "no", "_corrupt_record": 1, "sentences": ["a"], "labels": ["x"], "label_ids": [0]}',
]
MESSAGE_KEYS = [
    None,
    None,
    b"",
    b"7",
    b"007",
    b"-1",
    b"1.5",
    b"12\n",
    b" 1",
    b"9" * 18,
    b"1" * 19,
    b"\xff",
    "٣".encode(),
]

UNREADABLE_FILES = [
    None,
    "",
    " ",
    "null",
    "5",
    '"[]"',
    "[",
    '[{"Sentence": "a"}',
    '{"data": []}',
    '{"a": 1}\n{"a": 2}',
]
EDGE_CASE_RECORDS = [
    None,
    5,
    [1],
    {},
    '{"Sentence": "a", "Sentiment": "x", "Encoded_sentiment": 1}',
    {"sentence": "a", "Sentiment": "x", "Encoded_sentiment": 1},
    {
        "Sentence": 12,
        "Sentiment": -3,
        "Encoded_sentiment": 1,
        "More": {"Sentence": "b"},
    },
    *(
        {"Sentence": "a", "Sentiment": "x", "Encoded_sentiment": value}
        for value in ("2", 2.0, True, 2**31, -(2**31))
    ),
]

EDGE_CASE_LOGITS = [
    None,
    [],
    [1, 2],
    [1, 2, 3, 4],
    [1, None, 3],
    [math.nan, 0, 0],
    [0, math.inf, 0],
    [0, 0, -math.inf],
    [0, 0, 0],
    [-0.0, 0.0, -1],
    [1, 3, 3],
    [1000, 1001, 999],
    [-1000, -1000, -2000],
    [3e38, -3e38, 0],
]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as multiple Parquet part files so that the table is read by more than one task."""
    schema = pa.schema(TABLE_SCHEMAS[name])
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    first_part = len(list(table_dir.iterdir()))
    for part in range(3):
        table = pa.Table.from_struct_array(pa.array(rows[part::3], pa.struct(schema)))
        pq.write_table(table, table_dir / f"part-{first_part + part}.parquet")


def write_empty_tables(folder: Path) -> None:
    model_tables = _generate_model_tables(random.Random(1))
    for name in TABLE_SCHEMAS:
        write_table(folder, name, model_tables.get(name, []))


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(1)
    tables = _generate_model_tables(rng) | _generate_document_tables(rng)
    tables["feedback"] = [
        (i, rng.choice(DATASETS), rng.choice(SPLITS), *_generate_example(rng))
        for i in _generate_ids(rng, 400)
    ]
    tables["split_files"] = _generate_split_files(rng)
    tables["topic_messages"] = _generate_messages(rng)
    tables["logged_outputs"] = _generate_outputs(rng)
    tables["run_configs"] = _generate_configs(rng)
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def payload(*examples: tuple) -> bytes:
    """Serialize (sentence, label, label id) examples as a JSON message value."""
    return json.dumps(
        dict(zip(("sentences", "labels", "label_ids"), zip(*examples)))
    ).encode()


def _generate_ids(rng: random.Random, count: int, signed: bool = True) -> list[int]:
    """Generate distinct ids clustered around 0 and powers of two to exercise block boundaries."""
    centres = [0, 0, 0, 2**15, 2**16, 2**40, 2**62] + (
        [-(2**16), -(2**62)] if signed else []
    )
    ids = set()
    while len(ids) < count:
        candidate = rng.choice(centres) + rng.randint(-count // 3 - 2, count // 3 + 2)
        ids.add(candidate if signed else abs(candidate))
    return sorted(ids)


def _generate_example(rng: random.Random) -> tuple:
    words = rng.choices(WORDS, k=rng.randint(1, 20))
    sentence = (
        rng.choice(EDGE_CASE_SENTENCES)
        if rng.random() < 0.3
        else rng.choice([" ", "  ", "\n"]).join(words)
    )
    return (
        sentence,
        rng.choice(["good", "bad", "", None]),
        rng.choice([0, 0, 0, 1, 2, 2, 2, 3, -1, None]),
    )


def _generate_model_tables(rng: random.Random) -> dict[str, list[tuple]]:
    pieces = [
        *PIECES,
        *(f"{piece}</w>" for piece in PIECES),
        "aaa</w>",
        "<s>",
        "</s>",
        "<pad>",
        "<unk>",
    ]
    ids = rng.sample([-5, 2**40, *range(0, 7 * len(pieces) - 14, 7)], len(pieces))

    def sample_weights(count: int, resolution: int = 1024) -> list[float]:
        return [rng.randint(-resolution, resolution) / resolution for _ in range(count)]

    weights = [
        (name, token_id, *sample_weights(3, resolution))
        for name, resolution, n_tokens in (
            ("base", 1024, 18),
            ("saved", 1024, 20),
            ("compact", 1, 4),
            ("é/..", 2, 9),
        )
        for token_id in rng.sample([*ids, 999], n_tokens)
    ]
    return {
        "vocab_pieces": list(zip(ids, pieces)),
        "bpe_merges": [(10 * rank - 3, *pair) for rank, pair in enumerate(MERGES)],
        "model_weights": weights,
        "token_vectors": [
            (token_id, sample_weights(32)) for token_id in [*ids[3:], 999]
        ],
        "head_weights": [
            (layer, unit, *sample_weights(1), sample_weights(32))
            for layer, size in ((1, 32), (2, 3))
            for unit in range(size)
        ],
    }


def _generate_split_files(rng: random.Random) -> list[tuple]:
    def generate_record() -> object:
        fields = dict(
            zip(("Sentence", "Sentiment", "Encoded_sentiment"), _generate_example(rng))
        )
        return rng.choice(EDGE_CASE_RECORDS) if rng.random() < 0.15 else fields

    arrays = [
        [],
        EDGE_CASE_RECORDS,
        *([generate_record() for _ in range(rng.randint(1, 14))] for _ in range(60)),
    ]
    texts = [
        json.dumps(array, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
        for array in arrays
    ]
    texts += UNREADABLE_FILES * 2
    rng.shuffle(texts)
    return [
        (i, rng.choice(DATASETS), rng.choice(SPLITS), text)
        for i, text in zip(_generate_ids(rng, len(texts)), texts)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    values = [
        payload(*(_generate_example(rng) for _ in range(rng.choice([1, 4, 4, 9]))))
        for _ in range(200)
    ]
    values += INVALID_PAYLOADS + VALID_EDGE_CASE_PAYLOADS * 3
    offsets = _generate_ids(rng, 24, signed=False) + [0, 1, 2, 3] * 5
    messages = {}
    for value in values:
        key = None
        while key is None or key in messages:
            key = (
                f"{rng.choice(DATASETS)}_{rng.choice(SPLITS)}",
                rng.choice([0, 0, 0, 1, 7]),
                rng.choice(offsets),
            )
        messages[key] = value
    messages["broken_train", 0, 5] = None
    messages |= {
        ("edge_val", 0, offset): payload(("a", "x", 0))
        for offset in (65534, 65535, 65536, 65537, 65539)
    }
    base_time = datetime(2025, 3, 14, 12, tzinfo=timezone.utc)
    rows = [
        (
            *key,
            rng.choice(MESSAGE_KEYS),
            value,
            base_time + timedelta(hours=12 * rng.randint(-3, 3)),
        )
        for key, value in messages.items()
    ]
    return rows + rng.sample(rows, 30) + rows[:1] * 120


def _generate_outputs(rng: random.Random) -> list[tuple]:
    rows = [
        (9, 0, pos, 0, gt, logits)
        for pos, (gt, logits) in enumerate([(1, None), (3, [1, 2, 3]), (None, None)])
    ]
    rows += [
        (8, 0, pos, 4, gt, [1 - gt, gt, -9]) for pos, gt in enumerate([0, 1, 1])
    ] + [(8, 1, 0, 7, 0, [0, 1, 0])]
    rows += [(7, 3, 0, 0, 2, [0, 0, 1])]
    for run_id in (-1, 2**50):
        for index, batch_no in enumerate(_generate_ids(rng, 30)):
            for pos in rng.sample(range(6), rng.randint(1, 5)):
                logits = (
                    rng.choice(EDGE_CASE_LOGITS)
                    if rng.random() < 0.4
                    else [rng.gauss(0, 2) for _ in range(3)]
                )
                rows.append(
                    (
                        run_id,
                        batch_no,
                        pos,
                        index // 8 * 2,
                        rng.choice([0, 0, 1, 2, 2, 3, -100, None]),
                        logits,
                    )
                )
    return rows + rng.sample(rows, 20) + rows[-1:] * 90


def _generate_configs(rng: random.Random) -> list[tuple]:
    def generate_valid_config() -> list:
        return [
            rng.choice([*DATASETS, "broken", "absent"]),
            rng.choice(["train", "test"]),
            rng.choice(["base", "saved", "compact"]),
            rng.randint(1, 3),
            rng.choice([1, 3, 10, 250, 2**31 - 1]),
            rng.choice([0, 1, 3, 50]),
            rng.choice([0.001, 0.05]),
            rng.choice([2, 3, 32, 2**31 - 1]),
            rng.random() < 0.6,
        ]

    invalid_fields = [(index, None) for index in range(9)]
    invalid_fields += [
        (1, "val"),
        (1, "Test"),
        (2, "Base"),
        (3, 0),
        (4, 0),
        (5, -1),
        (7, 1),
    ]
    invalid_fields += [(6, lr) for lr in (0.0, -1.0, math.nan, math.inf)]
    configs = [generate_valid_config() for _ in range(50 + len(invalid_fields))]
    for config, (index, value) in zip(configs, invalid_fields):
        config[index] = value
    return [
        (config_id, *config)
        for config_id, config in zip(_generate_ids(rng, len(configs)), configs)
    ]


def _generate_document_tables(rng: random.Random) -> dict[str, list[tuple]]:
    texts = [
        None,
        "",
        "worthless idiots",
        "Idiot",
        "!!! ###",
        "😀" * 49 + "!",
        "😀" * 48 + "!",
        "plain\nwords " * 40,
    ]
    ids = _generate_ids(rng, 90)
    vectors = [
        [rng.gauss(label, 1) for _ in range(64)]
        for label in (0, 1, 2)
        for _ in range(20)
    ]
    labelled = list(zip(vectors, [-7] * 20 + [3] * 20 + [1000] * 20))
    labelled += [
        (None, 3),
        (vectors[0], None),
        ([0.0] * 63, 3),
        ([math.nan] * 64, 3),
        ([None] + [0.0] * 63, 3),
    ]
    return {
        "documents": [(doc_id, rng.choice(texts)) for doc_id in ids[:80]],
        "labels": [
            (doc_id, rng.choice([0, 1, 1, None]), rng.choice([0, 0, 1, None]))
            for doc_id in ids[10:]
        ],
        "embeddings": [
            (vec_id, *row)
            for vec_id, row in zip(_generate_ids(rng, len(labelled)), labelled)
        ],
    }
