"""A small edge-case dataset with nulls, non-finite values, duplicates, hot keys and boundary values."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
FIRST_ROW_ID = 2**33
MONDAY = datetime(2025, 3, 3, tzinfo=UTC)

_N_EXAMPLES, _N_FEATURES = 260, 1500
_TRUE_WEIGHTS = {0: 1.0, 1: -2.0, 3: 1.5, 4: 0.7, 9: -1.0, 17: 2.0, 40: 1.2}
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LINE_FIELDS = {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT}
_VECTOR_TYPE = pa.list_(pa.struct({"feature_id": _LONG, "value": _DOUBLE}))

SCHEMAS = {
    "train_lines": _LINE_FIELDS,
    "test_lines": _LINE_FIELDS,
    "matrix_cells": {"row_id": _LONG, "feature_id": _LONG, "value": _DOUBLE},
    "row_labels": {"row_id": _LONG, "label": _DOUBLE, "cohort": _TEXT},
    "live_examples": {
        "row_id": _LONG,
        "event_time": _TIME,
        "arrived_at": _TIME,
        "label": _DOUBLE,
        "features": _VECTOR_TYPE,
    },
    "late_labels": {"row_id": _LONG, "labeled_at": _TIME, "label": _DOUBLE},
    "stored_models": {"model_id": _LONG, "reg_param": _DOUBLE, "l1_ratio": _DOUBLE},
    "model_weights": {"model_id": _LONG, "feature_id": _LONG, "coefficient": _DOUBLE},
    "run_requests": {
        "run_id": _LONG,
        "reg_param": _DOUBLE,
        "l1_ratio": _DOUBLE,
        "num_blocks": _INT,
        "local_fraction": _DOUBLE,
        "num_rounds": _INT,
    },
    "weight_deltas": {
        "round_no": _INT,
        "block_id": _LONG,
        "feature_id": _LONG,
        "delta": _DOUBLE,
    },
    "residual_deltas": {
        "round_no": _INT,
        "block_id": _LONG,
        "row_id": _LONG,
        "delta": _DOUBLE,
    },
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": _INT},
}

# Synthetic test data: blank, unusual and deliberately malformed lines.
EDGE_CASE_LINES = [
    *[None, "", " \t ", "# note", "\t#1 1:1"],
    *["-1", " +1\t3:1.  002:.5 ", "0 7:0 5:-0.0", "2E-3 2147483647:1e-400", "1 9948:0"],
    *[
        "1 1:1 01:2",
        "1 0:1",
        "1 -4:1",
        "1 2147483648:1",
        "1 99999999999999999999999:1",
        "1 2:",
        "1 2",
        "1 1:2:3",
    ],
    *[
        "1 qid:3 1:1",
        "1 1:1 # note",
        "1:1 2:2",
        "NaN 1:1",
        "1 1:NaN",
        "1e999 1:1",
        "1 1:-1e999",
        "1 1:0,5",
    ],
    *[
        "1 1:1",
        "−1 1:1",
        "1 １:1",
        "1 1:1 ",
        "1 1:1\x0c",
        "1d 1:1",
        "1 1:0x1p3",
        ". 1:1",
    ],
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the edge-case tables with their rows in random order."""
    rng = random.Random(7)
    tables = {
        **_matrix(rng),
        **_generate_feeds(rng),
        **_generate_models(rng),
        **_generate_logs(rng),
        "embeddings": _generate_embeddings(rng),
    }
    tables |= {
        "train_lines": _generate_lines(rng, 150),
        "test_lines": _generate_lines(rng, 50),
        "run_requests": _REQUESTS,
    }
    return write_tables(
        output_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


_REQUESTS = [
    (1, None, None, None, None, None),
    (2, 0.01, 1.0, 0, 1.0, 0),
    (3, 0.2, 0.0, 4, -0.5, 10),
    (4, 50.0, 0.5, 4, 1e300, 10),
    (5, 0.0, 1.0, 4, math.nan, 10),
    (6, math.nan, 0.5, -1, 1.0, 10),
    (7, math.inf, 0.5, 3, math.inf, 10),
    (8, 0.1, math.nan, 3, -1e300, 10),
    (9, 0.1, 1.5, 7, 0.1, 10),
]


def _generate_example(
    rng: random.Random, size: int | None = None
) -> tuple[float, dict[int, float]]:
    """Generate a label and its sparse features. Feature ids skew low, and feature 0 is a constant."""
    feature_ids = [
        int(_N_FEATURES ** rng.random()) for _ in range(size or rng.randint(1, 12))
    ]
    cells = {0: 1.0} | {feature: round(rng.gauss(0.3, 1), 3) for feature in feature_ids}
    if 3 in cells:
        cells[6] = round(-2 * cells[3] + rng.gauss(0, 0.05), 3)
    signal = sum(
        value * _TRUE_WEIGHTS.get(feature, 0.0) for feature, value in cells.items()
    )
    return round(signal + rng.gauss(0, 0.5), 3), cells


def _matrix(rng: random.Random) -> dict[str, list[tuple]]:
    labels, cells = [], []
    for i in range(_N_EXAMPLES):
        row_id = FIRST_ROW_ID + 3 * i if i else -7
        label, values = _generate_example(rng, size=400 if i in (5, 6) else None)
        cohort = (
            rng.choice(["north"] * 6 + ["North", "north ", "", None, "süd"])
            if i != 8
            else "alone"
        )
        if i % 50 != 49:
            labels.append(
                (row_id, NON_FINITE_VALUES[i % 4] if i % 29 == 28 else label, cohort)
            )
        if i % 37 != 36:
            cells += [(row_id, feature, value) for feature, value in values.items()]
        if i % 10 == 0:
            cells += [
                (row_id, *cell)
                for cell in [
                    (2001, 0.0),
                    (2002, 1.5),
                    (2002, -1.5),
                    (1, 0.25),
                    (1, 0.25),
                ]
            ]
            cells += [
                (row_id, feature, rng.choice(NON_FINITE_VALUES))
                for feature in (2, 2003)
            ]
    labels.append((FIRST_ROW_ID - 1, 4.0, "no cells"))
    cells += [(FIRST_ROW_ID + 6, 2**40, 2.0**-10)] * 1500
    return {"row_labels": labels, "matrix_cells": cells}


def _generate_feeds(rng: random.Random) -> dict[str, list[tuple]]:
    live_examples, late_labels = [], []
    for i in range(160):
        row_id = FIRST_ROW_ID + 5 * i
        label, values = _generate_example(rng)
        features = list(values.items())
        if i % 7 == 0:
            features += [
                (1, 0.5),
                (1, -0.25),
                None,
                (None, 1.0),
                (2004, math.nan),
                (2005, 0.0),
            ]
        features = {11: None, 12: []}.get(i % 40, rng.sample(features, len(features)))
        boundary_time = MONDAY + timedelta(weeks=1, microseconds=-(i % 2))
        event_time = (
            boundary_time
            if i < 4
            else MONDAY
            + timedelta(weeks=rng.choice([0, 1, 3]), hours=rng.uniform(0, 30))
        )
        arrived_at = event_time + timedelta(days=rng.choice([0, 0, 0, 40]))
        row = (
            row_id,
            None if i % 31 == 30 else event_time,
            arrived_at,
            rng.choice([label] * 12 + NON_FINITE_VALUES),
            features,
        )
        live_examples += [row] * (80 if i == 20 else rng.choice([1, 1, 2]))
        for delay in rng.sample(
            [-1e-6, 0, 3600, 3600, 48 * 3600, 48 * 3600 + 1e-6], rng.randint(0, 3)
        ):
            late_label = rng.choice([rng.random()] * 12 + NON_FINITE_VALUES)
            correction = (
                row_id + (i % 23 == 0),
                event_time + timedelta(seconds=delay),
                late_label,
            )
            late_labels += [correction] * rng.choice([1, 2])
    return {"live_examples": live_examples, "late_labels": late_labels}


def _generate_models(rng: random.Random) -> dict[str, list[tuple]]:
    models = [
        (2, 10.0, 1.0),
        (3, None, None),
        (5, 0.0, 0.3),
        (6, math.nan, 0.5),
        (2**35, 0.01, 0.5),
    ]
    weights = [
        (
            model_id,
            feature,
            rng.choice(
                [rng.gauss(_TRUE_WEIGHTS.get(feature, 0), 0.2)] * 30
                + [0.0, *NON_FINITE_VALUES]
            ),
        )
        for model_id, size in ((3, 30), (5, 900), (6, 10), (2**35, 300), (2**36, 20))
        for feature in [*range(size), 2001, 2002, 5000]
    ]
    return {"stored_models": models, "model_weights": weights}


def _generate_logs(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_deltas(keys: list[int]) -> list[tuple]:
        rows = [
            (
                round_no,
                block,
                key,
                rng.choice([rng.gauss(0, 0.1)] * 20 + [0.0, *NON_FINITE_VALUES]),
            )
            for round_no in (1, 2, 4)
            for block in range(2)
            for key in rng.sample(keys, len(keys) // 3)
        ]
        return rows + rng.sample(rows, 30) + rows[:1] * 100

    cancelling_deltas = [(1, 0, 700, 0.1), (2, 0, 700, 0.2), (4, 0, 700, -0.3)]
    cancelling_deltas += [(1, 1, 701, 0.5), (2, 1, 701, -0.5), (4, 1, 701, 0.25)]
    return {
        "weight_deltas": [
            *generate_deltas(list(range(90))),
            *cancelling_deltas,
            (5, 0, 1, math.nan),
        ],
        "residual_deltas": generate_deltas([FIRST_ROW_ID + i for i in range(300)]),
    }


def _generate_lines(rng: random.Random, count: int) -> list[tuple]:
    lines = list(EDGE_CASE_LINES)
    for i in range(count):
        label, cells = _generate_example(rng, size=600 if i == 3 else None)
        pairs = [f"{feature + 1}:{value / 3:.4f}" for feature, value in cells.items()]
        lines += [" ".join(["+1" if label > 1 else "-1", *pairs])] * (
            2 if i % 20 == 0 else 1
        )
    rng.shuffle(lines)
    file_names = ["b.dat"] * 4 + ["B.dat", "a-10.dat", "a-9.dat"]
    rows = [
        (FIRST_ROW_ID + 2 * i, rng.choice(file_names), line)
        for i, line in enumerate(lines)
    ]
    return [*rows, (1, "blank.dat", None)]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    rows = []
    for vec_id in range(120):
        vector = [rng.gauss(0, 1) for _ in range(6)]
        vector += [vector[0], 0.0, 1000 * rng.gauss(0, 1)]
        rows.append((vec_id, vector, round(3 + 2 * vector[0] - vector[2])))
    return [
        *rows,
        (200, None, 1),
        (201, [], 2),
        (202, NON_FINITE_VALUES, 3),
        (203, [1.0] * 20, None),
        (204, [None] * 10, 0),
    ]
