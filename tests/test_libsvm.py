"""Tests for LIBSVM parsing and file handling."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lariat.functions.libsvm import parse_libsvm
from lariat.operators.matrix import to_examples
from lariat.workspace import create_small_dataframe
from tests.support import collect_sorted_rows

INVALID_PAIR_ERROR = "token is not an index:value pair"

# Synthetic input lines, mapped to the expected (label, features) or rejection reason.
CASES = {
    "1.5 1:2 3:-0.5": (1.5, [(0, 2.0), (2, -0.5)]),
    "+1 5:1e-3": (1.0, [(4, 0.001)]),
    "-1": (-1.0, []),
    "2 2:0": (2.0, [(1, 0.0)]),
    " \t.5  3:1.\t\t001:2E+1 ": (0.5, [(0, 20.0), (2, 1.0)]),
    "1 1:1 01:2": "repeated index",
    "1 0:1": "index out of range",
    "1 6:1": "index out of range",
    "1 1:1 99999999999999999999:1": "index out of range",
    "1 1:1e999": "value overflows",
    "-1e999 1:1": "label overflows",
    "x 1:1": "label is not a number",
    "1:1": "label is not a number",
    "1 1:NaN": INVALID_PAIR_ERROR,
    "1 2": INVALID_PAIR_ERROR,
    "1 1:2:3": INVALID_PAIR_ERROR,
    "1 qid:3 1:1": INVALID_PAIR_ERROR,
    "1 1:1 # note": INVALID_PAIR_ERROR,
}


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir()
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (directory / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(directory)


def test_parses_valid_lines_and_reports_rejection_reasons(spark):
    lines_df = create_small_dataframe(
        spark, zip([*CASES, None, " ", "# 1 1:1"]), "line string"
    )
    parsed_rows = parse_libsvm(lines_df, num_features=5).collect()
    actual = {
        row.line: row.reason or (row.label, row.features)
        for row in parsed_rows
        if row.status != "skipped"
    }
    assert actual == CASES
    assert all(
        (row.status == "ok") == (row.features is not None) == (row.label is not None)
        for row in parsed_rows
    )


def test_parses_long_line_without_truncation(spark):
    line = "1 " + " ".join(f"{index}:0.5" for index in range(200_000, 0, -1))
    parsed_df = parse_libsvm(
        create_small_dataframe(spark, [(line,), (f"{line} x",)], "line string")
    )
    assert collect_sorted_rows(
        parsed_df.select("status", F.array_size("features"))
    ) == [("malformed", None), ("ok", 200_000)]
