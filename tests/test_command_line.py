"""End-to-end tests for the CLI commands."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lariat.cli import build_parser, main
from lariat.sources.model_store import load_model
from lariat.workspace import shared_folder
from tests import brute_force, tiny
from tests.support import get_test_data_dir, collect_sorted_rows, run_sql


@pytest.fixture
def files(spark, tmp_path) -> tuple[str, str]:
    # The last training line is intentionally invalid.
    (tmp_path / "train.dat").write_text("\n".join([*tiny.TRAIN_LINES, "1 0:1"]))
    (tmp_path / "test.dat").write_text("\n".join(["# held out", *tiny.TEST_LINES]))
    return f"{tmp_path}/train.dat", f"{tmp_path}/test.dat"


def test_defaults():
    options = vars(
        build_parser().parse_args(["train", "--train", "a", "--output", "b"])
    )
    expected = {
        "reg_param": 0.01,
        "l1_ratio": 1,
        "num_blocks": 1,
        "rounds": 200,
        "local_fraction": 1,
        "seed": 0,
    }
    assert (
        options.items()
        >= (expected | {"trace_every": 10, "order": "random", "test": None}).items()
    )


def test_train_writes_trace_model_and_quarantine(spark, files, tmp_path):
    solver_args = [
        "--reg-param=0.6",
        "--num-blocks=2",
        "--rounds=12",
        "--local-fraction=4",
        "--trace-every=4",
    ]
    main(
        [
            "train",
            "--train",
            files[0],
            "--test",
            files[1],
            "--output",
            f"{tmp_path}/out",
            *solver_args,
        ]
    )
    trace = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/trace"))
    rounds, n_train, n_test, objectives, test_rmses, elapsed_times = zip(
        *trace, strict=True
    )
    assert (rounds, n_train, n_test) == ((4, 8, 12), (5,) * 3, (3,) * 3)
    assert list(objectives) == sorted(objectives, reverse=True) and list(
        elapsed_times
    ) == sorted(elapsed_times)
    assert objectives[-1] == pytest.approx(53 / 45, rel=1e-3)
    w0, w1, w2 = tiny.dense(load_model(spark, f"{tmp_path}/out/model").coefficients)
    assert test_rmses[-1] == pytest.approx(
        math.sqrt(((2 - w0 - w1) ** 2 + (1 + 2 * w2) ** 2 + 1) / 3)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/train")
    assert collect_sorted_rows(quarantine_df, "file_name", "line") == [
        ("train.dat", "1 0:1")
    ]


def test_100_random_rounds_close_most_of_optimality_gap(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    lines = (
        run_sql(data_dir, "SELECT coalesce(line, '') FROM train_lines")
        .column(0)
        .to_pylist()
    )
    (tmp_path / "train.dat").write_text("\n".join(["# all files", *lines]))
    solver_args = [
        "--reg-param=0.001",
        "--num-blocks=4",
        "--rounds=100",
        "--local-fraction=0.1",
    ]
    main(
        [
            "train",
            "--train",
            f"{tmp_path}/train.dat",
            "--output",
            f"{tmp_path}/out",
            *solver_args,
        ]
    )
    objectives = [
        value
        for _, value in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/trace"), "round", "objective"
        )
    ]
    data = brute_force.load_libsvm_matrix(data_dir, "train")
    baseline = data.objective(data.vector([]), 0.001)
    optimum = brute_force.optimal_objective(data, 0.001)
    assert (
        objectives == sorted(objectives, reverse=True)
        and 0.7 <= (baseline - objectives[-1]) / (baseline - optimum) <= 1
    )


def test_stored_matrix_and_text_input_train_same_model_with_declared_num_features(
    spark, files, tmp_path
):
    solver_args = [
        "--reg-param=0.2",
        "--num-blocks=2",
        "--rounds=2",
        "--local-fraction=0.1",
        "--num-features=70",
    ]
    main(
        [
            "store",
            "--train",
            files[0],
            "--output",
            f"{tmp_path}/matrix",
            "--num-blocks=2",
        ]
    )
    main(
        [
            "train",
            "--train",
            f"{tmp_path}/matrix",
            "--stored",
            "--output",
            f"{tmp_path}/stored",
            *solver_args,
        ]
    )
    main(["train", "--train", files[0], "--output", f"{tmp_path}/text", *solver_args])
    matrix_model, text_model = (
        load_model(spark, f"{tmp_path}/{name}/model") for name in ("stored", "text")
    )
    assert (
        collect_sorted_rows(matrix_model.coefficients)
        == collect_sorted_rows(text_model.coefficients)
        != []
    )
    assert (
        matrix_model.settings == text_model.settings
        and matrix_model.settings["steps_per_block"] == 3
    )


def test_train_raises_when_num_features_is_too_small(files, tmp_path):
    with pytest.raises(ValueError, match="has index 3"):
        main(
            [
                "train",
                "--train",
                files[0],
                "--output",
                f"{tmp_path}/out",
                "--num-features=2",
            ]
        )


def test_score_after_fit_is_idempotent(spark, files, tmp_path):
    main(
        [
            "fit",
            "--train",
            files[0],
            "--output",
            f"{tmp_path}/out",
            "--reg-param=0.6",
            "--tolerance=1e-9",
        ]
    )
    for _ in range(2):
        main(
            [
                "score",
                "--model",
                f"{tmp_path}/out/model",
                "--input",
                files[1],
                "--output",
                f"{tmp_path}/scores",
            ]
        )
    predictions = [
        tuple(row)
        for row in spark.read.parquet(f"{tmp_path}/scores/predictions").collect()
    ]
    expected = [(2, 2.0, pytest.approx(8 / 9)), (3, -1.0, 0.0), (4, 1.0, 0.0)]
    assert predictions == [("test.dat", *row) for row in expected]


def test_same_name_files_are_not_merged_and_temp_files_are_removed(
    spark, files, tmp_path
):
    for subdir, line in {"x": "1 1:9", "y": "1 1:90"}.items():
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "a.dat").write_text(line)
    scratch_dir = Path(urlparse(shared_folder(spark)).path, "lariat")
    input_glob = f"{tmp_path}/in/*/a.dat"
    existing_paths = set(scratch_dir.glob("parsed-lines-*"))
    main(
        [
            "fit",
            "--train",
            files[0],
            "--output",
            f"{tmp_path}/out",
            "--reg-param=0.6",
            "--tolerance=1e-9",
        ]
    )
    main(
        [
            "score",
            "--model",
            f"{tmp_path}/out/model",
            "--input",
            input_glob,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    main(["validate", "--train", input_glob, "--output", f"{tmp_path}/out"])
    predictions = spark.read.parquet(f"{tmp_path}/out/predictions").collect()
    assert [row.prediction for row in predictions] == pytest.approx([7, 70])
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/report"), "file_name", "n_lines"
        )
        == [("a.dat", 1)] * 2
    )
    assert set(scratch_dir.glob("parsed-lines-*")) == existing_paths


def test_validate(spark, files, tmp_path):
    main(["validate", "--train", files[0], "--output", f"{tmp_path}/out"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/report")) == [
        ("train", "train.dat", 6, 5, 0, 1, 0, 3)
    ]
