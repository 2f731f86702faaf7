"""Tests that queries match their reference SQL on both the small-data and large-data code paths."""

import pytest

from lariat.plans import evaluation, inspection, maintenance, reshaping, text
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql

QUERIES = {
    name.removesuffix("_SQL").lower(): (
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
    )
    for module in (text, reshaping, evaluation, inspection, maintenance)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}

QUERIES_WITH_LOOKUPS = [
    "predict",
    "explain_predictions",
    "residuals",
    "rmse",
    "optimality_check",
    "duality_gap",
    "collinear_model_features",
    "unseen_feature_coverage",
    "upsert_examples",
]


@pytest.fixture(scope="module")
def no_examples_dir(tmp_path_factory) -> str:
    tables = {
        "stored_models": [(1, None, None)],
        "row_labels": [(1, None, "north")],
        "matrix_cells": [(1, 0, 1.0)],
        "run_requests": [(1, None, None, None, None, None)],
    }
    return write_tables(tmp_path_factory.mktemp("no-examples"), tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_without_examples(spark, no_examples_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, no_examples_dir), no_examples_dir, sql)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_with_low_broadcast_limit(spark, awkward_dir, limits, name):
    query, sql = QUERIES[name]
    with limits(broadcast_bytes=1000, cells_per_task=20, models_per_pass=2):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
