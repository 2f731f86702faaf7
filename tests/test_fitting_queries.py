"""Test that fitted models converge to the optimum found by a brute-force reference solver."""

from dataclasses import replace

import numpy as np
import pytest

from lariat.plans import fitting
from lariat.sources.model_store import load_model
from lariat.training.requests import requested_models
from tests import brute_force
from tests.brute_force import (
    Data,
    run_proximal_gradient,
    optimal_objective,
    soft_threshold,
)
from tests.support import collect_as_dict, run_sql


@pytest.fixture(scope="module")
def data(training_dir) -> Data:
    return brute_force.load_training_matrix(training_dir)


def extract_weights(df, data: Data, column: str = "coefficient") -> np.ndarray:
    """Return the weight vector, asserting that it covers exactly the features in `data` and is 0 for all-zero columns."""
    weights_by_feature = collect_as_dict(df, value=column)
    assert sorted(weights_by_feature) == data.feature_ids.tolist()
    weights = data.vector(weights_by_feature)
    assert not weights[data.sq_norms() == 0].any()
    return weights


@pytest.mark.parametrize(
    ("query", "l1_ratio"),
    [
        (fitting.fit_lasso, 1.0),
        (fitting.fit_elastic_net, 0.5),
        (fitting.fit_ridge, 0.0),
    ],
)
def test_penalised_least_squares(spark, training_dir, data, tmp_path, query, l1_ratio):
    weights = extract_weights(query(spark, training_dir, str(tmp_path)), data)
    assert data.objective(weights, 0.01, l1_ratio) <= 1.001 * optimal_objective(
        data, 0.01, l1_ratio
    )
    assert (np.abs(data.pulls(weights))[weights != 0] >= 0.005 * l1_ratio).mean() >= 0.9
    saved_model = load_model(spark, str(tmp_path))
    assert collect_as_dict(saved_model.coefficients) == dict(
        zip(data.feature_ids[weights != 0], weights[weights != 0], strict=True)
    )
    assert (
        saved_model.settings.items()
        >= {"reg_param": 0.01, "l1_ratio": l1_ratio, "converged": True}.items()
    )


def test_least_squares_on_dense_vectors(spark, training_dir):
    data = brute_force.dense_matrix(training_dir)
    weights = extract_weights(fitting.fit_least_squares(spark, training_dir), data)
    optimal_weights = np.linalg.lstsq(
        data.dense(np.ones(len(weights), bool)), data.labels
    )[0]
    assert data.objective(weights, 0) <= data.objective(
        optimal_weights, 0
    ) + 1e-6 * data.objective(0 * optimal_weights, 0)


def test_lasso_on_dense_vectors(spark, training_dir):
    data = brute_force.dense_matrix(training_dir)
    weights = extract_weights(fitting.fit_lasso_dense(spark, training_dir), data)
    assert data.objective(weights, 0.01) <= optimal_objective(
        data, 0.01
    ) + 1e-6 * data.objective(0 * weights, 0)
    assert not weights[np.abs(data.pulls(weights)) < 0.005].any()


def test_warm_start(spark, training_dir, data):
    initial_weights = brute_force.load_current_weights(training_dir)
    result_df = fitting.fit_warm_start(spark, training_dir)
    final_weights = collect_as_dict(result_df)
    assert (
        collect_as_dict(result_df, value="initial")
        == dict.fromkeys(data.feature_ids.tolist(), 0.0) | initial_weights
    )
    assert {feature for feature, weight in final_weights.items() if weight} <= set(
        data.feature_ids[data.sq_norms() > 0]
    )
    assert data.objective(
        data.vector(final_weights), 0.01, 0.5
    ) <= 1.001 * optimal_objective(data, 0.01, 0.5)


def test_certified_duality_gap(spark, training_dir, data, tmp_path):
    result_df = fitting.fit_to_certified_gap(spark, training_dir, str(tmp_path))
    weights = extract_weights(result_df, data)
    residuals = data.labels - data.scores(weights)
    dual_bound = (
        np.mean(data.labels * residuals - residuals**2 / 2)
        - (soft_threshold(data.pulls(weights), 0.005) ** 2).sum() / 0.01
    )
    (certificate,) = result_df.select("objective", "dual_bound").distinct().collect()
    assert tuple(certificate) == pytest.approx(
        (data.objective(weights, 0.01, 0.5), dual_bound), rel=1e-9
    )
    assert (
        certificate.objective - certificate.dual_bound <= 0.01 * certificate.objective
    )
    saved_settings = load_model(spark, str(tmp_path)).settings
    assert (
        saved_settings["dual_bound"] == certificate.dual_bound
        and saved_settings["rounds"] >= 1
    )


def test_group_lasso(spark, training_dir, data):
    result_df = fitting.fit_group_lasso(spark, training_dir)
    groups = np.unique(data.feature_ids // 8, return_inverse=True)[1]
    assert all(
        group == feature // 8
        for feature, group in collect_as_dict(result_df, value="group_id").items()
    )

    def compute_group_norms(weights):
        return np.sqrt(np.bincount(groups, weights**2))

    def prox(weights, step_size):
        return (
            weights
            * np.maximum(
                1 - 0.01 * step_size / np.maximum(compute_group_norms(weights), 1e-300),
                0,
            )[groups]
        )

    weights = extract_weights(result_df, data)
    optimal_weights = run_proximal_gradient(
        data, lambda scores: data.labels - scores, prox
    )
    objective, optimum = (
        data.objective(w, 0) + 0.01 * compute_group_norms(w).sum()
        for w in (weights, optimal_weights)
    )
    assert objective <= 1.001 * optimum
    assert not compute_group_norms(weights)[
        compute_group_norms(data.pulls(weights)) < 0.005
    ].any()


def test_scaled_lasso_with_intercept(spark, training_dir, data):
    result_df = fitting.fit_scaled_lasso_with_intercept(spark, training_dir)
    std_devs = np.sqrt(
        np.maximum(data.sq_norms() / data.n - data.correlate(np.ones(data.n)) ** 2, 0)
    )
    assert extract_weights(result_df, data, "std_dev") == pytest.approx(
        std_devs, abs=1e-7
    )

    def compute_centred_residuals(scores):
        return data.labels - scores - (data.labels - scores).mean()

    scaled_data = replace(
        data,
        values=data.values / np.where(std_devs > 0, std_devs, np.inf)[data.columns],
    )
    optimal_weights = run_proximal_gradient(
        scaled_data,
        compute_centred_residuals,
        lambda weights, step_size: soft_threshold(weights, 0.05 * step_size),
    )
    optimum = (
        np.mean(compute_centred_residuals(scaled_data.scores(optimal_weights)) ** 2) / 2
        + 0.05 * np.abs(optimal_weights).sum()
    )
    weights, ((intercept,),) = (
        extract_weights(result_df, data),
        result_df.select("intercept").distinct().collect(),
    )
    loss = np.mean((data.labels - intercept - data.scores(weights)) ** 2) / 2
    assert loss + 0.05 * std_devs @ np.abs(weights) <= 1.01 * optimum


def test_sparse_logistic(spark, training_dir):
    data = brute_force.load_libsvm_matrix(training_dir, "train")
    signs = np.where(data.labels > 0, 1.0, -1.0)
    optimal_weights = run_proximal_gradient(
        data,
        lambda scores: signs / (1 + np.exp(signs * scores)),
        lambda weights, step_size: soft_threshold(weights, 0.001 * step_size),
    )
    weights = extract_weights(fitting.fit_sparse_logistic(spark, training_dir), data)
    objective, optimum = (
        np.log1p(np.exp(-signs * data.scores(w))).mean() + 0.001 * np.abs(w).sum()
        for w in (weights, optimal_weights)
    )
    assert objective <= 1.01 * optimum


def test_refit_selected_features(spark, training_dir, data):
    result_df = fitting.refit_selected_features(spark, training_dir)
    lasso_weights = extract_weights(result_df, data, "lasso_coefficient")
    refit_weights = extract_weights(result_df, data, "refit_coefficient")
    assert data.objective(lasso_weights, 0.01) <= 1.001 * optimal_objective(data, 0.01)
    assert not refit_weights[lasso_weights == 0].any()
    optimal_weights = np.zeros(len(lasso_weights))
    optimal_weights[lasso_weights != 0] = np.linalg.lstsq(
        data.dense(lasso_weights != 0), data.labels
    )[0]
    assert data.objective(refit_weights, 0) <= data.objective(lasso_weights, 0)
    assert data.objective(refit_weights, 0) <= data.objective(
        optimal_weights, 0
    ) + 0.001 * data.objective(0 * optimal_weights, 0)


def test_one_model_per_cohort(spark, training_dir, data):
    models = {}
    for cohort, feature_id, coefficient in fitting.fit_per_cohort(
        spark, training_dir
    ).collect():
        models.setdefault(cohort, []).append((feature_id, coefficient))
    assert set(models) <= set(data.groups)
    for cohort in set(data.groups):
        cohort_data, model = data.where(data.groups == cohort), models.get(cohort, [])
        assert (
            sorted(feature for feature, _ in model)
            == cohort_data.feature_ids[np.unique(cohort_data.columns)].tolist()
        )
        assert cohort_data.objective(
            cohort_data.vector(model), 0.01, 0.5
        ) <= 1.01 * optimal_objective(cohort_data, 0.01, 0.5)


def test_requested_runs(spark, training_dir, data, tmp_path):
    requests_sql = "SELECT run_id, coalesce(reg_param, 0.01), coalesce(l1_ratio, 1) FROM run_requests"
    requests = run_sql(training_dir, requests_sql)
    runs = {
        run.run_id: run
        for run in fitting.fit_requested_runs(
            spark, training_dir, str(tmp_path)
        ).collect()
    }
    saved_coefficients = requested_models(spark, str(tmp_path)).read().collect()
    reasons = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/runs"), "run_id", "reason"
    )
    assert len(runs) == requests.num_rows
    for run_id, reg_param, l1_ratio in zip(*requests.to_pydict().values(), strict=True):
        run, weights = runs[run_id], data.vector(
            row[1:] for row in saved_coefficients if row.run_id == run_id
        )
        assert (run.reg_param, run.l1_ratio) == pytest.approx(
            (reg_param, l1_ratio), nan_ok=True
        )
        if 0 < reg_param < np.inf and 0 <= l1_ratio <= 1:
            assert (run.status, reasons[run_id]) == ("trained", None)
            assert run.objective == pytest.approx(
                data.objective(weights, reg_param, l1_ratio)
            )
            assert run.objective <= 1.01 * optimal_objective(data, reg_param, l1_ratio)
        else:
            assert (
                (run.status, run.objective) == ("rejected", None)
                and reasons[run_id]
                and not weights.any()
            )
