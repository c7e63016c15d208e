"""Tests for cross-validation from summed Gram matrices, using per-fold NumPy fits as the reference."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lossframe.operators.sampling import assign_folds
from lossframe.plans import validation
from tests.support import collect_sorted_rows


def fit_folds_separately(folder, result):
    """For each fold, fit on the remaining folds and return log-scale predictions for all claims."""
    claims = pd.read_parquet(f"{folder}/claims.parquet").set_index("id").loc[result.id]
    codes = (
        claims.filter(regex="^cat")
        .fillna("nan")
        .apply(lambda column: pd.factorize(column, sort=True)[0])
    )
    features = codes.join(claims.filter(regex="^cont").fillna(0))
    features, target = (features - features.mean()).assign(intercept=1.0).to_numpy(
        float
    ), np.log1p(claims.loss.to_numpy())
    train_masks = {
        fold: (result.fold != fold).to_numpy() for fold in sorted(set(result.fold))
    }
    return {
        fold: features @ np.linalg.lstsq(features[mask], target[mask])[0]
        for fold, mask in train_masks.items()
    }


def metrics(loss, pred):
    abs_error = (loss - pred).abs()
    mse = np.square(loss - pred).mean()
    pct_error = 100 * abs_error / loss.clip(np.finfo(float).eps)
    mape_metrics = {
        "mape": pct_error.mean(),
        "mape_nonzero": pct_error[loss > 0].mean(),
    }
    return {
        "mae": abs_error.mean(),
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / loss.var(ddof=0),
        **mape_metrics,
    }


def test_predictions_metric_diffs_and_report_match_per_fold_fits(
    spark, tables, tmp_path
):
    result = validation.cross_validate_baseline(spark, tables, str(tmp_path)).toPandas()
    assert list(result) == [
        "id",
        "fold",
        "loss",
        "pred_log",
        "pred",
        "mae_diff",
        "r2_diff",
    ]
    assert (
        len(result)
        == pd.read_parquet(f"{tables}/claims.parquet")
        .loss.between(0, np.inf, "left")
        .sum()
    )
    report, expected = (
        json.loads(next(tmp_path.glob("cross_validation/v*/report.json")).read_text()),
        [],
    )
    for fold, pred_log in fit_folds_separately(tables, result).items():
        in_fold = result.fold == fold
        test_metrics, train_metrics = (
            metrics(result.loss[mask], np.expm1(pred_log[mask]))
            for mask in (in_fold, ~in_fold)
        )
        assert result.pred_log[in_fold].to_numpy() == approx(
            pred_log[in_fold], abs=1e-6
        )
        assert result.mae_diff[in_fold].to_numpy() == approx(
            test_metrics["mae"] - train_metrics["mae"]
        )
        assert result.r2_diff[in_fold].to_numpy() == approx(
            train_metrics["r2"] - test_metrics["r2"]
        )
        expected += [
            {"fold": fold, "split": "test", "n": in_fold.sum(), **test_metrics}
        ]
        expected += [
            {"fold": fold, "split": "train", "n": (~in_fold).sum(), **train_metrics}
        ]
    assert report["folds"] == list(map(approx, expected))
    test_mae = pd.Series(row["mae"] for row in expected[::2])
    assert report["over_folds"]["test_mae"] == approx(
        test_mae.agg(["mean", "std", "min", "max"]).to_dict()
    )


def test_fit_is_exact_with_constant_collinear_and_offset_features(spark, tmp_path):
    rng = np.random.default_rng(4)
    x, y = rng.random((2, 90))
    features = {
        "cat1": "A",
        "cont1": x,
        "cont2": 3 * x + 1,
        "cont3": 0.1,
        "cont4": 1e7 + y,
        "cont5": np.nan,
    }
    loss = np.expm1(5 + x - y + rng.normal(0, 0.1, 90))
    pd.DataFrame({"id": range(90), **features, "loss": loss}).to_parquet(
        tmp_path / "claims.parquet"
    )
    result = validation.cross_validate_baseline(
        spark, str(tmp_path), folds=7, seed=1
    ).toPandas()
    for fold, pred_log in fit_folds_separately(tmp_path, result).items():
        assert result.pred_log[result.fold == fold].to_numpy() == approx(
            pred_log[result.fold == fold], abs=1e-6
        )
    summary = validation.cross_validation_summary(
        spark, str(tmp_path), folds=7, seed=1
    ).where("metric = 'mae'")
    (_, n_folds, test_mae), (_, _, train_mae) = collect_sorted_rows(
        summary, "split", "n_folds", "mean"
    )
    assert (n_folds, test_mae - train_mae) == (
        7,
        approx(result.groupby("fold").mae_diff.first().mean()),
    )


@pytest.mark.parametrize(("n_claims", "n_rows"), [(4, 0), (5, 5)])
def test_requires_at_least_one_claim_per_fold(spark, tmp_path, n_claims, n_rows):
    claims = pd.DataFrame(
        {
            "id": range(n_claims),
            "cat1": "A",
            "cont1": np.arange(float(n_claims)),
            "loss": 9.0,
        }
    )
    claims.to_parquet(tmp_path / "claims.parquet")
    assert (
        collect_sorted_rows(
            validation.cross_validate_baseline(spark, str(tmp_path)), "pred"
        )
        == [(approx(9),)] * n_rows
    )


def test_folds_are_balanced_and_depend_only_on_seed_and_keys(spark, any_limits):
    folds = collect_sorted_rows(assign_folds(spark.range(10_003), 5))
    assert sorted(Counter(fold for _, fold in folds).values()) == [
        2_000,
        2_000,
        2_001,
        2_001,
        2_001,
    ]
    assert (
        collect_sorted_rows(assign_folds(spark.range(10_002, -1, -1).repartition(7), 5))
        == folds
    )
    n_same_fold = len(
        set(collect_sorted_rows(assign_folds(spark.range(10_003), 5, seed=1)))
        & set(folds)
    )
    assert n_same_fold == approx(2_000, rel=0.1)
