import numpy as np
import pyarrow as pa
import pytest

from lossframe.functions.keyed import keyed_hash
from lossframe.llm import corpus, cotraining
from lossframe.llm.cotraining import CotrainingSettings
from lossframe.llm.logistic import SparseMatrix, fit_logistic
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

LABELS_SCHEMA = "doc_id bigint, quality int"
VIEWS_SCHEMA = (
    "doc_id bigint, text_hash bigint, content array<float>, metadata array<float>"
)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = rng.logistic(size=20_000) < features @ [2, -1] + 0.5
    model = fit_logistic(features, labels, penalty=0.01)
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_pseudo_label_exchanges_improve_accuracy(spark):
    """Each view samples two of the forty features of the document's class; the labelled rows cover only some."""
    rng = np.random.default_rng(2)

    def sample_features(label):
        return (
            np.bincount(40 * label + rng.integers(0, 40, 2), minlength=80)
            .astype(float)
            .tolist()
        )

    views = table(
        spark,
        VIEWS_SCHEMA,
        [(i, 0, sample_features(i % 2), sample_features(i % 2)) for i in range(1_500)],
    )
    labels = table(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(40)])

    def train_and_evaluate(train_df, exchanges):
        schedule = CotrainingSettings(
            exchanges=exchanges, per_exchange=150, confidence=0.9
        )
        model = cotraining.cotrain(train_df, labels, schedule=schedule)
        scored = model.score(views).collect()
        return (
            model,
            scored,
            np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored]),
        )

    model, scored, accuracy = train_and_evaluate(views, 2)
    assert model.received == pytest.approx({"content": 300, "metadata": 300}, rel=0.2)
    assert accuracy > 0.99 > train_and_evaluate(views, 0)[2]
    assert_same_rows(
        train_and_evaluate(views.union(views).repartition(5), 2)[1], scored
    )


def test_handles_edge_case_rows_and_labels(spark):
    # The uppercase texts are synthetic low-quality documents.
    rows = [
        (
            i,
            (
                make_random_text(i, 50)
                if i % 2
                else make_random_text(i, 50).upper().replace(" ", "!! ")
            ),
        )
        for i in range(60)
    ]
    views = cotraining.build_feature_views(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    )
    labels = [(i, i % 2) for i in range(30)] + [
        (1, 1),
        (40, 1),
        (40, 0),
        (41, None),
        (None, 0),
        (5_000, 1),
    ]
    schedule = CotrainingSettings(max_labelled=25, exchanges=1)

    def train_and_score(label_rows):
        model = cotraining.cotrain(
            views,
            with_conflicting_columns(table(spark, LABELS_SCHEMA, label_rows)),
            schedule=schedule,
        )
        return model.score(views).collect()

    scored = train_and_score(labels)
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for row in scored for value in row[1:]
    )
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(60)
    )
    assert {row.score for row in train_and_score([])} == {0.5}
    assert min(row.score for row in train_and_score([(1, 1), (3, 1)])) > 0.9


def reference_logistic_fit(features, labels, penalty):
    """Fit a logistic regression with full Newton steps and return a function that maps rows to log odds."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties, weights = np.append(np.full(features.shape[1], penalty), 1e-3), np.zeros(
        design.shape[1]
    )
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + np.diag(penalties)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalties * weights
        )
    return lambda rows: rows @ weights[:-1] + weights[-1]


def reference_view_scores(features, labelled_ids, labels, pseudo_labels):
    """Return the calibrated log odds of all rows and the calibrated out-of-fold log odds of the labelled rows."""

    def fit(train_mask):
        rows = [*labelled_ids[train_mask], *pseudo_labels]
        classes = np.array([*labels[train_mask], *pseudo_labels.values()])
        return reference_logistic_fit(
            features[rows], classes, cotraining.VIEW_L2_PENALTY
        )

    folds = np.zeros(len(labels), int)
    oof_logits = np.zeros((len(labels), 1))
    for rank, example in enumerate(sorted(range(len(labels)), key=lambda i: labels[i])):
        folds[example] = rank % cotraining.N_FOLDS
    for fold in set(folds):
        oof_logits[folds == fold, 0] = fit(folds != fold)(
            features[labelled_ids[folds == fold]]
        )
    calibrate = reference_logistic_fit(
        oof_logits, labels, cotraining.CALIBRATION_L2_PENALTY
    )
    return calibrate(fit(folds >= 0)(features)[:, None]), calibrate(oof_logits)


def reference_cotraining(views, labelled_ids, labels, schedule):
    """Return all scores and the pseudo-label count per view, assuming every confident prediction is exchanged."""
    pseudo_labels = [{}, {}]
    view_scores = [
        reference_view_scores(features, labelled_ids, labels, {}) for features in views
    ]
    for _ in range(schedule.exchanges):
        pool = set(range(len(views[0]))) - {
            *labelled_ids,
            *pseudo_labels[0],
            *pseudo_labels[1],
        }
        for (logits, _), received in zip(view_scores, reversed(pseudo_labels)):
            received |= {
                i: int(logits[i] > 0)
                for i in pool
                if 1 / (1 + np.exp(-abs(logits[i]))) >= schedule.confidence
            }
        view_scores = [
            reference_view_scores(features, labelled_ids, labels, received)
            for features, received in zip(views, pseudo_labels)
        ]
    logits, oof_logits = map(np.column_stack, zip(*view_scores))
    return 1 / (
        1
        + np.exp(
            -reference_logistic_fit(
                oof_logits, labels, cotraining.CALIBRATION_L2_PENALTY
            )(logits)
        )
    ), list(map(len, pseudo_labels))


def test_scores_match_reference_implementation(spark):
    labels = np.arange(400) % 2
    features = (
        (np.random.default_rng(3).normal(size=(2, 400, 4)) + labels[:, None])
        .astype("f4")
        .astype(float)
    )
    views = table(
        spark, VIEWS_SCHEMA, [(i, 0, *features[:, i].tolist()) for i in range(400)]
    )
    schedule = CotrainingSettings(exchanges=2, per_exchange=10_000, confidence=0.9)
    model = cotraining.cotrain(
        views,
        table(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(80)]),
        schedule=schedule,
    )

    ordered_df = views.filter("doc_id < 80").orderBy(
        keyed_hash("cotraining", schedule.seed, *corpus.DOC_KEY_COLUMNS)
    )
    labelled_ids = np.array([row.doc_id for row in ordered_df.collect()])
    expected_scores, pseudo_label_counts = reference_cotraining(
        features, labelled_ids, labels[labelled_ids], schedule
    )
    assert list(model.received.values()) == pseudo_label_counts and all(
        pseudo_label_counts
    )
    assert [row.score for row in sorted(model.score(views).collect())] == pytest.approx(
        expected_scores, abs=1e-3
    )


def test_sparse_fit_matches_dense_fit():
    rng, dense = np.random.default_rng(4), np.zeros((300, 50))
    indices = [rng.integers(0, 50, rng.integers(0, 12)) for _ in dense]
    values = [rng.normal(size=len(row_indices)) for row_indices in indices]
    for row, row_indices, row_values in zip(dense, indices, values):
        np.add.at(row, row_indices, row_values)
    # Some rows are empty, some have duplicate indices, and the last ten indices exceed the matrix width.
    dense, sparse = dense[:, :40], SparseMatrix(40, pa.array(values), pa.array(indices))
    labels = rng.logistic(size=300) < dense @ rng.normal(size=40)
    expected = reference_logistic_fit(dense, labels, 1.0)(dense)
    assert fit_logistic(sparse, labels, 1.0).log_odds(sparse) == pytest.approx(
        expected, abs=0.01
    )
    assert (
        SparseMatrix(2, pa.array([[1.0, None, 5.0], None, [], [0.0, 3.0]])) @ np.ones(2)
    ).tolist() == [1, 0, 0, 3]


def test_content_and_metadata_views_are_independent(spark):
    text = "Some plain words\nand some more, 12 of them"
    rows = [
        (1, text),
        (2, text.replace(" ", " \n\t"), "fr", "books"),
        (3, "X" * 16 + "\n" + "! " * 12 + "?"),
    ]
    views = cotraining.build_feature_views(documents(spark, rows)).orderBy("doc_id")
    content, metadata = (
        views.select(view, f"{view}_slots").collect() for view in cotraining.VIEWS
    )
    assert content[0] == content[1] != content[2]
    assert metadata[0] == metadata[2] != metadata[1]


def test_learns_discriminative_words_in_large_vocabulary(spark):
    """The classes differ only by one of ten words each, which collisions would mask with too few hash buckets."""
    rows = [
        (
            i,
            f"{make_random_text(i, 30, 5_000)} {'yea' if i % 2 else 'nay'}{'abcdefghij'[i // 2 % 10]}",
        )
        for i in range(900)
    ]
    views = cotraining.build_feature_views(documents(spark, rows))
    labels = table(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(600)])
    model = cotraining.cotrain(
        views.filter("doc_id < 600"), labels, schedule=CotrainingSettings(exchanges=0)
    )
    holdout_rows = model.score(views.filter("doc_id >= 600")).collect()
    assert (
        np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in holdout_rows]) > 0.98
    )


def test_max_entries_limits_training_examples(spark):
    """Each document has a unique feature index, which gets a nonzero weight only if the document is trained on."""
    rows = [(i, 0, [1.0, 1.0], [1.0], [i % 2, 2 + i]) for i in range(100)]
    views = table(spark, f"{VIEWS_SCHEMA}, content_slots array<int>", rows)
    labels = table(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(100)])
    model = cotraining.cotrain(
        views, labels, schedule=CotrainingSettings(exchanges=0, max_entries=59)
    )
    assert np.count_nonzero(model.views["content"].weights[2:]) == 20


def test_sparse_matmul_matches_dense_across_row_blocks():
    rng = np.random.default_rng(5)
    dense = rng.normal(size=(1_500, 900))
    weights = rng.normal(size=900)
    factors = rng.normal(size=1_500)
    sparse = SparseMatrix(900, pa.array(list(dense)))
    assert sparse @ weights == pytest.approx(
        dense @ weights
    ) and factors @ sparse == pytest.approx(factors @ dense)
