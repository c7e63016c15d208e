"""A quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses a page's content and the other its metadata. In each round, both score all unlabelled documents, and
each adds a sample of its high-confidence predictions to the other's training set as pseudo-labels. Finally, each view
is calibrated on out-of-fold predictions for the true labels, and the two views are combined.

The classifiers are fitted on bounded samples (see :class:`CotrainingSettings`). Pseudo-label selection and scoring
cover all rows, but only the vectors of training examples are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lossframe import runtime
from lossframe.functions.keyed import DEFAULT_SEED, keyed_hash, keyed_uniform
from lossframe.llm import corpus
from lossframe.llm.kernels import views as kernel
from lossframe.llm.logistic import LogisticModel, SparseMatrix, fit_logistic, sigmoid

VIEWS = ("content", "metadata")
WORD_BUCKETS = 1 << 18

# Capped because a view's weights (eight bytes per slot) are shipped to every task. Wider vectors raise an error.
MAX_SLOTS = 1 << 22

N_FOLDS = 4
VIEW_L2_PENALTY = 0.01
CALIBRATION_L2_PENALTY = 1.0


class CotrainingSettings(NamedTuple):
    """Sample sizes and thresholds for co-training.

    At most ``max_labelled`` true labels are sampled at random. In each of the ``exchanges`` rounds, a view
    pseudo-labels about ``per_exchange`` documents whose predicted class has a calibrated probability of at least
    ``confidence``, stratified to match the class distribution of the true labels.

    Long documents have long vectors, so the labelled sample and each round's sample are also truncated after the
    document that brings their total vector length to ``max_entries``.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    per_exchange: int = 1_000
    confidence: float = 0.95
    seed: int = DEFAULT_SEED
    max_entries: int = 3_000_000


@dataclass(frozen=True)
class QualityModel:
    """A co-trained quality classifier.

    ``views`` predict calibrated log odds, which ``combination`` weights. ``received`` counts each view's pseudo-labels.
    """

    views: Mapping[str, LogisticModel]
    combination: LogisticModel
    received: Mapping[str, int]

    def score(self, views: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and good-quality probabilities: ``content_score``, ``metadata_score``, ``score``.

        The rows need not come from the training data. Feature slots not seen in training are ignored.
        """
        weights, intercept = self.combination
        combined_log_odds = sum(
            (float(weight) * col(view) for view, weight in zip(VIEWS, weights)),
            lit(intercept),
        )
        view_scores = [sigmoid(view).alias(f"{view}_score") for view in VIEWS]
        log_odds_df = views.select("doc_id", *_predict_log_odds(views, self.views))
        return log_odds_df.select(
            "doc_id", *view_scores, sigmoid(combined_log_odds).alias("score")
        )


def build_feature_views(
    docs: DataFrame,
    tag_columns: Sequence[str] = ("source", "lang"),
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Compute and checkpoint each row's ``doc_id``, ``text_hash`` and sparse ``content`` and ``metadata`` vectors.

    Content features are hashed words, word shapes and their repetition. Metadata features are the values of
    ``tag_columns`` (null is its own category) and the page's size and layout. Null text is treated as empty.

    ``content_slots`` and ``metadata_slots`` hold the indices of the sparse values. Co-training also accepts dense
    vectors, such as embeddings, which need no index column.
    """
    tags = [concat_ws("=", lit(name), col(name).cast("string")) for name in tag_columns]
    pages = docs.select(
        *corpus.key(),
        corpus.text_bytes(),
        array(*tags).cast("array<binary>").alias("tags"),
    )
    vector_schema = StructType.fromDDL(
        ", ".join(f"{view} array<float>, {view}_slots array<int>" for view in VIEWS)
    )
    schema = StructType([*pages.select(*corpus.DOC_KEY_COLUMNS).schema, *vector_schema])
    return runtime.checkpoint(
        pages.mapInArrow(partial(kernel.describe, word_buckets=word_buckets), schema)
    )


def cotrain(
    views: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    schedule: CotrainingSettings = CotrainingSettings(),
) -> QualityModel:
    """Train on the output of :func:`build_feature_views` and a table with ``doc_id`` and a 0/1 ``label`` column.

    Null, conflicting and unmatched labels are ignored, and duplicate rows count once. With no labels, every score is
    0.5; with labels of only one class, every document is assigned to that class. The result does not depend on row
    order or partitioning.
    """
    vector_columns = [
        name for view in VIEWS for name in _get_view_columns(views.columns, view)
    ]
    key = keyed_hash("cotraining", schedule.seed, *corpus.DOC_KEY_COLUMNS).alias("key")
    n_entries = sum(coalesce(array_size(view), lit(0)) for view in VIEWS).alias(
        "entries"
    )
    keyed_views = views.select("doc_id", key, n_entries, *vector_columns)

    labelled = _collect_feature_vectors(
        keyed_views,
        _sample_labelled_docs(keyed_views, labels, label, schedule.max_labelled),
        schedule.max_entries,
    )
    learners = {
        view: _ViewLearner(view, width, labelled)
        for view, width in _get_view_dimensions(views).items()
    }
    true_labels = labelled["label"].to_numpy()
    training_keys = labelled.select(["key"])
    for round_index in range(schedule.exchanges if len(set(true_labels)) == 2 else 0):
        models = {view: learner.model for view, learner in learners.items()}
        unlabelled = keyed_views.join(
            _keys(keyed_views, training_keys), "key", "left_anti"
        )
        pseudo_labels = _sample_pseudo_labels(
            unlabelled, models, true_labels.mean(), schedule, round_index
        )
        pseudo_labelled = _collect_feature_vectors(
            keyed_views, pseudo_labels, schedule.max_entries
        )
        training_keys = pa.concat_tables(
            [training_keys, pseudo_labelled.select(["key"])], promote_options="default"
        )
        for view, learner in learners.items():
            learner.learn(
                pseudo_labelled.filter(pc.equal(pseudo_labelled["pupil"], view))
            )

    oof_log_odds = np.column_stack(
        [learner.unseen_odds for learner in learners.values()]
    )
    return QualityModel(
        {view: learner.model for view, learner in learners.items()},
        fit_logistic(oof_log_odds, true_labels, CALIBRATION_L2_PENALTY),
        {view: learner.received for view, learner in learners.items()},
    )


class _ViewLearner:
    """Trains one view's calibrated ``model``. ``unseen_odds`` holds the out-of-fold log odds of the labelled examples."""

    def __init__(self, view: str, width: int, labelled: pa.Table):
        self._width = width
        self._examples = labelled.select(
            ["label", *_get_view_columns(labelled.column_names, view)]
        )
        self._true_labels = labelled["label"].to_numpy()
        # Stratify the folds by assigning each class round-robin.
        self._folds = np.argsort(np.argsort(self._true_labels, kind="stable")) % N_FOLDS
        self._fits: list[LogisticModel | None] = [None] * (N_FOLDS + 1)
        self.received = 0
        self._fit()

    def learn(self, pseudo_labelled: pa.Table) -> None:
        if pseudo_labelled.num_rows:
            self.received += pseudo_labelled.num_rows
            new_examples = pseudo_labelled.select(self._examples.column_names)
            self._examples = pa.concat_tables(
                [self._examples, new_examples], promote_options="default"
            )
            self._fit()

    def _fit(self) -> None:
        labels, *vectors = (
            column.combine_chunks() for column in self._examples.columns
        )
        features = SparseMatrix(self._width, *vectors)
        folds = np.append(self._folds, np.full(self.received, -1))
        fit = partial(fit_logistic, features, labels.to_numpy(), VIEW_L2_PENALTY)
        # The last fit uses all rows. Each warm-starts from its own weights, as the others would leak its fold's labels.
        with ThreadPoolExecutor(N_FOLDS + 1) as executor:
            self._fits = list(
                executor.map(
                    fit, self._fits, [folds != fold for fold in range(N_FOLDS + 1)]
                )
            )
        *fold_models, full_model = self._fits
        log_odds_by_fold = np.array([model.log_odds(features) for model in fold_models])
        oof_log_odds = log_odds_by_fold[self._folds, np.arange(len(self._folds)), None]
        calibration = fit_logistic(
            oof_log_odds, self._true_labels, CALIBRATION_L2_PENALTY
        )
        self.model, self.unseen_odds = full_model.then(
            calibration
        ), calibration.log_odds(oof_log_odds)


def _get_view_columns(columns: Sequence[str], view: str) -> list[str]:
    """Return the names of a view's value column and, if the view is sparse, its index column."""
    return [name for name in (view, f"{view}_slots") if name in columns]


def _predict_log_odds(
    views: DataFrame, models: Mapping[str, LogisticModel]
) -> list[Column]:
    return [
        models[view].log_odds_of(*_get_view_columns(views.columns, view)).alias(view)
        for view in VIEWS
    ]


def _get_view_dimensions(views: DataFrame) -> dict[str, int]:
    def get_width(view: str) -> Column:
        return (
            array_max(f"{view}_slots") + 1
            if f"{view}_slots" in views.columns
            else array_size(view)
        )

    widths = (
        views.agg(*[F.max(get_width(view)).alias(view) for view in VIEWS])
        .fillna(0)
        .first()
        .asDict()
    )
    if max(widths.values()) > MAX_SLOTS:
        raise ValueError(
            f"A view may have {MAX_SLOTS} slots, not {max(widths.values())}."
        )
    return widths


def _sample_labelled_docs(
    keyed_views: DataFrame, labels: DataFrame, label: str, sample_size: int
) -> pa.Table:
    """Collect ``key``, ``label`` and ``entries`` for the ``sample_size`` labelled documents with the smallest keys."""
    label_value = col(label).cast("int")
    valid_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_value).alias("label"), F.max(label_value).alias("highest"))
        .filter("label = highest AND label IN (0, 1)")
    )
    distinct_docs = keyed_views.groupBy("doc_id", "key").agg(
        F.max("entries").alias("entries")
    )
    return (
        distinct_docs.join(valid_labels, "doc_id")
        .select("key", "label", "entries")
        .orderBy("key")
        .limit(sample_size)
        .toArrow()
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, LogisticModel],
    positive_rate: float,
    schedule: CotrainingSettings,
    round_index: int,
) -> pa.Table:
    """Sample each view's confident predictions as ``key``, ``pupil`` (the receiving view), ``label`` and ``entries``."""
    scored = unlabelled.select("key", "entries", *_predict_log_odds(unlabelled, models))
    view_pairs = zip(VIEWS, reversed(VIEWS))
    predictions = [
        struct(lit(target).alias("pupil"), col(source).alias("odds"))
        for source, target in view_pairs
    ]
    confident = runtime.checkpoint(
        scored.select("key", "entries", inline(array(*predictions)))
        .filter(
            F.abs("odds") >= math.log(schedule.confidence / (1 - schedule.confidence))
        )
        .withColumn("label", (col("odds") > 0).cast("int"))
    )
    n_positive = round(schedule.per_exchange * positive_rate)
    target_count = when(col("label") == 1, n_positive).otherwise(
        schedule.per_exchange - n_positive
    )

    # Counting the four strata first lets each task sample independently, which avoids a global sort.
    strata_columns = ["pupil", "label"]
    random_value = keyed_uniform(f"exchange {round_index}", schedule.seed, "key")
    strata_sizes = confident.groupBy(*strata_columns).agg(
        approx_count_distinct("key").alias("size")
    )
    sampled = confident.join(broadcast(strata_sizes), strata_columns).filter(
        random_value * col("size") < target_count
    )
    return (
        sampled.groupBy("key", *strata_columns)
        .agg(F.max("entries").alias("entries"))
        .toArrow()
    )


def _collect_feature_vectors(
    keyed_views: DataFrame, sample: pa.Table, max_entries: int
) -> pa.Table:
    """Return ``sample`` in key order with both views' vectors, truncated after the row that reaches ``max_entries``."""
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    entries = sample["entries"].to_numpy()
    sample = sample.filter(np.cumsum(entries) - entries < max_entries)
    # Duplicate rows of a document may have different tags, so take the minimum to deduplicate deterministically.
    min_vectors = F.min(
        struct(
            *[
                name
                for view in VIEWS
                for name in _get_view_columns(keyed_views.columns, view)
            ]
        )
    ).alias("least")
    matched = (
        keyed_views.join(_keys(keyed_views, sample), "key", "left_semi")
        .groupBy("key")
        .agg(min_vectors)
    )
    vectors = matched.select("key", "least.*").toArrow()
    vectors = vectors.drop_columns("key").take(
        pc.index_in(sample["key"], vectors["key"].combine_chunks())
    )
    return pa.table(
        [*sample.columns, *vectors.columns],
        [*sample.column_names, *vectors.column_names],
    )


def _keys(keyed_views: DataFrame, examples: pa.Table) -> DataFrame:
    """Return the example keys as a broadcast DataFrame. Its size is bounded by :class:`CotrainingSettings`."""
    keys = [(key,) for key in examples["key"].to_pylist()]
    return broadcast(
        runtime.create_local_df(keyed_views.sparkSession, keys, "key bigint")
    )
