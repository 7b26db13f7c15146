"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and the other uses metadata features. Both are
first trained on the labelled documents. In each round (exchange), both score the whole corpus, and
each model's high-confidence predictions become pseudo-labels for the other. Finally, each model is
calibrated on held-out true labels, and their log-odds are averaged, weighted by held-out skill.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, pmod

from ballast.llm.logistic import (
    TrainingExamples,
    fit_logistic,
    log_losses,
    margins,
    sigmoid,
    sum_over_chunks,
)
from ballast.llm.quality_views import (
    CONTENT,
    METADATA,
    map_views,
    packed_views,
    unpack_views,
)
from ballast.llm.tables import (
    broadcast_if_small,
    store,
    stores_result,
    choose_num_partitions,
    with_struct_fields,
)

NUM_FOLDS = 3

# Feature columns and L2 penalty per view. Frequency features vary far less than indicator features.
VIEWS = ((CONTENT, 0.01), (METADATA, 1.0))

# Rows needed to justify the overhead of an extra task: FEW_ROWS if a core is free, and TASK_ROWS
# if the task has to wait for one.
FEW_ROWS, TASK_ROWS = 1 << 13, 1 << 17

SCORES_TYPE = pa.struct(
    {
        "quality_score": pa.float64(),
        "content_score": pa.float64(),
        "metadata_score": pa.float64(),
        "kept": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ViewClassifier:
    """A calibrated single-view classifier. `skill` is the fraction of label entropy it explains."""

    columns: slice
    weights: np.ndarray
    skill: float
    pseudo_labels: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return margins(self.weights, features[:, self.columns])


@dataclass(frozen=True)
class QualityModel:
    content: ViewClassifier
    metadata: ViewClassifier
    metadata_columns: tuple[str, ...]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality_score`, the per-view scores, and a `kept` flag based on `threshold`.

        Scores are probabilities of good quality, computed on the full text. Existing columns with
        the same names are overwritten. Null text is scored as an empty string and null metadata as
        a separate category, but a whitespace-only document is never kept. Identical rows get
        identical scores, and an empty input returns no rows.
        """
        view_weights = np.array([self.content.skill, self.metadata.skill]) + 1e-9

        def score_batch(features: np.ndarray) -> pa.Array:
            view_log_odds = [
                self.content.log_odds(features),
                self.metadata.log_odds(features),
            ]
            combined = sigmoid(np.average(view_log_odds, axis=0, weights=view_weights))
            columns = [combined, *map(sigmoid, view_log_odds), combined >= threshold]
            return pa.StructArray.from_arrays(columns, fields=list(SCORES_TYPE))

        scored_df = with_struct_fields(
            docs, map_views(docs, self.metadata_columns, score_batch, SCORES_TYPE)
        )
        return scored_df.withColumn(
            "kept", col("kept") & col("text").rlike(r"\S").eqNullSafe(True)
        )


@stores_result
def _build_training_rows(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str]
) -> DataFrame:
    """Return `views`, `label` and `fold` for each document id with consistent labels.

    All other documents are deduplicated on `views` and included with a null label and fold -1.
    """
    features_df = store(
        docs.select("doc_id", packed_views(docs, metadata).alias("views"))
    )
    valid_labels_df = store(
        labels.groupBy("doc_id")
        .agg(avg((col("quality").cast("double") > 0).cast("double")).alias("label"))
        .filter(col("label").isin(0.0, 1.0))
    )
    joined_df = features_df.join(
        broadcast_if_small(valid_labels_df, valid_labels_df.count()), "doc_id", "left"
    )
    labelled_df = (
        joined_df.filter(col("label").isNotNull())
        .groupBy("doc_id", "label")
        .agg(F.max("views").alias("views"))
        .select("views", "label", pmod(F.hash("views"), lit(NUM_FOLDS)).alias("fold"))
    )
    unlabelled_df = (
        joined_df.filter(col("label").isNull())
        .select("views", "label", lit(-1))
        .distinct()
    )
    num_rows = features_df.count()
    num_partitions = min(
        num_rows // FEW_ROWS + 1,
        choose_num_partitions(features_df, num_rows, TASK_ROWS),
    )
    # Sort so that floating-point sums over these rows are reproducible across runs.
    return (
        labelled_df.union(unlabelled_df)
        .repartition(num_partitions, "views")
        .sortWithinPartitions("label", "views")
    )


def _unpack_training_rows(
    piece: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and folds of a batch of training rows. Null labels become NaN."""
    labels = piece["label"].to_numpy(zero_copy_only=False)
    return unpack_views(piece["views"]).astype(float), labels, piece["fold"].to_numpy()


def _assign_pseudo_labels(
    teachers: Sequence[ViewClassifier], confidence: float, features: np.ndarray
) -> np.ndarray:
    """Return one row of pseudo-labels per view, taken from the other view's predictions.

    A label is 1 or -1 where the other view is confident and this view does not confidently
    disagree, and 0 otherwise.
    """
    probabilities = sigmoid(
        np.array([teacher.log_odds(features) for teacher in teachers])
    )
    confident_labels = (probabilities >= confidence).astype(np.int8) - (
        probabilities <= 1 - confidence
    )
    return confident_labels[::-1] * (confident_labels.prod(axis=0) >= 0)


@dataclass(frozen=True)
class _Exchange:
    """One co-training round.

    `counts` is the number of pseudo-labels each view receives, and `worth` caps their total sample
    weight per view.
    """

    teachers: Sequence[ViewClassifier]
    confidence: float
    counts: np.ndarray
    worth: int

    @classmethod
    def over(
        cls,
        training_df: DataFrame,
        teachers: Sequence[ViewClassifier],
        confidence: float,
        max_total_weight: int,
    ) -> "_Exchange":
        def count_pseudo_labels(piece: pa.RecordBatch) -> list[np.ndarray]:
            return [
                np.count_nonzero(
                    _assign_pseudo_labels(
                        teachers, confidence, _unpack_training_rows(piece)[0]
                    ),
                    axis=1,
                )
            ]

        (counts,) = sum_over_chunks(
            training_df.filter(col("label").isNull()),
            count_pseudo_labels,
            [len(teachers)],
        )
        return cls(teachers, confidence, counts, max_total_weight)

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Return the pseudo-labels scaled by their sample weight, which is capped at 1."""
        sample_weights = np.minimum(self.worth / np.maximum(self.counts, 1), 1)
        return sample_weights[:, None] * _assign_pseudo_labels(
            self.teachers, self.confidence, features
        )


def _build_examples(
    exchanges: Sequence[_Exchange], piece: pa.RecordBatch
) -> list[TrainingExamples]:
    """Build training sets from the true labels and pseudo-labels.

    Each view gets one set per held-out fold, followed by one that includes all folds.
    """
    features, labels, folds = _unpack_training_rows(piece)
    is_unlabelled = np.isnan(labels)
    votes = np.zeros((len(VIEWS), 1 + len(exchanges), len(labels)))
    votes[:, 0] = np.where(is_unlabelled, 0, 2 * labels - 1)
    for round_idx, exchange in enumerate(exchanges, 1):
        votes[:, round_idx, is_unlabelled] = exchange.votes(features[is_unlabelled])
    examples = []
    for (columns, _), view_votes in zip(VIEWS, votes):
        positive_weights = np.maximum(view_votes, 0).sum(axis=0)
        sample_weights = np.abs(view_votes).sum(axis=0)
        for fold in range(NUM_FOLDS + 1):
            mask = (sample_weights > 0) & (folds != fold)
            examples.append(
                TrainingExamples(
                    features[mask, columns],
                    positive_weights[mask] / sample_weights[mask],
                    sample_weights[mask],
                )
            )
    return examples


def _calibrate_models(
    labelled_df: DataFrame,
    num_negative: int,
    num_positive: int,
    models: Sequence[np.ndarray],
    pseudo_label_counts: np.ndarray,
) -> list[ViewClassifier]:
    """Apply Platt scaling on held-out labels to the `models` fitted on `_build_examples` output."""
    models_by_view = [
        models[start : start + NUM_FOLDS + 1]
        for start in range(0, len(models), NUM_FOLDS + 1)
    ]

    def build_calibration_examples(piece: pa.RecordBatch) -> list[TrainingExamples]:
        """Return an intercept-only set for the prior, then each view's out-of-fold log-odds."""
        features, labels, folds = _unpack_training_rows(piece)
        smoothed_labels = np.where(
            labels == 1, 1 - 1 / (num_positive + 2), 1 / (num_negative + 2)
        )
        examples = [TrainingExamples(features[:, :0], smoothed_labels)]
        for (columns, _), fold_models in zip(VIEWS, models_by_view):
            log_odds = np.zeros((len(labels), 1))
            for fold in range(NUM_FOLDS):
                log_odds[folds == fold, 0] = margins(
                    fold_models[fold], features[folds == fold, columns]
                )
            examples.append(TrainingExamples(log_odds, smoothed_labels))
        return examples

    initial_weights = [np.zeros(1), *(np.array([1.0, 0.0]) for _ in VIEWS)]
    calibrators = fit_logistic(
        labelled_df,
        build_calibration_examples,
        [1e-3] * len(initial_weights),
        initial_weights,
    )

    def sum_log_losses(piece: pa.RecordBatch) -> list[np.ndarray]:
        log_odds = [
            margins(calibrator, examples.features)
            for calibrator, examples in zip(
                calibrators, build_calibration_examples(piece)
            )
        ]
        return [log_losses(np.array(log_odds), piece["label"].to_numpy()).sum(axis=1)]

    entropy, *losses = sum_over_chunks(labelled_df, sum_log_losses, [len(calibrators)])[
        0
    ].tolist()
    classifiers = []
    for view_idx, (columns, _) in enumerate(VIEWS):
        weights, (slope, intercept), skill = (
            models_by_view[view_idx][-1],
            calibrators[1 + view_idx],
            0.0,
        )
        # Skip calibration when there are too few labels to hold out, so a fold lacks a whole class.
        if slope > 0 and entropy > 0:
            weights = np.append(slope * weights[:-1], slope * weights[-1] + intercept)
            skill = max(1 - losses[view_idx] / entropy, 0.0)
        classifiers.append(
            ViewClassifier(columns, weights, skill, int(pseudo_label_counts[view_idx]))
        )
    return classifiers


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    *,
    exchanges: int = 2,
    per_exchange: int = 1_000,
    confidence: float = 0.97,
) -> QualityModel:
    """Train on `docs` (`doc_id`, `text`, `metadata` columns) and `labels` (`doc_id`, `quality` 0/1).

    The models are fitted and calibrated in Spark, using every labelled document and every
    pseudo-label. The total weight of a view's pseudo-labels in one round is capped at
    `per_exchange` or the number of true labels, whichever is smaller. There is no sampling, so
    results are deterministic, apart from floating-point rounding if the number of cores changes.

    Labels that are null, conflicting or unmatched are ignored, and duplicate rows count once. With
    no labels every score is 0.5, and with labels of only one class every document is assigned that
    class.
    """
    training_df = _build_training_rows(docs, labels, metadata)
    labelled_df = training_df.filter(col("label").isNotNull())
    num_negative, num_positive = labelled_df.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    penalties = [penalty for _, penalty in VIEWS for _ in range(NUM_FOLDS + 1)]
    models = [
        np.zeros(columns.stop - columns.start + 1)
        for columns, _ in VIEWS
        for _ in range(NUM_FOLDS + 1)
    ]
    models = fit_logistic(labelled_df, partial(_build_examples, []), penalties, models)
    rounds = []
    classifiers = _calibrate_models(
        labelled_df, num_negative, num_positive, models, np.zeros(len(VIEWS))
    )
    for _ in range(exchanges):
        rounds.append(
            _Exchange.over(
                training_df,
                classifiers,
                confidence,
                min(per_exchange, num_negative + num_positive),
            )
        )
        models = fit_logistic(
            training_df, partial(_build_examples, rounds), penalties, models
        )
        classifiers = _calibrate_models(
            labelled_df,
            num_negative,
            num_positive,
            models,
            sum(exchange.counts for exchange in rounds),
        )
    return QualityModel(*classifiers, tuple(metadata))
