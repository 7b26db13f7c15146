"""Test the co-trained classifier on held-out labels and against a reference implementation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from ballast.llm import queries
from ballast.llm.quality import NUM_FOLDS, VIEWS, co_train
from ballast.llm.quality_views import packed_views, unpack_views
from ballast.llm.tables import read_table, uniform
from tests.llm.corpus import (
    write_input_table,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, to_pandas

LABELS_SCHEMA = "doc_id long, quality int"


def chance(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def reference_log_odds(
    x_train: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    x_test: np.ndarray,
    sample_weight=1.0,
):
    """Fit ridge logistic regression with damped Newton steps and return log-odds for `x_test`."""
    design = np.c_[x_train, np.ones(len(x_train))]
    ridge = np.diag([penalty] * x_train.shape[1] + [1e-3])
    coefs = np.zeros(design.shape[1])
    for _ in range(25):
        probs = chance(design @ coefs)
        hessian = (design.T * sample_weight * probs * (1 - probs)) @ design + ridge
        gradient = design.T @ (sample_weight * (labels - probs)) - ridge @ coefs
        coefs += 0.7 * np.linalg.solve(hessian, gradient)
    return x_test @ coefs[:-1] + coefs[-1]


def reference_view_scores(
    features, penalty, labels, folds, pseudo_labels
) -> tuple[np.ndarray, float]:
    """Return calibrated log-odds for all rows and the view's skill. Labelled rows come first."""
    rows = np.array([*range(len(labels)), *(row for row, _, _ in pseudo_labels)])
    targets = np.array([*labels, *(label for _, label, _ in pseudo_labels)], float)
    sample_weight = np.array(
        [*np.ones(len(labels)), *(weight for _, _, weight in pseudo_labels)]
    )
    out_of_fold = np.zeros(len(labels))
    for fold in range(NUM_FOLDS):
        val_idx = np.flatnonzero(folds[: len(labels)] == fold)
        train_idx = np.delete(rows, val_idx)
        y_train = np.delete(targets, val_idx)
        out_of_fold[val_idx] = reference_log_odds(
            features[train_idx],
            y_train,
            penalty,
            features[val_idx],
            np.delete(sample_weight, val_idx),
        )
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    smoothed_labels = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))

    def calibrate(margins: np.ndarray) -> np.ndarray:
        return reference_log_odds(
            out_of_fold[:, None], smoothed_labels, 1e-3, margins[:, None]
        )

    def log_loss(probs) -> float:
        return -np.log(np.where(labels == 1, probs, 1 - probs)).sum()

    skill = 1 - log_loss(chance(calibrate(out_of_fold))) / log_loss(
        smoothed_labels.mean()
    )
    log_odds = reference_log_odds(
        features[rows], targets, penalty, features, sample_weight
    )
    return calibrate(log_odds), max(skill, 0)


def reference_co_training(
    features, labels, folds, exchanges
) -> tuple[np.ndarray, list[list]]:
    """Return combined and per-view scores for all rows, and the pseudo-labels given to each view."""
    pseudo_labels = [[], []]

    def fit_views() -> tuple:
        views = [
            (features[:, columns], penalty, labels, folds) for columns, penalty in VIEWS
        ]
        return tuple(
            zip(
                *(
                    reference_view_scores(*view, pseudo)
                    for view, pseudo in zip(views, pseudo_labels)
                )
            )
        )

    for _ in range(exchanges):
        probs = chance(np.array(fit_views()[0]))
        votes = 1 * (probs >= 0.97) - (probs <= 0.03)
        for teacher, student in (0, 1), (1, 0):
            is_eligible = (votes[teacher] != 0) & (votes[student] != -votes[teacher])
            rows = [
                row for row in range(len(labels), len(features)) if is_eligible[row]
            ]
            unique_rows = {features[row].tobytes(): row for row in rows}.values()
            weight = len(labels) / max(len(unique_rows), len(labels))
            pseudo_labels[student] += [
                (row, votes[teacher, row] > 0, weight) for row in unique_rows
            ]
    log_odds, skills = fit_views()
    return (
        chance(np.array([np.average(log_odds, axis=0, weights=skills), *log_odds])).T,
        pseudo_labels,
    )


@pytest.fixture(scope="module")
def docs(spark, sample):
    return read_table(spark, sample, "documents")


@pytest.fixture(scope="module")
def model(spark, sample, docs):
    return co_train(docs, read_table(spark, sample, "labels").where("doc_id % 2 = 0"))


def test_held_out_predictions_are_accurate_and_calibrated(model, docs, sample):
    labels = pd.read_parquet(f"{sample}/labels.parquet").query("doc_id % 2 == 1")
    scored = to_pandas(model.score(docs)).merge(labels)
    assert (scored.kept == scored.quality).mean() >= 0.97
    assert scored[scored.quality == 1].kept.mean() >= 0.99
    assert np.mean((scored.quality_score - scored.quality) ** 2) < 0.02


def test_quality_scores_match_reference_co_training(spark, docs, sample, tmp_path):
    labels = (
        read_table(spark, sample, "labels")
        .dropna(subset="quality")
        .where("doc_id % 2 = 0")
    )
    write_input_table(labels, tmp_path, "labels")
    scores = to_pandas(
        queries.quality_scores(spark, write_input_table(docs, tmp_path))
    ).set_index("doc_id")
    views = packed_views(docs, ["source", "lang", "n_chars"]).alias("views")
    doc_ids, packed, targets, folds = (
        docs.select("doc_id", views)
        .join(labels.select("doc_id", col("quality").cast("int")), "doc_id", "left")
        .select("*", pmod(F.hash("views"), lit(NUM_FOLDS)))
        .orderBy(col("quality").isNull(), "doc_id")
        .toArrow()
        .columns
    )
    features = unpack_views(packed).astype(float)
    folds = np.array(folds)
    expected, pseudo_labels = reference_co_training(
        features, targets.drop_null().to_numpy(), folds, 2
    )
    actual = scores.loc[
        doc_ids.to_numpy(), ["quality_score", "content_score", "metadata_score"]
    ]
    assert all(pseudo_labels) and len(scores) == len(doc_ids)
    np.testing.assert_allclose(actual, expected, atol=2e-3)


def test_both_views_receive_pseudo_labels(model):
    assert min(model.content.pseudo_labels, model.metadata.pseudo_labels) > 0
    assert model.content.skill > model.metadata.skill > 0


def test_content_view_pseudo_labels_an_unlabelled_source(spark):
    # Uppercase text simulates low quality. It comes from two sources, only one of them labelled.
    texts = [
        generate_text(n).upper().replace(" ", "!! ") if n % 2 else generate_text(n)
        for n in range(600)
    ]
    sources = [
        "good" if n % 2 == 0 else "bad" if n < 200 else "unseen" for n in range(600)
    ]
    docs = documents(
        spark, [(n, texts[n], "en", sources[n]) for n in range(600)]
    ).coalesce(2)
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(200)])
    test_df = documents(spark, [(0, texts[0], "en", "unseen")]).coalesce(1)
    baseline, co_trained = (
        co_train(docs, labels, exchanges=exchanges).score(test_df).first()
        for exchanges in (0, 2)
    )
    assert co_trained.metadata_score < baseline.metadata_score


def test_training_uses_all_labels_of_a_large_dataset(spark):
    # Synthetic documents where the probability of a positive label rises with the source number.
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "concat('word ', id % 997) AS text", "string(id % 40) AS source"
    )
    docs = docs.withColumn(
        "quality", (40 * uniform("doc_id") < col("doc_id") % 40).cast("int")
    )
    model = co_train(docs, docs.select("doc_id", "quality"), ["source"], exchanges=0)
    packed, labels, folds = (
        docs.select(packed_views(docs, ["source"]).alias("views"), "quality")
        .withColumn("fold", pmod(F.hash("views"), lit(NUM_FOLDS)))
        .toArrow()
        .columns
    )
    features = unpack_views(packed).astype(float)
    labels_and_folds = (labels.to_numpy(), folds.to_numpy())
    columns, penalty = VIEWS[1]
    log_odds, skill = reference_view_scores(
        features[:, columns], penalty, *labels_and_folds, []
    )
    np.testing.assert_allclose(model.metadata.log_odds(features), log_odds, atol=1e-3)
    assert model.metadata.skill == pytest.approx(skill, abs=1e-5)


def test_pseudo_labels_are_deduplicated(spark):
    # Synthetic documents where uppercase text simulates low quality. Every row is duplicated.
    texts = [
        generate_text(n).upper().replace(" ", "!! ") if n % 2 else generate_text(n)
        for n in range(1_500)
    ]
    rows = [(n, text, "en", "bad" if n % 2 else "good") for n, text in enumerate(texts)]
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(300)])
    model = co_train(documents(spark, 2 * rows).coalesce(2), labels, exchanges=1)
    assert model.metadata.pseudo_labels == 1_200


def test_scores_all_edge_case_rows(model, odd_docs):
    result = model.score(with_conflicting_columns(odd_docs, "kept", "views"))
    assert_conflicting_columns_preserved(result)
    scored = to_pandas(result)
    assert len(scored) == odd_docs.count() and scored.quality_score.between(0, 1).all()
    assert not scored[scored.doc_id <= 3].kept.any()
    assert scored[scored.doc_id == 5].quality_score.nunique() == 1


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([(4, None), (5, 0), (5, 1), (99, 0), (None, 0)], 0.5, 0.5),
        ([(4, 1), (5, 1), (5, 1), (6, 1)], 0.6, 1),
        ([(4, 0)], 0, 0.4),
    ],
)
def test_insufficient_labels_give_constant_predictions(
    spark, odd_docs, labels, low, high
):
    scored = co_train(
        odd_docs, make_df(spark, LABELS_SCHEMA, labels), exchanges=1
    ).score(odd_docs)
    assert to_pandas(scored).quality_score.between(low, high).all()


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        co_train(no_docs, make_df(spark, LABELS_SCHEMA, [])).score(no_docs).collect()
        == []
    )
