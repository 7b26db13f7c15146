"""Tests for source mixing targets and Pareto sampling against reference implementations."""

from itertools import cycle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ballast.llm import mixing, queries
from ballast.llm.tables import MAX_BROADCAST_ROWS_KEY, read_table, uniform
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, to_pandas, rows_of, settings


def reference_targets(sizes: pd.Series, weights: pd.Series) -> pd.Series:
    targets, capped = 0.0 * sizes, sizes < 0
    while not capped.all():
        remaining_budget = sizes.sum() - 3 * sizes[capped].sum()
        targets = (remaining_budget * weights / weights[~capped].sum()).mask(
            capped, 3 * sizes
        )
        if not (targets > 3 * sizes).any():
            break
        capped |= targets > 3 * sizes
    return targets


def reference_copy_counts(source_docs: pd.DataFrame) -> pd.Series:
    sizes = source_docs["size"]
    target = source_docs.target.iloc[0]
    full_copies, remainder = divmod(target, sizes.sum())
    inclusion_prob = np.minimum(
        1, np.log1p(sizes) * remainder / (sizes * np.log1p(sizes)).sum()
    )
    ranked_sizes = sizes[
        (
            source_docs.draw
            / (1 - source_docs.draw)
            * (1 - inclusion_prob)
            / inclusion_prob
        )
        .sort_values()
        .index
    ]
    return full_copies + (ranked_sizes.cumsum() - ranked_sizes / 2 <= remainder)


def test_query_selects_pareto_sample_closest_to_each_target(spark, sample, sample_docs):
    draws = read_table(spark, sample, "documents").select(
        "doc_id", uniform(lit(0), "doc_id", "text").alias("draw")
    )
    mix = to_pandas(queries.source_mix(spark, sample).join(draws, "doc_id")).set_index(
        "doc_id"
    )
    word_counts = sample_docs.text.map(lambda text: len(text.encode().split()))
    assert mix["size"].to_dict() == word_counts.to_dict()
    sizes = mix.groupby("source")["size"].sum()
    targets = reference_targets(
        sizes, pd.Series(dict(zip(sizes.index, cycle([1, 2, 3]))))
    )
    for source, source_docs in mix.groupby("source"):
        assert source_docs.target.to_numpy() == pytest.approx(targets[source])
        assert (
            source_docs.copies.to_dict() == reference_copy_counts(source_docs).to_dict()
        )
        assert (
            abs(source_docs.taken.sum() - targets[source])
            <= source_docs["size"].max() / 2
        )


def test_redistributes_shortfall_from_small_sources(spark):
    counts = {"a": 900, "b": 60, "c": 5, "é": 20, None: 15}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark, [(n, "word", "en", source) for n, source in enumerate(sources)]
    )
    with settings(spark, LARGE_DATA_SETTINGS | {MAX_BROADCAST_ROWS_KEY: "0"}):
        mixed_df = mixing.explode_copies(
            mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)
        )
        sampled_counts = dict(mixed_df.groupBy("source").count().collect())
    assert sampled_counts == {"a": 700, "b": 180, "c": 15, "é": 60, None: 45}


def test_inclusion_rate_follows_preference_regardless_of_partitioning(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    preference_col = lit([0.0, 1.0, 3.0, float("nan")])[(col("doc_id") % 4).cast("int")]
    mixes = (
        mixing.mix_sources(
            df, mixing.named_weights({"a": 1}), 0.2, preference=lambda _: preference_col
        )
        for df in (docs, docs.repartition(3))
    )
    baseline, repartitioned = (rows_of(mix, "doc_id", "copies") for mix in mixes)
    assert baseline == repartitioned
    inclusion_rates = np.array(baseline)[:, 1].reshape(-1, 4).mean(axis=0)
    np.testing.assert_allclose(inclusion_rates, [0, 0.2, 0.6, 0], atol=0.03)
    assert inclusion_rates.mean() == pytest.approx(0.2)


def test_duplicate_rows_are_split_at_the_target_cutoff(spark):
    rows = [(1, "word", "en", "a"), (2, "two words", "en", "b")] * 1000 + [
        (3, None, "en", "a")
    ]
    docs = with_conflicting_columns(documents(spark, rows).coalesce(3))
    mixed_df = mixing.mix_sources(docs, mixing.named_weights({"a": 2, "b": 7}))
    totals = mixed_df.groupBy("source", "count", "`a.b`").agg(
        F.count("*"), F.sum("taken")
    )
    assert rows_of(totals) == [
        ("a", "mine", "mine", 1001, 667),
        ("b", "mine", "mine", 1000, 2334),
    ]


def test_assigns_copy_counts_to_all_edge_case_rows(odd_docs):
    mixed_df = mixing.mix_sources(
        with_conflicting_columns(odd_docs, "size", "copies"), queries.SOURCE_WEIGHTS
    )
    assert_conflicting_columns_preserved(mixed_df)
    mix = to_pandas(mixed_df)
    assert len(mix) == odd_docs.count()
    assert mix[mix.doc_id <= 3][["size", "copies", "taken"]].eq(0).all(axis=None)
    assert mix[mix.doc_id == 5].copies.nunique() == 1
    assert (mix.taken == mix.copies * mix["size"]).all() and mix.copies.max() == 3
    assert mix.groupby("source", dropna=False).target.first().sum() == pytest.approx(
        mix["size"].sum()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mixing.mix_sources(no_docs, queries.SOURCE_WEIGHTS).collect() == []


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weights"):
        mixing.mix_sources(
            documents(spark, [(1, "word")]), mixing.named_weights({"a": -1})
        )
