"""End-to-end tests for the corpus pipeline, where each stage consumes the previous one's output."""

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from ballast.llm.tables import read_table, store
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Interrupted, to_pandas, rows_of

OUTPUT_COLUMNS = ("kept", "n_removed", "size", "copies", "copy", "ids")


@pytest.fixture(scope="module")
def tables(spark, sample, odd_docs) -> list[pd.DataFrame]:
    """Return the input documents, including edge-case rows, followed by each stage's output."""
    edge_case_docs = odd_docs.withColumn("doc_id", odd_docs.doc_id + 10**6)
    docs = with_conflicting_columns(
        with_conflicting_columns(read_table(spark, sample, "documents")).union(
            edge_case_docs
        ),
        *OUTPUT_COLUMNS,
    )
    results = [to_pandas(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, sample))
        results.append(to_pandas(docs))
    return results


def test_all_but_the_last_stage_preserve_input_columns(tables):
    for table in tables[1:-1]:
        assert list(table.columns) == list(tables[0].columns)
        assert table[[*OUTPUT_COLUMNS, "row", "a.b"]].eq("mine").all(axis=None)


def test_drops_low_quality_and_retains_high_quality_documents(tables, sample):
    labels = pd.read_parquet(f"{sample}/labels.parquet")
    retention_rates = (
        labels.doc_id.isin(tables[1].doc_id).groupby(labels.quality).mean()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99


def test_removes_duplicate_lines_and_documents(tables):
    assert len(tables[1]) > len(tables[2]) >= len(tables[3]) > 0.8 * len(tables[1])
    assert (tables[2].n_chars == tables[2].text.str.len()).all()
    lines = tables[3].text.str.split("\n").explode()
    assert lines[lines.str.contains(r"\w")].is_unique


def test_mix_preserves_corpus_size_and_is_fully_tokenized(tables):
    deduped, mix, encoded = tables[3:]
    word_counts = [table.text.str.split().str.len() for table in (deduped, mix)]
    assert abs(word_counts[1].sum() - word_counts[0].sum()) <= word_counts[0].max()
    assert mix.text.value_counts().max() == 3 and mix.text.nunique() < len(deduped)
    assert (
        encoded.doc_id.value_counts().to_dict() == mix.doc_id.value_counts().to_dict()
    )
    assert (
        encoded.n_tokens == encoded.ids.map(len)
    ).all() and encoded.n_tokens.min() > 1


def test_empty_corpus_returns_no_rows(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_document_dedup_removes_near_duplicate_missed_by_line_dedup(spark, sample):
    rewrapped = replace_words(generate_text(1, 6), 2, 0).replace("\n", " ")
    docs = documents(
        spark, [(1, generate_text(1, 6)), (2, rewrapped), (3, generate_text(2, 6))]
    )
    line_deduped_df = store(corpus_pipeline.remove_repeated_lines(spark, docs, sample))
    assert rows_of(line_deduped_df) == rows_of(docs)
    doc_deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, line_deduped_df, sample
    )
    assert rows_of(doc_deduped_df, "doc_id") == [(1,), (3,)]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_dir = f"{tmp_path}/in put"
    work_dir = f"{tmp_path}/work"
    executed_stages = []
    temp_files = []

    def make_stage(name: str):
        def append_name(spark, docs, sf_dir):
            executed_stages.append(name)
            output_df = store(docs.withColumn("text", concat("text", lit(name))))
            temp_files.extend(output_df.inputFiles())
            if executed_stages == ["a", "b"]:
                raise Interrupted
            return output_df

        return name, append_name

    def append_input_row(table_name: str, text: str) -> None:
        documents(spark, [(1, text)]).write.mode("append").parquet(
            f"{input_dir}/{table_name}.parquet"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stage, "abc")])
    append_input_row("documents", "x")
    append_input_row("labels", "")
    with pytest.raises(Interrupted):
        corpus_pipeline.run(spark, input_dir, work_dir)
    for _ in range(2):
        assert rows_of(corpus_pipeline.run(spark, input_dir, work_dir), "text") == [
            ("xabc",)
        ]
    assert "".join(executed_stages) == "abbc"

    append_input_row("documents", "y")
    assert rows_of(corpus_pipeline.run(spark, input_dir, work_dir), "text") == [
        ("xabc",),
        ("yabc",),
    ]
    assert temp_files and not any(
        Path(urlparse(uri).path).exists() for uri in temp_files
    )
