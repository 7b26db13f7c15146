"""From raw documents to a mixed, tokenised training corpus.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. See each operator's docstring for how it
handles null, empty and duplicate rows. Every stage accepts an empty table.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from ballast.llm import line_dedup, mixing, near_duplicates, quality, tokenizer
from ballast.llm.queries import SOURCE_WEIGHTS
from ballast.llm.settings import entry_point
from ballast.llm.stages import run_stages
from ballast.llm.tables import read_table
from ballast.session import build_spark_session


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` and pack all columns into `row` so operators cannot overwrite them."""
    return docs.select(*required_cols, struct("*").alias("row"))


@entry_point
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on `docs` and the `labels` table.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = quality.co_train(docs, read_table(spark, sf_dir, "labels"))
    scored_df = model.score(_pack_columns(docs, "text", *model.metadata_columns))
    return scored_df.filter("kept").select("row.*")


@entry_point
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that become blank as a result.

    Documents that were already null or blank are kept. Duplicate rows count as one document.
    """
    text = col("text")
    # Clear the packed text to avoid shuffling it twice; it is restored below.
    row_without_text = col("row").withField("text", lit(""))
    deduped_df = line_dedup.dedup_lines(
        _pack_columns(docs, "doc_id", "text").withColumn("row", row_without_text)
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    filtered_df = deduped_df.filter((col("n_removed") == 0) | text.rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


@entry_point
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Duplicate rows are reduced to one. Documents whose text is null or has no words are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


@entry_point
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count.

    Null is treated as a separate source. Documents whose text is null or has no words are dropped.
    """
    mixed_df = mixing.mix_sources(
        _pack_columns(docs, "doc_id", "text", "source"), SOURCE_WEIGHTS
    )
    return mixing.explode_copies(mixed_df).select("row.*")


@entry_point
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each input row, returning `doc_id`, `source`, token `ids` and `n_tokens`.

    Null or empty text is encoded as just the end-of-sequence token.
    """
    token_ids = tokenizer.encode("text", tokenizer.Vocabulary.load()).alias("ids")
    return docs.select("doc_id", "source", token_ids).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", tokenise),
]


@entry_point
def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output under `work`.

    `work` defaults to a new path in shared storage. Passing the directory of an earlier run on
    the same tables resumes after that run's last completed stage.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(docs, stages, work, also_read=[labels])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--save", required=True, help="new folder to write the token ids to"
    )
    parser.add_argument(
        "--work", help="shared folder for the stages' results, to resume from"
    )
    options = parser.parse_args()
    run(
        build_spark_session("corpus-pipeline"), options.data, options.work
    ).write.parquet(options.save)
