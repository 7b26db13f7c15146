"""Entry points that run each corpus operator on a full table, given a session and a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    floor,
    forall,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from ballast.llm import (
    alignment,
    class_model,
    extraction,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    tokenizer,
    whitening,
)
from ballast.llm.settings import entry_point
from ballast.llm.tables import read_table, store, with_struct_fields
from ballast.llm.token_bytes import ByteLevelTokens, PieceTokens

SOURCE_WEIGHTS = mixing.cyclic_weights([1, 2, 3])

# Scale and zero point used to quantise embeddings to integers before whitening.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000


@entry_point
def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_col = tokenizer.round_trip("text", tokenizer.Vocabulary.load())
    return with_struct_fields(
        read_table(spark, folder, "documents"), round_trip_col
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@entry_point
def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count taken per document, weighting sources 1, 2, 3, 1, ... in name order."""
    mixed_df = mixing.mix_sources(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


@entry_point
def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's explicitly mentioned (base) licences and all detected licences."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    findings = concat("mentions", "notices")
    return licences.scan_licences(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(findings["label"]).alias("labels"),
        coalesce(array_max(findings["score"]), lit(0.0)).alias("score"),
    )


@entry_point
def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, folder, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings_df), queries_df)


@entry_point
def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality and whether it passes the filter."""
    docs = read_table(spark, folder, "documents")
    scored_df = quality.co_train(docs, read_table(spark, folder, "labels")).score(docs)
    return scored_df.select("doc_id", *quality.SCORES_TYPE.names)


@entry_point
def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    model = extraction.train_extractor(extraction.generate_training_pages(spark))
    pages_df = read_table(spark, folder, "pages")
    texts_df = pages_df.select(
        "page_id", "url", extraction.extract_main_text("html", model).alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


@entry_point
def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    )


@entry_point
def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return line_dedup.dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


@entry_point
def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report corpus link support."""
    alignment_col = alignment.align("text", ByteLevelTokens.load(), PieceTokens.load())
    digest = when(size("a_cuts") > 0, sha2("groups", 256)).otherwise("")
    summary_df = store(
        with_struct_fields(
            read_table(spark, folder, "documents"), alignment_col
        ).select(
            "doc_id",
            size("a_ids").cast("long").alias("n_a"),
            size("b_ids").cast("long").alias("n_b"),
            size("a_cuts").cast("long").alias("n_groups"),
            digest.alias("groups_sha256"),
            "links",
        )
    )
    support = alignment.link_support("links", alignment.count_links(summary_df))
    return with_struct_fields(summary_df, support).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


@entry_point
def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a class-based model trained on 6 of 7 folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    docs = read_table(spark, folder, "documents").select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "text"
    )
    return class_model.score_corpus(docs, ~col("held_out"))


@entry_point
def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise each embedding to integers and return its top 16 whitened components.

    Vectors with an element that is null, non-finite or too large to quantise are dropped.
    `deviation` is null where it overflows a bigint.
    """
    scaled = transform("embedding", lambda x: GRID_STEPS * x.cast("double"))
    quantised = transform(scaled, lambda x: floor(x) + GRID_ORIGIN)
    quantised_df = (
        read_table(spark, folder, "embeddings")
        .filter(forall(scaled, lambda x: F.abs(x) < 2.0**62))
        .select("vec_id", quantised.alias("embedding"))
    )
    training_df = store(quantised_df.select("embedding").distinct())
    model = whitening.fit_whitening(training_df, components=16)
    deviation = whitening.exact_deviation("embedding", training_df).alias("deviation")
    return (
        quantised_df.select("vec_id", deviation, model.whiten("embedding").alias("of"))
        .select("*", posexplode("of.whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            "of.n",
            "deviation",
            "whitened",
            col("of.explained")[col("place")].alias("explained"),
            "of.identity_error",
        )
    )
