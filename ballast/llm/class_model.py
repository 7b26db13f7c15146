"""Text scoring with a class-based n-gram model (Brown et al., 1992).

    P(word | history) = P(class | preceding classes) * P(word | class)

Transitions are interpolated down to the uniform distribution (Witten and Bell, 1991). Emissions
are relative frequencies, except that the rare-word class reserves probability mass for unknown
words, based on the number of singletons. Every text therefore has a positive probability and a
finite perplexity.

The vocabulary is a DataFrame that grows with the corpus. Tasks hold only the most frequent words in
memory, which also keeps hot keys out of the shuffle; all other tokens are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from ballast.llm.batches import (
    to_list_array,
    map_chunks,
    flat,
    counts_to_offsets,
    offsets_to_segment_ids,
    pack,
    pieces,
    segment_sums,
    unpack,
)
from ballast.llm.tables import (
    store,
    stores_result,
    temporary_tables,
    sanitise_text,
    with_struct_fields,
)
from ballast.llm.word_classes import (
    END_CLASS,
    RARE_CLASS,
    Exchange,
    most_frequent_words,
    tokenize_texts,
)

# Number of frequent words shipped to each task. Affects performance only, never the result.
MAX_COMMON_WORDS = 1 << 17

# Size limit for the transition table, since each task holds all of it in memory.
MAX_TRANSITIONS = 1 << 21

TEXT_CHUNK_BYTES = 2 << 20

# Per text: token classes, number of known tokens, and their sums of log(count) and log(count + 1).
TOKEN_STATS_FIELDS = {
    "classes": pa.binary(),
    "n_known": pa.int64(),
    "log_counts": pa.float64(),
    "log_smoothed": pa.float64(),
}
UNCOMMON_WORD_TYPE = pa.struct({"place": pa.int32(), "word": pa.string()})


def _compute_token_stats(
    classes: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    count_offsets: np.ndarray,
):
    """Return the `TOKEN_STATS_FIELDS` columns, summing only over the tokens in `counts`."""
    text_ids = offsets_to_segment_ids(count_offsets)
    num_texts = len(offsets) - 1
    logs = np.log10(np.maximum(counts, 1)), np.log10(counts + 1)
    sums = [np.bincount(text_ids, values, num_texts).astype(float) for values in logs]
    return [pack(offsets, classes), segment_sums(counts > 0, count_offsets), *sums]


def _look_up_common_words(common: pa.Table, texts: pa.Array) -> pa.Array:
    token_lists = tokenize_texts(texts)
    tokens = token_lists.flatten()
    offsets = counts_to_offsets(token_lists.value_lengths().to_numpy())
    word_idx = pc.index_in(tokens, common["word"]).fill_null(-1).to_numpy()
    classes = np.append(common["class"], RARE_CLASS).astype(np.uint8)[word_idx]
    columns = _compute_token_stats(
        classes, offsets, np.append(common["count"], 0)[word_idx], offsets
    )
    missing_idx = np.flatnonzero(word_idx < 0)
    missing_offsets = np.searchsorted(missing_idx, offsets)
    positions = pa.array(
        missing_idx - offsets[offsets_to_segment_ids(missing_offsets)], pa.int32()
    )
    uncommon = pa.StructArray.from_arrays(
        [positions, tokens.take(missing_idx)], fields=list(UNCOMMON_WORD_TYPE)
    )
    return pa.StructArray.from_arrays(
        [*columns, to_list_array(missing_offsets, uncommon)],
        [*TOKEN_STATS_FIELDS, "uncommon"],
    )


def _merge_uncommon_words(rows: pa.Array) -> pa.Array:
    packed, *common_stats, updates, counts = rows.flatten()
    (classes, offsets), (updates, update_offsets) = unpack(packed, np.uint8), flat(
        updates
    )
    classes, (positions, joined_classes) = classes.copy(), np.divmod(updates, 256)
    classes[offsets[offsets_to_segment_ids(update_offsets)] + positions] = (
        joined_classes
    )
    packed, *uncommon_stats = _compute_token_stats(
        classes, offsets, flat(counts)[0], update_offsets
    )
    return pa.StructArray.from_arrays(
        [packed, *map(pc.add, common_stats, uncommon_stats)], list(TOKEN_STATS_FIELDS)
    )


@stores_result
def tag(
    docs: DataFrame, vocabulary: DataFrame, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Compute `TOKEN_STATS_FIELDS` for each `text`, keeping the other columns in a `doc` struct."""
    common = most_frequent_words(vocabulary, common_words)
    partial_stats = map_chunks(
        sanitise_text("text"),
        lambda: partial(_look_up_common_words, common),
        pa.struct({**TOKEN_STATS_FIELDS, "uncommon": pa.list_(UNCOMMON_WORD_TYPE)}),
        TEXT_CHUNK_BYTES,
    )
    doc = struct("*").withField("text", lit(""))
    partial_df = store(
        docs.select(doc.alias("doc"), partial_stats.alias("of")).select(
            monotonically_increasing_id().alias("row"), "doc", "of.*"
        )
    )
    position_and_class = 256 * col("place").cast("long") + col("class")
    uncommon_df = (
        partial_df.select("row", inline("uncommon"))
        .join(vocabulary, "word")
        # The join scatters a row's tokens, so map-side aggregation would only build one-item lists.
        .repartition("row")
        .groupBy("row")
        .agg(collect_list(position_and_class), sort_array(collect_list("count")))
        .toDF("row", "marks", "counts")
    )
    array_cols = (coalesce(name, array()).alias(name) for name in ("marks", "counts"))
    merged_stats = map_chunks(
        struct(*TOKEN_STATS_FIELDS, *array_cols),
        lambda: _merge_uncommon_words,
        pa.struct(TOKEN_STATS_FIELDS),
    )
    return (
        partial_df.join(uncommon_df, "row", "left")
        .select("doc", merged_stats.alias("of"))
        .select("doc", "of.*")
    )


def _encode_ngrams(
    packed: pa.Array, num_classes: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each token's class n-gram in base `num_classes`, left-padding with `END_CLASS`."""
    classes, offsets = unpack(packed, np.uint8)
    positions = np.arange(len(classes)) - offsets[offsets_to_segment_ids(offsets)]
    codes = classes.astype(np.int64)
    for lag in range(1, order):
        codes += np.where(
            positions >= lag, np.roll(classes, lag), END_CLASS
        ) * np.int64(num_classes**lag)
    return codes, offsets


def _count_ngrams(tagged_df: DataFrame, num_classes: int, order: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes**order, np.int64)
        for chunk in (chunk for batch in batches for chunk in pieces(batch["classes"])):
            counts += np.bincount(
                _encode_ngrams(chunk, num_classes, order)[0], minlength=len(counts)
            )
        yield pa.record_batch(
            {"ngram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tagged_df.select("classes").mapInArrow(
        count_partition, "ngram long, count long"
    )
    ngrams, totals = partial_counts_df.groupBy("ngram").sum("count").toArrow().columns
    counts = np.zeros(num_classes**order)
    counts[ngrams.to_numpy()] = totals.to_numpy()
    return counts.reshape([num_classes] * order)


def interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(last index | other indices), with Witten-Bell interpolation over shorter contexts."""
    lower_order = (
        interpolate_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    num_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: `vocabulary`, counts of `tokens` and distinct `words`, and class `transitions`.

    A word's emission probability is its count divided by its class's entry in `class_sizes`.
    Out-of-vocabulary words use `unknown` as their count.
    """

    vocabulary: DataFrame
    tokens: int
    words: int
    unknown: int
    class_sizes: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, method: Exchange = Exchange(), order: int = 3
    ) -> "ClassModel":
        """Fit on the full `text` of every row. Duplicate rows are counted every time they occur."""
        vocabulary = method.vocabulary(docs)
        with temporary_tables():
            return cls.of_tagged(
                tag(docs, vocabulary), vocabulary, method.classes, order
            )

    @classmethod
    def of_tagged(
        cls, tagged_df: DataFrame, vocabulary: DataFrame, num_classes: int, order: int
    ) -> "ClassModel":
        if order < 1 or num_classes**order > MAX_TRANSITIONS:
            raise ValueError(f"{num_classes} classes do not allow the order {order}")
        count = col("count")
        num_tokens, num_words, num_singletons = vocabulary.agg(
            F.sum(count), F.count("*"), count_if(count == 1)
        ).first()
        counts = _count_ngrams(tagged_df, num_classes, order)
        class_sizes = counts.reshape(-1, num_classes).sum(axis=0)
        class_sizes[RARE_CLASS] += num_singletons + 1
        # Empty classes cannot emit a word, so they get zero probability.
        transitions = interpolate_probabilities(counts) * (class_sizes > 0)
        transitions /= transitions.sum(axis=-1, keepdims=True)
        return cls(
            vocabulary,
            num_tokens or 0,
            num_words,
            num_singletons + 1,
            class_sizes,
            transitions,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with score columns replacing `text` and any columns of the same names.

        `n_tokens` counts the words plus the end token, `n_known` counts those seen in training, and
        `train_tokens` is the training token total. `score` is the log10 probability of the full
        text, and `perplexity` is per token. `base_score` is the score under an add-one smoothed
        unigram model.

        A null or blank text consists of only the end token. Duplicate rows get equal results, and
        empty input returns no rows. A model fitted on no data treats every word as unknown and
        scores every text 0.
        """
        return self.score_tagged(tag(docs, self.vocabulary))

    def score_tagged(self, tagged_df: DataFrame) -> DataFrame:
        with np.errstate(divide="ignore"):
            log_probs = np.log10(self.transitions / np.maximum(self.class_sizes, 1))

        def sum_log_probs(packed: pa.Array) -> pa.Array:
            ngrams, offsets = _encode_ngrams(packed, len(log_probs), log_probs.ndim)
            return pa.array(np.add.reduceat(log_probs.ravel()[ngrams], offsets[:-1]))

        n_tokens = col("n_tokens")
        score = col("score")
        emission_score = col("log_counts") + (n_tokens - col("n_known")) * np.log10(
            self.unknown
        )
        base_score = col("log_smoothed") - n_tokens * np.log10(
            self.tokens + self.words + 1
        )
        scores = struct(
            n_tokens,
            "n_known",
            lit(self.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score,
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )
        scored_df = (
            tagged_df.withColumn("n_tokens", octet_length("classes").cast("long"))
            .withColumn(
                "score",
                map_chunks(col("classes"), lambda: sum_log_probs, pa.float64())
                + emission_score,
            )
            .select(col("doc").withField("text", scores).alias("doc"))
            .select("doc.*")
        )
        return with_struct_fields(scored_df, col("text")).drop("text")


@stores_result
def score_corpus(
    docs: DataFrame, is_training: Column, method: Exchange = Exchange(), order: int = 3
) -> DataFrame:
    """Fit a model on the rows matching `is_training`, then score all of `docs`.

    Each text is tagged only once. `is_training` may reference any column except `text`.
    """
    vocabulary = method.vocabulary(docs.filter(is_training))
    tagged_df = tag(docs, vocabulary)
    docs_with_classes = tagged_df.select(
        col("doc").withField("text", col("classes")).alias("doc")
    )
    train_df = (
        docs_with_classes.select("doc.*")
        .filter(is_training)
        .select(col("text").alias("classes"))
    )
    return ClassModel.of_tagged(
        train_df, vocabulary, method.classes, order
    ).score_tagged(tagged_df)
