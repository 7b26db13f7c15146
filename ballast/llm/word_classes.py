"""Brown word classes by exchange clustering (Brown et al., 1992; Kneser and Ney, 1993).

Each word is assigned to the class that maximises the corpus likelihood under a class bigram model.
Reassigning a frequent word changes the best class for other words, so the most frequent words (the
anchors) are updated sequentially until convergence. Reassigning any other word barely changes the
class counts, so the rest are assigned in parallel in Spark, each based on the classes of its
neighbouring tokens across the whole corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, octet_length, when

from ballast.llm.batches import (
    map_chunks,
    coalesce_batches,
    offsets_to_segment_ids,
    pack,
    run_starts,
    segment_sums,
    unpack,
)
from ballast.llm.tables import store, stores_result, sanitise_text, with_struct_fields
from ballast.llm.words import hash_words
from ballast.operators.skew import repartition_by_keys, get_task_count

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

# Reserved classes: one for the end-of-text token, and one shared by rare and unknown words.
END_CLASS, RARE_CLASS, FIRST_FREE_CLASS = 0, 1, 2

# Bytes of text over which a task pre-aggregates its counts before returning them to Spark.
COUNT_CHUNK_BYTES = 8 << 20

# Approximate number of words whose contexts one task holds, and number of words scored per batch.
SHARD_WORDS, JUDGED_WORDS = 1 << 15, 1 << 11

# A context is packed into one integer: the word key, followed by this many low bits for the slot.
SLOT_BITS = 8


def tokenize_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Split each text on ASCII whitespace, lowercase ASCII letters and append `END`."""
    terminated = pc.binary_join_element_wise(pc.ascii_rtrim_whitespace(texts), END, " ")
    return pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
    )


def most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` rows by descending `count`, breaking ties by word.

    Implausibly long words are skipped, which also bounds the size of the result in bytes.
    """
    short_words = vocabulary.filter(octet_length("word") <= 64)
    histogram = sorted(
        short_words.groupBy("count").agg(count("*")).collect(), reverse=True
    )
    limit_reached = np.cumsum([n_words for _, n_words in histogram]) >= limit
    min_count = histogram[limit_reached.argmax()][0] if limit_reached.any() else 0
    frequent_words = short_words.filter(col("count") >= min_count)
    return frequent_words.orderBy(desc("count"), "word").limit(limit).toArrow()


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the tokens of the `text` column in chunks, never splitting a text across chunks."""
    for table in coalesce_batches(batches, COUNT_CHUNK_BYTES):
        yield pc.list_flatten(tokenize_texts(table["text"])).combine_chunks()


def _counted(
    texts: DataFrame, count_fn: Callable[[pa.Array], dict], key_schema: str
) -> DataFrame:
    """Apply `count_fn` to each token chunk and sum the counts by the columns in `key_schema`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_chunks(batches):
            yield from pa.table(count_fn(tokens)).to_batches(1 << 16)

    partial_counts = texts.mapInArrow(count_partition, f"{key_schema}, count long")
    return partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def _hash_word_keys(words: pa.Array) -> np.ndarray:
    """Hash words to integer keys. Colliding words share a class but keep separate counts."""
    return hash_words(words).view(np.int64) >> SLOT_BITS


def _sum_context_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct contexts and the total count of each."""
    contexts = counts = np.zeros(0, np.int64)
    for table in coalesce_batches(batches, COUNT_CHUNK_BYTES):
        contexts = np.append(contexts, unpack(table["contexts"], np.int64)[0])
        counts = np.append(counts, unpack(table["counts"], np.int32)[0])
        order = np.argsort(contexts)
        starts = run_starts(contexts := contexts[order])
        contexts = contexts[starts]
        counts = np.add.reduceat(counts[order], starts)
    return contexts, counts


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts, given each word's class."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def exchange(bigrams: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Greedily reassign words among the non-reserved classes, one at a time, until convergence.

    The log likelihood is `sum(h(N[c, d])) - 2 sum(h(N[c]))` plus a constant, with `h(x) = x log x`.
    """
    classes, class_bigrams = classes.copy(), count_class_bigrams(
        bigrams, classes, n_classes
    )
    bigrams_t, changed = bigrams.T.copy(), True
    while changed:
        changed = False
        for word in np.flatnonzero(classes >= FIRST_FREE_CLASS):
            old_class = classes[word]
            self_count = bigrams[word, word]
            next_counts, prev_counts = (
                np.bincount(classes, matrix[word], n_classes)
                for matrix in (bigrams, bigrams_t)
            )
            word_count = next_counts.sum()
            next_counts[old_class] -= self_count
            prev_counts[old_class] -= self_count
            class_bigrams[old_class] -= next_counts
            class_bigrams[:, old_class] -= prev_counts
            class_bigrams[old_class, old_class] -= self_count

            baseline = _x_log_x(class_bigrams)
            diagonal = class_bigrams.diagonal()
            totals = class_bigrams.sum(axis=1) + prev_counts
            deltas = (
                _x_log_x(class_bigrams + next_counts)
                - baseline
                + (_x_log_x(class_bigrams + prev_counts[:, None]) - baseline).T
            )
            np.fill_diagonal(
                deltas,
                _x_log_x(diagonal + next_counts + prev_counts + self_count)
                - baseline.diagonal(),
            )
            gains = deltas.sum(axis=1) - 2 * (
                _x_log_x(totals + word_count) - _x_log_x(totals)
            )
            best_class = FIRST_FREE_CLASS + gains[FIRST_FREE_CLASS:].argmax()
            if gains[best_class] > gains[old_class] + 1e-6 * word_count:
                classes[word], changed = best_class, True

            class_bigrams[classes[word]] += next_counts
            class_bigrams[:, classes[word]] += prev_counts
            class_bigrams[classes[word], classes[word]] += self_count
    return classes


@dataclass(frozen=True)
class Exchange:
    """Cluster words seen at least `min_count` times into `classes` classes, two of them reserved.

    The `anchors` most frequent words are reassigned sequentially. Their bigram matrix, whose size
    is quadratic in `anchors`, is counted over all texts and collected to the driver.
    """

    classes: int = 64
    anchors: int = 1024
    min_count: int = 3

    def __post_init__(self) -> None:
        if not FIRST_FREE_CLASS < self.classes <= 128 or self.anchors < 1:
            raise ValueError("there must be from 3 to 128 classes, and an anchor")

    @stores_result
    def vocabulary(self, docs: DataFrame) -> DataFrame:
        """Return the `word`, `count` and `class` of each distinct token in the `text` column."""

        def count_words(tokens: pa.Array) -> dict:
            return dict(zip(["word", "count"], tokens.value_counts().flatten()))

        texts = docs.select(sanitise_text("text").alias("text"))
        word_counts = store(_counted(texts, count_words, "word string"))
        candidates = word_counts.filter(
            (col("count") >= self.min_count) & (col("word") != END)
        )
        anchors = pa.array(
            [END, *most_frequent_words(candidates, self.anchors)["word"].to_pylist()]
        )
        bigrams = self._anchor_bigrams(texts, anchors)
        initial_classes = FIRST_FREE_CLASS + np.arange(len(anchors) - 1) % (
            self.classes - FIRST_FREE_CLASS
        )
        classes = exchange(
            bigrams, np.r_[END_CLASS, initial_classes, RARE_CLASS], self.classes
        )

        def annotate_words(words: pa.Array) -> pa.Array:
            word_classes = classes[
                pc.index_in(words, anchors).fill_null(-1).to_numpy()
            ].astype(np.int32)
            return pa.StructArray.from_arrays(
                [_hash_word_keys(words), word_classes], ["key", "class"]
            )

        n_shards = max(word_counts.count() // SHARD_WORDS, get_task_count(word_counts))
        by_shard = repartition_by_keys(
            self._contexts(texts, anchors, classes, n_shards), "shard"
        ).groupBy("shard")
        assign_classes = self._chooser(
            count_class_bigrams(bigrams, classes, self.classes)
        )
        annotation_type = pa.struct({"key": pa.int64(), "class": pa.int32()})
        is_assignable = (col("class") == RARE_CLASS) & (col("count") >= self.min_count)
        final_class = coalesce(when(is_assignable, col("chosen")), "class").alias(
            "class"
        )
        return (
            with_struct_fields(
                word_counts,
                map_chunks(col("word"), lambda: annotate_words, annotation_type),
            )
            .join(
                by_shard.applyInArrow(assign_classes, "key long, chosen int"),
                "key",
                "left",
            )
            .select("word", "count", final_class)
        )

    def _anchor_bigrams(self, texts: DataFrame, anchors: pa.Array) -> np.ndarray:
        """Return the anchor bigram counts. The last row and column aggregate all other words."""
        size = len(anchors) + 1

        def count_bigrams(tokens: pa.Array) -> dict:
            token_ids = (
                pc.index_in(tokens, anchors)
                .fill_null(size - 1)
                .to_numpy()
                .astype(np.int64)
            )
            # Every text follows an END token; the chunk's last END wraps around to precede the first text.
            counts = np.bincount(np.roll(token_ids, 1) * size + token_ids)
            return {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}

        pair_counts = _counted(texts, count_bigrams, "pair long").toArrow()
        bigrams = np.zeros(size * size)
        bigrams[pair_counts["pair"].to_numpy()] = pair_counts["count"].to_numpy()
        return bigrams.reshape(size, size)

    def _contexts(
        self, texts: DataFrame, anchors: pa.Array, classes: np.ndarray, n_shards: int
    ) -> DataFrame:
        """Count the classes adjacent to each non-anchor word, packed into binary rows by `shard`.

        The slot is the next token's class, or the previous token's class plus `self.classes`.
        The slot for a non-anchor previous token is omitted, since it can be derived from the rest.
        Most contexts occur once, so one row per context would cost far more than aggregation saves.
        """
        n_classes = self.classes

        def pack_contexts(tokens: pa.Array) -> pa.RecordBatch:
            encoded = tokens.dictionary_encode()
            keys = _hash_word_keys(encoded.dictionary)
            word_ids = encoded.indices.to_numpy()
            token_classes = classes[
                pc.index_in(encoded.dictionary, anchors).fill_null(-1).to_numpy()
            ][word_ids]
            shard_order = np.argsort(keys % n_shards)
            shifted_ids = (np.argsort(shard_order) << SLOT_BITS)[word_ids]
            is_non_anchor = token_classes == RARE_CLASS
            next_class = np.roll(token_classes, -1)
            prev_class = np.roll(token_classes, 1)
            left_contexts = (shifted_ids + n_classes + prev_class)[
                is_non_anchor & (prev_class != RARE_CLASS)
            ]
            contexts = np.append(
                (shifted_ids + next_class)[is_non_anchor], left_contexts
            )
            contexts, counts = np.unique(contexts, return_counts=True)
            keys = keys[shard_order][contexts >> SLOT_BITS]
            starts = run_starts(shard_ids := keys % n_shards)
            offsets = np.append(starts, len(contexts))
            return pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "contexts": pack(
                        offsets, keys << SLOT_BITS | contexts & (2**SLOT_BITS - 1)
                    ),
                    "counts": pack(offsets, counts.astype(np.int32)),
                }
            )

        return texts.mapInArrow(
            lambda batches: map(pack_contexts, _iter_token_chunks(batches)),
            "shard long, contexts binary, counts binary",
        )

    def _chooser(
        self, class_bigrams: np.ndarray
    ) -> Callable[[Iterator], Iterator[pa.RecordBatch]]:
        """Build a function that assigns each word in a shard to the class with the highest gain.

        For a low-frequency word, the likelihood gain is linear in its context counts.
        """
        n_classes = self.classes
        min_count = self.min_count
        totals = class_bigrams.sum(axis=1)
        weights = (
            np.log(np.hstack([class_bigrams, class_bigrams.T]) + 0.5)
            - np.log(totals + n_classes / 2)[:, None]
        )
        is_candidate = (totals > 0) | (np.arange(n_classes) == RARE_CLASS)
        is_candidate[END_CLASS] = False

        def find_best_classes(
            offsets: np.ndarray, slots: np.ndarray, counts: np.ndarray
        ) -> pa.Array:
            context_counts = np.zeros((len(offsets) - 1, 2 * n_classes))
            span = slice(offsets[0], offsets[-1])
            context_counts[offsets_to_segment_ids(offsets), slots[span]] = counts[span]
            next_totals, prev_totals = (
                context_counts.reshape(-1, 2, n_classes).sum(axis=2).T
            )
            context_counts[:, n_classes + RARE_CLASS] = next_totals - prev_totals
            gains = np.where(is_candidate, context_counts @ weights.T, -np.inf)
            return pa.array(gains.argmax(axis=1), pa.int32())

        def assign_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            contexts, counts = _sum_context_counts(batches)
            keys = contexts >> SLOT_BITS
            slots = contexts & (2**SLOT_BITS - 1)
            offsets = np.append(run_starts(keys), len(keys))
            meets_min_count = (
                segment_sums(counts * (slots < n_classes), offsets) >= min_count
            )[offsets_to_segment_ids(offsets)]
            keys = keys[meets_min_count]
            slots = slots[meets_min_count]
            counts = counts[meets_min_count]
            offsets = np.append(run_starts(keys), len(keys))
            for start in range(0, len(offsets) - 1, JUDGED_WORDS):
                batch_offsets = offsets[start : start + JUDGED_WORDS + 1]
                yield pa.record_batch(
                    {
                        "key": keys[batch_offsets[:-1]],
                        "chosen": find_best_classes(batch_offsets, slots, counts),
                    }
                )

        return assign_classes
