"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Independent predictions can be
inconsistent, such as keeping a paragraph inside a rejected comment section, so each page is decoded
jointly. The decoder maximises the total log-odds under two constraints: a node is kept only if its
parent is, and a container only if at least one of its children is. Rejected inline elements are
then removed from the selected blocks without splitting those blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, desc, xxhash64

from ballast.llm.batches import map_chunks, pack_rows, pieces, unpack_rows
from ballast.llm.boosting import BoostedTrees, fit_trees
from ballast.llm.dom import Forest
from ballast.llm.layouts import generate_training_page
from ballast.llm.names import Name, NameModel
from ballast.llm.tables import store, temporary_tables, uniform, sanitise_text


@dataclass(frozen=True)
class Extractor:
    """A trained extractor. `names` scores node attributes, and `trees` uses those as features."""

    names: NameModel
    trees: BoostedTrees


def generate_training_pages(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Generate labelled synthetic `html` in varied layouts, for corpora without labelled pages."""

    @arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [generate_training_page(seed) for seed in seeds.to_pylist()], pa.string()
        )

    return spark.range(count).select(generate_html("id").alias("html"))


def _parse_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Forest]:
    return (
        Forest(chunk.to_pylist())
        for batch in batches
        for chunk in pieces(batch["html"])
    )


def _fit_name_model(pages: DataFrame, max_names: int) -> NameModel:
    def extract_name_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forest in _parse_forests(batches):
            examples = zip(*(column.tolist() for column in forest.examples()))
            if rows := [
                (*name, label)
                for i, label in examples
                for name in forest.nodes[i].names
            ]:
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows))], ["kind", "words", "main"]
                )

    kinds, words, main_counts, total_counts = (
        pages.mapInArrow(extract_name_labels, "kind string, words string, main boolean")
        .groupBy("kind", "words")
        .agg(count_if("main"), F.count("*").alias("total"))
        .orderBy(desc("total"), xxhash64("kind", "words"))
        .limit(max_names)
        .toArrow()
    )
    names = list(zip(kinds.to_pylist(), words.to_pylist()))
    return NameModel.fit(names, main_counts.to_numpy(), total_counts.to_numpy())


@temporary_tables()
def train_extractor(
    labelled: DataFrame, max_nodes: int = 120_000, max_names: int = 100_000
) -> Extractor:
    """Fit an extractor to pages whose `html` marks main text with `data-main="1"`.

    `data-main="0"` excludes a nested element. Pages are parsed on the executors; the models are fit
    on the driver, using the `max_names` most frequent names and a hash-based sample of at most
    `max_nodes` nodes. Raises `ValueError` if none of the pages contain text.
    """
    pages = store(labelled.select(sanitise_text("html").alias("html")))
    name_model = _fit_name_model(pages, max_names)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest in _parse_forests(batches):
            indices, labels = forest.examples()
            rows = np.column_stack([forest.features(name_model.score)[indices], labels])
            yield pa.record_batch({"node": pack_rows(rows)})

    nodes_df = store(pages.mapInArrow(build_examples, "node binary"))
    if not (count := nodes_df.count()):
        raise ValueError("the labelled pages hold no text to learn from")
    sampled_df = nodes_df.withColumn("draw", uniform("node")).filter(
        col("draw") < max_nodes / count
    )
    sample = sampled_df.distinct().toArrow().sort_by("draw")["node"][:max_nodes]
    rows = unpack_rows(
        sample, np.float32, Forest([""]).features(name_model.score).shape[1] + 1
    )
    return Extractor(
        name_model, fit_trees(np.ascontiguousarray(rows[:, :-1]), rows[:, -1])
    )


def select_content_nodes(
    log_odds: np.ndarray, parent: np.ndarray, levels: list
) -> np.ndarray:
    """Return a boolean mask of the nodes to keep.

    `levels` lists the node indices at each depth. A log-odds of -inf excludes a node.
    """
    subtree_score = log_odds.copy()
    child_gains = np.zeros(len(subtree_score))
    max_child_score = np.full(len(subtree_score), -np.inf)
    for level in levels[:0:-1]:
        parents = parent[level]
        np.add.at(child_gains, parents, np.maximum(subtree_score[level], 0))
        np.maximum.at(max_child_score, parents, subtree_score[level])
        subtree_score[parents] = (
            log_odds[parents]
            + child_gains[parents]
            + np.minimum(max_child_score[parents], 0)
        )
    keep_mask = subtree_score > 0
    for level in levels[1:]:
        parents = parent[level]
        keep_mask[level] = keep_mask[parents] & (
            keep_mask[level] | (subtree_score[level] == max_child_score[parents])
        )
    return keep_mask


def _extract_batch(
    trees: BoostedTrees, score: Callable[[Name], float], pages: pa.Array
) -> pa.Array:
    forest = Forest(pages.to_pylist())
    log_odds = np.full(len(forest.nodes), -np.inf)
    log_odds[forest.has_text] = trees.log_odds(forest.features(score)[forest.has_text])
    block_levels = [level[~forest.inline[level]] for level in forest.levels]
    keep_mask = select_content_nodes(log_odds, forest.parent, block_levels)
    for level in forest.levels[1:]:
        keep_mask[level] &= keep_mask[forest.parent[level]]
    return pa.array(forest.texts(keep_mask), pa.string())


def extract_main_text(html: Column | str, model: Extractor) -> Column:
    """Extract a page's article text, dropping menus, notices, adverts, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Malformed or truncated HTML is parsed on a best-effort
    basis, with no limit on length or depth. Null pages and pages with no article return an empty
    string. Rows are processed independently, so duplicate rows produce identical results.
    """

    def make_extract_fn() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _extract_batch, model.trees, lru_cache(1 << 16)(model.names.score)
        )

    return map_chunks(sanitise_text(html), make_extract_fn, pa.string())
