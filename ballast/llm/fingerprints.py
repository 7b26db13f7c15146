"""Document fingerprints: a Merkle tree over paragraphs and sections, in built-in functions only.

A paragraph is what stands between two line breaks. A section begins after a blank line, at a
Markdown heading, and at one paragraph in eight, chosen by its digest. So text without any structure
has sections too, and an insertion leaves the sections around it as they were. The leaves under a
paragraph are its sentences, so an edited paragraph still shows how much of it is left. Every node
is a SHA-256 digest, prefixed by its level so that no text can pose as a branch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

DIGEST_LENGTH = 64

# A sentence's last character tells whether a space followed it, so cutting here loses nothing.
SENTENCE_BOUNDARY_PATTERN = "(?<=[.!?]) |(?<=[。！？])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once, however often `body` uses it inside of functions over arrays."""
    return transform(array(value), body)[0]


def _digest(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)


def _sentence_node(sentence: Column) -> Column:
    return struct(
        _digest("sentence", sentence).alias("digest"),
        F.length(sentence).alias("n_chars"),
    )


def _paragraph_node(text: Column) -> Column:
    return _let(
        transform(split(text, SENTENCE_BOUNDARY_PATTERN), _sentence_node),
        lambda leaves: struct(
            _digest("paragraph", array_join(leaves["digest"], "")).alias("digest"),
            F.length(text).alias("n_chars"),
            leaves.alias("sentences"),
        ),
    )


def _section_nodes(paragraphs: Column, nodes: Column) -> Column:
    def opens_section(at: Column) -> Column:
        after_blank = btrim(get(paragraphs, at - 1), lit(" \t\r")) == ""
        chosen = nodes[at]["digest"] < "2"
        return (at == 0) | chosen | paragraphs[at].startswith("#") | after_blank

    def section(start: Column, stop: Column) -> Column:
        own = F.slice(nodes, start + 1, coalesce(stop, size(nodes)) - start)
        return struct(
            _digest("section", array_join(own["digest"], "")).alias("digest"),
            start.alias("first_paragraph"),
            own.alias("paragraphs"),
        )

    return _let(
        F.filter(sequence(lit(0), size(nodes) - 1), opens_section),
        lambda starts: zip_with(starts, F.slice(starts, 2, size(starts)), section),
    )


def merkle_tree(text: Column | str) -> Column:
    """The tree of a whole text: its `root`, and its `sections` of `paragraphs` of `sentences`.

    Two texts have the same root exactly if they are equal. A null text counts as empty, which is
    one paragraph without characters. Time and size are linear in the text.
    """
    sections = _let(
        split(coalesce(text, lit("")), "\n"),
        lambda paragraphs: _let(
            transform(paragraphs, _paragraph_node),
            lambda nodes: _section_nodes(paragraphs, nodes),
        ),
    )
    return _let(
        sections,
        lambda branches: struct(
            _digest("root", array_join(branches["digest"], "")).alias("root"),
            branches.alias("sections"),
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share of two trees' distinct sentences, by length, that both have.

    It is 1 only for equal roots; the same sentences in another order score just below that.
    """

    def leaves(of: Column) -> Column:
        # Set operations are linear on strings but quadratic on structs.
        sentences = flatten(flatten(of["sections"]["paragraphs"])["sentences"])
        return transform(
            sentences, lambda leaf: concat(leaf["digest"], leaf["n_chars"])
        )

    def length(of: Column) -> Column:
        def add(total: Column, leaf: Column) -> Column:
            return total + substr(leaf, lit(DIGEST_LENGTH + 1)).cast("long") + 1

        return aggregate(of, lit(0).cast("long"), add)

    shared = length(array_intersect(leaves(tree), leaves(other)))
    either = length(array_union(leaves(tree), leaves(other)))
    return when(tree["root"] == other["root"], 1.0).otherwise(shared / (either + 1))


def _unmatched_nodes(nodes: DataFrame, *position: str) -> DataFrame:
    """Pair off the equal nodes of a document's two versions in order, and keep the rest."""
    equal = Window.partitionBy("doc_id", "digest")
    on_own_side = Window.partitionBy("doc_id", "digest", "change")
    partners = count("*").over(equal) - count("*").over(on_own_side)
    surplus = row_number().over(on_own_side.orderBy(*position)) > partners
    return nodes.withColumn("surplus", surplus).filter("surplus").drop("surplus")


def locate_edits(
    before: DataFrame, after: DataFrame, *, by_sentence: bool = False
) -> DataFrame:
    """The paragraphs that differ between two versions of a corpus, from `doc_id` and `tree` alone.

    Only documents whose roots differ are opened, and in those only the sections that differ.
    Returns `doc_id`, `change` ('removed' or 'added'), the `section` and `paragraph` counted from 0
    in the version that has them, and `n_chars`. A rewritten paragraph is both removed and added,
    and one that merely moved is neither. A document on one side only is listed in full. Rows
    without an id or a tree take no part; of several with one id, the greatest root counts.

    With `by_sentence` those paragraphs are opened too, and each row is one `sentence` that differs.
    """

    def one_per_id(version: DataFrame, name: str) -> DataFrame:
        named = version.filter(col("doc_id").isNotNull())
        return named.groupBy("doc_id").agg(F.max("tree").alias(name))

    versions = (
        struct(lit(s).alias("change"), col(s)["sections"]) for s in ("removed", "added")
    )
    sections = (
        one_per_id(before, "removed")
        .join(one_per_id(after, "added"), "doc_id", "full")
        .filter(~col("removed.root").eqNullSafe(col("added.root")))
        .select("doc_id", inline(array(*versions)).alias("change", "sections"))
        .select("doc_id", "change", posexplode("sections").alias("section", "node"))
        .select("doc_id", "change", "section", "node.*")
    )
    paragraphs = (
        _unmatched_nodes(sections, "section")
        .select("*", posexplode("paragraphs").alias("at", "node"))
        .withColumn("paragraph", col("first_paragraph") + col("at"))
        .select("doc_id", "change", "section", "paragraph", "node.*")
    )
    if not by_sentence:
        return _unmatched_nodes(paragraphs.drop("sentences"), "paragraph").drop(
            "digest"
        )
    sentences = (
        _unmatched_nodes(paragraphs, "paragraph")
        .select("*", posexplode("sentences").alias("sentence", "leaf"))
        .select("doc_id", "change", "section", "paragraph", "sentence", "leaf.*")
    )
    return _unmatched_nodes(sentences, "paragraph", "sentence").drop("digest")
