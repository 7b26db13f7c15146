"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count. Its documents are first repeated once for every full
copy of the source that fits in the target. The remainder is filled with a fixed-size sample,
measured in words: documents are ranked by their random odds divided by their inclusion odds, and
selected in rank order for as long as that moves the source closer to its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    every,
    floor,
    greatest,
    lag,
    least,
    lit,
    log1p,
    md5,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from ballast.llm.tables import (
    broadcast_if_small,
    temp_column_name,
    store,
    uniform,
    with_struct_fields,
)
from ballast.operators.skew import skew_safe_join, get_task_count
from ballast.session import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame with one row per `source`.
SourceWeightsFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightsFn:
    """Assign weights by source name. The key None matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            entries, "name string, weight double"
        )
        joined = sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")
        return joined.drop("name").fillna({"weight": float(default)})

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> SourceWeightsFn:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = store(
            sources.orderBy(asc_nulls_last("source")).withColumns(
                {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
            )
        )
        partitions = ordered.groupBy("part").agg(
            count("*").alias("n"), F.min("serial").alias("first")
        )
        # The global window is cheap because there is only one row per partition.
        rows_before = F.sum("n").over(Window.orderBy("part")) - col("n")
        offsets = partitions.select("part", (rows_before - col("first")).alias("shift"))
        cycle_index = (col("serial") + col("shift")) % len(cycle)
        weight = lit([float(weight) for weight in cycle])[cycle_index.cast("int")]
        return ordered.join(offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing any excess over `max_copies`."""
    weight = col("weight")
    capacity = col("source_size").cast("double") * max_copies
    is_valid = (weight >= 0) & (weight < float("inf"))
    total_words, all_valid = sources.agg(
        F.sum("source_size"), every(is_valid.eqNullSafe(True))
    ).first()
    if all_valid is False:
        raise ValueError("weights must be finite and not negative")
    # Water-filling: `level` is words per unit of weight. Each iteration raises it and caps at
    # least one more source.
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (fraction * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", least(weight * level, capacity))
        level = next_level


def _rank(item: Column, plan: Column) -> Column:
    """Return the Pareto rank `Q` (random odds / inclusion odds), scaled to `Q / (1 + Q)`.

    The scaling preserves order and keeps ranks between 0 and 1.
    """
    inclusion_prob = least(lit(1.0), plan["rate"] * item["preference"])
    numerator = item["draw"] * (1 - inclusion_prob)
    return numerator / (numerator + (1 - item["draw"]) * inclusion_prob)


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's last fully selected rank (`cut`) without a single-partition sort.

    A rank histogram locates the bin in which the remainder is exhausted, and only that bin is
    sorted. If the cutoff falls among rows of equal rank, `tie` holds that rank and `quota` the
    number of those rows to select.
    """
    num_bins = 64 * get_task_count(ranked)
    ranked = ranked.withColumn("bin", floor(col("rank") * num_bins))
    size = col("size")
    words_before = col("before")
    remainder = col("remainder")
    by_bin, by_rank = (
        Window.partitionBy("key").orderBy(sort_col) for sort_col in ("bin", "rank")
    )
    cutoff_bins = (
        ranked.groupBy("key", "remainder", "bin")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("top"))
        .withColumns(
            {"before": F.sum(size).over(by_bin) - size, "top": lag("top").over(by_bin)}
        )
        .filter(words_before < remainder)
        .groupBy("key")
        .agg(F.max(struct("bin", "before", "top")).alias("last"))
        .select("key", "last.*")
    )
    row_count = col("rows")
    quota = col("quota")
    rank = col("rank")
    words_needed = remainder - (words_before + F.sum(size).over(by_rank) - size)
    is_partial = (quota > 0) & (quota < row_count)
    return (
        ranked.join(cutoff_bins, ["key", "bin"])
        .groupBy("key", "remainder", "before", "top", "rank")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .withColumn("quota", floor(words_needed / (size / row_count) + 0.5))
        .groupBy("key")
        .agg(
            F.max(when(quota >= row_count, rank).otherwise(col("top"))).alias("cut"),
            F.max(when(is_partial, rank)).alias("tie"),
            F.max(when(is_partial, quota)).alias("quota"),
        )
    )


def _numbered(df: DataFrame, group_key: Column, output_col: str) -> DataFrame:
    """Number each group's rows from 1, in arbitrary order, without shuffling it to one task."""
    key_col = temp_column_name()
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    df = materialise(
        df.withColumns({key_col: group_key, partition_col: spark_partition_id()})
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(key_col).orderBy(partition_col)
    ) - col("count")
    offsets = (
        df.groupBy(key_col, partition_col)
        .count()
        .select(key_col, partition_col, rows_before.alias(offset_col))
    )
    local_row_number = row_number().over(
        Window.partitionBy(key_col, partition_col).orderBy(partition_col)
    )
    return (
        skew_safe_join(df, offsets, [key_col, partition_col])
        .withColumn(output_col, col(offset_col) + local_row_number)
        .drop(key_col, partition_col, offset_col)
    )


def _build_sampling_plans(
    items: DataFrame, weights: SourceWeightsFn, fraction: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, full copy count, inclusion rate and rank cutoff."""
    sources = items.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimal: a sum of doubles depends on row order, so reruns could differ.
        F.sum((col("size") * col("preference")).cast("decimal(38,9)")).alias(
            "preferred"
        ),
    )
    target = col("target")
    source_size = col("source_size")
    full_copies = coalesce(floor(try_divide(target, source_size)), lit(0))
    remainder = target - full_copies * source_size
    rate = coalesce(try_divide(remainder, col("preferred").cast("double")), lit(0.0))
    plans = _with_targets(store(weights(store(sources))), fraction, max_copies).select(
        "key",
        remainder.alias("remainder"),
        struct(
            source_size, target, full_copies.alias("whole"), rate.alias("rate")
        ).alias("plan"),
    )
    ranked = (
        items.filter((col("size") > 0) & (col("preference") > 0))
        .join(broadcast_if_small(plans, plans.count()), "key")
        .withColumn("rank", _rank(struct("draw", "preference"), col("plan")))
    )
    return store(
        plans.select("key", "plan.*").join(_find_rank_cutoffs(ranked), "key", "left")
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeightsFn,
    fraction: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (`doc_id`, `text`, `source`) go in the mix.

    The mix contains `fraction` times the corpus word count, with at most `max_copies` copies of
    any document. The probability of one extra copy beyond the guaranteed ones is proportional to
    `preference`, a function of document size that may also reference other columns. The default
    slightly favours longer documents over stubs. Each source is within half a row of its target.

    Adds `size`, `source_size`, `target`, `copies` and `taken` (in words), overwriting existing
    columns with those names. Null is treated as a separate source. Documents with no words get
    zero copies, and those with a null, NaN or non-positive preference get only the guaranteed
    ones. Sampling is deterministic and depends only on `seed`, id and text. Rows with the same id
    and text tie in rank; if the target is reached within a tie, an arbitrary subset of the
    required size is selected. Empty input returns no rows.
    """
    size_col, item_col, plan_col, tie_index_col = (temp_column_name() for _ in range(4))
    preference_score = nanvl(preference(col(size_col)).cast("double"), lit(0.0))
    sized_docs = docs.withColumn(
        size_col, coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    ).withColumn(
        item_col,
        struct(
            coalesce(md5(col("source").cast("string")), lit("")).alias("key"),
            col(size_col).alias("size"),
            greatest(preference_score, lit(0.0)).alias("preference"),
            uniform(lit(seed), "doc_id", "text").alias("draw"),
        ),
    )
    plans = _build_sampling_plans(
        store(sized_docs.select("source", f"{item_col}.*")),
        weights,
        fraction,
        max_copies,
    )
    num_sources, num_ties = plans.agg(count("*"), count("tie")).first()
    plans = broadcast_if_small(plans.select(struct("*").alias(plan_col)), num_sources)
    item, plan = col(item_col), col(plan_col)
    joined = sized_docs.join(plans, item["key"] == plan["key"], "left")
    joined = joined.withColumn(tie_index_col, lit(None).cast("long"))
    if num_ties:
        is_eligible = (item["size"] > 0) & (item["preference"] > 0)
        is_tied = (is_eligible & (_rank(item, plan) == plan["tie"])).eqNullSafe(True)
        tied = _numbered(joined.filter(is_tied), item["key"], tie_index_col)
        joined = joined.filter(~is_tied).union(tied)
    is_sampled = (_rank(item, plan) <= plan["cut"]) | (
        col(tie_index_col) <= plan["quota"]
    )
    extra_copy = is_sampled.eqNullSafe(True).cast("int")
    copies = when(item["size"] > 0, plan["whole"] + extra_copy).otherwise(0).cast("int")
    output_fields = struct(
        item["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (copies * item["size"]).alias("taken"),
        copies.alias("copies"),
    )
    return with_struct_fields(joined, output_fields).drop(
        size_col, item_col, plan_col, tie_index_col
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index.

    An existing `copy` column is overwritten.
    """
    index_col = temp_column_name()
    placeholder_col = temp_column_name()
    repeats = posexplode(array_repeat(lit(0), "copies")).alias(
        index_col, placeholder_col
    )
    return (
        mixed.select("*", repeats)
        .withColumn("copy", col(index_col))
        .drop(index_col, placeholder_col)
    )
