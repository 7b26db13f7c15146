"""Validation and loading of quote batches submitted to the warehouse as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    lit,
    raise_error,
    struct,
    when,
)

from ballast.functions.cleaning import is_finite, is_iso_date, is_plain_decimal
from ballast.operators.quotes import PRICE_COLUMNS
from ballast.operators.skew import skew_safe_join

REQUIRED_COLUMNS = ("date", "tickr", *PRICE_COLUMNS)
DESTINATION_KEYS = ("universe_id", "table_name")
LOAD_KEYS = (*DESTINATION_KEYS, "load_id")


def build_error_conditions() -> dict[str, Column]:
    """Map each required column to a condition that flags invalid text. Values are not trimmed."""
    key_conditions = {"date": ~is_iso_date("date"), "tickr": col("tickr").isNull()}
    return key_conditions | {name: ~is_plain_decimal(name) for name in PRICE_COLUMNS}


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the invalid column names in `faults`."""
    conditions = build_error_conditions()
    invalid_columns = array(
        *(when(is_invalid, name) for name, is_invalid in conditions.items())
    )
    return lines.filter(greatest(*conditions.values())).withColumn(
        "faults", array_compact(invalid_columns)
    )


def validate_loads(lines: DataFrame) -> DataFrame:
    """Return each load's line count and per-column error counts. Any invalid line rejects the load."""
    error_flags = {
        f"bad_{name}": is_invalid
        for name, is_invalid in build_error_conditions().items()
    }
    counts = (
        lines.withColumns(error_flags)
        .groupBy(*LOAD_KEYS)
        .agg(
            count("*").alias("n_lines"),
            count_if(greatest(*error_flags)).alias("bad_lines"),
            *(count_if(flag).alias(flag) for flag in error_flags),
        )
    )
    is_accepted = col("bad_lines") == 0
    return counts.withColumns(
        {
            "accepted": is_accepted,
            "rows_loaded": when(is_accepted, col("n_lines")).otherwise(0),
            "columns_loaded": when(is_accepted, len(REQUIRED_COLUMNS)).otherwise(0),
        }
    )


def apply_loads(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each destination's contents after overwriting it with its latest accepted load.

    Only the accepted load with the highest `load_id` is kept, so the others are never cast. Loads
    that are not newer than the stored one are ignored, which makes reruns idempotent.
    """
    accepted_loads = (
        validate_loads(lines)
        .filter("accepted")
        .select(*LOAD_KEYS, lit(False).alias("is_stored"))
    )
    existing_loads = existing.select(*LOAD_KEYS, lit(True).alias("is_stored"))
    latest_loads = (
        accepted_loads.unionByName(existing_loads)
        .groupBy(*DESTINATION_KEYS)
        .agg(F.max(struct("load_id", "is_stored")).alias("winner"))
        .select(*DESTINATION_KEYS, "winner.*")
    )
    typed = lines.select(
        *LOAD_KEYS, "date", "tickr", *(col(c).try_cast("double") for c in PRICE_COLUMNS)
    )
    new_rows = skew_safe_join(
        typed, latest_loads.filter(~col("is_stored")), LOAD_KEYS, "left_semi"
    )
    return new_rows.unionByName(
        skew_safe_join(
            existing, latest_loads.filter("is_stored"), LOAD_KEYS, "left_semi"
        )
    )


def enforce_required_columns(quotes: DataFrame) -> DataFrame:
    """Select and cast the six stored columns. A null or invalid value fails the job when evaluated."""
    typed = quotes.select(
        *(
            col(name).try_cast("double" if name in PRICE_COLUMNS else "string")
            for name in REQUIRED_COLUMNS
        )
    )
    rules = {"date": is_iso_date("date"), "tickr": col("tickr").isNotNull()}
    rules |= {name: is_finite(name) for name in PRICE_COLUMNS}
    return typed.select(
        *(
            when(is_valid, col(name))
            .otherwise(raise_error(f"a quote lacks a valid {name}"))
            .alias(name)
            for name, is_valid in rules.items()
        )
    )
