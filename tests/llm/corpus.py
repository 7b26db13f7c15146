"""Synthetic text generators and the edge-case rows that every operator must handle."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an ber da el fo gri hu in ko lé mo nü or pa qui ra sto ti un ve".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def sentence(seed: int, count: int = 30) -> str:
    return " ".join(words(seed, count)).capitalize() + "."


def generate_text(seed: int, paragraphs: int = 4) -> str:
    return "\n".join(
        sentence(100_000 * seed + n, 20 + (seed + 7 * n) % 40)
        for n in range(paragraphs)
    )


def replace_words(text: str, count: int, seed: int) -> str:
    """Replace `count` randomly chosen words in `text` with random tokens."""
    parts, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(parts)), count):
        parts[index] = f"x{rng.getrandbits(30):x}"
    return " ".join(parts)


LONG_TEXT = generate_text(9, 3000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\r\n ", "en", "a"),
    (4, "one", None, "b"),
    (5, generate_text(1), "en", "b"),
    (5, generate_text(1), "en", "b"),
    (6, generate_text(2), "de", None),
    (6, generate_text(3), "de", ""),
    (None, generate_text(4), "fr", "a"),
    (7, LONG_TEXT, "en", "a"),
    (8, "y" * 200_000, "en", "c"),
    (9, "梦 🧿 nul\0l İK  ▁ end\n", "zh", "c"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID and text, with optional language and source."""
    padded_rows = [(*row, "en", "a")[:4] for row in rows]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns named like the operators' internal ones, plus `extra_columns`, set to 'mine'."""
    columns = [
        "id",
        "row",
        "key",
        "group",
        "label",
        "count",
        "col",
        "a.b",
        *extra_columns,
    ]
    return df.withColumns(dict.fromkeys(columns, lit("mine")))


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    distinct_df = result.select(
        "id", "row", "key", "group", "label", "count", "col", "`a.b`"
    ).distinct()
    assert {value for row in distinct_df.collect() for value in row} == {"mine"}


def smallest_reachable(edges) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def write_input_table(df: DataFrame, folder: Path, name: str = "documents") -> str:
    """Write `df` as an input table, and return the folder to run queries on."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def with_pair_counter(spark: SparkSession, base_class: type, *method_names: str):
    """Return an instrumented `base_class` instance and an accumulator of compared pairs.

    `method_names` are the methods that build the pair predicates to instrument.
    """
    pair_count = spark.sparkContext.accumulator(0)

    def instrument(name: str):
        def build_predicate(self, rows):
            predicate = getattr(base_class, name)(self, rows)

            def counting_predicate(left, right):
                pair_count.add(len(left))
                return predicate(left, right)

            return counting_predicate

        return build_predicate

    return (
        type(
            "Counting", (base_class,), {name: instrument(name) for name in method_names}
        )(),
        pair_count,
    )
