"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words, with short words occurring most often."""
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0])
    return "".join(parts).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, duplicate ids and rows, and blank, unusual or very long texts."""
    rng = random.Random(7)
    duplicate_row = (4, generate_text(rng, 80))
    return [
        (9, None),
        (8, ""),
        (7, " \t\r\n"),
        (None, generate_text(rng, 60)),
        duplicate_row,
        duplicate_row,
        (4, "Another text, same id."),
        (-3, "It's <|endoftext|> İß é   x\x00 \U0001f327 中文 12.5%"),
        (2**62, generate_text(rng, 220_000)),
        (5, "x" * 5_000),
    ]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], *extra_cols: str
) -> DataFrame:
    """Create a documents DataFrame with extra columns that may collide with an operator's own."""
    return make_df(spark, DOCS_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in extra_cols}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
