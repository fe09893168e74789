"""Synthetic text and DataFrame helpers for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from titlemart.operators.sets import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "?!",
    "a\x00b \x1c\x85 c\u00a0 d\u2003 \u3000 e  \n\n  f\r\n",
    "İstanbul ΟΔΟΣ \u212a e\u0301 \u0301 ﬁ 😀👍🏽 中文 १२३ ½ I'M it's 'll",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>  <|endoftext|>",
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate space-separated random words with a low probability of duplicates."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add string columns that collide with an operator's columns, plus one with a dotted name."""
    return df.withColumns(dict.fromkeys([*columns, "odd.name"], lit("extra")))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
