"""Small corpora for the operator tests. All texts are synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.columns import create_literal_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc hash key size stretch offset bucket node words term found group label draw rank host page "
    "kept spans licenses score shard n_words n_bytes"
).split() + ["odd.name"]


def prose(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "One"),
    (905, "oNE"),
    (906, "É é İ \u212a \U0001f600 a\xa0b\u2028c\x1cd\x00e 商品"),
    (907, prose(1, 60_000)),
    (908, "x" * 200_000),
    *[(909, "a repeated row of several words")] * 3,
    (909, "another text under the same id"),
    (None, "a text without an id"),
    (None, "one more text that has none"),
    (None, None),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with an operator's own columns."""
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unhashable")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def read_sample_rows(sf_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(sf_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
