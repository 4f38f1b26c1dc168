"""Small test corpora. All text generated here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searchtrail.session import create_local_dataframe
from tests.support import data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key variant document row block score fingerprint spans ids terms kept_text sanitised host cells a.b".split()


def generate_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate IDs, a duplicate row, and null, blank, short, long and unusual text."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, "Word"),
        (-5, "ÉCOLE École\u00a0école\x1cİ ΟΔΟΣ 🌙 \0 e\u0301"),
        (-6, generate_random_text(-6, 60_000)),
        (-7, "x" * 3_000),
        *[(-8, generate_random_text(-8, 80))] * 2,
        (-9, generate_random_text(-9, 80)),
        (-9, generate_random_text(-10, 80)),
        (None, generate_random_text(-11, 80)),
        (2**63 - 1, "  two words  "),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return add_conflicting_columns(create_local_dataframe(spark, rows, schema))


def sample_rows(table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir('sf0.01')}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
