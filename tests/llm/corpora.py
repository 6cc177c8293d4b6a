"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_same_rows

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "  two  spaces,\ta tab\r\nand a line  ",
    "é É ß İ 日本語のテキスト 🙂 \U0010ffff",
    "no\N{NO-BREAK SPACE} break \N{EM SPACE}  \N{IDEOGRAPHIC SPACE}\n\x85 \x1f  end",
    "a\0b \N{REPLACEMENT CHARACTER} ▁literal▁▁ marks <s></s> <0x41>  <|endoftext|> it's",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row block score count words ids n_tokens secrets lang_pred document kept spans size first part rank vector start end
""".split()


def generate_words(
    seed: int, words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words, so that texts from different seeds share no phrases."""
    rng = Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(words)]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    df = create_df(spark, schema, rows).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    long_text = " ".join(generate_words(0, 20_000)) + " " + "z" * 30_000
    id_edge_cases = [
        (50, "twice"),
        (50, "twice"),
        (50, "same id"),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate([*EDGE_CASE_TEXTS, long_text]), *id_edge_cases]


def assert_matches_duckdb(
    result: DataFrame, sql: str, source_dir: Path, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(source_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
