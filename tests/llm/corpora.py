"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "123 456",
    "a\u00a0b\x1cc\vd\fe\rf",
    "😀 漢字 É ß İ",
    "x" * 5000,
    "\x00 \ufeff",
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, with up to three partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*names, "odd.na`me")]
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi on ul es ka po di an"
) -> str:
    """Generate ``num_words`` random words from the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
