"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_WHITESPACE_PATTERN}+"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, no matter how often downstream filters and projections use its fields.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def pack_document_columns(docs: DataFrame) -> list[Column]:
    """Return all columns as a ``doc`` struct to avoid name collisions, plus a ``tie`` hash to order duplicates."""
    metadata = F.struct(
        *[quoted_col(name) for name in docs.columns if name != "text"]
    ).cast("string")
    return [F.struct("*").alias("doc"), F.xxhash64(metadata).alias("tie")]
