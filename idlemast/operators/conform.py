"""Conform input DataFrames to the schema that the operators expect."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.dates import parse_mixed_date
from idlemast.functions.text import quoted
from idlemast.schemas import REQUIRED_COLUMNS, require_columns

_RULE_DATE_COLUMNS = (
    "date_start",
    "othvr_date",
    "commencement_date",
    "termination_date",
)


def conform_input(
    df: DataFrame, name: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Validate the columns of input ``name``, parse the dates used by the rules, and ensure ``src_order`` exists."""
    required = required or REQUIRED_COLUMNS[name]
    require_columns({name: df}, {name: required})
    return with_src_order(
        parse_dates(df, [column for column in required if column in _RULE_DATE_COLUMNS])
    )


def with_src_order(df: DataFrame) -> DataFrame:
    """Add ``src_order`` as a row hash if it is missing, so that ties break deterministically."""
    if "src_order" in df.columns:
        return df
    return df.withColumn(
        "src_order", F.xxhash64(F.to_json(F.struct(*map(quoted, df.columns))))
    )


def parse_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert date, timestamp or string columns to ``timestamp_ntz``.

    Unparseable strings fail the job: silently nulling a termination date would hide a vacant tower.
    """
    dtypes = dict(df.dtypes)
    converted = {
        column: (
            _parse_or_fail(column)
            if dtypes[column] == "string"
            else F.col(column).cast("timestamp_ntz")
        )
        for column in columns
        if dtypes[column] != "timestamp_ntz"
    }
    return df.withColumns(converted) if converted else df


def _parse_or_fail(column: str) -> Column:
    raw = F.col(column)
    parse_error = F.raise_error(F.concat(F.lit(f"Unreadable date in {column}: "), raw))
    return F.coalesce(parse_mixed_date(raw), F.when(F.trim(raw) != "", parse_error))
