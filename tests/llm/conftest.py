"""Fixtures for the corpus tests. Set ``TOKENIZER_DIR`` to the directory containing the tokenizer files."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def documents(spark: SparkSession, sample_tables: str) -> DataFrame:
    """Load 1,000 documents in four languages, including duplicates, low-quality text and secrets."""
    return spark.read.parquet(f"{sample_tables}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
