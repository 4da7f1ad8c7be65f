"""Test that corpus queries return the same rows after completed shuffle output is lost, as on executor failure."""

import pytest

from idlemast.llm import queries
from idlemast.llm.prefix_trie import build_conversation_trie
from tests.comparing import assert_rows_equal, rows_of
from tests.test_lost_work import losing_shuffle_output


def trie_nodes(spark, data_dir: str):
    return build_conversation_trie(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    ).nodes


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.source_mix, queries.packed_pieces, trie_nodes],
)
def test_query_recovers_from_lost_shuffle_output(
    spark, many_tasks, sample_tables, tokenizer_dir, query
):
    with losing_shuffle_output(spark, times=3, every_seconds=1.1):
        actual = query(spark, sample_tables).toArrow()
    assert_rows_equal(actual, rows_of(query(spark, sample_tables)))
