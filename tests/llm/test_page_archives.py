"""Test the page archive query against a Python reference. The edge-case pages are synthetic."""

import base64
import hashlib

import pytest

from idlemast.llm.queries import archived_pages
from tests.comparing import assert_rows_equal, rows_of

PAGE_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    *[
        (5, "http://example.org/a b\n", "é\r\n\r\nsame"),
        (-3, None, "é\r\n\r\nsame"),
        (None, "", "é\r\n\r\nsame"),
    ],
    *[
        (7, "filedesc://x", None),
        (6, "x", ""),
        (8, "x", "twice"),
        (8, "x", "twice"),
        (9, "x", "HTTP/1.1 \n" * 900_000),
    ],
    *[
        (page_id, "http://example.org/" + "x" * 2**21, "behind a very long url")
        for page_id in (10, 11)
    ],
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        dedup_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
    return records


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, tmp_path, pages):
    spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS version"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected_records(pages))


def test_sample_pages_match_reference(spark, sample_tables):
    pages = rows_of(spark.read.parquet(f"{sample_tables}/pages.parquet"))
    assert_rows_equal(archived_pages(spark, sample_tables), expected_records(pages))
