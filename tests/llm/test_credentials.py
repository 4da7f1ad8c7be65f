"""Test secret scanning against a pure-Python reference. All keys, passwords and addresses here are fake."""

import hashlib
import random
import re

import pytest

from idlemast.llm import queries
from idlemast.llm.credentials import DETECTORS, find_secrets, redact_secrets
from tests.comparing import assert_rows_equal, get_physical_plan, records_of
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUp/Key" * 4
HEX = "0123456789abcdef" * 2


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_findings(text: str, max_distance: int) -> list[tuple]:
    scope_ends = [
        match.start()
        for match in re.finditer(r"\n[ \t\r]*(?=\n)|^\[[^\]\n]*\][ \t\r]*$", text, re.M)
    ]
    candidates = [
        (
            match.start(),
            priority,
            detector,
            match.end(),
            match.start(detector.value_group),
            sum(pos <= match.start() for pos in scope_ends),
        )
        for priority, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.A)
        if len(match[detector.value_group]) >= detector.min_value_chars
    ]
    findings = []
    for start, priority, detector, end, value_start, scope in sorted(candidates):
        in_scope = [other for other in candidates if other[5] == scope]
        nearby_roles = [
            other[2].role
            for other in in_scope
            if other[3] >= start - max_distance and other[0] <= end + max_distance
        ]
        linked_roles = sorted(
            {
                role
                for role in nearby_roles
                if (role == "secret") != (detector.role == "secret")
            }
        )
        is_duplicate = any(
            other[1] < priority and other[3:5] == (end, value_start)
            for other in candidates
        )
        if detector.strong or (linked_roles and not is_duplicate):
            findings.append(
                (detector.kind, detector.role, start, end, value_start, linked_roles)
            )
    return findings


def generate_config_texts(count: int) -> list[str]:
    fragments = [
        ACCESS_KEY,
        BARE_KEY,
        HEX,
        "AKIASHORT",
        "user=ann",
        "pwd: abc",
        "Token = 'abcdefg'",
        "token:",
        "😀é",
    ]
    fragments += [
        "host=db.example.com",
        "db://ann:pw@example.org/x",
        "\n",
        "\n\n",
        "\n[next]\n",
        "plain words " * 3,
    ]
    rng = random.Random(1)
    return [
        rng.choice([" ", "", "\n"]).join(rng.choices(fragments, k=rng.randint(1, 25)))
        for _ in range(count)
    ]


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    expected = {
        "user=ann": [],
        "pwd=abc": [],
        f"{BARE_KEY} alone": [],
        "user=ann at https://example.org": [],
        "user=ann\npwd=abc": ["user", "passphrase"],
        "user=ann\n\npwd=abc": [],
        "[one]\nuser=ann\n[two]\npwd=abc": [],
        f"user=ann{' ' * 200}pwd=abc": ["user", "passphrase"],
        f"user=ann{' ' * 201}pwd=abc": [],
        f"{ACCESS_KEY} {BARE_KEY}": ["access", "bare_key"],
        "db://ann:abc@example.org": ["url", "url_password"],
        f"host=example.org token={HEX}": ["host", "assign", "hex"],
        "token: token: abcdefg": [],
    }
    records = records_of(find_secrets(table(spark, enumerate(expected))))
    assert {
        row["text"]: [finding["kind"] for finding in row["secrets"]] for row in records
    } == expected


@pytest.mark.parametrize("reach", [7, 200])
def test_interval_join_matches_brute_force(spark, many_tasks, reach):
    for row in records_of(
        find_secrets(table(spark, enumerate(generate_config_texts(300))), reach)
    ):
        findings = [tuple(finding.values()) for finding in row["secrets"]]
        assert findings == brute_force_findings(row["text"], reach), row["text"]
        high_confidence = [
            (kind, start, end)
            for kind, _, start, end, *_ in findings
            if kind in ("assign", "access", "hex")
        ]
        assert high_confidence == find_high_confidence_spans(row["text"])


def test_redaction_masks_exactly_the_reported_values(spark):
    texts = [
        *generate_config_texts(150),
        HEX,
        f"\ufeff😀{HEX}\ufeff {ACCESS_KEY}{HEX}",
        *EDGE_CASE_TEXTS,
    ]

    def mask_secrets(text: str) -> str:
        chars = list(text)
        for kind, role, _, end, value_start, _ in brute_force_findings(text, 200):
            if role == "secret" or kind == "access":
                chars[value_start:end] = "\1" * (end - value_start)
        return re.sub("\1+", "[REDACTED]", "".join(chars))

    redacted = redact_secrets(table(spark, enumerate(texts)))
    assert_rows_equal(
        redacted,
        [(doc_id, text and mask_secrets(text)) for doc_id, text in enumerate(texts)],
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    long_text = f"user=ann token={HEX} é\n" * 3000
    rows = [
        (None, HEX),
        (None, HEX),
        (1, HEX),
        (1, ACCESS_KEY),
        (2, long_text),
        *[(3, text) for text in EDGE_CASE_TEXTS],
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "secrets", "row", "doc", "start"
    )
    result = find_secrets(docs)
    assert result.columns == docs.columns == redact_secrets(docs).columns
    expected = [
        (None, 1),
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 9000),
        *[(3, 0)] * len(EDGE_CASE_TEXTS),
    ]
    assert_rows_equal(
        result.where("row = 'mine' AND doc = 'mine'").selectExpr(
            "doc_id", "size(secrets)"
        ),
        expected,
    )
    assert (
        find_secrets(table(spark, [])).count()
        == redact_secrets(table(spark, [])).count()
        == 0
    )


def test_query_hashes_high_confidence_spans_without_python_udfs(
    spark, sample_tables, documents
):
    expected = []
    for doc in records_of(documents):
        spans = find_high_confidence_spans(doc["text"] or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.secret_findings(spark, sample_tables)
    assert_rows_equal(result, expected)
    assert any(row[-1] for row in expected)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result)
    )
