"""Secret scanning that links the parts of a credential, using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are always reported.
Weak patterns, such as ``user=ann`` or a bare URL, are common in harmless text and are reported only if a complementary
part occurs nearby in the same scope. A secret complements an identifier or an endpoint, and vice versa.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlemast.llm.frames import let
from idlemast.operators.keyed import first_per_group
from idlemast.workspace import materialize


class Detector(NamedTuple):
    """A regex for one kind of credential part. Group ``value_group`` captures the value and always ends the match."""

    kind: str
    role: str
    strong: bool
    pattern: str
    value_group: int = 0
    min_value_chars: int = 1


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START_PATTERN = r"(?i)(?<![a-z])"

_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_PASSPHRASE_PATTERN = rf"""{_NAME_START_PATTERN}(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth){_ASSIGNMENT_OPERATOR_PATTERN}([^\s"',;\[]+)"""
_BARE_KEY_PATTERN = r"""(?<![^\s"'=:,])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))(?=.{0,39}[a-z])(?=.{0,39}[A-Z]).{40}"""
_URL_PASSWORD_PATTERN = r"(?<=://)[^\s:/@]*+:([^\s/@\[]++)(?=@)"
_USER_PATTERN = rf"{_NAME_START_PATTERN}(?:user(?:name)?|login|account|(?:user|client|app|key)_?id){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9@._-]+)"
_URL_PATTERN = r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]*+://[^\s"'<>]+"""
_HOST_PATTERN = rf"{_NAME_START_PATTERN}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9.:_-]+)"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        True,
        _SECRET_ASSIGNMENT_PATTERN,
        value_group=2,
        min_value_chars=6,
    ),
    Detector("access", "identifier", True, _ACCESS_KEY_PATTERN),
    Detector("hex", "secret", True, _HEX_PATTERN),
    Detector(
        "passphrase",
        "secret",
        False,
        _PASSPHRASE_PATTERN,
        value_group=1,
        min_value_chars=3,
    ),
    Detector("bare_key", "secret", False, _BARE_KEY_PATTERN),
    Detector("url_password", "secret", False, _URL_PASSWORD_PATTERN, value_group=1),
    Detector(
        "user", "identifier", False, _USER_PATTERN, value_group=1, min_value_chars=2
    ),
    Detector("url", "endpoint", False, _URL_PATTERN),
    Detector(
        "host", "endpoint", False, _HOST_PATTERN, value_group=1, min_value_chars=2
    ),
)
# A scope is a paragraph or a config file section. It ends at a blank line or a section header such as "[backup]".
_SCOPE_END_DETECTOR = Detector(
    "scope_end",
    "scope_end",
    False,
    r"(?md)\n[\x20\t\r]*+(?=\n)|^\[[^\]\n]*+\][\x20\t\r]*+$",
)

_FINDINGS_SCHEMA = "array<struct<kind: string, role: string, start: int, end: int, value_start: int, linked: array<string>>>"


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add a ``secrets`` column with all findings in ``text``, sorted by start offset and then by ``DETECTORS`` order.

    Each finding has a ``kind``, a ``role``, the ``start`` and exclusive ``end`` of the match as zero-based code point
    offsets, and the ``value_start`` of the captured value. ``linked`` lists the roles of complementary parts within
    ``max_distance`` code points in the same scope. A weak match is dropped if an earlier detector captured the same span.

    Null or empty text has no findings, and long text is never truncated. Rows are scanned independently, so ids may be
    null or duplicated, and empty input gives empty output. An existing ``secrets`` column is replaced. Only documents
    that may contain a secret are materialized and shuffled.
    """
    doc_with_secrets = F.col("doc").withField("secrets", F.col("secrets"))
    return (
        _scan_documents(docs, max_distance)
        .select(doc_with_secrets.alias("doc"))
        .select("doc.*")
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Replace the secrets and access keys that ``find_secrets`` reports in ``text`` with ``marker``.

    Overlapping or adjacent values are merged into one marker. All rows, other text, nulls and other columns are preserved.
    """
    to_redact = F.filter(
        "secrets",
        lambda finding: (finding["role"] == "secret") | (finding["kind"] == "access"),
    )
    redacted_text = F.when(
        F.size("secrets") > 0,
        let(
            to_redact,
            lambda findings: _mask_findings(F.col("doc.text"), findings, marker),
        ),
    )
    redacted_doc = F.col("doc").withField("text", F.coalesce(redacted_text, "doc.text"))
    return (
        _scan_documents(docs, max_distance)
        .select(redacted_doc.alias("doc"))
        .select("doc.*")
    )


def _scan_documents(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return each document as a ``doc`` struct alongside its ``secrets``."""
    if max_distance < 1:
        raise ValueError("The reach must be at least one code point.")
    is_candidate = _may_contain_secret(F.coalesce("text", F.lit("")))
    doc = F.struct("*").alias("doc")
    candidates = materialize(
        docs.filter(is_candidate).select(
            doc, F.monotonically_increasing_id().alias("row")
        )
    )
    sorted_findings = F.sort_array(
        F.collect_list(
            F.struct("start", "place", "kind", "role", "end", "value_start", "linked")
        )
    )
    fields = ("kind", "role", "start", "end", "value_start", "linked")
    findings = F.transform(
        sorted_findings, lambda finding: F.struct(*[finding[name] for name in fields])
    ).cast(_FINDINGS_SCHEMA)
    findings_by_row = (
        _select_reportable_findings(materialize(_parts(candidates)), max_distance)
        .groupBy("row")
        .agg(findings.alias("secrets"))
    )
    empty_findings = F.array().cast(_FINDINGS_SCHEMA)
    scanned = candidates.join(findings_by_row, "row", "left").select(
        "doc", F.coalesce("secrets", empty_findings).alias("secrets")
    )
    return scanned.union(docs.filter(~is_candidate).select(doc, empty_findings))


def _may_contain_secret(text: Column) -> Column:
    """Cheap prefilter with no false negatives. Without an access key or hex string, a finding requires ``:`` or ``=``."""
    has_secret = reduce(
        or_,
        [
            text.rlike(detector.pattern)
            for detector in DETECTORS
            if detector.role == "secret"
        ],
    )
    has_access_key = text.contains("AKIA") & text.rlike(_ACCESS_KEY_PATTERN)
    return has_access_key | F.when(
        text.contains(":") | text.contains("="), has_secret
    ).otherwise(text.rlike(_HEX_PATTERN))


def _parts(candidates: DataFrame) -> DataFrame:
    """Return one row per match, with its offsets and scope index."""
    matches = [
        _find_matches(F.col("doc.text"), index, detector)
        for index, detector in enumerate([*DETECTORS, _SCOPE_END_DETECTOR])
    ]
    detector_window = Window.partitionBy("row", "place").orderBy("number")
    doc_window = Window.partitionBy("row").orderBy("start")
    return (
        candidates.select("row", F.inline(F.concat(*matches)))
        .filter("chars IS NOT NULL")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("chars")).over(detector_window))
        .withColumns(
            {
                "start": F.col("end") - F.col("chars"),
                "value_start": F.col("end") - F.col("value_chars"),
            }
        )
        .filter("long_enough")
        .withColumn(
            "scope",
            F.count_if(F.col("role") == _SCOPE_END_DETECTOR.role).over(doc_window),
        )
        .filter(F.col("role") != _SCOPE_END_DETECTOR.role)
        .select(
            "row",
            "scope",
            "place",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "value_start",
        )
    )


def _find_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return the length of each match and of the gap before it. Their running sum gives the match's end offset."""
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )
    return F.transform(
        segments,
        lambda segment, match_index: F.struct(
            F.lit(detector_index).alias("place"),
            *[
                F.lit(getattr(detector, name)).alias(name)
                for name in ("kind", "role", "strong")
            ],
            match_index.alias("number"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("chars"),
            F.length(segment["value"]).alias("value_chars"),
            (F.length(segment["value"]) >= detector.min_value_chars).alias(
                "long_enough"
            ),
        ),
    )


def _select_reportable_findings(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return strong matches and linked weak matches, using an interval join on bins of ``max_distance`` code points.

    Matches of the same role that overlap a bin are first merged into one bounding interval, which avoids a pairwise
    join explosion on match-heavy text. The result is still exact: any gaps in a bounding interval lie inside its bin,
    so they are too narrow to contain a match's search range.
    """

    def explode_bins(margin: int) -> Column:
        return F.expr(
            f"explode(sequence((start - {margin}) div {max_distance}, (end + {margin}) div {max_distance})) AS bin"
        )

    bounding_intervals = (
        matches.select("*", explode_bins(0), F.expr("role <> 'secret' AS for_secrets"))
        .groupBy(
            "row", "scope", "bin", "for_secrets", F.col("role").alias("other_role")
        )
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    is_nearby = F.expr(
        f"other_start <= end + {max_distance} AND other_end >= start - {max_distance}"
    )
    deduplicated = first_per_group(matches, ["row", "value_start", "end"], ["place"])
    return (
        matches.filter("strong")
        .union(deduplicated.filter("NOT strong"))
        .select(
            "*", explode_bins(max_distance), F.expr("role = 'secret' AS for_secrets")
        )
        .join(bounding_intervals, ["row", "scope", "bin", "for_secrets"], "left")
        .groupBy(*matches.columns)
        .agg(
            F.sort_array(F.collect_set(F.when(is_nearby, F.col("other_role")))).alias(
                "linked"
            )
        )
        .filter("strong OR size(linked) > 0")
    )


def _mask_findings(text: Column, findings: Column, marker: str) -> Column:
    """Mask the findings' values by joining the text between them with ``marker``.

    With starts and ends sorted independently, no value covers the text between an end and the next start. The gaps are
    sliced from UTF-32 bytes, so each slice costs only its own length rather than a scan from the start of the text.
    """
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(findings["end"]), 0).alias("start"),
        F.array_append(F.sort_array(findings["value_start"]), F.length(text)).alias(
            "end"
        ),
    )
    retained_gaps = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(findings)),
    )
    # The decoder strips one leading byte-order mark, so prepend one to preserve any that belongs to the text.
    bom = F.lit("\ufeff".encode("utf-32-be"))

    def decode_gap(utf32: Column, gap: Column) -> Column:
        encoded = F.substring(
            utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(F.concat(bom, encoded), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.array_join(
            F.transform(retained_gaps, lambda gap: decode_gap(utf32, gap)), marker
        ),
    )
