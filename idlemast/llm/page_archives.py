"""Archive a DataFrame of pages as ARC and WARC files, and read back the WARC record metadata for each page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.llm.archive_formats import ArchiveError
from idlemast.llm.archives import convert_arc_to_warc, read_warc
from idlemast.operators.keyed import salted_join
from idlemast.workspace import materialize

_CAPTURE_IP_AND_DATE = "0.0.0.0 20240913000000"
# Names and values of the header fields between content type and length, keyed by ARC version.
_EXTRA_FIELD_NAMES_BY_VERSION = {
    1: "",
    2: "Result-code Checksum Location Offset Filename ",
}
_EXTRA_FIELD_VALUES_BY_VERSION = {1: "", 2: "200 - - 0 pages.arc "}


def archive_pages(pages: DataFrame, output_dir: str, min_revisit_bytes: int = 0) -> str:
    """Write one record per row to ``arc`` and ``warc`` under the new ``output_dir``, and return the WARC directory.

    The payload is the full ``html`` in UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls last) becomes the response
    record, and the rest, including duplicate rows, become revisit records. A null or empty ``url`` becomes
    ``about:blank``, and URL length is unlimited. Other columns are ignored, and empty input produces archives with no
    records.
    """
    write_arc_files(pages, f"{output_dir}/arc")
    manifest = convert_arc_to_warc(
        pages.sparkSession,
        f"{output_dir}/arc",
        f"{output_dir}/warc",
        min_revisit_bytes,
        _extract_page_id(),
    )
    if corrupt_file := manifest.filter("damage IS NOT NULL").first():
        raise ArchiveError(f"{corrupt_file.arc_file}: {corrupt_file.damage}")
    return f"{output_dir}/warc"


def read_page_records(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read each page's ``record_type``, payload size and payload digest from the output of ``archive_pages``.

    Revisit records report the size and digest of the original response, whose ``page_id`` is in ``refers_to``.
    """
    records = materialize(
        read_warc(spark, warc_dir).select(
            _extract_page_id().alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    originals = responses.selectExpr("holder", "payload_bytes", "page_id AS refers_to")
    resolved_revisits = salted_join(
        revisits, originals, ["holder"], "left", spread_by=["page_id"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "holder"
    )


def write_arc_files(pages: DataFrame, output_dir: str) -> None:
    """Write one gzipped ARC file per partition, alternating versions 1 and 2. The page id is stored in an HTTP header."""
    url = F.coalesce(
        F.nullif(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("")),
        F.lit("about:blank"),
    )
    url = F.regexp_replace(url, "^filedesc:", "filedesc%3A")
    response_prefix = F.lit(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Page-Id: "
    )
    response = F.concat_ws(
        "", response_prefix, F.col("page_id").cast("string"), F.lit("\r\n\r\n"), "html"
    )
    captures = pages.select(
        url.alias("url"),
        response.alias("response"),
        (F.spark_partition_id() % 2 + 1).alias("version"),
        (F.monotonically_increasing_id() % 2**33 == 0).alias("opens_file"),
    )

    def build_record(version: int) -> Column:
        fields = F.lit(
            f" {_CAPTURE_IP_AND_DATE} text/html {_EXTRA_FIELD_VALUES_BY_VERSION[version]}"
        )
        header = ["url", fields, F.octet_length("response").cast("string"), F.lit("\n")]
        return F.concat_ws(
            "",
            F.when(F.col("opens_file"), _build_version_block(version)),
            *header,
            "response",
        )

    records = captures.select(
        F.when(F.col("version") == 1, build_record(1)).otherwise(build_record(2))
    )
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        output_dir, compression="gzip", lineSep="\n"
    )


def _build_version_block(version: int) -> str:
    block = f"{version} 0 idlemast\nURL IP-address Archive-date Content-type {_EXTRA_FIELD_NAMES_BY_VERSION[version]}Archive-length\n"
    return f"filedesc://pages.arc {_CAPTURE_IP_AND_DATE} text/plain {_EXTRA_FIELD_VALUES_BY_VERSION[version]}{len(block)}\n{block}\n"


def _extract_page_id() -> Column:
    return F.regexp_extract("http_headers", r"X-Page-Id: (\S*)", 1).try_cast("bigint")
