"""A content-addressed web archive: every payload once, every record header exactly.

An archive is a folder with two Parquet tables:

- ``payloads``: ``digest`` (SHA-256) and the bytes, one row per distinct payload;
- ``headers``: the record's id, its exact WARC header block and its payload's digest.

A page whose payload another page already has becomes a *revisit* record that names
the first one. :func:`read_archive` joins the two tables and gives back every record
byte by byte, after checking each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.session import work_dir

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32 (RFC 4648), as archive records write it."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    hexed = F.sha1(data)
    # 40 bits at a time are ten hex digits or eight base-32 digits.
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page below ``path``, which must not exist yet.

    Of the pages with one payload the smallest id is the response, all others are revisits.
    A null payload is empty, a null URL is written as an empty target. Ids must be unique;
    repeated rows of an id give repeated records. Line breaks in a URL are percent-encoded.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    for char, code in (("\r", "%0D"), ("\n", "%0A")):
        url = F.replace(url, F.lit(char), F.lit(code))
    rows = pages.select(
        F.col(id_col).alias("id"), url.alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # The bytes are compared as well: the aggregate fails if one digest ever names two payloads.
    same = F.min("payload").eqNullSafe(F.max("payload"))
    payloads = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.min("payload").alias("payload"), same.alias("same"))
    payloads.select(
        "digest", "first_id",
        F.when(F.col("same"), F.col("payload")).otherwise(F.raise_error(F.lit("two payloads share one digest")))
        .alias("payload"),
    ).write.parquet(f"{path}/payloads")
    first = rows.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id")
    records = rows.select(
        "id", "url", "digest", F.octet_length("payload").alias("length"), sha1_base32(F.col("payload")).alias("sha1"),
    ).join(first, "digest")
    revisit = ~F.col("id").eqNullSafe(F.col("first_id"))

    def uri(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("null")), F.lit(">"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", uri("id")),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", uri("first_id")), field("WARC-Profile", F.lit(PROFILE))))
        .otherwise(F.lit("")),
        field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("length")).cast("string")),
        F.lit(CRLF),
    )
    records.select("id", "digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``id``, ``header`` (exact text), ``payload`` (the page's full bytes) and ``record``.

    ``record`` holds the bytes a WARC file has for it: header, body (none for a revisit) and two line ends.
    A payload that no longer has its digest raises an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload"),
    )
    records = spark.read.parquet(f"{path}/headers").join(payloads, "digest")
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("id", "header", "payload", F.concat(
        F.col("header").cast("binary"), body, F.lit(2 * CRLF).cast("binary")).alias("record"))


def header_field(name: str, header: str = "header") -> Column:
    """A field's value, or null where the header lacks it."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(F.contains(F.col(header), F.lit(f"{CRLF}{name}: ")), found)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    path = work_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    number = F.regexp_extract(header_field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.when(header_field("WARC-Type") == "revisit", number.cast("long")).alias("refers_to"),
    )
