"""Content-addressed web archive.

Payloads are stored once each under their SHA-256; every record keeps its exact header
bytes apart from them. Original records come back by joining the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADERS = "page_id {}, digest string, header binary"
PAYLOADS = "digest string, payload binary"
_CRLF = "\r\n"


@dataclass(frozen=True)
class Archive:
    """Folders of the record headers and of the payloads, and the type of the record ids."""

    headers: str
    payloads: str
    id_type: str = "bigint"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archive headers spell it: five bytes make eight letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(kind: Column, date: str) -> Column:
    """Header text of a record. Control characters and blanks in a url are percent-encoded."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    response = kind == "response"
    return F.concat(
        F.lit(f"WARC/1.1{_CRLF}"), field("WARC-Type", kind), field("WARC-Record-ID", record(F.coalesce("page_id", F.lit(-1)))),
        field("WARC-Date", F.lit(date)), F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(response, "").otherwise(F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", record(F.col("holder"))))),
        field("Content-Length", F.when(response, F.col("bytes")).otherwise(0).cast("string")), F.lit(_CRLF))


def write_archive(pages: DataFrame, folder: str, date: str) -> Archive:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``payload``) below the new ``folder``.

    Of rows with equal payloads the one with the largest id is the response and the
    others are revisits that refer to it; a null payload counts as empty, and a row
    without an id is never referred to unless all its copies lack one. Repeated rows
    are records of their own. ``date`` is the capture time in the headers.
    """
    payload = F.coalesce("payload", F.lit(b"")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    archive = Archive(f"{folder}/headers", f"{folder}/payloads", pages.schema["page_id"].dataType.simpleString())
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(archive.payloads)
    facts = rows.select("page_id", "url", "digest", base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("bytes"))
    holders = facts.groupBy("digest").agg(F.max("page_id").alias("holder"))
    kind = F.when(F.col("page_id").eqNullSafe(F.col("holder")), "response").otherwise("revisit")
    (facts.join(holders, "digest").select("page_id", "digest", _header(kind, date).cast("binary").alias("header"))
     .write.option("compression", "zstd").parquet(archive.headers))
    return archive


def read_archive(spark: SparkSession, archive: Archive, **columns: Column) -> DataFrame:
    """Every record: ``page_id``, ``record_type``, ``refers_to``, ``payload_digest``, ``header``, ``verified`` and the payload.

    ``verified`` tells whether the stored payload still has its SHA-256. ``columns`` are
    expressions over ``payload`` to return in its place; they are computed where the
    payload is stored, so that payloads need not travel for their length, say.
    """
    payloads = spark.read.schema(PAYLOADS).parquet(archive.payloads)
    columns = columns or {"payload": F.col("payload")}
    stored = payloads.select("digest", (F.sha2("payload", 256) == F.col("digest")).alias("verified"), *[c.alias(k) for k, c in columns.items()])
    header = F.decode("header", "UTF-8")
    field = lambda name, pattern: F.nullif(F.regexp_extract(header, rf"(?m)^{name}: {pattern}$", 1), F.lit(""))
    return spark.read.schema(HEADERS.format(archive.id_type)).parquet(archive.headers).join(stored, "digest").select(
        "page_id", field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\w+)>").cast(archive.id_type).alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"), "header", "verified", *columns)


def record_bytes() -> Column:
    """A record as it stands in an archive file: header, payload of a response, and two line ends."""
    return F.concat("header", F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b"")), F.lit(b"\r\n\r\n"))
