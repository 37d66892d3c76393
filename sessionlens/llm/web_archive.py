"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256; record headers are kept byte for byte in a table of their own.  A
join of both gives back every original WARC record, revisits included.  Reading checks the digest of each payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.frames import table
from sessionlens.session import new_output_path

#: Shorter payloads are always written as responses.
LEAST_REVISITED = 1000
WRITTEN_AT = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(date: str) -> Column:
    """WARC and HTTP header of a record, up to its payload."""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    revisit = F.col("refers_to").isNotNull()
    record = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    length = F.lit(len(http)) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
             F.concat(F.lit("WARC-Record-ID: "), F.coalesce(record(F.col("page_id")), F.lit("<urn:page:>"))),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")), F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Refers-To: "), record(F.col("refers_to"))),
             F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), length.cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n" + http)).cast("binary")


def write_archive(pages: DataFrame, path: str, date: str = WRITTEN_AT) -> None:
    """Archive ``page_id, url, html``, one record for each row, in new folders ``payloads`` and ``headers`` of ``path``.

    Of records with equal payloads of at least ``LEAST_REVISITED`` bytes that with the largest id is the response, and the
    others revisit it; rows that repeat that id are responses too.  A null html is an empty payload, a null url leaves out its
    header line.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    pages.groupBy("sha256").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    records = pages.select("page_id", "url", "sha256", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").alias("payload_bytes"))
    responses = records.filter(F.col("payload_bytes") >= LEAST_REVISITED).groupBy("sha256").agg(F.max("page_id").alias("response"))
    revisited = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    (records.join(responses, "sha256", "left").withColumn("refers_to", revisited)
     .select("sha256", _header(date).alias("header")).write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``page_id, url, record_type, refers_to, payload_digest, header, payload``.

    The digest is that of the stored payload.  A payload that no longer has the digest it was stored under stops the read.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.assert_true(F.sha2("payload", 256) == F.col("sha256"), F.concat(F.lit("damaged payload "), F.col("sha256"))).isNull()
    stored = stored.filter(intact).withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    text = F.decode("header", "utf-8")
    field = lambda name, value: F.nullif(F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    headers = spark.read.parquet(f"{path}/headers").select(
        "sha256", "header", field("WARC-Record-ID", "<urn:page:([^>]*)>").cast("long").alias("page_id"), field("WARC-Target-URI", "([^\r]*)").alias("url"),
        field("WARC-Type", "([a-z]+)").alias("record_type"), field("WARC-Refers-To", "<urn:page:([^>]*)>").cast("long").alias("refers_to"))
    return headers.join(stored, "sha256").drop("sha256")


def original_records(archive: DataFrame) -> DataFrame:
    """``page_id, record``: the bytes of each WARC record as a crawler would have written it; a revisit has no payload."""
    payload = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return archive.select("page_id", F.concat("header", payload, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(spark, data_dir: str) -> DataFrame:
    """All pages archived and read back: payload size and digest, record type and what a revisit refers to."""
    path = new_output_path(spark, "web-archive")
    write_archive(table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
