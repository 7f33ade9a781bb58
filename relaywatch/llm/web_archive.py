"""Content-addressed archive of WARC records.

An archive is a folder with two Parquet tables:

* ``payloads`` (digest, payload): the bytes of every distinct payload once,
  under their SHA-256 digest;
* ``records`` (record_id, digest, head): the exact header block of every
  record, with the digest of its payload.

``read_archive`` joins the two back into whole records and fails if a payload
does not have the digest it is stored under.  Records whose payload is at
least ``REVISIT_BYTES`` long and equal to that of a record with a larger id
are written as revisits of the largest one.

``write_warc`` exports an archive as ordinary compressed WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.session import run_dir

#: Equal payloads of at least this many bytes are revisits of one response.
REVISIT_BYTES = 1000

_END = "\r\n"


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def _field(name: str) -> Column:
    """Value of a header field of column ``head``, or null."""
    value = F.regexp_extract("head", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def _head(date: str) -> Column:
    """WARC header block of a record; line ends inside a target address are percent-encoded."""
    target = F.replace(F.replace(F.trim("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri(F.col("record_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.when(target != "", F.concat(F.lit("WARC-Target-URI: "), target)),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_uri(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {profile}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END + _END))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to the new archive ``folder``.

    The payload is the html in UTF-8, empty if null.  ``date`` is the capture
    date that the records carry.  Rows with the same page_id and html are one
    record written as often as the row occurs.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").alias("record_id"), "url", payload.alias("payload"))
    named = records.select(
        "record_id",
        "url",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("bytes"),
    )
    largest = named.groupBy("digest").agg(F.max("record_id").alias("stored"))
    refers_to = F.when((F.col("bytes") >= REVISIT_BYTES) & (F.col("record_id") < F.col("stored")), F.col("stored"))
    heads = named.join(largest, "digest").withColumn("refers_to", refers_to)
    heads.select("record_id", "digest", _head(date).alias("head")).write.parquet(f"{folder}/records")

    stored = records.select(F.unhex(F.sha2("payload", 256)).alias("digest"), "payload")
    stored.dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive: record_id, url, record_type, refers_to, sha1, head and whole payload.

    A revisit carries the payload it refers to.  Fails on a payload that does
    not match its digest, and on a record whose payload is missing.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = payloads.select("digest", F.when(sound, F.col("payload")).alias("payload"))
    whole = F.coalesce("payload", F.raise_error(F.lit("archived payload is missing or damaged")).cast("binary"))
    return (
        spark.read.parquet(f"{folder}/records")
        .join(payloads, "digest", "left")
        .select(
            "record_id",
            _field("WARC-Target-URI").alias("url"),
            _field("WARC-Type").alias("record_type"),
            F.regexp_extract(_field("WARC-Refers-To"), r"(-?\d+)>", 1).cast("long").alias("refers_to"),
            F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("sha1"),
            "head",
            whole.alias("payload"),
        )
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as read from an archive to gzip-compressed WARC files in the new ``folder``."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    # A record ends with two line ends; the writer adds the second.
    lines = records.select(F.concat("head", body, F.lit(_END)).alias("record"))
    lines.write.option("lineSep", _END).option("compression", "gzip").text(folder)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record's type and payload."""
    folder = run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
