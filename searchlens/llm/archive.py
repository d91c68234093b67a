"""A web archive that stores equal payloads once.

Two Parquet tables make up an archive: ``headers``, the exact header bytes of
every WARC record, and ``payloads``, each distinct payload under its SHA-256.
A record is its header followed by its payload, joined by digest.  Records
that repeat an earlier payload are ``revisit`` records, which name the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are cheaper to repeat than to refer to.
LEAST_REVISITED = 100
RECORD_URI = "urn:page:"


def _header(date: str) -> Column:
    """The header of a WARC 1.1 record, up to and with the blank line."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda key: F.concat(F.lit(f"<{RECORD_URI}"), key.cast("string"), F.lit(">"))
    # A line break in an address would start another header line.
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    optional = lambda there, text: F.when(there, text).otherwise("")
    return F.encode(F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        optional(F.col("key").isNotNull(), line("WARC-Record-ID", uri(F.col("key")))),
        line("WARC-Date", F.lit(date)),
        optional(url.isNotNull(), line("WARC-Target-URI", url)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        optional(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                  "identical-payload-digest\r\n"),
            line("WARC-Refers-To", uri(F.col("refers_to"))))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n")), "UTF-8")


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  key: str = "page_id", url: str = "url", body: str = "html") -> str:
    """Write one record per row of ``pages`` to a new archive at ``path``.

    The payload is ``body`` in UTF-8; null gives an empty one.  Of rows with
    equal payloads of ``LEAST_REVISITED`` bytes or more, the one with the
    smallest integer ``key`` becomes the response and the others revisit it.
    Rows that share that smallest key, and rows with a null key whose payload
    no keyed row has, are responses, too.
    """
    spark = pages.sparkSession
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"),
                        F.encode(F.coalesce(pages[body], F.lit("")), "UTF-8").alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"),
                       F.octet_length("payload").cast("long").alias("bytes"))
    # Digests and lengths are read from the payloads once; what follows is narrow.
    rows.select("key", "url", "digest", "bytes").write.parquet(f"{path}/catalog")
    catalog = spark.read.parquet(f"{path}/catalog")
    (catalog.where(F.col("bytes") >= LEAST_REVISITED).groupBy("digest")
     .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
     .write.parquet(f"{path}/repeated"))
    headers = (catalog.join(spark.read.parquet(f"{path}/repeated"), "digest", "left")
               .withColumn("refers_to", F.when(~F.col("key").eqNullSafe(F.col("first")),
                                               F.col("first"))))
    headers.select("digest", _header(date).alias("header")).write.parquet(f"{path}/headers")
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records back.

    Returns per record ``key``, ``record_type``, ``refers_to``, ``url``, its
    ``header`` bytes, the full ``payload`` (a revisit's comes from the record
    it refers to), ``payload_bytes`` and ``payload_digest``.  Fields come from
    the header.  Stored payloads are digested again: one that does not match
    its name ends the read with an error.
    """
    digest = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(digest == F.col("digest"), digest).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
        ).alias("payload_digest"))
    text = F.decode("header", "UTF-8")
    field = lambda name, value: F.nullif(
        F.regexp_extract(text, f"\r\n{name}: {value}\r\n", 1), F.lit(""))
    record = lambda name: field(name, f"<{RECORD_URI}(-?\\d+)>").cast("long")
    headers = spark.read.parquet(f"{path}/headers").select(
        record("WARC-Record-ID").alias("key"), field("WARC-Type", "(\\w+)").alias("record_type"),
        record("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI", "([^\r\n]*)").alias("url"), "header",
        field("WARC-Payload-Digest", "sha256:(\\w+)").alias("digest"))
    return headers.join(payloads, "digest").drop("digest")


def record_bytes(header: Column, record_type: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file."""
    block = F.when(record_type == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(payload)
    return F.concat(header, block, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
