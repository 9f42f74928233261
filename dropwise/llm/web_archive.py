"""A web archive that stores every payload once, under its digest.

Two tables make up an archive: ``headers`` with the exact header text of each
WARC record, and ``payloads`` with the bytes they point to. Joined, they give
the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.llm.store import keep

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"


def base32(hexadecimal: Column) -> Column:
    """RFC 4648 base 32 of 20 bytes given as 40 hexadecimal digits."""
    fives = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(
    pages: DataFrame, date: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", body_col: str = "html"
) -> tuple[DataFrame, DataFrame]:
    """Store pages as WARC records; returns the headers and the payloads.

    Of the records with equal payloads of at least ``min_bytes`` bytes, that
    with the smallest page id is the response and the others revisit it.
    Smaller payloads are all responses, also stored once. A null body is empty,
    a null address leaves out its header line. Rows that repeat the smallest
    page id are responses too; a row without an id revisits, or is a response
    if no equal payload has an id. Other columns are ignored.
    """
    payload = F.coalesce(F.col(body_col).cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col(id_col).cast("long").alias("record_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    payloads = keep(
        records.groupBy("digest").agg(F.min("record_id").alias("first_id"), F.first("payload").alias("payload"))
        .withColumns({"sha1": base32(F.sha1("payload")), "payload_bytes": F.length("payload").cast("long")}),
        "warc-payloads",
    )

    known = payloads.select("digest", "first_id", "sha1", "payload_bytes")
    revisit = (F.col("payload_bytes") >= min_bytes) & ~F.col("record_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("payload_bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD}"), F.col("record_id").cast("string"), F.lit(">"))), F.lit("")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit(_PROFILE)),
            line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD}"), F.col("first_id").cast("string"), F.lit(">"))),
        )).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", block.cast("string")), F.lit("\r\n"))
    headers = (
        records.select("record_id", "url", "digest").join(known, "digest")
        .withColumns({"revisit": revisit, "http": http})
        .select("record_id", "digest", header.alias("warc_header"), F.col("http").alias("http_header"))
    )
    return keep(headers, "warc-headers"), payloads


def read_archive(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rebuild every record from both tables, with the fields its header states.

    ``record`` holds the bytes of the WARC record and ``payload`` the full
    payload, also for revisits. Payloads are checked against their digest first;
    a damaged one fails the read.
    """
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    verified = payloads.select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged.cast("binary")).alias("payload"),
    ).select("digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), base32(F.sha1("payload")).alias("sha1"))
    field = lambda name, value: F.nullif(F.regexp_extract("warc_header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    kind = field("WARC-Type", "([a-z]+)")
    stated = field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(verified, "digest").select(
        field("WARC-Record-ID", f"<{_RECORD}(-?[0-9]+)>").cast("long").alias("record_id"),
        field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        kind.alias("record_type"),
        field("WARC-Refers-To", f"<{_RECORD}(-?[0-9]+)>").cast("long").alias("refers_to"),
        F.when(stated == F.col("sha1"), stated).otherwise(damaged.cast("string")).alias("payload_digest"),
        "payload_bytes",
        "payload",
        F.concat(F.encode("warc_header", "UTF-8"), F.encode("http_header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"),
    )
