"""Web archives (WARC 1.1): writing captures, reading archives and assembling transactions.

A capture is three records: the HTTP request, the response (or a revisit that points to an
earlier response with the same payload) and metadata. Request and metadata name their capture in
``WARC-Concurrent-To``, and reading joins them again into one nested row per capture.

Archives are plain text to Spark's own reader and writer, with the version line that starts every
record as the separator. So any store that Spark can reach will do. (The empty lines that end a
record are no good as a separator: records may end in line breaks of their own, and the reader can
miss a separator whose start repeats across its buffers.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.storage import written
from sharecast.session import fresh_dir
from sharecast.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE64_HEADER = "Content-Transfer-Encoding: base64"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits give four characters."""
    letter = lambda v, shift: F.substring(F.lit(BASE32), F.shiftright(v, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    five = lambda digest, i: F.conv(F.substring(digest, F.lit(5) * i + 1, F.lit(5)), 16, 10).cast("int")
    letters = lambda v: F.concat(*(letter(v, shift) for shift in (15, 10, 5, 0)))
    encode = lambda digest: F.array_join(
        F.transform(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: five(digest, i)), letters), ""
    )
    return F.transform(F.array(F.sha1(payload.cast("binary"))), encode)[0]


def _record_id(kind: str, key: Column) -> Column:
    """A stable record name from the kind and the capture's key."""
    name = F.md5(F.concat(F.lit(kind + ":"), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record without its closing empty line; headers with a null value are left out."""
    lines = [
        F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))
        for name, value in headers.items()
    ]
    return F.concat(F.lit(VERSION), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def _http_response(payload: Column) -> Column:
    """The payload behind HTTP headers; in base64 if it holds a record separator, or forms one with the line end behind it."""
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    coded = F.concat(F.lit(f"{head}{BASE64_HEADER}{END}"), F.base64(payload.cast("binary")))
    separates = F.contains(payload, F.lit(VERSION)) | F.endswith(payload, F.lit(VERSION.strip()))
    return F.when(separates, coded).otherwise(F.concat(F.lit(head + "\r\n"), payload))


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one capture per row to gzip-compressed archives in the new folder ``path``.

    Of rows with equal payloads the one with the largest key is written in full, the others as
    revisits of it. Null payloads count as empty; a null url leaves the target out. Keys must not
    repeat: a row that shares its key with another is the same capture.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    repeated = rows.groupBy("digest").agg(F.max("key").alias("first_key"), F.count("*").alias("n")).where("n > 1").drop("n")
    # As a table of its own it is small when few payloads repeat, and a payload that many pages
    # share can be split over tasks in the join.
    rows = rows.join(written(repeated, "repeated_payloads"), "digest", "left")
    revisits = F.col("first_key").isNotNull() & (F.col("first_key") != F.col("key"))
    capture = _record_id("capture", F.col("key"))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    target = F.regexp_replace(target, r"WARC/1\.1$", "WARC/1.%31")  # with the line end it would separate records
    common = {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": target}
    digest = F.concat(F.lit("sha1:"), "digest")
    response = _record(
        {"WARC-Type": "response", "WARC-Record-ID": capture, **common, "WARC-Payload-Digest": digest,
         "Content-Type": "application/http; msgtype=response"},
        _http_response(F.col("payload")),
    )
    revisit = _record(
        {"WARC-Type": "revisit", "WARC-Record-ID": capture, **common, "WARC-Payload-Digest": digest,
         "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id("capture", F.col("first_key")),
         "Content-Type": "application/http; msgtype=response"},
        F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}"),
    )
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("key")), **common,
         "WARC-Concurrent-To": capture, "Content-Type": "application/http; msgtype=request"},
        F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{END}")),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("key")), **common,
         "WARC-Concurrent-To": capture, "Content-Type": "application/warc-fields"},
        F.concat(
            F.lit("captureKey: "), F.col("key").cast("string"),
            F.lit("\r\npayloadLength: "), F.octet_length("payload").cast("string"),
            F.coalesce(F.concat(F.lit("\r\nrefersToKey: "), F.when(revisits, F.col("first_key")).cast("string")), F.lit("")), F.lit("\r\n"),
        ),
    )
    records = rows.select(F.explode(F.array(request, F.when(revisits, revisit).otherwise(response), metadata)).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``: common headers and the block."""
    record = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").alias("record")).where("record != ''")
    parts = record.select(F.substring_index("record", END, 1).alias("head"), "record")
    header = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))
    # Cut by length: what follows are the closing empty lines.
    block = F.expr(r"substring(cast(record as binary), octet_length(head) + 5, length)").cast("string")
    return parts.withColumn("length", header("Content-Length").cast("int")).select(
        header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("record_id"),
        header("WARC-Concurrent-To").alias("concurrent_to"), header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Target-URI").alias("url"), header("WARC-Date").alias("date"),
        header("WARC-Payload-Digest").alias("digest"), block.alias("block"),
    )


def _payload(block: Column) -> Column:
    """The body of an HTTP message."""
    head = F.substring_index(block, END, 1)
    body = F.substring(block, F.length(head) + 5, F.length(block))
    return F.when(F.contains(head, F.lit(BASE64_HEADER)), F.unbase64(body).cast("string")).otherwise(body)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, with the requests and metadata concurrent to it.

    ``digest`` is what the archive states, ``read_bytes`` and ``read_digest`` are found from the payload.
    Captures without a request or metadata keep an empty list there; records that refer to no
    capture in the archives are left out.
    """
    captures = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "type", "url", "date", "refers_to",
        F.regexp_replace("digest", "^sha1:", "").alias("digest"), _payload(F.col("block")).alias("payload"),
    )
    # Measured before the join, which then need not carry payloads that nobody asks for.
    captures = captures.withColumns({"read_bytes": F.octet_length("payload").cast("long"), "read_digest": payload_digest(F.col("payload"))})
    around = (
        records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
        .groupBy(F.col("concurrent_to").alias("capture_id"))
        .agg(*(F.collect_list(F.when(F.col("type") == kind, F.col("block"))).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))))
    )
    empty = F.array().cast("array<string>")
    joined = captures.join(around, "capture_id", "left")
    return joined.withColumn("requests", F.coalesce("requests", empty)).withColumn("metadata", F.coalesce("metadata", empty))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each capture.

    Size and digest are those of the payload read back; a revisit has them from the response it refers to.
    """
    path = fresh_dir(spark, "llm", "archives")
    write_archive(read_table(spark, base_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    field = lambda name: F.nullif(F.regexp_extract(F.col("metadata")[0], rf"(?m)^{name}: (\d+)\s*$", 1), F.lit("")).cast("long")
    read = written(
        captures.select(
            field("captureKey").alias("page_id"), "capture_id", "type", F.col("refers_to").alias("original_id"),
            field("refersToKey").alias("refers_to"), "read_bytes", "read_digest",
        ),
        "captures_read",
    )
    # Only responses with revisits, as a small table: very many revisits may refer to one response.
    revisited = read.where("type = 'revisit'").select("original_id").distinct()
    responses = read.where("type = 'response'").select(
        F.col("capture_id").alias("original_id"), F.col("read_bytes").alias("original_bytes"), F.col("read_digest").alias("original_digest")
    )
    originals = written(responses.join(revisited, "original_id"), "revisited_responses")
    revisit = F.col("type") == "revisit"
    return read.join(originals, "original_id", "left").select(
        "page_id",
        F.when(revisit, F.col("original_bytes")).otherwise(F.col("read_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("original_digest")).otherwise(F.col("read_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
