"""Web archives (WARC): pages written as records, and archives of any size read in parallel.

Writing: a page is a ``response`` record with its HTTP head and payload. Of pages
with equal payloads only the one with the smallest id is; the others are
``revisit`` records, which name it and carry no payload.

Reading: an uncompressed archive is cut into blocks that are read by different
tasks, and nothing but the length in each record's head tells where the next one
begins. Text that looks like the start of a record may also stand in a payload.
So every task takes each place with ``WARC/1.`` for a possible record and notes
where its successor would begin. Within a block these links form trees. Between
the blocks of a file, the links of the few places that another block leads to are
followed from the start of the file by pointer jumping, with twice the distance
in each round. A place is a record if the chain from the start of the file
reaches it; all others belong to the payload of the record before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.common import read_table
from riverbed.session import scratch_path

MAGIC, RECORD_END = "WARC/1.", "\r\n\r\n"
LENGTH = re.compile(rb"[^\r\n]*\r\n(?:[^\r\n]+\r\n)*?content-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: each five hexadecimal digits are four digits of base 32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def landed(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` from a table in the shared folder. Its size is known then, so that joins broadcast it only if it is small."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files into the new folder ``folder``.

    Pages whose payload has at least ``revisit_from`` bytes and equals that of a page
    with a smaller id become revisits. A null html is an empty payload; a page without
    an id is always a response; repeated rows with the smallest id are all responses.
    Line breaks in an address are written as %0D and %0A. Other columns are ignored.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("n", F.octet_length("html")).withColumn("digest", payload_digest(F.col("html")))
    shared = page.where((F.col("n") >= revisit_from) & F.col("page_id").isNotNull()).groupBy("digest")
    shared = landed(shared.agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "shared-payloads")
    page = page.join(shared.select("digest", "first"), "digest", "left")

    revisit = F.col("page_id") > F.col("first")
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda column: F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat_ws(
        "",
        F.lit(f"{MAGIC}1\r\n"),
        named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", uri("page_id")),
        named("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", address),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(named("WARC-Refers-To", uri("first")), named("WARC-Profile", F.lit(REVISIT_PROFILE)))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        named("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    # The text writer ends each row with the line separator, here the end of a record.
    page.withColumn("block", block).select(F.concat(head, "block").alias("record")).write.option("lineSep", RECORD_END).text(folder)


def trees(following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links to later places (-1: none): each place's number and the size of its tree.

    Place b is on the way from a if a's number is one of the ``size`` numbers from b's own on.
    """
    size, number = np.ones(len(following), np.int64), np.zeros(len(following), np.int64)
    for k, to in enumerate(following.tolist()):
        if to >= 0:
            size[to] += size[k]
    free = number.copy()
    top = 0
    for k in range(len(following) - 1, -1, -1):
        to = following[k]
        if to < 0:
            number[k], top = top, top + size[k]
        else:
            number[k] = free[to]
            free[to] += size[k]
        free[k] = number[k] + 1
    return number, size


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text after each ``WARC/1.`` of a block, then one row for each such place with its links."""
    schema = pa.schema(
        [("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("text", pa.binary())]
        + [(c, pa.int64()) for c in ("size", "wanted", "to", "number", "under")]
    )

    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema)

    def links() -> pa.RecordBatch:
        at, size, wanted = (np.array(x, np.int64) for x in zip(*held))
        to = np.where(wanted >= 0, at + wanted + len(RECORD_END) + len(MAGIC), -1)
        near = np.minimum(np.searchsorted(at, to), len(at) - 1)
        number, under = trees(np.where((wanted >= 0) & (at[near] == to), near, -1))
        # Where the chain leaves the block: later links come first, so that their ends are known.
        for k in range(len(at) - 1, -1, -1):
            if wanted[k] >= 0 and at[near[k]] == to[k]:
                to[k] = to[near[k]]
        return rows(len(at), file=[file] * len(at), block=[block] * len(at), at=at, size=size, wanted=wanted, to=to, number=number, under=under)

    file, block, end = None, None, 0
    held: list[tuple[int, int, int]] = []
    for batch in batches:
        starts = []
        for f, b, text in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "text"))):
            if (f, b) != (file, block):
                if held:
                    yield links()
                file, block, end, held = f, b, 0, []
            head = LENGTH.match(text)
            body = text.find(b"\r\n\r\n", head.end() - 2) if head else -1
            held.append((end, len(text), body + 4 + int(head[1]) if body >= 0 else -1))
            starts.append(end)
            end += len(text) + len(MAGIC)
        yield rows(len(starts), file=batch.column("file"), block=batch.column("block"), at=starts, text=batch.column("text"))
    if held:
        yield links()


def chained(links: DataFrame) -> DataFrame:
    """``links`` with ``at`` from the start of the file, and whether the chain of records reaches it."""
    blocks = links.groupBy("file", "block").agg(F.max(F.col("at") + F.col("size") + len(MAGIC)).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block")
    blocks = blocks.select(
        "file",
        "block",
        F.coalesce(F.sum("bytes").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
        F.count("*").over(Window.partitionBy("file")).alias("blocks"),
    )
    links = landed(
        links.join(blocks, ["file", "block"]).withColumn("start", F.col("base") + F.col("at")).withColumn("to", F.when(F.col("to") >= 0, F.col("base") + F.col("to"))),
        "archive-links",
    )
    # Only the start of a file and the places that another block leads to matter between blocks.
    entered = links.select("file", F.col("to").alias("start")).union(links.select("file", F.lit(len(MAGIC)).cast("long"))).distinct()
    jumps = links.join(entered, ["file", "start"], "left_semi").select("file", "start", "to").checkpoint()
    reached = jumps.where(F.col("start") == len(MAGIC)).select("file", "start")
    for _ in range(int(links.agg(F.max("blocks")).first()[0] or 0).bit_length()):
        reached = reached.union(reached.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start"))).distinct().checkpoint()
        onward = jumps.select("file", F.col("start").alias("to"), F.col("to").alias("beyond"))
        jumps = jumps.join(onward, ["file", "to"]).select("file", "start", F.col("beyond").alias("to")).checkpoint()
    entries = links.join(reached, ["file", "start"]).select("file", "block", F.col("number").alias("entry"))
    on_the_way = (F.col("number") <= F.col("entry")) & (F.col("entry") < F.col("number") + F.col("under"))
    return links.join(entries, ["file", "block"], "left").withColumn("real", F.coalesce(on_the_way & (F.col("wanted") >= 0), F.lit(False)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all uncompressed WARC files in ``folder``.

    One row each: file, start, record_type, record_id, refers_to, target_uri, payload_digest, http_head and payload
    (binary; without the HTTP head if there is one; null for revisits). Fields that a record lacks are null.
    What stands before the first record of a file, or after a damaged one, is no record;
    one that the end of its file cuts off has the bytes that are left.
    """
    text = spark.read.option("lineSep", MAGIC).text(folder)
    text = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("text")
    )
    places = landed(
        text.mapInArrow(_places, "file string, block long, at long, text binary, size long, wanted long, to long, number long, under long"), "archive-places"
    )
    texts = places.where("text is not null").select("file", "block", "at", "text")
    links = chained(places.where("text is null").drop("text"))

    # Records whose payload holds the magic text are in several pieces.
    in_order = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    pieces = links.where(~F.col("real") | (F.col("wanted") > F.col("size")))
    pieces = pieces.withColumn("record", F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(in_order))
    pieces = landed(pieces.select("file", "block", "at", "start", "record"), "archive-pieces")
    joined = texts.join(pieces.where("record is not null"), ["file", "block", "at"]).groupBy("file", "record")
    joined = joined.agg(F.array_sort(F.collect_list(F.struct("start", F.col("text").cast("string").alias("text")))).alias("parts"))
    joined = joined.select("file", F.col("record").alias("start"), F.array_join("parts.text", MAGIC).cast("binary").alias("text"))
    base = links.select("file", "block", "base").distinct()
    whole = texts.join(pieces, ["file", "block", "at"], "left_anti").join(base, ["file", "block"])
    return parsed(whole.select("file", (F.col("base") + F.col("at")).alias("start"), "text").union(joined))


def parsed(records: DataFrame) -> DataFrame:
    """Fields and payload from ``text``, which starts behind the magic text."""
    head = F.substring_index(F.col("text").cast("string"), "\r\n\r\n", 1)
    field = lambda name, column="head": F.nullif(F.trim(F.regexp_extract(column, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)), F.lit(""))
    bare = lambda column: F.regexp_replace(column, "^<|>$", "")
    cut = lambda column, start: F.expr(f"substring({column}, {start})")
    found = records.withColumn("head", F.concat(head, F.lit("\r\n")))
    found = found.withColumn("length", field("Content-Length").cast("int"))
    found = found.withColumn("block", F.expr("substring(text, octet_length(head) + 3, length)"))
    is_http = F.coalesce(field("Content-Type").startswith("application/http"), F.lit(False))
    found = found.withColumn("http_head", F.when(is_http, F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)))
    payload = F.when(is_http, cut("block", "octet_length(http_head) + 5")).otherwise(F.col("block"))
    return found.select(
        "file",
        "start",
        field("WARC-Type").alias("record_type"),
        bare(field("WARC-Record-ID")).alias("record_id"),
        bare(field("WARC-Refers-To")).alias("refers_to"),
        field("WARC-Target-URI").alias("target_uri"),
        field("WARC-Payload-Digest").alias("payload_digest"),
        "http_head",
        F.when(field("WARC-Type") == "revisit", None).otherwise(payload).alias("payload"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: size and digest of each payload, and which page a revisit refers to."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    page = lambda column: F.nullif(F.replace(F.col(column), F.lit(PAGE_ID), F.lit("")), F.lit("")).cast("long")
    announced = F.regexp_extract("http_head", r"(?i)\nContent-Length:[ \t]*(\d+)", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), announced).alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), F.replace("payload_digest", F.lit("sha1:"), F.lit(""))).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
