"""Web archives: write pages as WARC files and read them back by verified record boundaries.

Reading splits files at the record magic, wherever Spark cuts them into tasks. Each piece is a
candidate record that names its successor's offset; pointer jumping from the start of the file keeps
only the records on that chain, so magic inside a payload never opens a record. Payloads stay in
Spark's own text writer and reader: any file system works, and no Python touches them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import stored

MAGIC = "WARC/1.0\r\n"
#: Payloads below this size are always stored, since a revisit record would be as large.
MIN_REVISIT_BYTES = 100
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit(""))
             for name, value in fields]
    return F.concat(F.lit(MAGIC), *lines, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(spark: SparkSession, pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) to new archive files under ``path``.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the smallest page_id is a
    response, the others are revisits that refer to it. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload, 256)
    marks = stored(spark, pages.select("page_id", digest.alias("digest"), F.octet_length(payload).alias("bytes")), "payload-digests")
    shared = marks.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(spark, marks.join(shared, "digest").where("page_id > first_id").select("page_id", "digest", "first_id").distinct(), "revisits")
    # The revisits are small next to the pages, so Spark may broadcast them by their stored size.
    known = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), payload.alias("payload"), digest.alias("digest"))
    known = known.join(revisits, ["page_id", "digest"], "left")
    common = [("WARC-Record-ID", _record_id(F.col("page_id"))), ("WARC-Date", date), ("WARC-Target-URI", F.col("url")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))]
    response = F.concat(_header(("WARC-Type", "response"), *common, ("Content-Type", "text/html; charset=utf-8"),
                                ("Content-Length", F.octet_length("payload").cast("string"))), "payload")
    revisit = _header(("WARC-Type", "revisit"), *common, ("WARC-Profile", _IDENTICAL),
                      ("WARC-Refers-To", _record_id(F.col("first_id"))), ("Content-Length", "0"))
    record = F.when(F.col("first_id").isNull(), response).otherwise(revisit)
    # The writer ends each row with the last byte of the record's closing blank lines.
    known.select(F.concat(record, F.lit("\r\n\r")).alias("value")).write.text(path)


def _pieces(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"), "value")


def _placed(pieces: DataFrame, size: Column) -> DataFrame:
    """Add ``at``, the offset in the file of the magic before each piece; the text before the first magic goes."""
    order = Window.partitionBy("file").orderBy("block", "nth")
    return pieces.withColumn("at", F.sum(size + len(MAGIC)).over(order) - size - 2 * len(MAGIC)).where("at >= 0")


def _reachable(spark: SparkSession, records: DataFrame) -> DataFrame:
    """The records (file, at, next) on the chain of successors from offset 0 of each file.

    Neighbours that follow each other directly form runs; pointer jumping then doubles its reach over
    runs, so its rounds grow with the logarithm of the breaks, not of the records.
    """
    order = Window.partitionBy("file").orderBy("at")
    broken = F.coalesce((F.lag("next").over(order) != F.col("at")).cast("int"), F.lit(1))
    nodes = stored(spark, records.withColumn("broken", broken).withColumn("run", F.sum("broken").over(order)).drop("broken"), "record-chain")
    tails = nodes.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    jumps = stored(spark, tails.join(nodes.select("file", "at", F.col("run").alias("to")), ["file", "at"])
                   .select("file", "run", "to", F.col("at").alias("entry")), "record-jumps")
    reached = nodes.where("at = 0").select("file", "run")
    ahead, count = jumps.select("file", "run", "to"), reached.count()
    while True:
        more = reached.join(ahead, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = stored(spark, reached.unionByName(more).distinct(), "reached-runs")
        if (now := reached.count()) == count:
            break
        count = now
        onward = ahead.select("file", F.col("run").alias("from"), F.col("to").alias("run")).join(ahead, ["file", "run"])
        ahead = stored(spark, onward.select("file", F.col("from").alias("run"), "to"), "longer-jumps")
    entries = jumps.join(reached, ["file", "run"], "left_semi").select("file", F.col("to").alias("run"), "entry")
    entries = entries.unionByName(nodes.where("at = 0").select("file", "run", F.lit(0).cast("long").alias("entry")))
    return nodes.join(entries, ["file", "run"]).where("at >= entry").select("file", "at", "next")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, header, payload_bytes, payload_digest) of every record; the digest is of the record's own block.

    Records need not lie in one task's part of the file. A file that does not begin with a record, and
    whatever follows a break in the chain, holds no records.
    """
    header = F.substring_index("value", "\r\n\r\n", 1)
    length = F.expr(r"try_cast(nullif(regexp_extract(header, '(?im)^Content-Length:[ \t]*([0-9]+)[ \t]*\r?$', 1), '') as bigint)")
    read = _pieces(spark, path).select("file", "block", "nth", F.octet_length("value").cast("long").alias("size"), header.alias("header"), "value")
    read = read.withColumn("length", length).withColumn("body", F.octet_length("header").cast("long") + 4)
    inside = F.col("body") + F.col("length") <= F.col("size")
    block = F.expr("substring(cast(value as binary), cast(body + 1 as int), cast(length as int))")
    candidates = stored(spark, read.select(
        "file", "block", "nth", "size", "length", "body", F.when(F.col("length").isNotNull(), F.col("header")).alias("header"),
        F.when(inside, F.sha2(block, 256)).alias("digest")), "record-candidates")
    placed = _placed(candidates, F.col("size")).where("length is not null").withColumn(
        "next", F.col("at") + len(MAGIC) + F.col("body") + F.col("length") + 4)
    placed = stored(spark, placed, "placed-records")
    records = placed.join(_reachable(spark, placed.select("file", "at", "next")).select("file", "at"), ["file", "at"])
    whole = records.where("digest is not null").select("file", "at", "header", F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"))
    split = stored(spark, records.where("digest is null").select("file", "at", "header", "length", "body", "next"), "split-records")
    if split.isEmpty():
        return whole
    return whole.unionByName(_rejoined(spark, path, split))


def _rejoined(spark: SparkSession, path: str, split: DataFrame) -> DataFrame:
    """Records whose payload holds the magic, put together from their pieces in a second read."""
    affected = _pieces(spark, path).join(split.select("file").distinct(), "file", "left_semi")
    pieces = _placed(affected, F.octet_length("value").cast("long")).select("file", F.col("at").alias("piece"), "value")
    starts = split.select("file", F.col("at").alias("piece"), "at", "next")
    latest = Window.partitionBy("file").orderBy("piece")
    owned = pieces.join(starts, ["file", "piece"], "left").withColumn("at", F.last("at", ignorenulls=True).over(latest)).withColumn(
        "next", F.last("next", ignorenulls=True).over(latest)).where("piece < next")
    joined = owned.groupBy("file", "at").agg(F.sort_array(F.collect_list(F.struct("piece", "value"))).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: p["value"]), MAGIC)
    block = F.expr("substring(cast(text as binary), cast(body + 1 as int), cast(length as int))")
    return joined.select("file", "at", text.alias("text")).join(split, ["file", "at"]).where("octet_length(text) >= body + length").select(
        "file", "at", "header", F.col("length").alias("payload_bytes"), F.sha2(block, 256).alias("payload_digest"))


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)


def page_records(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of archives written from pages.

    A revisit takes size and digest from the response it refers to, whose payload it shares.
    """
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)")
    named = records.select("payload_bytes", "payload_digest", _field("WARC-Type").alias("record_type"), _field("WARC-Record-ID").alias("id"),
                           _field("WARC-Refers-To").alias("refers"), F.regexp_replace(_field("WARC-Payload-Digest"), "^sha256:", "").alias("named_digest"))
    named = named.select(page("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers").alias("refers_to"), "named_digest")
    responses = named.where("record_type = 'response'").drop("named_digest")
    # Pages may share an id, so the digest tells which response is meant, and each one counts once.
    first = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = named.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", F.col("named_digest").alias("payload_digest"))
    return responses.unionByName(revisits.join(first, ["refers_to", "payload_digest"]).select(*responses.columns))


def archive_round_trip(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives under ``path`` and return what reading them back finds, per page."""
    write_archives(spark, pages, path)
    return page_records(read_archives(spark, path))
