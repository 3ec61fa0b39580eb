"""Web archives (WARC 1.1), written and read back with Spark's own text files.

Writing: of pages with equal payloads one is stored as a response, the others as revisits that
name it. A record ends with two line ends, which is the writer's line separator, so each task
writes a valid archive of its own.

Reading: archives are split anywhere, so tasks find records by the magic that opens them. A
payload may contain that magic too. Each candidate therefore points to where its declared
length ends, and only candidates on the chain of such pointers from the start of the file are
records. A stretch where every pointer leads to the next candidate is one link, so the chain is
followed over a few links, by pointer jumping: each round doubles the distance covered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in bare upper-case base32: five hexadecimal digits are four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to archives under ``path``.

    Of rows with equal html of at least ``least_bytes`` bytes, the one with the largest page_id
    holds it. Null html is an empty payload and a null url an empty address; line ends in an
    address are dropped. A row without page_id is written as a response, and so is each row that
    repeats the largest page_id and its html. Other columns are ignored."""
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                         html.alias("html"), sha1_base32(html.cast("binary")).alias("digest"))
    holders = pages.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).filter("copies > 1").select("digest", "holder")
    holders = stage(holders, f"{run_folder(pages.sparkSession, 'warc-holders')}/holders")  # its size tells Spark not to shuffle the pages
    rows = pages.join(holders, "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("holder"), F.lit(False)) & (F.octet_length("html") >= least_bytes)
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id("page_id")), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.octet_length("html").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id("holder")), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _header(name: str, head: Column) -> Column:
    return F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)


def record_starts(parts: DataFrame, folder: str) -> DataFrame:
    """(file, at) of the parts that open a record. ``parts``: file, at (position of a magic) and
    next (where the record ends that it would open)."""
    order = Window.partitionBy("file").orderBy("at")
    links = parts.select("file", "at", "next", F.lead("at").over(order).alias("following"), F.lag("next", 1, -1).over(order).alias("previous"))
    landings = links.filter("following IS NULL OR next <> following").select("file", F.col("next").alias("at"), F.lit(True).alias("landed")).distinct()
    # A run begins where the part before doesn't end, or where a pointer from further back lands.
    head = (F.col("previous").isNull() | (F.col("previous") != F.col("at")) | F.col("landed").isNotNull()).cast("int")
    runs = stage(links.join(landings, ["file", "at"], "left").select("file", "at", "next", F.sum(head).over(order).alias("run")), f"{folder}/runs")
    chain = runs.groupBy("file", "run").agg(F.min("at").alias("at"), F.max(F.struct("at", "next"))["next"].alias("next"))
    jumps = stage(chain, f"{folder}/jumps-0")
    reached = jumps.filter("at = 0").select("file", "at")
    longest = jumps.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for turn in range(1, int(longest).bit_length() + (longest > 1)):
        ahead = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = stage(reached.union(ahead).distinct(), f"{folder}/reached-{turn}")
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = stage(jumps.select("file", "at", "next").join(further, ["file", "next"]).select("file", "at", F.col("after").alias("next")), f"{folder}/jumps-{turn}")
    return runs.join(chain.join(reached, ["file", "at"]).select("file", "run"), ["file", "run"]).select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest and payload (null for a revisit).

    What no record on the chain covers, such as a record cut short and all after it, is left
    out. Empty archives give no rows."""
    folder = run_folder(spark, "warc-index")
    # How files are split depends on the cores there are, which may change between scans. So the parts are
    # stored once, and a part's split and place name it from then on.
    raw = (spark.read.option("lineSep", MAGIC).text(path)
           .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                   F.monotonically_increasing_id().alias("place")))
    raw.write.option("compression", "zstd").parquet(f"{folder}/parts")
    raw = spark.read.parquet(f"{folder}/parts")
    head = F.substring_index("value", END, 1)
    sizes = raw.select("file", "split", "place", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
                       (F.octet_length(head) + _header("Content-Length", head).try_cast("long")).alias("declared"))
    order = Window.partitionBy("file").orderBy("split", "place")
    # Each part but a file's first, empty one follows a magic, which counts to it here.
    index = (sizes.withColumn("at", F.sum("size").over(order) - F.col("size") - len(MAGIC)).filter("at >= 0")
             .withColumn("next", F.col("at") + F.col("declared") + len(MAGIC) + 2 * len(END)))
    index = stage(index.select("file", "split", "place", "at", "next", "size"), f"{folder}/index")
    starts = record_starts(index, folder).withColumn("start", F.col("at"))
    owner = F.last(F.when(F.col("start").isNotNull(), F.struct("start", "next")), True).over(Window.partitionBy("file").orderBy("at"))
    owned = index.join(starts, ["file", "at"], "left").withColumn("owner", owner)
    # Parts that aren't a record each: payloads holding the magic, and damaged stretches.
    broken = stage(owned.filter("start IS NULL OR next <> at + size").select("file", "split", "place", "at", "owner"), f"{folder}/broken")
    whole = raw.join(broken, ["file", "split", "place"], "left_anti").filter("value <> ''").select("value")
    joined = (raw.join(broken.filter("at < owner.next"), ["file", "split", "place"]).groupBy("file", "owner")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC).alias("value"))
              .filter(F.octet_length("value") + len(MAGIC) == F.col("owner.next") - F.col("owner.start")).select("value"))
    return _parsed(whole.union(joined))


def _parsed(records: DataFrame) -> DataFrame:
    after = lambda text, part: F.substr(text, F.length(part) + 1 + len(END))
    records = records.select(F.substring_index("value", END, 1).alias("head"), after(F.col("value"), F.substring_index("value", END, 1)).alias("block"))
    payload = after(F.col("block"), F.substring_index("block", END, 1))
    field = lambda name: _header(name, F.col("head"))
    page = lambda name: F.regexp_extract(field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = records.select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Length").try_cast("long").alias("declared_bytes"), F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("declared"),
        F.when(field("WARC-Type") == "response", F.substr(payload, F.lit(1), F.length(payload) - len(END))).alias("payload"))
    return records.select(
        "page_id", "url", "record_type", "refers_to", F.coalesce(F.octet_length("payload").cast("long"), "declared_bytes").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload").cast("binary")), "declared").alias("payload_digest"), "payload")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole table of pages to archives and return what they hold when read back."""
    path = f"{run_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
