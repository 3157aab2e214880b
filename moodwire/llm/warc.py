"""Write web pages to WARC archives and read archives in parallel by byte range.

Tasks open files through Arrow, so a folder must be an absolute path shared by all executors, or a `file:`,
`hdfs:`, `s3a:` or `gs:` URI.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.llm.frames import store
from moodwire.llm.warc_format import WarcReader, encode_record
from moodwire.operators.lookup import LookupTable
from moodwire.sources.folders import Folder

_SUFFIX = ".warc.gz"
_RECORD_SCHEMA = """
    path string, offset long, end long, headers map<string, string>, http_headers map<string, string>, payload binary
"""
_PAGE_URN = "urn:page:"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**22
_BATCH_RECORDS = 2**12


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 4,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a folder with no existing archives.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest id is written as a response, and the others as revisits that refer to
    it. Duplicate rows produce duplicate records. Null ids sort lowest, and a null url is written as `about:blank`.
    Extra columns are ignored. Empty input produces an empty folder. Each task writes one file atomically.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names(f"*{_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256: archives record SHA-1, but it is vulnerable to collision attacks.
    payloads = payloads.withColumn("content", F.sha2("payload", 256))
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("n")
    ).where("n > 1")
    originals = store(
        duplicates.selectExpr(
            "content", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _to_warc_records(
        LookupTable(originals, ["content"]).attach(payloads, "left"), warc_date
    )
    record_counts = records.mapInArrow(
        partial(_write_archive, target.path, level), "records long"
    )
    record_counts.write.mode("append").save(format="noop")


def read_records(
    spark: SparkSession, folder: str, split_bytes: int = 2**26
) -> DataFrame:
    """Read all WARC records in a folder as `path`, `offset`, `end`, `headers`, `http_headers` and `payload`.

    Each task takes a split of `split_bytes`, locates the first record by its gzip magic bytes, and reads the records
    that start in the split, so no index is needed. Header names are lowercased. A corrupt byte range produces one
    row with null `headers`, and reading resumes after it.
    """
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter=f"*{_SUFFIX}",
        recursiveFileLookup=True,
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.where("length > 0").select("path", split_starts.alias("start"))
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    partitioned_splits = splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    )
    return partitioned_splits.mapInArrow(
        partial(_read_ranges, split_bytes, to_arrow_schema(schema)), schema
    )


def extract_page_captures(records: DataFrame) -> DataFrame:
    """Extract page captures from response and revisit records.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url` and `payload`. Size and
    SHA-1 digest are computed from the payload for responses, and read from the headers for revisits.
    """
    record_type = F.col("headers")["warc-type"]
    headers = F.col("headers")
    declared_size = F.col("http_headers")["content-length"].try_cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.where(record_type.isin("response", "revisit")).select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        F.when(record_type == "revisit", declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(record_type == "revisit", declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "payload",
    )


def read_pages(spark: SparkSession, folder: str, split_bytes: int = 2**26) -> DataFrame:
    """Read the `page_id`, `url` and `html` written by `write_pages`, resolving revisits to their response's HTML."""
    captures = store(extract_page_captures(read_records(spark, folder, split_bytes)))
    responses = captures.where("record_type = 'response'")
    join_keys = ["refers_to", "payload_digest"]
    revisits = captures.where("record_type = 'revisit'").drop("payload")
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    ).dropDuplicates(join_keys)
    pages = responses.unionByName(revisits.join(originals, join_keys, "left"))
    return pages.selectExpr("page_id", "url", "CAST(payload AS string) AS html")


def _to_warc_records(payloads: DataFrame, warc_date: str) -> DataFrame:
    """Build records with one column per WARC header, plus the content `block`."""
    is_revisit = F.col("original_id").isNotNull() & ~F.col("original_id").eqNullSafe(
        F.col("page_id")
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    columns = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string(f"<{_PAGE_URN}%s>", "page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.make_valid_utf8("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string(f"<{_PAGE_URN}%s>", "original_id")
        ),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, F.make_valid_utf8("original_url")
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "block": F.when(is_revisit, http_header).otherwise(
            F.concat(http_header, "payload")
        ),
    }
    return payloads.select(*(column.alias(name) for name, column in columns.items()))


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri, re.DOTALL)
    return (
        (LocalFileSystem(), local_match[1])
        if local_match
        else FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    )


def _write_archive(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden per-attempt file, then rename it to a final path shared by all task attempts."""
    (fs, path), task_context, num_records = (
        _resolve_filesystem(folder),
        TaskContext.get(),
        0,
    )
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as archive:
        for batch in batches:
            for headers, block in zip(
                batch.drop_columns("block").to_pylist(), batch["block"]
            ):
                archive.write(encode_record(headers, block.as_py(), level))
            num_records += batch.num_rows
    if num_records:
        fs.move(temp_path, f"{path}/part-{task_context.partitionId():05d}{_SUFFIX}")
    else:
        fs.delete_file(temp_path)
    yield pa.record_batch({"records": [num_records]})


def _read_ranges(
    split_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = _resolve_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            for record in WarcReader(file).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append({"path": split["path"], **record._asdict()})
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
