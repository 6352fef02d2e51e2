"""Read and write WARC 1.1 archives with payload deduplication.

Only headers are shuffled, by payload digest, to find each payload's first page. That page becomes a
`response` record and its duplicates become `revisit` records that refer to it. All file I/O goes
through Spark, so any supported file system works and task retries leave no orphaned files.
"""

import datetime as dt
import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.rows import (
    content_key,
    drop_duplicates_by_key,
    join_lookup,
    pack,
    unpack,
)
from orderloom.llm.tasks import map_texts
from orderloom.operators.frames import materialize
from orderloom.tables.folder import Folder

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1
_BATCH_BYTES = 4 * 2**20
_MAX_CONCURRENT_RENAMES = 32


def _record_id(*key_cols: Column | str) -> Column:
    """Build a name-based UUID from the columns that uniquely identify a record."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(content_key(*key_cols)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Escape a URL to prevent header injection, using `about:blank` if it is null or empty."""
    for raw, escaped in {"\r": "%0D", "\n": "%0A", " ": "%20"}.items():
        url = F.replace(url, F.lit(raw), F.lit(escaped))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a start line, the non-null fields and a terminating blank line to bytes."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF)).cast("binary")


def _build_record(
    record_type: str,
    date: Column,
    record_id: Column,
    payload: Column,
    extra_fields: dict[str, Column],
) -> Column:
    """Serialize a WARC record. Requires the columns `page_id`, `url`, `digest` and `size`."""
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.col("digest"),
        **extra_fields,
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    terminator = F.lit(2 * _CRLF.encode())
    return F.concat(
        _build_header("WARC/1.1", fields), http_header, payload, terminator
    ).alias("record")


def _gzip_members(records: list[bytes]) -> pa.Array:
    """Compress each record into a gzip member, omitting the final zero byte the text sink appends.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended so that the output still ends in zero.
    """
    members = (gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records)
    padded = (
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in members
    )
    return pa.array([member[:-1] for member in padded], pa.binary())


def _write_records(records: DataFrame, path: str, records_per_file: int) -> None:
    members = records.select(
        map_texts("record", _gzip_members, "binary").cast("string")
    )
    members.write.options(lineSep="\0", maxRecordsPerFile=records_per_file).text(
        path, "none"
    )
    folder = Folder(records.sparkSession, path)
    renames = {
        name: name.removesuffix(".txt") + ".warc.gz"
        for name in folder.names("part-*.txt")
    }
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(folder.rename, renames, renames.values()))


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    records_per_file: int = 10_000,
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest `page_id`
    (nulls last) becomes the response and all others, including exact duplicate rows, become
    revisits. Smaller payloads are always responses. A null html is written as an empty payload, a
    null url as `about:blank`, and a null id is omitted from the header. Other columns are ignored,
    and empty input produces a folder with no records.
    """
    capture_time = (captured_at or dt.datetime.now()).astimezone(dt.UTC)
    date = F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}")
    key = content_key("page_id", "url", "payload")
    hashed_pages = pages.select(
        "page_id",
        _target_uri(F.col("url")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).select(
        "*",
        key.alias("key"),
        F.concat(F.lit("sha256:"), F.sha2("payload", 256)).alias("digest"),
        F.length("payload").alias("size"),
    )
    can_dedupe = F.col("size") >= min_revisit_bytes
    row_id = F.monotonically_increasing_id()

    headers = materialize(
        hashed_pages.where(can_dedupe).drop("payload").withColumn("serial", row_id)
    )
    sort_key = F.struct(
        F.isnull("page_id").alias("unnamed"), "page_id", "key", "serial", "url"
    )
    originals = headers.groupBy("digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_lookup(
        headers, originals.where("copies > 1"), ["digest"], "inner"
    )
    duplicates = duplicates.where("serial != original.serial")

    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(date, "original.key", F.lit(None)),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": date,
    }
    record_id = _record_id(date, "key", "serial")
    revisits = duplicates.select(
        _build_record("revisit", date, record_id, F.lit(b""), revisit_fields)
    )
    duplicate_keys = duplicates.selectExpr("key", "key = original.key AS spare_one")
    responses = (
        drop_duplicates_by_key(hashed_pages, F.col("key"), duplicate_keys)
        .withColumn("serial", F.when(~can_dedupe, row_id))
        .select(_build_record("response", date, record_id, F.col("payload"), {}))
    )
    _write_records(responses.union(revisits), path, records_per_file)


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Read header fields up to the next blank line, lowercasing names and joining folded lines."""
    fields, name = {}, ""
    while line := stream.readline().decode("utf-8", "replace").rstrip(_CRLF):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _parse_archive(archive: bytes) -> Iterator[tuple[dict, int]]:
    """Yield each record of a plain or gzipped archive with its uncompressed end offset."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in filter(bytes.strip, stream):
        fields = _read_fields(stream)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no valid record header before byte {stream.tell()}")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise EOFError("the last record is cut off")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(2 * _CRLF.encode())[2]
        record = {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "digest": fields.get("warc-payload-digest"),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload": block,
        }
        yield record, stream.tell()


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records, flushed_offset = [], 0
            try:
                for record, end_offset in _parse_archive(content.as_py()):
                    records.append(record)
                    if end_offset - flushed_offset > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, flushed_offset = [], end_offset
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder into a DataFrame with `RECORD_SCHEMA`.

    Each task loads one file at a time, which must be under 2 GB on disk, and decompresses it as a
    stream. A corrupt file fails the job with its path rather than silently dropping records.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, restore_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `restore_cols` from its response, adding that page's id as `refers_to`.

    Responses are matched on payload digest, with ties broken by smallest page id. Unmatched
    revisits get nulls. Other records pass through with a null `refers_to`. Responses are shuffled
    only if a revisit refers to them.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    responses = records.where("record_type = 'response'")
    revisited = join_lookup(
        responses, revisits.select("digest").distinct(), ["digest"], "inner"
    )
    sort_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", *restore_cols)
    originals = revisited.groupBy("digest").agg(F.min(sort_key).alias("original"))

    resolved = unpack(
        join_lookup(pack(revisits, digest=F.col("digest")), originals, ["digest"]),
        **{name: F.col("original")[name] for name in restore_cols},
        refers_to=F.col("original.page_id"),
    )
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", F.lit(None))
        .unionByName(resolved)
    )
