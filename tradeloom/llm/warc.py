"""WARC reader and writer with support for revisits, segmented records and chunked responses.

Both use Spark's built-in file sources, so they work on any file system Spark supports and task retries do not
produce duplicate output. Reading shuffles only segmented records.
"""

import base64
import datetime
import gzip
import hashlib
import itertools
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    first,
    length,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.llm.warc_records import (
    RECORD_START,
    encode_chunked,
    serialise_message,
    serialise_record,
    parse_records,
    parse_response,
    try_parse_int,
)
from tradeloom.sources.filesystem import Folder
from tradeloom.workspace import checkpoint

# The WARC 1.1 profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_RESPONSE = "application/http; msgtype=response"
_MAX_SEGMENT_BYTES = 8 << 20
_ROWS_PER_BATCH = 256
_MAX_CONCURRENT_RENAMES = 16
_SEGMENTS_SCHEMA = "origin string, number long, total_length long, is_cut boolean, fields map<string,string>, block binary"
_PAYLOADS_SCHEMA = "fields map<string,string>, n_segments int, problem string, http_status int, payload binary, digest string"


@dataclass(frozen=True)
class WarcLayout:
    """Options for writing WARC files.

    Payloads over ``chunk_bytes`` use chunked transfer encoding, and blocks over ``segment_bytes`` (at most 8 MiB)
    are split across continuation records. Files roll over after ``records_per_file``, even between two segments.
    Payloads under ``min_revisit_bytes`` are never deduplicated.
    """

    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    records_per_file: int = 50_000
    min_revisit_bytes: int = 0
    compression_level: int = 3

    def __post_init__(self):
        if not 0 < self.segment_bytes <= _MAX_SEGMENT_BYTES:
            raise ValueError(f"segment_bytes must be from 1 to {_MAX_SEGMENT_BYTES}")


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new folder of ``.warc.gz`` files, one gzip member per record.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads are deduplicated: the page with
    the smallest id is written as a response and the others as revisits of it. The id is stored in the ``Page-ID``
    field; a page with a null id is always a response. A null URL becomes ``about:blank``. Rows that match on all
    three columns share a record id.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    eligible = pages.where(
        col("page_id").isNotNull() & (length("payload") >= layout.min_revisit_bytes)
    )
    groups = eligible.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("first"), count("*").alias("n")
    )
    pages = pages.join(
        checkpoint(groups.where(col("n") > 1).drop("n")), "content", "left"
    )
    pages = pages.withColumn(
        "first", when(col("first.page_id") < col("page_id"), col("first"))
    )
    written_at = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def iter_gzip_members(rows: Iterable[dict]) -> Iterator[tuple]:
        for record in itertools.chain.from_iterable(
            _build_page_records(page, written_at, layout) for page in rows
        ):
            # A gzip member under 16 MiB ends in a zero byte. Strip it, as the text sink's line separator restores it.
            member = gzip.compress(record, layout.compression_level, mtime=0)
            if member[-1]:
                raise ValueError("the fields of a record take more than 8 MiB")
            yield (member[:-1],)

    lines = _map_rows(pages, iter_gzip_members, "member binary").select(
        col("member").cast("string")
    )
    lines.write.option("maxRecordsPerFile", layout.records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, folder)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records under a path, reassembling segments and decoding payloads.

    ``.warc.gz`` files are streamed; an uncompressed ``.warc`` file must fit in task memory. Segments may be spread
    across files, out of order or duplicated. Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, all
    ``fields`` keyed by lowercase name, ``n_segments``, ``http_status``, ``payload``, its base32 SHA-1
    ``payload_digest`` and ``problem``. A revisit has no payload; see :func:`resolve_revisits`.

    Corrupt records are returned with a null payload and ``problem`` set to ``truncated``, ``missing_segment``,
    ``conflicting_segments``, ``length_mismatch``, ``bad_framing`` or ``digest_mismatch``.
    """
    pieces = _read_archive_chunks(spark, path)
    unsegmented = _map_rows(
        pieces,
        lambda rows: _decode_payloads(_iter_unsegmented_records(rows)),
        _PAYLOADS_SCHEMA,
    )
    reassembled = _map_rows(
        _reassemble_segments(_map_rows(pieces, _iter_segments, _SEGMENTS_SCHEMA)),
        _decode_payloads,
        _PAYLOADS_SCHEMA,
    )
    fields = col("fields")
    return unsegmented.union(reassembled).select(
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-refers-to"].alias("refers_to"),
        "fields",
        "n_segments",
        "http_status",
        "payload",
        col("digest").alias("payload_digest"),
        "problem",
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response a revisit refers to, or null otherwise.

    The records are checkpointed for the join, so select only the required columns first.
    """
    records = checkpoint(records.drop("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit).groupBy(col("record_id").alias("refers_to"))
    originals = checkpoint(responses.agg(first(struct(*columns)).alias("original")))
    resolved = records.where(is_revisit).join(originals, "refers_to", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the text sink's files to ``.warc.gz``, concurrently because each rename is a file system call."""
    archives = Folder(spark, folder)

    def rename(name: str) -> None:
        if not archives.rename(name, f"{name.removesuffix('.txt')}.warc.gz"):
            raise OSError(f"could not rename {name} in {folder}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename, [name for name in archives.names() if name.endswith(".txt")]
            )
        )


def _map_rows(
    df: DataFrame, convert: Callable[[Iterable[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator, materialising only a small batch of rows as Python objects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in itertools.batched(
            convert(row for part in parts for row in part.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: dict, content_hash: bytes, segment: int = 1) -> str:
    name = f"{page['page_id']} {page['url']} {content_hash.hex()} {segment}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_records(
    page: dict, written_at: str, layout: WarcLayout
) -> Iterator[bytes]:
    payload = page["payload"]
    record_id = _record_id(page, page["content"])
    url = urllib.parse.quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    common_fields = {"WARC-Date": written_at, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE,
    }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if page["first"]:
        original_id = _record_id(page["first"], page["content"])
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        payload = b""
    elif len(payload) > layout.chunk_bytes:
        headers |= {"Content-Length": None, "Transfer-Encoding": "chunked"}
        payload = encode_chunked(payload, layout.chunk_bytes)

    block = serialise_message("HTTP/1.1 200 OK", headers, payload)
    starts = range(0, len(block), layout.segment_bytes)
    yield serialise_record(
        fields | {"WARC-Segment-Number": 1 if len(starts) > 1 else None},
        block[: layout.segment_bytes],
    )
    for segment_number, start in enumerate(starts[1:], 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, page["content"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(starts) else None
            ),
        }
        yield serialise_record(
            continuation, block[start : start + layout.segment_bytes]
        )


def _read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive as consecutive chunks. Files are never split across tasks, so chunks arrive in order."""
    gzipped = spark.read.text(
        path,
        lineSep=RECORD_START.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    plain = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    file_id = xxhash64("_metadata.file_path").alias("file")
    return gzipped.select(file_id, col("value").cast("binary").alias("piece")).union(
        plain.select(file_id, "content")
    )


def _iter_raw_records(
    pieces: Iterable[dict],
) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    for _, file_rows in itertools.groupby(pieces, lambda row: row["file"]):
        chunks = (
            RECORD_START * (i > 0) + row["piece"] for i, row in enumerate(file_rows)
        )
        for fields, block in parse_records(chunks):
            yield fields, block, len(block) != try_parse_int(
                fields.get("content-length")
            )


def _iter_unsegmented_records(pieces: Iterable[dict]) -> Iterator[dict]:
    for fields, block, is_truncated in _iter_raw_records(pieces):
        if "warc-segment-number" not in fields:
            yield {
                "fields": fields,
                "block": block,
                "n_segments": 1,
                "problem": "truncated" if is_truncated else None,
            }


def _iter_segments(pieces: Iterable[dict]) -> Iterator[tuple]:
    for fields, block, is_truncated in _iter_raw_records(pieces):
        if "warc-segment-number" in fields:
            origin = (
                fields.get("warc-segment-origin-id")
                or fields.get("warc-record-id")
                or _sha1_base32(block)
            )
            total_length = try_parse_int(fields.get("warc-segment-total-length"))
            yield origin, try_parse_int(
                fields["warc-segment-number"]
            ) or 0, total_length, is_truncated, fields, block


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin, concatenate them in order, and validate against the declared total length."""
    records = segments.groupBy("origin").agg(
        min_by("fields", "number").alias("fields"),
        sort_array(
            collect_set(struct("number", col("block").cast("string").alias("block")))
        ).alias("parts"),
        F.max("total_length").alias("total_length"),
        bool_or("is_cut").alias("is_cut"),
    )
    # array_join only accepts strings; casting binary to string preserves the bytes.
    records = records.withColumn("block", array_join("parts.block", "").cast("binary"))
    numbers = col("parts.number")
    n_segments = size("parts")
    is_complete = (
        (array_min(numbers) == 1)
        & (array_max(numbers) == n_segments)
        & col("total_length").isNotNull()
    )
    problem = (
        when(col("is_cut"), "truncated")
        .when(size(array_distinct(numbers)) < n_segments, "conflicting_segments")
        .when(~is_complete, "missing_segment")
        .when(length("block") != col("total_length"), "length_mismatch")
    )
    return records.select(
        "fields", "block", n_segments.alias("n_segments"), problem.alias("problem")
    )


def _decode_payloads(records: Iterable[dict]) -> Iterator[tuple]:
    for record in records:
        fields = dict(record["fields"])
        problem = record["problem"]
        status = None
        payload = record["block"]
        if fields.get("content-type", "").lower().startswith("application/http"):
            status, payload = parse_response(record["block"])
        if problem or fields.get("warc-type") == "revisit":
            yield fields, record["n_segments"], problem, status, None, None
        elif payload is None:
            yield fields, record["n_segments"], "bad_framing", status, None, None
        elif _has_digest_mismatch(
            fields.get("warc-payload-digest", ""),
            digest := _sha1_base32(payload),
            record["block"],
        ):
            yield fields, record["n_segments"], "digest_mismatch", status, None, None
        else:
            yield fields, record["n_segments"], None, status, payload, digest


def _has_digest_mismatch(declared: str, digest: str, block: bytes) -> bool:
    """Check whether a declared base32 SHA-1 matches neither the payload nor the raw body, which some crawlers hash."""
    algorithm, _, value = declared.upper().partition(":")
    is_comparable = algorithm == "SHA1" and len(value) == len(digest)
    return (
        is_comparable
        and value != digest
        and value != _sha1_base32(block.partition(b"\r\n\r\n")[2])
    )
