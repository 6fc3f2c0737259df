"""Write web pages as WARC archives and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record boundary from the same bytes inside a payload, such as a
nested archive. Tasks therefore only emit candidate offsets, each with the offset of the next record, and a candidate
is valid if it is reachable from the start of its file. Pointer jumping resolves this in a logarithmic number of
steps: first within each split, mapping every candidate to the offset where its chain exits the split, and then
across splits in Spark.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.functions.columns import floor_to_multiple
from meterlake.llm import arrays, storage
from meterlake.llm.documents import map_text_batches, sanitize_text
from meterlake.llm.joins import materialize_join_side
from meterlake.llm.warc_format import (
    WarcReader,
    WarcRecord,
    encode_record,
    payload_digest,
)
from meterlake.sources import files
from meterlake.sources.scratch import materialize, materialize_with_metrics

TARGET_FILE_BYTES = 1_000_000_000
SPLIT_BYTES = 4 * 1024 * 1024
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "urn:x-page:without-url"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 4 * 1024 * 1024
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return record counts per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it, without a payload. Files are uncompressed if ``gzip_level`` is None.
    The ``_SUCCESS`` marker is written last.

    Null html becomes an empty payload and a null URL becomes ``PLACEHOLDER_URL``. Characters not allowed in a URI
    are percent-encoded, and a URL of a megabyte or more is rejected. Null ids sort lowest, ties on id go to the
    largest URL, and duplicate rows produce identical records. Other columns are ignored. Empty input produces no
    archive files.
    """
    spark = pages_df.sparkSession
    folder = storage.create_folder(spark, folder)
    page = F.struct(
        F.col("page_id").cast("long").alias("id"), F.make_valid_utf8("url").alias("url")
    )
    payloads_df = pages_df.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("count"))
        .where("count > 1")
        .selectExpr("content", "original.id", "original.url", "count")
    )
    original = F.struct("id", "url")
    refers_to = F.when(F.isnotnull("count") & (original != F.col("page")), original)
    records_df = payloads_df.join(
        materialize_join_side(originals_df), "content", "left"
    ).select("page", refers_to.alias("original"), "payload")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        date=date,
        gzip_level=gzip_level,
        file_bytes=file_bytes,
    )
    manifest_df = materialize(
        map_text_batches(records_df, write_partition, "path string, records long")
    )
    files.touch(spark, f"{folder}/_SUCCESS")
    return manifest_df


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the main header fields and ``payload`` of every record in a folder's ``.warc`` and ``.warc.gz`` files.

    ``payload_digest`` is computed from the payload, except for revisits, where it comes from the record header.
    A corrupt or truncated file fails the job with an error that reports the offset.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits_df, metrics = materialize_with_metrics(
        files_df.where("length > 0")
        .select("path", "length", F.monotonically_increasing_id().alias("file"))
        .withColumn("start", F.explode(split_starts))
        .withColumn("end", F.least(F.col("start") + split_bytes, "length")),
        longest=F.zeroifnull(F.max("length")),
        size=F.zeroifnull(F.sum(F.col("end") - F.col("start"))),
    )
    num_partitions = max(
        math.ceil(metrics["size"] / (4 * SPLIT_BYTES)),
        spark.sparkContext.defaultParallelism,
    )

    candidates_df = splits_df.repartition(num_partitions).mapInArrow(
        _find_candidate_offsets, "file long, offset long, jump long"
    )
    max_splits_per_file = math.ceil(metrics["longest"] / split_bytes)
    offsets_df = _resolve_split_offsets(
        splits_df.where("start = 0"), materialize(candidates_df), max_splits_per_file
    )
    aligned_splits_df = splits_df.join(
        offsets_df.withColumn("start", floor_to_multiple("offset", split_bytes)),
        ["file", "start"],
    )
    return aligned_splits_df.repartition(num_partitions).mapInArrow(
        _read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Replace each payload with its size and digest, looking these up in the original record for revisits.

    ``refers_to`` is the ``page_id`` of a revisit's original record. If the original is missing from the input,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` are all null.
    """
    metadata_df = materialize(
        records_df.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    originals_df = metadata_df.where(~is_revisit).selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *payload_columns
    )
    revisits_df = (
        metadata_df.where(is_revisit)
        .drop(*payload_columns)
        .join(originals_df.distinct(), "refers_to_id", "left")
    )
    return metadata_df.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    gzip_level: int | None,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in arrays.slice_batches(batches, "payload")
        for row in batch.to_pylist()
    )
    records = (
        encode_record(*_build_page_record(date=date, **row), gzip_level) for row in rows
    )
    suffix = "warc" if gzip_level is None else "warc.gz"
    record = next(records, None)
    for file_index in count():
        if record is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06}-{file_index:04}.{suffix}"
        bytes_written = 0
        record_count = 0
        with storage.published(path) as stream:
            while record is not None and bytes_written < file_bytes:
                bytes_written, record_count, record = (
                    bytes_written + stream.write(record),
                    record_count + 1,
                    next(records, None),
                )
        yield pa.record_batch({"path": [path], "records": [record_count]})


def _build_page_record(
    page: dict, original: dict | None, payload: bytes, date: str
) -> tuple[dict, bytes]:
    digest = payload_digest(payload)

    def build_record_id(page_ref: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_ref['id'], page_ref['url'], digest))).urn}>"

    def build_target_uri(page_ref: dict) -> str:
        return (
            PLACEHOLDER_URL
            if page_ref["url"] is None
            else quote(page_ref["url"], _URL_SAFE_CHARS)
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not original:
        return fields, http_header.encode() + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header.encode()


def _find_candidate_offsets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record's ``offset`` and ``jump``, the first offset its chain reaches in a later split."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        # Skip the last split of a file, since there is no later split to jump to.
        if split["end"] == split["length"]:
            continue
        with storage.open_file(split["path"]) as file:
            reader = WarcReader(file)
            magic_offsets = reader.magic_offsets(split["start"], split["end"])
            links = [
                (offset, next_offset)
                for offset in magic_offsets
                if (next_offset := reader.successor(offset))
            ]
        offsets, jumps = np.array(links, np.int64).reshape(-1, 2).T
        for _ in range(len(offsets).bit_length()):
            target_indices = np.minimum(
                np.searchsorted(offsets, jumps), len(offsets) - 1
            )
            jumps = np.where(
                offsets[target_indices] == jumps, jumps[target_indices], jumps
            )
        candidates = pa.record_batch(
            {
                "file": np.full(len(offsets), split["file"]),
                "offset": offsets,
                "jump": jumps,
            }
        )
        yield candidates.filter((jumps >= split["end"]) & (jumps < split["length"]))


def _resolve_split_offsets(
    archives_df: DataFrame, candidates_df: DataFrame, max_splits_per_file: int
) -> DataFrame:
    """Find the offset of the first record in each split by pointer jumping, doubling the jump length each step."""
    reachable_df = archives_df.select("file", F.lit(0).cast("long").alias("offset"))
    for step in range(max(max_splits_per_file - 1, 0).bit_length()):
        if step:
            # Chains merge, so a split's candidates share a few jump targets. Prune the candidates no longer needed.
            targets_df = (
                candidates_df.selectExpr("file", "jump AS offset")
                .unionByName(reachable_df)
                .distinct()
            )
            active_df = candidates_df.join(targets_df, ["file", "offset"], "left_semi")
            next_hop_df = active_df.selectExpr(
                "file", "offset AS jump", "jump AS further"
            )
            two_hop_df = active_df.join(next_hop_df, ["file", "jump"]).selectExpr(
                "file", "offset", "further AS jump"
            )
            candidates_df = materialize(two_hop_df)
        new_offsets_df = candidates_df.join(
            reachable_df, ["file", "offset"], "left_semi"
        ).selectExpr("file", "jump AS offset")
        reachable_df = materialize(reachable_df.unionByName(new_offsets_df))
    return reachable_df


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        path, offset = split["path"], split["offset"]
        with storage.open_file(path) as file:
            reader = WarcReader(file)
            while offset < split["end"]:
                if (record := reader.record(offset)) is None:
                    raise OSError(f"{path} has no whole WARC record at offset {offset}")
                rows.append(_record_to_row(path, offset, record))
                offset, batch_bytes = (
                    record.successor,
                    batch_bytes + len(record.block) + record.successor - offset,
                )
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(path: str, offset: int, record: WarcRecord) -> dict:
    get_field = record.fields.get
    payload = record.payload
    header_digest = get_field("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "path": path,
        "offset": offset,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "date": get_field("warc-date"),
        "url": (
            None
            if get_field("warc-target-uri") == PLACEHOLDER_URL
            else get_field("warc-target-uri")
        ),
        "page_id": (
            int(get_field("warc-page-id"))
            if get_field("warc-page-id", "").removeprefix("-").isdecimal()
            else None
        ),
        "refers_to_id": get_field("warc-refers-to"),
        "payload_digest": (
            header_digest
            if get_field("warc-type") == "revisit"
            else payload_digest(payload)
        ),
        "payload": payload,
    }
