"""Token ids stored in binary shards, with a minimal perfect hash index for constant-time lookup by document.

A store is a directory with the following layout. All numbers are little-endian.

- ``shard-N.ids`` contains only token ids: 16-bit if they all fit, otherwise 32-bit. Read in order of shard number,
  documents are sorted by ascending id.
- ``index-N.mph`` indexes the keys that hash to it. It contains the key count, the pilots, and one ``SLOT_DTYPE``
  record per key: a fingerprint used to reject unknown keys, and the location of the document's token ids.
- ``keys`` is a Parquet table of all keys. A key is ``(doc_id, copy)``, where ``copy`` is 0 unless the id is duplicated.
- ``store.json`` is written last and acts as the commit marker: a store without it is incomplete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import arrays, perfect_hash, storage
from meterlake.llm.documents import DOC_KEY, doc_id, select_keyed_text, map_text_batches
from meterlake.llm.tokenizing import Vocabulary
from meterlake.operators.ordering import BUCKET_COLUMN, with_running_totals
from meterlake.session import get_shuffle_partitions
from meterlake.sources.scratch import materialize, materialize_with_metrics

KEYS_PER_INDEX = 65_536
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
    ]
)
_PILOT_DTYPE = np.dtype("<i4")
_COUNT_BYTES = 8
_LOCATION_FIELDS = ("start", "offset", "shard", "n_tokens")
_LOCATIONS_SCHEMA = (
    "doc_id long, copy long, start long, offset long, shard int, n_tokens int"
)
# Lookups of more keys than this read the index in bulk; smaller lookups read one entry at a time.
_POINT_LOOKUP_THRESHOLD = 16


def write_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize every document without truncation and write a token store to a new directory.

    Null or empty text is encoded as just the end-of-document id. Null document ids sort last. Rows that share an id,
    including exact duplicates, are all stored, ordered by text hash and numbered by ``copy``. Other columns are
    ignored, and empty input produces an empty store. The texts are range-partitioned in a single shuffle and tokenized
    by the tasks that write them.
    """
    folder = storage.create_folder(docs.sparkSession, folder)
    id_type = "<u2" if vocabulary.largest_id < 2**16 else "<u4"

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        encoded = vocabulary.encode(batches)
        if (first := next(encoded, None)) is None:
            return
        with storage.published(_get_shard_path(folder, shard)) as stream:
            for batch, token_ids, offsets in chain([first], encoded):
                stream.write(token_ids.astype(id_type))
                location_columns = {
                    "shard": np.full(len(batch), shard),
                    "offset": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **location_columns,
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(token_ids)

    # The input partition id only acts as a salt to spread duplicates of one row, which may be too many for one shard.
    sorted_docs = (
        select_keyed_text(docs)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(DOC_KEY, "origin")
    )
    sorted_docs = sorted_docs.sortWithinPartitions(DOC_KEY).select("doc_id", "text")
    locations, metrics = materialize_with_metrics(
        map_text_batches(
            sorted_docs,
            write_shard,
            "doc_id long, shard long, offset long, n_tokens long",
        ),
        documents=F.count("*"),
        tokens=F.zeroifnull(F.sum("n_tokens")),
    )
    entries = materialize(_with_running_totals(locations))
    entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")

    num_indexes = max(math.ceil(metrics["documents"] / keys_per_index), 1)
    metadata = {"id_type": id_type, "indexes": num_indexes, **metrics}
    store = TokenStore(folder, **metadata)
    store.write_indexes(entries)
    with storage.published(f"{folder}/store.json") as stream:
        stream.write(json.dumps(metadata).encode())
    return store


@dataclass(frozen=True)
class TokenStore:
    """A handle to a fully written token store."""

    folder: str
    id_type: str
    indexes: int
    documents: int
    tokens: int

    @staticmethod
    def open(folder: str) -> TokenStore:
        """Open the store at an absolute path or URI."""
        with storage.open_file(f"{folder}/store.json") as file:
            return TokenStore(folder, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def get(self, document_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Uses four small reads and no Spark job."""
        key = pa.table({"doc_id": pa.array([document_id], pa.int64()), "copy": [copy]})
        for location in self._look_up(key).to_pylist():
            with storage.open_file(
                _get_shard_path(self.folder, location["shard"])
            ) as file:
                return self._read_ids(file, location["offset"], location["n_tokens"])
        return None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``n_tokens`` and ``ids`` (binary-packed uint32) for each ``(doc_id, copy)`` key found in the store.

        ``start`` is the document's global token offset: the total token count of all preceding documents.
        """

        def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards, offsets, lengths = (
                    batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
                )
                # Coalesce reads of documents that are contiguous in a shard.
                output_offsets = arrays.lengths_to_offsets(lengths)
                is_run_start = arrays.run_start_mask(shards) | arrays.run_start_mask(
                    offsets - output_offsets[:-1]
                )
                read_starts = np.flatnonzero(
                    is_run_start
                    | arrays.run_start_mask(output_offsets[:-1] // arrays.SLICE_BYTES)
                )
                for start, end in zip(read_starts, [*read_starts[1:], len(batch)]):
                    with storage.open_file(
                        _get_shard_path(self.folder, shards[start])
                    ) as file:
                        token_ids = self._read_ids(
                            file,
                            offsets[start],
                            output_offsets[end] - output_offsets[start],
                        )
                    rows = batch.slice(start, end - start).select(
                        ["doc_id", "copy", "start", "n_tokens"]
                    )
                    yield rows.append_column(
                        "ids",
                        arrays.to_binary_array(
                            token_ids,
                            output_offsets[start : end + 1] - output_offsets[start],
                        ),
                    )

        lookup_keys = self._with_index(
            keys.select(doc_id(), F.col("copy").cast("long")).filter("copy IS NOT NULL")
        )
        locations = lookup_keys.groupBy("index").applyInArrow(
            lambda group: self._look_up(group), _LOCATIONS_SCHEMA
        )
        stripe = F.floor(F.col("offset") / (4 * arrays.SLICE_BYTES))
        return (
            locations.repartition(
                get_shuffle_partitions(keys.sparkSession), "shard", stripe
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_tokens,
                "doc_id long, copy long, start long, n_tokens int, ids binary",
            )
        )

    def write_indexes(self, entries: DataFrame) -> None:
        """Build the index files from the locations of all keys. Each file is written by a single task."""

        def write_index(group: pa.Table) -> pa.Table:
            num_keys, (_, hashes, fingerprints) = len(group), _hash_keys(group)
            pilots = perfect_hash.find_pilots(hashes, fingerprints)
            positions = perfect_hash.compute_slots(
                fingerprints,
                pilots[perfect_hash.compute_buckets(hashes, num_keys)],
                num_keys,
            )
            slots = np.zeros(num_keys, SLOT_DTYPE)
            slots["fingerprint"][positions] = fingerprints
            for name in _LOCATION_FIELDS:
                slots[name][positions] = group[name].to_numpy()
            with storage.published(
                self._index_file(group["index"][0].as_py())
            ) as stream:
                stream.write(
                    num_keys.to_bytes(_COUNT_BYTES, "little")
                    + pilots.astype(_PILOT_DTYPE).tobytes()
                    + slots.tobytes()
                )
            return pa.table({"keys": [num_keys]})

        key_counts = (
            self._with_index(entries)
            .groupBy("index")
            .applyInArrow(write_index, "keys long")
        )
        if (key_counts.agg(F.sum("keys")).first()[0] or 0) != self.documents:
            raise OSError(f"the indexes of {self.folder} do not hold every document")

    def _with_index(self, keys: DataFrame) -> DataFrame:
        def add_index_column(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("index", pa.array(self._index_numbers(batch)))
                for batch in batches
            )

        return keys.mapInArrow(
            add_index_column,
            ", ".join(
                [*(f"{name} {dtype}" for name, dtype in keys.dtypes), "index long"]
            ),
        )

    def _look_up(self, keys: pa.Table) -> pa.Table:
        """Return the locations of the keys found in the store. All keys must belong to the same index file."""
        _, hashes, fingerprints = _hash_keys(keys)
        try:
            file = storage.open_file(self._index_file(self._index_numbers(keys)[0]))
        except FileNotFoundError:
            if self.documents:
                raise
            slots, is_stored = np.zeros(len(keys), SLOT_DTYPE), np.zeros(
                len(keys), bool
            )
        else:
            with file:
                num_keys = int.from_bytes(file.read_at(_COUNT_BYTES, 0), "little")
                pilots = _read_entries(
                    file,
                    _COUNT_BYTES,
                    _PILOT_DTYPE,
                    perfect_hash.compute_buckets(hashes, num_keys),
                )
                table_start = (
                    _COUNT_BYTES
                    + perfect_hash.bucket_count(num_keys) * _PILOT_DTYPE.itemsize
                )
                slots = _read_entries(
                    file,
                    table_start,
                    SLOT_DTYPE,
                    perfect_hash.compute_slots(fingerprints, pilots, num_keys),
                )
            is_stored = slots["fingerprint"] == fingerprints
        location_columns = {
            name: np.ascontiguousarray(slots[name]) for name in _LOCATION_FIELDS
        }
        return pa.table(
            {"doc_id": keys["doc_id"], "copy": keys["copy"], **location_columns}
        ).filter(is_stored)

    def _read_ids(self, file: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            file.read_at(count * itemsize, offset * itemsize), self.id_type, count
        ).astype("<u4")

    def _index_numbers(self, keys: pa.Table | pa.RecordBatch) -> np.ndarray:
        return (_hash_keys(keys)[0] % self.indexes).astype(np.int64)

    def _index_file(self, index_number: int) -> str:
        return f"{self.folder}/index-{index_number:06}.mph"


def _get_shard_path(folder: str, shard_number: int) -> str:
    return f"{folder}/shard-{shard_number:06}.ids"


def _with_running_totals(locations: DataFrame) -> DataFrame:
    """Add ``start`` and ``copy`` as running totals. Only the per-shard totals are combined in a single partition."""
    helper_columns = {BUCKET_COLUMN: F.col("shard"), "row": F.lit(1)}
    with_start = with_running_totals(
        locations.withColumns(helper_columns), [], ["offset"], ["n_tokens"]
    )
    with_copy = with_running_totals(
        with_start.withColumns(helper_columns), ["doc_id"], ["offset"], ["row"]
    )
    return with_copy.selectExpr(
        "doc_id",
        "row_before AS copy",
        "n_tokens_before AS start",
        *_LOCATION_FIELDS[1:],
    )


def _hash_keys(keys: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return three hashes per key: the index file hash, the bucket hash within that file, and the fingerprint."""
    doc_ids = keys["doc_id"].fill_null(0).to_numpy().view(np.uint64)
    copy_and_null_flag = 2 * keys["copy"].to_numpy() + keys[
        "doc_id"
    ].is_null().to_numpy(zero_copy_only=False)
    return arrays.salted_hash(
        arrays.salted_hash(arrays.mix64(doc_ids), np.arange(3)[:, None]),
        copy_and_null_flag,
    )


def _read_entries(
    file: pa.NativeFile, start: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    if len(indices) > _POINT_LOOKUP_THRESHOLD:
        return np.frombuffer(
            file.read_at((indices.max() + 1) * dtype.itemsize, start), dtype
        )[indices]
    return np.frombuffer(
        b"".join(
            file.read_at(dtype.itemsize, start + i * dtype.itemsize) for i in indices
        ),
        dtype,
    )
