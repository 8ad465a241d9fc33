"""Store token ids as length-delimited binary records, with an offset index for random access.

Layout of a published directory::

    records/    files of frames, in ascending doc_id order by file name
    index/      Parquet: doc_id, file, offset, n_bytes and n_tokens of every frame
    manifest/   Parquet: n_records, n_bytes, n_tokens and start (global token offset) of every file

All numbers are little-endian::

    frame      uint64 length | uint32 checksum of length | payload | uint32 checksum of payload
    payload    int64 doc_id | uint8 1 if doc_id is not null | uint8 bytes per id | ids

Checksums are zlib CRC-32 values, masked (rotated and offset) so that they stay
effective on data that contains embedded checksums.

Each task attempt writes uniquely named files, and Spark commits the index rows
of only one attempt. Files from other attempts are not listed in the manifest and
are deleted before the directory is published. The output must be on a file
system that tasks can access (a shared mount, HDFS, S3, GCS or ABFS); any other
is rejected before the job starts.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shelfscope.llm.ragged import lengths_to_bounds, runs
from shelfscope.llm.tables import doc_id
from shelfscope.llm.tokenizing import TokenEncoder
from shelfscope.operators.sequences import ordered_groups
from shelfscope.storage.filesystem import (
    to_arrow_uri,
    join,
    list_names,
    is_arrow_readable,
    qualify_path,
    delete_owned_path,
)
from shelfscope.storage.scratch import materialize
from shelfscope.storage.sinks import publish, get_published_path

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
# Standard CRC masking constant.
_MASK_OFFSET = 0xA282EAD8

_INDEX = "doc_id bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint"
_BUFFER_BYTES = 2**20
_FETCHED_BYTES = 2**25


class CorruptRecordError(OSError):
    """Raised when a record is truncated or fails checksum validation."""


def write_token_records(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    end_id: int = 0,
    file_bytes: int = 256 * 2**20,
) -> str:
    """Write one record per row (its token ids followed by ``end_id``) and return the published directory.

    Null or empty text produces just ``end_id``. Rows with a null id sort first;
    rows with duplicate ids each get a record, ordered by text hash. Empty input
    produces an empty index and manifest. Files roll over once they reach
    ``file_bytes``; long texts are encoded in full and never split across records.
    """
    spark = docs.sparkSession
    if not is_arrow_readable(qualify_path(spark, path)):
        raise ValueError(
            f"Tasks cannot write record files to the file system of {path}"
        )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_dtype = np.dtype("<u2" if max(encoder.id_count - 1, end_id) < 2**16 else "<u4")

    def encode_frames(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, int, bytes]]:
        end_token = np.array(end_id, id_dtype).tobytes()
        for document_id, token_ids in encoder.documents(batches):
            header = struct.pack(
                _HEADER, document_id or 0, document_id is not None, id_dtype.itemsize
            )
            yield document_id, len(token_ids) + 1, frame(
                header + token_ids.astype(id_dtype).tobytes() + end_token
            )

    def write_dataset(folder: str) -> None:
        uri = _records_uri(spark, folder)
        index_df = sorted_df.mapInArrow(
            lambda batches: _write_files(encode_frames(batches), uri, file_bytes),
            _INDEX,
        )
        index_df.write.parquet(join(folder, "index"))
        _build_manifest(_index(spark, folder)).write.parquet(join(folder, "manifest"))
        _remove_failed_attempts(spark, folder)

    return publish(spark, path, write_dataset)


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan the files published at ``path``, verifying every checksum.

    Returns ``(doc_id, start, n_tokens, ids)``, where ``start`` is the token count of
    all preceding records and ``ids`` holds little-endian uint32 token ids.
    """
    folder = get_published_path(spark, path)
    manifest_df = spark.read.parquet(join(folder, "manifest"))
    scan_fn = partial(_scan_files, uri=_records_uri(spark, folder))
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        scan_fn, _records_schema("start")
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read the records in seeded random order, as ``(doc_id, draw, n_tokens, ids)`` sorted by ``draw``.

    Only the index is shuffled; each record is then fetched by its offset.
    """
    folder = get_published_path(spark, path)
    index_df = _index(spark, folder).withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "n_tokens")
    )
    sort_keys = ["draw", "file", "offset"]
    fetch_fn = partial(_fetch_records, uri=_records_uri(spark, folder))
    return (
        index_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(fetch_fn, _records_schema("draw"))
    )


def frame(payload: bytes) -> bytes:
    """Wrap the payload in a frame with a length prefix and both checksums."""
    length = struct.pack(_LENGTH, len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def read_frame(stream: pa.NativeFile) -> bytes:
    """Read the next frame and return its payload. The length checksum is verified before the payload is read."""
    (length,) = struct.unpack(
        _LENGTH, _read_with_checksum(stream, struct.calcsize(_LENGTH))
    )
    return _read_with_checksum(stream, length)


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) % 2**32)


def _read_with_checksum(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(struct.calcsize(_CHECKSUM)) != _masked_crc(data):
        raise CorruptRecordError("A record is cut off or does not match its checksum")
    return data


def _records_uri(spark: SparkSession, folder: str) -> str:
    return to_arrow_uri(qualify_path(spark, join(folder, "records")))


def _remove_failed_attempts(spark: SparkSession, new_folder: str) -> None:
    committed_files = {
        row.file
        for row in spark.read.schema("file string")
        .parquet(join(new_folder, "manifest"))
        .collect()
    }
    for file_name in (
        set(list_names(spark, join(new_folder, "records"))) - committed_files
    ):
        delete_owned_path(spark, join(new_folder, "records", file_name))


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX).parquet(join(folder, "index"))


def _build_manifest(index_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")]
    file_stats_df = materialize(
        index_df.groupBy("file").agg(F.count("*").alias("n_records"), *sum_exprs)
    )
    cumulative_df = (
        ordered_groups(file_stats_df, [], ["file"])
        .with_running_totals(start=col("n_tokens"))
        .rows()
    )
    return cumulative_df.withColumn("start", col("start") - col("n_tokens"))


def _write_files(
    frames: Iterator[tuple], uri: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    task_context = TaskContext.get()
    for file_number, first_frame in zip(count(), frames):
        file_name = f"part-{task_context.partitionId():07d}-{file_number:06d}-{task_context.taskAttemptId()}.records"
        fs.create_dir(folder)
        index_rows, offset = [], 0
        with fs.open_output_stream(
            f"{folder}/{file_name}", buffer_size=_BUFFER_BYTES
        ) as stream:
            for document_id, n_tokens, data in chain([first_frame], frames):
                index_rows.append((document_id, file_name, offset, len(data), n_tokens))
                offset += stream.write(data)
                if offset >= file_bytes:
                    break
        yield _rows_to_batch(
            index_rows,
            doc_id="int64",
            file="string",
            offset="int64",
            n_bytes="int64",
            n_tokens="int64",
        )


def _scan_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)

    def iter_records() -> Iterator[tuple]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = manifest_row["start"]
            with fs.open_input_stream(
                f"{folder}/{manifest_row['file']}", buffer_size=_BUFFER_BYTES
            ) as stream:
                for _ in range(manifest_row["n_records"]):
                    document_id, token_ids = _read_record(stream, manifest_row["file"])
                    yield document_id, start, token_ids
                    start += len(token_ids)

    return _to_record_batches(iter_records())


def _fetch_records(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)

    def iter_records() -> Iterator[tuple]:
        for batch in batches:
            # Fetch in (file, offset) order to reuse open file handles, then yield in the original order.
            for start, end in runs(
                lengths_to_bounds(batch["n_bytes"].to_numpy()), _FETCHED_BYTES
            ):
                entries = batch[start:end].to_pylist()
                for file_name, file_entries in groupby(
                    sorted(entries, key=itemgetter("file", "offset")),
                    itemgetter("file"),
                ):
                    with fs.open_input_file(f"{folder}/{file_name}") as file:
                        for entry in file_entries:
                            entry["frame"] = file.read_at(
                                entry["n_bytes"], entry["offset"]
                            )
                for entry in entries:
                    document_id, token_ids = _read_record(
                        pa.BufferReader(entry["frame"]), entry["file"]
                    )
                    yield document_id, entry["draw"], token_ids

    return _to_record_batches(iter_records())


def _read_record(
    stream: pa.NativeFile, file_name: str
) -> tuple[int | None, np.ndarray]:
    try:
        payload = read_frame(stream)
    except CorruptRecordError as error:
        raise CorruptRecordError(f"{error}: {file_name}") from None
    document_id, has_id, bytes_per_id = struct.unpack_from(_HEADER, payload)
    return document_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER)
    )


def _records_schema(place: str) -> str:
    return f"doc_id bigint, {place} bigint, n_tokens bigint, ids binary"


def _to_record_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for first_record in records:
        rows, batch_bytes = [], 0
        for document_id, position, token_ids in chain([first_record], records):
            rows.append(
                (
                    document_id,
                    position,
                    len(token_ids),
                    token_ids.astype("<u4").tobytes(),
                )
            )
            batch_bytes += 4 * len(token_ids)
            if batch_bytes >= _BUFFER_BYTES:
                break
        yield _rows_to_batch(
            rows, doc_id="int64", place="int64", n_tokens="int64", ids="binary"
        )


def _rows_to_batch(rows: Iterable[tuple], **column_types: str) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*rows), column_types.values())
        ],
        list(column_types),
    )
