import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from shelfscope.llm import token_records as module
from shelfscope.llm.jobs import token_records
from shelfscope.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.helpers import (
    crc,
    documents,
    make_edge_case_documents,
    plain_ids,
    make_random_text,
    read_rows,
    unpack_token_ids,
)

ROWS = [(i * 7 % 40 - 5, make_random_text(i, i)) for i in range(40)]


def test_job_returns_all_documents_in_order(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        ids = [*plain_ids(text), 0]
        expected.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_records(spark, sample_dir).collect())) == expected


def test_record_files_match_documented_layout(spark, output, encoder):
    def masked_crc(data):
        checksum = zlib.crc32(data)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
        )

    def encode_record(doc_id, text):
        ids = [*plain_ids(text), 0]
        payload = struct.pack(f"<qBB{len(ids)}H", doc_id, 1, 2, *ids)
        length = struct.pack("<Q", len(payload))
        return length + masked_crc(length) + payload + masked_crc(payload)

    dataset_dir = Path(
        write_token_records(documents(spark, ROWS), output, encoder, file_bytes=500)
    )
    files = {
        file.name: file.read_bytes()
        for file in sorted((dataset_dir / "records").iterdir())
    }
    assert len(files) > 8 and b"".join(files.values()) == b"".join(
        encode_record(*row) for row in sorted(ROWS)
    )
    index = pq.read_table(dataset_dir / "index").to_pylist()
    records_by_id = {
        row["doc_id"]: files[row["file"]][row["offset"] :][: row["n_bytes"]]
        for row in index
    }
    assert records_by_id == {row[0]: encode_record(*row) for row in ROWS}


def test_round_trips_edge_case_rows_and_token_ids_above_16_bits(
    spark, output, encoder, small_batches
):
    write_token_records(
        documents(spark, make_edge_case_documents()), output, encoder, end_id=70_000
    )
    records = read_token_records(spark, output).orderBy("start").collect()
    expected = Counter(
        (doc_id, *plain_ids(text), 70_000)
        for doc_id, text in make_edge_case_documents()
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in records) == expected
    )
    assert [row.doc_id for row in records[:3]] == [None, None, 0]
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(records, records[1:])
    )


def test_shuffled_read_returns_all_records_in_deterministic_order_per_seed(
    spark, output, encoder
):
    write_token_records(documents(spark, ROWS), output, encoder, file_bytes=500)
    first, same_seed, other_seed = (
        [
            (row.doc_id, unpack_token_ids(row.ids))
            for row in read_shuffled(spark, output, seed).collect()
        ]
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed and first != sorted(first)
    assert (
        sorted(first)
        == sorted(other_seed)
        == sorted((doc_id, [*plain_ids(text), 0]) for doc_id, text in ROWS)
    )


def test_detects_corruption_and_ignores_files_from_failed_attempts(
    spark, output, encoder
):
    records_dir = Path(
        write_token_records(documents(spark, ROWS), output, encoder), "records"
    )
    file = min(records_dir.iterdir())
    data = file.read_bytes()
    (records_dir / "part-0000000-000000-99999.records").write_bytes(data[:50])
    assert read_token_records(spark, output).count() == len(ROWS)
    # Deliberately corrupt the file in three ways: bad length field, bad payload, and truncation.
    for corrupted in (
        data[:6] + b"\x7f" + data[7:],
        data[:14] + b"\x55" + data[15:],
        data[:-3],
    ):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match=file.name):
            read_token_records(spark, output).collect()


def test_empty_input_returns_no_records(spark, output, encoder):
    write_token_records(documents(spark, []), output, encoder)
    assert (
        read_token_records(spark, output).collect()
        == read_shuffled(spark, output, 0).collect()
        == []
    )


def test_publishes_only_files_listed_in_manifest(spark, output, encoder, monkeypatch):
    def read_index_with_orphan_file(session, folder, read_index=module._index):
        Path(folder, "records", "part-0000000-000000-99999.records").write_bytes(
            b"cut off"
        )
        return read_index(session, folder)

    monkeypatch.setattr(module, "_index", read_index_with_orphan_file)
    dataset_dir = Path(write_token_records(documents(spark, ROWS), output, encoder))
    manifest_files = pq.read_table(dataset_dir / "manifest")["file"].to_pylist()
    assert {file.name for file in (dataset_dir / "records").iterdir()} == set(
        manifest_files
    )


def test_hadoop_uri_schemes_are_translated_or_rejected_before_writing(spark, encoder):
    assert module._records_uri(spark, "s3a://bucket/a b") == "s3://bucket/a%20b/records"
    with pytest.raises(ValueError, match="cannot write record files"):
        write_token_records(
            documents(spark, ROWS), "wasbs://box@account/tokens", encoder
        )
