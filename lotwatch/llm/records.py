"""Storage of token ids as length-delimited binary records, with an index for random access.

A records directory contains pairs of data and index files, plus a manifest. All numbers are little-endian.

``<name>.records``
    Per document: the payload length (8 bytes), the masked CRC-32 of that length (4), the payload,
    and its masked CRC-32 (4). The payload is the ``doc_id`` (8), its non-null flag (1), the bytes
    per token id (1), and the token ids.
``<name>.index``
    Per record: its file offset, size and token count, 8 bytes each.
``manifest``
    A Parquet table with the ``name``, ``records``, ``tokens`` and ``first_token`` of each pair.

Each task attempt uses unique file names. The manifest is written last and lists only files from
successful attempts, so orphaned files from a lost executor are never read. Spark has no writer
for raw bytes, so the directory must be on a file system that Arrow can access.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, lit, xxhash64

from lotwatch.cluster import written
from lotwatch.llm.arrays import lengths_to_offsets
from lotwatch.llm.corpus import Batches, broadcast, doc_id, text_or_empty
from lotwatch.llm.tokens import ENCODE_BYTES, Encoder
from lotwatch.llm.words import iter_slices
from lotwatch.operators.ordering import running_totals
from lotwatch.sources.filesystem import Location
from lotwatch.sources.task_files import resolve_uri

FILE_BYTES = 256 << 20

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
_INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("tokens", "<i8")])
_BUFFER_BYTES = 4 << 20
_READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

Record = tuple[int | None, np.ndarray]


def write_records(
    docs: DataFrame, folder: str, encoder: Encoder, file_bytes: int = FILE_BYTES
) -> None:
    """Tokenise documents and write one record each to a new records directory, in ascending ``doc_id`` order.

    Files roll over once they reach ``file_bytes``; records are never split, regardless of size. Null or empty
    text produces only the EOS id. Null ids sort last, ties on ``doc_id`` are broken by a hash of the
    text, and duplicate rows are all written. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds records.")
    target.make_folder()
    uri = target.uri
    encoder_bc = broadcast(spark, encoder)

    def write_files(batches: Batches) -> Batches:
        records = _encode_records(batches, encoder_bc.value)
        for file_number, first_record in enumerate(records):
            name = f"{TaskContext.get().partitionId():08d}-{file_number:05d}-{uuid.uuid4().hex[:12]}"
            index = _write_file_and_index(
                uri, name, chain([first_record], records), file_bytes
            )
            yield pa.record_batch(
                {
                    "name": [name],
                    "records": [len(index)],
                    "tokens": [index["tokens"].sum()],
                }
            )

    order = [asc_nulls_last("doc_id"), asc("tie")]
    texts = docs.select(doc_id(), text_or_empty().alias("text")).withColumn(
        "tie", xxhash64("text")
    )
    sorted_texts = (
        texts.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    )
    file_stats = written(
        sorted_texts.mapInArrow(
            write_files, "name string, records bigint, tokens bigint"
        )
    )
    totals = running_totals(file_stats, [asc("name")], {"so_far": "tokens"})
    totals.selectExpr(
        "name", "records", "tokens", "so_far - tokens AS first_token"
    ).write.parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records sequentially, one task per file. A corrupt or truncated file raises an error.

    Returns ``doc_id``, ``start`` (total tokens in all preceding records), ``n_tokens`` and ``ids``
    (little-endian 32-bit integers).
    """
    uri = Location(spark, folder).uri

    def scan_file(
        name: str, n_records: int, token_offset: int
    ) -> Iterator[tuple[int, Record]]:
        fs, root = resolve_uri(uri)
        with fs.open_input_stream(
            f"{root}/{name}.records", buffer_size=_BUFFER_BYTES
        ) as stream:
            for _ in range(n_records):
                record = _read_record(stream)
                yield token_offset, record
                token_offset += len(record[1])

    def read_files(batches: Batches) -> Batches:
        for file in _iter_rows(batches):
            yield from _records_to_batches(
                scan_file(file["name"], file["records"], file["first_token"])
            )

    return _files(spark, folder).mapInArrow(read_files, _READ_SCHEMA)


def read_shuffled(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return the rows of :func:`read_records` in a seeded random order. Only index entries are shuffled."""
    uri = Location(spark, folder).uri

    def read_indexes(batches: Batches) -> Batches:
        fs, root = resolve_uri(uri)
        for file in _iter_rows(batches):
            with fs.open_input_stream(f"{root}/{file['name']}.index") as stream:
                index = np.frombuffer(stream.read(), _INDEX_ENTRY)
            starts = file["first_token"] + lengths_to_offsets(index["tokens"])[:-1]
            yield pa.record_batch(
                {
                    "name": [file["name"]] * len(index),
                    "offset": index["offset"],
                    "start": starts,
                }
            )

    def fetch_records(entries: Iterable[dict]) -> Iterator[tuple[int, Record]]:
        fs, root = resolve_uri(uri)
        for entry in entries:
            with fs.open_input_file(f"{root}/{entry['name']}.records") as file:
                file.seek(entry["offset"])
                yield entry["start"], _read_record(file)

    entries = _files(spark, folder).mapInArrow(
        read_indexes, "name string, offset bigint, start bigint"
    )
    shuffled = entries.orderBy(xxhash64(lit(seed), "start"))
    return shuffled.mapInArrow(
        lambda batches: _records_to_batches(fetch_records(_iter_rows(batches))),
        _READ_SCHEMA,
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "name")


def _encode_records(batches: Batches, encoder: Encoder) -> Iterator[Record]:
    for batch in batches:
        for row_slice, texts in iter_slices(batch["text"], ENCODE_BYTES):
            ids, offsets = encoder.encode(texts)
            downcast_ids = ids.astype(f"<u{encoder.id_bytes}")
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(downcast_ids, offsets[1:-1]),
            )


def _write_file_and_index(
    uri: str, name: str, records: Iterable[Record], file_bytes: int
) -> np.ndarray:
    """Write records until the file reaches ``file_bytes``, then write and return its index."""
    fs, root = resolve_uri(uri)
    index, offset = bytearray(), 0
    with fs.open_output_stream(
        f"{root}/{name}.records", buffer_size=_BUFFER_BYTES
    ) as stream:
        for document_id, ids in records:
            payload = (
                struct.pack(
                    _HEADER, document_id or 0, document_id is not None, ids.itemsize
                )
                + ids.tobytes()
            )
            length_prefix = struct.pack(_LENGTH, len(payload))
            size = stream.write(
                length_prefix
                + _masked_checksum(length_prefix)
                + payload
                + _masked_checksum(payload)
            )
            index += np.array((offset, size, len(ids)), _INDEX_ENTRY).tobytes()
            offset += size
            if offset >= file_bytes:
                break
    with fs.open_output_stream(f"{root}/{name}.index") as stream:
        stream.write(index)
    return np.frombuffer(index, _INDEX_ENTRY)


def _read_record(stream: pa.NativeFile) -> Record:
    (length,) = struct.unpack(_LENGTH, _read_checked(stream, struct.calcsize(_LENGTH)))
    payload = _read_checked(stream, length)
    document_id, has_id, id_bytes = struct.unpack_from(_HEADER, payload)
    return document_id if has_id else None, np.frombuffer(
        payload, f"<u{id_bytes}", offset=struct.calcsize(_HEADER)
    )


def _read_checked(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(struct.calcsize(_CHECKSUM)) != _masked_checksum(data):
        raise ValueError("A record file is damaged: a checksum does not match.")
    return data


def _masked_checksum(data: bytes) -> bytes:
    # Standard CRC masking (rotate by 15 bits, add a constant) keeps the CRC reliable on data with embedded CRCs.
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
    )


def _records_to_batches(records: Iterator[tuple[int, Record]]) -> Batches:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
    rows, batch_bytes = [], 0
    for start, (document_id, ids) in records:
        rows.append(
            {
                "doc_id": document_id,
                "start": start,
                "n_tokens": len(ids),
                "ids": ids.astype("<u4").tobytes(),
            }
        )
        batch_bytes += ids.nbytes + _INDEX_ENTRY.itemsize
        if batch_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
