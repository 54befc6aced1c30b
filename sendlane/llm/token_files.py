"""Token ids in Arrow stream files of equally long sequences.

Each file holds record batches with the same number of rows. A row has
``input_ids`` and ``attention_mask``, both fixed-size lists, and ``documents``,
a directory of the documents that begin in this row. Sequence i of a file is
row ``i % rows`` of batch ``i // rows``; a memory-mapped file gives it without
copying.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlane.llm.batches import in_workers, texts_of
from sendlane.llm.byte_bpe import byte_bpe, read_tokenizer

DIRECTORY = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]))


def file_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        [("input_ids", pa.list_(id_type, length)), ("attention_mask", pa.list_(pa.bool_(), length)), ("documents", DIRECTORY)]
    )


class SequenceWriter:
    """Cuts one stream of token ids into rows of ``length`` and writes them ``rows`` at a time."""

    def __init__(self, sink, length: int, rows: int, id_type: pa.DataType):
        self.schema = file_schema(length, id_type)
        self._file = pa.ipc.new_stream(sink, self.schema)
        self._length, self._rows, self._type = length, rows, id_type.to_pandas_dtype()
        self._waiting: list[np.ndarray] = []
        self._directory: list[tuple[int | None, int, int]] = []
        self._written, self.total = 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._directory.append((doc_id, self.total, len(ids)))
        self._waiting.append(ids.astype(self._type))
        self.total += len(ids)
        if self.total - self._written >= self._length * self._rows:
            self._flush(whole_batches=True)

    def _flush(self, whole_batches: bool) -> None:
        ids, block = np.concatenate([*self._waiting, np.zeros(0, self._type)]), self._length * self._rows
        end = len(ids) // block * block if whole_batches else len(ids)
        for at in range(0, end, block):
            self._write(ids[at : min(at + block, end)])
        self._waiting = [ids[end:]]

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self._length)
        padded = np.zeros(rows * self._length, self._type)
        padded[: len(ids)] = ids
        starts: list[list[dict]] = [[] for _ in range(rows)]
        later = []
        for doc_id, start, n in self._directory:
            row = (start - self._written) // self._length
            if row < rows:
                starts[row].append({"doc_id": doc_id, "start": start, "n_tokens": n})
            else:
                later.append((doc_id, start, n))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), self._length),
            pa.array(starts, DIRECTORY),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self.schema))
        self._written, self._directory = self._written + len(ids), later

    def close(self) -> None:
        self._flush(whole_batches=False)
        self._file.close()


def write_token_files(
    documents: DataFrame, folder: str, length: int = 2048, rows: int = 256, end_id: int = 0, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode all texts in ascending ``doc_id`` order into files below ``folder``, which all executors must share.

    Each document ends with ``end_id``. Null texts are empty. Each task writes
    its own file, and a file of a task that failed is never listed.

    Returns one row for each file in order: ``path, first_token, n_tokens``.
    """
    tokenizer, spark = read_tokenizer(tokenizer_path), documents.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.arrows"
        encode = byte_bpe(tokenizer).encode
        id_type = pa.uint16() if len(byte_bpe(tokenizer).id_range) <= 1 << 16 else pa.uint32()
        with store.open_output_stream(f"{root}/{name}") as sink:
            writer = SequenceWriter(sink, length, rows, id_type)
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                    writer.add(doc_id, np.append(encode(text), np.uint32(end_id)))
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "n_tokens": [writer.total]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(in_workers(ordered, write, "part long, path string, n_tokens long").collect())
    firsts = accumulate((f.n_tokens for f in files), initial=0)
    listed = [(f.path, first, f.n_tokens) for f, first in zip(files, firsts) if f.n_tokens]
    return spark.createDataFrame(listed, "path string, first_token long, n_tokens long")


def read_sequences(path: str) -> Iterator[pa.RecordBatch]:
    """The record batches of one file; local files are memory-mapped."""
    store, place = fs.FileSystem.from_uri(path)
    source = pa.memory_map(place) if isinstance(store, fs.LocalFileSystem) else store.open_input_stream(place)
    with source, pa.ipc.open_stream(source) as reader:
        yield from reader


def read_documents(path: str) -> Iterator[tuple[int | None, int, int, int]]:
    """``doc_id``, start, number of ids and their CRC-32 for each document of one file, in order."""
    waiting: list[list] = []  # doc_id, start, n_tokens, crc, ids still to come
    for batch in read_sequences(path):
        mask = batch.column("attention_mask").flatten().to_numpy(zero_copy_only=False)
        ids, at = batch.column("input_ids").flatten().to_numpy()[mask].astype("<u4"), 0
        for row in batch.column("documents").to_pylist():
            waiting += [[d["doc_id"], d["start"], d["n_tokens"], 0, d["n_tokens"]] for d in row]
        for document in waiting:
            taken = ids[at : at + document[4]]
            document[3], document[4], at = zlib.crc32(taken, document[3]), document[4] - len(taken), at + len(taken)
            if not document[4]:
                yield tuple(document[:4])
        waiting = [document for document in waiting if document[4]]


def digest_token_files(files: DataFrame) -> DataFrame:
    """Read the files and return ``doc_id, start, n_tokens, ids_crc32`` of every document in them.

    The CRC-32 covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                found = [(d, file["first_token"] + start, n, crc) for d, start, n, crc in read_documents(file["path"])]
                columns = [pa.array(values, pa.int64()) for values in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartitionByRange(max(1, files.count()), F.col("first_token"))
    return in_workers(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
