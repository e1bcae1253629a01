"""Token files: compressed token ids that can be read document by document.

A file holds one zstandard frame per document, then an index of (doc_id, byte
offset, number of ids), then a fixed tail. All frames share one dictionary,
trained on serialized id arrays, so short documents compress well and are still
read alone: look up the offset, read that frame, decompress it. The tail names
the dictionary by its SHA-256.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import map_batches, staged
from shoppulse.llm.encoders import text_encoder
from shoppulse.session import scratch_path

END_ID = 2
DICTIONARY_BYTES = 64 << 10
# The dictionary alone is fitted on a sample: this many documents, of each a slice of this many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 2_000, 20_000

# Bytes of text that one file and the task that writes it take, about.
FILE_TEXT_BYTES = 64 << 20

_MAGIC = b"TOKIDS01"
_TAIL = "<8s32sQQB"  # magic, dictionary hash, index offset, documents, bytes per id
_INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u8")])

_FILES = "part int, path string, n_docs long, n_tokens long, n_bytes long, dictionary_sha256 string"


def _encoder(model: str, width: int):
    """A function from text to serialized ids."""
    encode = text_encoder(model)
    return lambda text: encode(text).astype(f"<u{width}").tobytes()


def _compressor(dictionary: bytes):
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def train_dictionary(docs: DataFrame, model: str, width: int) -> bytes:
    """Train the shared dictionary on the ids of a bounded sample of documents, slices of long ones."""
    sample = (docs.select(F.xxhash64("doc_id").alias("_order"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
              .orderBy("_order", "text").limit(SAMPLE_DOCS).select("text").coalesce(1))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model, width)
        arrays = [encode(text) for batch in batches for text in batch.column(0).to_pylist()]
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
        except zstandard.ZstdError:  # too little to train on: the ids themselves serve as dictionary
            trained = b"".join(arrays)[-DICTIONARY_BYTES:]
        yield pa.RecordBatch.from_pydict({"dictionary": [trained if len(trained) >= 8 else b""]})

    found = map_batches(sample, train, "dictionary binary").collect()
    return max((bytes(r[0]) for r in found), key=len, default=b"")


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order; return the table of files.

    Every document ends with ``end_id``; null and empty texts hold nothing else.
    Repeated rows are written again, and rows without an id are left out. Columns but ``doc_id`` and ``text`` are
    ignored. An empty table writes no file. ``path`` must be a folder that all
    executors share; the shared work folder is the default. Each task attempt
    writes a file of its own, and the returned table lists the ones that count.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    from tokenizers import Tokenizer
    width = 2 if max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    folder = path or scratch_path(docs.sparkSession, "tokens")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, model, width)
    digest = hashlib.sha256(dictionary).digest()
    store, root = pafs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encode, packer, end = _encoder(model, width), _compressor(dictionary), end_id.to_bytes(width, "little")
        files, base = pafs.FileSystem.from_uri(folder)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        index, at, out = [], 0, None
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out = out or files.open_output_stream(f"{base}/{name}")
                ids = encode(text.as_py()) + end
                frame = packer.compress(ids)
                out.write(frame)
                index.append((key, at, len(ids) // width))
                at += len(frame)
        if out:
            table = np.array(index, _INDEX)
            out.write(table.tobytes())
            out.write(struct.pack(_TAIL, _MAGIC, digest, at, len(table), width))
            out.close()
            yield pa.RecordBatch.from_pylist([{
                "part": task.partitionId(), "path": f"{folder}/{name}", "n_docs": len(table),
                "n_tokens": int(table["n_tokens"].sum()), "n_bytes": at, "dictionary_sha256": digest.hex()}],
                schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()),
                                  ("n_tokens", pa.int64()), ("n_bytes", pa.int64()), ("dictionary_sha256", pa.string())]))

    docs = docs.where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ordered = docs.repartitionByRange(max(8, -(-size // FILE_TEXT_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    files = staged(map_batches(ordered, write, _FILES), "token-files")
    # One small row per file: where its ids start in the whole sequence.
    return files.withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))


class TokenFile:
    """Read one token file, or single documents of it."""

    def __init__(self, path: str):
        self._files, self._path = pafs.FileSystem.from_uri(path)
        self._in = self._files.open_input_file(self._path)
        size, tail = self._in.size(), struct.calcsize(_TAIL)
        magic, digest, at, count, width = struct.unpack(_TAIL, self._in.read_at(tail, size - tail))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.index = np.frombuffer(self._in.read_at(count * _INDEX.itemsize, at), _INDEX)
        self._ends = np.append(self.index["offset"][1:], np.uint64(at))
        self._type = f"<u{width}"
        folder = self._path.rpartition("/")[0]
        with self._files.open_input_stream(f"{folder}/{digest.hex()}.dictionary") as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {path} was changed")
        self._unpack = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).decompress

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document at ``row`` of the index; reads its frame only."""
        start, end = int(self.index["offset"][row]), int(self._ends[row])
        return np.frombuffer(self._unpack(self._in.read_at(end - start, start)), self._type)

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, or None if the file doesn't hold it."""
        row = int(np.searchsorted(self.index["doc_id"], doc_id))
        return self.ids(row) if row < len(self.index) and self.index["doc_id"][row] == doc_id else None


def token_digests(files: DataFrame) -> DataFrame:
    """Read token files back: each document's start, length and CRC-32 of its ids as 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                counts = file.index["n_tokens"].astype(np.int64)
                sums = [zlib.crc32(file.ids(i).astype("<u4")) for i in range(len(counts))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": file.index["doc_id"], "start": start + np.cumsum(counts) - counts,
                    "n_tokens": counts, "ids_crc32": np.array(sums, np.int64)})

    return map_batches(_spread(files), read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read token files back as rows of ``doc_id`` and ``ids``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                file = TokenFile(path)
                for i, key in enumerate(file.index["doc_id"]):
                    yield pa.RecordBatch.from_pydict({"doc_id": [int(key)], "ids": [file.ids(i).astype(np.int32)]})

    return map_batches(_spread(files), read, "doc_id long, ids array<int>")


def _spread(files: DataFrame) -> DataFrame:
    """About one file a task."""
    return files.select("part", "path", "start").repartitionByRange(max(1, files.count()), "part")
