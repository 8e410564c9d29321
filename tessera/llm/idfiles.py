"""Token ids on disk: blocks of ids as compressed byte planes, with a chunk index.

A file holds chunks of 65,536 ids. Each chunk is transposed: the lowest bytes of all its
ids, then the next ones, and so on, four planes for 32-bit ids. Planes compress far
better than mixed bytes, as the high ones are nearly constant. Each plane is compressed
with Zstandard by itself. The file ends with the chunk index (per chunk: offset and the
four plane sizes, then the number of ids in the file) and the index's length, so any
range of ids is read from the chunks that hold it.

One file is written for each range of document ids. Files get a new name in each
attempt of a task; only files named in the returned table count, so a lost or repeated
attempt leaves no trace in the data.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import materialize, open_shared, slices, table, work_dir
from .unittable import UnitTable, ids_of_texts

CHUNK_IDS = 65_536
PLANES = 4
ENTRY = struct.Struct("<Q4I")
TAIL = struct.Struct("<QQ")  # ids in the file, bytes of the chunk entries


class IdWriter:
    def __init__(self, out) -> None:
        self._out = out
        self._zstd = zstandard.ZstdCompressor(level=3)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._entries: list[bytes] = []
        self._at = 0
        self.n_ids = 0

    def write(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype("<u4"))
        self._n_waiting += len(ids)
        self.n_ids += len(ids)
        if self._n_waiting >= CHUNK_IDS:
            ids = np.concatenate(self._waiting)
            full = len(ids) // CHUNK_IDS * CHUNK_IDS
            for start in range(0, full, CHUNK_IDS):
                self._chunk(ids[start:start + CHUNK_IDS])
            self._waiting, self._n_waiting = [ids[full:]], len(ids) - full

    def _chunk(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, PLANES).T)
        packed = [self._zstd.compress(plane.tobytes()) for plane in planes]
        self._entries.append(ENTRY.pack(self._at, *map(len, packed)))
        for plane in packed:
            self._out.write(plane)
            self._at += len(plane)

    def close(self) -> None:
        if self._n_waiting:
            self._chunk(np.concatenate(self._waiting))
        index = b"".join(self._entries)
        self._out.write(index + TAIL.pack(self.n_ids, len(index)))


class IdReader:
    """Reads any range of ids of a file, decompressing each chunk once while it is in use."""

    def __init__(self, source) -> None:
        self._source = source
        size = source.size()
        self.n_ids, index = TAIL.unpack(source.read_at(TAIL.size, size - TAIL.size))
        entries = source.read_at(index, size - TAIL.size - index)
        self._entries = [ENTRY.unpack_from(entries, at) for at in range(0, index, ENTRY.size)]
        self._chunk = lru_cache(maxsize=2)(self._read_chunk)

    def _read_chunk(self, number: int) -> np.ndarray:
        offset, *sizes = self._entries[number]
        data = self._source.read_at(sum(sizes), offset)
        ends = np.cumsum([0, *sizes])
        unpack = zstandard.ZstdDecompressor()
        planes = [np.frombuffer(unpack.decompress(data[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:])]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def read(self, start: int, stop: int) -> np.ndarray:
        parts = [np.empty(0, "<u4")]
        for number in range(start // CHUNK_IDS, -(-stop // CHUNK_IDS)):
            base = number * CHUNK_IDS
            parts.append(self._chunk(number)[max(start - base, 0):stop - base])
        return np.concatenate(parts)


class WordEncoder:
    """A Hugging Face tokenizer that drops white space, with each word encoded once."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        normalizer = self._tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("Aa") == "aa"
        model = self._tokenizer.model
        self._letters = lru_cache(maxsize=400_000)(lambda word: [token.id for token in model.tokenize(word)])
        self._sign = lru_cache(maxsize=256)(self._whole)
        self._words = UnitTable(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        ends = [0]
        for word in words:
            # ASCII letters pass the tokenizer's own normalising and splitting unchanged, but for
            # their case, and one sign behind them is a word of its own.
            plain = "" if not word.isascii() else word.lower() if self._lowers else word
            if plain.isalpha():
                ids += self._letters(plain)
            elif plain[:-1].isalpha():
                ids += self._letters(plain[:-1])
                ids += self._sign(plain[-1])
            else:
                ids += self._whole(word)
            ends.append(len(ids))
        return np.array(ids, np.int32), np.diff(ends)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        return ids_of_texts(self._words, [(text or "").replace("\n", " ").split(" ") for text in texts])


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_id_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode the texts, write their ids in ascending order of doc_id, and return the document index.

    Each document's ids end with ``end_id``; a NULL or empty text has that id only. Rows
    with equal doc_id stand in order of their texts, NULL ids come first. The index has
    doc_id, the number of the range (``part``), the file, the document's first id in the
    file and its number of ids.
    """
    spark = docs.sparkSession
    files, root = open_shared(folder)
    files.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        part = TaskContext.get().partitionId()
        files, root = open_shared(folder)
        path = f"{root}/{part:06d}-{uuid.uuid4().hex}.ids"
        with files.open_output_stream(path, compression=None) as out:
            writer = IdWriter(out)
            for batch in batches:
                for start, texts in slices(batch.column(1)):
                    ids, counts = encoder.encode(texts)
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                    first = writer.n_ids + np.cumsum(counts) - counts
                    writer.write(ids)
                    n = len(texts)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start, n), pa.array([part] * n, pa.int32()), pa.array([path] * n),
                        pa.array(first, pa.int64()), pa.array(counts, pa.int64())],
                        names=["doc_id", "part", "file", "first", "n_tokens"])
            writer.close()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text").repartitionByRange(n, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return materialize(rows.mapInArrow(run, f"doc_id {kind}, part int, file string, first long, n_tokens long"), "id-index")


def read_id_files(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files.

    ``start`` is the number of ids of all documents before it; the checksum is taken over
    the ids as little-endian 32-bit numbers.
    """
    spark = index.sparkSession
    # One row per file: a running sum over the file list, not over documents.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_shared(folder)
        reader, opened = None, None
        for batch in batches:
            sums = []
            for path, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if path != opened:
                    reader, opened = IdReader(files.open_input_file(path)), path
                sums.append(zlib.crc32(reader.read(first, first + n).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        index.join(before, "part").withColumn("start", F.col("before") + F.col("first"))
        .select("doc_id", "start", "n_tokens", "file", "first")
        .repartitionByRange(n, "start").sortWithinPartitions("start")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files on shared storage and read them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "ids")
    return read_id_files(write_id_files(table(spark, tables_dir, "documents"), path, folder), folder)
