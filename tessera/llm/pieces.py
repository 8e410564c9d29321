"""SentencePiece BPE: texts to piece ids and back, by a model file of merge type.

Symbols start as single characters. An agenda (a heap) holds the adjacent pairs that
form a piece of the vocabulary, best score first and leftmost on a tie; entries whose
symbols have changed since are skipped. What stays a character unknown to the vocabulary
becomes one byte piece for each of its UTF-8 bytes.

Usual vocabularies have no piece that spans two words, or letters and other signs, so each
word is encoded once and remembered; with any other vocabulary whole texts are. Words new to an Arrow batch are also given to the sentencepiece library, and a
difference stops the job: every id that is returned has been checked.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shared import slices, table

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space in the vocabulary
LATIN = "a-zA-ZÀ-ÖØ-öø-ɏ"
#: Latin letters or other signs with the gap before them, a gap at the end of a line, or a line break.
UNIT = re.compile(f" *[{LATIN}]+| *[^ \n{LATIN}]+| +|\n")
WHOLE = re.compile("(?s:.+)")

SLICE_BYTES = 4 * 1024 * 1024
#: Rough memory of a remembered word besides its characters and ids.
ENTRY_BYTES = 200


class _Known(dict):
    """Word to its ids as 32-bit numbers; unknown words are encoded, and kept while there is room."""

    def __init__(self, encode, room: int) -> None:
        super().__init__()
        self.encode, self.room, self.new = encode, room, {}

    def __missing__(self, unit: str) -> bytes:
        ids = self.new.get(unit)
        if ids is None:
            ids = self.new[unit] = array("i", self.encode(unit)).tobytes()
            size = len(unit) + len(ids) + ENTRY_BYTES
            if size <= self.room and size < 1000:
                self.room -= size
                self[unit] = ids
        return ids


class PieceEncoder:
    """Encodes and decodes by a merge-type model that adds a leading space and has byte pieces."""

    def __init__(self, model_path: str, remembered_bytes: int = 128 * 1024 * 1024) -> None:
        from sentencepiece import SentencePieceProcessor

        self._library = model = SentencePieceProcessor(model_file=model_path)
        size = range(model.get_piece_size())
        self._bytes = [i for i in size if model.is_byte(i)]
        if len(self._bytes) != 256:
            raise ValueError(f"{model_path} has no byte pieces")
        special = {i for i in size if model.is_control(i) or model.is_unknown(i)}.union(self._bytes)
        self._ids = {model.id_to_piece(i): i for i in size if i not in special}
        self._order = {piece: -model.get_score(i) for piece, i in self._ids.items()}
        self.end = model.eos_id()

        self._surface = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in size]
        self._surface[model.unk_id()] = " \N{DOUBLE QUESTION MARK} ".encode()
        for byte, i in enumerate(self._bytes):
            self._surface[i] = bytes([byte])

        self._unit = UNIT if all(UNIT.fullmatch(piece.replace(SPACE, " ")) for piece in self._ids) else WHOLE
        self._known = _Known(self.merge, remembered_bytes)

    def merge(self, unit: str) -> list[int]:
        """The ids of a text whose leading space is there already."""
        symbols = list(unit.replace(" ", SPACE))
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        order = self._order
        agenda = []
        for left in range(end - 1):
            pair = symbols[left] + symbols[left + 1]
            if pair in order:
                agenda.append((order[pair], left, pair))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right == end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # stale: one of the two symbols has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                longer = pair + symbols[right]
                if longer in order:
                    heappush(agenda, (order[longer], left, longer))
            first = before[left]
            if first >= 0:
                longer = symbols[first] + pair
                if longer in order:
                    heappush(agenda, (order[longer], first, longer))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            known = self._ids.get(symbol)
            ids += [known] if known is not None else [self._bytes[byte] for byte in symbol.encode()]
        return ids

    def _check(self, new: dict[str, bytes]) -> None:
        # The library adds a space in front. A line break keeps it apart from units that have none.
        new.pop(" ", None)
        wanted = self._library.encode([unit[1:] if unit[0] == " " else "\n" + unit for unit in new], num_threads=1)
        for (unit, ids), want in zip(new.items(), wanted):
            if ids != array("i", want if unit[0] == " " else want[2:]).tobytes():
                raise ValueError(f"the library encodes {unit[:100]!r} otherwise")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers, with the end id behind them; NULL has that one only."""
        end = array("i", [self.end]).tobytes()
        ids = [
            b"".join(map(self._known.__getitem__, self._unit.findall(" " + text.replace(SPACE, " ")))) + end if text else end
            for text in texts]
        self._check(self._known.new)
        self._known.new = {}
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for, without the space added in front; broken UTF-8 gives U+FFFD for each byte."""
        data = b"".join(map(self._surface.__getitem__, ids))
        if data[:1] == b" ":
            first = next(i for i in ids if self._surface[i])
            if first not in (self._bytes[32], self._library.unk_id()):
                data = data[1:]
        text = ""
        while True:
            try:
                return text + data.decode()
            except UnicodeDecodeError as broken:
                text += data[:broken.start].decode() + "\N{REPLACEMENT CHARACTER}"
                data = data[broken.start + 1:]


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_path: str) -> PieceEncoder:
    """One encoder for each Python process, so later tasks find the words of earlier ones."""
    if model_path not in _encoders:
        _encoders[model_path] = PieceEncoder(model_path)
    return _encoders[model_path]


def encode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row, the end id last; NULL and empty texts have it only, repeated rows stay.

    ``model_path`` must be readable on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_path)
        for batch in batches:
            for start, texts in slices(batch.column(1), max_bytes=SLICE_BYTES):
                ids = pieces.encode(texts)
                offsets = np.cumsum([0, *(len(part) // 4 for part in ids)], dtype=np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), values)], names=["doc_id", "ids"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))]))


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the text that the ids stand for added as ``decoded``; NULL ids give an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = [pieces.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of every document."""
    return decode(encode(docs, model_path), model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece digests of every document; the folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return piece_digests(table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
