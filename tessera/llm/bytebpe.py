"""Byte-level BPE: texts to token ids and back, by a table of merge ranks.

The merge order comes from a queue with one bucket per rank. Buckets hold positions in
a linked list of tokens; a bitmap in three levels of 64-bit words says which buckets have
entries, so the lowest rank is found by three find-first-set steps. A merge does not
look for the entries it invalidates: they are skipped when they come up. The work for a
pre-token of n bytes is thus n log n, also when one run of letters is a whole document.
A bucket is emptied in one go, unless its merges can bring up a pair of a lower rank.

New pre-tokens of a batch go through the queue together, with a barrier between them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shared import SLICE_BYTES, runs, slices, table
from .unittable import UnitTable, ids_of_texts

#: How the vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that Unicode calls white space.
WHITE = r"\t-\r \x85\xa0  -     　"
#: A gap and the word after it: no match of SPLIT reaches from a word into the gap behind it.
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

BARRIER, MERGED = -1, -2


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, remembered: int = 400_000) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._token_ends = np.cumsum([0, *map(len, self.tokens)])
        self._split = regex.compile(split)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._pairs = np.full((256, 256), -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._pairs[token[0], token[1]] = rank
        # Ranks whose merge can form a pair of a lower rank: some token of that rank begins or ends with them.
        self._one_by_one = {
            part for token, rank in ranks.items() for cut in range(1, len(token))
            for part in (ranks.get(token[:cut], -1), ranks.get(token[cut:], -1)) if part > rank}
        self._pieces = UnitTable(self.merge, remembered)
        self._units = UnitTable(self._encode_units, remembered)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return ids_of_texts(self._pieces, [self._split.findall(unit) for unit in units])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text); NULL has none."""
        return ids_of_texts(self._units, [UNIT.findall(text or "") for text in texts])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_all(self, lists: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids; a NULL list has none."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        first = self._token_ends[ids]
        sizes = self._token_ends[ids + 1] - first
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data = self._token_bytes[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all pre-tokens one after another, number of ids of each)."""
        encoded = [piece.encode() for piece in pieces]
        whole = np.array([self.ranks.get(piece, -1) for piece in encoded])
        rest = [piece for piece, rank in zip(encoded, whole) if rank < 0]
        counts = np.ones(len(pieces), np.int64)
        if rest:
            merged, counts[whole < 0] = self._merge_queue(rest)
        ids = np.repeat(whole, counts)
        if rest:
            ids[ids < 0] = merged
        return ids, counts

    def _merge_queue(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        lengths = np.array([len(piece) for piece in pieces])
        barriers = np.concatenate(([0], np.cumsum(lengths + 1)))
        first = self._byte_ids[data]
        first[barriers] = BARRIER
        rank_at = np.append(self._pairs[data[:-1], data[1:]], -1)
        rank_at[barriers] = -1
        rank_at[barriers[1:] - 1] = -1

        found = np.flatnonzero(rank_at >= 0)
        found = found[np.argsort(rank_at[found], kind="stable")]
        used, starts = np.unique(rank_at[found], return_index=True)
        buckets = {rank: at.tolist() for rank, at in zip(used.tolist(), np.split(found, starts[1:]))}
        low = [0] * (len(self.tokens) // 64 + 1)
        middle = [0] * (len(low) // 64 + 1)
        top = 0
        for rank in buckets:
            low[rank >> 6] |= 1 << (rank & 63)
            middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            top |= 1 << (rank >> 12)

        token, pair = first.tolist(), rank_at.tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        tokens, rank_of, one_by_one = self.tokens, self.ranks.get, self._one_by_one
        while top:
            i = (top & -top).bit_length() - 1
            word = middle[i]
            i = i << 6 | (word & -word).bit_length() - 1
            word = low[i]
            rank = i << 6 | (word & -word).bit_length() - 1
            if rank in one_by_one:
                bucket = buckets[rank]
                now = (heappop(bucket),)
            else:
                bucket, now = (), sorted(buckets[rank])
            if not bucket:
                del buckets[rank]
                low[i] ^= 1 << (rank & 63)
                if not low[i]:
                    middle[i >> 6] ^= 1 << (i & 63)
                    if not middle[i >> 6]:
                        top ^= 1 << (i >> 6)
            merged = tokens[rank]
            for at in now:
                if pair[at] != rank:
                    continue  # stale: one of the two tokens has been merged since
                gone = after[at]
                right = after[gone]
                left = before[at]
                token[at], token[gone], pair[gone] = rank, MERGED, -1
                after[at], before[right] = right, at
                a, b = token[left], token[right]
                pair[left] = to_left = rank_of(tokens[a] + merged, -1) if a >= 0 else -1
                pair[at] = to_right = rank_of(merged + tokens[b], -1) if b >= 0 else -1
                for new, start in ((to_left, left), (to_right, at)):
                    if new < 0:
                        continue
                    if new in buckets:
                        heappush(buckets[new], start)
                    else:
                        buckets[new] = [start]
                        low[new >> 6] |= 1 << (new & 63)
                        middle[new >> 12] |= 1 << (new >> 6 & 63)
                        top |= 1 << (new >> 12)
        result = np.array(token)
        result = result[result != MERGED]
        return result[result != BARRIER], np.diff(np.flatnonzero(result == BARRIER)) - 1


_encoders: dict[str, BytePairEncoder] = {}


def encoder(ranks_path: str) -> BytePairEncoder:
    """One encoder for each Python process, so later tasks find the words of earlier ones."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = BytePairEncoder(read_ranks(ranks_path))
    return _encoders[ranks_path]


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row; NULL and empty texts have an empty list, repeated rows stay.

    ``ranks_path`` must be readable on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks_path)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                ids, counts = bpe.encode(texts)
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists], names=["doc_id", "ids"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])
    return rows.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the bytes that the ids stand for added as ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks_path)
        for batch in batches:
            counts = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for start, stop in runs(counts, SLICE_BYTES):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, bpe.decode_all(part.column(1))], names=["doc_id", "ids", "decoded"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of every document."""
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE digests of every document; the folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
