"""Token ids against the tokenizer libraries, and exact round trips."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tessera.llm import bytebpe, idfiles
from tessera.llm.shared import slices, work_dir
from tessera.llm.unittable import UnitTable

PIECES = [*"aab  \n\t\r!'sSt1 9é\x1c \u3000ß漢.,#", "the", "ing", "  ", "aaaa"]


def random_texts():
    pick = random.Random(1)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 60))) for _ in range(1500)]
    return [*texts, "a" * 5000, "ab" * 3000, " " * 999, "", None]


def split(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_byte_bpe_equals_the_library_with_a_full_table(tokenizer_dir):
    import tiktoken

    ranks = bytebpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = bytebpe.BytePairEncoder(ranks, remembered=50)
    texts = random_texts()
    got = split(*encoder.encode(texts))
    assert got == [library.encode_ordinary(text or "") for text in texts]
    assert [encoder.decode(ids).decode() for ids in got] == [text or "" for text in texts]


def test_word_encoder_equals_the_library(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = random_texts()
    assert split(*idfiles.WordEncoder(path).encode(texts)) == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_cased_vocabularies_keep_their_case(tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    # A made-up vocabulary in which case matters.
    vocabulary = {token: i for i, token in enumerate(["?", "a", "A", "b", "ab", "Ab", "."])}
    for normalizer in (None, normalizers.Lowercase()):
        library = Tokenizer(models.BPE(vocab=vocabulary, merges=[("a", "b"), ("A", "b")], unk_token="?"))
        library.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        if normalizer:
            library.normalizer = normalizer
        path = str(tmp_path / f"{normalizer is None}.json")
        library.save(path)
        texts = ["Ab ab", "AAb. aB", "B", "éAb A."]
        assert split(*idfiles.WordEncoder(path).encode(texts)) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_units_do_not_fill_memory():
    table = UnitTable(lambda units: (np.array([ord(c) for u in units for c in u], np.int32), np.array([len(u) for u in units])), limit=100, max_size=5000)
    pick = random.Random(2)
    for _ in range(300):
        units = ["".join(pick.choices("abc漢", k=pick.choice((2, 3, 400)))) for _ in range(9)]
        ids, counts = table.ids(units)
        assert "".join(map(chr, ids)) == "".join(units) and counts.tolist() == [len(u) for u in units]
        assert len(table._rows) <= 100 and 2 * sum(map(len, table._rows)) <= 5000


def test_slices_are_bounded_by_size():
    texts = ["x" * n for n in (5, 5, 30, 1, 9, 0)] + [None] * 300
    got = list(slices(pa.array(texts), max_bytes=10))
    assert [t for _, part in got for t in part] == texts
    assert [start for start, _ in got] == [0, 2, 3, 259]


def test_id_file_gives_back_any_range():
    ids = np.random.default_rng(0).integers(0, 2**32, 3 * idfiles.CHUNK_IDS + 17).astype("<u4")
    out = io.BytesIO()
    writer = idfiles.IdWriter(out)
    for part in np.array_split(ids, 7):
        writer.write(part)
    writer.close()
    reader = idfiles.IdReader(pa.BufferReader(out.getvalue()))
    assert reader.n_ids == len(ids)
    for start, stop in ((0, 0), (0, 1), (5, idfiles.CHUNK_IDS + 3), (0, len(ids)), (len(ids) - 1, len(ids))):
        assert (reader.read(start, stop) == ids[start:stop]).all()


def test_odd_documents(spark, odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    rows = bytebpe.token_digests(odd_docs, path).collect()
    texts = {(r.doc_id, r.text) for r in odd_docs.collect()}
    assert sorted(r.decoded_sha256 for r in rows if r.doc_id != 4) == sorted(
        hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts if i != 4)
    assert bytebpe.token_digests(no_docs, path).count() == 0

    words = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    for docs in (odd_docs, no_docs):
        folder = work_dir(spark, "ids")
        rows = sorted(idfiles.read_id_files(idfiles.write_id_files(docs, words, folder), folder).collect(), key=lambda r: r.start)
        assert len(rows) == docs.count()
        assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
        assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
        assert all(r.ids_crc32 == zlib.crc32(b"\2\0\0\0") for r in rows if r.doc_id in (1, 2, 3))
