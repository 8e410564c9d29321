"""SentencePiece ids against the library."""

import hashlib
import os
import random

from tessera.llm import pieces

from .test_tokens import PIECES

PICK = random.Random(9)


def test_piece_ids_equal_the_library(tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    signs = [*PIECES, "▁", "²", "\0", "<s>", "<0x41>", "�"]
    texts = ["".join(PICK.choice(signs) for _ in range(PICK.randint(0, 50))) for _ in range(3000)] + ["a" * 5000, " " * 999, "\n" * 9, ""]
    for room in (0, 10_000, 10_000_000):
        encoder = pieces.PieceEncoder(path, room)
        got = [memoryview(ids).cast("i").tolist() for ids in encoder.encode(texts)]
        assert got == [library.encode(text, add_eos=True) for text in texts]
        assert [encoder.decode(ids) for ids in got] == [library.decode(ids) for ids in got] == [text.replace("▁", " ") for text in texts]
    for ids in ([], [2], [0, 5], [35, 0], [400, 195 + 3, 400], [3 + 32, 400], [3 + 0xE6, 3 + 0xBC, 3 + 0xA2]):
        assert encoder.decode(ids) == library.decode(ids)


def test_piece_digests_of_odd_documents(spark, odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = pieces.piece_digests(odd_docs, path).collect()
    assert sorted(r.decoded_sha256 for r in rows) == sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_docs.collect())
    assert {(r.n_tokens, r.ids_sha256) for r in rows if r.doc_id in (1, 2)} == {(1, hashlib.sha256(b"2").hexdigest())}
    assert pieces.piece_digests(no_docs, path).count() == 0
