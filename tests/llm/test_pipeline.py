"""The whole pipeline on a few documents whose fate is known."""

import random

import corpus_pipeline
import pytest
from tessera.llm import bytebpe


@pytest.fixture()
def prose():
    pick = random.Random(8)

    def some(n):
        return " ".join("".join(pick.choices("aeioubdlmnrst", k=pick.randint(3, 8))) for _ in range(n))

    return some


def test_each_stage_takes_effect_and_clean_texts_pass(spark, prose, tmp_path, tokenizer_dir):
    # Made-up texts, test questions and credentials.
    clean, story, item = prose(120), prose(200), prose(20)
    words = story.split()
    words[100] = "changed"
    kept = {
        1: clean,
        2: story,
        5: f"{prose(80)} The secret: practice every day. Yes, since commit {'0a' * 20}. {prose(20)}",
        6: f"{prose(80)} token = \"{'4f1c' * 10}\" {prose(20)}",
    }
    gone = {3: " ".join(words), 4: clean, 7: f"{prose(60)} {item} {prose(60)}", 8: "too short", 9: None, 10: "", 11: "spam and ham " * 90}
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in (kept | gone).items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, "yes"), (3, "a")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    encoder = bytebpe.encoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    got = {r.doc_id: encoder.decode(r.ids).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept[6] = kept[6].replace(f"token = \"{'4f1c' * 10}", "[SECRET]")
    assert got == kept
