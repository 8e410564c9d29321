"""Training-data pipeline: raw documents to token ids.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it kept, and
returns a DataFrame; ``run`` writes it as Parquet on shared storage and reads it for the
next stage, so a lost executor costs no more than the stage at work.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bytebpe, decontaminate, jaccard, quality, secrets
from tessera.llm.shared import materialize, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with live-looking secrets masked."""
    return secrets.mask_live(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in TOKENIZER_DIR."""
    return bytebpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark", unseen_documents),
    ("secrets", masked_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
