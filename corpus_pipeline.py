"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written
and read again as the next stage's ``docs``. All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm import mixing, near_duplicates, pieces, quality_rules, secret_scan
from shoplake.session import new_run_dir


def keep_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    weights = quality_rules.fit_lines(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    judged = quality_rules.judge(docs, weights)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id."""
    return near_duplicates.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put documents in training order; those of small sources may come up to twice, none is dropped."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn every text into token ids; the model is the one that TOKENIZER_DIR holds."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, model).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
