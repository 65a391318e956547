"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)``, works on all that its predecessor kept, and
returns a DataFrame. ``run`` writes what a stage returns as Parquet and gives the next
stage the table read back, so a stage is never computed twice.

Null and empty texts have no words, so the quality rules drop them; the later stages pass them on
as they are, with no tokens. Rows that repeat an id and its text are treated alike: all stay or
all go.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.decontamination import decontaminate
from coldstock.llm.encoding import encode_texts
from coldstock.llm.near_duplicates import drop_near_duplicates
from coldstock.llm.quality import keep_good_texts
from coldstock.llm.secrets import learn_field, redact_secrets
from coldstock.session import new_run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop short and repetitive documents and those unlike the others of their language and source."""
    return keep_good_texts(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly such passages."""
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text")
    return _counted(decontaminate(docs, items))


def secret_scan(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark."""
    return _counted(redact_secrets(docs, learn_field(docs.select("text"))))


def token_encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``ids``."""
    encoded = encode_texts(docs.select("doc_id", "text"), Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", "ids")


def _counted(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` as their text now has it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root`` and return what the last one gives."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
