"""From raw documents to token ids: the corpus operators in their usual order.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the
stage before it kept.  ``run`` writes every stage's result as Parquet in the
session's shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, decontaminate, pii, quality, simhash
from vitrine.session import checkpoint_dir
from vitrine.sources.tables import read_table


def _recount(docs: DataFrame) -> DataFrame:
    """Bring the length column in line with the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole."""
    return _recount(quality.keep_clean(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents contaminated by benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recount(pii.redact(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each remaining document, and the text decoded from them."""
    return bpe.encode(docs, decoded=True)


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
