"""Training corpus from raw documents: five stages, each written before the next.

``run(spark, folder)`` reads the ``documents`` table below ``folder`` and returns
the packed sequences.  Every stage takes ``(spark, docs, folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quiver.llm import decontaminate, jaccard, packing, pii, quality
from quiver.session import fresh_folder
from quiver.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that meet the quality rules of their language and source."""
    return quality.keep_good_documents(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies: those that share 80 % of their five-word shingles."""
    return jaccard.keep_one_of_each_group(docs, shingle_words=5, percent=80)


def no_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("quality rules", good_quality), ("near duplicates", no_near_copies),
          ("benchmark decontamination", no_test_items), ("personal data", masked), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    target = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
