"""Turn a table of documents into packed training sequences.

Each stage reads what the one before it wrote, so a run can be resumed from
any stage: low-quality documents go, then those in no known language, then
all but one of each group of near copies; the rest is packed.

Documents without text or letters are in no known language.  Without labels
every document has the same score, which is enough to stay.  Empty tables
give an empty result, and columns beyond ``doc_id``, ``text`` and ``lang``
are handed on as they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointerflow.llm import jobs, language, quality, shingle_join
from pointerflow.plans.tables import read_table
from pointerflow.sources.shared import shared_folder

# Least probability that a text is written in any of the known languages.
KNOWN_LANGUAGE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least a half, learned from the labelled ones among them."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in the languages that the table names, as far as their text tells.

    A short text that could be in several of them stays.  If the table
    names no language, all documents stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    return docs.where(language.predict(F.col("text"), model)["known"] >= KNOWN_LANGUAGE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = shingle_join.similar_groups(docs)
    return docs.join(groups.where(F.col("doc_id") == F.col("component_id")), "doc_id", "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the place of every piece of every document."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    folder = os.path.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
