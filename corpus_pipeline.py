"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last return
the columns of ``docs``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import language, packing, quality, repeated_lines, similar_texts
from searchlens.session import materialize
from searchlens.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and ones that fit two languages alike.

    The languages are learned from the documents' own labels; without any
    label there is nothing to tell apart, and all documents stay."""
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model, into="found language")
    return found.where(~F.col("found language.ambiguous")).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are probably bad."""
    judged = quality.judge(quality.measure(docs, into="text measures"), "text measures",
                           into="chance of good")
    good = ~quality.fails_base(F.col("text measures")) & (F.col("chance of good") >= 0.5)
    return judged.where(good).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that stand earlier in the corpus."""
    left = repeated_lines.remove_lines(docs, repeated_lines.find_repeated_lines(docs))
    return left.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id."""
    classes = similar_texts.similar_classes(docs)
    others = materialize(classes.where("doc_id <> class_id").select("doc_id").distinct(), "others")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks)


STAGES = [
    ("language", keep_identified),
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
