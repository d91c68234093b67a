"""Corpus jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import (archive, collocations, hosts, language, neighbours, packing, pieces,
                            quality, repeated_lines, similar_texts, token_links, word_merges)
from searchlens.session import materialize, work_dir
from searchlens.sources.tables import read_table

#: Quarter of the documents, by id, on which language identification is tested.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents
    outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.expr(HELD_OUT))
    model = language.fit(docs.where("NOT held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"),
                        F.col("language.ambiguous").alias("ambiguous"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base checks, its
    probability of being good, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality.judge(quality.measure(docs).drop("text"))
    m = F.col("measures")
    return judged.select(
        "doc_id", *[m[name].alias(name) for name in quality.COUNTS],
        quality.fails_base(m).alias("base_failed"),
        (~quality.fails_base(m) & (F.col("quality") >= 0.5)).alias("kept"), "quality")

ADDRESS_RULES = [
    hosts.Rule("allow", "org", "/"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
]


#: The vocabulary's special token, which its file of ranks leaves out.
END_OF_TEXT = {"<|endoftext|>": 50256}


def _tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a web archive, read it back, and tell each record's
    payload and whether it repeats another's."""
    pages = read_table(spark, data_dir, "pages")
    path = archive.write_archive(pages, work_dir(spark, "web-archive"))
    return archive.read_archive(spark, path).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 1024 tokens,
    with a checksum of each piece's ids."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack(docs, _tokenizer("byte_bpe_50k.tiktoken"), special=END_OF_TEXT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text they
    decode to."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode_texts(docs, _tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "n_corrected")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document is in."""
    docs = read_table(spark, data_dir, "documents")
    return similar_texts.similar_classes(docs)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def judge_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address, by rule or by its host's links."""
    return hosts.judge_pages(read_table(spark, data_dir, "pages"), ADDRESS_RULES)


def find_repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that repeats an earlier line of the corpus,
    exactly or with up to two edits, and where that line stands."""
    found = repeated_lines.find_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("like_key", "like_doc_id")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def encode_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's ids in a vocabulary of lower-case words, and
    of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    encoded = word_merges.encode_texts(docs, _tokenizer("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document fit together, with a checksum
    of their groups, and how usual the links between them are."""
    docs = read_table(spark, data_dir, "documents")
    aligned = token_links.align_texts(docs, _tokenizer("byte_bpe_50k.json"),
                                      _tokenizer("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_links.rate_links(materialize(
        aligned.withColumn("groups_sha256", groups).drop("groups"), "aligned"))
