"""Corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointerflow.llm import (
    byte_bpe, centroids, embedding_links, fingerprints, language, licences, merkle, mixing, packing, quality,
    shingle_join, token_counts, url_rules,
)
from pointerflow.llm.sampling import held_out
from pointerflow.plans.tables import read_table
from pointerflow.sources.shared import keep

TOKENIZER_DIR = "TOKENIZER_DIR"
TOKEN_LIMIT = 4096

SITE_RULES = (
    url_rules.site_rule(url_rules.ALLOW, "com/"),
    url_rules.site_rule(url_rules.BLOCK, "example.com/en/"),
    url_rules.site_rule(url_rules.ALLOW, "www.example.com/en/"),
    url_rules.site_rule(url_rules.BLOCK, "net/es/"),
    url_rules.site_rule(url_rules.BLOCK, "net/fr/"),
)


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is known.

    A null text, or one without letters, has language ``und``.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    apart = held_out("doc_id", 4, 2)
    model = language.fit(documents.where(~apart))
    return documents.select("doc_id", apart.alias("held_out"), language.predict(F.col("text"), model).alias("_found")) \
        .select("doc_id", "held_out", "_found.*")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    documents = read_table(spark, data_dir, "documents")
    tokens = token_counts.count_tokens(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                            tokens.alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    apart = held_out("doc_id", 3, 1)
    model = quality.fit(documents, labels.where(~apart))
    return documents.select("doc_id", apart.alias("held_out"), quality.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens, and of the text they decode to."""
    path = vocabulary("byte_bpe_50k.json")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
    return encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), path).alias("decoded")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4,096 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"))


def pack_texts(documents: DataFrame) -> DataFrame:
    """Pack the texts of ``documents`` (doc_id, text), each followed by the id 2."""
    ids = packing.document_ids(F.col("text"), vocabulary("word_bpe_49k.json"), end_id=2)
    pieces = keep(documents.select("doc_id", F.inline(packing.cut(ids))))
    groups = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packing.pack(pieces, groups).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document is, or that its paragraphs and lines name."""
    return licences.scan(read_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every web page by its URL: site rules first, then general patterns."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = [*SITE_RULES, *url_rules.GENERAL_RULES]
    index = url_rules.index_rules(rules, url_rules.token_counts(pages, rules))
    return pages.select("page_id", url_rules.verdicts(F.col("url"), index).alias("_found")).select("page_id", "_found.*")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, how like it is to an edited copy and to the next document, and how much the copy kept.

    The edited copy ends with the beginning of the next document, in
    descending order of ids, in place of the document's second half.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sketched = fingerprints.with_sketch(documents, "text", "sketch")
    paired = fingerprints.with_next(sketched, "doc_id", ["text", "sketch"], groups)
    n_chars = F.length("text")
    changed = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - changed),
                      F.substring(F.col("next_text"), F.lit(1), changed))
    compared = fingerprints.with_sketch(paired.withColumn("edited", edited), "edited", "edited_sketch")
    return compared.select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("sketch")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        fingerprints.containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_in_edited"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label whose cosine is at least 0.93, and the groups they form."""
    return embedding_links.link(read_table(spark, data_dir, "embeddings"), 0.93)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return shingle_join.similar_groups(read_table(spark, data_dir, "documents"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document against the manifest of the table, and whether it shows a tampered text.

    Documents are partitioned by language.  The text of every third one, by
    the CRC-32 of its id, is put in lower-case letters after the manifest was
    made.
    """
    documents = read_table(spark, data_dir, "documents")
    tampered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = documents.select("doc_id", "lang", merkle.leaf("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), F.when(
        held_out("doc_id", 3, 0), merkle.leaf("doc_id", "source", "lang", "n_chars", tampered)).alias("tampered_leaf"))
    proven = merkle.prove(leaves, "lang", ["doc_id"], "leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.digest(siblings).alias("proof_sha256"),
        merkle.fold(F.coalesce("tampered_leaf", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and what it should take from its source."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.words(F.col("text")).alias("size"))
    document = ["doc_id", "source", "size", "source_size", "target", "number"]
    return mixing.mix(keep(documents)).groupBy(*document) \
        .agg(F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("length"))), F.lit(0)).alias("taken")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding with 64 finite components, among eight that ten rounds of refinement find."""
    vectors = centroids.whole_numbers(read_table(spark, data_dir, "embeddings"), 64, 1024)
    starts = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, points = centroids.cluster(vectors, starts, 8, 10)
    found = keep(found)
    digests = [(n, hashlib.sha256(",".join(map(str, p)).encode()).hexdigest()) for n, p in enumerate(points.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")) \
        .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())) \
        .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # One row per centroid.
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
