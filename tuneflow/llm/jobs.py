"""The corpus operators applied to the tables of a folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.llm import (
    byte_dedup,
    chunk_fingerprints,
    line_dedup,
    manifest,
    minhash_join,
    mixing,
    packing,
    passage_dedup,
    quality_rules,
    sharding,
    simhash,
    tokens,
    url_filter,
    whitening,
)
from tuneflow.llm.documents import text_key
from tuneflow.session import materialise
from tuneflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))
WORDS = "[^\\x20\\x09-\\x0D]+"


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk fingerprints of every document, of an edited version of it, and their likeness."""
    return chunk_fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def drop_copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in 50-word passages that an earlier one has, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passage_dedup.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 40 shards that all have the mixture of the corpus."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
        .alias("size"), text_key().alias("text_crc32"))
    return sharding.interleaved_shards(docs, F.struct("doc_id", "text_crc32"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of a document in sequences of 4096 tokens.

    The tokenizer is the file ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return packed(read_table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialise(tokens.token_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_TEXT),
                         "pieces")
    return packing.pack(pieces, F.struct("doc_id", "piece", "ids_crc32"), SEQUENCE_TOKENS)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count().alias("size"), text_key().alias("key"))
    # Stored, because every step of the mix reads the sizes and counting words is what costs.
    mixed = mixing.mix_sources(materialise(docs, "sizes"), F.struct("doc_id", "key"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def word_count():
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS)).cast("long")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by its looks."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group it belongs to, at 4 or fewer differing bits."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs, shingle=4, max_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    facts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, facts=facts)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *facts, failed.alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"))


def drop_copied_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those in 100-byte strings that occur before, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_dedup.drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat, three or more in a row, from earlier ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def certify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a manifest of the table, and whether a changed copy passes it.

    In about one document of seven the copy has another ``n_chars``; its proof
    must fail, and all others must hold.
    """
    docs = read_table(spark, folder, "documents")

    def digest(n_chars: Column) -> Column:
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars,
                                    F.col("text")])

    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("digest"), F.when(
        changed, digest(F.col("n_chars") + 1)).alias("changed"))
    proved = manifest.with_proofs(leaves, F.col("lang"), F.col("doc_id"), F.col("digest"),
                                  ["doc_id", "changed"])
    folded = manifest.folded(F.coalesce("changed", "leaf"), F.col("path"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, with figures on the fit."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    whitened, fitted = whitening.whiten(vectors, "embedding", components=16)
    explained = fitted.explained.tolist() if fitted else []
    return whitened.select(
        "vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(explained).cast("array<double>"), "at").alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share four fifths of their 4-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return minhash_join.near_duplicates(docs, shingle=4, percent=80).select(
        "doc_id", "n_shingles", "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"))
