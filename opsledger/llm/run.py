"""The corpus operators over a folder of tables, with their usual parameters.

Every function takes ``(spark, folder)``; the folder holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet tables named ``<table>.parquet``. Texts are never
cut, and every row of the table gets its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.centroids import cluster_vectors
from opsledger.llm.common import checkpointed, word_count
from opsledger.llm.decontaminate import benchmark_passages
from opsledger.llm.langid import page_languages, train_words
from opsledger.llm.line_dedup import drop_boilerplate_lines
from opsledger.llm.lm import train_language_model
from opsledger.llm.minhash import add_fingerprint, fingerprint_text, likeness, with_next
from opsledger.llm.mixing import mix_sources
from opsledger.llm.pii import KINDS, personal_data, spans_text, train_pii_model
from opsledger.llm.secrets import common_words, credential_findings, keep_secrets, train_secret_filter
from opsledger.llm.simhash import near_duplicates
from opsledger.llm.toxicity import train_toxicity
from opsledger.llm.warc import merge_captures, read_archives, write_archives
from opsledger.session import run_dir

TOXIC_FROM = 0.3
MIX_WEIGHTS = (1, 2, 3)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a row is in the fold kept from training; rows are dealt by the CRC32 of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn toxicity from: all but the quarter held out for measuring."""
    return _table(spark, folder, "labels").where(~_held_out(4, 2))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprints of four-word shingles, linked at four bits or fewer."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training."""
    docs = _table(spark, folder, "documents")
    model = train_toxicity(docs, training_labels(spark, folder))
    return docs.select("doc_id", _held_out(4, 2).alias("held_out"), model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items, and the items found."""
    found = benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), (F.col("passages.n_hit") > 0).alias("contaminated"),
        F.col("passages.spans").alias("removal_spans"))


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines on over a twentieth of its source's documents, and without passages repeated there."""
    return drop_boilerplate_lines(_table(spark, folder, "documents"), ratio=0.05)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from every document, with sources weighted 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, word_count(F.col("text")), F.array("source"), MIX_WEIGHTS) \
        .select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprint of every document and of an edited copy, with their likeness.

    The copy ends in the beginning of the next document instead of its own last quarter,
    which shows how the likeness follows an edit; the next document's own likeness shows
    unrelated texts.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = add_fingerprint(docs.withColumn("text_hash", F.xxhash64("text")), "text", "own")
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = with_next(own, "doc_id", "text_hash", ["text", "own"], blocks).withColumn("n_chars", F.length("text").cast("long"))
    tail = F.floor(F.col("n_chars") / 4).cast("int")
    edited = pairs.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - tail),
                                                 F.substring("next_text", F.lit(1), tail))).drop("text", "next_text")
    both = add_fingerprint(edited, "edited", "changed")
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint_text(F.col("own")).alias("fingerprint"), fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def document_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _held_out(5, 1).alias("held_out"))
    model = train_language_model(docs.where(~F.col("held_out")))
    return model.score(docs).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                    "base_score", "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and spans, with those that the CRF adds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), train_pii_model(docs)).alias("found"))
    kinds = F.col("found.base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("found.base")), 256).alias("base_sha256"),
                        spans_text(F.concat("found.base", "found.added")).alias("spans"), F.size("found.added").cast("long").alias("n_added"))


def page_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with words learned from documents of known language."""
    return page_languages(_table(spark, folder, "pages"), train_words(_table(spark, folder, "documents")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents, by place and checksum rather than in clear.

    The findings to learn from are labelled by form: a value with letters and digits that is
    assigned to a credential's name is one, any other token of letters alone or digits alone
    is not; other findings are left for the forest to judge.
    """
    docs = _table(spark, folder, "documents")
    findings = checkpointed(credential_findings(docs, common_words(docs)))      # read by the count, the forest and the result
    value, mixed = (F.col("named") == 1) & (F.col("assigned") == 1), (F.col("digits") > 0) & (F.col("digits") < 1)
    forest = train_secret_filter(findings, F.when(value & mixed, 1).when(~value & ~mixed, 0))
    return keep_secrets(findings, forest).select("doc_id", "word_no", F.length("candidate").alias("length"),
                                                 F.sha2("candidate", 256).alias("secret_sha256"), "probability")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, equal ones once, and list every capture from the merged index of the archives."""
    path = run_dir(spark, "web_archives")
    write_archives(_table(spark, folder, "pages"), path)
    index = merge_captures(read_archives(spark, path, payloads=False))
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "start", "length")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding among 40 centroids."""
    return cluster_vectors(_table(spark, folder, "embeddings"), clusters=40, rounds=5, seed=2)
