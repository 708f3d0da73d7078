"""Clean and mix a document corpus for language-model training.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, folder)`` that
works on everything its predecessor kept and returns documents again; the last one adds
how often the mix takes each document. ``run`` applies them to the ``documents`` table of a
folder and stores every stage's result in the shared work folder, so a lost executor or a
later stage never repeats an earlier one.

Documents without text or with an empty one pass the first two stages and count as copies of each
other in the third; the mix leaves out what has no words. Repeated rows are copies too. Columns
other than ``doc_id``, ``source`` and ``text`` are kept as they are, apart from ``n_chars``, the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.common import word_count
from opsledger.llm.decontaminate import benchmark_passages, without_spans
from opsledger.llm.line_dedup import drop_boilerplate_lines
from opsledger.llm.mixing import mix_sources
from opsledger.llm.run import MIX_WEIGHTS, TOXIC_FROM, training_labels
from opsledger.llm.simhash import drop_near_duplicates
from opsledger.llm.toxicity import train_toxicity
from opsledger.session import run_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but text and source in one, so that none clashes with what a stage adds."""
    return docs.select("text", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(found: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from its packed form, with another text and, if there is such a column, its length."""
    out = found.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
    if "n_chars" not in docs.columns:
        return out
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the clause grammar doesn't score as toxic."""
    model = train_toxicity(docs, training_labels(spark, folder))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a twentieth of their source's documents repeat, and without passages repeated there."""
    return _unpacked(drop_boilerplate_lines(_packed(docs), ratio=0.05), docs, F.col("text"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that benchmark items share with them."""
    found = benchmark_passages(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)
    return _unpacked(found, docs, without_spans(F.col("text"), F.col("passages.spans")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is repeated."""
    mixed = mix_sources(docs, word_count(F.col("text")), F.array("source"), MIX_WEIGHTS)
    return mixed.where("taken > 0").withColumn("copies", (F.col("taken") / F.col("size")).cast("int"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_site_boilerplate),
    ("near_duplicates", drop_copies),
    ("decontamination", cut_benchmarks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the mixed corpus."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
