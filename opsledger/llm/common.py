"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.session import ensure_checkpoint_dir

SPACES = r"[ \x09-\x0D]+"


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches() -> None:
    """Let at most 500 texts travel to Python at once, where the session has Spark's default of 10,000.

    A batch is held by the JVM and by Python at the same time, and texts can be long.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "500")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later reads neither
    recompute it nor depend on the executors that made it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null and blank texts have none."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))      # trimmed first: a pattern tied to the end would try every space
    return F.when(F.coalesce(F.length(inner), F.lit(0)) == 0, 0).otherwise(F.size(F.split(inner, SPACES))).cast("long")
