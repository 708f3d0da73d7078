"""Credentials in texts: long tokens, sorted out by a random forest.

Any long token of letters and digits may be a credential, and most are not; so may any
value assigned to a credential's name, whatever its length and characters. A forest
trained from labelled findings tells them apart by their length, changes between letters
and digits, how much of them common words cover, the path they come from and the words
around them. Everything here is DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import SPACES

TOKEN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
NAMES = r"(?i)(token|secret|passw|passwd|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i)))"
SETS = NAMES + r"""[\w.\-]*["'\]]*\s*(?:=>|[:=]{1,2})\s*\(?"""       # a credential's name and the sign after it
# In quotes, or up to white space, a quote, closing separators or the next name with a value.
VALUE = r"""((?<=")[^"]+(?=")|(?<=')[^']+(?=')|(?:(?![;,&]+(?:[\w.\-"']+[:=]|$))[^\s"'])+)"""
SAMPLES = r"(?i)(test|example|sample|mock|fixture|demo|docs?/)"
FEATURES = ["length", "changes", "digits", "upper", "covered", "sample_path", "assigned", "named"]


def common_words(docs: DataFrame, text_col: str = "text", size: int = 200) -> list[str]:
    """The ``size`` most frequent words of three to eight letters, counted over all texts."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col)), SPACES)).alias("w")).where(F.col("w").rlike("^[a-z]{3,8}$"))
    return [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]


def credential_findings(docs: DataFrame, dictionary: list[str], id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every long token and every value of a credential's name, with the features that the forest looks at.

    One row for each: the id, ``word_no`` (place among the text's words, from 0), ``candidate``,
    the word before it and the one before that, and ``FEATURES``. A word may hold several, as
    in ``first_service_key=...;other=...``. A quoted value with blanks counts at its first
    word, its blanks as single ones. Null texts have none.
    """
    words = docs.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.split(F.col(text_col), SPACES).alias("words"),
                        F.col(text_col).rlike(NAMES).alias("named_text"))
    long = F.filter(F.transform("words", lambda w, i: F.when(F.length(w) >= 16, i)), lambda i: i.isNotNull())
    names = F.filter(F.transform("words", lambda w, i: F.when(w.rlike(NAMES), i)), lambda i: i.isNotNull())
    # the value stands in the word of the name or in one of the next two, as in "name = value"
    after = F.filter(F.flatten(F.transform(names, lambda i: F.array(i, i + 1, i + 2))), lambda i: i < F.size("words"))
    places = F.when(F.col("named_text"), F.array_distinct(F.concat(long, after))).otherwise(long)
    found = words.select("id", "path", "words", F.explode(places).alias("word_no")).select(
        "id", "path", "word_no",
        F.coalesce(F.get("words", F.col("word_no") - 1), F.lit("")).alias("before"),
        F.coalesce(F.get("words", F.col("word_no") - 2), F.lit("")).alias("before_that"),
        F.get("words", F.col("word_no")).alias("word"), "words")
    # the name before the word, if the word is or begins with its value
    lead = F.regexp_extract(F.concat_ws(" ", "before_that", "before"), NAMES + r"""[\w.\-]*["'\]]*\s*(?:=>|[:=]{1,2})?$""", 0)
    line = F.concat_ws(" ", lead, "word")
    opened = F.regexp_extract(line, SETS + r"""(["'][^"']*)$""", 2)
    rest = F.array_join(F.slice("words", F.col("word_no") + 2, F.size("words")), " ")
    closing = F.when(opened != "", F.regexp_extract(F.concat_ws(" ", opened, rest), r"""^(?:"[^"]*"|'[^']*')""", 0)).otherwise("")
    whole = F.when(closing != "", F.concat(line, F.expr("substring(closing, length(opened) + 1)"))).otherwise(line)
    found = found.withColumn("opened", opened).withColumn("closing", closing) \
        .withColumn("values", F.regexp_extract_all(whole, F.lit(SETS + """["']?""" + VALUE), F.lit(2))) \
        .withColumn("candidate", F.explode(F.array_distinct(F.concat(F.regexp_extract_all("word", F.lit(f"({TOKEN})"), F.lit(1)), "values"))))
    is_value = F.array_contains("values", F.col("candidate"))
    token, size = F.col("candidate"), F.length("candidate")
    rest = F.regexp_replace(F.lower(token), "|".join(dictionary), "") if dictionary else token
    near = F.concat_ws(" ", "before_that", "before", F.expr("substring_index(word, candidate, 1)"))
    features = {"length": size, "changes": (F.size(F.regexp_extract_all(token, F.lit("([0-9]+|[A-Za-z]+)"), F.lit(1))) - 1) / size,
                "digits": F.length(F.regexp_replace(token, "[^0-9]", "")) / size, "upper": F.length(F.regexp_replace(token, "[^A-Z]", "")) / size,
                "covered": (size - F.length(rest)) / size, "sample_path": F.coalesce(F.col("path").rlike(SAMPLES), F.lit(False)),
                "assigned": is_value | near.rlike(r"[=:][\s\"'(]*$"), "named": is_value | near.rlike(NAMES)}
    return found.select(F.col("id").alias(id_col), "word_no", "candidate", "before", "before_that", *[v.cast("double").alias(k) for k, v in features.items()])


def _vectors(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings)


def train_secret_filter(findings: DataFrame, label: Column, max_findings: int = 20_000, seed: int = 42) -> RandomForestClassificationModel | None:
    """Fit the forest on findings labelled true or false; null labels are left out.

    About ``max_findings`` of each label take part, drawn by a seeded hash. Without both
    labels there is nothing to learn and the result is null.
    """
    labelled = findings.withColumn("label", label.cast("double")).where("label is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, max_findings / sizes[1.0])).otherwise(min(1.0, max_findings / sizes[0.0]))
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "candidate", "word_no"), F.lit(1 << 20)) < share * (1 << 20))
    return RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed, maxBins=32).fit(_vectors(drawn.select("label", *FEATURES)))


def keep_secrets(findings: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """``findings`` that the forest takes for credentials with a ``probability`` of ``least`` or more.

    Without a forest all findings stay, with a null probability.
    """
    if forest is None:
        return findings.withColumn("probability", F.lit(None).cast("double"))
    return forest.transform(_vectors(findings)).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1))) \
        .drop("features", "rawPrediction", "prediction").where(F.col("probability") >= least)
