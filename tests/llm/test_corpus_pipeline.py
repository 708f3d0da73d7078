"""Stages of the corpus pipeline."""

import random
from types import SimpleNamespace

import corpus_pipeline
from opsledger.llm import run


def test_every_document_predicted_toxic_goes(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, f"{i / 10}") for i in range(10)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for module in (run, corpus_pipeline):
        monkeypatch.setattr(module, "train_toxicity", lambda *_: SimpleNamespace(score=lambda text: text.cast("double")))
    clean = {r["doc_id"] for r in run.document_toxicity(spark, scratch).where("predicted = 0").collect()}
    assert {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()} == clean == {0, 1, 2}


def _prose(seed, words=80):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnoprstuvw", k=rnd.randint(3, 9))) for _ in range(words))


def test_whole_pipeline(spark, scratch):
    """Made-up documents, one kind for each stage, with columns named like those that the stages add."""
    item = " ".join(_prose(999).split()[:14])
    footer = "Subscribe to our letter"
    texts = {i: f"{_prose(i)}\n{footer}" for i in range(40)}
    texts |= {i: f"You are a stupid idiot and a worthless moron. {_prose(i, 20)}" for i in range(40, 60)}
    texts |= {60: texts[7], 61: f"{_prose(61)} {item} {_prose(62)}", 63: None, 64: "", 65: None}
    rows = [(i, text, "site", len(text or ""), "kept") for i, text in texts.items()] + [(3, texts[3], "site", 1, "kept"), (66, _prose(66), None, 1, None)]
    names = ["passages", "n_lines", "document", "__host"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, passages string") \
        .selectExpr("*", *[f"passages AS {name}" for name in names[1:]])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(40 <= i < 60)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    after = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, scratch).checkpoint()
        after[name] = {r["doc_id"]: r for r in docs.collect()}
        assert docs.columns[:len(before.columns)] == before.columns
    ids = set(texts) | {66}
    assert set(after["toxicity"]) == ids - set(range(40, 60))
    assert set(after["line_dedup"]) == set(after["toxicity"])
    assert {i: after["line_dedup"][i]["text"] for i in range(40)} == {i: _prose(i) for i in range(40)}
    assert set(after["near_duplicates"]) == {*range(40), 61, 63, 66}
    clean = after["decontamination"][61]
    assert clean["text"].split() == f"{_prose(61)} {_prose(62)}".split() and clean["n_chars"] == len(clean["text"])
    assert set(after["mixing"]) <= {*range(40), 61, 66} and after["mixing"][66]["copies"] >= 1
    assert all(r[name] == "kept" for i, r in after["mixing"].items() if i != 66 for name in names)
