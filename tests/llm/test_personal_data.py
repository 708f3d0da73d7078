"""Pattern spans against plain regular expressions, and what the CRF adds. All data is made up."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from opsledger.llm.pii import LABELS, N_FEATURES, _added, _graph, _luhn, pattern_spans, personal_data, spans_text, train_pii_model


def plain_spans(text):
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [(2, *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
            if 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(d)]
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_match_plain_expressions():
    rnd = random.Random(6)
    parts = ["a@b.cd", "@", "_x@y-1.z", ".", "1.2.3.4", "256.1.1.1", "010.0.0.1.5", "4111 1111 1111 1111", "79927398713", "+49 (30) 123-4567", "+1", " ", "é", "-", "9", "\n"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(9)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("x" * 300_000 + "@") == [] and pattern_spans("7" * 300_000) == []


def test_repeated_numbers_are_found_without_their_prefix(spark):
    rnd = random.Random(8)
    texts = []
    for i in range(400):
        area, line, year = rnd.randrange(200, 999), f"555-{rnd.randrange(10**4):04}", rnd.randrange(1900, 2030)
        texts.append(f"call +1 ({area}) {line} now. In {year} we wrote {rnd.randrange(90)} pages, see x{i}@mail.example . Later dial ({area}) {line} again")
    texts += [None, "", "no digits"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", personal_data(F.col("text"), train_pii_model(docs)).alias("f")).select(
        "doc_id", "f.*", spans_text(F.concat("f.base", "f.added")).alias("spans")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert [tuple(s) for s in r["base"]] == plain_spans(text or "")
        again = [text[s["start"]:s["end"]] for s in r["added"]]
        assert again == ([text[text.rindex("("):text.index(" again")]] if r["doc_id"] < 400 else [])
    assert not rows[-1]["spans"]
    assert not np.any(train_pii_model(docs.where("doc_id > 400")))


def test_every_repeat_is_found_as_surely_as_the_first():
    weights = np.zeros((N_FEATURES + LABELS, LABELS))           # words alone tell nothing
    text = "dial +1-212-555-1234 now" + "".join(f" or page{i}x 212-555-1234 then 77 words" for i in range(10)) + " and 212-555-1234 +1-212-555-1234"
    found = [text[start:end] for kind, start, end in _added(text, pattern_spans(text), weights) if kind == 3]
    assert found == ["212-555-1234"] * 11


def test_long_words_take_linear_time():
    start = time.monotonic()
    text = "1 " + "x" * 1_000_000 + " 2" + " y" * 100_000
    assert len(_graph(text, []).spans) == 2 and time.monotonic() - start < 5
