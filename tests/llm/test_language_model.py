"""Language-model scores: exact counts, a proper distribution and held-out gain."""

import math
import random
from collections import Counter

import numpy as np

from opsledger.llm import lm


def test_scores_and_counts(spark):
    rnd = random.Random(4)
    tongues = [[f"{a}{b}{end}" for a in "bdfgklm" for b in "aeiou"] + short for end, short in (("ing", ["the", "of"]), ("cion", ["la", "de"]))]
    texts = [" ".join(rnd.choices(tongues[i % 2], k=600)) for i in range(300)] + [None, "", "NEW words\tonly", "é" * 3000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(4)
    model = lm.train_language_model(docs.where("doc_id % 3 > 0"))
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    assert (model.tokens, model.vocabulary) == (seen.total(), len(seen))
    rows = {r["doc_id"]: r for r in model.score(docs).collect()}
    assert len(rows) == len(texts)
    for i, ws in words.items():
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(ws), sum(w in seen for w in ws))
        assert math.isclose(rows[i]["base_score"], sum(math.log10((seen[w] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for w in ws), rel_tol=1e-9)
    held_out = [r for i, r in rows.items() if i % 3 == 0 and i < 300]
    assert sum(r["score"] for r in held_out) > 0.98 * sum(r["base_score"] for r in held_out)   # logs are negative


def test_word_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame([("a rose is a rose is a thorn",), ("ends in sing and ring",)], "text string")
    model = lm.train_language_model(docs)
    codes, shared = lm._Codes(model.shared), model.shared
    start = shared.class_of[[codes[b"a"]]]
    _, features = lm._histories([np.concatenate([start, start])])
    classes = np.arange(lm.CLASSES)
    log_class = lm._class_logs(shared, classes, np.repeat(features[1:], lm.CLASSES, axis=0)) / math.log(10)
    known = sum(10 ** (log_class[shared.class_of[i]] + shared.log_within[i]) for i in range(len(shared.head)))
    # an unknown word of each class has half a count
    unknown = sum(10 ** (log_class[c] + shared.log_within[len(shared.head) + c]) * 0.5 
                  for c in [*shared.endings.values(), lm.CLASSES - 1])
    assert math.isclose(known + unknown, 1, rel_tol=1e-4)


def test_every_position_is_learned_from(spark):
    text = " ".join(f"word{i}" for i in range(40))       # no two words have the same history
    shared = lm.train_language_model(spark.createDataFrame([(text,)], "text string")).shared
    codes = lm._Codes(shared)
    classes, features = lm._histories([shared.class_of[[codes[w] for w in lm._words(text.encode())]]])
    for weights, rows, _, _ in lm._choices(shared, shared.weights, classes, features):
        assert np.abs(weights[rows]).sum(axis=2).all()


def test_no_text_at_all(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.train_language_model(docs).score(docs).count() == 0
