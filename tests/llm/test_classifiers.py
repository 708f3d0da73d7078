"""Operators that learn: accuracy on rows they did not see, and odd rows. All texts are made up."""

import random
import time

from pyspark.sql import functions as F

from opsledger.llm import run
from opsledger.llm.langid import page_languages, train_words, visible_text
from opsledger.llm.secrets import FEATURES, common_words, credential_findings, keep_secrets, train_secret_filter
from opsledger.llm.toxicity import (AIMED, END, FOLLOWED, NEGATED, NEGATION, REPORT, REPORTED, TARGET, _clause_weight, _Codes, compose,
                                    mark, train_toxicity)

CLEAN = "the quick reader finds a long story about rivers and trees near old towns".split()


def test_clause_grammar_weighs_context():
    codes = _Codes({"idiot": 4.0})
    weigh = lambda clause: _clause_weight(codes.of(clause).tolist())
    assert 0 < weigh("what an idiot") < 4.0 == weigh("you are an idiot") == weigh("idiot that you are")
    assert weigh("you are not idiotic") < 4.0 and weigh("critics wrote what an idiot") < weigh("what an idiot")
    assert weigh("we will kill him") > 0 == weigh("we kill time") == weigh("")
    assert weigh("you,idiot") == weigh("you idiot") == weigh("you/_idiot") == 4.0
    assert codes.of("a,b. c\nd!").tolist() == [0, END, 0, END, END]


def test_composed_transducers_match_running_one_after_another():
    rnd = random.Random(2)
    machines = [mark(TARGET, AIMED, 2), mark(NEGATION, NEGATED, 3), mark(REPORT, REPORTED), mark(AIMED, FOLLOWED, 1)]
    for _ in range(30):
        first, second, third = rnd.choices(machines, k=3)
        text = [rnd.choice([0, 0, TARGET, NEGATION, REPORT, TARGET | REPORT]) for _ in range(rnd.randrange(15))]
        assert compose(compose(first, second), third).run(text) == third.run(second.run(first.run(text)))
    assert mark(TARGET, AIMED, 2).run([0, TARGET, 0, 0, 0]) == [0, TARGET, AIMED, AIMED, 0]


def test_toxicity_on_unseen_documents(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        words = rnd.choices(CLEAN, k=rnd.choice([8, 60, 300]))
        toxic = i % 6 == 0
        for _ in range(max(2, len(words) // 20) if toxic else 0):
            words[rnd.randrange(len(words))] = rnd.choice(["Grumbolt,", "grumbolty", "snarfen", "snarf!"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x"), (None, "the", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(901, None), (1, 0), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    got = {r[0]: r[1] for r in docs.select("doc_id", model.score(F.col("text"))).collect()}
    unseen = [(got[i] >= 0.5, bool(y)) for i, _, y in rows if i % 4 == 0]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert got[900] == got[901] < 0.3
    nothing = train_toxicity(docs, labels.limit(0))
    assert {r[0] for r in docs.select(nothing.score(F.col("text"))).collect()} == {0.5}


def test_visible_text():
    assert visible_text("a<b>c<!-- > <i> -->d<SCRIPT x>e</b></script >f< g").split() == ["a", "c", "d", "f", "<", "g"]
    assert visible_text("<style>a</styles><p>b").split() == ["a", "b"] and visible_text("") == ""
    start = time.monotonic()
    assert len(visible_text("<script>x" * 100_000 + "<!--y" * 100_000 + "<" * 500_000)) > 600_000
    assert time.monotonic() - start < 5


def test_language_evidence_is_joined(spark):
    rnd = random.Random(3)
    tongues = {"en": CLEAN, "de": "der die das und ein alter baum am fluss nahe stadt".split()}
    docs = spark.createDataFrame([(" ".join(rnd.choices(w, k=40)), k) for k, w in tongues.items() for _ in range(50)] + [(None, "en"), ("x", None)], "text string, lang string")
    rows = []
    for i in range(200):
        lang = "de" if i % 4 == 0 else "en"
        said = "en" if i % 20 == 0 else lang     # some markup is wrong
        words = " ".join(rnd.choices(tongues[lang], k=30)) if i >= 20 else ""
        rows.append((i, f"https://{'berlin' if lang == 'de' else 'london'}.example.org/a", f"<html lang='{said}'><script>the the</script><p>{words}</p>", lang))
    rows += [(500, None, None, None), (501, "not a url", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, language string")
    model = train_words(docs)
    got = {r["page_id"]: r for r in page_languages(pages, model).collect()}
    assert len(got) == len(rows) and all(0 <= r["probability"] <= 1 for r in got.values())
    # words decide against wrong markup; without words, host and markup decide
    assert all(got[i]["language"] == lang for i, _, _, lang in rows[:200] if i >= 20 or i % 20)
    assert got[500]["declared"] is None and got[500]["language"] == "en"
    assert page_languages(pages, train_words(docs.limit(0))).where("language is null").count() == len(rows)
    assert page_languages(pages.limit(0), model).count() == 0


def test_forest_keeps_credentials(spark):
    rnd = random.Random(9)
    key = lambda n: "".join(rnd.choices("0123456789abcdef", k=n))
    rows = []
    for i in range(300):
        text = " ".join(rnd.choices(CLEAN, k=20)) + " " + "".join(rnd.choices(CLEAN, k=6)) + f" sha {key(40)} of file"
        rows.append((i, text + (f' api_key = "{key(32)}"' if i % 3 == 0 else ""), "src", "x"))
    docs = spark.createDataFrame([*rows, (900, None, None, "x"), (901, "", None, "x")], "doc_id long, text string, source string, candidate string")
    findings = credential_findings(docs, common_words(docs, size=12))
    known = F.col("doc_id") % 2 == 0
    forest = train_secret_filter(findings, F.when(known, F.col("before") == "="))
    kept = keep_secrets(findings.where(~known), forest).collect()
    assert sorted(r["doc_id"] for r in kept) == [i for i in range(300) if i % 3 == 0 and i % 2]
    assert set(FEATURES) <= set(findings.columns) and findings.where("doc_id >= 900").count() == 0
    assert keep_secrets(findings, train_secret_filter(findings, F.lit(None))).count() == findings.count()


def test_credentials_within_one_word(spark):
    # Made-up values, none of them a real credential.
    docs = spark.createDataFrame([(1, 'run FIRST_SERVICE_SECRET=0a1b2c3d4e5f6a7b8c9d;token:"ffeeddccbbaa99887766" now', "x")], "doc_id long, text string, source string")
    found = {r["candidate"]: r for r in credential_findings(docs, []).collect()}
    assert set(found) == {"FIRST_SERVICE_SECRET=", "0a1b2c3d4e5f6a7b8c9d", "ffeeddccbbaa99887766"}
    assert [found[c]["assigned"] for c in ("FIRST_SERVICE_SECRET=", "0a1b2c3d4e5f6a7b8c9d", "ffeeddccbbaa99887766")] == [0, 1, 1]
    assert found["0a1b2c3d4e5f6a7b8c9d"]["named"] == 1


def test_values_of_credential_names_whatever_their_form(spark):
    # Made-up values, none of them a real credential.
    texts = ["password = p4$s!w.rd now", "so PASSWD=a!b2;user=me", 'the "db_password": "k#9" end', "pwd: 'four plain words 7' end", "api_key =x.y1, then", "a short! value = x.y1"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = sorted((r["doc_id"], r["candidate"], r["named"], r["assigned"]) for r in credential_findings(docs, []).collect())
    assert found == [(i, v, 1, 1) for i, v in enumerate(["p4$s!w.rd", "a!b2", "k#9", "four plain words 7", "x.y1"])]


def test_short_passwords_are_kept(spark, scratch):
    # Made-up values, none of them a real credential.
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices(CLEAN, k=9)) + " " + "".join(rnd.choices(CLEAN, k=5)) + (f" token={rnd.getrandbits(160):040x}" if i % 2 else "") for i in range(80)]
    docs = [*enumerate(texts), (90, "password = p4$s!w.rd"), (91, "password: open!sesame"), (92, "author: someone")]
    spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    assert {r["doc_id"] for r in run.document_secrets(spark, scratch).collect()} == {*range(1, 80, 2), 90, 91}
