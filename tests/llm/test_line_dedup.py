"""Boilerplate lines against a plain count."""

from collections import Counter, defaultdict

from opsledger.llm.line_dedup import drop_boilerplate_lines


def test_lines_drop_by_their_share_on_the_site(spark):
    rows = [(i, ["a", "b", None][i % 3], f"menu\nline {i}\n\n" + ("rare\n" if i % 30 == 0 else "") + ("footer " if i % 3 == 0 else f"end {i}") + "\nmenu", "x")
            for i in range(90)]
    rows += [(90, "a", None, "x"), (91, "a", "", "x"), (92, "tiny", "menu\nmenu", "x"), (93, "b", "menu", "x"), (93, "b", "menu", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, host string")
    pages, seen = Counter(r[1] for r in rows), defaultdict(Counter)
    for _, host, text, _ in rows:
        seen[host].update({x.strip(" ") for x in (text or "").split("\n")} - {""})
    bad = {h: {x for x, n in c.items() if n >= 5 and n > 0.2 * pages[h]} for h, c in seen.items()}
    assert bad["a"] == {"menu", "footer"} and not bad["tiny"]
    expected = Counter()
    for i, host, text, extra in rows:
        lines = None if text is None else text.split("\n")
        kept = None if text is None else [x for x in lines if x.strip(" ") not in bad[host]]
        expected[i, host, None if text is None else "\n".join(kept), extra, len(lines or []), len(lines or []) - len(kept or [])] += 1
    got = drop_boilerplate_lines(docs, ratio=0.2, min_pages=5)
    assert Counter(map(tuple, got.collect())) == expected
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_repeated_passages_drop_from_a_small_share_on(spark):
    passage, twice, copied = (" ".join(f"{name}{i}" for i in range(51)) for name in ("often", "twice", "copied"))
    rows = [(i, "a", f"own {i}\nshort notice" * (i < 4) + f"\n{passage}" * (i < 3) + f"\n{twice}" * (i < 2)) for i in range(200)]
    rows += [(i, "a", f"one page\n{copied}") for i in range(200, 204)]
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    kept = [i for i in range(3) if passage in got[i]]
    assert len(kept) == 1       # the passage itself isn't lost
    assert got == {i: text if i in kept else text.replace(f"\n{passage}", "") for i, _, text in rows}


def test_one_near_copy_keeps_all_its_passages(spark):
    long = lambda name: " ".join(f"{name}{i}" for i in range(60))
    copies = {i: f"note {i}\n{long('one')}\n{long('two')}" for i in range(5)}
    rows = [(i, "a", text) for i, text in copies.items()] + [(i, "a", f"page {i}") for i in range(10, 99)]
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert sorted(got[i] == text for i, text in copies.items()) == [False] * 4 + [True]
