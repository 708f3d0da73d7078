"""Personal data in texts: exact patterns, and a skip-chain CRF that adds what they miss.

Patterns find e-mail addresses, IPv4 addresses, card and phone numbers in their usual
form. The conditional random field then labels every word with a digit or an at sign.
Besides its neighbours, a word is tied to all words with the same letters and digits, or
the same last digits, however far away. They share one node, so that evidence doesn't fade from
one repeat to the next, and message passing over these ties makes a document's labels
consistent: a phone number given once in full is also found where it stands without its
country code. What the patterns found is fixed evidence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import short_batches

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1            # the last means none of them
NONE = len(KINDS)
SURE = 0.8                         # probability from which a word is added
ROUNDS = 10                        # of message passing
CONSISTENCY = 4.0                  # log odds for equal labels at both ends of a distant tie
LAST_DIGITS = 7                    # numbers that end in these same digits are taken for one
FOUND = "struct<base:array<struct<kind:int,start:int,end:int>>,added:array<struct<kind:int,start:int,end:int>>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")      # tried once a word
_CORE = re.compile(r"[+(]?\w(?:.*\w)?", re.DOTALL)

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """From each at sign back over the local part and on over the domain, so long words cost no retries."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            out.append((0, start, done))
        at = text.find("@", at + 1)
    return out


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` in characters, by kind, then start. Within a kind spans don't overlap."""
    out = _emails(text)
    out += [(1, m.start(), m.end()) for m in _IP.finditer(text)
            if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, m.start(), m.end()))
    out += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def _features(word: str) -> list[float]:
    digits = [c for c in word if "0" <= c <= "9"]
    n = len(digits)
    return [1.0, *[float(lo <= n <= hi) for lo, hi in ((0, 0), (1, 3), (4, 6), (7, 9), (10, 12), (13, 19), (20, 10**9))],
            "@" in word, word.count(".") >= 3, word.count(".") in (1, 2), "-" in word, "+" in word, "(" in word,
            any(c.isalpha() for c in word), 13 <= n <= 19 and _luhn("".join(digits))]


N_FEATURES = len(_features(""))


@dataclass
class _Graph:
    """Words with a digit or an at sign, then the nodes that distant words share; their ties and the label that patterns give them."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    chain: np.ndarray      # pairs of neighbours
    skip: np.ndarray       # pairs of a word and the node it shares
    labels: np.ndarray


def _graph(text: str, base: list[Span]) -> _Graph:
    spans, rows, chain, alike = [], [], [], {}
    for i, m in enumerate(_WORD.finditer(text)):
        spans.append(m.span())
        rows.append(_features(m[0]))
        if i and m.start() - spans[i - 1][1] == 1:
            chain.append((i - 1, i))
        digits = "".join(c for c in m[0] if "0" <= c <= "9")
        key = digits[-LAST_DIGITS:] if len(digits) >= LAST_DIGITS and "@" not in m[0] else "".join(c for c in m[0].lower() if c.isalnum())
        if len(key) > 2:
            alike.setdefault(key, []).append(i)
    shared = [words for words in alike.values() if len(words) > 1]
    skip = [(i, len(spans) + node) for node, words in enumerate(shared) for i in words]
    rows += [[0.0] * N_FEATURES] * len(shared)
    labels = np.full(len(rows), NONE)
    starts = np.array([s for s, _ in spans])
    ends = np.array([e for _, e in spans])
    for kind, start, end in reversed(base):
        labels[np.searchsorted(ends, start, side="right"):np.searchsorted(starts, end)] = kind
    pairs = lambda x: np.array(x, int).reshape(-1, 2)
    return _Graph(spans, np.array(rows, float).reshape(-1, N_FEATURES), pairs(chain), pairs(skip), labels)


def _neighbour_labels(graph: _Graph, pairs: np.ndarray) -> np.ndarray:
    out = np.zeros((len(graph.labels), LABELS))
    np.add.at(out, (pairs[:, 0], graph.labels[pairs[:, 1]]), 1)
    np.add.at(out, (pairs[:, 1], graph.labels[pairs[:, 0]]), 1)
    return out


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.5, ridge: float = 1e-3) -> np.ndarray:
    """Multinomial logistic regression by gradient descent with momentum."""
    w, speed = np.zeros((x.shape[1], LABELS)), np.zeros((x.shape[1], LABELS))
    wanted = np.eye(LABELS)[y]
    for _ in range(steps):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - rate * (x.T @ (p - wanted) / len(x) + ridge * w)
        w += speed
    return w


def _marginals(graph: _Graph, weights: np.ndarray) -> np.ndarray:
    """Label probabilities by loopy belief propagation; what patterns found stays as it is."""
    own = graph.features @ weights[:N_FEATURES]
    fixed = graph.labels < NONE
    own[fixed] = -50.0
    own[fixed, graph.labels[fixed]] = 0.0
    ties = [weights[N_FEATURES:], CONSISTENCY * np.eye(LABELS)]
    ends = np.concatenate([graph.chain, graph.chain[:, ::-1], graph.skip, graph.skip[:, ::-1]])
    if len(ends):
        half = [len(graph.chain), len(graph.skip)]
        tie = np.concatenate([np.repeat(((t + t.T) / 2)[None], 2 * n, axis=0) for t, n in zip(ties, half)])
        back = np.concatenate([np.arange(half[0], 2 * half[0]), np.arange(half[0]),
                               2 * half[0] + np.arange(half[1], 2 * half[1]), 2 * half[0] + np.arange(half[1])])
        sent = np.zeros((len(ends), LABELS))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, ends[:, 1], sent)
            new = np.logaddexp.reduce((belief[ends[:, 0]] - sent[back])[:, :, None] + tie, axis=1)
            sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(own, ends[:, 1], sent)
    p = np.exp(own - own.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _seen_elsewhere(graph: _Graph) -> np.ndarray:
    """Whether a distant tie joins the word to one that a pattern covers."""
    word, node = graph.skip.T
    covered = np.zeros(len(graph.labels), bool)
    covered[node[graph.labels[word] < NONE]] = True
    out = np.zeros(len(graph.labels), bool)
    out[word] = covered[node]
    return out


def _added(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """Runs of neighbouring words that the CRF gives the same kind and no pattern covers."""
    graph = _graph(text, base)
    if not graph.spans:
        return []
    p = _marginals(graph, weights)[:len(graph.spans)]
    kind = np.where((graph.labels[:len(p)] == NONE) & (p.max(axis=1) >= SURE), p.argmax(axis=1), NONE)
    out: list[Span] = []
    for i in np.flatnonzero(kind < NONE):
        start, end = graph.spans[i]
        core = _CORE.search(text, start, end)
        if core is None:
            continue
        if out and i and kind[i - 1] == kind[i] and start - graph.spans[i - 1][1] == 1:
            out[-1] = (int(kind[i]), out[-1][1], core.end())
        else:
            out.append((int(kind[i]), core.start(), core.end()))
    return out


def train_pii_model(docs: DataFrame, text_col: str = "text", max_docs: int = 20_000,
                    max_examples: int = 50_000, max_repeats: int = 200) -> np.ndarray:
    """Weights of a word's features and neighbours, learned by pseudo-likelihood from what the patterns find.

    A word that no pattern covers but a distant tie joins to a covered one may be what they
    missed, so it isn't taken for a counterexample. About ``max_docs`` documents with a digit
    or an at sign take part, drawn by a seeded hash; of their distinct examples the
    ``max_examples`` most frequent count, each up to ``max_repeats`` times. Every second word is also shown without
    its own features, so that neighbours carry weight where a word alone doesn't tell.
    Without such documents all weights are zero and nothing is added.
    """
    some = docs.where(F.col(text_col).rlike("[0-9@]"))
    share = min(1.0, max_docs / max(1, some.count()))

    @F.arrow_udf("array<array<double>>")
    def examples(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            text = t.as_py()
            graph = _graph(text, pattern_spans(text))
            missed = (graph.labels == NONE) & _seen_elsewhere(graph)
            rows = np.hstack([graph.features, _neighbour_labels(graph, graph.chain), graph.labels[:, None]])
            out.append(rows[:len(graph.spans)][~missed[:len(graph.spans)]].tolist())
        return pa.array(out, pa.list_(pa.list_(pa.float64())))

    drawn = some.where(F.pmod(F.xxhash64(F.lit(7), text_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    # equal examples are counted, so the driver gets a table of distinct ones
    rows = drawn.select(F.explode(examples(F.col(text_col))).alias("x")).groupBy("x").count().orderBy(F.desc("count"), "x").limit(max_examples).collect()
    if not rows:
        return np.zeros((N_FEATURES + LABELS, LABELS))
    data = np.repeat(np.array([r["x"] for r in rows]), [min(r["count"], max_repeats) for r in rows], axis=0)
    x, y = data[:, :-1], data[:, -1].astype(int)
    blind = x[::2].copy()
    blind[:, 1:N_FEATURES] = 0
    tied = blind[:, N_FEATURES:].any(axis=1)
    return _fit(np.vstack([x, blind[tied]]), np.concatenate([y, y[::2][tied]]))


def personal_data(text: Column, weights: np.ndarray) -> Column:
    """Struct of ``base`` and ``added`` spans ``(kind, start, end)`` in ``text``.

    ``kind`` numbers ``KINDS``, offsets count characters. A null text has no spans.
    """

    short_batches()

    @F.arrow_udf(FOUND)
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            text = t.as_py()
            base = pattern_spans(text) if text and _ANY.search(text) else []
            more = _added(text, base, weights) if text and _ANY.search(text) else []
            out.append({"base": [dict(zip(("kind", "start", "end"), s)) for s in base],
                        "added": [dict(zip(("kind", "start", "end"), s)) for s in more]})
        span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, pa.struct([("base", span), ("added", span)]))

    return spans(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
