"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers each read the words of a clause and mark them: words aimed at a target, words
under a negation, words inside reported speech. Each is a table of its own, and composing the
tables gives one machine, which runs over the clauses that hold an insult or a threat. The marks of
a word then weigh it: an insult counts in full only if it is aimed at somebody, a threat only if a
target follows, and both count less when negated or reported. A logistic model turns the weight
of a document's clauses and its length into a probability.

Insulting stems are learned, not listed: word beginnings that labelled toxic
documents hold far more often than clean ones, whatever the language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import short_batches

# Closed word classes of the grammar, in English, German, French and Spanish.
TARGETS = """you your he she they him her them his their du dich dir ihr euch er ihm ihnen
             tu te toi vous il elle ils elles tú ti usted ustedes él ella ellos ellas""".split()
NEGATIONS = """not no never isn't aren't don't doesn't didn't nicht kein keine nie
               ne pas jamais aucun nunca jamás ni""".split()
REPORTS = """said says wrote called quoted claimed reported sagte schrieb nannte zitierte
             dit écrit appelé cité dijo escribió llamó citó""".split()
THREATS = """kill hurt destroy shoot strangle töten umbringen erschießen tuer frapper étrangler
             matar golpear destruir""".split()

# what a word is, and the marks that transducers add to it
TARGET, NEGATION, REPORT, THREAT, FOLLOWED, AIMED, NEGATED, REPORTED = (1 << i for i in range(8))
SYMBOLS = 1 << 8
END, WEIGHT = SYMBOLS, 2 * SYMBOLS
NEAR = 4                      # words over which a target or a negation has effect
LONE, SOFTENED = 0.7, 0.5     # share of its weight that a word keeps if it isn't aimed, or is negated or reported
THREAT_WEIGHT = 3.0
STEMS = (3, 4, 5, 6)          # lengths of word beginnings, besides whole words
CACHED_WORDS = 150_000        # distinct words remembered by a task at a time

_WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
_PART = re.compile(rf"{_WORD.pattern}|[.!?;:]")


@dataclass(frozen=True)
class Transducer:
    """Tables of the next state and the symbol written, by state and symbol read; it begins in state 0."""

    next: list[list[int]]
    write: list[list[int]]

    def run(self, symbols: list[int]) -> list[int]:
        state, out = 0, []
        for s in symbols:
            out.append(self.write[state][s])
            state = self.next[state][s]
        return out


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that writes what ``second`` makes of the output of ``first``."""
    states, number = [(0, 0)], {(0, 0): 0}
    after, write = [], []
    for a, b in states:             # grows while new pairs of states are reached
        row = []
        for s in range(SYMBOLS):
            pair = (first.next[a][s], second.next[b][first.write[a][s]])
            if pair not in number:
                number[pair] = len(states)
                states.append(pair)
            row.append(number[pair])
        after.append(row)
        write.append([second.write[b][s] for s in first.write[a]])
    return Transducer(after, write)


def mark(sign: int, flag: int, reach: int | None = None) -> Transducer:
    """Adds ``flag`` to the ``reach`` words after each word with ``sign``, or to all words after it."""
    last = reach or 1
    after = [[last if s & sign else max(0, state - 1) if reach else state for s in range(SYMBOLS)] for state in range(last + 1)]
    return Transducer(after, [[s | flag if state else s for s in range(SYMBOLS)] for state in range(last + 1)])


# read from the end of a clause, then from its beginning
BACKWARD = mark(TARGET, FOLLOWED, NEAR)
FORWARD = compose(compose(mark(TARGET, AIMED, NEAR), mark(NEGATION, NEGATED, NEAR)), mark(REPORT, REPORTED))


def _stems(word: str) -> list[str]:
    """Whole word (marked by a final blank) and its beginnings, most specific first."""
    return [word + " ", *[word[:n] for n in reversed(STEMS) if len(word) >= n]]


class _Codes(dict):
    """Text between blanks to code: what the word is, and the weight of its stem in thousandths above that.

    Where several words stand between blanks, the code is the negative place of theirs in ``several``.
    """

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.several = lexicon, [()]
        self.classes = Counter()
        for bit, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)):
            for w in words:
                self.classes[w] |= bit

    def __missing__(self, raw: str) -> int:
        codes = []
        for part in _PART.findall(raw):
            if part in ".!?;:":
                codes[-1:] = [(codes[-1] if codes else 0) | END]
            else:
                weight = next((self.lexicon[s] for s in _stems(part) if s in self.lexicon), 0.0)
                codes.append(self.classes.get(part, 0) + WEIGHT * round(1000 * weight))
        if len(codes) > 1:
            self.several.append(codes)
        self[raw] = code = 1 - len(self.several) if len(codes) > 1 else codes[0] if codes else 0
        return code

    def of(self, text: str) -> np.ndarray:
        """Codes of all words of ``text``; a line break ends a clause."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.several = [()]
        words = text.lower().replace("\n", " . ").split()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(found) and found.min() < 0:
            found = np.array([c for code in found.tolist() for c in (self.several[-code] if code < 0 else (code,))])
        return found


def _clause_weight(codes: list[int]) -> float:
    """Weight of the insults and threats of one clause, each by the marks that the grammar gives it."""
    symbols = FORWARD.run(BACKWARD.run([c % SYMBOLS for c in reversed(codes)])[::-1])
    total = 0.0
    for code, marks in zip(codes, symbols):
        weight = code // WEIGHT / 1000 + (THREAT_WEIGHT if marks & THREAT and marks & FOLLOWED else 0)
        if weight:
            total += weight * (1 if marks & (FOLLOWED | AIMED) else LONE) \
                * (SOFTENED if marks & NEGATED else 1) * (SOFTENED if marks & REPORTED else 1)
    return total


def _features(text: str | None, codes: _Codes, usual_length: float = 0.0) -> list[float]:
    found = codes.of(text) if text else np.empty(0, np.int64)
    if not len(found):
        return [0.0, 0.0, 0.0, usual_length]
    ends = np.flatnonzero(found & END)
    clauses = np.unique(np.searchsorted(ends, np.flatnonzero((found >= WEIGHT) | (found & THREAT > 0))))
    weights = [_clause_weight(found[ends[c - 1] + 1 if c else 0:(ends[c] + 1 if c < len(ends) else len(found))].tolist())
               for c in clauses]
    total = sum(weights)
    return [math.log1p(total), math.log1p(1000 * total / len(found)), max(weights, default=0.0) > 0, math.log1p(len(found))]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insulting stems, and of the document features (the last is the constant).

    ``usual_length`` is the mean logarithm of a text's words, which stands in for that of texts without any.
    """

    lexicon: dict[str, float]
    weights: tuple[float, ...]
    usual_length: float = 0.0

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is toxic; a text without words scores like a harmless one of usual length."""
        codes, weights, usual = _Codes(self.lexicon), np.array(self.weights), self.usual_length
        short_batches()

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            rows = np.array([[*_features(t.as_py(), codes, usual), 1.0] for t in texts]).reshape(-1, len(weights))
            return pa.array(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))))

        return scores(text)


def _stem_counts(rows: DataFrame, known: frozenset[str] | None) -> DataFrame:
    """``(stem, toxic, n)``: documents of each label that hold a word with the stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                stems = {s for w in set(_WORD.findall(text.lower())) for s in _stems(w)}
                seen[toxic].update(stems if known is None else stems & known)
        for toxic, counts in enumerate(seen):
            yield pa.RecordBatch.from_pydict({"stem": pa.array(counts.keys(), pa.string()),
                                              "toxic": pa.array([toxic] * len(counts), pa.int32()),
                                              "n": pa.array(counts.values(), pa.int64())})

    return rows.select("text", "toxic").mapInArrow(count, "stem string, toxic int, n long") \
        .groupBy("stem", "toxic").agg(F.sum("n").alias("n"))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_labelled: int = 20_000, max_stems: int = 2_000,
                   max_candidates: int = 100_000) -> ToxicityModel:
    """Learn the grammar's stem weights and the document model from labelled rows.

    At most ``max_labelled`` labelled ids take part, drawn by a seeded hash; ids with a
    null label are left out, and one labelled both ways counts as toxic. A stem enters
    the lexicon if its share among toxic documents is surely (two standard errors) over
    three times that among clean ones; of the ``max_candidates`` most frequent stems of
    toxic documents the ``max_stems`` heaviest are kept. Without
    labels of both kinds every text gets the share of toxic labels as its score.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("label_id")).agg(F.max(label_col).cast("int").alias("toxic"))
    picked = known.orderBy(F.xxhash64("label_id"), "label_id").limit(max_labelled)
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(picked), "label_id")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, clean = totals.get(1, 0), totals.get(0, 0)
    if not bad or not clean:
        share = (bad + 0.5) / (bad + clean + 1)
        return ToxicityModel({}, (0.0, 0.0, 0.0, 0.0, math.log(share / (1 - share))))

    least = max(5, bad // 100)
    often = {r["stem"]: r["n"] for r in _stem_counts(rows.where("toxic = 1"), None).where(F.col("n") >= least)
             .orderBy(F.desc("n"), "stem").limit(max_candidates).collect()}
    elsewhere = Counter({r["stem"]: r["n"] for r in _stem_counts(rows.where("toxic = 0"), frozenset(often)).collect()})
    lexicon = {}
    for stem, n in often.items():
        odds = math.log(n / bad) - math.log((elsewhere[stem] + 1) / (clean + 1))
        if odds - 2 * math.sqrt(1 / n + 1 / (elsewhere[stem] + 1)) > math.log(3):
            lexicon[stem] = odds
    lexicon = dict(sorted(lexicon.items(), key=lambda kv: (-kv[1], kv[0]))[:max_stems])

    codes = _Codes(lexicon)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([_features(t.as_py(), codes) for t in texts], pa.list_(pa.float64()))

    seen = rows.select("toxic", features("text").alias("x")).collect()
    x = np.array([[*r["x"], 1.0] for r in seen])
    weights = _logistic(x, np.array([r["toxic"] for r in seen], float))
    return ToxicityModel(lexicon, tuple(weights.tolist()), float(x[:, 3].mean()))
