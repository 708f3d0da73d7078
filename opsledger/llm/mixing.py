"""Mixing document sources to target weights by min-cost flow.

A document may belong to several sources. Documents are aggregated by their set of
sources; a flow network routes the words of each set to the quotas of its sources,
where every further repetition of a text costs more than the one before. The flow says
how often each set is repeated, and seeded hashes pick the documents that take part in
the last, partial repetition. Only sums per set ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed

HASHES = 1 << 62       # range of the seeded hashes that order documents
FANOUT = 256           # parts into which a search step divides a hash range


def capped_shares(sizes: Sequence[float], weights: Sequence[float], total: float, limit: float) -> list[float]:
    """``total`` shared by weight, no share above ``limit`` times its size.

    What a full source can't take goes to the others by their weights, until none is
    above its limit or all are full.
    """
    shares, free, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while left > 0 and (weight := sum(weights[i] for i in free)) > 0:
        full = {i for i in free if left * weights[i] / weight >= limit * sizes[i]}
        if not full:
            for i in free:
                shares[i] = left * weights[i] / weight
            break
        for i in full:
            shares[i] = limit * sizes[i]
        left -= sum(shares[i] for i in full)
        free -= full
    return shares


def repetition_flow(sizes: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[float], repeats: int) -> list[float]:
    """Words that each document set sends to meet its sources' quotas at least cost.

    Set ``i`` can send its ``sizes[i]`` words up to ``repeats`` times; copy ``k`` costs ``k``
    for each word, so repetition spreads evenly. Sets send along the cheapest residual
    path until every quota is met or unreachable.
    """
    sent = [[0.0] * len(m) for m in members]
    need = list(quotas)
    holders: list[list[tuple[int, int]]] = [[] for _ in quotas]
    for i, sources in enumerate(members):
        for j, s in enumerate(sources):
            holders[s].append((i, j))
    enough = 1e-6 * max([1.0, *quotas])
    for copy in range(1, repeats + 1):            # marginal costs only rise, so levels fill in order
        room = [float(n) for n in sizes]
        for s in range(len(quotas)):
            while need[s] > enough:
                # breadth-first search from the quota to a set with room, moving other quotas' words
                seen, queue, end = {s: None}, [s], None
                while queue and end is None:
                    at = queue.pop(0)
                    for i, j in holders[at]:
                        if room[i] > enough:
                            end = (at, i, j)
                            break
                        for k, other in enumerate(members[i]):
                            if other not in seen and sent[i][k] > enough:
                                seen[other] = (at, i, j, k)
                                queue.append(other)
                if end is None:
                    break
                at, i, j = end
                path, amount = [], min(need[s], room[i])
                step = at
                while seen[step] is not None:
                    to, via, gain, loss = seen[step]
                    path.append((via, gain, loss))
                    amount = min(amount, sent[via][loss])
                    step = to
                sent[i][j] += amount
                room[i] -= amount
                for via, gain, loss in path:
                    sent[via][gain] += amount
                    sent[via][loss] -= amount
                need[s] -= amount
    return [sum(x) for x in sent]


@dataclass
class _Pick:
    """Search for the hash below which a set's documents hold the words still wanted."""

    wanted: float
    largest: int                                   # only documents up to this size take part
    low: int = 0
    width: int = HASHES
    rules: list[tuple[int, int]] = field(default_factory=list)


def _partial_picks(narrow: DataFrame, wanted: dict[int, float], rounds: int = 4) -> dict[int, list[tuple[int, int]]]:
    """Rules ``(size limit, hash limit)`` per set; documents that meet one are picked.

    Each round halves in on the hash up to which documents fit into what is wanted; the
    next one fills the remainder with smaller documents. A search step sums document
    sizes over at most ``FANOUT`` parts of a hash range for each set.
    """
    spark = narrow.sparkSession
    picks = {k: _Pick(w, int(w)) for k, w in wanted.items() if w >= 1}
    for _ in range(rounds):
        open_ = {k: p for k, p in picks.items() if p.largest >= 1}
        for p in open_.values():
            p.low, p.width = 0, HASHES
        active = dict(open_)
        while active:
            rows = [(k, p.largest, p.low, p.width // FANOUT, [{"size": s, "hash": h} for s, h in p.rules]) for k, p in active.items()]
            at = spark.createDataFrame(rows, "pattern int, largest long, low long, part long, "
                                             "rules array<struct<size:long,hash:long>>")
            part = F.floor((F.col("hash") - F.col("low")) / F.col("part")).cast("int")
            found = narrow.join(F.broadcast(at), "pattern").where(
                (F.col("size") > 0) & (F.col("size") <= F.col("largest")) & (F.col("hash") >= F.col("low"))
                & (F.col("hash") - F.col("low") < F.col("part") * FANOUT) & ~_picked(F.col("size"), F.col("hash"), F.col("rules")))
            sums: dict[int, list] = {}
            for r in found.groupBy("pattern", part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
                sums.setdefault(r["pattern"], []).append((r["part"], r["size"], r["n"]))
            for k, p in list(active.items()):
                width = p.width // FANOUT
                for part_no, size, n in sorted(sums.get(k, [])):
                    if size > p.wanted:
                        p.low, p.width = p.low + part_no * width, width
                        if n == 1 or width < FANOUT:
                            active.pop(k)
                        break
                    p.wanted -= size
                else:
                    p.low += p.width
                    active.pop(k)
        for p in open_.values():
            p.rules.append((p.largest, p.low))
            p.largest = min(p.largest, int(p.wanted))
    return {k: p.rules for k, p in picks.items()}


def _picked(size: Column, hash_: Column, rules: Column) -> Column:
    return F.exists(rules, lambda r: (size <= r["size"]) & (hash_ < r["hash"]))


def mix_sources(docs: DataFrame, size: Column, sources: Column, weights: dict[str | None, float] | Sequence[float],
                id_col: str = "doc_id", text_col: str = "text", repeats: int = 3, seed: int = 42,
                max_patterns: int = 20_000) -> DataFrame:
    """``docs`` with the number of words the mix takes from each.

    ``size`` is a document's length, ``sources`` the array of sources it belongs to (null is
    a source like any other). ``weights`` maps sources to weights, or is a sequence
    repeated over the sources in code-point order, null last. The mix is as large as all
    documents together; a source gets at most ``repeats`` times its own size and leaves the
    excess to the others.

    Adds, in place of columns of these names, ``size``, ``source_size`` and ``target`` (sums
    over the document's sources) and ``taken``, a multiple of ``size`` up to ``repeats`` times. Documents are taken whole, so a
    source misses its target by less than its smallest document not taken. The choice
    depends on ``seed``, id and text alone; exact repeats are chosen together. Rows without
    a source take nothing. Stops if there are over ``max_patterns`` sets of sources, whose
    sums the driver balances.
    """
    spark = docs.sparkSession
    hash_ = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 2)
    rows = docs.withColumns({"__size": size, "__hash": hash_, "__sources": F.array_sort(F.array_distinct(
        F.transform(sources, lambda s: F.struct(s.isNull().alias("none"), s.alias("name")))))})
    sums = rows.groupBy("__sources").agg(F.sum("__size").alias("size")).where(F.size("__sources") > 0).limit(max_patterns + 1).collect()
    if len(sums) > max_patterns:
        raise ValueError(f"documents have more than {max_patterns} different sets of sources")
    sums.sort(key=lambda r: [(s["none"], s["name"] or "") for s in r["__sources"]])
    names = sorted({(s["none"], s["name"]) for r in sums for s in r["__sources"]}, key=lambda x: (x[0], x[1] or ""))
    number = {n: i for i, n in enumerate(names)}
    members = [[number[s["none"], s["name"]] for s in r["__sources"]] for r in sums]
    sizes = [r["size"] for r in sums]
    own = [0] * len(names)
    for n, m in zip(sizes, members):
        for s in m:
            own[s] += n
    given = [weights.get(n, 0.0) if isinstance(weights, dict) else weights[i % len(weights)] for i, (_, n) in enumerate(names)]
    targets = capped_shares(own, given, sum(sizes), repeats)
    sent = repetition_flow(sizes, members, targets, repeats)

    whole = [min(repeats, int((t + 0.5) // n)) if n else 0 for t, n in zip(sent, sizes)]
    schema = "__sources array<struct<none:boolean,name:string>>, __pattern int, __source_size long, __target double, __whole int"
    patterns = spark.createDataFrame(
        [([{"none": s["none"], "name": s["name"]} for s in r["__sources"]], i, sum(own[s] for s in m), float(sum(targets[s] for s in m)), w)
         for i, (r, m, w) in enumerate(zip(sums, members, whole))], schema)
    joined = rows.join(F.broadcast(patterns), "__sources", "left")
    partial = {i: t - w * n for i, (t, w, n) in enumerate(zip(sent, whole, sizes)) if w < repeats and t - w * n >= 1}
    narrow = checkpointed(joined.where(F.col("__pattern").isin(list(partial))).select(
        F.col("__pattern").alias("pattern"), F.col("__size").alias("size"), F.col("__hash").alias("hash"))) if partial else None
    rules = _partial_picks(narrow, partial) if partial else {}
    chosen = spark.createDataFrame([(k, [{"size": s, "hash": h} for s, h in r]) for k, r in rules.items()],
                                   "__pattern int, __rules array<struct<size:long,hash:long>>")
    extra = F.coalesce(_picked(F.col("__size"), F.col("__hash"), F.col("__rules")), F.lit(False)).cast("int")
    return joined.join(F.broadcast(chosen), "__pattern", "left").select(
        *[F.col(c) for c in docs.columns if c not in ("size", "source_size", "target", "taken")], F.col("__size").alias("size"),
        F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        F.coalesce(F.col("__size") * (F.col("__whole") + extra), F.lit(0)).cast("long").alias("taken"))
