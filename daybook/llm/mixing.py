"""Mix sources to target weights by minimum-cost flow.

A document may belong to several sources.  Documents are summed by membership
pattern -- the set of sources they belong to -- and a flow network routes each
pattern's words to the sources' quotas.  Repeating a pattern costs more with
every repetition, so the cheapest flow spreads repetitions evenly.  A source
that shares no document with another has only one way to fill its quota, so
Spark plans such sources, however many there are, and the flow runs over the
overlapping ones.  Documents are then chosen in an order that a seed fixes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from daybook.llm.storage import saved

#: Times a document may be used.
REPEATS = 3
#: Steps in which the seeded order decides who is used once more; the mix is exact to one part in so many.
STEPS = 1 << 14
#: Documents of this many words and more are chosen first, so that short ones fill what is left of a target.
LONG = 200
#: Pairs of an overlapping source and a membership pattern that the driver routes; sources without overlap don't count.
MAX_LINKS = 400_000

Source = str | None


def n_words(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``rank`` from 0, by code point of their names and null last."""
    order = [F.col("source").isNull(), F.col("source")]
    placed = saved(sources.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part, starts, n = F.shiftright("place", 33), [], 0
    for r in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # a row per partition
        starts.append((r.part, n - (r.part << 33)))
        n += r["count"]
    offsets = sources.sparkSession.createDataFrame(starts, "part long, offset long")
    return placed.join(F.broadcast(offsets), part == F.col("part")).withColumn("rank", F.col("place") + F.col("offset")).drop("place", "part", "offset")


def capped_shares(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """``sources`` (size and weight) with a ``target``: shares of the sum of sizes by weight, none above ``repeats`` times the size.

    What a capped source can't take is shared by the others, again by weight.
    Sources without words or weight get nothing.
    """
    most, share, n_full = F.lit(repeats) * F.col("size"), F.lit(0.0), -1
    total = sources.agg(F.sum("size")).first()[0] or 0
    fed = F.col("size") * F.col("weight") > 0
    while True:  # each round caps more sources, and leaves more for the others
        full = share > most
        now = sources.where(fed).agg(F.count_if(full).alias("n"), F.sum(F.when(full, most)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if now.n == n_full or now.weight is None:
            return sources.withColumn("target", F.when(fed, F.least(share, most.cast("double"))).otherwise(0.0))
        n_full, share = now.n, F.lit(float(total - (now.taken or 0))) * F.col("weight") / F.lit(now.weight)


def route(patterns: Sequence[tuple[frozenset[Source], int]], quotas: Mapping[Source, int], repeats: int = REPEATS) -> list[int]:
    """Words taken from each (sources, size) pattern by the cheapest flow that fills the quotas as far as possible.

    The k-th use of a pattern costs k a word, so the successive shortest paths
    first exhaust the cheapest uses: for each k in turn, augmenting paths lead
    from patterns with room to sources with quota, and may move what another
    pattern sends to a source.
    """
    need = dict(quotas)
    sent: list[dict[Source, int]] = [{} for _ in patterns]
    feeds: dict[Source, set[int]] = {s: set() for s in quotas}
    for use in range(1, repeats + 1):
        for p, (_, size) in enumerate(patterns):
            while (room := use * size - sum(sent[p].values())) > 0:
                came: dict[object, object] = {("pattern", p): None}
                queue, end, reached = deque([p]), None, False  # None is a source, too
                while queue and not reached:
                    at = queue.popleft()
                    for s in patterns[at][0]:
                        if ("source", s) in came:
                            continue
                        came["source", s] = at
                        if need[s] > 0:
                            end, reached = s, True
                            break
                        for other in feeds[s]:
                            if ("pattern", other) not in came:
                                came["pattern", other] = s
                                queue.append(other)
                if not reached:
                    break
                path, s = [], end
                while True:
                    at = came["source", s]
                    back = came["pattern", at]
                    path.append((at, s, back))
                    if at == p:
                        break
                    s = back
                step = min([room, need[end], *(sent[at][back] for at, _, back in path if at != p)])
                need[end] -= step
                for at, s, back in path:
                    sent[at][s] = sent[at].get(s, 0) + step
                    feeds[s].add(at)
                    if at != p:
                        sent[at][back] -= step
                        if not sent[at][back]:
                            feeds[back].discard(at)
    return [sum(x.values()) for x in sent]


def _step(seed: int, doc: Column, text: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc, text), F.lit(STEPS)).cast("int")


def _routed(links: DataFrame, repeats: int) -> DataFrame:
    """Words taken from each pattern of overlapping sources; ``links`` has pattern, size, source and target."""
    rows = links.limit(MAX_LINKS + 1).collect()
    if len(rows) > MAX_LINKS:
        raise ValueError(f"overlapping sources are linked by more than {MAX_LINKS} memberships")
    rows.sort(key=lambda r: (r.pattern, r.source is None, r.source or ""))  # the flow depends on the order, and a rerun must find the same
    members: dict[str, tuple[set[Source], int]] = {}
    for r in rows:
        members.setdefault(r.pattern, (set(), r.size))[0].add(r.source)
    taken = route([(frozenset(m), size) for m, size in members.values()], {r.source: round(r.target) for r in rows}, repeats)
    return links.sparkSession.createDataFrame([(p, size, n) for (p, (_, size)), n in zip(members.items(), taken, strict=True)], "pattern string, size long, taken long")


def plan_mix(sized: DataFrame, weights: Mapping[Source, float] | None = None, repeats: int = REPEATS) -> tuple[DataFrame, DataFrame]:
    """Uses of each pattern, and the sources with their targets.

    ``sized`` has a row per pattern (a JSON array of source names, null for the
    unnamed one), long and step, with their size.  Without ``weights`` the
    sources, by code point and null last, weigh 1, 2, 3, 1 and so on in turn;
    sources that ``weights`` leaves out get nothing.

    The plan has pattern, uses of all its documents, and long_below and
    short_below: the steps below which long and short documents are used once
    more.  The sources have source, size and target.
    """
    patterns = sized.where("pattern IS NOT NULL").groupBy("pattern").agg(F.sum("size").alias("size"))
    names = F.from_json("pattern", "array<string>")
    links = saved(patterns.select("pattern", "size", (F.size(names) == 1).alias("single"), F.explode(names).alias("source")), "memberships")
    sources = links.groupBy("source").agg(F.sum("size").alias("size"), (F.bool_and("single") & (F.count("*") == 1)).alias("apart"))
    if weights is None:
        weighed = _ranked(sources).withColumn("weight", (1 + F.col("rank") % 3).cast("double")).drop("rank")
    else:
        given = sized.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, weight double")
        weighed = sources.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, ["weight"])
    targets = saved(capped_shares(saved(weighed, "weights"), repeats), "targets")

    goals = targets.select(F.col("source").alias("name"), "target", "apart")
    aimed = links.join(goals, F.col("source").eqNullSafe(F.col("name")))
    alone = aimed.where("apart").select("pattern", "size", F.round("target").cast("long").alias("taken"))
    taken = alone.unionByName(_routed(aimed.where("NOT apart").select("pattern", "size", "source", "target"), repeats))
    return saved(_cuts(sized, saved(taken, "taken")), "plan"), targets.select("source", "size", "target")


def _nearest(sized: DataFrame, wanted: DataFrame, into: str) -> DataFrame:
    """Per pattern the step ``into`` below which its documents come nearest to the ``want`` words, and their words."""
    words = F.sum("size").over(Window.partitionBy("pattern").orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    reached = sized.select("pattern", "step", "size", words.alias("words")).join(wanted.select("pattern", "want"), "pattern")
    near = reached.where(F.col("words") - F.col("want") <= F.col("want") - (F.col("words") - F.col("size")))
    return near.groupBy("pattern").agg((F.max("step") + 1).alias(into), F.max("words").alias("words"))


def _cuts(sized: DataFrame, taken: DataFrame) -> DataFrame:
    """Rows (pattern, uses, long_below, short_below) that make each pattern's words come nearest to what it is to give."""
    some = F.greatest("size", F.lit(1))
    long_size = sized.where("long").groupBy("pattern").agg(F.sum("size").alias("long_size"))
    goals = taken.join(long_size, "pattern", "left").select("pattern", F.floor(F.col("taken") / some).cast("int").alias("uses"), (F.col("taken") % some).alias("rest"), (F.coalesce("long_size", F.lit(0)) / some).alias("share"))
    goals = goals.withColumn("want", F.round(F.col("rest") * F.col("share")).cast("long"))
    goals = goals.join(_nearest(sized.where("long"), goals, "long_below"), "pattern", "left")
    goals = goals.withColumn("want", F.greatest(F.lit(0), F.col("rest") - F.coalesce("words", F.lit(0)))).drop("words")
    return goals.join(_nearest(sized.where("NOT long"), goals, "short_below"), "pattern", "left").select("pattern", "uses", "long_below", "short_below")


def with_uses(docs: DataFrame, sources: Column, weights: Mapping[Source, float] | None = None, seed: int = 0, into: str = "uses") -> tuple[DataFrame, DataFrame]:
    """``docs`` with the number of times the mix uses each document, and the sources with their sizes and targets in words.

    ``sources`` is the array of sources of a row; rows without an array or with
    an empty one are not used.  Rows that are equal in doc_id and text are used
    equally often.  A text without words is used as its pattern is, and adds
    nothing.
    """
    size = n_words(F.col("text"))
    keys = {"_pattern": F.to_json(F.array_sort(F.array_distinct(sources))), "_step": _step(seed, F.col("doc_id"), F.col("text")), "_long": size >= LONG}
    sized = docs.withColumns(keys).select(F.col("_pattern").alias("pattern"), F.col("_step").alias("step"), F.col("_long").alias("long"), size.alias("size"))
    plan, targets = plan_mix(saved(sized.groupBy("pattern", "long", "step").agg(F.sum("size").alias("size")), "sizes"), weights)
    used = docs.withColumns(keys).join(plan.toDF("_pattern", "_mix_uses", "_mix_long", "_mix_short"), "_pattern", "left")
    below = F.when(F.col("_long"), F.col("_mix_long")).otherwise(F.col("_mix_short"))
    uses = F.coalesce(F.col("_mix_uses") + F.when(F.col("_step") < below, 1).otherwise(0), F.lit(0))
    return used.withColumn(into, uses).drop("_pattern", "_step", "_long", "_mix_uses", "_mix_long", "_mix_short"), targets
