"""Tool calls of chats: linked with their results, checked, ordered and serialised.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import saved

#: Where a call belongs: a position, and how many steps after the call there.
PLACE = "struct<at: bigint, after: int>"
#: Calls that a call waits for, and how many needs lead there.
WAITS = "array<struct<needed: string, steps: int>>"

#: JSON type names and what Spark calls such values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def _needs(calls: DataFrame) -> DataFrame:
    """Pairs of a call and a call whose result it needs."""
    return calls.select("conv_id", "call_id", F.explode("needs").alias("needed")).where("needed IS NOT NULL AND call_id IS NOT NULL").distinct()


def ordering(calls: DataFrame) -> DataFrame:
    """Sort key (``at``, ``after``) of each (conv_id, call_id), and whether it is ``settled``.

    A call belongs at its own position or, if that comes first, right after the
    latest call it needs.  Conversations that log every call after those it
    needs are in order already.  In the others each round replaces a need of a
    call that itself waits for one other by that other, so the way back along a
    chain doubles, and a chain of 1,000 calls takes about 10 rounds.  Only calls
    that wait for several unrelated ones, one behind the other, take a round
    each.  Calls still waiting when a round changes nothing are in a circle or
    need a call of one; they are not settled and stay where they are.
    """
    named = calls.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min("position").alias("position"))
    own = saved(named, "positions")
    other = own.select("conv_id", F.col("call_id").alias("needed"), F.col("position").alias("needed_at"))
    needs = saved(_needs(calls).join(own, ["conv_id", "call_id"]).join(other, ["conv_id", "needed"]), "needs")
    late = saved(needs.where("needed_at >= position").select("conv_id").distinct(), "late")
    in_order = own.select("conv_id", "call_id", F.col("position").alias("at"), F.lit(0).alias("after"), F.lit(True).alias("settled"))
    if late.isEmpty():
        return in_order

    start = needs.join(late, "conv_id", "left_semi").groupBy("conv_id", "call_id").agg(F.collect_list(F.struct("needed", F.lit(1).alias("steps"))).alias("waits"))
    place = F.struct(F.col("position").alias("at"), F.lit(0).alias("after")).cast(PLACE)
    # no way without a circle has as many steps as its conversation has calls
    most = own.join(late, "conv_id", "left_semi").groupBy("conv_id").agg(F.count("*").cast("int").alias("most"))
    state = own.join(most, "conv_id").join(start, ["conv_id", "call_id"], "left").select("conv_id", "call_id", "most", place.alias("place"), F.coalesce("waits", F.array().cast(WAITS)).alias("waits"), F.lit(True).alias("changed"))
    state = saved(state, "waiting")
    while all(state.agg(F.bool_or("changed"), F.bool_or(F.size("waits") > 0)).first()):
        state = saved(_nearer(state), "waiting")
    moved = state.select("conv_id", "call_id", "place", (F.size("waits") == 0).alias("settled"))
    at_own = own.join(moved, ["conv_id", "call_id"], "left").withColumn("settled", F.coalesce("settled", F.lit(True)))
    found = lambda field, own_value: F.when(F.col("settled"), F.coalesce(f"place.{field}", own_value)).otherwise(own_value)
    return at_own.select("conv_id", "call_id", found("at", F.col("position")).alias("at"), found("after", F.lit(0)).alias("after"), "settled")


def _nearer(state: DataFrame) -> DataFrame:
    """``state`` after one round: needs of placed calls are met, and needs of calls that wait for one other lead on to that one."""
    known = state.select("conv_id", F.col("call_id").alias("needed"), F.col("place").alias("found"), F.col("waits").alias("further"))
    open_ = state.where("size(waits) > 0").select("conv_id", "call_id", "most", "place", F.inline("waits")).join(known, ["conv_id", "needed"])
    ahead = F.get("further", F.lit(0))
    leads_on = (F.size("further") == 1) & (F.col("steps") < F.col("most")) & (ahead["steps"] < F.col("most"))
    here = F.struct("needed", "steps")
    wait = F.when(leads_on, F.struct(ahead["needed"].alias("needed"), (F.col("steps") + ahead["steps"]).alias("steps"))).when(F.size("further") > 0, here)
    after_it = F.struct(F.col("found.at").alias("at"), (F.col("found.after") + F.col("steps")).alias("after")).cast(PLACE)
    waits = F.array_sort(F.collect_set("wait"))
    longest = F.filter("waits", lambda w, i: F.coalesce(F.get("waits", i + 1)["needed"] != w["needed"], F.lit(True)))  # of several ways to a call
    new = open_.withColumn("wait", wait).groupBy("conv_id", "call_id", "most").agg(
        F.max(F.greatest("place", after_it)).alias("place"), waits.alias("waits"), F.bool_or(leads_on | (F.size("further") == 0)).alias("changed")
    )
    done = state.where("size(waits) = 0").withColumn("changed", F.lit(False))
    return new.withColumn("waits", longest).unionByName(done)


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a map of arguments, given a tool's map of parameters (type, required)."""
    of_type = F.lit("^$")
    kind = lambda p: F.element_at(parameters, p)["type"]
    pattern = lambda p: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair]), kind(p)), of_type)
    missing = F.filter(F.map_keys(parameters), lambda p: F.element_at(parameters, p)["required"] & ~F.map_contains_key(arguments, p))
    unknown = F.filter(F.map_keys(arguments), lambda p: ~F.map_contains_key(parameters, p))
    known = F.filter(F.map_keys(arguments), lambda p: F.map_contains_key(parameters, p))
    wrong = F.filter(known, lambda p: ~F.regexp_like(F.schema_of_variant(F.element_at(arguments, p)), F.concat(F.lit("^"), pattern(p), F.lit("$"))))
    said = lambda what, names: F.transform(F.array_sort(names), lambda p: F.concat(F.lit(f"{what} "), p))
    return F.concat(said("missing", missing), said("unknown", unknown), said("mistyped", wrong))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result that no call asked for.

    ``calls`` has conv_id, position, call_id, name, arguments (JSON text) and
    needs (ids of calls whose results it uses); ``results`` conv_id, position,
    call_id and content; ``schemas`` name, parameter, type and required.

    Returns conv_id, at and after (sorting by them puts each call after those
    it needs), call_id, status and record.  The status is ``ok``, or the first
    that holds of ``no_call``, ``no_result``, ``unordered``, ``unknown_tool``,
    ``bad_json`` (not a JSON object) and ``bad_arguments``; ``errors`` names
    the arguments.  The record is canonical JSON: sorted names, no white space.
    Of several results for one call the first counts.  Calls without an id are
    linked with nothing.  Of several schema rows for one parameter the first in
    order of type counts, and rows without a tool or parameter say nothing.
    Arguments that give a name twice are ``bad_json``.
    """
    first = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("position", "content")).alias("result"))
    parameters = schemas.where("name IS NOT NULL AND parameter IS NOT NULL").groupBy("name", "parameter").agg(F.min(F.struct("type", F.coalesce("required", F.lit(False)).alias("required"))).alias("p"))
    tools = parameters.select("name", "parameter", "p.*").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("parameter", F.struct("type", "required")))).alias("parameters"))
    linked = calls.withColumn("called", F.lit(True)).join(first, ["conv_id", "call_id"], "full_outer").join(tools, "name", "left").join(ordering(calls), ["conv_id", "call_id"], "left")
    parsed = linked.withColumn("value", F.try_parse_json("arguments")).withColumn("given", F.when(F.col("value").isNotNull(), F.from_json("arguments", "map<string,variant>")))
    errors = F.when(F.col("given").isNotNull() & F.col("parameters").isNotNull(), argument_errors(F.col("given"), F.col("parameters")))
    checked = parsed.withColumn("errors", F.coalesce(errors, F.array().cast("array<string>")))
    status = (
        F.when(F.col("called").isNull(), "no_call")
        .when(F.col("result").isNull(), "no_result")
        .when(~F.coalesce("settled", F.lit(True)), "unordered")
        .when(F.col("parameters").isNull(), "unknown_tool")
        .when(F.col("given").isNull(), "bad_json")
        .when(F.size("errors") > 0, "bad_arguments")
        .otherwise("ok")
    )
    record = F.to_json(F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result")))
    at = F.coalesce("at", "position", "result.position")
    return checked.select("conv_id", at.alias("at"), F.coalesce("after", F.lit(0)).alias("after"), "call_id", status.alias("status"), "errors", record.alias("record"))
