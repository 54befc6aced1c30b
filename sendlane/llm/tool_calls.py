"""Chat formatting of tool calls: link calls with results, order them, check arguments and write canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlane.session import stored

KEY = ["conv_id", "call_id"]
# An argument {"$result": "<call id>"} stands for the result of another call of the conversation.
REFERENCE = r'\{"\$result":"((?:[^"\\]|\\.)*)"\}'
# What Spark calls the JSON types that a schema can ask for.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that use no result, else one more than the highest level they use.

    ``calls`` has ``conv_id, call_id, canonical``. Each round places the calls
    whose references are all placed. Calls in a circle, or that refer to a
    missing call, are never placed and have no row.
    """
    uses = F.expr(f"regexp_extract_all(canonical, r'{REFERENCE}', 1)")
    needs = stored(calls.select(*KEY, F.explode(uses).alias("used")).distinct(), "references")
    placed = calls.select(*KEY).distinct().join(needs, KEY, "left_anti").withColumn("level", F.lit(0))
    waiting = needs.groupBy(*KEY).agg(F.count("*").alias("uses"))
    while True:
        placed = stored(placed, "levels")
        known = placed.select("conv_id", F.col("call_id").alias("used"), "level")
        ready = (
            needs.join(placed, KEY, "left_anti").join(known, ["conv_id", "used"])
            .groupBy(*KEY).agg(F.count("*").alias("found"), (F.max("level") + 1).alias("level"))
            .join(waiting, KEY).where("found = uses").select(*KEY, "level")
        )
        ready = stored(ready, "ready")
        if ready.isEmpty():
            return placed
        placed = placed.union(ready)


def argument_problem(types: Column, allowed: Column, required: Column) -> Column:
    """The first thing wrong with arguments, given the type of each; a reference fits every type."""
    missing = F.array_except(required, F.map_keys(types))
    unknown = F.array_except(F.map_keys(types), F.map_keys(allowed))
    fits = lambda name, kind: kind.startswith("OBJECT<`$result`") | F.regexp(kind, F.concat(F.lit("^("), allowed[name], F.lit(")$")))
    wrong = F.map_keys(F.map_filter(types, lambda name, kind: ~fits(name, kind)))
    return (
        F.when(F.size(missing) > 0, F.concat(F.lit("missing argument "), F.array_min(missing)))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown argument "), F.array_min(unknown)))
        .when(F.size(wrong) > 0, F.concat(F.lit("wrong type of "), F.array_min(wrong)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Turn tool calls and results into chat messages that are linked, ordered and checked.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text),
    ``results`` has ``conv_id, turn, call_id, text`` and ``parameters`` the
    schema: ``tool, name, type`` (a JSON type) and ``required``.

    Returns one row for each call and result: ``conv_id, step, turn, call_id,
    role, problem, message``. Ordering a conversation by ``step``, ``turn``
    and ``call_id`` puts every result after its call and every call after the
    results it uses. ``step`` is null if there is no such order. ``problem``
    is null for valid rows. ``message`` is JSON with sorted keys and no spaces;
    arguments that are not JSON stay as they are. Ids are looked up within a
    conversation; rows without an id link to nothing, and repeated ids share
    their results.
    """
    spark_type = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))[F.col("type")]
    tools = stored(
        parameters.groupBy("tool").agg(
            F.map_from_entries(F.collect_set(F.struct("name", spark_type))).alias("allowed"),
            F.collect_set(F.when(F.col("required"), F.col("name"))).alias("required"),
        ),
        "tools",
    )
    parsed = calls.select("conv_id", "turn", "call_id", "tool", "arguments", F.expr("try_parse_json(arguments)").alias("value"))
    is_object = F.coalesce(F.expr("schema_of_variant(value)").startswith("OBJECT"), F.lit(False))
    canonical = F.when(is_object, F.to_json("value"))
    types = F.transform_values(F.from_json(canonical, "map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    checked = stored(
        parsed.withColumn("canonical", canonical).join(tools, "tool", "left").select(
            "conv_id", "turn", "call_id", "tool", "arguments", "canonical",
            F.when(F.col("canonical").isNull(), "arguments are not a JSON object")
            .when(F.col("allowed").isNull(), "unknown tool")
            .otherwise(argument_problem(types, F.col("allowed"), F.col("required"))).alias("problem"),
        ),
        "calls",
    )
    levels = call_levels(checked)
    answered = results.select(*KEY).distinct().withColumn("answered", F.lit(True))
    called = checked.select(*KEY).distinct().withColumn("called", F.lit(True))

    function = F.struct(F.coalesce("canonical", "arguments").alias("arguments"), F.col("tool").alias("name"))
    call = F.struct(function.alias("function"), F.col("call_id").alias("id"), F.lit("function").alias("type"))
    call_rows = checked.join(levels, KEY, "left").join(answered, KEY, "left").select(
        "conv_id", (F.col("level") * 2).alias("step"), "turn", "call_id", F.lit("assistant").alias("role"),
        F.coalesce(
            "problem", F.when(F.col("level").isNull(), "uses a result that cannot come first"),
            F.when(F.col("answered").isNull(), "no result"),
        ).alias("problem"),
        F.to_json(F.struct(F.lit("assistant").alias("role"), F.array(call).alias("tool_calls"))).alias("message"),
    )
    result_rows = results.join(levels, KEY, "left").join(called, KEY, "left").select(
        "conv_id", (F.col("level") * 2 + 1).alias("step"), "turn", "call_id", F.lit("tool").alias("role"),
        F.when(F.col("called").isNull(), "no such call").alias("problem"),
        F.to_json(
            F.struct(F.coalesce("text", F.lit("")).alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"))
        ).alias("message"),
    )
    return call_rows.union(result_rows)
