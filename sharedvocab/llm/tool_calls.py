"""Link the tool calls of conversations with their results, in an order in which they can run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable

#: Names of JSON types, and how Spark names the type of a parsed value.
TYPES = {"string": r"^STRING$", "integer": r"^BIGINT$", "number": r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "boolean": r"^BOOLEAN$"}
_SPARK = {"string": "string", "integer": "bigint", "number": "double", "boolean": "boolean"}

#: A tool's parameters by name: (type, whether a call must have it).
Schema = dict[str, tuple[str, bool]]


def _valid(arguments: Column, schema: Schema) -> Column:
    """Whether arguments are a JSON object with all required parameters, the right types and nothing else."""
    parsed = F.try_parse_json(arguments)
    good = F.size(F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, schema)).cast("array<string>"))) == 0
    for name, (kind, required) in schema.items():
        found = F.schema_of_variant(F.try_variant_get(parsed, f"$['{name}']", "variant"))
        good = good & F.coalesce(found.rlike(TYPES[kind]), F.lit(not required))
    return F.coalesce(good, F.lit(False))


def _canonical(arguments: Column, schema: Schema) -> Column:
    """The arguments with sorted keys, no white space and no nulls."""
    fields = ", ".join(f"`{name}` {_SPARK[schema[name][0]]}" for name in sorted(schema))
    return F.to_json(F.from_json(arguments, fields)) if schema else F.lit("{}")


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, id, level): 0 for calls that use no other call's result, else one more than the calls they use.

    Calls that wait for each other in a circle have no row. A call uses another by the value "$<id>"; a quote
    within a longer text, which JSON escapes, begins no such value.
    """
    uses = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'(?<!\\)"\$([^"]+)"'), F.lit(1))))
    ids = durable(calls.select("conv_id", "id").distinct())
    edges = calls.select("conv_id", "id", uses.alias("used")).distinct()
    open_ = durable(edges.join(ids.withColumnRenamed("id", "used"), ["conv_id", "used"]))  # unknown ids are plain text
    levels = durable(ids.join(open_, ["conv_id", "id"], "left_anti").withColumn("level", F.lit(0)))
    latest = levels
    while not open_.isEmpty() and not latest.isEmpty():
        known = levels.withColumnsRenamed({"id": "used", "level": "below"})
        latest = durable(open_.join(known, ["conv_id", "used"], "left").groupBy("conv_id", "id").agg(
            F.max("below").alias("below"), F.count_if(F.col("below").isNull()).alias("waits")).where("waits = 0").select(
            "conv_id", "id", (F.col("below") + 1).alias("level")))
        levels = levels.union(latest)
        open_ = durable(open_.join(latest, ["conv_id", "id"], "left_anti"))
    return levels


def link_tool_calls(messages: DataFrame, schemas: dict[str, Schema]) -> DataFrame:
    """(conv_id, level, turn, nth, id, name, valid, status, result_turn, record) for each call and each stray result.

    ``messages`` has conv_id, turn, role, text, ``tool_calls`` (id, name, arguments as JSON text) and
    ``tool_call_id``. Sorted by level, turn and nth, every call follows those whose results it uses; calls in a
    circle have no level. ``status`` is linked, unanswered (no result) or stray (no call). The first of several results
    counts. ``record`` is canonical JSON: sorted keys, no white space, arguments as given if they are not valid.
    A null id links with nothing.
    """
    calls = durable(messages.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode("tool_calls").alias("nth", "call")).select("conv_id", "turn", "nth", "call.*"))
    results = messages.where("role = 'tool'").groupBy("conv_id", F.col("tool_call_id").alias("id")).agg(
        F.min(F.struct("turn", "text")).alias("result"))
    valid = F.lit(False)
    arguments = F.regexp_extract(F.to_json(F.struct(F.col("arguments").alias("a"))), r'(?s)^\{"a":(.*)\}$', 1)  # as a JSON string
    for name, schema in schemas.items():
        own = F.col("name") == name
        valid = F.when(own, _valid(F.col("arguments"), schema)).otherwise(valid)
        arguments = F.when(own & _valid(F.col("arguments"), schema), _canonical(F.col("arguments"), schema)).otherwise(arguments)
    checked = calls.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn("arguments", F.when(F.col("arguments").isNull(), "null").otherwise(arguments))
    placed = checked.join(_levels(calls), ["conv_id", "id"], "left")
    linked = placed.withColumn("_call", F.lit(True)).join(results, ["conv_id", "id"], "full")
    status = F.when(F.col("_call").isNull(), "stray").when(F.col("result").isNull(), "unanswered").otherwise("linked")
    rest = F.to_json(F.struct("id", "name", F.col("result.text").alias("result")))
    record = F.when(F.col("_call").isNull(), rest).otherwise(
        F.concat(F.lit('{"arguments":'), "arguments", F.when(rest == "{}", "}").otherwise(F.concat(F.lit(","), F.substring(rest, 2, 1 << 30)))))
    return linked.select("conv_id", "level", "turn", "nth", "id", "name", "valid", status.alias("status"),
                         F.col("result.turn").alias("result_turn"), record.alias("record"))
