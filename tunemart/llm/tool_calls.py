"""Tool calls in chat training data: linked with their results, checked, ordered and written as canonical JSON."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.llm.shared import saved

# An argument may stand for the result of another call: "${call id}".
REFERENCE = r"\$\{([^{}]+)\}"

_KINDS = {"integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "FLOAT"], "string": ["STRING"], "boolean": ["BOOLEAN"]}


@dataclass(frozen=True)
class Parameter:
    """An argument of a tool: its kind (integer, number, string or boolean) and whether it must be given."""

    kind: str
    required: bool = True


def _argument_errors(schemas: Mapping[str, Mapping[str, Parameter]]) -> Column:
    """What is wrong with a call's tool and arguments, as an array of texts."""
    errors = [
        F.when(F.col("tool").isNull() | ~F.col("tool").isin(list(schemas)), F.lit("unknown tool")),
        F.when(F.col("given").isNull(), F.lit("arguments are no JSON object")),
    ]
    for tool, parameters in schemas.items():
        called = (F.col("tool") == tool) & F.col("given").isNotNull()
        extra = F.array_except(F.map_keys("given"), F.array(*map(F.lit, parameters)).cast("array<string>"))
        errors.append(F.when(called & (F.size(extra) > 0), F.concat(F.lit("unknown argument "), F.array_join(F.array_sort(extra), ", "))))
        for name, parameter in parameters.items():
            value = F.try_variant_get("value", f"$.{name}", "variant")
            kind = F.schema_of_variant(value)
            fits = kind.isin(_KINDS[parameter.kind]) | F.try_variant_get("value", f"$.{name}", "string").rlike(f"^{REFERENCE}$")
            if parameter.kind == "number":
                fits = fits | kind.startswith("DECIMAL")
            missing = value.isNull() | (kind == "VOID")
            errors.append(F.when(called & ~missing & ~fits, F.lit(f"{name} is no {parameter.kind}")))
            if parameter.required:
                errors.append(F.when(called & missing, F.lit(f"{name} is missing")))
    return F.array_compact(F.array(*errors))


def reference_steps(calls: DataFrame) -> DataFrame:
    """The order in which the calls of a conversation can run.

    ``calls`` has conv_id, call_id, number (which tells calls with the same id
    apart), turn and arguments.  A reference to a repeated id means its last call
    in an earlier turn, or else its first one from then on.

    Returns conv_id, call_id, number and step for the calls that refer to others:
    one more than the largest step among those, where calls without references
    have step 0.  Calls that refer to a missing call, or to each other in a
    circle, get no row, nor do calls without a conversation or an id.  Each round
    settles the calls whose last open reference was settled before, so there are
    as many rounds as the longest chain has links.
    """
    key, target = ["conv_id", "call_id", "number"], ["conv_id", "needs", "needs_number"]
    calls = calls.where("conv_id is not null and call_id is not null")
    references = calls.select(*key, "turn", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needs"))
    targets = calls.select("conv_id", "turn", F.col("call_id").alias("needs"), F.col("number").alias("target"))
    by_turn = Window.partitionBy("conv_id", "needs").orderBy("turn")
    earlier = F.max("target").over(by_turn.rangeBetween(Window.unboundedPreceding, -1))
    later = F.min("target").over(by_turn.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    resolved = references.unionByName(targets, allowMissingColumns=True).withColumn("needs_number", F.coalesce(earlier, later))
    waiting = saved(resolved.where("call_id is not null").select(*key, "needs", "needs_number"), "references")
    settled = calls.join(waiting, key, "left_anti").select(*(F.col(k).alias(t) for k, t in zip(key, target, strict=True)))
    steps, step = None, 0
    while True:
        step += 1
        rest = saved(waiting.join(settled, target, "left_anti").select(*key, "needs", "needs_number"), "open-references")
        ready = saved(waiting.select(key).distinct().join(rest, key, "left_anti").withColumn("step", F.lit(step)), "settled-calls")
        steps = ready if steps is None else steps.union(ready)
        if ready.isEmpty():
            return steps
        waiting, settled = rest, ready.select(*(F.col(k).alias(t) for k, t in zip(key, target, strict=True)))


def _linked(tools: DataFrame) -> DataFrame:
    """Calls with their results: conv_id, call_id, number (of the call within its id), call and result.

    A result belongs to the last turn that called its id before it, or else to
    the first one.  Within such a turn the first call gets the first result, the
    second the second and so on; what is left over stays alone, as does every row
    without a conversation or an id.
    """
    same = Window.partitionBy("conv_id", "call_id")
    call_turn = F.when(~F.col("is_result"), F.col("turn"))
    before = F.max(call_turn).over(same.orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    order = ["turn", "tool", "arguments", "text"]
    call, result = F.when(~F.col("is_result"), F.struct("turn", "tool", "arguments")), F.when(F.col("is_result"), F.struct("turn", "text"))
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    alone = tools.where(~has_key).select("conv_id", "call_id", F.lit(None).cast("int").alias("number"), call.alias("call"), result.alias("result"))
    placed = (
        tools.where(has_key)
        .withColumn("number", F.row_number().over(same.orderBy("is_result", *order)))
        .withColumn("early", before.isNull())
        .withColumn("asked", F.coalesce(before, F.min(call_turn).over(same)))
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "call_id", "asked", "is_result").orderBy("early", *order))))
    pairs = placed.groupBy("conv_id", "call_id", "asked", "place").agg(
        F.max(F.when(~F.col("is_result"), F.col("number"))).alias("number"), F.max(call).alias("call"), F.max(result).alias("result"))
    return pairs.drop("asked", "place").unionByName(alone)


def format_conversations(messages: DataFrame, schemas: Mapping[str, Mapping[str, Parameter]]) -> DataFrame:
    """One line of canonical JSON per message, calls joined with their results.

    ``messages`` has the columns conv_id, turn, role, text, call_id, tool and
    arguments (JSON text).  A row with the role ``tool`` is a result, another
    one with a call_id is a call, the rest are plain messages.

    Returns conv_id, turn, step, role, call_id, errors and json; ordered by step
    and turn, no call stands before one whose result it uses.  Keys are sorted
    and blanks dropped, so equal content gives equal text.  An id may be used
    again in a conversation: every call gives a line, with the result that
    follows it.  ``errors`` names what breaks the schema, a missing result and
    references that cannot be met (step null); a result without a call gives a
    line of its own.  So do calls and results with a null conversation and
    results with a null id, which link with nothing.
    """
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    turn = F.col("turn").cast("bigint").alias("turn")
    plain = messages.where(F.col("call_id").isNull() & ~is_result).select(
        "conv_id", turn, F.lit(0).alias("step"), "role", F.lit(None).cast("string").alias("call_id"),
        F.array().cast("array<string>").alias("errors"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"))
    tools = messages.where(F.col("call_id").isNotNull() | is_result).select("conv_id", "call_id", turn, "tool", "arguments", "text", is_result.alias("is_result"))
    linked = saved(_linked(tools).select("conv_id", "call_id", "number", F.col("call").isNotNull().alias("is_call"), "call.*", "result"), "linked-calls")
    linked = linked.join(reference_steps(linked.where("is_call")), ["conv_id", "call_id", "number"], "left")
    read = linked.withColumn("value", F.try_parse_json("arguments")).withColumn("given", F.from_json("arguments", "map<string,string>"))
    called, refers = F.col("is_call"), F.coalesce(F.col("arguments").rlike(REFERENCE), F.lit(False))
    others = F.array_compact(F.array(
        F.when(called & F.col("result").isNull(), F.lit("no result")), F.when(~called, F.lit("no call")),
        F.when(refers & F.col("step").isNull(), F.lit("references cannot be met"))))
    line = F.struct(
        F.col("value").alias("arguments"), F.when(called & F.col("value").isNull(), F.col("arguments")).alias("arguments_text"),
        F.col("call_id").alias("id"), F.col("result.text").alias("result"), F.col("tool"))
    tools = read.select(
        "conv_id", F.coalesce("turn", "result.turn").alias("turn"), F.when(refers, F.col("step")).otherwise(0).alias("step"),
        F.when(called, "tool_call").otherwise("tool").alias("role"), "call_id",
        F.concat(F.when(called, _argument_errors(schemas)).otherwise(F.array().cast("array<string>")), others).alias("errors"), F.to_json(line).alias("json"))
    return plain.unionByName(tools)
