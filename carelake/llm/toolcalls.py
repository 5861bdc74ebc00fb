"""Link the tool calls of chat logs with their results and serialise them canonically."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.rows import limit_batches
from carelake.session import cut_lineage

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def _is(value, kind: str) -> bool:
    if kind in ("number", "integer"):
        number = isinstance(value, int | float) and not isinstance(value, bool)
        return number and (kind == "number" or value == math.floor(value))
    return isinstance(value, _TYPES[kind])


def schema_error(value, schema: dict, at: str = "$") -> str | None:
    """First way in which a JSON value breaks a schema, or None.

    Knows ``type, enum, properties, required, additionalProperties, items, minimum,
    maximum, minLength`` and ``maxLength`` of JSON Schema.
    """
    kinds = schema.get("type", [])
    if kinds and not any(_is(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return f"{at}: not of type {kinds}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        return f"{at}: length out of range"
    if _is(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := schema_error(x, schema["items"], f"{at}[{i}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := sorted(set(schema.get("required", [])) - set(value)):
            return f"{at}: {missing[0]} is missing"
        if schema.get("additionalProperties") is False and (extra := sorted(set(value) - set(known))):
            return f"{at}: {extra[0]} is not allowed"
        return next((e for k in sorted(set(known) & set(value)) if (e := schema_error(value[k], known[k], f"{at}.{k}"))), None)
    return None


def _refuse_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _number(text: str, kind: type = float) -> float:
    if math.isinf(float(text)):
        raise OverflowError
    return kind(text)


def read_arguments(text: str | None) -> tuple[object, str | None]:
    """Value of a JSON text, or the text itself and why it can't be used: no JSON, numbers beyond 64-bit floats, or half characters."""
    try:
        value = json.loads(text or "", parse_constant=_refuse_constant, parse_float=_number, parse_int=lambda x: _number(x, int))
        canonical_json(value).encode()
        return value, None
    except OverflowError:
        return text, "$: a number is too large"
    except UnicodeEncodeError:
        return text, "$: a character is incomplete"
    except (ValueError, RecursionError):
        return text, "$: not JSON"


def canonical_json(value) -> str:
    """One spelling for equal values: sorted keys, no spaces, no escapes that aren't needed."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def call_levels(calls: DataFrame) -> DataFrame:
    """Number of calls that come before each call in its chain of parents.

    ``calls`` has unique ``conv_id, call_id`` and a ``parent_id``. Sorting by the level puts each
    call after the one it builds on. Pointers are doubled in every round, so a chain of n
    calls takes log2(n) joins. Parents that don't exist are ignored; calls in or behind a
    circle get NULL.
    """
    parents = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(1).alias("steps"))
    nodes = cut_lineage(calls.select("conv_id", "call_id", "parent_id").join(parents, ["conv_id", "parent_id"], "left")
                        .select("conv_id", "call_id", F.when(F.col("steps").isNotNull(), F.col("parent_id")).alias("up"),
                                F.coalesce("steps", F.lit(0)).alias("level")))
    total, reach = nodes.count(), 1
    while reach <= total and not nodes.filter("up is not null").isEmpty():
        above = nodes.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        nodes = cut_lineage(nodes.join(above, ["conv_id", "up"], "left")
                            .select("conv_id", "call_id", F.col("next").alias("up"),
                                    (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")))
        reach *= 2
    return nodes.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def pair_by_turn(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Every call with its own result, also where a conversation uses an identifier again.

    In order of turns, calls of one identifier alternate with results. Results are dealt in order to the calls
    since the results before; if there are fewer, the last calls get them, as the earlier ones were given up. Results left over
    have no call. Returns ``conv_id, call_id, number`` (of the call among those of its identifier)``, call, result, n_calls, n_results``.
    """
    keys = ["conv_id", "call_id"]
    events = (calls.select(*keys, F.lit(0).alias("kind"), F.struct("turn", "name", "arguments", "parent_id").alias("call"))
              .unionByName(results.select(*keys, F.lit(1).alias("kind"), F.struct("turn", "content").alias("result")), allowMissingColumns=True))
    # Without a turn, calls come first and results last.
    order = [F.coalesce("call.turn", "result.turn", F.when(F.col("kind") == 0, F.lit(-1 << 63)).otherwise(F.lit((1 << 63) - 1))), "kind", "call", "result"]
    in_order, of_key = Window.partitionBy(*keys).orderBy(*order), Window.partitionBy(*keys)
    is_call, is_result = (F.col("kind") == 0).cast("long"), F.col("kind").cast("long")
    opens = ((F.col("kind") == 0) & (F.lag("kind", 1, 1).over(in_order) == 1)).cast("int")
    rows = Window.unboundedPreceding, Window.currentRow
    numbered = (events.withColumn("opens", opens)
                .withColumn("round", F.sum("opens").over(in_order.rowsBetween(*rows)))
                .withColumn("number", F.sum(is_call).over(in_order.rowsBetween(*rows)))
                .withColumn("n_calls", F.sum(is_call).over(of_key)).withColumn("n_results", F.sum(is_result).over(of_key)))
    of_round = Window.partitionBy(*keys, "round")
    given_up = F.greatest(F.sum(is_call).over(of_round) - F.sum(is_result).over(of_round), F.lit(0))
    place = F.row_number().over(Window.partitionBy(*keys, "round", "kind").orderBy(*order))
    return (numbered.withColumn("place", place + F.when(F.col("kind") == 1, given_up).otherwise(0))
            .groupBy(*keys, "round", "place").agg(
                F.min(F.when(F.col("kind") == 0, F.col("number"))).alias("number"), F.max("call").alias("call"), F.max("result").alias("result"),
                F.max("n_calls").alias("n_calls"), F.max("n_results").alias("n_results"))
            .drop("round", "place"))


def parent_numbers(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, number, parent_id, parent_number``: which call of the parent's identifier is meant.

    That is the latest one up to the call's own turn, else the first one after it. A call that names its own identifier means the one before.
    """
    own = calls.select("conv_id", F.col("call_id").alias("id"), "turn", F.lit(0).alias("refers"), F.col("number").alias("known"))
    refers = calls.filter("parent_id is not null").select(
        "conv_id", F.col("parent_id").alias("id"), "turn", F.lit(1).alias("refers"), "call_id", "number")
    of_id = Window.partitionBy("conv_id", "id")
    before = of_id.orderBy("turn", "refers", "known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (own.unionByName(refers, allowMissingColumns=True)
             .withColumn("latest", F.coalesce(F.max("known").over(before), F.min("known").over(of_id))).filter("refers = 1"))
    meant = F.when(F.col("id") == F.col("call_id"), F.greatest(F.col("number") - 1, F.lit(1))).otherwise(F.col("latest"))
    return found.select("conv_id", "call_id", "number", F.col("id").alias("parent_id"), meant.alias("parent_number"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call, and for each result without a call of its own.

    ``calls`` has ``conv_id, turn, call_id, parent_id, name, arguments`` (JSON text) and
    ``results`` has ``conv_id, turn, call_id, content``. Where an identifier is repeated in a
    conversation, each call gets its own result by turn (see :func:`pair_by_turn`), and
    ``n_calls`` and ``n_results`` tell how many there were. Rows without an identifier stay
    unlinked and are returned each by itself.

    Returns ``conv_id, level, turn, call_id, name, n_calls, n_results, status, error, message``.
    Order by ``conv_id, level, turn, call_id`` to get calls after those they build on. ``status`` is
    ``ok``, ``invalid`` (the arguments are no JSON or break the tool's schema), ``unknown_tool``,
    ``circular``, ``no_result`` or ``no_call``. ``message`` is the pair as canonical JSON.
    """
    limit_batches(calls)
    keys = ["conv_id", "call_id"]
    call = F.struct("turn", "name", "arguments", "parent_id")
    result = F.struct("turn", "content")
    lone_calls = calls.filter("conv_id is null or call_id is null").select(
        *keys, call.alias("call"), F.lit(1).cast("long").alias("n_calls"))
    lone_results = results.filter("conv_id is null or call_id is null").select(
        *keys, result.alias("result"), F.lit(1).cast("long").alias("n_results"))
    pairs = cut_lineage(pair_by_turn(calls.dropna(subset=keys), results.dropna(subset=keys)))
    parents = parent_numbers(pairs.filter("number is not null").select(*keys, "number", "call.turn", "call.parent_id"))
    one = lambda number, name: F.concat_ws(":", number, name)
    nodes = (pairs.filter("number is not null").select(*keys, "number").join(parents, [*keys, "number"], "left")
             .select("conv_id", one("number", "call_id").alias("call_id"),
                     F.when(F.col("parent_number").isNotNull(), one("parent_number", "parent_id")).alias("parent_id")))
    levels = call_levels(nodes).withColumnRenamed("call_id", "node")
    linked = (pairs.withColumn("node", F.when(F.col("number").isNotNull(), one("number", "call_id")))
              .join(levels, ["conv_id", "node"], "left").drop("node", "number")
              .unionByName(lone_calls.withColumn("level", F.lit(0)), allowMissingColumns=True)
              .unionByName(lone_results, allowMissingColumns=True))
    flat = linked.select(
        "conv_id", F.col("level").cast("long").alias("level"), F.coalesce("call.turn", "result.turn").cast("long").alias("turn"),
        "call_id", "call.name", "call.arguments", "result.content", F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"), F.col("call").isNotNull().alias("called"), F.col("result").isNotNull().alias("answered"))

    def judge(name: str | None, arguments: str | None, content: str | None, called: bool, answered: bool, level) -> tuple:
        if not called:
            return "no_call", None, canonical_json({"result": content})
        value, error = read_arguments(arguments)
        if error is None and name in schemas:
            error = schema_error(value, schemas[name])
        status = "invalid" if error else "unknown_tool" if name not in schemas else None
        status = status or ("circular" if pd.isna(level) else "ok" if answered else "no_result")
        return status, error, canonical_json({"name": name, "arguments": value, "result": content})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            judged = [judge(*row) for row in frame[["name", "arguments", "content", "called", "answered", "level"]]
                      .astype(object).where(lambda x: x.notna(), None).itertuples(index=False)]
            yield frame.drop(columns=["arguments", "content", "called", "answered"]).assign(
                **dict(zip(("status", "error", "message"), zip(*judged, strict=True) if judged else ((), (), ()), strict=True)))

    return flat.mapInPandas(run, "conv_id long, level long, turn long, call_id string, name string, n_calls long, "
                                 "n_results long, status string, error string, message string")
