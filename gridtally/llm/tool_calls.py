"""Format tool-use conversations for training: validate calls, pair them with results and serialise to canonical JSON.

Messages have ``conv_id``, ``turn``, ``role`` and ``text`` columns. Messages that call tools also have ``tool_calls``,
an array of (``id``, ``name``, ``arguments`` as a JSON string), and messages with role ``tool`` have the matching
``tool_call_id``. An argument ``{"$result": ID}`` references the result of another call, which must come first.

Calls within a message are sorted topologically. Messages are linked by hash joins on the call id, so no task has to
hold a whole conversation. Invalid records are retained, with their error codes listed in ``problems``:

======================= ===================================================================================
``unknown_tool``        no schema is defined for the tool name
``invalid_json``        the arguments are null or not a single JSON value; they are kept as a string
``schema PATH: RULE``   the arguments violate the given schema rule
``cycle``               the call is in or depends on a dependency cycle; it is placed last in its message
``missing_dependency``  the call depends on a call that is neither in its message nor in an earlier turn
``repeated_id``         an earlier call in the conversation has the same id and is matched to the result
``unanswered``          the call has no matching result, or its id is null
``orphan_result``       the result has no matching call; it keeps its original turn
``repeated_result``     an earlier result has the same id; the duplicate keeps its original turn
``early_result``        the result's turn precedes its call's turn; it is still moved after the call
======================= ===================================================================================
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridtally.llm.canonical_json import canonical, parse_strict_json
from gridtally.llm.frames import apply_arrow_udf, limit_batch_bytes
from gridtally.llm.json_schema import Schema, check_schema, iter_violations
from gridtally.llm.scratch import materialise
from gridtally.operators.relational import null_safe_join, with_join_hint

CALLS_TYPE = "array<struct<id string, name string, arguments string>>"
REFERENCE_KEY = "$result"

_CALL_KEY = ["conv_id", "call_id"]
_PART_KEY = ["conv_id", "part"]
_TURN_KEY = ["conv_id", "turn"]
# Memory overhead per event, excluding its text.
_EVENT_OVERHEAD_BYTES = 200
_STRING_LIST_TYPE = pa.list_(pa.string())
_PLANNED_CALLS_TYPE = pa.list_(
    pa.struct(
        {
            "call_id": pa.string(),
            "name": pa.string(),
            "json": pa.string(),
            "needs": _STRING_LIST_TYPE,
            "problems": _STRING_LIST_TYPE,
        }
    )
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link tool calls to their results and return one event per text message, call and result.

    The output columns are ``conv_id``, ``position``, ``kind``, ``call_id``, ``json``, ``problems`` and ``n_bytes``
    (the size of the event's text or call). ``tools`` maps each tool name to its argument schema. The ``tool_calls``
    and ``tool_call_id`` input columns are optional.

    Sort a conversation by ``position`` to get the training order. Null turns sort first, messages within a turn are
    ordered by content hash, and null conversation ids are treated as one conversation. A null role or text becomes
    JSON null, but a message with calls and no text emits only its calls. Duplicate rows produce duplicate events.
    """
    for schema in tools.values():
        check_schema(schema)
    limit_batch_bytes(messages.sparkSession)
    messages = _normalise_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    has_calls = coalesce(size("calls") > 0, lit(False))

    planned_calls = apply_arrow_udf(
        partial(_plan_messages, tools), _PLANNED_CALLS_TYPE, "calls"
    )
    calls = messages.filter(has_calls).select(
        "conv_id", "position", posexplode(planned_calls)
    )
    calls = materialise(
        calls.select(
            "conv_id",
            _position_with_step("position", 2 * col("pos") + 1).alias("position"),
            "col.*",
        )
    )
    results = messages.filter(is_result)
    links = materialise(_first_call_and_result_per_id(calls, results)).hint(
        "shuffle_hash"
    )

    text_events = messages.filter(
        ~is_result & (~has_calls | (col("text") != ""))
    ).withColumns(
        {
            "kind": lit("text"),
            "call_id": lit(None),
            "name": lit(None),
            "problems": array(),
        }
    )
    columns = [
        "conv_id",
        "position",
        "kind",
        "call_id",
        "problems",
        "n_bytes",
        "role",
        "text",
        "name",
    ]
    content_events = (
        _link_results(results, links)
        .select(*columns)
        .union(text_events.select(*columns))
    )
    content_events = content_events.withColumn(
        "json",
        apply_arrow_udf(_serialise, pa.string(), "role", "text", "call_id", "name"),
    )
    output_columns = [
        "conv_id",
        "position",
        "kind",
        "call_id",
        "json",
        "problems",
        "n_bytes",
    ]
    return content_events.select(*output_columns).union(
        _link_calls(calls, links).select(*output_columns)
    )


def build_transcripts(
    events: DataFrame, turns_per_part: int = 1024, section_bytes: int = 8 * 2**20
) -> DataFrame:
    """Build one canonical JSON document per ``conv_id``, ``part`` and ``section``, with event and call counts.

    Each part spans ``turns_per_part`` turn numbers and has a single section, 0, unless it exceeds ``section_bytes``.
    Oversized parts are split at message boundaries into ascending sections of roughly that size, even when many
    messages share a turn. A call always stays with its result. A message with a null turn becomes its own document
    with a null part. Events are deduplicated.
    """
    if min(turns_per_part, section_bytes) < 1:
        raise ValueError("parts and sections must have a positive size")
    turn = col("position.turn")
    events = _assign_sections(
        events.withColumns({"turn": turn, "part": floor(turn / turns_per_part)}),
        section_bytes,
    )
    null_turn_key = when(turn.isNull(), col("position.message")).alias("loose")
    sorted_events = sort_array(
        collect_set(struct("position", "kind", "json", "problems"))
    )
    sections = events.groupBy(*_PART_KEY, "section", null_turn_key).agg(
        sorted_events.alias("events")
    )
    return sections.select(
        *_PART_KEY,
        "section",
        size("events").alias("n_events"),
        size(F.filter("events.kind", lambda kind: kind == "call")).alias("n_calls"),
        array_sort(array_distinct(flatten("events.problems"))).alias("problems"),
        concat(lit('{"messages":['), array_join("events.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def topological_sort(dependencies: Sequence[set[int]]) -> list[int]:
    """Return node indices in dependency order, breaking ties by input order and omitting nodes blocked by a cycle."""
    in_degree = [len(node_dependencies) for node_dependencies in dependencies]
    dependents = [[] for _ in dependencies]
    for node, node_dependencies in enumerate(dependencies):
        for dependency in node_dependencies:
            dependents[dependency].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def _normalise_messages(messages: DataFrame) -> DataFrame:
    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in messages.columns else lit(None)).cast(data_type)

    content_columns = [
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in ("role", "text")
    ]
    content_columns += [
        column_or_null("tool_calls", CALLS_TYPE).alias("calls"),
        column_or_null("tool_call_id", "string").alias("call_id"),
    ]
    message_hash = xxhash64(*content_columns).alias("message")
    position = struct(
        col("turn").cast("long").alias("turn"), message_hash, lit(0).alias("step")
    )
    n_bytes = coalesce(octet_length(col("text").cast("string")), lit(0))
    return messages.select(
        "conv_id",
        position.alias("position"),
        *content_columns,
        n_bytes.alias("n_bytes"),
    )


def _assign_sections(events: DataFrame, section_bytes: int) -> DataFrame:
    """Add ``section``: the message's estimated byte offset within its part, floor-divided by ``section_bytes``."""
    total_bytes = F.sum(col("n_bytes") + _EVENT_OVERHEAD_BYTES).alias("weight")
    event_sizes = events.filter("turn IS NOT NULL").select(
        *_PART_KEY, "turn", "position", "n_bytes"
    )
    oversized_parts = materialise(
        event_sizes.groupBy(*_PART_KEY)
        .agg(total_bytes)
        .filter(col("weight") > section_bytes)
        .select(*_PART_KEY)
    )
    if oversized_parts.isEmpty():
        return events.withColumn("section", lit(0).cast("long"))

    distinct_events = null_safe_join(
        event_sizes, with_join_hint(oversized_parts), _PART_KEY, "left_semi"
    ).distinct()
    turn_offset = F.sum("weight").over(
        Window.partitionBy(*_PART_KEY).orderBy("turn")
    ) - col("weight")
    turns = materialise(
        distinct_events.groupBy(*_PART_KEY, "turn")
        .agg(total_bytes)
        .select(*_TURN_KEY, "weight", turn_offset.alias("before"))
    )
    # Messages within a turn are ordered by a uniformly distributed hash, so the hash approximates their relative offset.
    message_offset = col("before") + col("weight") * (
        col("position.message") / 2.0**64 + 0.5
    )
    section = coalesce(floor(message_offset / section_bytes), lit(0))
    return null_safe_join(events, with_join_hint(turns), _TURN_KEY, "left").withColumn(
        "section", section
    )


def _position_with_step(position_column: str, step: Column) -> Column:
    return col(position_column).withField("step", step)


def _first_call_and_result_per_id(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and first result per call id. This narrow table is the build side of the hash joins."""
    call_positions = calls.select(*_CALL_KEY, struct("position", "name").alias("call"))
    occurrences = call_positions.unionByName(
        results.select(*_CALL_KEY, col("position").alias("result")),
        allowMissingColumns=True,
    )
    aggregations = [F.min(name).alias(name) for name in ("call", "result")]
    return (
        occurrences.filter("call_id IS NOT NULL").groupBy(*_CALL_KEY).agg(*aggregations)
    )


def _matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array column with the names of the SQL conditions that evaluate to true."""
    return array_compact(
        array(*[when(expr(condition), name) for name, condition in conditions.items()])
    )


def _link_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = null_safe_join(
        calls.select("conv_id", "position", explode("needs").alias("call_id")),
        links,
        _CALL_KEY,
        "left",
    )
    unresolved = dependencies.filter("(call.position.turn < position.turn) IS NOT TRUE")
    unresolved = materialise(
        unresolved.selectExpr("conv_id", "position", "true AS is_unmet").distinct()
    ).hint("shuffle_hash")
    joined = null_safe_join(
        null_safe_join(calls, links, _CALL_KEY, "left"),
        unresolved,
        ["conv_id", "position"],
        "left",
    )
    problem_conditions = {
        "missing_dependency": "is_unmet",
        "repeated_id": "call.position != position",
        "unanswered": "result IS NULL",
    }
    problems = concat("problems", _matching_condition_names(problem_conditions))
    return joined.withColumns(
        {"kind": lit("call"), "problems": problems, "n_bytes": octet_length("json")}
    )


def _link_results(results: DataFrame, links: DataFrame) -> DataFrame:
    problem_conditions = {
        "orphan_result": "call IS NULL",
        "repeated_result": "result != position",
        "early_result": "result = position AND position.turn < call.position.turn",
    }
    position_after_call = _position_with_step(
        "call.position", col("call.position.step") + 1
    )
    position = coalesce(
        when(col("result") == col("position"), position_after_call), "position"
    )
    joined = null_safe_join(results, links, _CALL_KEY, "left").withColumn(
        "problems", _matching_condition_names(problem_conditions)
    )
    return joined.withColumns(
        {"kind": lit("result"), "name": col("call.name"), "position": position}
    )


def _plan_messages(tools: Mapping[str, Schema], messages: pa.Array) -> pa.Array:
    return pa.array(
        [_plan_calls(tools, calls or ()) for calls in messages.to_pylist()],
        _PLANNED_CALLS_TYPE,
    )


def _plan_calls(
    tools: Mapping[str, Schema], calls: Sequence[dict | None]
) -> list[dict]:
    """Validate and topologically sort one message's calls, leaving only cross-message dependencies in ``needs``."""
    validated = [_validate_call(tools, call or {}) for call in calls]
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(validated)))
    }
    order = topological_sort(
        [
            {
                index_by_id[dependency]
                for dependency in call["needs"]
                if dependency in index_by_id
            }
            for call in validated
        ]
    )
    blocked_by_cycle = sorted(set(range(len(validated))) - set(order))
    for index in blocked_by_cycle:
        validated[index]["problems"].append("cycle")
    return [
        validated[index]
        | {"needs": sorted(validated[index]["needs"].difference(index_by_id))}
        for index in order + blocked_by_cycle
    ]


def _validate_call(tools: Mapping[str, Schema], call: Mapping[str, str | None]) -> dict:
    call_id, name, arguments = map(call.get, ("id", "name", "arguments"))

    def serialise_call(value: Any) -> str:
        return canonical(
            {
                "role": "assistant",
                "tool_call": {"id": call_id, "name": name, "arguments": value},
            }
        )

    try:
        parsed = parse_strict_json(arguments or "")
        # Encoding rejects lone surrogates, which can be escaped in JSON but are invalid in UTF-8.
        call_json, dependencies = serialise_call(parsed).encode(), set(
            _find_references(parsed)
        )
        problems = [
            f"schema {violation}"
            for violation in iter_violations(
                parsed, tools.get(name, True), _is_reference
            )
        ]
    except (ValueError, RecursionError):
        call_json, dependencies, problems = (
            serialise_call(arguments).encode(),
            set(),
            ["invalid_json"],
        )
    tool_problems = [] if name in tools else ["unknown_tool"]
    return {
        "call_id": call_id,
        "name": name,
        "json": call_json,
        "needs": dependencies,
        "problems": tool_problems + problems,
    }


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _find_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _find_references(child)


def _serialise(*columns: pa.Array) -> pa.Array:
    events = [
        {"role": role, "content": text}
        | ({"tool_call_id": call_id, "name": name} if role == "tool" else {})
        for role, text, call_id, name in zip(
            *(values.to_pylist() for values in columns)
        )
    ]
    return pa.array(map(canonical, events), pa.string(), size=len(events))
