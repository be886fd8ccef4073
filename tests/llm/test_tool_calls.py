"""Tests for tool call validation and linking. All chat turns and tool calls are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.canonical_json import canonical, parse_strict_json
from gridtally.llm.json_schema import check_schema, iter_violations
from gridtally.llm.tool_calls import (
    CALLS_TYPE,
    link_tool_calls,
    topological_sort,
    build_transcripts,
)
from tests.llm.support import table
from tests.support import get_physical_plan

SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "x": {"type": "integer", "minimum": 0},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"anyOf": [{"enum": [1, None]}, {"type": "string"}]},
        },
    },
    "required": ["x"],
    "additionalProperties": False,
}
TREE_TOOL_SCHEMA = {
    "$defs": {
        "Node": {
            "properties": {"below": {"items": {"$ref": "#/$defs/Node"}}},
            "required": ["below"],
        }
    },
    "$ref": "#/$defs/Node",
}
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()


def make_tool_call_turn(conv_id, turn, *calls, text=None, name="add"):
    return (
        conv_id,
        turn,
        "assistant",
        text,
        [(call_id, name, arguments) for call_id, arguments in calls],
        None,
    )


def answers(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_args(call_id):
    return json.dumps({"x": {"$result": call_id}})


@given(
    st.recursive(
        SCALARS,
        lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
        max_leaves=12,
    )
)
@settings(deadline=None)
def test_canonical_json_preserves_value_and_normalizes_formatting(value):
    text = canonical(value)
    assert json.loads(text) == value
    assert (
        canonical(parse_strict_json(json.dumps(value, indent=2, sort_keys=True)))
        == text
    )


def test_numbers_escapes_and_key_order_are_canonical():
    numbers = canonical(
        parse_strict_json(
            "[1.0, -0.0, 1E21, 1e20, 0.000001, 1.50e-7, 12345678901234567890123]"
        )
    )
    assert (
        numbers
        == "[1,0,1e+21,100000000000000000000,0.000001,1.5e-7,12345678901234567890123]"
    )
    assert (
        canonical({"\ufb33": 1, "😀": "\x1f\n/é"}) == '{"😀":"\\u001f\\n/é","\ufb33":1}'
    )


@pytest.mark.parametrize(
    ("arguments", "broken"),
    [
        ({"x": 2.0, "tags": [None, "a"]}, []),
        ({"x": True}, ["$.x: type"]),
        ({"x": -1.5}, ["$.x: type", "$.x: minimum"]),
        ({"y": 1}, ["$: required", "$.y: not allowed"]),
        ({"x": 0, "tags": [1, True, 1.0]}, ["$.tags: maxItems", "$.tags[1]: anyOf"]),
        ([], ["$: type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, broken):
    assert list(iter_violations(arguments, ADD_TOOL_SCHEMA, lambda _: False)) == broken


@pytest.mark.parametrize(
    ("schema", "good", "bad", "broken"),
    [
        (
            TREE_TOOL_SCHEMA,
            {"below": [{"below": []}]},
            {"below": [{"below": [{}]}]},
            ["$.below[0].below[0]: required"],
        ),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, 2.5, 3, ["$: oneOf"]),
        ({"allOf": [{"minimum": 1}, {"maximum": 2}]}, 2, 3, ["$: maximum"]),
        ({"not": {"items": {"type": "string"}}}, [1], ["a"], ["$: not"]),
        ({"not": {"items": {"type": "string"}}}, ["not known yet"], [], ["$: not"]),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            [1, 2],
            ["$[0]: type", "$[1]: not allowed"],
        ),
        (
            {"uniqueItems": True},
            [1, True, "1"],
            [{"a": 1}, {"a": 1.0}],
            ["$: uniqueItems"],
        ),
        ({"multipleOf": 0.01}, 0.07, 0.075, ["$: multipleOf"]),
        ({"minProperties": 1, "maxProperties": 1}, {"a": 1}, {}, ["$: minProperties"]),
    ],
)
def test_validation_supports_refs_and_schema_composition(schema, good, bad, broken):
    check_schema(schema)
    violations = [
        list(iter_violations(value, schema, lambda node: node == "not known yet"))
        for value in (good, bad)
    ]
    assert violations == [[], broken]


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="contains"):
        check_schema(
            {"$defs": {"Tagged": {"properties": {"tags": {"contains": True}}}}}
        )


@pytest.mark.parametrize(
    "reference", ["#/$defs/Leaf", "other.json#/$defs/Node", "#/$defs/Node/required"]
)
def test_rejects_invalid_schema_reference(reference):
    with pytest.raises(ValueError, match="names no part"):
        check_schema(TREE_TOOL_SCHEMA | {"$ref": reference})


def test_topological_sort_is_stable_and_omits_nodes_blocked_by_cycles():
    assert topological_sort([{2}, set(), set(), {4}, {3}, {3}, {0, 1}]) == [1, 2, 0, 6]


def test_links_and_orders_tool_calls_and_reports_errors(spark):
    valid_args = '{ "x": 1.0 }'
    rows_by_problem = {
        "unknown_tool": [
            make_tool_call_turn(2, 0, ("a", valid_args), name=None),
            answers(2, 1, "a"),
        ],
        "schema $.x: minimum": [
            make_tool_call_turn(3, 0, ("a", '{"x": -1}')),
            answers(3, 1, "a"),
        ],
        "cycle": [
            make_tool_call_turn(
                4, 0, ("a", make_dependent_args("b")), ("b", make_dependent_args("a"))
            ),
            answers(4, 1, "a"),
            answers(4, 2, "b"),
        ],
        "missing_dependency": [
            make_tool_call_turn(5, 0, ("a", make_dependent_args("b"))),
            make_tool_call_turn(5, 1, ("b", valid_args)),
            *(answers(5, 2, call_id) for call_id in "ab"),
        ],
        "repeated_id": [
            make_tool_call_turn(6, 0, ("a", valid_args)),
            make_tool_call_turn(6, 2, ("a", valid_args)),
            answers(6, 1, "a"),
        ],
        "unanswered": [
            make_tool_call_turn(7, 0, ("a", valid_args), (None, valid_args))
        ],
        "orphan_result": [answers(8, 1, "a"), answers(8, 2, None)],
        "repeated_result": [
            make_tool_call_turn(9, 0, ("a", valid_args)),
            answers(9, 1, "a"),
            answers(9, 2, "a"),
        ],
        "early_result": [
            answers(None, 0, "a"),
            make_tool_call_turn(None, 1, ("a", valid_args)),
        ],
    }
    malformed_args = [
        None,
        "{",
        '{"x": 1, "x": 2}',
        '{"x": NaN}',
        '"\\ud800"',
        "[" * 100_000,
    ]
    rows_by_problem["invalid_json"] = [
        make_tool_call_turn(10, 0, *zip("abcdef", malformed_args)),
        *(answers(10, 1, call_id) for call_id in "abcdef"),
    ]
    valid_rows = [
        answers(1, 3, "first", "1"),
        *[
            make_tool_call_turn(
                1,
                1,
                ("second", make_dependent_args("first")),
                ("first", valid_args),
                text="One moment",
            )
        ]
        * 2,
        (1, 0, "user", "Add é"),
        answers(1, 2, "second", "2"),
        make_tool_call_turn(1, 4, ("third", make_dependent_args("second"))),
        answers(1, 9000, "third", None),
        (1, 5, None, "long " * 200_000),
    ]
    events_df = link_tool_calls(
        table(spark, sum(rows_by_problem.values(), valid_rows), SCHEMA),
        {"add": ADD_TOOL_SCHEMA},
    )
    assert "ShuffledHashJoin" in get_physical_plan(events_df)
    transcripts = {row.conv_id: row for row in build_transcripts(events_df).collect()}

    assert {conv_id: row.problems for conv_id, row in transcripts.items()} == {
        1: []
    } | {rows[0][0]: [problem] for problem, rows in rows_by_problem.items()}
    assert all(
        canonical(json.loads(row.json)) == row.json for row in transcripts.values()
    )
    messages = json.loads(transcripts[1].json)["messages"]
    sequence = [
        message["tool_call"]["id"] if "tool_call" in message else message["content"]
        for message in messages
    ]
    assert sequence == [
        "Add é",
        "One moment",
        "first",
        "1",
        "second",
        "2",
        "third",
        None,
        "long " * 200_000,
    ]
    assert messages[2:4] == [
        {
            "role": "assistant",
            "tool_call": {"arguments": {"x": 1}, "id": "first", "name": "add"},
        },
        {"content": "1", "name": "add", "role": "tool", "tool_call_id": "first"},
    ]


def test_splits_long_conversations_and_handles_null_turns_and_empty_input(spark):
    rows = [
        *((1, turn, "user", "hi") for turn in range(25)),
        (1, 3, "user", "tie"),
        (1, None, "user", "a"),
        (1, None),
    ]
    text_only_df = table(spark, rows, SCHEMA).drop("tool_calls", "tool_call_id")
    parts_df = build_transcripts(
        link_tool_calls(text_only_df, {}), turns_per_part=10
    ).orderBy("part")
    assert [(row.part, row.n_events) for row in parts_df.collect()] == [
        (None, 1),
        (None, 1),
        (0, 11),
        (1, 10),
        (2, 5),
    ]
    assert (
        build_transcripts(link_tool_calls(table(spark, [], SCHEMA), {})).collect() == []
    )


def test_splits_oversized_turn_into_bounded_sections_preserving_order_and_links(spark):
    tool_rows = [
        make_tool_call_turn(None, 1, (f"c{i}", '{"x": 1}')) for i in range(600)
    ]
    tool_rows += [answers(None, 2, f"c{i}") for i in range(600)]
    long_text_rows = [(1, turn, "user", "long " * 1000) for turn in range(40)]
    duplicate_rows = [(2, 0, "user", "hi"), (2, 1, "assistant", "hello")] * 500
    events_df = link_tool_calls(
        table(spark, tool_rows + long_text_rows + duplicate_rows, SCHEMA),
        {"add": ADD_TOOL_SCHEMA},
    )
    expected = {
        row.conv_id: json.loads(row.json)["messages"]
        for row in build_transcripts(events_df).collect()
    }

    reassembled = {conv_id: [] for conv_id in expected}
    sections = (
        build_transcripts(events_df, section_bytes=20_000).orderBy("section").collect()
    )
    for row in sections:
        reassembled[row.conv_id] += json.loads(row.json)["messages"]
    assert reassembled == expected
    assert max(len(row.json) for row in sections) < 30_000
    assert all(
        row.n_events == 2 * row.n_calls < 200 for row in sections if row.conv_id is None
    )
    assert len([row for row in sections if row.conv_id == 1]) <= 11
    assert [(row.section, row.n_events) for row in sections if row.conv_id == 2] == [
        (0, 2)
    ]
