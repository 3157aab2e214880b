"""Test tool-call linking and JSON Schema validation. All conversations are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodwire.llm.json_schema import find_violations
from moodwire.llm.tool_calls import link_tool_calls
from tests.helpers import create_df, records

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string, id int, origin string, problems int"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}
LONG_TEXT = "word " * 200_000
_RNG = random.Random(0)
DEPENDENCY_GRAPH = {
    f"c{n}": [f"c{dep}" for dep in range(n) if _RNG.random() < 0.15]
    for n in _RNG.sample(range(30), 30)
}


def call(identifier, *depends_on, name="add", arguments='{"n": 1}'):
    body = f'"name": "{name}", "id": "{identifier}", "depends_on": {json.dumps(depends_on)}, "arguments": {arguments}'
    return f"<tool_call>{{{body}}}</tool_call>"


def result(identifier, content=0):
    return "tool", json.dumps({"id": identifier, "content": content})


CONVERSATIONS = {
    1: [
        ("user", 'Say "é"\n'),
        result("b", {"z": [1, None], "a": "é"}),
        (
            "assistant",
            "First "
            + call("b", "a", arguments='{"z": 1.50, "n": 2}')
            + "then\n"
            + call("a"),
        ),
        result("a"),
        ("assistant", LONG_TEXT),
    ],
    2: [
        (
            "assistant",
            "".join(call(call_id, *deps) for call_id, deps in DEPENDENCY_GRAPH.items()),
        ),
        *map(result, sorted(DEPENDENCY_GRAPH)),
    ],
    3: [
        ("assistant", call("a", "b") + call("b", "a")),
        ("assistant", call("a") + call("c", "d", name="subtract")),
        (
            "assistant",
            call("d", "c", arguments=json.dumps('{"n": "1"}')) + '<tool_call>{"id": ',
        ),
        *map(result, "abc"),
        result("c", "again"),
        result("z"),
        ("tool", "not JSON"),
    ],
}


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
        for conv_id, turns in CONVERSATIONS.items()
        for turn, (role, text) in enumerate(turns)
    ]
    null_key_rows = [
        {},
        {"role": "assistant", "text": call("a")},
        {"role": "tool"},
        dict(zip(("role", "text"), result("a"))),
    ]
    by_conversation = defaultdict(list)
    for row in records(
        link_tool_calls(
            create_df(spark, (rows + null_key_rows) * 2, MESSAGES_SCHEMA), TOOLS
        ).orderBy("position")
    ):
        by_conversation[row["conv_id"]].append(row)
    return by_conversation


def test_messages_are_canonical_json_with_results_after_calls(linked):
    calls = [
        {"id": "a", "name": "add", "arguments": {"n": 1}},
        {
            "id": "b",
            "name": "add",
            "arguments": {"z": 1.5, "n": 2},
            "depends_on": ["a"],
        },
    ]
    expected = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "content": "First then", "tool_calls": calls},
        {"role": "tool", "tool_call_id": "a", "content": 0},
        {"role": "tool", "tool_call_id": "b", "content": {"z": [1, None], "a": "é"}},
        {"role": "assistant", "content": LONG_TEXT},
    ]
    canonical = [
        json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for message in expected
    ]
    assert [(row["message"], row["problems"]) for row in linked[1]] == [
        (message, []) for message in canonical
    ]


def test_calls_and_results_are_topologically_sorted(linked):
    assistant_message, *results = (json.loads(row["message"]) for row in linked[2])
    order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
    assert (
        sorted(order) == sorted(DEPENDENCY_GRAPH)
        and [message["tool_call_id"] for message in results] == order
    )
    assert all(
        order.index(dep) < order.index(call_id)
        for call_id, deps in DEPENDENCY_GRAPH.items()
        for dep in deps
    )


def test_reports_validation_errors_without_dropping_messages(linked):
    assert [(row["turn"], row["problems"]) for row in linked[3]] == [
        (0, ["dependency_cycle"]),
        (3, []),
        (4, []),
        (1, ["duplicate_call", "missing_dependency", "unknown_tool"]),
        (5, []),
        (2, ["invalid_arguments add.n: type", "malformed_call", "unanswered"]),
        (6, ["duplicate_result"]),
        (7, ["orphan_result"]),
        (8, ["malformed_result"]),
    ]


def test_null_conversation_ids_are_grouped_together(linked):
    actual = {row["message"]: row["problems"] for row in linked[None]}
    assert len(linked[None]) == 4 and actual.pop('{"role":"tool"}') == [
        "malformed_result"
    ]
    assert "{}" in actual and not any(actual.values())


def test_empty_input_returns_no_messages(spark):
    assert records(link_tool_calls(create_df(spark, [], MESSAGES_SCHEMA), {})) == []


def test_validates_schema_keywords_at_any_depth(spark):
    item_schema = {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"}
    properties = {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["on", 3]},
        "tags": {"type": "array", "minItems": 1, "items": item_schema},
    }
    schema = {
        "type": "object",
        "properties": properties,
        "required": ["n"],
        "additionalProperties": False,
    }
    cases = {
        '{"n": 2.0, "mode": 3, "tags": ["ab", null]}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$: required n", "$: additionalProperties"],
        '{"n": null}': ["$.n: type"],
        '{"n": true, "mode": "3"}': ["$.n: type", "$.mode: enum"],
        '{"n": 0.5, "tags": []}': ["$.n: type", "$.n: minimum", "$.tags: minItems"],
        '{"n": 10, "tags": [1, "bcd"]}': [
            "$.n: maximum",
            "$.tags[]: type",
            "$.tags[]: pattern",
            "$.tags[]: maxLength",
        ],
    }
    values_df = create_df(spark, [{"value": value} for value in cases], "value string")
    assert (
        dict(
            values_df.select(
                "value", find_violations(F.parse_json("value"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("value"), {"oneOf": []})
