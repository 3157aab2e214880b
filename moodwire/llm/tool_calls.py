"""Normalize logged tool-use conversations into canonical messages, using only built-in Spark functions.

Assistant messages embed each call as `<tool_call>{"id", "name", "arguments", "depends_on"}</tool_call>`. The
last two fields are optional: `arguments` is an object or a JSON-encoded object, and `depends_on` lists the ids of
calls that must come first. A message with the role `tool` contains a result, `{"id", "content"}`.

Conversations are never collected into a single row. Calls and results are joined on conversation and id, and calls
are sorted within their message, since a call can only depend on calls in the same message or an earlier one.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import store
from moodwire.llm.json_schema import has_type, find_violations

_OPEN, _CLOSE = "<tool_call>", "</tool_call>"
_CALL_KEY = ["conversation", "id"]

# Kahn's algorithm. Each iteration emits the calls with no pending dependencies, in their original order.
# Any remaining calls are part of a cycle or depend on one, and are appended last.
_TOPOLOGICAL_SORT_SQL = """
    aggregate(
        calls,
        named_struct(
            'done', CAST(array() AS array<int>),
            'waiting', transform(
                calls, (c, i) -> struct(i AS i, c.id, array_intersect(c.depends_on, calls.id) AS needs)
            )
        ),
        (state, ignored) -> aggregate(
            array(filter(state.waiting, w -> size(w.needs) = 0)),
            state,
            (same, ready) -> if(size(ready) = 0, state, named_struct(
                'done', concat(state.done, ready.i),
                'waiting', transform(
                    filter(state.waiting, w -> size(w.needs) > 0),
                    w -> struct(w.i, w.id, array_except(w.needs, ready.id) AS needs)
                )
            ))
        ),
        state -> concat(
            transform(state.done, i -> struct(calls[i] AS call, false AS cyclic)),
            transform(state.waiting, w -> struct(calls[w.i] AS call, true AS cyclic))
        )
    )
"""


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results and validate them against the tools' JSON Schemas.

    Returns one row per distinct (`conv_id`, `turn`, `role`, `text`), with columns `conv_id`, `turn`, `role`,
    `position`, `message` (compact JSON with sorted keys) and `problems` (sorted). Sorting a conversation by the
    `position` struct places each result after the calling message, in call order, regardless of where it was logged.

    Invalid records are flagged, never dropped. Calls can be flagged with `malformed_call`, `duplicate_call` (a
    reused id), `unknown_tool`, `unanswered`, `invalid_arguments`, `missing_dependency` or `dependency_cycle`.
    Results flagged with `malformed_result`, `orphan_result` or `duplicate_result` stay at their original turn.

    Rows with a null `conv_id` form one conversation, and null turns sort first. Ties on turn are broken by a hash
    of role and text. Identical rows are deduplicated. A null role or text is omitted from the JSON, and extra
    columns are ignored.
    """
    origin = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64("role", "text").alias("tie"),
    )
    keyed = messages.select(
        F.struct("conv_id").alias("conversation"),
        origin.alias("origin"),
        "role",
        "text",
    )
    is_result = F.col("role").eqNullSafe("tool")
    calls = store(_parse_calls(keyed.filter("role = 'assistant'"), tools))
    results = store(_parse_results(keyed.filter(is_result)))
    first_calls = calls.groupBy(*_CALL_KEY).agg(
        F.min(F.struct("origin.*", "step")).alias("called_at")
    )
    first_results = results.groupBy(*_CALL_KEY).agg(
        F.min("origin").alias("answered_at")
    )
    links = store(
        first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")
    ).hint("shuffle_hash")
    formatted = _format_turns(
        keyed.filter(~is_result), _aggregate_calls(calls, links)
    ).union(_format_results(results, links))
    return formatted.select(
        "conversation.conv_id", "origin.turn", "role", "position", "message", "problems"
    )


def _parse_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call with its 1-based `step` in the message, its JSON and problems found before linking."""
    raw_calls = F.transform(
        _split_on_opening_tags(), lambda segment: F.substring_index(segment, _CLOSE, 1)
    )
    parsed = F.transform(
        raw_calls,
        lambda raw: F.struct(raw.alias("raw"), F.try_parse_json(raw).alias("json")),
    )
    calls = F.transform(
        parsed,
        lambda call: call.withField("id", _get_json_field(call["json"], "id", "string"))
        .withField("name", _get_json_field(call["json"], "name", "string"))
        .withField(
            "depends_on",
            F.coalesce(
                _get_json_field(call["json"], "depends_on", "array<string>"), F.array()
            ),
        ),
    )
    with_calls = messages.filter(F.col("text").contains(_OPEN)).select(
        "conversation", "origin", calls.alias("calls")
    )
    sorted_calls = with_calls.selectExpr(
        "conversation", "origin", f"posexplode_outer({_TOPOLOGICAL_SORT_SQL})"
    )
    flattened = sorted_calls.selectExpr(
        "conversation", "origin", "pos + 1 AS step", "col.cyclic", "col.call.*"
    )

    raw_args = F.coalesce(
        _get_json_field(F.col("json"), "arguments", "variant"),
        F.parse_json(F.lit("{}")),
    )
    decoded_args = F.when(
        has_type(raw_args, "string"), F.try_parse_json(raw_args.try_cast("string"))
    )
    dependencies = F.sort_array(F.array_distinct(F.array_compact("depends_on")))
    flattened = flattened.withColumns(
        {"arguments": F.coalesce(decoded_args, raw_args), "depends_on": dependencies}
    )
    is_malformed = F.isnull("id") | F.isnull("name")
    errors = F.when(is_malformed, F.array(F.lit("malformed_call")))
    for name, schema in tools.items():
        violations = find_violations(
            F.col("arguments"), schema, f"invalid_arguments {name}"
        )
        errors = errors.when(F.col("name") == name, violations)
    problems = F.concat(
        errors.otherwise(F.array(F.lit("unknown_tool"))),
        _collect_flags(dependency_cycle=F.col("cyclic")),
    )
    canonical_json = F.expr(
        "to_json(struct(arguments, nullif(depends_on, array()) AS depends_on, id, name))"
    )
    call_json = F.when(is_malformed, F.to_json(F.struct("raw"))).otherwise(
        canonical_json
    )
    columns = (
        *_CALL_KEY,
        "origin",
        "step",
        "depends_on",
        call_json.alias("json"),
        problems.alias("problems"),
    )
    return flattened.select(*columns).distinct()


def _parse_results(messages: DataFrame) -> DataFrame:
    parsed = messages.withColumn("json", F.try_parse_json("text"))
    parsed = parsed.withColumn("id", _get_json_field(F.col("json"), "id", "string"))
    content = _get_json_field(F.col("json"), "content", "variant").alias("content")
    canonical_json = F.to_json(
        F.struct(content, "role", F.col("id").alias("tool_call_id"))
    )
    result_json = F.when(
        F.isnull("id"), F.expr("to_json(struct(text AS content, role))")
    ).otherwise(canonical_json)
    return parsed.select(
        *_CALL_KEY, "origin", "role", result_json.alias("message")
    ).distinct()


def _aggregate_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate each message's calls into a JSON array and collect their distinct problems."""
    deps = calls.select(
        "conversation", "origin", F.explode("depends_on").alias("id")
    ).join(links, _CALL_KEY, "left")
    unmet_deps = deps.filter(
        "called_at IS NULL OR struct(called_at.turn, called_at.tie) > origin"
    )
    dep_problems = unmet_deps.select(
        "conversation", "origin", F.array(F.lit("missing_dependency")).alias("problems")
    )
    is_duplicate = F.col("called_at") != F.struct("origin.*", "step")
    link_problems = _collect_flags(
        duplicate_call=is_duplicate, unanswered=~is_duplicate & F.isnull("answered_at")
    )
    linked = calls.join(links, _CALL_KEY, "left").withColumn(
        "problems", F.concat("problems", link_problems)
    )
    return (
        linked.unionByName(dep_problems, allowMissingColumns=True)
        .groupBy("conversation", "origin")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(step, json))).json, ',') AS tool_calls"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(problems)))) AS problems"
            ),
        )
    )


def _format_turns(messages: DataFrame, calls_by_message: DataFrame) -> DataFrame:
    joined = messages.join(
        calls_by_message.hint("shuffle_hash"), ["conversation", "origin"], "left"
    ).distinct()

    def strip_call(segment: Column) -> Column:
        return segment.substr(
            F.length(F.substring_index(segment, _CLOSE, 1)) + len(_CLOSE) + 1,
            F.length(segment),
        )

    prose = F.concat(
        F.substring_index("text", _OPEN, 1),
        F.array_join(F.transform(_split_on_opening_tags(), strip_call), ""),
    )
    content = F.when(F.isnull("tool_calls"), F.col("text")).otherwise(
        F.btrim(prose, F.lit(" \t\r\n"))
    )
    serialized = joined.withColumn(
        "message", F.to_json(F.struct(content.alias("content"), "role"))
    )
    append_calls_sql = """concat(left(message, length(message) - 1), ',"tool_calls":[', tool_calls, ']}')"""
    return serialized.selectExpr(
        "conversation",
        "origin",
        "role",
        "struct(origin.*, 0 AS step) AS position",
        f"coalesce({append_calls_sql}, message) AS message",
        "coalesce(problems, array()) AS problems",
    )


def _format_results(results: DataFrame, links: DataFrame) -> DataFrame:
    is_first_result = F.col("answered_at") == F.col("origin")
    position = F.when(is_first_result, F.col("called_at")).otherwise(
        F.expr("struct(origin.*, 0 AS step)")
    )
    problems = _collect_flags(
        malformed_result=F.isnull("id"),
        orphan_result=F.isnotnull("id") & F.isnull("called_at"),
        duplicate_result=~is_first_result,
    )
    linked = results.join(links, _CALL_KEY, "left")
    return linked.select(
        "conversation", "origin", "role", position, "message", problems
    )


def _split_on_opening_tags() -> Column:
    """Return the segment after each opening tag, up to the next one. An unclosed call ends with its segment."""
    return F.slice(F.split("text", _OPEN), 2, F.length("text"))


def _get_json_field(json: Column, name: str, spark_type: str) -> Column:
    return F.try_variant_get(json, f"$.{name}", spark_type)


def _collect_flags(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
