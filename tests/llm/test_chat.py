"""Tests for tool-call linking and canonical JSON serialization. All chat turns are synthetic."""

import json

import pytest

from airshed.llm.argument_checks import schema_violations
from airshed.llm.chat import TOOL_CALLS_SCHEMA, format_messages, build_transcripts
from tests.llm.build import collect_by_id, with_conflicting_columns

LOG_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "required": ["x"],
        "properties": {"x": {"type": "integer"}},
    }
}
SCHEMA = {
    "type": "object",
    "required": ["n"],
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "it's": {"type": ["string", "null"], "minLength": 2, "pattern": "^a"},
        "unit": {"enum": ["kg", 1]},
        "rows": {
            "maxItems": 2,
            "items": {"required": ["on"], "additionalProperties": {"type": "boolean"}},
        },
    },
}


def make_tool_call(call_id, *depends_on, tool="add", arguments='{"x":1}'):
    return call_id, tool, arguments, list(depends_on)


def format_rows(spark, rows):
    return format_messages(
        with_conflicting_columns(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(2)),
        TOOLS,
    )


def test_reports_schema_violations(spark):
    cases = {
        '{"n": 2.0, "it\'s": null, "unit": 1, "rows": [{"on": true}, 5]}': [],
        "[]": ["$: type"],
        '"text"': ["$: type"],
        '{"N": 1}': ["$.n: required", "$.N: additionalProperties"],
        '{"n": null}': ["$.n: type"],
        '{"n": "3", "unit": "1"}': ["$.n: type", "$.unit: enum"],
        '{"n": 9.5, "it\'s": "b"}': [
            "$.n: type",
            "$.n: maximum",
            "$.it's: pattern",
            "$.it's: minLength",
        ],
        '{"n": 1, "rows": [{}, {"on": 1}, 5]}': [
            "$.rows: maxItems",
            "$.rows[0].on: required",
            "$.rows[1].on: type",
        ],
    }
    parsed_df = spark.createDataFrame(
        [(text,) for text in cases], "text string"
    ).selectExpr("text", "parse_json(text) v")
    assert (
        dict(parsed_df.selectExpr("text", schema_violations("v", SCHEMA)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations("v", {"items": {"oneOf": []}})


def test_tool_calls_are_sorted_linked_and_serialized_canonically(spark):
    raw_arguments = '{ "y": {"b": [1, null], "a": "\\u00e9"}, "x": 1}'
    calls = [
        make_tool_call("c", "b", "a"),
        make_tool_call("b", "a"),
        make_tool_call("z"),
        make_tool_call("a", arguments=raw_arguments),
    ]
    rows = [
        (1, 1, "assistant", None, calls, None),
        (1, 0, "user", 'Say "hi"\n', None, None),
    ]
    rows += [
        (1, 2 + i, "tool", f"{call_id} done", None, call_id)
        for i, call_id in enumerate("bzca")
    ]
    rows += [
        (2, 0, "assistant", "", [make_tool_call("a")], None),
        (2, 1, "tool", "elsewhere", None, "a"),
    ]
    transcripts = collect_by_id(
        build_transcripts(format_rows(spark, rows + rows[:3])), "conv_id"
    )

    def make_expected_call(call_id, **overrides):
        return {
            "id": call_id,
            "name": "add",
            "arguments": {"x": 1},
            "result": f"{call_id} done",
            **overrides,
        }

    call_a = make_expected_call(
        "a", arguments={"x": 1, "y": {"a": "é", "b": [1, None]}}
    )
    expected_calls = [
        make_expected_call("z"),
        call_a,
        make_expected_call("b", depends_on=["a"]),
        make_expected_call("c", depends_on=["a", "b"]),
    ]
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "", "tool_calls": expected_calls},
    ]
    assert transcripts[1].json == json.dumps(
        {"messages": messages}, sort_keys=True, separators=",:", ensure_ascii=False
    )
    assert (
        transcripts[1].n_messages,
        transcripts[1].n_calls,
        transcripts[1].problems,
    ) == (2, 4, [])
    assert '"result":"elsewhere"' in transcripts[2].json


def test_reports_validation_errors_without_dropping_data(spark):
    cases = {
        1: (
            [make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")],
            "abc",
            ["a: dependency cycle", "b: dependency cycle"],
        ),
        2: ([make_tool_call("a", "x")], "a", ["a: unknown dependency"]),
        3: (
            [make_tool_call("a"), make_tool_call("a")],
            "aa",
            ["a: ambiguous id", "a: no result", "a: stray result"],
        ),
        4: (
            [make_tool_call("a", tool="sub"), make_tool_call("b", arguments="{")],
            "ab",
            ["a: unknown tool", "b: malformed arguments"],
        ),
        5: (
            [make_tool_call("a", arguments='{"x": "1"}')],
            "x",
            ["a: no result", "a: $.x: type", "x: stray result"],
        ),
        6: (
            [None, (None,) * 4],
            "",
            ["?: ambiguous id", "?: no result", "?: malformed arguments"],
        ),
        7: ([make_tool_call("a")], "", ["a: stray result", "a: no result"]),
        None: (
            [make_tool_call("a")],
            "a",
            ["a: ambiguous id", "a: no result", "a: stray result"],
        ),
    }
    rows = [(7, 0, "tool", "too early", None, "a"), (6, None, None, None, None, None)]
    for conv_id, (calls, result_ids, _) in cases.items():
        rows += [(conv_id, 1, "assistant", "", calls, None)]
        rows += [
            (conv_id, 2 + i, "tool", None, None, call_id)
            for i, call_id in enumerate(result_ids)
        ]
    messages = format_rows(spark, rows).orderBy("turn").collect()
    for conv_id, (*_, expected_problems) in cases.items():
        assert [
            problem
            for row in messages
            if row.conv_id == conv_id
            for problem in row.problems
        ] == expected_problems
    calls = {
        row.conv_id: json.loads(row.json)["tool_calls"]
        for row in messages
        if row.turn == 1
    }
    assert [call["id"] for call in calls[1]] == ["c", "a", "b"] and calls[4][1][
        "arguments"
    ] == "{"
    assert messages[0].json == '{"content":""}'


def test_splits_long_and_skewed_conversations(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(25)] + [
        (None, None, "user", str(n)) for n in range(40)
    ]
    log_df = spark.createDataFrame(
        [*rows, (2, 0, "user", "w" * 1_000_000)],
        LOG_SCHEMA.partition(", tool_calls")[0],
    )
    parts = (
        build_transcripts(format_messages(log_df, {}, turns=10))
        .orderBy("part")
        .collect()
    )
    parts_by_conv = {
        conv_id: [
            json.loads(row.json)["messages"] for row in parts if row.conv_id == conv_id
        ]
        for conv_id in (1, 2, None)
    }
    assert [[int(turn["content"]) for turn in part] for part in parts_by_conv[1]] == [
        [*range(n, 25)][:10] for n in (0, 10, 20)
    ]
    assert len(parts_by_conv[None]) == 4 and sum(map(len, parts_by_conv[None])) == 40
    assert len(parts_by_conv[2][0][0]["content"]) == 1_000_000


def test_duplicates_do_not_cause_splits_and_results_link_across_splits(spark):
    duplicate_rows = [
        (1, 0, "assistant", "", [make_tool_call("a")], None),
        (1, 1, "tool", "a done", None, "a"),
    ] * 30
    same_turn_rows = [
        (2, 0, "assistant", "", [make_tool_call(str(n))], None) for n in range(20)
    ]
    same_turn_rows += [(2, 0, "tool", f"{n} done", None, str(n)) for n in range(20)]
    transcripts = build_transcripts(
        format_messages(
            spark.createDataFrame(duplicate_rows + same_turn_rows, LOG_SCHEMA).coalesce(
                2
            ),
            TOOLS,
            10,
        )
    ).collect()
    assert [
        (row.n_messages, row.n_calls) for row in transcripts if row.conv_id == 1
    ] == [(1, 1)]
    calls = [
        message["tool_calls"][0]
        for row in transcripts
        for message in json.loads(row.json)["messages"]
    ]
    assert len(transcripts) > 2 and len(calls) == 21
    assert all(call["result"] == f"{call['id']} done" for call in calls)


def test_concatenated_chunks_match_unsplit_transcript(spark):
    rows = [
        (conv_id, n % 13, "user", f"line {n}", None, None)
        for conv_id in (1, None)
        for n in range(60)
    ]
    rows += [(1, None, "user", f"unplaced {n}", None, None) for n in range(25)]
    rows += [
        (2, n % 2, "assistant", "", [make_tool_call(str(n))], None) for n in range(25)
    ]
    rows += [(2, 2 + n, "tool", f"{n} done", None, str(n)) for n in range(20)] + [
        (3, 0, "user", "alone", None, None)
    ]
    log_df = spark.createDataFrame(rows + rows[::3], LOG_SCHEMA).coalesce(2)
    split_rows, unsplit_rows = (
        build_transcripts(format_messages(log_df, TOOLS, turns)).collect()
        for turns in (10, 1024)
    )

    def concat_chunks(transcripts, conv_id):
        chunks = sorted(
            (row for row in transcripts if row.conv_id == conv_id),
            key=lambda row: (row.part is None, *row[1:3]),
        )
        messages = [
            message for row in chunks for message in json.loads(row.json)["messages"]
        ]
        return messages, [problem for row in chunks for problem in row.problems]

    for conv_id in (1, 2, 3, None):
        assert concat_chunks(split_rows, conv_id) == concat_chunks(
            unsplit_rows, conv_id
        )
    assert sorted(
        (row.piece, row.n_messages) for row in split_rows if row.conv_id == 2
    ) == [(0, 10), (1, 10), (2, 5)]
    assert max(row.n_messages for row in split_rows) == 10


def test_build_transcripts_adds_no_shuffle(spark, capsys):
    def count_shuffles(df):
        df.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    messages_df = format_rows(
        spark, [(1, 0, "assistant", "", [make_tool_call("a")], None)]
    )
    assert (
        count_shuffles(build_transcripts(messages_df))
        == count_shuffles(messages_df)
        > 0
    )


def test_empty_log(spark):
    assert build_transcripts(format_rows(spark, [])).count() == 0
