"""Chat logs with tool calls as canonical JSON. Built-in functions only.

Results are hash-joined to their calls by id, the calls of a message are put in dependency order, and
their arguments are checked against the tools' schemas. Faults are reported and nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from airshed.functions.sql import literal, aliased_columns
from airshed.llm.argument_checks import (
    EMPTY_ERRORS,
    Schema,
    error_if,
    schema_violations,
)
from airshed.operators.frames import with_columns, with_columns_no_pushdown, union_all
from airshed.operators.running import with_exclusive_running_total
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import create_snapshot, stage_to_parquet

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_TRANSCRIPT_KEYS = ("conv_id", "part", "piece")

# Kahn's algorithm on one message: each round appends the calls that wait for no sibling any more.
_CALL_DEPENDENCIES = "transform(calls, (call, place) -> struct(place, call.id, array_intersect(call.depends_on, calls.id) AS on))"
_DEPENDENCIES_RESOLVED = "size(array_except(call.on, state.done.id)) = 0"
_TOPOLOGICAL_SORT = f"""aggregate(
    waits,
    struct(slice(waits, 1, 0) AS done, waits AS open),
    (state, turn) -> IF(size(state.open) = 0, state, struct(
        concat(state.done, filter(state.open, call -> {_DEPENDENCIES_RESOLVED})) AS done,
        filter(state.open, call -> NOT {_DEPENDENCIES_RESOLVED}) AS open)),
    state -> state.done.place)"""


def _extract_messages(log: DataFrame) -> DataFrame:
    """The messages, each named by a digest in ``message`` that repeated rows share."""
    optional = {
        "tool_calls": f"cast(NULL AS {TOOL_CALLS_SCHEMA})",
        "tool_call_id": "string(NULL)",
    }
    whole = with_columns(
        log,
        **{name: null for name, null in optional.items() if name not in log.columns},
    )
    call = "struct(call.id, call.name, call.arguments, array_compact(coalesce(call.depends_on, array())) AS depends_on)"
    calls = f"transform(array_compact(coalesce(tool_calls, array())), call -> {call})"
    columns = ["conv_id", "turn", "role", "text", "tool_call_id"]
    tidy = with_columns_no_pushdown(
        whole.select(*columns, "tool_calls"), calls=calls
    ).drop("tool_calls")
    return with_columns_no_pushdown(tidy, message="unhex(md5(to_json(struct(*))))")


def _extract_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row per call: its ``place`` as logged, its ``step`` in dependency order (0 in a cycle) and its ``faults``.

    The arguments are checked here and left behind, so that linking shuffles only ids.
    """
    ordered = with_columns_no_pushdown(
        with_columns_no_pushdown(
            messages.filter("size(calls) > 0"), waits=_CALL_DEPENDENCIES
        ),
        steps=_TOPOLOGICAL_SORT,
    )
    calls = ordered.selectExpr(
        "conv_id",
        "turn",
        "message",
        "steps",
        "posexplode_outer(calls) AS (place, call)",
    )
    by_tool = "".join(
        f" WHEN call.name = {literal(name)} THEN {schema_violations('parsed', tools[name])}"
        for name in tools
    )
    faults = f"CASE WHEN parsed IS NULL THEN array('malformed arguments'){by_tool} ELSE array('unknown tool') END"
    found = aliased_columns(
        step="array_position(steps, place)",
        id="call.id",
        depends_on="call.depends_on",
        faults=faults,
    )
    parsed = with_columns_no_pushdown(calls, parsed="try_parse_json(call.arguments)")
    return parsed.select("conv_id", "turn", "message", "place", *found).distinct()


def _get_first_call_and_result(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Per id in a conversation its first ``call``, and its first ``result`` unless that precedes the call."""
    keys = ["conv_id", "id"]
    in_order = "turn IS NULL AS unplaced, turn, message"
    firsts = (
        calls.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*aliased_columns(call=f"min(struct({in_order}, place))"))
    )
    replies = (
        messages.withColumnRenamed("tool_call_id", "id")
        .filter("size(calls) = 0")
        .dropna(subset=keys)
    )
    answers = replies.groupBy(*keys).agg(
        *aliased_columns(result=f"min(struct({in_order}, text))")
    )
    linked = firsts.join(answers.hint("shuffle_hash"), keys, "left")
    return with_columns(linked, result="IF(result.turn < call.turn, NULL, result)")


def _validate_tool_calls(calls: DataFrame, owners: DataFrame) -> DataFrame:
    """The calls with their ``result`` and ``problems``."""
    where = ["message", "place"]
    needs = calls.selectExpr(*where, "conv_id", "turn", "explode(depends_on) AS id")
    sought = needs.join(
        owners.selectExpr("conv_id", "id", "call"), ["conv_id", "id"], "left"
    )
    unmet = (
        sought.filter("call IS NULL OR call.turn > turn")
        .selectExpr(*where, "true AS unmet")
        .distinct()
    )
    links = owners.selectExpr("call.message", "call.place", "true AS owns", "result")
    linked = calls.join(links.hint("shuffle_hash"), where, "left").join(
        unmet, where, "left"
    )

    unlinked = {
        "ambiguous id": "owns IS NULL",
        "no result": "result IS NULL",
        "unknown dependency": "unmet",
        "dependency cycle": "step = 0",
    }
    listed = ", ".join(
        error_if(condition, literal(fault)) for fault, condition in unlinked.items()
    )
    return with_columns(
        linked,
        problems=f"transform(concat({listed}, faults), fault -> coalesce(id, '?') || ': ' || fault)",
    )


def _merge_message_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for a message, its repeats and its notes; none for a result that a call has taken."""
    values = {
        name: f"any_value({name}, true)" for name in rows.columns if name not in keys
    }
    return rows.groupBy(*keys).agg(*aliased_columns(**values)).filter("taken IS NULL")


def _serialize_messages(merged: DataFrame) -> DataFrame:
    """The messages with their ``json``, ``n_calls`` and ``problems``."""
    arguments = "coalesce(try_parse_json(call.arguments), cast(call.arguments AS variant)) AS arguments"
    depends_on = "IF(size(call.depends_on) > 0, array_sort(array_distinct(call.depends_on)), NULL) AS depends_on"
    call = f"struct({arguments}, {depends_on}, call.id, call.name, link.result)"
    tool_calls = f"zip_with(made, transform(made, link -> calls[link.place]), (link, call) -> {call})"
    fields = f"struct(coalesce(text, '') AS content, role, tool_call_id, {tool_calls} AS tool_calls)"
    stray = error_if(
        "tool_call_id IS NOT NULL", "concat(tool_call_id, ': stray result')"
    )
    return with_columns(
        merged,
        json=f"to_json({fields}, map('ignoreNullFields', 'true'))",
        n_calls="size(calls)",
        problems=f"concat({stray}, coalesce(flatten(made.problems), {EMPTY_ERRORS}))",
    )


def _chunk_messages(rows: DataFrame, size: int) -> DataFrame:
    """Merge messages and notes, and cut each ``_part`` into a ``piece`` per ``size`` messages in transcript order."""
    written = stage_to_parquet(
        _serialize_messages(_merge_message_rows(rows, "message"))
    )
    counted = with_exclusive_running_total(
        written, ["_part", "turn", "json", "problems", "message"], "1", "_place"
    )
    placed = stage_to_parquet(counted.select(*rows.columns, "_place"))
    starts = create_snapshot(
        placed.groupBy("_part").agg(*aliased_columns(_start="min(_place)"))
    )
    return with_columns(
        lookup_join(placed, starts, ["_part"]), piece=f"(_place - _start) DIV {size}"
    )


def _partition_by_transcript(
    log: DataFrame, messages: DataFrame, notes: DataFrame, turns: int
) -> DataFrame:
    """Each message once, with its ``part``, its ``piece`` and the columns of the ``notes`` that name it.

    One shuffle removes the repeats, attaches the notes and brings each transcript together. Only a crowded
    part is merged beforehand: its repeats must not fill a task, and its order depends on the finished messages.
    """
    part = f"floor(turn / {turns})"
    tag = {"_part": f"xxhash64(conv_id, conv_id IS NULL, {part})"}
    crowded = create_snapshot(
        log.groupBy(*aliased_columns(**tag))
        .count()
        .filter(f"count > {turns}")
        .select("_part")
    )
    rows = with_columns(union_all([messages, notes]), part=part, piece="0L")
    if crowded.rows:
        many, few = (
            lookup_join(with_columns(rows, **tag), crowded, ["_part"], how)
            for how in ("left_semi", "left_anti")
        )
        rows = union_all([few, _chunk_messages(many, turns)]).select(*rows.columns)
    return _merge_message_rows(
        rows.repartition(*_TRANSCRIPT_KEYS), *_TRANSCRIPT_KEYS, "turn", "message"
    )


def format_messages(
    log: DataFrame, tools: Mapping[str, Schema], turns: int = 1024
) -> DataFrame:
    """One row per message: ``conv_id``, ``part``, ``piece``, ``turn``, ``json``, ``n_calls`` and ``problems``.

    ``log`` holds ``conv_id``, ``turn``, ``role``, ``text``, and optionally ``tool_calls`` (see
    :data:`TOOL_CALLS`) and, for results, ``tool_call_id``; other columns are ignored. ``tools`` maps
    names to the JSON Schema of their arguments. The log is scanned several times, so it must be repeatable.

    A conversation is cut into a ``part`` per ``turns`` turn numbers, so none fills a task. Should a part
    hold more messages than that, through ties or null keys, it is cut into a ``piece`` per ``turns``
    messages, numbered from 0. Joined in that order, the pieces give the transcript of the uncut part.

    ``json`` has sorted keys, no white space and no null fields. A call follows the siblings it depends
    on, otherwise keeps its logged order, and holds its result. Calls in or behind a cycle come last.
    Arguments that are no JSON stay as a string. An id belongs to its first call in the conversation,
    which takes the first result with that id unless that came earlier. Any other result stays a
    message of its own, as do all where ``conv_id`` is null. Repeated rows count once, a null text is
    empty, and an empty log gives no rows.
    """
    messages = _extract_messages(log)
    calls = stage_to_parquet(_extract_tool_calls(messages, tools))
    owners = stage_to_parquet(_get_first_call_and_result(calls, messages))

    answer = "IF(result IS NULL, NULL, coalesce(result.text, '')) AS result"
    entry = f"struct(step = 0, step, place, {answer}, problems)"
    of_message = _validate_tool_calls(calls, owners).groupBy(
        "conv_id", "turn", "message"
    )
    gathered = of_message.agg(
        *aliased_columns(made=f"sort_array(collect_list({entry}))")
    )
    claims = owners.filter("result IS NOT NULL").selectExpr(
        "conv_id", "result.turn", "result.message", "true AS taken"
    )
    whole = _partition_by_transcript(
        log, messages, union_all([gathered, claims]), turns
    )
    return _serialize_messages(whole).select(
        *_TRANSCRIPT_KEYS, "turn", "json", "n_calls", "problems"
    )


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Gather formatted messages as ``{"messages":[...]}``, by turn and then by their JSON, null turns last.

    One row per ``conv_id``, ``part`` and ``piece``, with ``n_messages``, ``n_calls``, ``problems`` and
    ``json``. :func:`format_messages` leaves its rows partitioned that way, so they are not shuffled again.
    """
    held = (
        "sort_array(collect_list(struct(turn IS NULL, turn, json, n_calls, problems)))"
    )
    gathered = messages.groupBy(*_TRANSCRIPT_KEYS).agg(*aliased_columns(held=held))
    return gathered.selectExpr(
        *_TRANSCRIPT_KEYS,
        "size(held) AS n_messages",
        "aggregate(held.n_calls, 0, (total, n) -> total + n) AS n_calls",
        "flatten(held.problems) AS problems",
        """concat('{"messages":[', array_join(held.json, ','), ']}') AS json""",
    )
