"""Detect benchmark passages in training documents by winnowing, using only built-in Spark functions.

Winnowing selects the minimum of each run of consecutive k-gram hashes as a fingerprint. Identical word
windows select the same fingerprint, so a join on fingerprints finds every shared window while looking up
fewer than a third of the positions. Each match is expanded to the candidate windows around it, which are
verified word for word, so hash collisions cannot affect the result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.sql import format_literals, aliased_columns
from airshed.llm.rows import attach
from airshed.operators.frames import with_columns, with_columns_no_pushdown
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import (
    Snapshot,
    measure_table,
    create_snapshot,
    stage_to_parquet,
)

# Every non-alphanumeric ASCII character is a word delimiter. Translating delimiters to spaces in the same
# pass that lowercases the text, then splitting on spaces, takes well under half the time of a regex.
_DELIMITER_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
_TRANSLATE_FROM_CHARS = (
    f"concat('{string.ascii_uppercase}', string(X'{_DELIMITER_BYTES.hex()}'))"
)
_NORMALIZED_TEXT = f"translate(coalesce(text, ''), {_TRANSLATE_FROM_CHARS}, '{string.ascii_lowercase}{' ' * len(_DELIMITER_BYTES)}')"
_WORDS = f"array_remove(split({_NORMALIZED_TEXT}, ' '), '')"
# Composite row key that tolerates null or duplicate ids. Rows that share both hashes have the same matches.
_ROW_KEYS = {"_id": "xxhash64(doc_id)", "_content": "xxhash64(text)"}
# The low bits of a k-gram hash encode its offset, so the position can be recovered from the minimum hash.
_OFFSET_BITS = 4
_MAX_OFFSETS = 1 << _OFFSET_BITS


def _hash_words(words: str) -> str:
    return f"transform({words}, word -> xxhash64(word))"


def _winnow(texts: DataFrame, gram: int, max_span: int) -> DataFrame:
    """Return one row per ``fingerprint`` selected from a text's word ``hashes``, with the ``position`` of its k-gram.

    Every run of ``span`` words contains a fingerprint. The ``span`` column must either equal ``max_span`` or be
    less than ``gram``, in which case the whole run is a single k-gram. The computation is unrolled into separate
    columns because Spark generates code for those but interprets higher-order array functions.
    """

    def hash_kgram(offset: int) -> str:
        word_args = ", ".join(
            f"IF(span > {i}, word{offset + i}, NULL)" for i in range(gram)
        )
        return f"shiftleft(xxhash64({word_args}), {_OFFSET_BITS}) | (first + {offset - 1}) & {_MAX_OFFSETS - 1}"

    def select_min_hash(offset: int) -> str:
        next_hashes = (
            f"IF(span = {max_span}, gram{offset + step}, NULL)"
            for step in range(1, max_span - gram + 1)
        )
        return f"least({', '.join([f'gram{offset}', *next_hashes, 'NULL'])})"

    runs = with_columns(
        texts.filter("size(hashes) >= span"),
        first="explode(sequence(0, size(hashes) - span))",
    )
    words = with_columns(
        runs,
        **{
            f"word{offset}": f"get(hashes, first + {offset - 1})"
            for offset in range(max_span + 1)
        },
    )
    kgrams = with_columns(
        words,
        **{
            f"gram{offset}": hash_kgram(offset) for offset in range(max_span - gram + 2)
        },
    )
    selected = with_columns_no_pushdown(
        kgrams, previous=select_min_hash(0), least=select_min_hash(1)
    ).filter("first = 0 OR least <> previous")
    position_expr = (
        f"int(first + pmod((least & {_MAX_OFFSETS - 1}) - first, {_MAX_OFFSETS}))"
    )
    return with_columns(
        selected,
        fingerprint=f"shiftright(least, {_OFFSET_BITS})",
        position=position_expr,
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = with_columns_no_pushdown(
        benchmark.select("item_id", "text"), words=_WORDS
    ).filter("size(words) > 0")
    starts_expr = f"explode(sequence(1, greatest(size(words) - {window} + 1, 1)))"
    windows = with_columns(items, start=starts_expr).selectExpr(
        "string(item_id) AS item", f"slice(words, start, {window}) AS words"
    )
    return windows.distinct()


def _match_fingerprints(
    documents: DataFrame, windows: DataFrame, lengths: Sequence[int], gram: int
) -> DataFrame:
    """Return the candidate window positions (``places``) for each document that shares a benchmark fingerprint.

    A window shorter than ``gram`` is treated as a single k-gram. The shortest remaining window determines the span.
    """
    span = min(
        min((length for length in lengths if length >= gram), default=gram),
        gram + _MAX_OFFSETS - 2,
    )
    hashed_windows = with_columns_no_pushdown(
        windows,
        hashes=_hash_words("words"),
        length="size(words)",
        span=f"least(size(words), {span})",
    )
    benchmark_fingerprints = create_snapshot(
        _winnow(hashed_windows, gram, span)
        .filter("first = 0")
        .select("fingerprint", "length")
        .distinct()
    )

    span_literals = format_literals(
        sorted({min(length, span) for length in lengths} or {span})
    )
    hashed_docs = with_columns_no_pushdown(
        documents.select(*aliased_columns(**_ROW_KEYS), "text"),
        hashes=_hash_words(_WORDS),
    )
    winnowed = _winnow(
        with_columns(hashed_docs, span=f"explode(array({span_literals}))"), gram, span
    )
    doc_fingerprints = winnowed.selectExpr(
        *_ROW_KEYS, "fingerprint", "position", f"greatest(span - {gram}, 0) AS slack"
    )
    starts_expr = "explode(sequence(greatest(position - slack, 0), position))"
    candidates = with_columns(
        lookup_join(doc_fingerprints, benchmark_fingerprints, ["fingerprint"]),
        start=starts_expr,
    )
    return candidates.groupBy(*_ROW_KEYS).agg(
        *aliased_columns(places="collect_set(struct(start, length))")
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> Snapshot:
    """Compute ``n_hit``, ``item_ids`` and ``spans`` for the contaminated rows."""
    if not 0 < gram <= window:
        raise ValueError(
            f"Need 0 < gram <= window, not gram {gram} and window {window}."
        )
    windows = measure_table(
        stage_to_parquet(_build_benchmark_windows(benchmark, window)),
        lengths="collect_set(size(words))",
    )
    candidates = create_snapshot(
        _match_fingerprints(documents, windows.frame, windows.measured["lengths"], gram)
    )

    candidate_docs = lookup_join(
        documents.select(*aliased_columns(**_ROW_KEYS), "text"),
        candidates,
        list(_ROW_KEYS),
    )
    candidate_windows = with_columns_no_pushdown(
        candidate_docs, words=_WORDS
    ).selectExpr(*_ROW_KEYS, "words", "inline(places)")
    passage_expr = "array_join(slice(words, start + 1, length), ' ') AS passage"
    passages = candidate_windows.filter("start + length <= size(words)").selectExpr(
        *_ROW_KEYS, "start", "length", passage_expr
    )
    benchmark_passages = windows.subset(
        lambda df: df.selectExpr("item", "array_join(words, ' ') AS passage")
    )

    matched_positions = "array_sort(array_distinct(flatten(collect_set(sequence(start, start + length - 1)))))"
    matches = lookup_join(passages, benchmark_passages, ["passage"]).groupBy(*_ROW_KEYS)
    overlaps = matches.agg(
        *aliased_columns(
            hit=matched_positions, item_ids="array_sort(collect_set(item))"
        )
    )
    span_starts, span_ends = (
        f"filter(hit, (word, i) -> NOT get(hit, i {step}) <=> word {step})"
        for step in ("- 1", "+ 1")
    )
    spans_expr = f"zip_with({span_starts}, {span_ends}, (a, b) -> struct(a AS start, b + 1 AS end))"
    return create_snapshot(
        overlaps.selectExpr(
            *_ROW_KEYS,
            "bigint(size(hit)) AS n_hit",
            "item_ids",
            f"{spans_expr} AS spans",
        )
    )


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to every row; other columns pass through.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is
    contaminated if it is part of a passage that matches ``window`` consecutive words of a benchmark item,
    or the whole of a shorter item. ``n_hit`` counts those words, and ``spans`` lists their runs as
    zero-based word offsets from ``start`` (inclusive) to ``end`` (exclusive). ``item_ids`` holds the distinct
    ids of the matched items, sorted as strings. ``gram`` affects only performance.

    Null texts have no words. Rows with a null or duplicate ``doc_id`` are each checked against their own
    text. An item with a null id still matches but is omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    marked = attach(
        documents,
        _find_overlaps(documents, benchmark, window, gram),
        "left",
        **_ROW_KEYS,
    )
    return with_columns(
        marked,
        n_words=f"bigint(size({_WORDS}))",
        n_hit="coalesce(n_hit, 0)",
        item_ids="coalesce(item_ids, array())",
        spans="coalesce(spans, array())",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows in which :func:`mark_contamination` finds no contaminated words, with their columns unchanged."""
    contaminated = _find_overlaps(documents, benchmark, window, gram).subset(
        lambda df: df.select(*_ROW_KEYS)
    )
    return attach(documents, contaminated, "left_anti", **_ROW_KEYS)
