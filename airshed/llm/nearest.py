"""Approximate nearest neighbours by inner product, along shifted space-filling curves.

Vectors and queries are ranked together on each of several Hilbert curves by a range partitioning.
A query is compared with a window of its neighbours on every curve, and the windows are merged and
reranked. How many are needed, and how wide, depends on the data and is measured against brute force.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, posexplode_outer

from airshed.functions.sql import aliased_columns
from airshed.llm.curve_windows import (
    SearchConfig,
    SearchWindows,
    compute_rank_gaps,
    find_windows_for_recall,
)
from airshed.llm.hilbert import HilbertCurves, as_matrix
from airshed.llm.rows import bounded_sample, resolve_duplicate_keys
from airshed.operators.frames import with_columns, top_per_group
from airshed.operators.running import with_exclusive_running_total
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import measure_table, create_snapshot, stage_to_parquet

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Scores, and candidate matches, that a task holds at once.
_MAX_SCORES_PER_BATCH = 1 << 19

# Query ids, vector ids and their scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def _prepare_embeddings(rows: DataFrame, key: str) -> DataFrame:
    def greatest(repeats: DataFrame) -> DataFrame:
        return repeats.groupBy("id").agg(*aliased_columns(embedding="max(embedding)"))

    finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = rows.filter(
        f"{key} IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)"
    )
    return resolve_duplicate_keys(
        valid.selectExpr(f"bigint({key}) AS id", "embedding"), "id", greatest
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Equal vectors tie, so beyond the k + 1 smallest ids none of them can appear in any result."""

    def smallest(copies: DataFrame) -> DataFrame:
        return top_per_group(copies, ["embedding"], "id", k + 1).drop("place")

    return resolve_duplicate_keys(
        _prepare_embeddings(vectors, "vec_id"), "embedding", smallest
    )


def _score_block(
    queries: pa.RecordBatch | pa.Table,
    block: pa.RecordBatch | pa.Table,
    width: int,
    k: int,
):
    """Yield each query's best ``k`` of a block, with all that tie or nearly tie with the last."""
    ids = block["id"].to_numpy()
    vectors = as_matrix(block["embedding"], width)
    step = max(_MAX_SCORES_PER_BATCH // len(ids), 1)
    longest = np.linalg.norm(vectors, axis=1).max()
    columns = np.ascontiguousarray(vectors.T)
    for start in range(0, len(queries), step):
        some = queries.slice(start, step)
        askers = some["id"].to_numpy()
        asked = as_matrix(some["embedding"], width)
        other = askers[:, None] != ids
        rough = np.where(other, asked @ columns, -np.inf)
        last = max(len(ids) - k, 0)
        cutoff = np.partition(rough, last, axis=1)[
            :, last
        ] - 1e-12 * longest * np.linalg.norm(asked, axis=1)
        query, vector = np.nonzero((rough >= cutoff[:, None]) & other)
        # A matrix product rounds by position. Adding in a fixed order gives equal vectors equal scores.
        score = np.zeros(len(query))
        for left, right in zip(np.ascontiguousarray(asked.T), columns, strict=True):
            score += left[query] * right[vector]
        yield askers[query], ids[vector], score


def _merge_top_k(found: Iterable[Matches], k: int) -> Iterator[pa.RecordBatch]:
    """Cut matches down to each query's best ``k`` distinct ones, a bounded number at a time."""

    def best(held: list[Matches]) -> pa.RecordBatch:
        query, vector, score = map(np.concatenate, zip(*held, strict=True))
        order = np.lexsort([vector, -score, query])
        repeats = (query[order[1:]] == query[order[:-1]]) & (
            vector[order[1:]] == vector[order[:-1]]
        )
        order = np.delete(order, np.flatnonzero(repeats) + 1)
        order = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return pa.record_batch(
            {"query_id": query[order], "vec_id": vector[order], "score": score[order]}
        )

    held, size = [], 0
    for matches in found:
        held.append(matches)
        size += len(matches[0])
        if size >= _MAX_SCORES_PER_BATCH:
            yield best(held)
            held, size = [], 0
    if held:
        yield best(held)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[Matches]:
    """Hold each block's vectors, which come first, and let its queries stream past them."""
    current, held = None, []
    for batch in batches:
        runs = 2 * batch["block"].to_numpy() + batch["asks"].to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(runs, prepend=-1)), len(runs)]
        ):
            block, asks = divmod(runs[start], 2)
            if block != current:
                current, held = block, []
            if not asks:
                held.append(batch[start:stop])
            elif held:
                yield from _score_block(
                    batch[start:stop], pa.Table.from_batches(held), width, k
                )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    best = top_per_group(matches, ["query_id"], "score DESC, vec_id", k)
    return best.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _compute_curve_positions(points: DataFrame, curves: HilbertCurves) -> DataFrame:
    """Per point its ``places``: for each curve in turn, the vectors before it on that and earlier curves."""

    def keys(embeddings: pa.Array) -> pa.Array:
        table = curves.keys(embeddings)
        return pa.ListArray.from_arrays(
            np.arange(len(table) + 1) * table.shape[1], table.ravel()
        )

    on_curves = posexplode_outer(arrow_udf(keys, "array<bigint>")("embedding")).alias(
        "curve", "key"
    )
    keyed = points.select("asks", "id", on_curves)
    ranked = with_exclusive_running_total(
        keyed, ["curve", "key", "id", "asks"], "int(NOT asks)", "place"
    )
    return ranked.groupBy("asks", "id").agg(
        *aliased_columns(places="sort_array(collect_list(place))")
    )


def _sample_ground_truth_pairs(
    points: DataFrame, width: int, k: int, count: int
) -> tuple[pa.ChunkedArray, pa.ChunkedArray]:
    """The embeddings of ``count`` sampled queries beside those of their true neighbours."""
    vectors = points.filter("NOT asks")
    probes = bounded_sample(points.filter("asks"), "id", count).toArrow()

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (
                matches
                for batch in batches
                for matches in _score_block(probes, batch, width, k)
            ),
            k,
        )

    truth = _rank_matches(vectors.mapInArrow(brute_force, _MATCH_SCHEMA), k).selectExpr(
        "query_id", "vec_id AS id"
    )
    found = (
        vectors.join(broadcast(truth), "id").select("query_id", "embedding").toArrow()
    )
    return (
        probes["embedding"].take(pc.index_in(found["query_id"], probes["id"])),
        found["embedding"],
    )


def _assign_to_blocks(
    points: DataFrame,
    places: DataFrame,
    size: int,
    windows: SearchWindows,
    lane_queries: int,
) -> DataFrame:
    """A row per ``block`` that a vector lies in or that a query's windows touch.

    A block with too many queries becomes several, each with all its vectors and some of the queries.
    """
    reach = f"IF(asks, {windows.reach}, 0)"
    first = f"greatest(place - {reach}, curve * {size}L) DIV {windows.block_rows}"
    last = f"least(place + {reach}, (curve + 1) * {size}L - 1) DIV {windows.block_rows}"
    blocks = f"explode(flatten(transform(places, (place, curve) -> sequence({first}, {last})))) AS block"
    visits = places.filter("asks").selectExpr(blocks).groupBy("block")
    crowded = visits.agg(
        *aliased_columns(lanes=f"ceil(count(*) / {lane_queries})")
    ).filter("lanes > 1")
    split = create_snapshot(crowded, most="max(lanes)")

    dealt = points.join(places, ["asks", "id"]).selectExpr(
        blocks, "asks", "id", "embedding"
    )
    if not split.rows:
        return dealt
    sized = with_columns(
        lookup_join(dealt, split, ["block"], "left"), lanes="coalesce(lanes, 1)"
    )
    laned = with_columns(
        sized,
        lane="explode(IF(asks, array(pmod(xxhash64(id), lanes)), sequence(0L, lanes - 1)))",
    )
    return laned.selectExpr(
        f"block * {split.measured['most']} + lane AS block", "asks", "id", "embedding"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Each query's ``k`` best found as ``(query_id, rank, vec_id, score)``, or all candidates if fewer.

    ``vectors`` holds ``vec_id`` and ``embedding``, ``queries`` holds ``query_id`` and ``embedding``;
    other columns are ignored. A query never finds the vector with its own id. ``score`` is the exact
    inner product in double precision, and ties go to the smaller id.

    Rows take no part if their id is null, or their vector is null, zero, or has a null or non-finite
    component. Rows that share an id count once, with the greatest vector. Shorter vectors are padded
    with zeros. Without vectors or queries the result is empty.
    """
    both = with_columns(_limit_duplicate_vectors(vectors, k), asks="false").unionByName(
        with_columns(_prepare_embeddings(queries, "query_id"), asks="true")
    )
    stored = measure_table(
        stage_to_parquet(both), size="count_if(NOT asks)", width="max(size(embedding))"
    )
    points = stored.frame
    size = stored.measured["size"]
    width = stored.measured["width"]
    if size in (0, stored.rows):
        return _rank_matches(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    sample = bounded_sample(
        points.filter("NOT asks"), "id", search.sample_rows
    ).toArrow()
    curves = HilbertCurves.fit(
        as_matrix(sample["embedding"], width), search.curves, search.seed
    )
    gaps = compute_rank_gaps(
        points.filter("NOT asks"),
        curves,
        *_sample_ground_truth_pairs(points, width, k, search.probes),
    )
    choices = find_windows_for_recall(gaps, size, width, k, search)
    windows = min(choices, key=lambda choice: choice.cost(size, stored.rows - size))

    places = stage_to_parquet(
        _compute_curve_positions(points, curves.first(windows.curves))
    )
    dealt = _assign_to_blocks(points, places, size, windows, search.lane_queries)
    in_order = dealt.repartitionByRange("block").sortWithinPartitions("block", "asks")
    found = in_order.mapInArrow(
        lambda batches: _merge_top_k(_search_blocks(batches, width, k), k),
        _MATCH_SCHEMA,
    )
    return _rank_matches(found.distinct(), k)
