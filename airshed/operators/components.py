"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.functions.sql import aliased_columns, explode_records
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import (
    Snapshot,
    measure_table,
    create_snapshot,
    stage_to_parquet,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected edges ``(a, b)``, both bigint.

    The label is the id of some node in the component. Each round contracts every node into its
    lowest-hash neighbour, which shrinks the graph by a constant factor regardless of its diameter.
    Once no edges remain, the labels are propagated back through the rounds.
    """
    remaining_edges = _normalize_edges(edges)
    leaders_by_round = []
    while remaining_edges.rows:
        candidates_df = remaining_edges.frame.selectExpr(
            explode_records({"node": x, "choice": y} for x in "ab" for y in "ab")
        )
        leaders = create_snapshot(
            candidates_df.groupBy("node").agg(
                *aliased_columns(leader="min_by(choice, xxhash64(choice))")
            )
        )
        remaining_edges = _normalize_edges(
            _relabel_endpoint(
                _relabel_endpoint(remaining_edges.frame, "a", leaders), "b", leaders
            )
        )
        leaders_by_round.append(leaders.frame)

    labels_df = (
        leaders_by_round.pop() if leaders_by_round else remaining_edges.frame
    ).toDF("node", "component")
    for leaders in reversed(leaders_by_round):
        joined_df = lookup_join(
            leaders,
            measure_table(stage_to_parquet(labels_df.toDF("leader", "component"))),
            ["leader"],
            "left",
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels_df


def _normalize_edges(edges: DataFrame) -> Snapshot:
    return measure_table(
        stage_to_parquet(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, leaders: Snapshot
) -> DataFrame:
    joined_df = lookup_join(
        edges.withColumnRenamed(endpoint_col, "node"), leaders, ["node"]
    )
    return joined_df.drop("node").withColumnRenamed("leader", endpoint_col)
