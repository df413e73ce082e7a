"""Single-linkage clustering of geographic points by a distance threshold, without comparing all pairs.

Points are binned into cubes small enough that all points in a cube are linked. Two nearby cubes are
linked if their lowest-id points are close enough, and not linked if their bounding boxes are too far
apart. Only pairs that neither test resolves are subdivided into smaller cubes and tested again.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame

from airshed.functions.sql import literal, aliased_columns
from airshed.operators.components import connected_components
from airshed.operators.frames import with_columns, union_all
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import checkpoint, create_snapshot

EARTH_RADIUS_METRES = 6_371_000.0

_AXES = "xyz"
# Lengths below are in units of a cube's side. The link distance is slightly more than a cube's diagonal.
_RADIUS_IN_CUBES = 1.75
_FLOAT_TOLERANCE = 1e-9
_CUBES_PER_BLOCK = 4
_SUBDIVISIONS_PER_AXIS = 4


def cluster_by_proximity(points: DataFrame, max_distance_metres: float) -> DataFrame:
    """Cluster ``(id, latitude, longitude)`` points and return ``(id, group_id, group_size)``.

    Points within a great-circle distance of ``max_distance_metres`` are linked; ``group_id`` is a group's lowest id.
    """
    chord = 2 * math.sin(max_distance_metres / (2 * EARTH_RADIUS_METRES))
    sphere_radius = literal(_RADIUS_IN_CUBES / chord)
    cartesian_df = points.select(
        "id",
        *aliased_columns(
            x=f"{sphere_radius} * cos(radians(latitude)) * cos(radians(longitude))",
            y=f"{sphere_radius} * cos(radians(latitude)) * sin(radians(longitude))",
            z=f"{sphere_radius} * sin(radians(latitude))",
        ),
    )
    cartesian_df = checkpoint(cartesian_df)
    cubes_df = checkpoint(_aggregate_cubes(cartesian_df, level=0))
    components_df = connected_components(_find_cube_edges(cartesian_df, cubes_df))
    labelled_df = cubes_df.selectExpr("cube", "first.id AS node", "size").join(
        components_df, "node", "left"
    )
    labelled_df = checkpoint(
        with_columns(labelled_df, component="coalesce(component, node)")
    )
    groups = create_snapshot(
        labelled_df.groupBy("component").agg(
            *aliased_columns(group_id="min(node)", group_size="sum(size)")
        )
    )
    cube_groups = create_snapshot(
        lookup_join(labelled_df, groups, ["component"]).select(
            "cube", "group_id", "group_size"
        )
    )
    return lookup_join(
        with_columns(cartesian_df, cube=_cube_key(0)), cube_groups, ["cube"]
    ).select("id", "group_id", "group_size")


def _cube_key(level: int) -> str:
    return (
        "struct("
        + ", ".join(
            f"floor({axis} * {_SUBDIVISIONS_PER_AXIS**level}) AS {axis}"
            for axis in _AXES
        )
        + ")"
    )


def _aggregate_cubes(cartesian_df: DataFrame, level: int) -> DataFrame:
    """Return the size, lowest-id point and bounding box of each non-empty cube at ``level``."""
    bbox_exprs = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for axis in _AXES
        for bound in ("min", "max")
    }
    keys = aliased_columns(parent=_cube_key(max(level - 1, 0)), cube=_cube_key(level))
    return cartesian_df.groupBy(*keys).agg(
        *aliased_columns(
            size="count(*)", first="min(struct(id, x, y, z))", **bbox_exprs
        )
    )


def _find_nearby_cube_pairs(cubes_df: DataFrame) -> DataFrame:
    """Find cube pairs that may be within the link distance by joining each cube to the few fixed-size blocks around it."""
    probe_df = build_df = cubes_df.selectExpr("struct(*) AS one")
    for axis in _AXES:
        min_block = f"floor((one.min_{axis} - {_RADIUS_IN_CUBES}) / {_CUBES_PER_BLOCK})"
        max_block = f"floor((one.max_{axis} + {_RADIUS_IN_CUBES}) / {_CUBES_PER_BLOCK})"
        probe_df = with_columns(
            probe_df, **{axis: f"explode(sequence({min_block}, {max_block}))"}
        )
    block_keys = (
        f"floor(one.min_{axis} / {_CUBES_PER_BLOCK}) AS {axis}" for axis in _AXES
    )
    pairs_df = probe_df.join(
        build_df.selectExpr("one AS other", *block_keys), list(_AXES)
    )
    return with_columns(pairs_df, a="one.first.id", b="other.first.id").filter("a < b")


def _get_unresolved_cubes(judged: DataFrame) -> DataFrame:
    return judged.filter("NOT linked").selectExpr(
        "explode(array(one_parent, other_parent)) AS cube"
    )


def _find_cube_edges(cartesian_df: DataFrame, cubes_df: DataFrame) -> DataFrame:
    """Return edges between top-level cubes with points within the link distance, identifying each cube by its lowest id."""
    bbox_sq_dist = " + ".join(
        f"pow(greatest(0, one.min_{axis} - other.max_{axis}, other.min_{axis} - one.max_{axis}), 2)"
        for axis in _AXES
    )
    point_sq_dist = " + ".join(
        f"pow(one.first.{axis} - other.first.{axis}, 2)" for axis in _AXES
    )
    is_linked = f"sqrt({point_sq_dist}) <= {_RADIUS_IN_CUBES + _FLOAT_TOLERANCE}"
    link_cols = aliased_columns(
        one_parent="one.cube", other_parent="other.cube", linked=is_linked
    )
    pairs_df = _find_nearby_cube_pairs(cubes_df)
    edge_dfs = []
    for level in count(1):
        candidates_df = pairs_df.filter(
            f"sqrt({bbox_sq_dist}) <= {_RADIUS_IN_CUBES}"
        ).select("a", "b", *link_cols)
        evaluated_pairs = create_snapshot(
            candidates_df, unsettled="count_if(NOT linked)"
        )
        edge_dfs.append(evaluated_pairs.frame.filter("linked").select("a", "b"))
        if not evaluated_pairs.measured["unsettled"]:
            break
        unresolved_cubes = evaluated_pairs.subset(_get_unresolved_cubes)
        subcubes_df = _aggregate_cubes(
            lookup_join(
                with_columns(cartesian_df, cube=_cube_key(level - 1)),
                unresolved_cubes,
                ["cube"],
                "left_semi",
            ),
            level,
        )
        pairs_df = evaluated_pairs.frame.join(edge_dfs[-1], ["a", "b"], "left_anti")
        for side in ("one", "other"):
            pairs_df = pairs_df.join(
                subcubes_df.selectExpr(
                    f"parent AS {side}_parent", f"struct(*) AS {side}"
                ),
                f"{side}_parent",
            )
    return union_all(edge_dfs)
