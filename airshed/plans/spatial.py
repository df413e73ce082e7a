"""Spatial interpolation and validation of outliers against nearby stations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from airshed.functions.sql import case_when, literal, aliased_columns
from airshed.operators.frames import with_columns
from airshed.operators.outliers import ABOVE_FENCES
from airshed.operators.proximity import EARTH_RADIUS_METRES
from airshed.operators.skew import spread_by
from airshed.schemas import SERIES_DAY_KEYS
from airshed.sources.scratch import stage_to_parquet

_EARTH_RADIUS_KM = EARTH_RADIUS_METRES / 1000
# Cartesian coordinates on the unit sphere.
_AXES = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}


def _distance_km_sql(latitude: str, longitude: str) -> str:
    """Return SQL for the haversine distance in km from a row's coordinates to the given point."""
    lat_term, lon_term = (
        f"pow(sin(radians({delta}) / 2), 2)"
        for delta in (f"{latitude} - latitude", f"{longitude} - longitude")
    )
    haversine = (
        f"{lat_term} + cos(radians(latitude)) * cos(radians({latitude})) * {lon_term}"
    )
    return f"{literal(2 * _EARTH_RADIUS_KM)} * asin(sqrt(least({haversine}, 1)))"


def interpolate_pollution_surface(
    annual_df: DataFrame, radius_km: float = 50.0, points_per_degree: int = 4
) -> DataFrame:
    """Interpolate annual means onto a regular grid by inverse squared distance weighting within ``radius_km``.

    Each station is exploded to its few surrounding grid points, which avoids building or joining the full grid.
    """
    angular_radius = radius_km / _EARTH_RADIUS_KM
    num_lon_points = 360 * points_per_degree
    sin_lon_radius = f"{literal(math.sin(angular_radius))} / cos(radians(latitude))"

    def grid_indices_sql(centre: str, radius: str) -> str:
        lower, upper = (
            f"({centre} {sign} {radius}) * {points_per_degree}" for sign in "-+"
        )
        return f"sequence(floor({lower}), ceil({upper}))"

    lon_indices = grid_indices_sql(
        "longitude", f"IF({sin_lon_radius} < 1, degrees(asin({sin_lon_radius})), 180)"
    )
    wrapped_indices = f"array_distinct(transform({lon_indices}, step -> pmod(step + {num_lon_points // 2}, {num_lon_points}) - {num_lon_points // 2}))"
    exploded_df = with_columns(
        annual_df,
        row=f"explode({grid_indices_sql('latitude', literal(math.degrees(angular_radius)))})",
    )
    exploded_df = with_columns(exploded_df, column=f"explode({wrapped_indices})")
    points_df = with_columns(
        exploded_df,
        grid_lat=f"row / {points_per_degree}",
        grid_lon=f"column / {points_per_degree}",
    )
    nearby_df = with_columns(
        points_df, km=_distance_km_sql("grid_lat", "grid_lon")
    ).filter(f"abs(grid_lat) <= 90 AND km <= {radius_km}")
    weight = "pow(greatest(km, 1), -2)"
    agg_exprs = aliased_columns(
        stations="count(*)",
        nearest_km="min(km)",
        estimate=f"sum({weight} * annual_mean) / sum({weight})",
    )
    return nearby_df.groupBy("grid_lat", "grid_lon", "parameter", "year").agg(
        *agg_exprs
    )


def fenced_days(fenced: DataFrame) -> DataFrame:
    """Count values above the upper IQR fence per series and day, and flag days on which most values exceed Q3."""
    agg_exprs = aliased_columns(
        removed=f"count_if({ABOVE_FENCES})", peak_value="max(value)"
    )
    return fenced.groupBy(*SERIES_DAY_KEYS).agg(
        *agg_exprs, *aliased_columns(is_high="2 * count_if(value > q3) > count(*)")
    )


def cross_check_outliers(daily_df: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Classify each day with high outliers by whether most stations within ``radius_km`` were also high.

    Takes the output of :func:`fenced_days` with coordinates. The spatial join uses a 3D grid with cells twice
    as wide as the radius, and only the few days with outliers are replicated to their eight nearest cells.
    """
    daily_df = stage_to_parquet(daily_df)
    cell_size = literal(2 * radius_km / _EARTH_RADIUS_KM)
    outliers_df = daily_df.filter("removed > 0").drop("is_high")
    for axis, position in _AXES.items():
        lower_cell = f"floor({position} / {cell_size} - 0.5)"
        outliers_df = with_columns(
            outliers_df, **{axis: f"explode(array({lower_cell}, {lower_cell} + 1))"}
        )
    cell_columns = aliased_columns(
        **{axis: f"floor({position} / {cell_size})" for axis, position in _AXES.items()}
    )
    candidate_struct = aliased_columns(
        other="struct(location_id, latitude, longitude, is_high)"
    )

    join_keys = ["parameter", "date", *_AXES]
    row_count = daily_df.count()
    candidates_df = daily_df.select(
        "parameter", "date", *cell_columns, *candidate_struct
    )
    joined_df = spread_by(outliers_df, join_keys, row_count).join(
        spread_by(candidates_df, join_keys, row_count).hint("merge"), join_keys
    )
    is_neighbour = f"other.location_id <> location_id AND {_distance_km_sql('other.latitude', 'other.longitude')} <= {radius_km}"
    count_exprs = aliased_columns(
        neighbours="count_if(in_reach)",
        neighbours_high="count_if(in_reach AND other.is_high)",
    )
    counts_df = (
        with_columns(joined_df, in_reach=is_neighbour)
        .groupBy(*SERIES_DAY_KEYS, "removed", "peak_value")
        .agg(*count_exprs)
    )
    verdict_conditions = {
        "unchecked": "neighbours = 0",
        "confirmed": "2 * neighbours_high > neighbours",
    }
    return with_columns(counts_df, verdict=case_when(verdict_conditions, "isolated"))
