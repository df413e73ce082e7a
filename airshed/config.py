"""Domain constants and the presets that configure ingest and cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Pollutant:
    """A pollutant with its daily guideline and valid measurement range."""

    name: str
    guideline: float | None
    ceiling: float | None
    floor: float = 0.0


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude and longitude range, in degrees."""

    south: float
    north: float
    west: float
    east: float


# WHO 2021 daily guidelines and physical upper bounds, in µg/m³, in profile column order.
POLLUTANTS = (
    Pollutant("no2", guideline=25.0, ceiling=2000.0),
    Pollutant("o3", guideline=100.0, ceiling=500.0),
    Pollutant("pm10", guideline=45.0, ceiling=2000.0),
    Pollutant("pm25", guideline=15.0, ceiling=1000.0),
)

# Meteorological seasons, keyed by the Polish labels used in the published tables.
SEASONS = {
    "Zima": (12, 1, 2),
    "Wiosna": (3, 4, 5),
    "Lato": (6, 7, 8),
    "Jesień": (9, 10, 11),
}
WINTER_MONTHS = SEASONS["Zima"]
SUMMER_MONTHS = SEASONS["Lato"]

EUROPE_BOX = BoundingBox(south=34.0, north=72.0, west=-25.0, east=45.0)
STUDY_PERIOD = Period(date(2022, 1, 1), date(2025, 12, 31))

DEFAULT_UNIT = "µg/m³"
LOCATIONS_PER_PAGE = 100
DAYS_PER_PAGE = 1000
STATIONS_PER_COUNTRY = 50


@dataclass(frozen=True)
class IngestPreset:
    """Settings that select the API pages to ingest and control how the raw tables are written.

    Attributes:
        country_flag: Boolean column of ``country_config`` that selects the countries.
        parameter_ids: API ids of the pollutants to ingest.
        period: Date range requested from the API.
        cut_to_period: Drop readings whose date is null or outside ``period``.
        file_format: ``"parquet"`` or ``"csv"``.
        keep_equator: Accept latitude 0, which the API also uses for "position unknown".
    """

    country_flag: str
    parameter_ids: tuple[int, ...]
    period: Period
    cut_to_period: bool = False
    file_format: str = "parquet"
    keep_equator: bool = False


# API pollutant ids: 1 pm10, 2 pm25, 3 o3 and 5 no2 in µg/m³; 7 no2 and 10 o3 in ppm.
EUROPE = IngestPreset(
    country_flag="in_europe", parameter_ids=(1, 2, 3, 5), period=STUDY_PERIOD
)
GLOBAL = IngestPreset(
    country_flag="in_global",
    parameter_ids=(1, 2, 7, 10),
    period=Period(date(2022, 1, 1), date(2023, 12, 31)),
    cut_to_period=True,
    file_format="csv",
)
INGEST_PRESETS = {"europe": EUROPE, "global": GLOBAL}


@dataclass(frozen=True)
class CleaningPreset:
    """Settings for cleaning the raw tables.

    Attributes:
        pollutants: Pollutants to keep, with their limits.
        box: Bounding box of valid station coordinates.
        window: Date range to keep; ``None`` keeps every valid date.
        normalize_names: Trim and lowercase pollutant names before validating them.
        iqr_multiplier: Width of the outlier fences, in interquartile ranges.
        drop_outliers: Remove readings outside the fences.
        quartile_accuracy: Accuracy of the approximate quartiles for the fences; ``None`` uses exact quartiles.
        flag_exceedances: Add ``above_who``, and the monthly ``max`` and ``pct_above_who``.
        min_profile_pollutants: Minimum number of non-null pollutant means required to keep a simple profile.
        cap_quantile: Cap each profile feature at this quantile of its column.
        drop_null_keys: Exclude rows with a null grouping key from profiles, monthly aggregates and rankings.
        extended_profiles: Publish the sixteen-feature profiles.
        bi_exports: Publish the CSV exports for BI tools.
    """

    pollutants: tuple[Pollutant, ...] = POLLUTANTS
    box: BoundingBox = EUROPE_BOX
    window: Period | None = STUDY_PERIOD
    normalize_names: bool = True
    iqr_multiplier: float = 3.0
    drop_outliers: bool = True
    quartile_accuracy: int | None = None
    flag_exceedances: bool = True
    min_profile_pollutants: int = 2
    cap_quantile: float = 0.995
    drop_null_keys: bool = True
    extended_profiles: bool = True
    bi_exports: bool = True

    @property
    def pollutant_names(self) -> list[str]:
        return [pollutant.name for pollutant in self.pollutants]

    def adjusted(
        self,
        window: Period | None = None,
        ceilings: Mapping[str, float] | None = None,
        guidelines: Mapping[str, float] | None = None,
        iqr_multiplier: float | None = None,
    ) -> CleaningPreset:
        """Return a copy of this preset with the given overrides. Omitted settings are unchanged."""
        ceilings, guidelines = ceilings or {}, guidelines or {}
        if unknown := {*ceilings, *guidelines} - set(self.pollutant_names):
            raise ValueError(
                f"Unknown pollutants {sorted(unknown)}; the known ones are {self.pollutant_names}."
            )
        if window and window.days < 1:
            raise ValueError(f"The window ends on {window.last}, before it starts.")
        if not all(
            value >= 0
            for value in (*ceilings.values(), *guidelines.values(), iqr_multiplier or 0)
        ):
            raise ValueError("Limits and the outlier factor must not be negative.")
        pollutants = tuple(
            replace(
                p,
                ceiling=ceilings.get(p.name, p.ceiling),
                guideline=guidelines.get(p.name, p.guideline),
            )
            for p in self.pollutants
        )
        multiplier = self.iqr_multiplier if iqr_multiplier is None else iqr_multiplier
        return replace(
            self,
            pollutants=pollutants,
            window=window or self.window,
            iqr_multiplier=multiplier,
        )


FULL = CleaningPreset()
BASIC = CleaningPreset(
    window=None,
    normalize_names=False,
    flag_exceedances=False,
    extended_profiles=False,
    bi_exports=False,
)
CLEANING_PRESETS = {"full": FULL, "basic": BASIC}
