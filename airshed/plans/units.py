"""Opt-in conversion of gas readings from ppm. Cleaning itself never converts or checks units."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import DEFAULT_UNIT
from airshed.functions.sql import literal, lookup
from airshed.functions.text import normalize_pollutant_name
from airshed.operators.frames import with_columns

# Molar masses in g/mol, and molar volume in L/mol at 20 °C and 101.3 kPa (European reporting conditions).
MOLAR_MASSES = {"no2": 46.0055, "o3": 47.9982}
MOLAR_VOLUME = 24.055


def convert_to_mass_units(readings_df: DataFrame) -> DataFrame:
    """Convert no2 and o3 readings from ppm to µg/m³, leaving all other readings unchanged."""
    factors = {
        gas: 1000 * molar_mass / MOLAR_VOLUME
        for gas, molar_mass in MOLAR_MASSES.items()
    }
    factor_expr = f"IF(unit = 'ppm', {lookup(normalize_pollutant_name('parameter', factors), factors)}, NULL)"
    unit_expr = f"IF({factor_expr} IS NULL, unit, {literal(DEFAULT_UNIT)})"
    return with_columns(
        readings_df, value=f"value * coalesce({factor_expr}, 1)", unit=unit_expr
    )
