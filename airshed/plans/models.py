"""Models trained on station-days: PM2.5 imputation and next-day exceedance forecasting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.config import FULL, CleaningPreset, Period
from airshed.functions.dates import DAYS_PER_YEAR, in_period
from airshed.functions.numbers import is_constant
from airshed.functions.pollutants import guideline
from airshed.functions.sql import case_when, literal, lookup, aliased_columns
from airshed.operators.frames import with_columns
from airshed.operators.skew import lookup_join
from airshed.operators.vectors import dot_product_sql
from airshed.plans.series import (
    SERIES_PARTITION,
    pivot_pollutants,
    trailing_days_window,
)
from airshed.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from airshed.sources.scratch import create_snapshot, stage_to_parquet

FORECAST_PERIOD = Period(date(2025, 1, 1), date(2025, 12, 31))

_MIN_TRAINING_PAIRS = 30
# Added to the level-to-guideline ratio before the log transform to avoid ln(0).
_LEVEL_FLOOR = 0.05


def particle_days(days: DataFrame) -> DataFrame:
    """Return the station-days that have ``pm10``, including ``pm25`` where it was measured."""
    pm_days = pivot_pollutants(
        days.filter("parameter IN ('pm10', 'pm25')"), ["pm10", "pm25"]
    )
    return pm_days.filter("pm10 IS NOT NULL").select(
        "location_id", "date", "pm10", "pm25"
    )


def estimate_pm25(pm_days: DataFrame) -> DataFrame:
    """Impute missing pm25 from pm10 by per-country linear regression, falling back to the pooled fit.

    Expects the output of :func:`particle_days` with ``country_code``.
    """
    pm_days = stage_to_parquet(pm_days)
    can_fit = f"count(*) >= {_MIN_TRAINING_PAIRS} AND NOT {is_constant('pm10')}"
    coefficients_sql = f"IF({can_fit}, array(regr_intercept(pm25, pm10), regr_slope(pm25, pm10)), NULL)"
    fits = pm_days.filter("pm25 IS NOT NULL").rollup("country_code")
    fits = fits.agg(
        *aliased_columns(is_pooled="grouping(country_code) = 1", line=coefficients_sql)
    )
    fits = create_snapshot(
        fits,
        intercept="max(IF(is_pooled, line[0], NULL))",
        slope="max(IF(is_pooled, line[1], NULL))",
    )

    missing_pm25 = lookup_join(
        pm_days.filter("pm25 IS NULL"), fits, ["country_code"], "left"
    )
    pooled_prediction = f"{literal(fits.measured['intercept'])} + {literal(fits.measured['slope'])} * pm10"
    predictions = with_columns(
        missing_pm25, country="line[0] + line[1] * pm10", pooled=pooled_prediction
    )
    estimate_columns = aliased_columns(
        model=case_when(
            {"country": "country IS NOT NULL", "pooled": "pooled IS NOT NULL"}, "none"
        ),
        pm25_estimate="IF(coalesce(country, pooled) < 0, 0, coalesce(country, pooled))",
    )
    return predictions.select("location_id", "date", "pm10", *estimate_columns)


def build_forecast_samples(days: DataFrame, preset: CleaningPreset = FULL) -> DataFrame:
    """Build the ``actual`` label and previous-day features for each station-day that follows an observed day."""

    def log_ratio_sql(value: str) -> str:
        return f"float(coalesce(ln({value} / {guideline(preset.pollutants)} + {_LEVEL_FLOOR}), 0))"

    series_window = f"OVER ({SERIES_PARTITION} ORDER BY date)"
    samples = days.select(
        *SERIES_KEYS,
        *aliased_columns(
            next_date="date_add(date, 1)",
            actual=f"IF(lead(date) {series_window} = date_add(date, 1), lead(above_who) {series_window}, NULL)",
            day_level=log_ratio_sql("daily_mean"),
            week_level=log_ratio_sql(f"avg(daily_mean) {trailing_days_window(7)}"),
            month_level=log_ratio_sql(f"avg(daily_mean) {trailing_days_window(30)}"),
        ),
    )
    return samples.filter("actual IS NOT NULL").withColumnRenamed("next_date", "date")


@dataclass(frozen=True)
class ExceedanceModel:
    """SQL expressions that score a sample: the model's ``probability`` and a per-pollutant ``baseline``."""

    probability: str
    baseline: str
    converged: bool = True

    def predict(
        self, samples: DataFrame, period: Period = FORECAST_PERIOD
    ) -> DataFrame:
        """Predict the exceedance probability for each sample in ``period``."""
        period_samples = samples.filter(in_period("date", period))
        return period_samples.selectExpr(
            *SERIES_DAY_KEYS, "actual", f"{self.probability} AS probability"
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the sample count and the Brier scores of the model and the baseline."""
        return predictions.agg(
            *aliased_columns(
                cases="count(*)",
                model_error="avg(pow(probability - actual, 2))",
                baseline_error=f"avg(pow({self.baseline} - actual, 2))",
            )
        )


def fit_exceedance_model(
    samples: DataFrame,
    cutoff_date: date,
    preset: CleaningPreset = FULL,
    max_iterations: int = 200,
) -> ExceedanceModel:
    """Fit a logistic regression on recent levels and per-pollutant seasonality, using samples before ``cutoff_date``.

    Falls back to the baseline if the training set is empty or contains only one class.
    ``converged`` is false if the optimizer reached ``max_iterations``.
    """
    training = samples.filter(f"date < {literal(cutoff_date)}")
    base_rates = dict(training.groupBy("parameter").avg("actual").collect())
    baseline = lookup(
        "parameter",
        {name: base_rates.get(name, 0.5) for name in preset.pollutant_names},
    )
    if set(base_rates.values()) in (set(), {0.0}, {1.0}):
        return ExceedanceModel(baseline, baseline)

    angle = f"2 * pi() * dayofyear(date) / {DAYS_PER_YEAR}"
    features = ["day_level", "week_level - day_level", "month_level - week_level"] + [
        f"IF(parameter = {literal(name)}, {term}, 0D)"
        for name in preset.pollutant_names
        for term in ("1D", f"cos({angle})", f"sin({angle})")
    ]
    assembled = training.select(
        "actual",
        array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
    )
    model = LogisticRegression(
        labelCol="actual", regParam=1e-4, maxIter=max_iterations, tol=1e-4
    ).fit(assembled)
    logit = f"{literal(model.intercept)} + {dot_product_sql(model.coefficients.toArray(), features)}"
    return ExceedanceModel(
        f"1 / (1 + exp(-({logit})))",
        baseline,
        model.summary.totalIterations < max_iterations,
    )
