"""Estimate missing trip fares from distance, duration and zones.

A taximeter charges a base fare plus per-mile and per-minute rates, so the model is linear. Trips without a valid
distance or duration get separate terms, and the Huber loss keeps flat and mistyped fares from biasing the rates.
Each zone's smoothed mean residual becomes its surcharge.

The model is stored as a human-readable tariff in the gold table ``fare_model``.
"""

import math
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.functions.casts import is_finite
from masterlake.lake import Lake
from masterlake.models.store import report_test_results
from masterlake.operators.ordered import sum_before, with_running_aggregates
from masterlake.operators.skew import broadcast_or_salted_join
from masterlake.storage.scratch import StagingArea, materialize

FARE_MODEL_TABLE = "fare_model"
# Training values are quantized to a logarithmic grid with 5% steps.
_GRID_STEP = math.log(1.05)
# SQL expressions for the regression features. The base fare is the intercept.
_FEATURE_EXPRESSIONS = {
    "mile": "nvl2(_minutes, nvl(_miles, 0), 0)",
    "minute": "nvl2(_miles, nvl(_minutes, 0), 0)",
    "no_duration": "double(_miles IS NOT NULL AND _minutes IS NULL)",
    "mile_without_duration": "nvl2(_minutes, 0, nvl(_miles, 0))",
    "no_distance": "double(_miles IS NULL AND _minutes IS NOT NULL)",
    "minute_without_distance": "nvl2(_miles, 0, nvl(_minutes, 0))",
    "no_distance_or_duration": "double(_miles IS NULL AND _minutes IS NULL)",
}
_ZONE_COLUMNS = ("pickup_zip", "dropoff_zip")
# Pseudocount of zero-surcharge trips added to every zone, to reduce noise in zones with few trips.
_SMOOTHING_TRIPS = 100


class TripLimits(NamedTuple):
    """Outlier limits: longer distances and durations become null, and rate fitting caps fares at ``highest_fare``.

    No trips are dropped. The limits are stored with the tariff so that inference is consistent with training.
    """

    most_miles: float = 1000.0
    most_minutes: float = 1440.0
    highest_fare: float = 1e6


def train_fare_model(
    lake: Lake,
    trips_df: DataFrame,
    test_start_date: date,
    limits: TripLimits | None = None,
) -> DataFrame:
    """Train on trips before ``test_start_date`` and return all trips with their ``split`` and ``estimated_fare``.

    Trips without a finite, positive fare are ``UNLABELLED``. The ``TEST`` mean absolute errors of the model and of a
    median-fare baseline are written to the gold table ``fare_model_report``. Without training data, the estimates
    are null and any existing tariff is left unchanged.
    """
    fare = F.col("fare_amount")
    split = F.when(
        F.col("pickup_at").cast("date") >= F.expr(f"DATE '{test_start_date}'"), "TEST"
    ).otherwise("TRAIN")
    trips_df = trips_df.withColumn(
        "split", F.when(is_finite(fare) & (fare > 0), split).otherwise("UNLABELLED")
    )
    limits = limits or TripLimits()
    train_df = _with_trip_features(trips_df.where("split = 'TRAIN'"), limits)

    cells_df, median = run_concurrently(
        lake.spark,
        [
            lambda: _aggregate_grid_cells(train_df, limits),
            lambda: _median_fare(train_df),
        ],
    )
    if median is None:
        estimates_df = trips_df.withColumn("estimated_fare", F.lit(None).cast("double"))
    else:
        tariff_df = _build_tariff(
            train_df, _fit_rates(cells_df) | limits._asdict(), median
        )
        lake.table(
            "gold",
            FARE_MODEL_TABLE,
            "The tariff learned from reported fares: rates and zone surcharges",
        ).replace(tariff_df)
        estimates_df = estimate_fares(lake, trips_df)

    metrics_df = estimates_df.where("split = 'TEST'").agg(
        F.count("*").alias("test_trips"),
        F.avg(F.abs(fare - F.col("estimated_fare"))).alias("mean_error"),
        F.avg(F.abs(fare - F.lit(median))).alias("baseline_mean_error"),
    )
    report_test_results(lake, "fare", metrics_df)
    return estimates_df


def estimate_fares(lake: Lake, trips_df: DataFrame) -> DataFrame:
    """Add an ``estimated_fare`` to each trip using the stored tariff."""
    tariff_df = lake.read("gold", FARE_MODEL_TABLE)
    rates = dict(tariff_df.where("zone IS NULL").select("term", "amount").collect())
    tariff_row_count = tariff_df.count()
    estimate = _metered_fare(rates)
    features_df = _with_trip_features(
        trips_df, TripLimits(*[rates[limit] for limit in TripLimits._fields])
    )
    for zone in _ZONE_COLUMNS:
        surcharges_df = tariff_df.where(F.col("term") == zone).selectExpr(
            f"zone AS {zone}", f"amount AS _for_{zone}"
        )
        features_df = broadcast_or_salted_join(
            features_df, surcharges_df, [zone], tariff_row_count
        )
        estimate += F.coalesce(f"_for_{zone}", F.lit(0.0))
    return features_df.select(
        *trips_df.columns,
        F.round(F.greatest(estimate, F.lit(0.0)), 2).alias("estimated_fare"),
    )


def _with_trip_features(trips_df: DataFrame, limits: TripLimits) -> DataFrame:
    miles = F.col("trip_distance")
    minutes = F.expr("timestampdiff(SECOND, pickup_at, dropoff_at) / 60D")
    return trips_df.withColumns(
        {
            "_miles": F.when((miles > 0) & (miles <= limits.most_miles), miles),
            "_minutes": F.when(
                (minutes > 0) & (minutes <= limits.most_minutes), minutes
            ),
        }
    )


def _aggregate_grid_cells(train_df: DataFrame, limits: TripLimits) -> DataFrame:
    """Count trips per cell of a finite grid, so that the cost of each optimizer pass does not grow with the data."""
    values = {
        "_miles": "_miles",
        "_minutes": "_minutes",
        "label": F.least("fare_amount", F.lit(limits.highest_fare)),
    }
    quantized_columns = [
        F.expm1(_grid_index(value) * _GRID_STEP).alias(name)
        for name, value in values.items()
    ]
    return materialize(train_df.groupBy(*quantized_columns).count())


def _grid_index(value: Column | str) -> Column:
    return F.rint(F.log1p(value) / _GRID_STEP)


def _median_fare(train_df: DataFrame) -> float | None:
    """Compute the exact median using a distributed cumulative count over the distinct fares."""
    with StagingArea(train_df.sparkSession) as staging:
        fare_counts_df = staging.store(train_df.groupBy("split", "fare_amount").count())
        last_index = (fare_counts_df.agg(F.sum("count")).first()[0] or 0) - 1
        bucket = _grid_index("fare_amount")
        preceding_count = sum_before(F.col("count"))
        ranked_df = with_running_aggregates(
            fare_counts_df,
            ["split"],
            ["fare_amount"],
            bucket,
            F.lit(True),
            cheaper=preceding_count,
        )
        middle_df = ranked_df.where(
            f"cheaper <= {(last_index + 1) // 2} AND cheaper + count > {last_index // 2}"
        )
        return middle_df.selectExpr(
            "min(fare_amount) / 2 + max(fare_amount) / 2"
        ).first()[0]


def _fit_rates(cells_df: DataFrame) -> dict[str, float]:
    """Fit the rates by Huber regression, rounding them so that they do not depend on summation order."""
    examples_df = cells_df.withColumn(
        "features",
        array_to_vector(F.array(*map(F.expr, _FEATURE_EXPRESSIONS.values()))),
    )
    model = LinearRegression(loss="huber", weightCol="count", tol=1e-4).fit(examples_df)
    rates = {
        "base": model.intercept,
        **dict(zip(_FEATURE_EXPRESSIONS, model.coefficients.toArray(), strict=True)),
    }
    return {term: round(float(rate), 4) for term, rate in rates.items()}


def _metered_fare(rates: Mapping[str, float]) -> Column:
    return (
        sum(
            rates[term] * F.expr(expression)
            for term, expression in _FEATURE_EXPRESSIONS.items()
        )
        + rates["base"]
    )


def _build_tariff(
    train_df: DataFrame, rates: Mapping[str, float], median: float
) -> DataFrame:
    """Return ``term``, ``zone`` and ``amount`` for each rate and surcharge. Residuals are clipped to +/- ``median``."""
    residual = F.least(
        F.greatest(F.col("fare_amount") - _metered_fare(rates), F.lit(-median)),
        F.lit(median),
    )
    zones = F.expr(
        f"inline(array({', '.join(f'({zone!r}, {zone} AS zone)' for zone in _ZONE_COLUMNS)})) AS (term, zone)"
    )
    surcharges_df = (
        train_df.select(F.rint(100 * residual).alias("cents"), zones)
        .where("zone IS NOT NULL")
        .groupBy("term", "zone")
        .agg(F.count("*").alias("trips"), F.sum("cents").alias("cents"))
        .selectExpr(
            "term",
            "zone",
            f"rint(cents / (trips + {_SMOOTHING_TRIPS})) / 100 AS amount",
        )
    )
    rate_map = F.map_from_arrays(
        F.lit(list(rates)), F.lit(list(map(float, rates.values())))
    )
    rates_df = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(rate_map).alias("term", "amount")
    )
    return surcharges_df.unionByName(rates_df, allowMissingColumns=True)
