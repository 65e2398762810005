"""Tests for the models on held-out, dirty and empty data."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from masterlake.functions.names import normalize_column_name
from masterlake.models.column_matching import propose_columns
from masterlake.models.fares import estimate_fares, train_fare_model
from masterlake.models.material_types import suggest_types, train_type_model
from masterlake.queries.landing import drifted_column_matching
from masterlake.queries.materials import material_type_prediction
from masterlake.queries.trial import CUTOFF_DATE
from masterlake.queries.trips import fare_estimation
from masterlake.sources.datasets import read_table
from masterlake.sources.landing import Landing
from tests.helpers import assert_same_rows, create_df
from tests.odd_tables import bronze_row


def test_fare_model_outperforms_median_baseline(spark, new_run, usual_dir):
    lake = new_run()
    trips_df = read_table(spark, usual_dir, "taxi_trips")
    rows = train_fare_model(lake, trips_df, CUTOFF_DATE).collect()
    median_fare = median(row.fare_amount for row in rows if row.split == "TRAIN")
    test_rows = [row for row in rows if row.split == "TEST"]
    model_mae = mean(abs(row.fare_amount - row.estimated_fare) for row in test_rows)
    baseline_mae = mean(abs(row.fare_amount - median_fare) for row in test_rows)
    assert model_mae <= baseline_mae / 2
    report = lake.read("gold", "fare_model_report").first()
    assert report == (
        len(test_rows),
        pytest.approx(model_mae),
        pytest.approx(baseline_mae),
    )

    estimates = [(row.pickup_at, row.estimated_fare) for row in rows]
    assert_same_rows(
        estimate_fares(new_run(), trips_df).select("pickup_at", "estimated_fare"),
        estimates,
    )
    inflated_df = trips_df.withColumn(
        "fare_amount",
        F.expr(f"fare_amount * if(pickup_at >= DATE '{CUTOFF_DATE}', 9, 1)"),
    )
    assert_same_rows(
        train_fare_model(lake, inflated_df, CUTOFF_DATE).select(
            "pickup_at", "estimated_fare"
        ),
        estimates,
    )


def test_fare_model_learns_rates_and_zone_surcharge(spark, new_run):
    rng = random.Random(8)
    start = datetime(2024, 1, 1)
    trips = []
    for _ in range(10_000):
        miles, minutes, zone = (
            rng.uniform(0.5, 10),
            rng.uniform(2, 40),
            rng.randrange(10),
        )
        fare = (
            3 + 2 * miles + 0.5 * minutes + (5 if zone == 7 else 0) + rng.gauss(0, 0.3)
        )
        trips.append(
            (start, start + timedelta(minutes=minutes), miles, fare, zone, None)
        )
    train_fare_model(new_run(), create_df(spark, "taxi_trips", trips), CUTOFF_DATE)
    coefficients = {
        (term, zone): amount
        for term, zone, amount in new_run().read("gold", "fare_model").collect()
    }
    assert (coefficients["mile", None], coefficients["minute", None]) == pytest.approx(
        (2, 0.5), rel=0.03
    )
    assert coefficients["pickup_zip", 7] - coefficients[
        "pickup_zip", 1
    ] == pytest.approx(5, abs=0.7)


def test_fare_model_learns_all_zone_surcharges_at_high_cardinality(
    either_session, new_run
):
    start, num_zones = datetime(2024, 1, 1), 6_000
    trips = [
        (start, start + timedelta(minutes=9), 2.0, 10.0 + 5 * (n % 3 == 2), n, -n)
        for n in range(num_zones)
    ]
    lake = new_run(either_session)
    rows = train_fare_model(
        lake, create_df(either_session, "taxi_trips", trips), CUTOFF_DATE
    ).collect()
    assert (
        lake.read("gold", "fare_model").where("zone IS NOT NULL").count()
        == 2 * num_zones
    )
    low_estimates, high_estimates = (
        [row.estimated_fare for row in rows if row.fare_amount == fare]
        for fare in (10, 15)
    )
    assert max(low_estimates) < min(high_estimates)


def test_fare_estimates_are_finite_for_all_dirty_trips(spark, odd_dir):
    rows = fare_estimation(spark, odd_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], read_table(spark, odd_dir, "taxi_trips")
    )
    for row in rows:
        date_split = (
            "TEST" if row.pickup_at and row.pickup_at.date() >= CUTOFF_DATE else "TRAIN"
        )
        assert row.split == (
            date_split if 0 < (row.fare_amount or 0) < math.inf else "UNLABELLED"
        )
        assert 0 <= row.estimated_fare < math.inf


@pytest.mark.parametrize(
    ("fare", "estimate"), [(None, None), (12.0, pytest.approx(12, rel=0.05))]
)
def test_fare_model_handles_zero_or_one_training_row(spark, new_run, fare, estimate):
    trips_df = create_df(spark, "taxi_trips", [(None, None, None, fare, None, None)])
    assert (
        train_fare_model(new_run(), trips_df, CUTOFF_DATE).first().estimated_fare
        == estimate
    )


def test_type_model_outperforms_majority_class_baseline(spark, new_run, usual_dir):
    lake = new_run()
    materials_df = read_table(spark, usual_dir, "z_material")
    rows = train_type_model(lake, materials_df, CUTOFF_DATE).collect()
    [(majority_class, _)] = Counter(
        row.known_type for row in rows if row.split == "TRAIN"
    ).most_common(1)
    test_rows = [row for row in rows if row.split == "TEST"]
    accuracy = mean(row.predicted_type == row.known_type for row in test_rows)
    baseline = mean(majority_class == row.known_type for row in test_rows)
    assert accuracy >= baseline + 0.3
    assert lake.read("gold", "material_type_model_report").first() == pytest.approx(
        (len(test_rows), accuracy, baseline)
    )

    columns = ("material_id", "predicted_type", "confidence")
    predictions = [[row[name] for name in columns] for row in rows]
    assert_same_rows(
        suggest_types(new_run(), materials_df).select(*columns), predictions
    )
    is_test_row = F.trim("material_id").isin([row.material_id for row in test_rows])
    relabeled_df = materials_df.withColumn(
        "material_type", F.when(is_test_row, "OTHER").otherwise(F.col("material_type"))
    )
    assert_same_rows(
        train_type_model(lake, relabeled_df, CUTOFF_DATE).select(*columns), predictions
    )


def test_type_model_learns_all_types_and_tokens_at_high_cardinality(spark, new_run):
    lake = new_run()
    num_types = 120
    num_tokens = 21_000
    indexed_df = create_df(spark, "z_material", [bronze_row("z_material")]).crossJoin(
        spark.range(20 * num_tokens)
    )
    column_exprs = {
        "material_id": "id",
        "material_type": f"id % {num_types}",
        "material_desc": f"id % {num_tokens}",
    }
    materials_df = indexed_df.withColumns(
        {name: F.expr(f"string({expr})") for name, expr in column_exprs.items()}
    ).drop("id")
    assert (
        train_type_model(lake, materials_df, CUTOFF_DATE)
        .where("known_type = predicted_type")
        .count()
        == 20 * num_tokens
    )
    assert lake.read("gold", "material_type_model").count() == num_tokens + 1


def test_type_model_predicts_known_type_for_all_dirty_materials(spark, odd_dir):
    rows = material_type_prediction(spark, odd_dir).collect()
    materials_df = read_table(spark, odd_dir, "z_material")
    source_rows = materials_df.selectExpr(
        "trim(material_id)", "trim(material_type)"
    ).collect()
    assert sorted(row.material_id for row in rows) == sorted(
        {material_id for material_id, _ in source_rows if material_id}
    )
    training_labels = {row.known_type for row in rows if row.split == "TRAIN"}
    for row in rows:
        labels = sorted(
            label
            for material_id, label in source_rows
            if material_id == row.material_id and label
        )
        assert row.known_type == max(labels, key=labels.count, default=None)
        assert row.predicted_type in training_labels and 0 <= row.confidence <= 1


@pytest.mark.parametrize(
    "query", [fare_estimation, material_type_prediction, drifted_column_matching]
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_renamed_headers_are_matched_by_column_values(strained):
    rng = random.Random(9)
    generators = {
        "id": lambda: f"{rng.randrange(10**6):018d}",
        "unit": lambda: rng.choice(["KG", "PC", "M", ""]),
        "plant": lambda: rng.choice(["0010", "0020"]),
        "created": lambda: f"{rng.randrange(1, 29):02d}.01.2024",
        "note": lambda: rng.choice(["see the drawing", "ask purchasing first"]),
    }

    def make_file(path, **columns):
        lines = [
            ";".join(generators[kind]() for kind in columns.values()) for _ in range(40)
        ]
        return (
            path,
            "parts",
            datetime(2024, 1, 1),
            "\n".join([";".join(columns), *lines, "cut off"]),
        )

    files = [
        make_file("good.csv", id="id", unit="unit", plant="plant", created="created"),
        make_file(
            "renamed.csv", since="created", site="plant", number="id", unit="unit"
        ),
        make_file("replaced.csv", id="id", unit="unit", plant="plant", comment="note"),
        make_file(
            "extended.csv",
            id="id",
            unit="unit",
            plant="plant",
            created="created",
            changed="created",
        ),
    ]
    landing = Landing(create_df(strained, "landing_files", files))
    proposals_df = propose_columns(
        landing, {"parts": ["ID", "UNIT", "PLANT", "CREATED"]}
    )
    renamed_columns = [
        ("since", 1, "CREATED"),
        ("site", 2, "PLANT"),
        ("number", 3, "ID"),
    ]
    new_columns = [("comment", 4, None), ("changed", 5, None)]
    assert_same_rows(
        proposals_df.select("raw_name", "column_number", "proposed_column"),
        renamed_columns + new_columns,
    )


def test_renamed_headers_are_matched_in_sample_landing_zone(spark, usual_dir):
    proposals_df = drifted_column_matching(
        spark, str(Path(usual_dir).with_name("sf0.1"))
    )
    actual = {
        (normalize_column_name(row.raw_name), row.proposed_column)
        for row in proposals_df.collect()
    }
    assert actual == {
        (normalize_column_name("catégorie"), "MATERIAL_TYPE"),
        ("RELEASED", None),
        ("", None),
    }
