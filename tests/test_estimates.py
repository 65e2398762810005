"""Tests that approximate and sampling queries stay within their bounds relative to brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from masterlake.audits.profiling import MATERIAL_CODES, frequent_codes
from masterlake.operators.cleaning import get_invalid_rows
from masterlake.queries import materials, quality, trips
from masterlake.rules import DIMENSIONS
from masterlake.sources.datasets import read_table
from tests.helpers import assert_same_rows, to_multiset, connect_duckdb


@pytest.fixture(params=["usual_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def select(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda statement: connection.sql(f"SELECT {statement}").fetchall()


def test_approx_key_cardinality_is_within_five_percent(spark, data_dir, select):
    expected = {}
    for table, rules in DIMENSIONS.items():
        key, seen = f"trim({rules.columns[0]}, ' ')", set()
        for day, keys in select(
            f"_load_date, list({key}) FROM {table} WHERE {key} <> '' GROUP BY 1 ORDER BY 1"
        ):
            seen.update(keys)
            expected[table, day] = (
                len(keys),
                *(
                    pytest.approx(len(key_set), rel=0.05, abs=3)
                    for key_set in (set(keys), seen)
                ),
            )
    assert {
        row[:2]: row[2:]
        for row in quality.approx_key_cardinality(spark, data_dir).collect()
    } == expected


def test_approx_hot_keys_include_frequent_codes_and_exclude_rare_codes(
    spark, data_dir, select
):
    rows = select(f"trim(COLUMNS({list(MATERIAL_CODES)}), ' ') FROM z_material")
    counts = Counter(
        pair
        for row in rows
        for pair in zip(MATERIAL_CODES, row, strict=True)
        if pair[1]
    )
    actual = {
        row[:2]: row[2:] for row in quality.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        pair for pair, count in counts.items() if count >= len(rows) / 100
    } <= actual.keys()
    for pair, (estimate, total) in actual.items():
        assert (
            total == len(rows)
            and counts[pair] >= total / 200
            and abs(estimate - counts[pair]) <= total / 400
        )


def test_frequent_codes_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = """CASE WHEN id < 3000 THEN 'early' WHEN id % 99 = 0 THEN 'even'
                   WHEN id > 298600 THEN 'rare' ELSE string(id) END"""
    actual = frequent_codes(
        spark.range(0, 300_000, numPartitions=6).selectExpr(f"{code_expr} AS code"),
        ["code"],
    ).collect()
    assert {row.code: row.estimated_rows for row in actual} == pytest.approx(
        {"early": 3000, "even": 3000}, abs=225
    )


def test_approx_fare_quantiles_are_within_rank_tolerance(spark, data_dir, select):
    finite_fares_sql = "taxi_trips WHERE isfinite(fare_amount)"
    fares_by_zone = dict(
        select(
            f"pickup_zip, list_sort(list(fare_amount)) FROM {finite_fares_sql} GROUP BY 1"
        )
    )
    actual = trips.approx_zone_fare_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(zone, len(fares)) for zone, fares in fares_by_zone.items()],
    )
    for zone, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in fares_by_zone[zone][min_rank - 1 : max_rank]


def test_near_duplicates_match_brute_force_pairwise_comparison(spark, data_dir, select):
    subquery = "(SELECT trim(material_id, ' ') id, trim(material_desc, ' ') d, _ingestion_time t FROM z_material)"
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    groups = defaultdict(list)
    for material_id, text in select(
        f"id, first(d ORDER BY t, d) FROM {subquery} WHERE id <> '' AND d <> '' GROUP BY 1"
    ):
        groups[frozenset(text.translate(lowercase_map).split(" ")) - {""}].append(
            material_id
        )
    expected = [
        (min(ids), duplicate_id, 1.0)
        for ids in groups.values()
        for duplicate_id in sorted(ids)[1:]
    ]
    for left, right in combinations(groups, 2):
        if not left.isdisjoint(right) and 5 * len(left & right) >= 4 * len(
            left | right
        ):
            expected.append(
                (
                    *sorted([min(groups[left]), min(groups[right])]),
                    len(left & right) / len(left | right),
                )
            )
    assert_same_rows(materials.near_duplicate_descriptions(spark, data_dir), expected)


def test_quarantine_review_samples_invalid_rows_per_table(spark, data_dir):
    sample = quality.quarantine_review_sample(spark, data_dir).collect()
    for table, rules in DIMENSIONS.items():
        invalid_rows = to_multiset(
            get_invalid_rows(read_table(spark, data_dir, table), rules).select(
                *rules.key, "_source_file", "_load_date"
            )
        )
        sampled_rows = [row for row in sample if row.table_name == table]
        assert sorted(row[1:3] for row in sampled_rows) == [
            (n + 1, invalid_rows.total()) for n in range(min(100, invalid_rows.total()))
        ]
        assert not to_multiset(row[3:] for row in sampled_rows) - invalid_rows


def test_trips_preview_prints_and_returns_up_to_five_full_rows(
    spark, data_dir, select, capsys
):
    all_rows = to_multiset(select("* FROM taxi_trips"))
    preview_rows = to_multiset(trips.trips_preview(spark, data_dir))
    assert (
        preview_rows.total() == min(5, all_rows.total()) and not preview_rows - all_rows
    )
    assert "pickup_zip" in capsys.readouterr().out
    assert spark.catalog.currentDatabase() == "default"
