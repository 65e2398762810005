"""Match renamed header fields to known columns by profiling their values.

A column's profile is the distribution of three features of its values: character pattern, length and, for short
codes, the value itself. Profile similarity is the Bhattacharyya coefficient, which ranges from 0 to 1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterlake.operators.skew import skew_aware_join
from masterlake.sources import csv_files
from masterlake.sources.landing import Landing
from masterlake.storage.scratch import materialize

_MAX_CODE_LENGTH = 4
_FIELD_KEY = ["file_path", "position"]
# Sentinel position for known columns, whose values are pooled across all accepted files.
_POOLED = -1


def propose_columns(
    landing: Landing,
    expected_columns: Mapping[str, Sequence[str]],
    min_score: float = 0.6,
) -> DataFrame:
    """Return one row per unexpected header field in each rejected file, with the most similar missing column.

    ``closest_column`` becomes the ``proposed_column`` if its ``score`` is at least ``min_score`` and no other field
    in the file matches it better. If the file has no missing columns, the field is new and both are null.
    """
    landing = landing.where(F.col("folder").isin(*expected_columns))
    validation_df = materialize(
        csv_files.with_schema_validation(
            csv_files.with_headers(landing.heads()), expected_columns
        ).drop("content", "header")
    )
    total_bytes, max_bytes = validation_df.agg(
        F.sum("size_bytes"), F.max("size_bytes")
    ).first()
    chunks_df = csv_files.with_schema_validation(
        csv_files.with_headers(landing.pieces()), expected_columns
    )
    fields_df = _find_unexpected_fields(validation_df)
    profiles_df = _profile_fields(
        chunks_df, landing.spread_size(total_bytes or 0, max_bytes or 0)
    )

    is_known = F.col("position") == _POOLED
    known_df = profiles_df.where(is_known).selectExpr(
        "folder", "name AS candidate", "trait", "share AS known_share"
    )
    candidates_df = fields_df.select(
        *_FIELD_KEY, F.explode("missing_columns").alias("candidate")
    )
    scores_df = (
        skew_aware_join(
            profiles_df.where(~is_known).join(candidates_df, _FIELD_KEY),
            known_df,
            ["folder", "candidate", "trait"],
            "inner",
        )
        .groupBy(*_FIELD_KEY, "candidate")
        .agg(F.expr("round(sum(sqrt(share * known_share)), 6) AS score"))
    )

    def is_best_match(*partition_columns: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*partition_columns).orderBy(
                    F.desc("score"), "position", "candidate"
                )
            )
            == 1
        )

    ranked_df = scores_df.withColumns(
        {
            "closest": is_best_match(*_FIELD_KEY),
            "unrivalled": is_best_match("file_path", "candidate"),
        }
    )
    is_confident = F.col("unrivalled") & (F.col("score") >= min_score)
    return fields_df.join(ranked_df.where("closest"), _FIELD_KEY, "left").select(
        "file_path",
        "folder",
        F.expr("position + 1 AS column_number"),
        "raw_name",
        F.when(is_confident, F.col("candidate")).alias("proposed_column"),
        F.expr("candidate AS closest_column"),
        "score",
    )


def _find_unexpected_fields(headers_df: DataFrame) -> DataFrame:
    fields_df = csv_files.explode_header_fields(
        headers_df, "raw_names", "extra_columns", "missing_columns"
    )
    unexpected_df = fields_df.where("array_contains(extra_columns, name)")
    return unexpected_df.selectExpr(
        *_FIELD_KEY, "folder", "raw_names[position] AS raw_name", "missing_columns"
    )


def _profile_fields(
    chunks_df: DataFrame, repartition_threshold: int | None
) -> DataFrame:
    """Compute the ``share`` of each feature (``trait``) for every known column and unexpected field in one pass."""
    metadata_columns = ["folder", "accepted", "profiled"]
    annotated_df = chunks_df.withColumn(
        "accepted", F.col("status") == csv_files.LOADED
    ).withColumn(
        "profiled",
        F.expr(
            "transform(names, name -> if(accepted OR array_contains(extra_columns, name), name, NULL))"
        ),
    )
    records_df = csv_files.split_records(
        annotated_df.where("accepted OR size(extra_columns) > 0"),
        *metadata_columns,
        spread_above=repartition_threshold,
    )
    # Masking letters and digits leaves few distinct patterns, so the costlier features are derived after aggregation.
    patterns_df = csv_files.explode_fields(
        records_df, "file_path", *metadata_columns
    ).selectExpr(
        "folder",
        "get(profiled, position) AS name",
        "if(accepted, '', file_path) AS file_path",
        f"if(accepted, {_POOLED}, position) AS position",
        "mask(nvl(value, ''), 'A', 'a', '9') AS pattern",
        f"if(length(value) <= {_MAX_CODE_LENGTH}, value, NULL) AS code",
    )
    shape = F.regexp_replace("pattern", r"([Aa9])\1++", "$1")
    features = F.array(
        F.xxhash64(F.lit("shape"), shape),
        F.xxhash64(F.lit("length"), F.floor(4 * F.log2(F.length("pattern") + 1))),
        F.xxhash64(F.lit("code"), F.coalesce("code", shape)),
    )
    profile_key = ["folder", "name", *_FIELD_KEY]
    pattern_counts_df = (
        patterns_df.where("name IS NOT NULL").groupBy(*patterns_df.columns).count()
    )
    total_count = F.sum("count").alias("count")
    feature_counts_df = materialize(
        pattern_counts_df.withColumn("trait", F.explode(features))
        .groupBy(*profile_key, "trait")
        .agg(total_count)
    )
    totals_df = feature_counts_df.groupBy(*profile_key).agg(
        F.sum("count").alias("total")
    )
    return skew_aware_join(
        feature_counts_df, totals_df, profile_key, "inner"
    ).selectExpr(*profile_key, "trait", "count / total AS share")
