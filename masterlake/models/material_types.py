"""Predict missing material types from description, unit and price.

The model is naive Bayes over a material's description words, unit and price band. Training is a single counting
pass. The result is stored in the gold table ``material_type_model`` and joined to the materials for scoring, so
there is no limit on the number of types or significant tokens.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.functions.casts import cast_text
from masterlake.functions.text import blank_to_null, all_populated, word_set
from masterlake.lake import Lake
from masterlake.models.store import report_test_results
from masterlake.operators.cleaning import standardize
from masterlake.operators.dedup import descending_time_key
from masterlake.operators.skew import key_hash, broadcast_or_salted_join
from masterlake.storage.scratch import StagingArea, materialize

TYPE_MODEL_TABLE = "material_type_model"
# A token is significant if its type distribution differs from the overall one by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 4.0
# Token added to every material. It maps to the most common type, the fallback when no other token matches.
_WILDCARD = ""


def train_type_model(
    lake: Lake, materials_df: DataFrame, test_start_date: date
) -> DataFrame:
    """Train on materials first loaded before ``test_start_date`` and predict a type for every material.

    A material's ``known_type`` is its most common type; without one it is ``UNLABELLED``. The model is stored, and its
    ``TEST`` accuracy is written to the gold table ``material_type_model_report`` alongside a majority-class baseline.
    Without training data, predictions are null and any existing model is left unchanged.
    """
    split = f"""CASE WHEN known_type IS NULL THEN 'UNLABELLED'
                     WHEN first_load < DATE '{test_start_date}' THEN 'TRAIN' ELSE 'TEST' END AS split"""
    examples_df = materialize(
        _build_examples(materials_df).selectExpr(
            "material_id", split, "known_type", "tokens"
        )
    )
    train_df = examples_df.where("split = 'TRAIN'").selectExpr(
        "known_type AS type", "tokens"
    )
    with StagingArea(lake.spark) as staging:
        types_df = staging.store(
            train_df.groupBy("type").agg(F.count("*").alias("materials"))
        )
        summary_df = types_df.selectExpr(
            "count(*)", "sum(materials)", "min((-materials, type)).type"
        )
        type_count, material_count, majority_type = summary_df.first()
        if type_count:
            priors_df = types_df.select(
                "type", (F.col("materials") / material_count).alias("prior")
            )
            counts_df = staging.store(
                _count_significant_tokens(train_df, priors_df, type_count)
            )
            model_table = lake.table(
                "gold",
                TYPE_MODEL_TABLE,
                "For each token, how much it speaks for the types that it was seen with",
            )
            model_table.replace(
                _compute_token_weights(counts_df, priors_df, type_count, majority_type)
            )
            predictions_df = materialize(
                _predict_types(examples_df, model_table.read())
            )
        else:
            null_predictions = (
                "string(NULL) AS predicted_type",
                "double(NULL) AS confidence",
            )
            predictions_df = examples_df.selectExpr(
                "* EXCEPT (tokens)", *null_predictions
            )

    metrics_df = predictions_df.where("split = 'TEST'").agg(
        F.count("*").alias("test_materials"),
        F.avg((F.col("known_type") == F.col("predicted_type")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("known_type") == F.lit(majority_type)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    report_test_results(lake, "material_type", metrics_df)
    return predictions_df


def suggest_types(lake: Lake, materials_df: DataFrame) -> DataFrame:
    """Return the stored model's ``predicted_type`` and ``confidence`` for each material in the bronze rows."""
    return _predict_types(
        _build_examples(materials_df).drop("first_load"),
        lake.read("gold", TYPE_MODEL_TABLE),
    )


def _build_examples(materials_df: DataFrame) -> DataFrame:
    """Return each material's most common type, first load date, and latest description, unit and price as tokens."""
    features = {
        "description": blank_to_null("MATERIAL_DESC"),
        "unit": blank_to_null("BASE_UNIT"),
        "price": cast_text(F.col("STANDARD_PRICE"), "double"),
    }
    valid_df = standardize(materials_df).where(all_populated("MATERIAL_ID"))
    features_df = valid_df.withColumns(
        features | {"age": descending_time_key("_ingestion_time")}
    )
    per_type_df = features_df.groupBy(
        key_hash(["MATERIAL_ID"]).alias("hash"), "MATERIAL_ID", "MATERIAL_TYPE"
    ).agg(
        F.expr("count(*) AS votes"),
        F.expr("min(_load_date) AS first_load"),
        *[
            F.expr(f"min(if({name} IS NULL, NULL, (age, {name} AS value))) AS {name}")
            for name in features
        ],
    )
    per_material_df = per_type_df.groupBy("hash", "MATERIAL_ID").agg(
        F.expr(
            "min(if(MATERIAL_TYPE != '', (-votes, MATERIAL_TYPE), NULL)).MATERIAL_TYPE AS known_type"
        ),
        F.expr("min(first_load) AS first_load"),
        *[F.expr(f"min({name}).value AS {name}") for name in features],
    )
    # These tokens contain a space, so they cannot collide with words. Each price band spans a factor of sqrt(2).
    attribute_tokens = F.expr(
        "array_compact(array('unit ' || unit, 'price ' || floor(2 * log2(abs(price) + 1))))"
    )
    tokens = F.concat(word_set(F.coalesce("description", F.lit(""))), attribute_tokens)
    return per_material_df.select(
        F.expr("MATERIAL_ID AS material_id"),
        "known_type",
        "first_load",
        tokens.alias("tokens"),
    )


def _count_significant_tokens(
    train_df: DataFrame, priors_df: DataFrame, type_count: int
) -> DataFrame:
    """Return the tokens significantly associated with type (G-test), with their per-type counts in ``seen``."""
    counts_df = (
        train_df.select("type", F.explode("tokens").alias("token"))
        .groupBy("token", "type")
        .count()
    )
    observed = F.col("count")
    g_statistic = 2 * (
        F.sum(observed * F.log(observed / F.col("prior")))
        - F.sum(observed) * F.log(F.sum(observed))
    )
    degrees_of_freedom = type_count - 1
    return (
        broadcast_or_salted_join(counts_df, priors_df, ["type"], type_count)
        .groupBy("token")
        .agg(
            F.round(g_statistic, 6).alias("statistic"),
            F.collect_list(F.struct("type", "count")).alias("seen"),
        )
        .where(
            F.col("statistic")
            > degrees_of_freedom
            + _SIGNIFICANCE_THRESHOLD * (2 * degrees_of_freedom) ** 0.5
        )
        .drop("statistic")
    )


def _compute_token_weights(
    counts_df: DataFrame, priors_df: DataFrame, type_count: int, majority_type: str
) -> DataFrame:
    """Compute each token's weights for the ``types`` it occurs with, using add-one smoothing.

    A type's log likelihood is its ``prior``, plus each token's ``evidence``, minus its ``cost`` per known token.
    """
    fallback_df = priors_df.where(F.col("type") == majority_type).select(
        F.lit(_WILDCARD), "type", F.lit(0)
    )
    token_types_df = counts_df.selectExpr("token", "inline(seen)").union(fallback_df)
    log_normalizer = F.log(F.sum("count") + max(counts_df.count(), 1))
    per_type_df = (
        token_types_df.groupBy("type")
        .agg(log_normalizer.alias("cost"))
        .join(priors_df, "type")
    )
    terms = {
        "evidence": F.log1p("count"),
        "prior": F.log("prior"),
        "cost": F.col("cost"),
    }
    entry = F.struct(
        "type", *[_to_fixed_point(value).alias(name) for name, value in terms.items()]
    )
    weights_df = broadcast_or_salted_join(
        token_types_df, per_type_df, ["type"], type_count
    )
    return weights_df.groupBy("token").agg(
        F.sort_array(F.collect_list(entry)).alias("types")
    )


def _to_fixed_point(value: Column) -> Column:
    """Convert to a fixed-point integer so that sums do not depend on row order."""
    return F.rint(value * 1e6).cast("long")


def _predict_types(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict the most likely type among those linked to a material's tokens, with its normalized likelihood."""
    material_columns = examples_df.drop("tokens").columns
    tokens_df = examples_df.select(
        *material_columns, F.explode(F.array_append("tokens", _WILDCARD)).alias("token")
    )
    matched_df = broadcast_or_salted_join(
        tokens_df,
        model_df,
        ["token"],
        model_df.agg(F.sum(F.size("types"))).first()[0],
        "inner",
    )
    return (
        matched_df.groupBy(*material_columns)
        .agg(
            F.expr("count(*) - 1 AS known_tokens"),
            F.expr("flatten(collect_list(types)) AS entries"),
        )
        .selectExpr(*material_columns, "known_tokens", "inline(entries)")
        .groupBy(*material_columns, "type")
        .agg(F.expr("-max(prior - known_tokens * cost) - sum(evidence) AS doubt"))
        .groupBy(*material_columns)
        .agg(F.expr("sort_array(collect_list((doubt, type))) AS ranked"))
        .selectExpr(
            *material_columns,
            "ranked[0].type AS predicted_type",
            "1 / aggregate(ranked, 0D, (sum, other) -> sum + exp((ranked[0].doubt - other.doubt) / 1e6)) AS confidence",
        )
    )
