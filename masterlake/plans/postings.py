"""Build the finance postings fact table with point-in-time material attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.functions.casts import cast_text
from masterlake.lake import Lake
from masterlake.operators.cleaning import standardize
from masterlake.operators.dedup import descending_time_key
from masterlake.operators.ordered import as_of_join
from masterlake.operators.skew import find_hot_keys, salted_join
from masterlake.plans.history import TRACKED_COLUMNS, observed_states
from masterlake.storage.scratch import StagingArea

POSTING_FACTS = "posting_facts"
_JOIN_KEY = ["material_id"]
# Matches amounts that fit in decimal(15,2) without rounding.
_AMOUNT_PATTERN = r"\A[+-]?\d{1,13}(?:\.\d{1,2})?\z"


def publish_posting_facts(
    lake: Lake, postings: DataFrame, materials: DataFrame
) -> DataFrame:
    """Overwrite and return the gold table ``posting_facts``: one row per bronze posting, including duplicates.

    An as-of join adds the type, product group and profit center from the material's latest change at or before
    ``posted_at``, with that change's timestamp as ``version_at``. Later changes never affect earlier postings.
    ``status`` is ``MATCHED`` or the reason for no match: ``UNKNOWN_MATERIAL``, ``NO_TIME`` or ``TOO_EARLY``.
    """
    table = lake.table(
        "gold",
        POSTING_FACTS,
        "Postings with the material attributes that held at the time",
    )
    versions = observed_states(materials, lake.rules("z_material")).select(
        *_JOIN_KEY,
        F.expr("valid_from AS posted_at"),
        descending_time_key("_ingestion_time").alias("age"),
        *TRACKED_COLUMNS,
    )
    with StagingArea(lake.spark) as staging:
        facts, versions = staging.store(_cast_postings(postings)), staging.store(
            versions
        )
        is_hot_key = find_hot_keys(
            facts.select(*_JOIN_KEY).union(versions.select(*_JOIN_KEY)), _JOIN_KEY
        )
        known_ids = (
            versions.select(*_JOIN_KEY).distinct().withColumn("known", F.lit(True))
        )
        joined = salted_join(
            as_of_join(facts, versions, _JOIN_KEY, "posted_at", is_hot_key),
            known_ids,
            _JOIN_KEY,
            is_hot_key,
        )
        status = """CASE WHEN state IS NOT NULL THEN 'MATCHED' WHEN known IS NULL THEN 'UNKNOWN_MATERIAL'
                         WHEN posted_at IS NULL THEN 'NO_TIME' ELSE 'TOO_EARLY' END AS status"""
        attribute_columns = [f"state.{name}" for name in TRACKED_COLUMNS]
        table.replace(
            joined.selectExpr(
                *facts.columns,
                *attribute_columns,
                "state.posted_at AS version_at",
                status,
            )
        )
    return table.read()


def _cast_postings(postings: DataFrame) -> DataFrame:
    """Cast posting columns, filling missing ones with null. Date-only values from a legacy exporter mean midnight."""
    rows = standardize(postings)
    column_names = ("DOCUMENT_NO", "LINE_NO", "MATERIAL_ID", "POSTED_AT", "AMOUNT")
    *id_columns, posted_at, amount = [
        (F.col(name) if name in rows.columns else F.lit(None)).cast("string")
        for name in column_names
    ]
    return rows.select(
        *id_columns,
        F.coalesce(
            cast_text(posted_at, "timestamp_ntz"),
            cast_text(posted_at, "date").cast("timestamp_ntz"),
        ),
        F.when(amount.rlike(_AMOUNT_PATTERN), amount.try_cast("decimal(15,2)")),
    ).toDF(*map(str.lower, column_names))
