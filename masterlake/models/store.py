"""Persist test-set metrics alongside each model."""

import logging

from pyspark.sql import DataFrame

from masterlake.lake import Lake

logger = logging.getLogger(__name__)


def report_test_results(lake: Lake, model_name: str, metrics_df: DataFrame) -> None:
    """Log a model's single row of metrics and write it to the gold table ``<model_name>_model_report``."""
    table = lake.table(
        "gold",
        f"{model_name}_model_report",
        f"How the {model_name} model did on held-out rows",
    )
    table.replace(metrics_df)
    logger.info(
        "the %s model on held-out rows: %s", model_name, table.read().first().asDict()
    )
