"""Loads ERP master data extracts into bronze, silver and gold tables on Apache Spark."""

from masterlake.lake import Lake
from masterlake.rules import TableRules
from masterlake.settings import Settings

__all__ = ["Lake", "Settings", "TableRules"]
