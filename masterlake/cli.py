"""The command line: one command per job, for a scheduler to call. ``masterlake --help`` lists them."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from masterlake.audits.rules import assess_required_columns_impact
from masterlake.lake import Lake
from masterlake.models.fares import train_fare_model
from masterlake.models.material_types import train_type_model
from masterlake.operators.cleaning import loaded_between
from masterlake.plans import (
    backfill,
    bronze,
    current,
    gold,
    history,
    nightly,
    rollback,
    silver,
    stewardship,
    trips,
)
from masterlake.plans.json_extracts import load_json_extracts
from masterlake.plans.postings import publish_posting_facts
from masterlake.plans.surrogate_keys import assign_surrogate_keys
from masterlake.queries.catalog import get_all_queries
from masterlake.reports import REPORTS, publish_report
from masterlake.session import build_session
from masterlake.settings import CONF_PREFIX, Settings
from masterlake.streaming import totals
from masterlake.streaming.bronze import read_bronze_stream, ingest_files
from masterlake.streaming.silver import deduplicate_stream, upsert_latest_records

Arguments = argparse.Namespace
Job = Callable[[Lake, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result if it has one."""
    given = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = given.run(
        build_session(dict(entry.split("=", 1) for entry in given.conf)), given
    )
    if result is not None:
        result.show(given.show, truncate=False)


def _nightly(lake: Lake, given: Arguments) -> DataFrame:
    """load the landing zone into bronze, then bronze into silver and the quarantine"""
    return _assert_reconciled(
        nightly.incremental_refresh(lake)
        if given.incremental
        else nightly.full_refresh(lake)
    )


def _bronze(lake: Lake, given: Arguments) -> None:
    """load the landing zone into bronze"""
    if given.incremental or given.arrived_before:
        bronze.append_new_files(lake, given.arrived_before)
    else:
        bronze.load_bronze(lake)


def _silver(lake: Lake, given: Arguments) -> DataFrame:
    """clean the bronze tables into silver and the quarantine"""
    (silver.extend_silver if given.incremental else silver.build_silver)(lake)
    return _assert_reconciled(silver.reconcile(lake))


def _gold(lake: Lake, _: Arguments) -> DataFrame:
    """publish the wide material dimension from the silver tables"""
    return gold.publish_material_dimension(
        lake, {name: lake.read("silver", name) for name in gold.SOURCES}
    )


def _postings(lake: Lake, given: Arguments) -> DataFrame:
    """publish a bronze table of postings with the material attributes that held at their time"""
    return publish_posting_facts(
        lake, lake.read("bronze", given.table), lake.read("bronze", "z_material")
    )


def _rollback(lake: Lake, given: Arguments) -> DataFrame:
    """withdraw a faulty run from bronze, silver and the quarantine, and publish what became of its keys"""
    survivors = rollback.rollback_run(lake, given.faulty_run_id)
    return publish_report(
        lake,
        "load_rollback",
        rollback.get_rollback_impact(lake, given.faulty_run_id, survivors),
    )


def _json(lake: Lake, given: Arguments) -> DataFrame:
    """load a landing folder's JSON lists into a typed bronze table"""
    return load_json_extracts(lake, given.folder)


def _backfill(lake: Lake, given: Arguments) -> None:
    """redo a range of load dates of a table that is stored by day"""
    backfill.backfill_partitions(lake, given.table, given.first, given.last)


def _merge(lake: Lake, given: Arguments) -> None:
    """merge a range of material loads into the current materials and their history"""
    batch = lake.read("bronze", "z_material").where(
        loaded_between(given.first, given.last)
    )
    current.merge_materials(lake, batch, given.batch_number)
    history.merge_history(lake, batch, given.batch_number)


def _keys(lake: Lake, given: Arguments) -> None:
    """give a lasting number to each business key that is new in a range of loads"""
    batch = lake.read("bronze", given.table).where(
        loaded_between(given.first, given.last)
    )
    assign_surrogate_keys(lake, given.table, batch)


def _changes(lake: Lake, given: Arguments) -> DataFrame:
    """publish the materials inserted, updated or deleted from a load date on"""
    changes = current.get_changes_since(
        lake.read("bronze", "z_material"), lake.rules("z_material"), given.day
    )
    return publish_report(lake, "material_changes", changes)


def _require(lake: Lake, given: Arguments) -> DataFrame:
    """publish what would change in a silver table if it required other columns"""
    effects = assess_required_columns_impact(
        lake.read("bronze", given.table), lake.rules(given.table), given.columns
    )
    return publish_report(lake, "rule_change_impact", effects)


def _repair(lake: Lake, _: Arguments) -> DataFrame:
    """release the material rows whose missing type can be filled in"""
    return stewardship.repair_material_types(lake).groupBy("_repair_outcome").count()


def _sample(lake: Lake, given: Arguments) -> None:
    """draw a repeatable sample of each table's bad rows for review"""
    stewardship.build_review_sample(lake, given.size, given.seed)


def _trips(lake: Lake, given: Arguments) -> DataFrame:
    """publish a table of taxi trips and its fare totals per zone"""
    trips.publish_trips(lake, given.source_table)
    return trips.publish_zone_fares(lake)


def _train(lake: Lake, given: Arguments) -> DataFrame:
    """train and store a model, and test it on the rows from a date on"""
    if given.model == "fare":
        train_fare_model(lake, lake.read("gold", trips.TRIPS), given.test_from)
    else:
        train_type_model(lake, lake.read("bronze", "z_material"), given.test_from)
    return lake.read("gold", f"{given.model}_model_report")


def _report(lake: Lake, given: Arguments) -> DataFrame:
    """run a report and store it in the gold schema"""
    return publish_report(lake, given.name)


def _stream(lake: Lake, given: Arguments) -> None:
    """work off what has arrived since the last run, or keep doing so"""
    options = {"maxBytesPerTrigger": given.batch_bytes} if given.batch_bytes else {}
    match given.job, given.table:
        case "bronze", None:
            query = ingest_files(lake, every=given.every, **options)
        case "rejections", None:
            streams = {
                name: read_bronze_stream(lake, name, **options)
                for name in lake.settings.tables
            }
            query = totals.count_rejections(lake, streams, every=given.every)
        case "silver", str(table):
            query = deduplicate_stream(
                lake,
                table,
                read_bronze_stream(lake, table, **options),
                every=given.every,
            )
        case "current", str(table):
            query = upsert_latest_records(
                lake,
                table,
                read_bronze_stream(lake, table, **options),
                every=given.every,
            )
        case "fares", str(table):
            reported = lake.spark.readStream.options(**options).table(table)
            query = totals.aggregate_hourly_fares(lake, reported, every=given.every)
        case _:
            raise SystemExit(
                "the streams silver, current and fares need a table; the others take none"
            )
    query.awaitTermination()


def _superseded(lake: Lake, _: Arguments) -> None:
    """list the folders of earlier table versions, for a retention job to remove"""
    for folder in lake.superseded_folders():
        print(folder)


def _preview(spark: SparkSession, given: Arguments) -> None:
    """show five rows of a table, to prove that it can be reached"""
    trips.preview_table(spark, given.catalog, given.schema, given.table)


def _try(spark: SparkSession, given: Arguments) -> DataFrame:
    """run a job or report on a folder of Parquet tables, without a deployment"""
    return get_all_queries()[given.name](spark, given.data_dir)


def _assert_reconciled(counts: DataFrame) -> DataFrame:
    """Fail the run, so that the scheduler raises an alarm, if a row was lost or doubled."""
    if wrong := counts.where(
        "bronze_rows != silver_rows + bad_rows + duplicate_rows"
    ).collect():
        raise SystemExit(
            f"the layers do not reconcile: {[row.asDict() for row in wrong]}"
        )
    return counts


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="masterlake", description="Loads, cleans and audits ERP master data."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[..., DataFrame | None]) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        options.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        options.set_defaults(run=run)
        return options

    def job(run: Job) -> argparse.ArgumentParser:
        options = _add_settings_arguments(command(run))
        options.set_defaults(run=lambda spark, given: run(_lake(spark, given), given))
        return options

    loads = {run: job(run) for run in (_nightly, _bronze, _silver)}
    for options in loads.values():
        options.add_argument(
            "--incremental",
            action="store_true",
            help="add what is new instead of rebuilding",
        )
    loads[_bronze].add_argument(
        "--arrived-before",
        type=datetime.fromisoformat,
        help="append only earlier files",
    )
    job(_gold)
    job(_postings).add_argument("table", nargs="?", default="z_posting")
    job(_rollback).add_argument("faulty_run_id")
    job(_json).add_argument("folder")

    ranged = {run: job(run) for run in (_backfill, _merge, _keys)}
    ranged[_keys].add_argument("table")
    ranged[_backfill].add_argument("table")
    ranged[_merge].add_argument(
        "batch_number", type=int, help="names the batch, so that it can be merged again"
    )
    for options in ranged.values():
        options.add_argument(
            "--first",
            type=date.fromisoformat,
            default=date.min,
            help="the first load date",
        )
        options.add_argument(
            "--last",
            type=date.fromisoformat,
            default=date.max,
            help="the last load date",
        )
    job(_changes).add_argument("day", type=date.fromisoformat)

    require = job(_require)
    require.add_argument("table")
    require.add_argument("columns", help="standard names, separated by commas")
    job(_repair)
    sample = job(_sample)
    sample.add_argument("--size", type=int, default=100, help="rows per table")
    sample.add_argument("--seed", type=int, default=0)
    job(_trips).add_argument("source_table")
    train = job(_train)
    train.add_argument("model", choices=["fare", "material_type"])
    train.add_argument("test_from", type=date.fromisoformat)
    job(_report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of %(choices)s"
    )

    stream = job(_stream)
    stream.add_argument(
        "job", choices=["bronze", "silver", "current", "rejections", "fares"]
    )
    stream.add_argument(
        "table", nargs="?", help="a bronze table, or for fares a table of trips"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so",
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="about the most input that one batch reads"
    )
    job(_superseded)

    preview = command(_preview)
    preview.add_argument("--catalog", required=True)
    preview.add_argument("--schema", required=True)
    preview.add_argument("table")
    trial = command(_try)
    trial.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    trial.add_argument("data_dir")
    return parser


def _add_settings_arguments(
    options: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    group = options.add_argument_group(
        "deployment", f"Each defaults to the Spark setting {CONF_PREFIX}<its_name>."
    )
    for setting in fields(Settings):
        action = argparse.BooleanOptionalAction if setting.type is bool else "store"
        group.add_argument(
            f"--{setting.name.replace('_', '-')}",
            action=action,
            default=argparse.SUPPRESS,
        )
    return options


def _lake(spark: SparkSession, given: Arguments) -> Lake:
    overrides = {
        setting.name: getattr(given, setting.name)
        for setting in fields(Settings)
        if setting.name in given
    }
    return Lake(spark, Settings.from_session(spark, **overrides))
