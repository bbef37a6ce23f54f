"""Command-line interface. Exits with status 1 if a stage or check does not pass."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import desk
from wakeline.jobs.chain import STAGE_DEPENDENCIES, Chain
from wakeline.jobs.gates import check_file_drift, check_quality
from wakeline.jobs.ingest import land_area
from wakeline.jobs.maintenance import maintain_tables
from wakeline.jobs.train import run_training
from wakeline.jobs.versions import ModelVersions
from wakeline.operators import registry
from wakeline.operators.archive_drift import DROPPED_COLUMNS
from wakeline.operators.history import with_state_id
from wakeline.plans import (
    audits,
    ingest,
    models,
    operations,
    quality,
    sequences,
    streams,
    traffic,
)
from wakeline.schema import MODEL_KEYS, TABLE_SCHEMAS
from wakeline.session import create_cluster_session, create_local_session
from wakeline.settings import load_settings
from wakeline.sources.csv_archive import read_csv_files
from wakeline.sources.files import join
from wakeline.sources.history_files import read_history_file, read_typed_history
from wakeline.sources.stored import StoredTable

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in ``wakeline.plans``, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            quality,
            traffic,
            sequences,
            audits,
            models,
            operations,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith(("_", "read_"))
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    overrides = {
        name: path
        for name in ("raw_dir", "work_dir")
        if (path := getattr(options, name))
    }
    settings = replace(load_settings(options.params), **overrides)
    spark = SparkSession.getActiveSession() or (
        create_local_session(options.cores)
        if options.cores
        else create_cluster_session()
    )
    pipeline = Chain(spark, settings)
    if "job" in options:
        return 0 if options.job(pipeline, options) else 1
    result_df = options.table(pipeline, options)
    if options.output:
        StoredTable(spark, options.output).replace(result_df)
    else:
        result_df.show(options.rows, truncate=100)
    return 0


def _run(chain: Chain, options: Namespace) -> bool:
    results = chain.run(options.stage)
    for stage, result in results.items():
        amount_suffix = "" if result.amount is None else f", amount {result.amount}"
        cached_suffix = " (up to date)" if result.attempt and not result.ran else ""
        print(f"{stage}: {result.status}{amount_suffix}{cached_suffix}")
    return all(result.status == "ok" for result in results.values())


def _validate(chain: Chain, options: Namespace) -> bool:
    history = read_history_file(chain.spark, options.history)
    result = check_quality(history, chain.folder.report("validation"))
    result.findings.show(len(result.report["checks"]))
    return result.passed


def _drift(chain: Chain, options: Namespace) -> bool:
    datasets = (
        read_csv_files(chain.spark, paths)
        for paths in (options.files, [options.reference])
    )
    reports_dir = join(chain.settings.work_dir, "reports", "file_drift")
    result = check_file_drift(
        *datasets, reports_dir, options.drop, chain.settings.drift
    )
    result.findings.select("export_id", "decision", "drifted_columns").show(
        truncate=100
    )
    return result.passed


def _register(chain: Chain, _: Namespace) -> DataFrame:
    versions = ModelVersions(chain.spark, join(chain.settings.work_dir, "registry"))
    processed = chain.processed()
    history = with_state_id(processed.history.states())
    versions.retrain(history, chain.settings.training)
    versions.predict(
        with_state_id(processed.newest_snapshot()), history, chain.predictions_dir
    )
    return versions.trace()


def _maintain(chain: Chain, options: Namespace) -> DataFrame:
    return maintain_tables(chain.spark, options.tables)


def _train(chain: Chain, options: Namespace) -> bool:
    history = read_typed_history(chain.spark, options.history)
    _, (position, on_ground) = run_training(
        history, chain.folder, chain.settings.training
    )
    print(
        f"mean error {position['mae_distance_m']:.0f} m, on-ground F1 {on_ground['f1']:.3f}"
    )
    return True


def _ingest(chain: Chain, options: Namespace) -> DataFrame:
    feed = chain.spark.read.schema(TABLE_SCHEMAS["state_vectors"]).parquet(options.feed)
    return land_area(feed, chain.settings.raw_dir, chain.settings.area)


def _query(chain: Chain, options: Namespace) -> DataFrame:
    return discover_queries()[options.name](chain.spark, options.tables)


def _predict(chain: Chain, options: Namespace) -> DataFrame:
    return desk.predictions(chain, options.aircraft)


def _set_stage(chain: Chain, options: Namespace) -> DataFrame:
    return desk.set_stage(chain, options.model, options.stage, options.note)


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--params", help="a TOML or JSON file of parameters")
    common.add_argument("--raw-dir", help="the landing folder")
    common.add_argument("--work-dir", help="the folder for tables, models and reports")
    common.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    output = ArgumentParser(add_help=False, parents=[common])
    output.add_argument(
        "--output", help="store the result in this folder instead of showing it"
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = ArgumentParser(prog="wakeline", description="Aircraft telemetry on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str, **handler: Callable) -> ArgumentParser:
        """Add a subcommand with a ``job`` (pass/fail) or ``table`` (DataFrame) handler."""
        parent = common if "job" in handler else output
        subparser = subparsers.add_parser(name, help=help_text, parents=[parent])
        subparser.set_defaults(**handler)
        return subparser

    add_command(
        "ingest", "land a Parquet feed as raw files", table=_ingest
    ).add_argument("feed")
    add_command("run", "run the chain or one stage", job=_run).add_argument(
        "--stage", choices=STAGE_DEPENDENCIES
    )
    add_command(
        "validate", "check a CSV or Parquet history", job=_validate
    ).add_argument("history")
    add_command("train", "train on a CSV or Parquet history", job=_train).add_argument(
        "history"
    )
    drift = add_command("drift", "compare CSV files with a reference file", job=_drift)
    drift.add_argument("files", nargs="+")
    drift.add_argument("--reference", required=True)
    drift.add_argument(
        "--drop", nargs="*", default=DROPPED_COLUMNS, help="columns to leave out"
    )
    add_command(
        "register",
        "retrain, register the models as a new version, and score",
        table=_register,
    )
    maintain = add_command(
        "maintain", "compact stored tables, list what may expire", table=_maintain
    )
    maintain.add_argument("tables", nargs="+")
    add_command(
        "briefing",
        "brief on the newest snapshot",
        table=lambda chain, _: desk.briefing(chain),
    )
    add_command(
        "flights",
        "list the newest snapshot",
        table=lambda chain, _: desk.flights(chain),
    )
    add_command(
        "gates", "show the quality gates", table=lambda chain, _: desk.gates(chain)
    )
    predict = add_command("predict", "predict for some aircraft", table=_predict)
    predict.add_argument("aircraft", nargs="+")
    set_stage = add_command(
        "set-stage", "move a model to a lifecycle stage", table=_set_stage
    )
    set_stage.add_argument("model", choices=MODEL_KEYS)
    set_stage.add_argument("stage", choices=registry.STAGES)
    set_stage.add_argument("--note")
    query = add_command(
        "query", "run a named query on a folder of tables", table=_query
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("tables", help="the folder of input tables")
    subparsers.add_parser("list", help="list the named queries")
    return parser
