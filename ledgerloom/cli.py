"""The command line: one subcommand for each job that a scheduler would run."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom import catalog
from ledgerloom.domain import MIN_BATCH_ROWS
from ledgerloom.forecasting.accuracy import MAPE_THRESHOLD, AccuracyGateError
from ledgerloom.forecasting.additive import decompose, fit_additive
from ledgerloom.forecasting.arima import fit_arima_orders, summarise_arima
from ledgerloom.forecasting.backtest import Backtest, Forecaster
from ledgerloom.forecasting.ensemble import ADDITIVE_WEIGHT, HORIZON, Ensemble
from ledgerloom.forecasting.release import release_forecasts
from ledgerloom.forecasting.series import SERIES_KEYS, SeriesSet
from ledgerloom.forecasting.time_axis import CALENDAR_STEPS, FIXED_STEPS
from ledgerloom.marts.changes import last_rebuild_changes
from ledgerloom.marts.publishing import MARTS, publish
from ledgerloom.marts.staging import stage
from ledgerloom.plans.ingest import audited_ingest, ingest
from ledgerloom.plans.nightly import build_portfolio_summary, run_nightly
from ledgerloom.plans.reconciliation import ReconciliationError, reconcile
from ledgerloom.quality.builds import Limits, MartAudit
from ledgerloom.quality.gate import ShortBatchError
from ledgerloom.quality.rules import QualityError, verdict
from ledgerloom.quality.suite import run_suite
from ledgerloom.session import build_session
from ledgerloom.sources.landing import LandingError, LandingTable
from ledgerloom.sources.schemas import (
    ESTIMATES_SCHEMA,
    INCOMING_SCHEMA,
    LANDED_SCHEMA,
    READINGS_SCHEMA,
)
from ledgerloom.sources.synthetic import generate_transactions
from ledgerloom.sources.tables import read_parquet
from ledgerloom.sources.warehouse import Warehouse, WarehouseError
from ledgerloom.stats.battery import run_test_plan
from ledgerloom.stats.results import ALPHA
from ledgerloom.streaming import jobs
from ledgerloom.streaming.feeds import StreamRun, read_file_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
HANDLED_ERRORS = (
    ShortBatchError,
    QualityError,
    AccuracyGateError,
    LandingError,
    ReconciliationError,
    WarehouseError,
)

# For each streaming job, the schema of the files it watches and how to start it.
STREAM_JOBS = {
    "landing": (
        INCOMING_SCHEMA,
        lambda rows, run, args: jobs.land_deliveries(rows, run),
    ),
    "monitor": (
        INCOMING_SCHEMA,
        lambda rows, run, args: jobs.monitor_deliveries(rows, run, args.min_rows),
    ),
    "staging": (
        LANDED_SCHEMA,
        lambda rows, run, args: jobs.maintain_staged_table(rows, run),
    ),
    "risk": (
        LANDED_SCHEMA,
        lambda rows, run, args: jobs.keep_default_risk(rows, run, args.as_of),
    ),
    "totals": (
        LANDED_SCHEMA,
        lambda rows, run, args: jobs.keep_daily_tier_totals(rows, run),
    ),
    "forecasts": (
        READINGS_SCHEMA,
        lambda rows, run, args: jobs.keep_forecasts(rows, run),
    ),
    "alerts": (
        READINGS_SCHEMA,
        lambda rows, run, args: jobs.maintain_alerts(
            rows, _read_estimates(rows, args), run
        ),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a gate refused the data."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except HANDLED_ERRORS as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Add one batch of sample transactions to a delivery folder."""
    batch = generate_transactions(spark, args.rows, args.seed).withColumn(
        "batch_date", lit(args.batch_date)
    )
    typed = batch.select(
        *[col(field.name).cast(field.dataType) for field in INCOMING_SCHEMA]
    )
    typed.write.mode("append").parquet(args.folder)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Gate delivered batches on their row count and land those that pass."""
    job = audited_ingest if args.audit else ingest
    job(
        args.source,
        _get_landing_table(spark, args),
        args.min_rows,
        args.strict,
        since=args.since,
    ).show(MAX_DISPLAY_ROWS)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the staging views and rebuild the three marts from the landing table."""
    publish(
        _get_landing_table(spark, args),
        _get_warehouse(spark, args),
        args.as_of,
        audit=_build_mart_audit(args),
    )


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Ingest, rebuild the marts and check all quality rules."""
    landing = _get_landing_table(spark, args)
    warehouse = _get_warehouse(spark, args)
    audit = _build_mart_audit(args)
    result = run_nightly(
        args.source,
        landing,
        warehouse,
        args.min_rows,
        args.as_of,
        since=args.since,
        audit=audit,
    )
    build_portfolio_summary(result.models).show(MAX_DISPLAY_ROWS)
    if args.strict:
        verdict(result.quality.rules, strict=True)


def _changes(spark: SparkSession, args: Namespace) -> None:
    """List the mart rows that the last build inserted, updated or deleted."""
    last_rebuild_changes(_get_warehouse(spark, args)).write.parquet(args.out)


def _builds(spark: SparkSession, args: Namespace) -> None:
    """List the committed builds with the tables that each replaced."""
    for build, names in _get_warehouse(spark, args).history().items():
        print(build, *names)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Publish the tables of an earlier build again, all at once."""
    _get_warehouse(spark, args).restore(args.build)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Point the catalog's table names at the committed builds, after a stop or in a new catalog."""
    _get_warehouse(spark, args).repair()


def _check(spark: SparkSession, args: Namespace) -> None:
    """Check all quality rules on the landing table and the marts as they stand."""
    landing = _get_landing_table(spark, args)
    warehouse = _get_warehouse(spark, args)
    models = publish(landing, warehouse, layers=["staging"]) | {
        name: warehouse.read(name) for name in MARTS
    }
    run_suite(landing.read(), models, warehouse.root, args.strict).rules.show(
        MAX_DISPLAY_ROWS
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Ingest, then account for every delivered row and amount."""
    reconcile(
        args.source,
        _get_landing_table(spark, args),
        f"{args.out}/reconciliation",
        args.min_rows,
    ).show(MAX_DISPLAY_ROWS)


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run the standard hypothesis tests and print the report as JSON."""
    print(
        json.dumps(
            run_test_plan(
                stage(_get_landing_table(spark, args).read()), args.alpha
            ).as_dict(),
            indent=2,
        )
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast every series with the blend of both models. Skipped series are listed beside the result."""
    reports = f"{args.out.rstrip('/')}_reports"
    _build_ensemble(args).forecast(
        _series(spark, args), args.horizon, args.freq, reports
    ).write.parquet(args.out)


def _arima(spark: SparkSession, args: Namespace) -> None:
    """Fit ARIMA of the given orders to every series, store the models and forecast from them."""
    series = _series(spark, args)
    models = series.store_models(
        fit_arima_orders(series, args.order), "ARIMA", args.out
    )
    summarise_arima(models, series.keys, args.horizon).write.parquet(
        f"{args.out}/forecasts"
    )


def _decompose(spark: SparkSession, args: Namespace) -> None:
    """Split every observation into trend, cycles and remainder."""
    series = _series(spark, args)
    models = series.store_models(fit_additive(series), "additive", args.out)
    decompose(series, models).write.parquet(f"{args.out}/parts")


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest the blend and gate every series on its error."""
    backtest = Backtest(args.splits, args.horizon)
    forecaster = Forecaster.blend(_build_ensemble(args))
    backtest.gate(
        _series(spark, args), args.out, forecaster, args.threshold, args.strict
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Publish the forecasts of the series that pass their backtest, in place of the last release."""
    backtest = Backtest(args.splits, args.horizon)
    release_forecasts(
        _series(spark, args),
        Warehouse(spark, args.out),
        args.threshold,
        _build_ensemble(args),
        backtest,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    schema, start = STREAM_JOBS[args.job]
    start(
        read_file_stream(spark, args.folder, schema, args.files),
        StreamRun(args.root, args.every),
        args,
    ).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = catalog.queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _get_landing_table(spark: SparkSession, args: Namespace) -> LandingTable:
    return LandingTable(spark, args.landing, args.history)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database, args.staging)


def _build_mart_audit(args: Namespace) -> MartAudit | None:
    limits = Limits(lost=args.max_lost, relabelled=args.max_relabelled)
    return MartAudit(f"{args.warehouse}/audits", limits) if args.guard else None


def _series(spark: SparkSession, args: Namespace) -> SeriesSet:
    return SeriesSet.from_readings(
        spark.read.parquet(args.readings), args.keys, args.time, args.value
    )


def _build_ensemble(args: Namespace) -> Ensemble:
    return Ensemble(
        args.additive_weight,
        1 - args.additive_weight,
        arima_order=args.order and tuple(args.order),
    )


def _read_estimates(stream: DataFrame, args: Namespace) -> DataFrame:
    if not args.estimates:
        raise SystemExit("The alerts job needs --estimates")
    return read_parquet(stream.sparkSession, args.estimates, ESTIMATES_SCHEMA)


def _build_parser() -> ArgumentParser:
    landing, gate, delivery, dated, warehouse, strict = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    recent, guard, series, ahead, blend = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    landing.add_argument("--landing", required=True, help="folder of the landing table")
    landing.add_argument(
        "--history", help="Parquet rows landed before that table existed"
    )
    gate.add_argument(
        "--min-rows",
        type=int,
        default=MIN_BATCH_ROWS,
        help="smallest batch that passes",
    )
    delivery.add_argument(
        "--source", required=True, help="Parquet files of the delivered batches"
    )
    recent.add_argument(
        "--since",
        type=date.fromisoformat,
        help="do not read the batches before this day",
    )
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day taken as today",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder for the marts and reports"
    )
    warehouse.add_argument(
        "--database", default=Warehouse.database, help="catalog database of the marts"
    )
    warehouse.add_argument(
        "--staging",
        default=Warehouse.staging,
        help="catalog database of the staging views",
    )
    strict.add_argument("--strict", action="store_true", help="fail instead of warning")
    guard.add_argument(
        "--guard",
        action="store_true",
        help="audit the new marts, and keep the last ones if they fail",
    )
    guard.add_argument(
        "--max-lost",
        type=float,
        default=Limits().lost,
        help="share of customers that --guard lets go",
    )
    guard.add_argument(
        "--max-relabelled",
        type=float,
        default=Limits().relabelled,
        help="share that may change label",
    )
    series.add_argument("--readings", required=True, help="Parquet files of the series")
    series.add_argument("--out", required=True, help="a new folder for the results")
    series.add_argument(
        "--keys", nargs="*", default=SERIES_KEYS, help="columns that tell series apart"
    )
    series.add_argument("--time", default="ds", help="the time column")
    series.add_argument("--value", default="y", help="the column to forecast")
    ahead.add_argument("--horizon", type=int, default=HORIZON, help="steps to forecast")
    blend.add_argument(
        "--additive-weight",
        type=float,
        default=ADDITIVE_WEIGHT,
        help="ARIMA gets the rest",
    )
    blend.add_argument(
        "--order",
        type=int,
        nargs=3,
        metavar=("P", "D", "Q"),
        help="skips the order search",
    )

    parser = ArgumentParser(prog="ledgerloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        command = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(command=run)
        return command

    generate = add(_generate)
    generate.add_argument("folder")
    generate.add_argument("--rows", type=int, default=MIN_BATCH_ROWS)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument("--batch-date", type=date.fromisoformat, default=date.today())

    load = add(_ingest, delivery, recent, landing, gate, strict)
    load.add_argument(
        "--audit",
        action="store_true",
        help="report this run alone, with the totals of staging",
    )
    add(_publish, landing, warehouse, dated, guard)
    add(_nightly, delivery, recent, landing, gate, warehouse, dated, guard, strict)
    add(_changes, warehouse).add_argument(
        "--out", required=True, help="a new folder for the result"
    )
    add(_builds, warehouse)
    add(_restore, warehouse).add_argument(
        "build", type=int, help="a number that the builds command lists"
    )
    add(_repair, warehouse)
    add(_check, landing, warehouse, strict)
    add(_reconcile, delivery, landing, gate).add_argument(
        "--out", required=True, help="folder for the result"
    )
    add(_analyse, landing).add_argument(
        "--alpha", type=float, default=ALPHA, help="significance level"
    )
    add(_decompose, series)
    forecast = add(_forecast, series, ahead, blend)
    arima = add(_arima, series, ahead)
    forecast.add_argument(
        "--freq", choices=[*FIXED_STEPS, *CALENDAR_STEPS], help="else inferred"
    )
    arima.add_argument(
        "--order",
        type=int,
        nargs=3,
        metavar=("P", "D", "Q"),
        action="append",
        required=True,
    )

    for gated in (
        add(_backtest, series, ahead, blend, strict),
        add(_release, series, ahead, blend),
    ):
        gated.add_argument(
            "--splits", type=int, default=Backtest.n_splits, help="folds per series"
        )
        gated.add_argument(
            "--threshold",
            type=float,
            default=MAPE_THRESHOLD,
            help="highest MAPE that passes",
        )

    stream = add(_stream, gate, dated)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--folder", required=True, help="where the Parquet files arrive"
    )
    stream.add_argument(
        "--root", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files", type=int, help="most files per increment")
    stream.add_argument(
        "--estimates", help="Parquet files of the planners' estimates, for alerts"
    )

    query = add(_query)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {run.__doc__.splitlines()[0]}"
        for name, run in catalog.queries().items()
    )
    query.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="name",
        help="one of those listed below",
    )
    query.add_argument(
        "data_dir", help="folder that holds each input table as NAME.parquet"
    )
    query.add_argument("--out", help="a new folder for the whole result")
    return parser
