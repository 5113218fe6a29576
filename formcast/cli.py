"""Run a job from the command line. Locations are paths or URLs on any file system that Spark can access."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from formcast.model.bundle import DEFAULT_VERSION, ModelStore, read_bundles
from formcast.model.examples import split_by_time
from formcast.model.training import TrainingSettings
from formcast.plans import (
    audits,
    daily,
    dashboard,
    exchange,
    features,
    ingest,
    repairs,
    rosters,
    scoring,
    training,
)
from formcast.schemas import (
    BOXSCORE_FEED,
    BUNDLES,
    EXAMPLES,
    SCOREBOARD_FEED,
    TRAINING_SET,
    WAREHOUSE_TABLES,
)
from formcast.session import build_session
from formcast.sources.csv_export import write_csv
from formcast.sources.database import Database
from formcast.sources.landing import Landing
from formcast.sources.warehouse import Warehouse
from formcast.streaming.features import stream_features, stream_player_form
from formcast.streaming.forecasts import stream_forecasts
from formcast.streaming.ingest import stream_boxscores, stream_feed_health, stream_games
from formcast.streaming.predictions import (
    stream_leaderboard,
    stream_scoring,
    stream_settlements,
)
from formcast.streaming.runner import Runner

PASSWORD_ENV_VAR = "FORMCAST_DATABASE_PASSWORD"

TABLES = {spec.name: spec for spec in WAREHOUSE_TABLES}
STREAMS = {
    "games": stream_games,
    "boxscores": stream_boxscores,
    "feed-health": stream_feed_health,
    "form": stream_player_form,
    "features": stream_features,
    "leaderboard": stream_leaderboard,
    "settlements": stream_settlements,
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DEFAULT_SETTINGS = TrainingSettings()
OPTIONS = {
    "table": {"choices": TABLES},
    "stream": {"choices": STREAMS},
    "dataset": {"help": "a Parquet file or folder"},
    "query": {"help": "Spark SQL over the six tables and v_player_features_latest"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to show (default: %(default)s)",
    },
    "--exports": {
        "required": True,
        "help": "folder of dashboard exports, with a subfolder per date",
    },
    "--low-cut": {
        "type": float,
        "required": True,
        "help": "greatest deviation of a lock",
    },
    "--high-cut": {
        "type": float,
        "required": True,
        "help": "greatest deviation of a warning",
    },
    "--versions": {
        "nargs": "+",
        "default": [DEFAULT_VERSION],
        "help": "model versions to compare",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--landing": {"required": True, "help": "folder that feeds land in"},
    "--models": {"required": True, "help": "folder of saved models"},
    "--version": {
        "default": DEFAULT_VERSION,
        "help": "model version (default: %(default)s)",
    },
    "--base-version": {"required": True, "help": "the model to start from"},
    "--date": {**_DATE_OPTION, "help": "run date (default: today in UTC)"},
    "--start": {**_DATE_OPTION, "required": True, "help": "first date, included"},
    "--end": {**_DATE_OPTION, "required": True, "help": "last date, included"},
    "--cascade": {
        "choices": list(map(str, rosters.Cascade)),
        "default": "keep",
        "help": "fate of dependent rows",
    },
    "--horizon": {
        "type": int,
        "default": 1,
        "help": "label with the line this many places on (default: 1)",
    },
    "--per-game": {
        "action": "store_true",
        "help": "score the newest row of every game, not only the latest game",
    },
    "--examples": {
        "help": "Parquet examples with an example_id (default: the warehouse's training table)"
    },
    "--progress": {"help": "folder to save each epoch in, and to resume from"},
    "--learning-rate": {"type": float, "default": _DEFAULT_SETTINGS.learning_rate},
    "--rates": {
        "type": float,
        "nargs": "+",
        "required": True,
        "help": "learning rates to try",
    },
    "--months": {
        **_DATE_OPTION,
        "nargs": "+",
        "required": True,
        "help": "first day of each month to predict",
    },
    "--max-epochs": {"type": int, "default": _DEFAULT_SETTINGS.max_epochs},
    "--shard-rows": {
        "type": int,
        "default": _DEFAULT_SETTINGS.shard_rows,
        "help": "rows trained on between averages",
    },
    "--seed": {"type": int, "default": _DEFAULT_SETTINGS.seed},
    "--output": {"required": True, "help": "new folder for the CSV export"},
    "--single-file": {
        "action": "store_true",
        "help": "write one file, through one task",
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--user": {"help": f"database user; the password is read from {PASSWORD_ENV_VAR}"},
    "--source": {
        "help": "table, view or query to read (default: the table of the same name)"
    },
    "--checkpoint": {"required": True, "help": "folder for this stream's progress"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--max-batch-bytes": {"type": int, "help": "most input per feed and batch"},
}


class Job:
    """Builds job arguments from the parsed CLI options. The current time is captured once per invocation."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.now = datetime.now(UTC)

    @property
    def date(self) -> date:
        return self.options.date or self.now.date()

    @property
    def dates(self) -> tuple[date, date]:
        return self.options.start, self.options.end

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.options.models)

    @property
    def model(self) -> tuple[ModelStore, str]:
        return self.models, self.options.version

    @property
    def examples(self) -> tuple[DataFrame, Sequence[str]]:
        if self.options.examples:
            return (
                self.spark.read.schema(EXAMPLES.ddl).parquet(self.options.examples),
                EXAMPLES.key,
            )
        return self.warehouse.read(TRAINING_SET), TRAINING_SET.key

    @property
    def settings(self) -> TrainingSettings:
        options = vars(self.options)
        return TrainingSettings(
            **{
                name: options[name]
                for name in TrainingSettings._fields
                if name in options
            }
        )

    @property
    def database(self) -> Database:
        credentials = {
            "user": self.options.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        return Database(
            self.spark,
            self.options.url,
            {name: value for name, value in credentials.items() if value},
        )

    @property
    def runner(self) -> Runner:
        landing = Landing(
            self.spark, self.options.landing, self.options.max_batch_bytes
        )
        return Runner(landing, self.options.checkpoint, self.options.interval)


parser = ArgumentParser(prog="formcast", description=__doc__)
_subparsers = parser.add_subparsers(required=True, metavar="command")


def command(
    option_names: str,
) -> Callable[[Callable[[Job], None]], Callable[[Job], None]]:
    """Register the decorated function as a subcommand of the same name, with the listed ``OPTIONS``."""

    def register(handler: Callable[[Job], None]) -> Callable[[Job], None]:
        subcommand = _subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subcommand.set_defaults(run=handler)
        for name in option_names.split():
            subcommand.add_argument(name, **OPTIONS[name])
        return handler

    return register


@command("--warehouse")
def create_tables(job: Job) -> None:
    """Create the core tables if they do not exist."""
    job.warehouse.create_tables()
    job.warehouse.describe().show(truncate=False)


@command("table dataset --warehouse")
def adopt(job: Job) -> None:
    """Create a table from existing Parquet data without copying it."""
    if not job.warehouse.table(TABLES[job.options.table]).create(
        adopt=job.options.dataset
    ):
        parser.error(f"{job.options.table} exists already")


@command("dataset --models")
def import_models(job: Job) -> None:
    """Import the rows of a model_bundles table into the model store."""
    for bundle in read_bundles(
        job.spark.read.schema(BUNDLES.ddl).parquet(job.options.dataset)
    ):
        job.models.save(bundle)


@command("--landing --warehouse --cascade")
def refresh_rosters(job: Job) -> None:
    """Replace teams and players from the roster feeds."""
    rosters.refresh_rosters(job.landing, job.warehouse, job.options.cascade)


@command("--landing --warehouse --start --end")
def backfill(job: Job) -> None:
    """Load games and box scores for a date range."""
    ingest.backfill(job.landing, job.warehouse, *job.dates)


@command("--landing --warehouse --date")
def ingest_recent(job: Job) -> None:
    """Load the seven days before the run date."""
    ingest.ingest_recent(job.landing, job.warehouse, job.date)


@command("--warehouse")
def retry_quarantine(job: Job) -> None:
    """Load quarantined box scores that are now valid against the current games and players."""
    repairs.retry_quarantine(job.warehouse).groupBy(
        "first_reason", "current_reason"
    ).count().show()


@command("--landing --warehouse --models --version --date")
def apply_corrections(job: Job) -> None:
    """Apply stat corrections from the feed and recompute the run date's features and predictions."""
    repairs.apply_corrections(
        job.landing.read(BOXSCORE_FEED), job.warehouse, *job.model, job.date, job.now
    )


@command("--warehouse --date")
def build_features(job: Job) -> None:
    """Build the run date's feature snapshot from the full history."""
    features.build_features(job.warehouse, job.date)


@command("--warehouse --start --end")
def catch_up(job: Job) -> None:
    """Backfill feature snapshots for missed run dates."""
    features.build_snapshots(job.warehouse, *job.dates)


@command("--landing --warehouse --date")
def refresh_features(job: Job) -> None:
    """Load the last week and recompute only the affected feature rows."""
    features.ingest_and_refresh_features(job.landing, job.warehouse, job.date)


@command("--warehouse --start --end")
def build_form(job: Job) -> None:
    """Write every player's form for a date range."""
    features.build_form(job.warehouse, *job.dates)


@command("--warehouse --date --horizon")
def build_training_set(job: Job) -> None:
    """Write the labelled training table."""
    features.build_training_set(job.warehouse, job.date, job.options.horizon)


@command(
    "--warehouse --examples --models --version --progress --learning-rate --max-epochs --shard-rows --seed"
)
def train(job: Job) -> None:
    """Train a model and save it under the given version."""
    training.train_model(*job.examples, *job.model, job.settings, job.options.progress)


@command(
    "--warehouse --examples --models --version --rates --max-epochs --shard-rows --seed"
)
def tune_learning_rate(job: Job) -> None:
    """Train at several learning rates and save the best model."""
    training.tune_learning_rate(
        split_by_time(*job.examples), *job.model, job.options.rates, job.settings
    )


@command(
    "--warehouse --examples --months --learning-rate --max-epochs --shard-rows --seed"
)
def walk_forward(job: Job) -> None:
    """Log each month's accuracy using a model trained only on earlier data."""
    training.walk_forward(*job.examples, job.options.months, job.settings)


@command("--warehouse --examples --models --base-version --version")
def fine_tune(job: Job) -> None:
    """Fine-tune a saved model for ten full-batch steps."""
    training.fine_tune(
        *job.examples, job.models, job.options.base_version, job.options.version
    )


@command(
    "--warehouse --models --version --date --learning-rate --max-epochs --shard-rows --seed"
)
def retrain(job: Job) -> None:
    """Train a new model from stat lines and generate a forecast for every player."""
    training.retrain_and_score(
        job.warehouse, *job.model, job.date, job.now, job.settings
    )


@command("--warehouse --models --version --date")
def score(job: Job) -> None:
    """Score the run date's feature snapshot."""
    scoring.score_snapshot(job.warehouse, *job.model, job.date, job.now)


@command("--warehouse --models --version --per-game")
def score_latest(job: Job) -> None:
    """Score each player's most recent feature row."""
    scoring.score_latest(job.warehouse, *job.model, job.now, job.options.per_game)


@command("--warehouse --models --version")
def rescore(job: Job) -> None:
    """Score every stored snapshot, replacing earlier predictions."""
    scoring.rescore_history(job.warehouse, *job.model, job.now)


@command("--warehouse")
def backfill_confidence(job: Job) -> None:
    """Recompute all stored confidence scores with the current formula."""
    scoring.backfill_confidence(job.warehouse)


@command("--landing --warehouse --models --version --date")
def daily_run(job: Job) -> None:
    """Ingest the last week, rebuild the features and score them."""
    daily.daily_run(job.landing, job.warehouse, *job.model, job.date, job.now)


@command("--landing --warehouse --models --version --start --end --date --output")
def cold_start(job: Job) -> None:
    """Bootstrap a new warehouse and write its first export."""
    daily.cold_start(
        job.landing,
        job.warehouse,
        *job.model,
        job.dates,
        job.date,
        job.now,
        job.options.output,
    )


@command("--warehouse --date --output --single-file")
def export(job: Job) -> None:
    """Write the run date's ranked predictions as CSV."""
    exchange.export_leaderboard(
        job.warehouse, job.date, job.options.output, job.options.single_file
    )


@command("--warehouse --date --low-cut --high-cut --exports --single-file")
def export_dashboard(job: Job) -> None:
    """Write a date's risk classes, top picks and per-game picks as CSV, and print the output path."""
    exporter = dashboard.DashboardExport(job.spark, job.options.exports, job.date)
    options = job.options
    print(
        exporter.write(
            job.warehouse, options.low_cut, options.high_cut, options.single_file
        )
    )


@command("--warehouse --models --versions --date --output")
def replay_picks(job: Job) -> None:
    """Backtest saved models on each past date and write their picks and hit rates as CSV."""
    picks = scoring.replay_picks(
        job.warehouse,
        job.models,
        job.options.versions,
        job.date,
        dashboard.PICKS_PER_DAY,
    )
    write_csv(
        picks,
        job.options.output,
        ["model_version", "pick_date", "threshold", "pick_rank"],
    )


@command("query --warehouse --rows")
def sql(job: Job) -> None:
    """Run a SQL query against the current tables and show the result."""
    dashboard.query_warehouse(job.warehouse, job.options.query).show(
        job.options.rows, truncate=False
    )


@command("table --warehouse --url --user --source")
def import_table(job: Job) -> None:
    """Replace a table with rows from a relational database."""
    table = job.options.table
    exchange.import_table(
        job.database, job.options.source or table, job.warehouse, TABLES[table]
    )


@command("--warehouse --url --user --date")
def publish(job: Job) -> None:
    """Upsert the run date's predictions into a relational database."""
    exchange.publish_predictions(job.warehouse, job.database, job.date)


@command("--warehouse")
def audit_keys(job: Job) -> None:
    """Find rows that reference an unknown game, player or team."""
    audits.audit_foreign_keys(job.warehouse).show(truncate=False)


@command("--landing --warehouse")
def audit_boxscores(job: Job) -> None:
    """Find box scores that cannot be loaded."""
    feeds = job.landing.read(BOXSCORE_FEED), job.landing.read(SCOREBOARD_FEED)
    audits.audit_boxscores(job.warehouse, *feeds).groupBy(
        "reason", "recovered"
    ).count().show()


@command("--warehouse")
def compact_snapshots(job: Job) -> None:
    """Keep only the latest feature row for each game and player."""
    features.compact_snapshots(job.warehouse)


@command("table --warehouse")
def compact_files(job: Job) -> None:
    """Compact a table's small files into evenly sized files."""
    job.warehouse.table(TABLES[job.options.table]).compact()


@command("table --warehouse")
def unused_folders(job: Job) -> None:
    """List the folders that a table no longer references, for a retention job to remove."""
    for folder in job.warehouse.table(TABLES[job.options.table]).unused_folders():
        print(folder)


@command("stream --landing --warehouse --checkpoint --interval --max-batch-bytes")
def stream(job: Job) -> None:
    """Update a table as new files arrive."""
    STREAMS[job.options.stream](job.runner, job.warehouse).awaitTermination()


@command(
    "--landing --warehouse --models --version --checkpoint --interval --max-batch-bytes"
)
def score_continuously(job: Job) -> None:
    """Score feature rows as they arrive."""
    stream_scoring(job.runner, job.warehouse, *job.model).awaitTermination()


@command(
    "--landing --warehouse --models --version --checkpoint --interval --max-batch-bytes"
)
def forecast_continuously(job: Job) -> None:
    """Keep every player's forecast up to date as the game feeds arrive."""
    stream_forecasts(job.runner, job.warehouse, *job.model).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formcast").setLevel(logging.INFO)
    options.run(Job(SparkSession.getActiveSession() or build_session(), options))
