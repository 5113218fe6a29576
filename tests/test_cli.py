import csv
from types import SimpleNamespace
from unittest import mock

import pytest

from formcast.cli import main
from formcast.model.bundle import ModelStore
from formcast.queries.sandbox import Sandbox
from formcast.schemas import (
    BOXSCORE_FEED,
    BUNDLES,
    PLAYER_FEED,
    PREDICTIONS,
    SCOREBOARD_FEED,
    TEAM_FEED,
    TRAINING_SET,
)
from formcast.session import new_scratch_path
from formcast.sources.warehouse import Warehouse


def test_end_to_end_cold_start_train_rescore_and_export(spark, small_data, tmp_path):
    sandbox = Sandbox(spark, small_data)
    landing_args = [
        "--landing",
        sandbox.landing(TEAM_FEED, PLAYER_FEED, SCOREBOARD_FEED, BOXSCORE_FEED).root,
    ]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    model_args = ["--models", str(tmp_path / "models")]
    date_args = ["--date", "2026-01-03"]
    season_args = ["--start", "2025-10-01", "--end", "2025-12-30"]

    main(["import-models", sandbox.path(BUNDLES), *model_args])
    main(
        [
            "cold-start",
            *landing_args,
            *warehouse_args,
            *model_args,
            *season_args,
            *date_args,
            "--output",
            str(tmp_path / "first"),
        ]
    )
    main(["build-training-set", *warehouse_args, *date_args])
    main(
        ["train", *warehouse_args, *model_args, "--version", "own", "--max-epochs", "2"]
    )
    main(["rescore", *warehouse_args, *model_args, "--version", "own"])
    main(
        [
            "export",
            *warehouse_args,
            *date_args,
            "--output",
            str(tmp_path / "second"),
            "--single-file",
        ]
    )

    (export_path,) = (tmp_path / "second").glob("*.csv")
    with export_path.open(encoding="utf-8", newline="") as csv_file:
        rows = list(csv.DictReader(csv_file))
    confidence_scores = [float(row["conf20"]) for row in rows if row["conf20"]]
    assert confidence_scores and confidence_scores == sorted(
        confidence_scores, reverse=True
    )
    assert {row["model_version"] for row in rows} == {
        ModelStore(spark, model_args[1]).load("own").version
    }
    assert len(rows) == Warehouse(spark, warehouse_args[1]).read(PREDICTIONS).count()


PATH_FLAGS = {
    "W": "--warehouse",
    "L": "--landing",
    "M": "--models",
    "C": "--checkpoint",
}
DATE_RANGE_ARGS = "--start 2025-10-01 --end 2025-10-02"
JOBS = {
    "refresh-rosters L W --cascade orphans": "rosters.refresh_rosters",
    f"backfill L W {DATE_RANGE_ARGS}": "ingest.backfill",
    "ingest-recent L W": "ingest.ingest_recent",
    "build-features W": "features.build_features",
    f"catch-up W {DATE_RANGE_ARGS}": "features.build_snapshots",
    "refresh-features L W": "features.ingest_and_refresh_features",
    f"build-form W {DATE_RANGE_ARGS}": "features.build_form",
    "compact-snapshots W": "features.compact_snapshots",
    "tune-learning-rate W M --rates 0.1 0.01": "training.tune_learning_rate",
    "walk-forward W --months 2025-10-01": "training.walk_forward",
    "fine-tune W M --base-version old": "training.fine_tune",
    "retrain W M": "training.retrain_and_score",
    "score W M": "scoring.score_snapshot",
    "score-latest W M --per-game": "scoring.score_latest",
    "backfill-confidence W": "scoring.backfill_confidence",
    "daily-run L W M": "daily.daily_run",
    "import-table games W --url jdbc:none": "exchange.import_table",
    "publish W --url jdbc:none": "exchange.publish_predictions",
    "score-continuously L W M C": "stream_scoring",
    "forecast-continuously L W M C": "stream_forecasts",
}


@pytest.mark.parametrize("command", JOBS)
def test_command_calls_job_with_arguments_matching_its_signature(warehouse, command):
    warehouse.table(TRAINING_SET).create()
    with mock.patch(f"formcast.cli.{JOBS[command]}", autospec=True) as mock_job:
        main(
            [
                f"{PATH_FLAGS[arg]}={warehouse.root}" if arg in PATH_FLAGS else arg
                for arg in command.split()
            ]
        )
    mock_job.assert_called_once()


def test_invalid_date_raises_usage_error():
    with pytest.raises(SystemExit):
        main(["build-features", "--warehouse", "unused", "--date", "2026-02-30"])


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert new_scratch_path(configured_session, "lines").startswith(
        "hdfs:///scratch/lines-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "lines")
