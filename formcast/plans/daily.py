"""Orchestration for the daily pipeline and the initial load of a new warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from formcast.model.bundle import ModelStore
from formcast.plans.exchange import export_leaderboard
from formcast.plans.features import FeatureReport, build_features
from formcast.plans.ingest import IngestReport, backfill, ingest_recent
from formcast.plans.rosters import refresh_rosters
from formcast.plans.scoring import ScoringReport, score_snapshot
from formcast.sources.landing import Landing
from formcast.sources.warehouse import Warehouse


class StageFailed(RuntimeError):
    """A pipeline stage failed. Earlier stages stay committed and later ones are skipped; rerun the job to recover."""

    def __init__(self, stage: str):
        super().__init__(f"the {stage} stage failed; later stages were skipped")
        self.stage = stage


class DailyReport(NamedTuple):
    ingest: IngestReport
    features: FeatureReport
    scoring: ScoringReport


@contextmanager
def _stage_context(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailed(name) from error


def daily_run(
    landing: Landing,
    warehouse: Warehouse,
    models: ModelStore,
    version: str,
    run_date: date,
    run_time: datetime,
) -> DailyReport:
    """Ingest the previous week, then rebuild and score the features for ``run_date``."""
    with _stage_context("ingest"):
        ingest_report = ingest_recent(landing, warehouse, run_date)
    with _stage_context("features"):
        feature_report = build_features(warehouse, run_date)
    with _stage_context("scoring"):
        scoring_report = score_snapshot(warehouse, models, version, run_date, run_time)
    return DailyReport(ingest_report, feature_report, scoring_report)


def cold_start(
    landing: Landing,
    warehouse: Warehouse,
    models: ModelStore,
    version: str,
    backfill_range: tuple[date, date],
    run_date: date,
    run_time: datetime,
    export_dir: str,
) -> DailyReport:
    """Bootstrap a warehouse: create tables, load rosters, backfill, run the daily job and export the leaderboard."""
    with _stage_context("set-up"):
        warehouse.create_tables()
    with _stage_context("rosters"):
        refresh_rosters(landing, warehouse)
    with _stage_context("backfill"):
        backfill(landing, warehouse, *backfill_range)
    report = daily_run(landing, warehouse, models, version, run_date, run_time)
    with _stage_context("export"):
        export_leaderboard(warehouse, run_date, export_dir)
    return report
