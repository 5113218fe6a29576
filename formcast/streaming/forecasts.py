"""Streaming version of the daily job: ingest game feeds and maintain a current forecast for every player."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcast.model.bundle import ModelBundle, ModelStore
from formcast.operators.features import game_log
from formcast.operators.feeds import get_scoreboard_game_ids
from formcast.operators.incremental import (
    RECENT_HISTORY,
    RECENT_LINE,
    get_current_features,
    build_recent_history,
)
from formcast.operators.keyed import KeyFilter, prepare_lookup_join
from formcast.schemas import (
    FORECAST,
    GAME_FEEDS,
    GAMES,
    LINE_KEY,
    SCOREBOARD_FEED,
    STATS,
    TableSpec,
    double_columns,
)
from formcast.session import cached
from formcast.sources.warehouse import Warehouse
from formcast.streaming.ingest import FeedLoader
from formcast.streaming.runner import MicroBatch, Runner
from formcast.streaming.state import LiveTable

CURRENT_FORECASTS = TableSpec(
    "current_forecasts",
    {"player_id": "bigint", "game_id": "string", **double_columns(*FORECAST)},
    key=("player_id",),
)


def stream_forecasts(
    runner: Runner,
    warehouse: Warehouse,
    models: ModelStore,
    version: str,
    through: date | None = None,
) -> StreamingQuery:
    """Load both game feeds and maintain a forecast per player, with ``through`` as an optional game date cutoff.

    The first run backfills forecasts for all players. After that, a batch only scores players in games for which
    it has stat lines or headers. Headers count because they can supply the date for previously stored lines.
    """
    loader = FeedLoader(warehouse)
    forecaster = Forecaster(warehouse, models.load(version), through)
    forecaster.cover_everyone()

    def update_forecasts(batch: MicroBatch) -> None:
        loader.load(batch)
        changed_df = loader.games_written(batch.label).unionByName(
            get_scoreboard_game_ids(batch.rows(SCOREBOARD_FEED))
        )
        with cached(changed_df.distinct()) as game_ids_df:
            forecaster.revise(game_ids_df)

    return runner.start(GAME_FEEDS, update_forecasts)


class Forecaster:
    """Maintains each player's forecast and last twenty stat lines, so updates can avoid a full history scan."""

    def __init__(self, warehouse: Warehouse, bundle: ModelBundle, through: date | None):
        self._warehouse = warehouse
        self._bundle = bundle
        self._through = through
        self._history = LiveTable(warehouse, RECENT_HISTORY)
        self._forecasts = LiveTable(warehouse, CURRENT_FORECASTS)

    def cover_everyone(self) -> None:
        if not self._forecasts.exists():
            self._score(self._whole_log())

    def revise(self, game_ids_df: DataFrame) -> None:
        """Merge all stored stat lines for these games into the recent history and rescore their players."""
        game_filter = KeyFilter(game_ids_df, "game_id")
        games_df = game_filter.matching(self._warehouse.read(GAMES))
        with cached(
            self._log(
                game_filter.narrow(self._warehouse.read(STATS)),
                prepare_lookup_join(games_df),
            )
        ) as new_df:
            player_filter = KeyFilter(new_df, "player_id")
            history_df = player_filter.matching(
                self._history.read(player_filter)
            ).selectExpr("player_id", "inline(lines)")
            unchanged_df = history_df.join(
                new_df.hint("merge"), list(LINE_KEY), "left_anti"
            )
            self._score(unchanged_df.unionByName(new_df))

    def _log(self, stats_df: DataFrame, games_df: DataFrame) -> DataFrame:
        return game_log(stats_df, games_df, self._through).select(
            "player_id", *RECENT_LINE.columns
        )

    def _whole_log(self) -> DataFrame:
        return self._log(self._warehouse.read(STATS), self._warehouse.read(GAMES))

    def _score(self, lines_df: DataFrame) -> None:
        recent_df = self._history.apply(build_recent_history(lines_df)).rows
        features_df = get_current_features(recent_df, self._whole_log())
        self._forecasts.apply(
            self._bundle.forecast(features_df), keep="game_id IS NOT NULL"
        )
