"""Declared columns, keys and partitioning of every feed and table. No schema is ever inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema, constraints and storage layout of a feed or table.

    ``types`` maps each column, in order, to its Spark SQL type. ``key`` is the primary key; its columns and
    those in ``not_null`` must be non-null. ``partition`` is the date partition column, which must be part of the
    key if there is one. ``sorted_by`` is the sort order within each file, so filters on those columns can skip pages.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    partition: str | None = None
    sorted_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


def double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


LINE_KEY_TYPES = {"game_id": "string", "player_id": "bigint"}
LINE_KEY = tuple(LINE_KEY_TYPES)
SNAPSHOT_KEY_TYPES = {"as_of_date": "date", **LINE_KEY_TYPES}
SNAPSHOT_KEY = tuple(SNAPSHOT_KEY_TYPES)

# The ten input features, in the order expected by newly trained models.
INPUT_TYPES = {
    "home_flag": "int",
    "rest_days": "int",
    "rolling_pts_5": "double",
    "rolling_pts_10": "double",
    "pts_std_10": "double",
    "rolling_min_5": "double",
    "rolling_min_10": "double",
    "min_std_10": "double",
    "last_game_pts": "double",
    "last_game_min": "double",
}
INPUTS = tuple(INPUT_TYPES)
LABEL = "next_points"
LABEL_DATE = "next_game_date"

# The nine forecast columns: distribution parameters, then the derived probabilities and confidence scores.
SCORES = ("p15", "p20", "p25", "p30", "conf20", "conf25", "conf30")
FORECAST = ("mu_pts", "sigma_pts", *SCORES)

# Raw feeds, as written by the fetcher. ``seq`` is the arrival order; records with the same ``seq`` are duplicates.

_FETCH_TYPES = {
    "seq": "bigint",
    "fetched_ts": "timestamp",
    "feed_date": "date",
    "game_id": "string",
}

TEAM_FEED = TableSpec(
    "team_feed",
    {
        "id": "bigint",
        "abbreviation": "string",
        "full_name": "string",
        "nickname": "string",
        "city": "string",
    },
    file_format="json",
)
PLAYER_FEED = TableSpec(
    "player_feed",
    {
        "id": "bigint",
        "full_name": "string",
        "first_name": "string",
        "last_name": "string",
        "is_active": "boolean",
    },
    file_format="json",
)
SCOREBOARD_FEED = TableSpec(
    "scoreboard_feed",
    {
        **_FETCH_TYPES,
        "game_date_est": "string",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "game_status_text": "string",
        "arena_name": "string",
    },
    partition="feed_date",
    file_format="json",
)
BOXSCORE_FEED = TableSpec(
    "boxscore_feed",
    {**_FETCH_TYPES, "payload": "string"},
    partition="feed_date",
    file_format="json",
)
GAME_FEEDS = (SCOREBOARD_FEED, BOXSCORE_FEED)

# Index of the games in each landed box-score file, with the file's size at the time it was indexed.
BOXSCORE_FILES = TableSpec(
    "boxscore_files",
    {"file": "string", "file_size": "bigint", "game_id": "string"},
    sorted_by=("game_id",),
)

# The six core warehouse tables.

TEAMS = TableSpec(
    "teams",
    {"team_id": "bigint", "team_abbr": "string", "team_name": "string"},
    key=("team_id",),
)
PLAYERS = TableSpec(
    "players", {"player_id": "bigint", "player_name": "string"}, key=("player_id",)
)
GAMES = TableSpec(
    "games",
    {
        "game_id": "string",
        "game_date": "date",
        "season": "string",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "status": "string",
    },
    key=("game_id",),
    not_null=("game_date",),
)
STATS = TableSpec(
    "player_game_stats",
    {**LINE_KEY_TYPES, "team_id": "bigint", "minutes": "double", "points": "int"},
    key=LINE_KEY,
)
FEATURES = TableSpec(
    "player_features_daily",
    {**SNAPSHOT_KEY_TYPES, "opponent_team_id": "bigint", **INPUT_TYPES},
    key=SNAPSHOT_KEY,
    partition="as_of_date",
)
PREDICTIONS = TableSpec(
    "predictions_daily",
    {
        **SNAPSHOT_KEY_TYPES,
        **double_columns(*FORECAST),
        "model_version": "string",
        "created_ts": "timestamp_ntz",
    },
    key=SNAPSHOT_KEY,
    partition="as_of_date",
)
WAREHOUSE_TABLES = (TEAMS, PLAYERS, GAMES, STATS, FEATURES, PREDICTIONS)


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent``."""

    child: TableSpec
    column: str
    parent: TableSpec


FOREIGN_KEYS = (
    ForeignKey(STATS, "game_id", GAMES),
    ForeignKey(FEATURES, "game_id", GAMES),
    ForeignKey(PREDICTIONS, "game_id", GAMES),
    ForeignKey(STATS, "player_id", PLAYERS),
    ForeignKey(FEATURES, "player_id", PLAYERS),
    ForeignKey(PREDICTIONS, "player_id", PLAYERS),
    ForeignKey(GAMES, "home_team_id", TEAMS),
    ForeignKey(GAMES, "away_team_id", TEAMS),
    ForeignKey(STATS, "team_id", TEAMS),
    ForeignKey(FEATURES, "opponent_team_id", TEAMS),
)

# Tables derived from the core warehouse tables.

FORM = TableSpec(
    "player_form_daily",
    {
        "feature_date": "date",
        "player_id": "bigint",
        **double_columns("pts_mean_3", "pts_std_3", "min_mean_3"),
        **double_columns("pts_mean_5", "pts_std_5", "min_mean_5"),
        **double_columns("pts_mean_10", "pts_std_10", "min_mean_10"),
        "games_played_last_10": "int",
        "days_since_last_game": "int",
    },
    key=("feature_date", "player_id"),
    partition="feature_date",
)
TRAINING_SET = TableSpec(
    "training_set",
    {**FEATURES.types, LABEL: "double", LABEL_DATE: "date"},
    key=LINE_KEY,
)
EXAMPLES = TableSpec(
    "player_model_train",
    {"example_id": "bigint", **TRAINING_SET.types},
    key=("example_id",),
)
EPOCHS = TableSpec(
    "training_epochs",
    {
        "epoch": "int",
        **double_columns("train_nll", "val_nll", "val_mae", "median_sigma"),
        "improved": "boolean",
        "misses": "int",
        "is_best": "boolean",
    },
    key=("epoch",),
)
BUNDLES = TableSpec(
    "model_bundles",
    {
        "model_version": "string",
        "feature_names": "array<string>",
        "scaler_mean": "array<double>",
        "scaler_scale": "array<double>",
        "w1": "array<array<double>>",
        "b1": "array<double>",
        "w2": "array<array<double>>",
        "b2": "array<double>",
        "w3": "array<array<double>>",
        "b3": "array<double>",
        "w_mu": "array<double>",
        "b_mu": "double",
        "w_log_var": "array<double>",
        "b_log_var": "double",
    },
    key=("model_version",),
)

# Quarantine tables: records rejected by a load or an audit, with the rejection reason.

CORRUPT_LINES = TableSpec(
    "damaged_lines",
    {"file": "string", "text_sha256": "string", "text": "string", "reason": "string"},
    key=("file", "text_sha256"),
)
REJECTED_TEAMS = TableSpec("rejected_teams", {**TEAMS.types, "reason": "string"})
REJECTED_PLAYERS = TableSpec("rejected_players", {**PLAYERS.types, "reason": "string"})
REJECTED_HEADERS = TableSpec(
    "rejected_headers",
    {
        "seq": "bigint",
        "feed_date": "date",
        "game_id": "string",
        "game_date_est": "string",
        "reason": "string",
    },
    key=("seq",),
)
REJECTED_BOXSCORES = TableSpec(
    "rejected_boxscores",
    {
        "seq": "bigint",
        "feed_date": "date",
        "game_id": "string",
        "payload": "string",
        "reason": "string",
    },
    key=("seq", "reason"),
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    {"seq": "bigint", "line_no": "int", **STATS.types, "reason": "string"},
    key=("seq", "line_no", "reason"),
)
UNLOADABLE_BOXSCORES = TableSpec(
    "unloadable_boxscores",
    {
        **REJECTED_BOXSCORES.types,
        "line_count": "int",
        "bad_lines": "int",
        "recovered": "boolean",
    },
    key=("seq",),
)
ORPHAN_ROWS = TableSpec(
    "orphan_rows",
    {
        "child_table": "string",
        "child_column": "string",
        "parent_table": "string",
        "row_key": "string",
        "missing_value": "string",
    },
    key=("child_table", "child_column", "row_key"),
)
