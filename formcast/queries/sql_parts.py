"""Pieces of DuckDB SQL that several queries' statements share. Each piece defines common table expressions.

They say what is computed in the plainest way, with none of the measures that the jobs take for scale.
"""

TODAY = "DATE '2026-01-03'"
SEASON_SO_FAR = "feed_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-30'"
LAST_WEEK = "feed_date BETWEEN DATE '2025-12-27' AND DATE '2026-01-02'"

INPUTS = (
    "home_flag, rest_days, rolling_pts_5, rolling_pts_10, pts_std_10, "
    "rolling_min_5, rolling_min_10, min_std_10, last_game_pts, last_game_min"
)
INPUT_NAMES = INPUTS.split(", ")
FEATURE_COLUMNS = f"as_of_date, game_id, player_id, opponent_team_id, {INPUTS}"
ROUNDED_FORECAST = "mu_pts, sigma_pts, " + ", ".join(
    f"round({name}, 6) AS {name}"
    for name in ("p15", "p20", "p25", "p30", "conf20", "conf25", "conf30")
)
ROUNDED_PREDICTION = (
    f"as_of_date, game_id, player_id, {ROUNDED_FORECAST}, model_version, created_ts"
)

HEADERS = r"""
headers AS (
    SELECT seq, feed_date, game_id,
           try_cast(regexp_extract(game_date_est, '^\d{4}-\d{2}-\d{2}') AS DATE) AS game_date,
           NULL::VARCHAR AS season, home_team_id, visitor_team_id AS away_team_id, game_status_text AS status
    FROM scoreboard_feed
),
usable_headers AS (FROM headers WHERE game_id IS NOT NULL AND game_date IS NOT NULL)"""

LINES = r"""
records AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'fetch_failed'
                   WHEN try(json_type(payload)) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
                   WHEN json_array_length(payload) = 0 THEN 'empty'
                   WHEN list_distinct(json_type(payload, '$[*]')) != ['OBJECT'] THEN 'malformed' END AS payload_fault
    FROM (SELECT DISTINCT * FROM boxscore_feed)
),
elements AS (
    SELECT seq, feed_date, game_id AS record_game_id, unnest(items) AS item, generate_subscripts(items, 1) AS line_no
    FROM (SELECT *, json_extract(payload, '$[*]') AS items FROM records WHERE payload_fault IS NULL)
),
durations AS (
    SELECT *, [CASE WHEN regexp_full_match(piece, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                    THEN try_cast(regexp_replace(piece, '\s', '', 'g') AS DOUBLE) END
               FOR piece IN string_split(item ->> 'minutes', ':')] AS pieces,
           CASE len(pieces) WHEN 1 THEN pieces[1] WHEN 2 THEN pieces[1] + pieces[2] / 60 END AS duration
    FROM elements
),
lines AS (
    SELECT seq, feed_date, record_game_id, line_no::INT AS line_no,
           CASE coalesce(json_type(item, '$.minutes'), 'absent')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                WHEN 'DOUBLE' THEN 'number' WHEN 'absent' THEN 'absent'
                ELSE lower(json_type(item, '$.minutes')) END AS minutes_type,
           CASE WHEN json_type(item, '$.minutes') = 'VARCHAR' THEN item ->> 'minutes' END AS minutes_text,
           CASE WHEN json_type(item, '$.gameId') = 'VARCHAR' THEN item ->> 'gameId' END AS game_id,
           CASE WHEN json_type(item, '$.personId') LIKE '%BIGINT'
                THEN try_cast(item ->> 'personId' AS BIGINT) END AS player_id,
           CASE WHEN json_type(item, '$.teamId') LIKE '%BIGINT'
                THEN try_cast(item ->> 'teamId' AS BIGINT) END AS team_id,
           CASE WHEN isfinite(duration) THEN duration END AS minutes,
           CASE WHEN json_type(item, '$.points') LIKE '%BIGINT' THEN try_cast(item ->> 'points' AS INT) END AS points
    FROM durations
)"""

ROSTER = """
roster AS (
    SELECT id AS player_id, full_name AS player_name
    FROM (SELECT DISTINCT id, full_name FROM player_feed WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)"""

LATEST_FEATURES = """
latest AS (
    SELECT f.* FROM player_features_daily f LEFT JOIN games USING (game_id)
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY as_of_date DESC, game_date DESC NULLS LAST, game_id DESC) = 1
)"""

SPLIT_EXAMPLES = f"""
usable AS (
    SELECT *, next_game_date - DATE '1970-01-01' AS label_day FROM player_model_train
    WHERE {" AND ".join(f"isfinite({name})" for name in INPUT_NAMES)}
      AND isfinite(next_points) AND next_game_date IS NOT NULL
),
examples AS (
    SELECT *, (SELECT quantile_cont(label_day, 0.8) FROM usable) AS cutoff_day,
           CASE WHEN label_day <= (SELECT quantile_cont(label_day, 0.8) FROM usable) + 1e-9
                THEN 'train' ELSE 'validation' END AS split
    FROM usable
)"""


def loaded_games_cte(name: str, listed: str = "true", games: str = "games") -> str:
    """``name``: the table ``games`` after loading the headers that meet ``listed``. Needs ``HEADERS``."""
    return f"""
{name} AS (
    FROM {games} UNION ALL BY NAME
    SELECT * EXCLUDE (seq, feed_date) FROM usable_headers ANTI JOIN {games} USING (game_id) WHERE {listed}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq) = 1
)"""


def validated_lines_cte(name: str, games: str, players: str = "players") -> str:
    """``name``: all lines, with ``fault`` from 1 (null key) to 3 (unknown player). Needs ``LINES``."""
    return f"""
{name} AS (
    SELECT *, min(fault) OVER (PARTITION BY seq) AS record_fault
    FROM (SELECT *, CASE WHEN game_id IS NULL OR player_id IS NULL THEN 1
                         WHEN game_id NOT IN (SELECT game_id FROM {games}) THEN 2
                         WHEN player_id NOT IN (SELECT player_id FROM {players}) THEN 3 END AS fault
          FROM lines)
)"""


def inserted_lines_cte(
    name: str, lines: str, accepted: str, stats: str = "player_game_stats"
) -> str:
    """``name``: the table ``stats`` after inserting the first of the ``accepted`` lines of each new key."""
    return f"""
{name} AS (
    FROM {stats} UNION ALL BY NAME
    SELECT game_id, player_id, team_id, minutes, points
    FROM {lines} ANTI JOIN {stats} USING (game_id, player_id) WHERE {accepted}
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY seq, line_no) = 1
)"""


def loaded_tables_cte(
    name: str,
    listed: str,
    games: str = "games",
    stats: str = "player_game_stats",
    players="players",
) -> str:
    """``<name>_games`` and ``<name>_stats``: both tables after loading the ``listed`` dates."""
    accepted = f"record_fault IS NULL AND record_game_id IN (SELECT game_id FROM usable_headers WHERE {listed})"
    return ",".join(
        [
            loaded_games_cte(f"{name}_games", listed, games),
            validated_lines_cte(f"{name}_lines", f"{name}_games", players),
            inserted_lines_cte(f"{name}_stats", f"{name}_lines", accepted, stats),
        ]
    )


def game_log_cte(
    dated: str = "true", stats: str = "player_game_stats", games: str = "games"
) -> str:
    """``log``: the lines of the games that meet ``dated``, with ``recency`` 1 for each player's latest."""
    return f"""
log AS (
    SELECT game_id, player_id, team_id, CASE WHEN isfinite(minutes) THEN minutes END AS minutes, points,
           game_date, home_team_id, away_team_id,
           CASE WHEN team_id = home_team_id THEN 1 ELSE 0 END AS home_flag,
           CASE WHEN team_id = home_team_id THEN away_team_id ELSE home_team_id END AS opponent_team_id,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) AS recency
    FROM {stats} JOIN {games} USING (game_id) WHERE {dated}
)"""


PREGAME = f"""
pregame AS (
    SELECT *, {TODAY} AS as_of_date,
           (game_date - lag(game_date) OVER history)::INT AS rest_days,
           avg(points) OVER five AS rolling_pts_5, avg(points) OVER ten AS rolling_pts_10,
           stddev_samp(points) OVER ten AS pts_std_10,
           avg(minutes) OVER five AS rolling_min_5, avg(minutes) OVER ten AS rolling_min_10,
           stddev_samp(minutes) OVER ten AS min_std_10,
           (lag(points) OVER history)::DOUBLE AS last_game_pts, lag(minutes) OVER history AS last_game_min,
           (lead(points) OVER history)::DOUBLE AS next_points, lead(game_date) OVER history AS next_game_date
    FROM log
    WINDOW history AS (PARTITION BY player_id ORDER BY game_date, game_id),
           five AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           ten AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
features AS (FROM pregame WHERE rolling_pts_10 IS NOT NULL AND pts_std_10 IS NOT NULL AND rolling_min_10 IS NOT NULL)"""

CURRENT_FORM = """
form AS (
    SELECT player_id, count(*) AS line_count,
           max(game_id) FILTER (recency = 1) AS last_game_id, max(game_date) AS last_game_date,
           max(points::DOUBLE) FILTER (recency = 1) AS last_game_pts,
           max(minutes) FILTER (recency = 1) AS last_game_min,
           avg(points) FILTER (recency <= 5) AS rolling_pts_5, avg(points) FILTER (recency <= 10) AS rolling_pts_10,
           stddev_samp(points) FILTER (recency <= 10) AS pts_std_10,
           avg(minutes) FILTER (recency <= 5) AS rolling_min_5, avg(minutes) FILTER (recency <= 10) AS rolling_min_10,
           stddev_samp(minutes) FILTER (recency <= 10) AS min_std_10
    FROM log GROUP BY player_id
)"""

OUTCOMES = f"""{game_log_cte()},
outcomes AS (
    SELECT p.*, later.game_id AS outcome_game_id, later.points AS outcome_points
    FROM predictions_daily p
    LEFT JOIN log own ON own.game_id = p.game_id AND own.player_id = p.player_id
    LEFT JOIN log later ON later.player_id = own.player_id AND later.recency = own.recency - 1
)"""


def upsert_cte(name: str, stored: str, rows: str) -> str:
    """``name``: the snapshot table ``stored`` after upserting the query ``rows``."""
    return f"""
{name}_batch AS ({rows}),
{name} AS (
    FROM {stored} ANTI JOIN {name}_batch USING (as_of_date, game_id, player_id)
    UNION ALL BY NAME FROM {name}_batch
)"""


def network(rows: str, version: str | None, masked: str = "NULL") -> str:
    """``predicted``: ``rows`` with the ``mu``, ``log_var`` and ``sigma`` of one saved model, or of each."""

    def layer(number: int) -> str:
        return f"""
layer{number} AS (
    SELECT layer{number - 1}.* REPLACE (
        list_transform(units{number}, lambda unit, j: greatest(0, list_dot_product(h, unit) + b{number}[j])) AS h)
    FROM layer{number - 1} JOIN models USING (model_version)
)"""

    return f"""
models AS (
    SELECT *, [[w[j] FOR w IN w1] FOR j IN range(1, len(b1) + 1)] AS units1,
           [[w[j] FOR w IN w2] FOR j IN range(1, len(b2) + 1)] AS units2,
           [[w[j] FOR w IN w3] FOR j IN range(1, len(b3) + 1)] AS units3
    FROM model_bundles WHERE {f"model_version = '{version}'" if version else "true"}
),
layer0 AS (
    SELECT given.*, model_version, len([x FOR x IN inputs IF isfinite(x)]) = len(inputs) AS complete,
           list_transform(feature_names, lambda input_name, i: CASE WHEN input_name = {masked} THEN 0 ELSE
               (coalesce(inputs[list_position({INPUT_NAMES}, input_name)], 0) - scaler_mean[i]) / scaler_scale[i]
           END) AS h
    FROM (SELECT *, [{INPUTS}]::DOUBLE[] AS inputs FROM {rows}) given, models
),{layer(1)},{layer(2)},{layer(3)},
predicted AS (
    SELECT layer3.* EXCLUDE (h, inputs),
           CASE WHEN complete THEN list_dot_product(h, w_mu) + b_mu END AS mu,
           CASE WHEN complete THEN least(greatest(list_dot_product(h, w_log_var) + b_log_var, 0), 6.44) END AS log_var,
           sqrt(exp(log_var)) AS sigma
    FROM layer3 JOIN models USING (model_version)
)"""


def chance(threshold: int | str, mu: str = "mu_pts", sigma: str = "sigma_pts") -> str:
    """The chance of at least ``threshold`` points, by Marsaglia's (2004) series for the normal distribution."""
    z = f"least(greatest(({mu} - ({threshold} - 0.5)) / {sigma}, -8), 8)"
    series = f"list_reduce([(2 * n + 1)::DOUBLE FOR n IN range(120, 0, -1)], lambda s, d: 1 + s * pow({z}, 2) / d)"
    return f"CASE WHEN isfinite({mu} + {sigma}) THEN 0.5 + {z} * {series} * exp(-pow({z}, 2) / 2) / sqrt(2 * pi()) END"


def scored_cte(rows: str) -> str:
    """``scored``: the query ``rows``, which has ``mu_pts`` and ``sigma_pts``, with probabilities and scores."""
    return f"""
scored AS (
    SELECT *, 100 * p20 * 6.7 / sigma_pts AS conf20, 100 * p25 * 6.7 / sigma_pts AS conf25,
           100 * p30 * 6.7 / sigma_pts AS conf30
    FROM (SELECT *, {chance(15)} AS p15, {chance(20)} AS p20, {chance(25)} AS p25, {chance(30)} AS p30 FROM ({rows}))
)"""


def forecast(rows: str, version: str = "v1_hetero_nll") -> str:
    """``scored``: feature ``rows`` with a saved model's full forecast."""
    bounded = "SELECT *, mu AS mu_pts, CASE WHEN complete THEN least(sigma, 25) END AS sigma_pts FROM predicted"
    return f"{network(rows, version)},{scored_cte(bounded)}"


def stored_forecast_cte(rows: str, version: str = "v1_hetero_nll") -> str:
    """``predictions``: the prediction table after scoring feature ``rows`` and upserting them."""
    batch = f"""
        SELECT as_of_date, game_id, player_id, {ROUNDED_FORECAST}, model_version,
               TIMESTAMP '2026-01-03 12:00:00' AS created_ts
        FROM scored"""
    return f"{forecast(rows, version)},{upsert_cte('predictions', 'predictions_daily', batch)}"


def stored_features_cte(stats: str = "player_game_stats", games: str = "games") -> str:
    """``snapshots``: the feature table after building today's snapshot."""
    snapshots = upsert_cte(
        "snapshots", "player_features_daily", f"SELECT {FEATURE_COLUMNS} FROM features"
    )
    return ",".join(
        [game_log_cte(f"game_date <= {TODAY}", stats, games), PREGAME, snapshots]
    )


DAILY_RUN = ",".join(
    [
        HEADERS,
        LINES,
        loaded_tables_cte("recent", LAST_WEEK),
        stored_features_cte("recent_stats", "recent_games"),
        stored_forecast_cte(f"(FROM snapshots WHERE as_of_date = {TODAY})"),
    ]
)
