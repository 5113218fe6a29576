"""Compare queries with their reference SQL on empty tables and on extreme values, nulls and unusual strings in non-key columns."""

import json
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formcast.operators.timeline import MIN_SEGMENT_ROWS_SETTING
from formcast.queries import features, ingest, scoring, streams
from formcast.schemas import (
    BOXSCORE_FEED,
    BUNDLES,
    EXAMPLES,
    PLAYER_FEED,
    SCOREBOARD_FEED,
    TEAM_FEED,
    WAREHOUSE_TABLES,
)
from tests.builders import INF, NAN
from tests.comparison import assert_same_rows, run_sql, collect_query_params

SPECS = (
    *WAREHOUSE_TABLES,
    TEAM_FEED,
    PLAYER_FEED,
    SCOREBOARD_FEED,
    BOXSCORE_FEED,
    EXAMPLES,
)
QUERIES = [
    *collect_query_params(
        ingest, only=["refresh_rosters", "backfill_games", "parse_boxscores"]
    ),
    *collect_query_params(
        features,
        only=[
            "build_features",
            "player_form_daily",
            "snapshot_changes",
            "feature_drift",
        ],
    ),
    *collect_query_params(
        scoring, only=["rescore_history", "score_upcoming_games", "threshold_ladder"]
    ),
    *collect_query_params(streams, only=["stream_features"]),
]

# Synthetic values used to corrupt the test data.
EDGE_CASE_VALUES = {
    pa.float64(): [NAN, INF, -INF, -0.0, 0.0, 1.0, 25.0, -5.0, 1e-30, 1e4],
    pa.int32(): [2**31 - 1, -(2**31)],
    pa.date32(): [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1969, 12, 31),
        date(9999, 12, 31),
    ],
    pa.string(): [
        "",
        " ",
        "\r\n",
        '"',
        "\\",
        '\\"',
        ",",
        "NULL",
        "2025-02-30",
        "\x00",
        "é",
        "x" * 40_000,
    ],
}
EDGE_CASE_JSON_VALUES = [
    None,
    True,
    1.5,
    7.0,
    "7",
    [1],
    {"a": 1},
    2**31,
    2**63,
    -3,
    1e20,
    "1e3:6e1",
    " .5 ",
]
NON_NULL_COLUMNS = ("seq", "fetched_ts", "feed_date", "game_id")


def corrupt_payload(payload, rng):
    try:
        lines = [dict(line) for line in json.loads(payload)]
    except (TypeError, ValueError):
        return payload
    for line in lines:
        line.update(
            {
                name: rng.choice(EDGE_CASE_JSON_VALUES)
                for name in line
                if rng.random() < 0.02
            }
        )
    extra_elements = [rng.choice(EDGE_CASE_JSON_VALUES)] if rng.random() < 0.05 else []
    return json.dumps(lines + extra_elements) + rng.choice(
        [""] * 20 + ["\n", " x", "[]"]
    )


def spoil(table, spec):
    rows = table.to_pylist()
    corruption_rate = 0.01 if spec is EXAMPLES else 0.05
    for i, row in enumerate(rows):
        rng = random.Random(row.get("seq", i))
        for field in table.schema:
            is_nullable = field.name not in (*spec.required, *NON_NULL_COLUMNS)
            choices = EDGE_CASE_VALUES.get(field.type, []) + [None] * 3 * is_nullable
            if (
                field.name not in spec.key
                and choices
                and rng.random() < corruption_rate
            ):
                row[field.name] = rng.choice(choices)
        if spec is BOXSCORE_FEED:
            row["payload"] = corrupt_payload(row["payload"], rng)
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture(
    scope="module",
    params=[spoil, lambda table, spec: table.slice(0, 0)],
    ids=["spoilt", "empty"],
)
def odd_data(request, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for spec in (*SPECS, BUNDLES):
        table = pq.read_table(f"{small_data}/{spec.name}.parquet")
        pq.write_table(
            table if spec is BUNDLES else request.param(table, spec),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(("query", "statement"), QUERIES)
def test_query_matches_reference_sql(spark, odd_data, configure, query, statement):
    configure(
        {MIN_SEGMENT_ROWS_SETTING: 64, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    assert_same_rows(query(spark, odd_data), run_sql(statement, odd_data))
