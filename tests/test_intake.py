import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from formcast.plans.ingest import backfill
from formcast.schemas import BOXSCORE_FEED, CORRUPT_LINES, GAMES, SCOREBOARD_FEED, STATS
from formcast.sources.landing import Landing
from formcast.streaming.ingest import FEED_HEALTH, stream_boxscores, stream_feed_health
from formcast.streaming.runner import Runner
from formcast.streaming.state import LiveTable
from tests.builders import (
    make_boxscore_record,
    date_at_offset,
    write_players,
    make_scoreboard_record,
    write_landing_records,
    make_boxscore_line,
    collect_sorted_rows,
)

# Synthetic corrupt records: truncated JSON and a type mismatch.
CUT_OFF = '{"seq": 7, "feed_date": "2023-01-01", "game_id": "x", "payl'
MISTYPED = '{"seq": "seven"}'


def write_file(landing, spec, name, records):
    path = Path(landing.folder(spec), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a") as file:
        file.writelines(
            f"{record if isinstance(record, str) else json.dumps(record, default=str)}\n"
            for record in records
        )
    return path


def read_corrupt_records(warehouse):
    return sorted(
        (Path(file).name, text)
        for file, text in collect_sorted_rows(
            warehouse.read(CORRUPT_LINES), "file", "text"
        )
    )


@pytest.fixture
def damaged(landing, warehouse):
    write_players(warehouse, 1, 2)
    write_file(
        landing,
        SCOREBOARD_FEED,
        "headers.json",
        ["<html>", make_scoreboard_record(1, "a")],
    )
    records = [
        make_boxscore_record(1, "a", [make_boxscore_line("a", 1)]),
        CUT_OFF,
        MISTYPED,
        "{}",
        make_boxscore_record(2, "a", [make_boxscore_line("a", 2)]),
    ]
    write_file(landing, BOXSCORE_FEED, "scores.json", records)
    return [
        ("headers.json", "<html>"),
        *sorted(("scores.json", text) for text in (CUT_OFF, MISTYPED, "{}")),
    ]


def test_backfill_quarantines_corrupt_records_once_and_loads_valid_records(
    landing, warehouse, damaged
):
    for expected_inserted in (2, 0):
        assert (
            backfill(
                landing, warehouse, date_at_offset(0), date_at_offset(0)
            ).lines.inserted
            == expected_inserted
        )
        assert read_corrupt_records(warehouse) == damaged


def test_restarted_streams_quarantine_corrupt_records_and_load_valid_records(
    landing, warehouse, tmp_path, damaged
):
    for stream in (stream_feed_health, stream_boxscores, stream_feed_health):
        stream(
            Runner(landing, str(tmp_path / stream.__name__)), warehouse
        ).awaitTermination()
        write_landing_records(
            landing, BOXSCORE_FEED, [make_boxscore_record(3, "a", None)]
        )
    assert read_corrupt_records(warehouse) == damaged
    assert collect_sorted_rows(warehouse.read(STATS), "player_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        LiveTable(warehouse, FEED_HEALTH).read(), "record_count", "readable"
    ) == [(3, 2)]


def test_missing_feed_is_empty_but_missing_landing_root_raises(
    spark, landing, warehouse
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        backfill(
            Landing(spark, f"{landing.root}-mistyped"),
            warehouse,
            date_at_offset(0),
            date_at_offset(0),
        )
    write_landing_records(landing, SCOREBOARD_FEED, [make_scoreboard_record(1, "a", 5)])
    assert backfill(landing, warehouse, date_at_offset(0), date_at_offset(1)) == (
        (0, 0, 0),
        (0, 0, 0),
    )
    assert backfill(landing, warehouse, date_at_offset(5), date_at_offset(5)) == (
        (1, 1, 0),
        (0, 0, 0),
    )
    assert collect_sorted_rows(warehouse.read(GAMES), "game_id") == [("a",)]


@pytest.mark.parametrize("folder", [".", "feed_date=2020-01-01"])
def test_incremental_load_skips_unchanged_files_of_unrelated_games(
    landing, warehouse, folder
):
    write_players(warehouse, 1, 2, 3, 4)
    write_landing_records(
        landing,
        SCOREBOARD_FEED,
        [make_scoreboard_record(1, "a", 0), make_scoreboard_record(2, "b", 9)],
    )
    unrelated_file = write_file(
        landing,
        BOXSCORE_FEED,
        f"{folder}/a.json",
        [make_boxscore_record(1, "a", [make_boxscore_line("a", 4)])],
    )
    write_file(
        landing,
        BOXSCORE_FEED,
        f"{folder}/long ago [1] 5%.json",
        [make_boxscore_record(2, "b", [make_boxscore_line("b", 1)], on=-900)],
    )
    write_file(
        landing,
        BOXSCORE_FEED,
        f"{folder}/growing.json",
        [make_boxscore_record(3, "a", [])],
    )
    backfill(landing, warehouse, date_at_offset(0), date_at_offset(0))

    # A file with the same name and size is treated as unchanged, so this record would load only if the file were reread.
    unrelated_file.write_text(
        json.dumps(
            make_boxscore_record(1, "b", [make_boxscore_line("b", 4)]), default=str
        )
        + "\n"
    )
    write_file(
        landing,
        BOXSCORE_FEED,
        f"{folder}/growing.json",
        [make_boxscore_record(4, "b", [make_boxscore_line("b", 2)])],
    )
    write_file(
        landing,
        BOXSCORE_FEED,
        f"{folder}/new.json",
        [make_boxscore_record(5, "b", [make_boxscore_line("b", 3)])],
    )
    backfill(landing, warehouse, date_at_offset(9), date_at_offset(9))
    assert collect_sorted_rows(warehouse.read(STATS), "game_id", "player_id") == [
        ("a", 4),
        ("b", 1),
        ("b", 2),
        ("b", 3),
    ]
