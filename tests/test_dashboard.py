from pathlib import Path

import pytest
from pyspark.errors import ParseException

from formcast.cli import main
from formcast.operators.rankings import confidence_sort_order, build_leaderboard
from formcast.plans.dashboard import (
    GAME_CHOICES,
    RISK_CLASSES,
    TOP_PICKS,
    DashboardExport,
    query_warehouse,
)
from formcast.schemas import PLAYERS, PREDICTIONS, WAREHOUSE_TABLES
from tests.builders import (
    date_at_offset,
    write_players,
    create_table_df,
    make_keyed_row,
    collect_sorted_rows,
    write_table,
)

DASHBOARD_SQL = f"""
WITH today AS (SELECT * FROM predictions_daily WHERE as_of_date = DATE '{date_at_offset(1)}')
SELECT as_of_date, game_id, player_id, player_name, mu_pts, sigma_pts, p15, p20, p25, p30, conf20, conf25, conf30,
       model_version
FROM today LEFT JOIN players USING (player_id) ORDER BY conf20 DESC;
"""


def make_prediction_row(day_offset, player_id, conf20, sigma=6.0):
    return make_keyed_row(
        day_offset, "001", player_id, conf20=conf20, p20=conf20 / 100, sigma_pts=sigma
    )


def test_sql_reflects_upserts_and_excludes_replaced_rows(spark, warehouse):
    write_players(warehouse, 1, 2)
    write_table(
        warehouse,
        PREDICTIONS,
        [
            make_prediction_row(0, 1, 99.0),
            make_prediction_row(1, 1, 30.0),
            make_prediction_row(1, 2, 20.0),
        ],
    )
    assert [
        row.player_id for row in query_warehouse(warehouse, DASHBOARD_SQL).collect()
    ] == [1, 2]
    warehouse.table(PREDICTIONS).upsert(
        create_table_df(
            spark,
            PREDICTIONS,
            [make_prediction_row(1, 1, 5.0), make_prediction_row(1, 3, 10.0)],
        )
    )
    expected_df = build_leaderboard(
        warehouse.read(PREDICTIONS), warehouse.read(PLAYERS), date_at_offset(1)
    ).orderBy(*confidence_sort_order())
    assert query_warehouse(warehouse, DASHBOARD_SQL).collect() == expected_df.collect()
    assert [row.player_id for row in expected_df.collect()] == [2, 3, 1]


def test_sql_resolves_all_table_names_and_rejects_non_query_statements(
    warehouse, tmp_path, capsys
):
    table_names = [
        *(spec.name for spec in WAREHOUSE_TABLES),
        "v_player_features_latest",
    ]
    total_count_sql = " + ".join(
        f"(SELECT count(*) FROM {name})" for name in table_names
    )
    main(
        [
            "sql",
            f"SELECT {total_count_sql} + 4711 AS answer -- all are empty",
            "--warehouse",
            warehouse.root,
        ]
    )
    assert "4711" in capsys.readouterr().out
    for statement in (
        "DROP VIEW games",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT 1",
    ):
        with pytest.raises(ParseException):
            query_warehouse(warehouse, statement)


def test_rerun_overwrites_exports_for_same_date(spark, warehouse, tmp_path):
    write_table(warehouse, PLAYERS, [(1, ' "Ann",\nÖ '), (2, "")])
    write_table(
        warehouse,
        PREDICTIONS,
        [
            make_prediction_row(0, 9, 99.0),
            make_prediction_row(1, 1, 30.0, 9.0),
            make_prediction_row(1, 2, 20.0, 5.0),
        ],
    )
    export = DashboardExport(spark, str(tmp_path / "exports"), date_at_offset(1))
    for thresholds, expected_classes in [
        ((5, 8), ["avoid", "lock"]),
        ((2, 9), ["warning", "warning"]),
    ]:
        export.write(warehouse, *thresholds)
        assert [
            row[1]
            for row in collect_sorted_rows(
                export.read(RISK_CLASSES), "player_id", "risk_class"
            )
        ] == expected_classes
    assert collect_sorted_rows(export.read(TOP_PICKS), "pick_rank", "player_name") == [
        (1, ' "Ann",\nÖ '),
        (2, ""),
    ]
    assert collect_sorted_rows(
        export.read(GAME_CHOICES), "likeliest_player_id", "safest_player_id"
    ) == [(1, 2)]


def test_date_without_predictions_exports_headers_only(warehouse, tmp_path, capsys):
    threshold_args = ["--low-cut", "5", "--high-cut", "8"]
    main(
        [
            "export-dashboard",
            "--warehouse",
            warehouse.root,
            *threshold_args,
            "--exports",
            str(tmp_path / "exports"),
        ]
    )
    export_dir = Path(capsys.readouterr().out.strip())
    for spec in (RISK_CLASSES, TOP_PICKS, GAME_CHOICES):
        assert [
            file.read_text() for file in (export_dir / spec.name).glob("*.csv")
        ] == [",".join(spec.columns) + "\n"]
