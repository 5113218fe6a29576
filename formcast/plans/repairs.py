"""Repair jobs that apply box-score corrections and reprocess quarantined records."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from formcast.model.bundle import ModelStore
from formcast.operators.audits import find_stat_corrections
from formcast.operators.boxscores import (
    LINE_ERRORS,
    LINES_PER_GAME,
    PAYLOAD_ERRORS,
    get_earliest_lines,
    parse_lines,
    summarize_record_validation,
    get_rejected_records,
    validate_lines,
)
from formcast.operators.features import HAS_HISTORY, game_log
from formcast.operators.incremental import (
    compute_affected_features,
    get_surrounding_history,
)
from formcast.operators.keyed import KeyFilter, first_per_key
from formcast.plans.scoring import score_rows
from formcast.schemas import (
    FEATURES,
    GAMES,
    LINE_KEY,
    PLAYERS,
    PREDICTIONS,
    REJECTED_BOXSCORES,
    STATS,
)
from formcast.session import cached, materialize, size_tasks_for_rows
from formcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def apply_corrections(
    boxscores: DataFrame,
    warehouse: Warehouse,
    models: ModelStore,
    version: str,
    run_date: date,
    run_time: datetime,
) -> DataFrame:
    """Upsert points and minutes from the latest box scores, and recompute features and predictions for ``run_date``.

    A correction affects its own line and the player's next ten. Features and predictions are deleted for lines left
    with insufficient history. Stat lines are written last, so a rerun after a failure detects the same corrections.
    Returns the affected lines' keys with an ``is_corrected`` flag.
    """
    bundle = models.load(version)
    stats_table = warehouse.table(STATS)
    key = list(LINE_KEY)
    changes = find_stat_corrections(parse_lines(boxscores), stats_table.read())
    corrections = materialize(
        changes.selectExpr(*key, "struct(feed_points, feed_minutes) AS fix"),
        "corrections",
    )
    corrected = (
        KeyFilter(corrections, "player_id")
        .narrow(stats_table.read())
        .join(corrections, key, "left")
    )
    corrected = corrected.selectExpr(
        *key,
        "team_id",
        "if(fix IS NULL, minutes, fix.feed_minutes) AS minutes",
        "if(fix IS NULL, points, fix.feed_points) AS points",
        "fix IS NOT NULL AS is_new",
    )

    lines = game_log(corrected, warehouse.read(GAMES), through=run_date)
    dated_corrections = corrections.join(warehouse.read(GAMES), "game_id").filter(
        col("game_date") <= run_date
    )
    with cached(get_surrounding_history(lines, dated_corrections)) as history:
        recomputed = (
            compute_affected_features(history)
            .select(*key, *FEATURES.values)
            .join(corrections, key, "full")
        )
        affected = materialize(
            recomputed.withColumn("as_of_date", lit(run_date)), "affected-lines"
        )

    upserts = affected.filter(HAS_HISTORY).select(*FEATURES.columns)
    deletes = affected.filter(f"NOT ({HAS_HISTORY})")
    warehouse.table(FEATURES).upsert(upserts)
    score_rows(warehouse, upserts, bundle, run_time)
    run_date_filter = KeyFilter(deletes, "as_of_date")
    for spec in (FEATURES, PREDICTIONS):
        warehouse.table(spec).delete(deletes, run_date_filter)
    write_result = stats_table.upsert(
        corrected.filter("is_new"), KeyFilter(corrections, "game_id")
    )
    log.info("corrected %d lines and restated %s", write_result.count, run_date)
    return affected.selectExpr(*key, "fix IS NOT NULL AS is_corrected")


def retry_quarantine(warehouse: Warehouse) -> DataFrame:
    """Revalidate quarantined box scores against the current games and players, and load those that now pass.

    Lines are written before their records are removed from quarantine, so an interrupted run loses no data. Records
    that still fail stay quarantined, deduplicated and with their current reason. Returns one row per record: ``seq``,
    ``game_id``, ``first_reason``, ``current_reason``, ``inserted_lines``, ``inserted_points`` and ``inserted_minutes``.
    """
    quarantine_table = warehouse.table(REJECTED_BOXSCORES)
    stats_table = warehouse.table(STATS)
    precedence = array_position(lit([*PAYLOAD_ERRORS, *LINE_ERRORS]), col("reason"))
    rejected = quarantine_table.read(quarantine_table.version()).withColumn(
        "precedence", precedence
    )
    with (
        size_tasks_for_rows(warehouse.spark, rejected.count() * LINES_PER_GAME),
        cached(
            first_per_key(rejected, ["seq"], ["precedence"]).withColumnRenamed(
                "reason", "first_reason"
            )
        ) as records,
        cached(
            validate_lines(records, warehouse.read(GAMES), warehouse.read(PLAYERS))
        ) as validated,
    ):
        valid_lines = validated.filter("record_fault IS NULL")
        existing_lines = KeyFilter(valid_lines, "game_id").narrow(stats_table.read())
        with cached(
            get_earliest_lines(valid_lines).join(
                existing_lines, list(LINE_KEY), "left_anti"
            )
        ) as new_lines:
            report = materialize(
                _build_retry_report(records, validated, new_lines), "retried-records"
            )
            inserted = stats_table.append(new_lines)
        remaining = quarantine_table.replace(get_rejected_records(records, validated))
    log.info(
        "loaded %d lines from the quarantine, where %d records stay",
        inserted.count,
        remaining.count,
    )
    return report


def _build_retry_report(
    records: DataFrame, validated: DataFrame, inserted: DataFrame
) -> DataFrame:
    inserted_totals = inserted.groupBy("seq").agg(
        expr("count(*) AS inserted_lines"),
        expr("sum(points) AS inserted_points"),
        expr("sum(minutes) AS inserted_minutes"),
    )
    validation_results = summarize_record_validation(validated).selectExpr(
        "seq", "reason AS current_reason"
    )
    record_reasons = records.select("seq", "game_id", "first_reason").join(
        validation_results, "seq"
    )
    return record_reasons.join(inserted_totals, "seq", "left").fillna(0)
