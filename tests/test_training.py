import math
import statistics
from datetime import date

import numpy as np
import pytest
from formcast.model.examples import split_by_time
from formcast.model.network import Adam
from formcast.model.training import (
    TrainingState,
    TrainingSettings,
    ValidationMetrics,
    shard_for_training,
    init_training_state,
    train_epochs,
    train_to_completion,
)
from formcast.schemas import EXAMPLES, INPUTS
from tests.builders import date_at_offset, examples, create_table_df, make_random_bundle

KEY_COLUMNS = EXAMPLES.key
EXAMPLE_ROWS = examples(1500)
TRAINING_ROWS = [
    row for row in EXAMPLE_ROWS if row["next_game_date"] < date_at_offset(40)
]
FAST_TRAINING_SETTINGS = TrainingSettings(max_epochs=4, batch_size=64, shard_rows=600)


@pytest.fixture
def table(spark):
    return create_table_df(spark, EXAMPLES, EXAMPLE_ROWS)


def to_training_arrays(rows, scaler):
    inputs = np.array([[row[name] for name in scaler.names] for row in rows])
    return (inputs - scaler.mean) / scaler.scale, np.array(
        [row["next_points"] for row in rows]
    )


def test_early_stopping_after_six_epochs_below_min_gain():
    bundle = make_random_bundle("any")
    settings = TrainingSettings()
    state = TrainingState(bundle.scaler, Adam.start(bundle.network), bundle.network)
    val_losses = iter([3, 2.5, *[2.49995] * 20])
    while not state.is_finished(settings):
        optimizer = Adam.start(
            make_random_bundle("any", seed=len(state.history) + 1).network
        )
        state = state.after(
            optimizer,
            1.0,
            ValidationMetrics(next(val_losses), 1.0, 1.0),
            settings.min_gain,
        )
    assert [epoch.misses for epoch in state.history] == [0, 0, 1, 2, 3, 4, 5, 6]
    assert state.best_epoch.epoch == 2
    assert np.array_equal(
        state.best.parameters, make_random_bundle("any", seed=2).network.parameters
    )


def test_multi_shard_loss_is_within_tolerance_of_single_shard_adam(spark):
    split = split_by_time(
        create_table_df(spark, EXAMPLES, examples(40_000)), KEY_COLUMNS
    )
    loss_by_shard_count = {}
    for shard_rows in (32_000, 1000):
        settings = TrainingSettings(
            batch_size=16, max_epochs=25, patience=3, shard_rows=shard_rows
        )
        with shard_for_training(split, settings) as shards:
            loss_by_shard_count[shards.count] = train_to_completion(
                shards, init_training_state(shards, 0), settings
            ).best_epoch.val_nll
    assert loss_by_shard_count[32] < loss_by_shard_count[1] + 0.02


def test_shard_aggregation_gives_identical_weights_across_partition_counts(
    table, configure
):
    settings = FAST_TRAINING_SETTINGS._replace(shard_rows=9, max_epochs=1)
    weights = []
    for num_partitions in (2, 5):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        with shard_for_training(split_by_time(table, KEY_COLUMNS), settings) as shards:
            weights.append(
                train_to_completion(
                    shards, init_training_state(shards, 0), settings
                ).best.parameters
            )
    assert np.array_equal(*weights)


def test_unpersisting_shards_does_not_change_training_history(table):
    with shard_for_training(
        split_by_time(table, KEY_COLUMNS), FAST_TRAINING_SETTINGS
    ) as shards:
        initial_state = init_training_state(shards, FAST_TRAINING_SETTINGS.seed)
        baseline_state = train_to_completion(
            shards, initial_state, FAST_TRAINING_SETTINGS
        )
        for recomputed_state in train_epochs(
            shards, initial_state, FAST_TRAINING_SETTINGS
        ):
            shards.rows.unpersist(blocking=True)
    assert recomputed_state.history == baseline_state.history
