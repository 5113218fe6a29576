"""Distributed training with early stopping.

One Spark job per 256-row batch would be dominated by overhead. Instead, each shard runs Adam over its own rows
for an epoch, and the resulting weights and moments are averaged, weighted by row count (federated averaging,
McMahan et al., 2017). With one shard this is standard Adam.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np

from formcast.model.bundle import ModelBundle
from formcast.model.examples import Scaler, TrainValidationData
from formcast.model.network import LOG_VAR_RANGE, Adam, Network, nll_losses
from formcast.model.shards import (
    Rows,
    Shard,
    Shards,
    Sums,
    deal,
    epoch_batches,
    shard_count,
)
from formcast.schemas import INPUTS, LABEL

# The per-epoch median sigma is estimated from a log-variance histogram with this many bins, accurate to 0.02%.
_LOG_VAR_BINS = 8192
_ROWS_PER_GRADIENT = 512


class EmptySplitError(ValueError):
    """Raised when the training or validation split is empty."""


class TrainingSettings(NamedTuple):
    """Training hyperparameters. An epoch counts against ``patience`` unless it lowers the best validation loss by ``min_gain``.

    Weights are averaged after at most about ``shard_rows / batch_size`` steps. Larger tables get more shards rather
    than larger ones, so this interval does not grow with table size. A table of up to ``shard_rows`` rows is one shard.
    """

    learning_rate: float = 0.001
    batch_size: int = 256
    max_epochs: int = 60
    patience: int = 6
    min_gain: float = 1e-4
    seed: int = 0
    shard_rows: int = 16_384


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. ``train_nll`` is the mean loss over its batches, each measured before its update."""

    epoch: int
    train_nll: float
    val_nll: float
    val_mae: float
    median_sigma: float
    improved: bool
    misses: int


class ValidationMetrics(NamedTuple):
    nll: float
    mae: float
    median_sigma: float


class TrainingState(NamedTuple):
    """The results of a training run so far and the state needed to resume it."""

    scaler: Scaler
    optimizer: Adam
    best: Network
    history: tuple[EpochMetrics, ...] = ()

    @property
    def best_epoch(self) -> EpochMetrics:
        return next(epoch for epoch in reversed(self.history) if epoch.improved)

    def best_bundle(self, version: str) -> ModelBundle:
        return ModelBundle(version, self.scaler, self.best)

    def is_finished(self, settings: TrainingSettings) -> bool:
        epochs_without_improvement = self.history[-1].misses if self.history else 0
        return (
            len(self.history) >= settings.max_epochs
            or epochs_without_improvement >= settings.patience
        )

    def after(
        self,
        optimizer: Adam,
        train_nll: float,
        val_metrics: ValidationMetrics,
        min_gain: float,
    ) -> TrainingState:
        """Return the updated training state, given a completed epoch's optimizer state and metrics."""
        epoch = len(self.history) + 1
        if not math.isfinite(train_nll + val_metrics.nll):
            raise FloatingPointError(f"the loss is not finite in epoch {epoch}")
        improved = epoch == 1 or val_metrics.nll < self.best_epoch.val_nll - min_gain
        metrics = EpochMetrics(
            epoch,
            train_nll,
            *val_metrics,
            improved,
            0 if improved else self.history[-1].misses + 1,
        )
        return TrainingState(
            self.scaler,
            optimizer,
            optimizer.network if improved else self.best,
            (*self.history, metrics),
        )


def shard_for_training(
    split: TrainValidationData, settings: TrainingSettings
) -> AbstractContextManager[Shards]:
    if not split.train_rows or not split.validation_rows:
        raise EmptySplitError(
            f"there are {split.train_rows} examples to train on and {split.validation_rows} to validate"
        )
    return deal(split, settings.seed, shard_count(split, settings.shard_rows))


def init_training_state(shards: Shards, seed: int) -> TrainingState:
    """Fit a scaler on the training split only and initialise an untrained network."""
    scaler = Scaler.fit(shards.split.training, (*INPUTS, LABEL))
    # Round for reproducibility: the last digits of a distributed sum depend on task completion order.
    mean, scale = (
        np.array([float(f"{value:.9e}") for value in values])
        for values in (scaler.mean, scaler.scale)
    )
    network = Network.untrained(len(INPUTS), mean[-1], scale[-1], seed)
    return TrainingState(
        Scaler(INPUTS, mean[:-1], scale[:-1]), Adam.start(network), network
    )


def train_epochs(
    shards: Shards, state: TrainingState, settings: TrainingSettings
) -> Iterator[TrainingState]:
    """Train from ``state`` until a stopping criterion is met, yielding the state after each epoch.

    One pass over the shards both validates an epoch's weights and trains the next epoch from them, so an
    epoch takes a single Spark job and does not shuffle any rows.
    """
    if state.is_finished(settings):
        return
    sums = _run_pass(
        shards, state.scaler, state.optimizer, len(state.history) + 1, settings
    )
    while not state.is_finished(settings):
        row_count, total_loss = sums["training"]
        optimizer = state.optimizer.with_vector(sums["optimizer"] / row_count)
        sums = _run_pass(
            shards, state.scaler, optimizer, len(state.history) + 2, settings
        )
        state = state.after(
            optimizer,
            float(total_loss / row_count),
            _validation_metrics(sums),
            settings.min_gain,
        )
        yield state


def train_to_completion(
    shards: Shards, state: TrainingState, settings: TrainingSettings
) -> TrainingState:
    for state in train_epochs(shards, state, settings):
        pass
    return state


def _run_pass(
    shards: Shards,
    scaler: Scaler,
    initial_optimizer: Adam,
    epoch: int,
    settings: TrainingSettings,
) -> Sums:
    def validate_and_train(shard: Shard) -> Sums:
        val_sums = _validation_sums(initial_optimizer.network, scaler, shard.validation)
        if epoch > settings.max_epochs:
            return val_sums
        # Mini-batch gradients are noisy anyway and three times as fast to compute in float32. Weights stay float64.
        inputs = np.float32(scaler.standardise(shard.training.inputs))
        labels = np.float32(shard.training.labels)
        optimizer, total_loss = initial_optimizer, 0.0
        for batch in epoch_batches(
            len(labels), settings.batch_size, settings.seed, epoch, shard.number
        ):
            network = Network(
                initial_optimizer.network.widths,
                np.float32(optimizer.network.parameters),
            )
            loss, gradient = network.loss_and_gradient(inputs[batch], labels[batch])
            optimizer = optimizer.step(
                np.float64(gradient) / len(batch), settings.learning_rate
            )
            total_loss += loss
        return val_sums | {
            "training": [len(labels), total_loss],
            "optimizer": len(labels) * optimizer.to_vector(),
        }

    return shards.total(validate_and_train)


def _validation_sums(network: Network, scaler: Scaler, rows: Rows) -> Sums:
    mu, log_var = network.predict(scaler.standardise(rows.inputs))
    bin_indices = np.rint(np.interp(log_var, LOG_VAR_RANGE, (0, _LOG_VAR_BINS - 1)))
    return {
        "validation": [
            len(mu),
            nll_losses(rows.labels, mu, log_var).sum(),
            np.abs(rows.labels - mu).sum(),
        ],
        "log_var_levels": np.bincount(
            np.nan_to_num(bin_indices).astype(int), minlength=_LOG_VAR_BINS
        ),
    }


def _validation_metrics(sums: Sums) -> ValidationMetrics:
    row_count, total_loss, total_abs_error = sums["validation"].tolist()
    median_bins = np.searchsorted(
        sums["log_var_levels"].cumsum(), [(row_count + 1) // 2, row_count // 2 + 1]
    )
    median_log_vars = np.linspace(*LOG_VAR_RANGE, _LOG_VAR_BINS)[median_bins]
    return ValidationMetrics(
        total_loss / row_count,
        total_abs_error / row_count,
        float(np.exp(median_log_vars / 2).mean()),
    )


class TuningStep(NamedTuple):
    """Mean losses after ``step`` full-batch steps. The loss is None for an empty split."""

    step: int
    train_nll: float | None
    val_nll: float | None


def train_full_batch(
    shards: Shards, bundle: ModelBundle, num_steps: int, learning_rate: float
) -> tuple[Network, list[TuningStep]]:
    """Run Adam using the exact gradient over all training rows, without refitting the bundle's scaler.

    Shards only sum gradients, so the shard count affects nothing but floating-point rounding.
    """
    optimizer = Adam.start(bundle.network)
    history = []
    for step in range(num_steps + 1):
        network = optimizer.network
        sums = _gradient_pass(shards, bundle.scaler, network)
        history.append(
            TuningStep(
                step, _mean_loss(sums, "training"), _mean_loss(sums, "validation")
            )
        )
        if history[-1].train_nll is not None:
            optimizer = optimizer.step(
                sums["gradient"] / sums["training"][0], learning_rate
            )
    return network, history


def _gradient_pass(shards: Shards, scaler: Scaler, network: Network) -> Sums:
    def compute_shard_sums(shard: Shard) -> Sums:
        inputs = scaler.standardise(shard.training.inputs)
        labels = shard.training.labels
        total_loss = 0.0
        total_gradient = np.zeros_like(network.parameters)
        for start in range(0, len(labels), _ROWS_PER_GRADIENT):
            block = slice(start, start + _ROWS_PER_GRADIENT)
            loss, gradient = network.loss_and_gradient(inputs[block], labels[block])
            total_loss += loss
            total_gradient += gradient
        train_sums = {"training": [len(labels), total_loss], "gradient": total_gradient}
        return train_sums | _validation_sums(network, scaler, shard.validation)

    return shards.total(compute_shard_sums)


def _mean_loss(sums: Sums, split_name: str) -> float | None:
    row_count, total_loss, *_ = sums.get(split_name, (0, 0))
    return float(total_loss / row_count) if row_count else None
