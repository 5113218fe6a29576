"""The arithmetic that a task applies to its rows: forward pass, loss, gradient and optimizer step."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from formcast.functions.probability import VARIANCE_FLOOR

# The widths of the ReLU layers, and the range of the log-variance (deviations from 1 to about 25 points).
HIDDEN_WIDTHS = (128, 64, 64)
LOG_VAR_RANGE = (0.0, 6.44)

# Adam's decay rates and the term that keeps its divisor positive (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7

_ROWS_PER_MATMUL = 512

Layer = tuple[np.ndarray, np.ndarray]


class Network(NamedTuple):
    """Dense layers of the given ``widths``, ending in two linear outputs: the mean and the log-variance.

    All weights and biases lie in one vector, so that networks can be summed and averaged as such.
    """

    widths: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def of(cls, layers: Sequence[Layer]) -> Network:
        widths = (len(layers[0][0]), *(len(bias) for _, bias in layers))
        return cls(
            widths, np.concatenate([part.ravel() for layer in layers for part in layer])
        )

    @classmethod
    def untrained(
        cls, inputs: int, label_mean: float, label_deviation: float, seed: int
    ) -> Network:
        """Glorot-uniform weights, with outputs that start at the labels' own mean and variance.

        The clamp passes no gradient, so a log-variance that started outside its range might never move.
        """
        random = np.random.default_rng(seed)
        layers = [
            (
                random.uniform(-1, 1, (rows, units)) * np.sqrt(6 / (rows + units)),
                np.zeros(units),
            )
            for rows, units in pairwise((inputs, *HIDDEN_WIDTHS, 2))
        ]
        low, high = LOG_VAR_RANGE
        layers[-1][1][:] = label_mean, np.clip(
            2 * np.log(label_deviation), low + 1, high - 1
        )
        return cls.of(layers)

    def layers(self) -> list[Layer]:
        """Each layer's weights, indexed by input and then unit, and biases, as views of the vector."""
        layers, start = [], 0
        for rows, units in pairwise(self.widths):
            block = self.parameters[start : start + (rows + 1) * units].reshape(
                rows + 1, units
            )
            layers.append((block[:-1], block[-1]))
            start += block.size
        return layers

    def predict(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mean and clamped log-variance for rows of standardised inputs.

        Rows go through in blocks of one size, which fit the processor's cache and round equal rows alike.
        """
        padded = np.zeros(
            (len(inputs) // _ROWS_PER_MATMUL + 1, _ROWS_PER_MATMUL, self.widths[0])
        )
        padded.reshape(-1, self.widths[0])[: len(inputs)] = inputs
        layers = self.layers()
        mu, log_var = np.concatenate(
            [_forward_pass(layers, block)[-1] for block in padded]
        )[: len(inputs)].T
        return mu, np.clip(log_var, *LOG_VAR_RANGE)

    def loss_and_gradient(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """The loss and its gradient, each summed over the rows so that results for separate rows add up."""
        layers = self.layers()
        *fed, outputs = _forward_pass(layers, inputs)
        mu, unclamped = outputs.T
        log_var = np.clip(unclamped, *LOG_VAR_RANGE)

        variance = np.exp(log_var)
        by_mu = (mu - labels) / (variance + VARIANCE_FLOOR)
        by_log_var = 0.5 * (1 - by_mu**2 * variance) * (log_var == unclamped)
        slope = np.column_stack([by_mu, by_log_var])
        gradients = []
        for (weights, _), layer_input in zip(reversed(layers), reversed(fed)):
            gradients.insert(0, (layer_input.T @ slope, slope.sum(axis=0)))
            if layer_input is not inputs:
                slope = slope @ weights.T
                slope *= layer_input > 0
        return (
            float(nll_losses(labels, mu, log_var).sum()),
            Network.of(gradients).parameters,
        )


def _forward_pass(layers: Sequence[Layer], inputs: np.ndarray) -> list[np.ndarray]:
    """What goes into each layer, followed by what comes out of the last."""
    values = [inputs]
    for depth, (weights, bias) in enumerate(layers, start=1):
        output = values[-1] @ weights
        output += bias
        values.append(
            output if depth == len(layers) else np.maximum(output, 0, out=output)
        )
    return values


def nll_losses(labels: np.ndarray, mu: np.ndarray, log_var: np.ndarray) -> np.ndarray:
    """Each row's negative log-likelihood, without its constant term."""
    return 0.5 * (log_var + (labels - mu) ** 2 / (np.exp(log_var) + VARIANCE_FLOOR))


class Adam(NamedTuple):
    """A network in training, with running moments of its gradient."""

    network: Network
    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: float

    @classmethod
    def start(cls, network: Network) -> Adam:
        return cls(
            network,
            np.zeros_like(network.parameters),
            np.zeros_like(network.parameters),
            0.0,
        )

    def step(self, gradient: np.ndarray, learning_rate: float) -> Adam:
        steps = self.steps + 1
        first = ADAM_BETA1 * self.first_moment + (1 - ADAM_BETA1) * gradient
        second = ADAM_BETA2 * self.second_moment + (1 - ADAM_BETA2) * gradient**2
        direction = (
            first
            / (1 - ADAM_BETA1**steps)
            / (np.sqrt(second / (1 - ADAM_BETA2**steps)) + ADAM_EPSILON)
        )
        moved = self.network._replace(
            parameters=self.network.parameters - learning_rate * direction
        )
        return Adam(moved, first, second, steps)

    def to_vector(self) -> np.ndarray:
        """The whole state as one vector, to be averaged or saved."""
        return np.concatenate(
            [
                self.network.parameters,
                self.first_moment,
                self.second_moment,
                [self.steps],
            ]
        )

    def with_vector(self, vector: np.ndarray) -> Adam:
        parameters, first, second = np.split(vector[:-1], 3)
        return Adam(
            self.network._replace(parameters=parameters),
            first,
            second,
            float(vector[-1]),
        )
