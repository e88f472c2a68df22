"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Inputs and targets are vocabulary unit IDs. P(unit) = P(class) * P(unit | class), so each step needs
two small softmaxes instead of one over all units. Hidden state arrays have one column per sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import offsets_to_group_ids, sizes_to_offsets, run_offsets

MAX_LANES = 512
MIN_UPDATES = 200
SCORING_WINDOW_UNITS = 8192
# Hidden states lie in [-1, 1], so clipping the output weights keeps exp() within float32 range.
MAX_LOGIT_SHIFT = 48


class Layers(NamedTuple):
    """Views of a flat parameter vector. The last column of an output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_unit: np.ndarray


class _StepState(NamedTuple):
    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    admitted: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class GRUNetwork:
    """A GRU whose output class `c` covers the units in `[class_units[c], class_units[c + 1])`.

    In a stream of units, `end_unit` terminates each document and is the first input of the next.
    """

    hidden: int
    class_units: np.ndarray
    end_unit: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, mass: np.ndarray, end_unit: int, hidden: int, classes: int
    ) -> GRUNetwork:
        """Initialize a network that predicts units in proportion to `mass` (sorted descending)."""
        roots = np.sqrt(mass)
        class_units = run_offsets(
            ((np.cumsum(roots) - roots) / roots.sum() * classes).astype(int)
        )
        shapes = _parameter_shapes(hidden, class_units)
        network = cls(
            hidden, class_units, end_unit, np.zeros(sum(map(math.prod, shapes)), "f4")
        )

        layers = network.layers(network.parameters)
        rng = np.random.default_rng(0)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        for weights in (layers.from_input, layers.from_state):
            weights[:] = rng.normal(0, hidden**-0.5, weights.shape)
        # Initialize the update gate biases for time scales from one to about 50 tokens.
        layers.gate_bias[:hidden, 0] = np.linspace(-1, 4, hidden)
        class_mass = np.add.reduceat(mass, class_units[:-1])
        layers.to_class[:, -1] = np.log(class_mass / mass.sum())
        layers.to_unit[:, -1] = np.log(
            mass / class_mass[offsets_to_group_ids(class_units)]
        )
        return network

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat parameter or gradient vector into per-layer views."""
        shapes = _parameter_shapes(self.hidden, self.class_units)
        parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_probabilities(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each unit's natural log probability given the preceding units of its document."""
        layers = self.layers(self.parameters)
        log_probs = np.empty(len(units), self.parameters.dtype)
        for positions, states in self._windows(layers, units, lengths):
            log_probs[positions] = self._predict(layers, states, units[positions])
        return log_probs

    def trained_on(
        self, units: np.ndarray, window: int, learning_rate: float
    ) -> GRUNetwork:
        """Return a copy trained for one epoch with Adam, batching `units` into parallel sequences.

        Uses truncated BPTT: hidden states carry across windows, but gradients do not.
        """
        batch_size = min(max(len(units) // (window * MIN_UPDATES), 1), MAX_LANES)
        shape = (batch_size, math.ceil(len(units) / batch_size))
        inputs = np.resize(np.roll(units, 1), shape).T
        targets = np.resize(units, shape).T

        network = replace(self, parameters=self.parameters.copy())
        state = np.zeros((self.hidden, batch_size), self.parameters.dtype)
        moment1 = np.zeros_like(self.parameters)
        moment2 = np.zeros_like(self.parameters)
        # Smaller batches have noisier gradients, so reduce the learning rate.
        learning_rate *= (batch_size / MAX_LANES) ** 0.125
        outputs = network.layers(network.parameters)[-2:]
        limit = MAX_LOGIT_SHIFT / self.hidden
        for step, start in enumerate(range(0, len(inputs), window), 1):
            timesteps = slice(start, start + window)
            gradient, state = network.gradient(
                inputs[timesteps], targets[timesteps], state
            )
            bias_correction = math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            step_size = learning_rate * (1 - start / len(inputs)) * bias_correction
            network.parameters[:] -= step_size * _adam_direction(
                gradient, moment1, moment2
            )
            for weights in outputs:
                np.clip(weights[:, :-1], -limit, limit, out=weights[:, :-1])
        return network

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state."""
        layers = self.layers(self.parameters)
        hidden = self.hidden
        state_masks = (inputs != self.end_unit).astype(state.dtype)
        cell = _GRUCell(layers)
        features = np.ones((*inputs.shape, hidden + 1), state.dtype)
        steps = []
        for units, mask, step_features in zip(inputs, state_masks, features):
            steps.append(cell.advance(units, state * mask))
            state = steps[-1].after
            step_features[:, :-1] = state.T

        flat_grads = np.zeros_like(self.parameters)
        grads = self.layers(flat_grads)
        d_states = self._output_gradient(
            layers, features.reshape(-1, hidden + 1), targets, grads
        )
        d_states = d_states.reshape(features.shape)[:, :, :-1]

        d_inputs = np.empty((hidden, *inputs.shape), state.dtype)
        d_state = np.zeros_like(state)
        d_preact = np.empty((3 * hidden, state.shape[1]), state.dtype)
        d_update, d_reset, d_candidate = np.split(d_preact, 3)
        batch_ones = np.ones((state.shape[1], 1), state.dtype)
        for t, step in reversed(list(enumerate(steps))):
            update = step.gates[:hidden]
            reset = step.gates[hidden:]
            d_state += d_states[t].T
            d_carry = d_state * update
            d_state -= d_carry
            np.multiply(d_state, step.after - step.candidate, out=d_update)
            np.multiply(d_state, 1 - step.candidate * step.candidate, out=d_candidate)
            d_state_proj = d_candidate * reset
            np.multiply(d_candidate - d_state_proj, step.admitted, out=d_reset)
            grads.from_input[:] += d_preact @ step.inputs
            grads.gate_bias[:] += d_preact @ batch_ones
            d_inputs[:, t] = layers.from_input.T @ d_preact
            d_candidate[:] = d_state_proj
            grads.from_state[:] += d_preact @ step.before.T
            d_state = layers.from_state.T @ d_preact
            d_state += d_carry
            d_state *= state_masks[t]

        input_ids = inputs.ravel().astype(np.intp)
        for dim, values in enumerate(d_inputs):
            grads.embedding[:, dim] = np.bincount(
                input_ids, values.ravel(), len(grads.embedding)
            )
        return flat_grads, state

    def _windows(
        self, layers: Layers, units: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run all documents as one batch, yielding chunks of stream positions and hidden states."""
        cell, inputs = _GRUCell(layers), np.roll(units, 1)
        doc_starts = sizes_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((self.hidden, len(lengths)), self.parameters.dtype)
        positions, states, num_buffered = [], [], 0
        for t, batch_size in enumerate(batch_sizes.tolist()):
            positions.append(doc_starts[:batch_size] + t)
            state = cell.advance(inputs[positions[-1]], state[:, :batch_size]).after
            states.append(state)
            num_buffered += batch_size
            if num_buffered >= SCORING_WINDOW_UNITS or t == len(batch_sizes) - 1:
                yield np.concatenate(positions), np.hstack(states)
                positions, states, num_buffered = [], [], 0

    def _predict(
        self, layers: Layers, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target given the preceding hidden state."""
        order, classes, groups = self._by_class(targets)
        features = np.ones((len(order), self.hidden + 1), states.dtype)
        features[:, :-1] = states.T
        features = features.take(order, axis=0)
        log_probs = _log_softmax(layers.to_class, features, classes)
        for rows, members, labels in groups:
            log_probs[rows] += _log_softmax(
                layers.to_unit[members], features[rows], labels
            )
        return log_probs.take(_invert_permutation(order))

    def _output_gradient(
        self, layers: Layers, features: np.ndarray, targets: np.ndarray, grads: Layers
    ) -> np.ndarray:
        """Write both output layers' gradients to `grads` and return the gradient of `features`."""
        order, classes, groups = self._by_class(targets.ravel())
        features = features.take(order, axis=0)
        grads.to_class[:], d_features = _softmax_gradients(
            layers.to_class, features, classes
        )
        for rows, members, labels in groups:
            weights = layers.to_unit[members]
            grads.to_unit[members], d_in_class = _softmax_gradients(
                weights, features[rows], labels
            )
            d_features[rows] += d_in_class
        return d_features.take(_invert_permutation(order), axis=0)

    def _by_class(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Group targets by class, returning the sort order, the sorted class IDs and the groups.

        Groups are (row slice, unit slice, within-class labels). Single-unit classes are omitted.
        """
        classes = offsets_to_group_ids(self.class_units).astype(np.uint16).take(targets)
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order).astype(np.intp)
        labels = targets.take(order) - self.class_units.take(classes)
        bounds = pairwise(
            np.searchsorted(classes, np.arange(len(self.class_units))).tolist()
        )
        groups = [
            (slice(start, end), slice(unit_lo, unit_hi), labels[start:end])
            for (start, end), (unit_lo, unit_hi) in zip(
                bounds, pairwise(self.class_units.tolist())
            )
            if end > start and unit_hi - unit_lo > 1
        ]
        return order, classes, groups


class _GRUCell:
    """A single GRU step. Gate parameters are halved, since sigmoid(x) = (tanh(x / 2) + 1) / 2."""

    def __init__(self, layers: Layers) -> None:
        scale = np.repeat(np.float32([0.5, 0.5, 1]), layers.embedding.shape[1])[:, None]
        self._embedding = layers.embedding
        self._from_input, self._bias, self._from_state = (
            scale * param for param in layers[1:4]
        )

    def advance(self, units: np.ndarray, state: np.ndarray) -> _StepState:
        hidden = len(state)
        inputs = self._embedding.take(units, axis=0)
        x_proj = self._from_input @ inputs.T
        h_proj = self._from_state @ state
        x_proj += self._bias
        gates = x_proj[: 2 * hidden]
        candidate = x_proj[2 * hidden :]
        h_gated = h_proj[2 * hidden :]
        gates += h_proj[: 2 * hidden]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        h_gated *= gates[hidden:]
        candidate += h_gated
        np.tanh(candidate, out=candidate)
        next_state = np.subtract(state, candidate, out=h_proj[:hidden])
        next_state *= gates[:hidden]
        next_state += candidate
        return _StepState(inputs, state, gates, h_gated, candidate, next_state)


def _parameter_shapes(hidden: int, class_units: np.ndarray) -> list[tuple[int, int]]:
    num_units = int(class_units[-1])
    num_classes = len(class_units) - 1
    gate_size = 3 * hidden
    gru_shapes = [
        (num_units, hidden),
        (gate_size, hidden),
        (gate_size, 1),
        (gate_size, hidden),
    ]
    return [*gru_shapes, (num_classes, hidden + 1), (num_units, hidden + 1)]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _softmax_terms(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exponentiated logits, their normalizers and the flat indices of the labels."""
    exp_logits = weights @ features.T
    np.exp(exp_logits, out=exp_logits)
    normalizers = np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
    return exp_logits, normalizers, labels * len(labels) + np.arange(len(labels))


def _log_softmax(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    exp_logits, normalizers, label_indices = _softmax_terms(weights, features, labels)
    return np.log(exp_logits.take(label_indices)) - np.log(normalizers)


def _softmax_gradients(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    d_logits, normalizers, label_indices = _softmax_terms(weights, features, labels)
    d_logits *= 1 / normalizers
    d_logits.ravel()[label_indices] -= 1
    return d_logits @ features, d_logits.T @ weights


def _adam_direction(
    gradient: np.ndarray, moment1: np.ndarray, moment2: np.ndarray
) -> np.ndarray:
    """Return the Adam direction, updating the moments (10x and 100x the averages) in place."""
    moment1 *= 0.9
    moment1 += gradient
    moment2 *= 0.99
    moment2 += np.square(gradient, out=gradient)
    denominator = np.sqrt(moment2, out=gradient)
    # A large epsilon damps updates to parameters that few tokens contribute to.
    denominator += 10
    return np.divide(moment1, denominator, out=denominator)
