"""Vectorised logistic context mixing over *events*, each consisting of a byte and its context.

A byte is modelled as eight binary decisions. For each bit, every predictor has two counts: how often
its context was followed by the observed bit, and how often by the opposite bit. A gate selects the
weights used to sum their log-ratios, and an adaptive probability map (APM) refines the sum. The
result is antisymmetric in the two counts, so the probabilities of the two outcomes sum to one.
"""

from __future__ import annotations

from typing import NamedTuple, TypeVar

import numpy as np

from cartwheel.llm.arrays import logistic

HISTORY_BYTES = 4
# Number of leading bytes in a word whose history overlaps the previous word.
HEAD_BYTES = HISTORY_BYTES - 1
MAX_DEPTH = 15

# Prime number of hash slots. Each counter takes four bytes, regardless of corpus size.
CONTEXT_SLOTS = 8_388_593
TABLE_SIZE = CONTEXT_SLOTS + 512

_NUM_PREDICTORS = HISTORY_BYTES + 2
_CONFIDENCE_LEVELS = 12
NUM_GATES = (HEAD_BYTES + 1) * _CONFIDENCE_LEVELS * 2
_NUM_KNOTS = 16
PARAMETERS_PER_GATE = _NUM_PREDICTORS + _NUM_KNOTS

_PRIOR_COUNT = np.float32(0.4)
_LEARNING_RATE = 0.08
_NUM_UPDATES = 256
_EVENT_BATCH_SIZE = 2048

Numbers = TypeVar("Numbers")


class Events(NamedTuple):
    """A batch of bytes, each with its ``history`` (previous four bytes) and ``depth`` (position in the word).

    ``word_counts[:, n]`` counts how often the full word prefix was followed by the byte's first n bits.
    """

    history: np.ndarray
    depth: np.ndarray
    byte: np.ndarray
    word_counts: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Events:
        """Select the events at the given rows."""
        return Events(*(column[rows] for column in self))


def context_slots(history: Numbers, depth: Numbers) -> list[Numbers]:
    """Return the counter table offset of each hashed context: orders 1 to 4, and order 2 combined with depth.

    Accepts Spark columns (for counting) or NumPy arrays (for prediction).
    """
    contexts = [history % 256**order for order in range(1, HISTORY_BYTES + 1)]
    contexts.append(history % 256**2 * (MAX_DEPTH + 1) + depth)
    return [
        (context * 8 + n) % CONTEXT_SLOTS * 5_184_443 % CONTEXT_SLOTS
        for n, context in enumerate(contexts)
    ]


def subtree_counts(
    contexts: np.ndarray, byte_values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute ``word_counts``. The input must contain all events of each context, sorted by context and byte."""
    totals = np.empty((len(byte_values), 9), np.float32)
    for num_bits in range(9):
        prefixes = byte_values >> (8 - num_bits)
        starts = np.flatnonzero(
            np.append(
                True, (contexts[1:] != contexts[:-1]) | (prefixes[1:] != prefixes[:-1])
            )
        )
        totals[:, num_bits] = np.repeat(
            np.add.reduceat(counts, starts), np.diff(starts, append=len(byte_values))
        )
    return totals


class Mixer:
    """Gated logistic mixer. Each gate stores the predictor weights, followed by the APM correction at each knot."""

    def __init__(
        self, counters: np.ndarray, parameters: np.ndarray | None = None
    ) -> None:
        self._counters = counters
        defaults = [0.0, 0.0, 0.2, 0.4, 0.1, 0.5] + [0.0] * _NUM_KNOTS
        self.parameters = (
            np.tile(np.float32(defaults), (NUM_GATES, 1))
            if parameters is None
            else parameters
        )

    def bits(self, events: Events) -> np.ndarray:
        """Return the negative log-likelihood of each byte, in bits."""
        losses = np.empty(len(events.byte))
        for start in range(0, len(losses), _EVENT_BATCH_SIZE):
            rows = slice(start, start + _EVENT_BATCH_SIZE)
            log_odds = self._predict(*self._inputs(events.take(rows), own_count=0))[0]
            losses[rows] = np.logaddexp(0, -log_odds).sum(
                axis=1, dtype=np.float64
            ) / np.log(2)
        return losses

    def learn(self, events: Events, counts: np.ndarray) -> np.ndarray:
        """Train for one epoch with mini-batch AdaGrad and return the number of bits seen per gate.

        The counters already include the training events, so predictions use leave-one-out counts.
        """
        indices = np.random.default_rng(0).permutation(np.flatnonzero(counts))
        gate_counts = np.zeros(NUM_GATES)
        grad_sq_sum = np.full(self.parameters.shape, 1.0)
        for rows in np.array_split(
            indices,
            max(
                min(_NUM_UPDATES, len(indices) // 8),
                len(indices) // _EVENT_BATCH_SIZE + 1,
            ),
        ):
            inputs, gates = self._inputs(events.take(rows), own_count=1)
            log_odds, sign, knots, upper_weight = self._predict(inputs, gates)
            error = logistic(-log_odds) * counts[rows, None]
            param_indices = np.dstack(
                [
                    gates[..., None] * PARAMETERS_PER_GATE + np.arange(_NUM_PREDICTORS),
                    knots,
                    knots + 1,
                ]
            )
            grad_terms = (
                np.dstack([inputs, sign * (1 - upper_weight), sign * upper_weight])
                * error[..., None]
            )
            gradient = np.bincount(
                param_indices.ravel(), grad_terms.ravel(), self.parameters.size
            ).reshape(grad_sq_sum.shape)
            grad_sq_sum += gradient**2
            self.parameters += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
            gate_counts += np.bincount(
                gates.ravel(), np.repeat(counts[rows], 8), NUM_GATES
            )
        return gate_counts

    def _inputs(self, events: Events, own_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each bit's predictor log-odds and its gate, selected by depth and the best predictor's confidence."""
        paths = (events.byte[:, None] + 256) >> np.arange(7, -1, -1)
        slots = np.stack(context_slots(events.history, events.depth), axis=1)[
            :, None, :
        ]
        hits = np.dstack(
            [self._counters[slots + paths[..., None]], events.word_counts[:, 1:]]
        )
        misses = np.dstack(
            [
                self._counters[slots + (paths ^ 1)[..., None]],
                -np.diff(events.word_counts),
            ]
        )
        hits = np.maximum(hits - own_count, 0)

        in_head = (events.depth < HEAD_BYTES)[:, None]
        best_hits, best_misses = (
            np.where(in_head, counts[..., HISTORY_BYTES - 1], counts[..., -1])
            for counts in (hits, misses)
        )
        confidence = np.minimum(
            np.frexp(best_hits + best_misses)[1], _CONFIDENCE_LEVELS - 1
        )
        is_deterministic = np.minimum(best_hits, best_misses) == 0
        gates = (
            np.minimum(events.depth, HEAD_BYTES)[:, None] * _CONFIDENCE_LEVELS
            + confidence
        ) * 2 + is_deterministic
        return np.log(hits + _PRIOR_COUNT) - np.log(misses + _PRIOR_COUNT), gates

    def _predict(self, inputs: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the refined log-odds, plus the sign, lower knot index and upper knot weight used by the APM."""
        log_odds = np.einsum(
            "ebp,ebp->eb",
            inputs,
            self.parameters[:, :_NUM_PREDICTORS].take(gates, axis=0),
        )
        upper_weight, lower_knot = np.modf(
            np.minimum(np.abs(log_odds), _NUM_KNOTS - 1.001)
        )
        knots = (
            gates * PARAMETERS_PER_GATE + _NUM_PREDICTORS + lower_knot.astype(np.int64)
        )
        sign = np.sign(log_odds)
        correction = (
            self.parameters.take(knots) * (1 - upper_weight)
            + self.parameters.take(knots + 1) * upper_weight
        )
        return log_odds + sign * correction, sign, knots, upper_weight
