"""A GRU language model with a class-factored softmax, for training and scoring within one task.

Each class covers a contiguous range of symbol ids. A symbol's probability is factored as
P(class) * P(symbol | class), which takes two small softmaxes instead of a large one. Symbol 0 marks
the end of a text; as an input it resets the hidden state and starts the next text.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from lotledger.llm.batches import Ragged, lengths_to_offsets

END_SYMBOL = 0
_SCORING_BATCH_SIZE = 512
_SCORING_WINDOW = 32
_SEGMENT_SYMBOLS = 4096
_MAX_GRADIENT_NORM = 1.0


class Weights:
    """Model parameters, or their gradients, as named views of one ``flat`` vector."""

    def __init__(
        self, n_symbols: int, n_classes: int, width: int, dtype: type = np.float32
    ):
        shapes = [
            (n_symbols, width),
            (3 * width, width),
            (3 * width, width),
            (3 * width, 1),
            (n_classes, width + 1),
            (n_symbols, width + 1),
        ]
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.flat = np.zeros(offsets[-1], dtype)
        views = map(np.reshape, Ragged(self.flat, offsets), shapes)
        # The last column of each of the two output layers holds its bias.
        (
            self.embedding,
            self.input,
            self.recurrent,
            self.bias,
            self.classes,
            self.members,
        ) = views


def _softmax_layer(
    layer: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target log-probabilities and the loss gradient with respect to ``hidden``.

    The layer's own gradient is accumulated into ``gradient``; if that is None, neither is computed.
    """
    target_idx = targets, np.arange(len(targets))
    scores = layer[:, :-1] @ hidden.T
    scores += layer[:, -1:]
    scores -= scores.max(axis=0)
    target_logits = scores[target_idx]
    normalizer = np.exp(scores, out=scores).sum(axis=0)
    if gradient is None:
        return target_logits - np.log(normalizer), None
    scores /= normalizer
    scores[target_idx] -= 1
    gradient[:, :-1] += scores @ hidden
    gradient[:, -1] += scores.sum(axis=1)
    return target_logits - np.log(normalizer), scores.T @ layer[:, :-1]


class Network:
    """The GRU model. Windows have shape (steps, batch) and hidden states (width, batch)."""

    def __init__(self, class_bounds: np.ndarray, width: int, flat_weights: np.ndarray):
        self.class_bounds = class_bounds
        self.width = width
        class_sizes = np.diff(class_bounds)
        self.class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.int16), class_sizes
        )
        self.weights = self._zeros(flat_weights.dtype)
        self.weights.flat[:] = flat_weights

    def _zeros(self, dtype: type) -> Weights:
        return Weights(
            len(self.class_of), len(self.class_bounds) - 1, self.width, dtype
        )

    def _run(
        self, inputs: Iterable[np.ndarray], state: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the forward pass, yielding each step's state and activations for backpropagation."""
        weights, width = self.weights, self.width
        for symbols in inputs:
            prev_state = state * (symbols != END_SYMBOL)
            embedded = weights.embedding.take(symbols, axis=0)
            input_proj = weights.input @ embedded.T + weights.bias
            hidden_proj = weights.recurrent @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:-width] + hidden_proj[:-width])
            )
            update, reset = gates[:width], gates[width:]
            candidate = np.tanh(input_proj[-width:] + reset * hidden_proj[-width:])
            state = candidate + update * (prev_state - candidate)
            yield state, prev_state, embedded, update, reset, hidden_proj[
                -width:
            ], candidate

    def _predict(
        self, hidden: np.ndarray, targets: np.ndarray, gradient: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        classes = self.class_of[targets]
        log_p, d_hidden = _softmax_layer(
            self.weights.classes, hidden, classes, gradient and gradient.classes
        )
        rows_by_class = Ragged(
            np.argsort(classes, kind="stable"), lengths_to_offsets(np.bincount(classes))
        )
        for rows, (start, end) in zip(rows_by_class, pairwise(self.class_bounds)):
            if len(rows) and end - start > 1:
                member_log_p, d_member_hidden = _softmax_layer(
                    self.weights.members[start:end],
                    hidden.take(rows, axis=0),
                    targets[rows] - start,
                    gradient and gradient.members[start:end],
                )
                log_p[rows] += member_log_p
                if gradient:
                    d_hidden[rows] += d_member_hidden
        return log_p, d_hidden

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return the summed loss, its gradient truncated to the window, and the final state."""
        gradient = self._zeros(state.dtype)
        steps = list(self._run(inputs, state))
        hidden = np.concatenate([step[0].T for step in steps])
        log_p, step_grads = self._predict(
            np.ascontiguousarray(hidden), targets.ravel(), gradient
        )
        step_grads = step_grads.reshape(*inputs.shape, self.width)
        d_state = np.zeros_like(state)
        for t in reversed(range(len(steps))):
            _, prev_state, embedded, update, reset, hidden_proj, candidate = steps[t]
            d_state += step_grads[t].T
            d_candidate = d_state * (1 - update)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_hidden_proj = d_preactivation * reset
            d_update = d_candidate * update * (prev_state - candidate)
            d_reset = d_hidden_proj * hidden_proj * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_preactivation])
            d_recurrent = np.concatenate([d_update, d_reset, d_hidden_proj])
            gradient.input += d_input_proj @ embedded
            gradient.bias += d_input_proj.sum(axis=1, keepdims=True)
            gradient.recurrent += d_recurrent @ prev_state.T
            step_grads[t] = d_input_proj.T @ self.weights.input
            d_state = d_state * update + self.weights.recurrent.T @ d_recurrent
            d_state *= inputs[t] != END_SYMBOL
        flat_idx = (
            inputs[..., None].astype(np.intp) * self.width + np.arange(self.width)
        ).ravel()
        gradient.embedding.flat = np.bincount(
            flat_idx, step_grads.ravel(), gradient.embedding.size
        )
        return -log_p.sum(), gradient, steps[-1][0]

    def _opening_states(self, segments: Ragged, segment_length: int) -> np.ndarray:
        """Compute the initial hidden state of each segment, with shape (width, segments).

        Uses fixed-point iteration: all segments that have a successor in their text run in batches,
        each from an estimated state. Those whose estimate is corrected by their predecessor are
        rerun, until each initial state matches the preceding final state. The influence of the
        initial state decays quickly, so this usually converges in two passes.
        """
        states = np.zeros((self.width, len(segments)), self.weights.flat.dtype)
        has_next = segments.values[segments.bounds[1:] - 1] != END_SYMBOL
        stale = np.flatnonzero(has_next)
        while len(stale):
            estimates = states[:, stale + 1]
            for rows in np.array_split(stale, -(-len(stale) // _SCORING_BATCH_SIZE)):
                input_starts = segments.bounds[rows] - 1
                inputs = (
                    segments.values[input_starts + step]
                    for step in range(segment_length)
                )
                states[:, rows + 1] = deque(
                    self._run(inputs, states[:, rows]), maxlen=1
                )[0][0]
            delta = np.abs(states[:, stale + 1] - estimates).max(axis=0)
            stale = (
                stale[(delta > 64 * np.finfo(states.dtype).eps) & has_next[stale + 1]]
                + 1
            )
        return states

    def log_likelihoods(
        self, texts: Ragged, segment_length: int = _SEGMENT_SYMBOLS
    ) -> np.ndarray:
        """Return the natural log-probability of each text. Texts must end with ``END_SYMBOL``.

        Long texts are scored in segments of ``segment_length``, carrying the hidden state forward.
        """
        segments, segment_ids = texts.cut(segment_length)
        return segment_ids.sums(
            self._segment_scores(
                segments, self._opening_states(segments, segment_length)
            )
        )

    def _segment_scores(
        self, segments: Ragged, initial_states: np.ndarray
    ) -> np.ndarray:
        """Score segments in batches of similar length, carrying the state across windows."""
        totals = np.zeros(len(segments))
        longest_first = np.argsort(-segments.lengths, kind="stable")
        for batch_start in range(0, len(segments), _SCORING_BATCH_SIZE):
            rows = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            starts = segments.bounds[rows]
            lengths = segments.lengths[rows]
            state = initial_states[:, rows]
            for window_start in range(0, lengths[0], _SCORING_WINDOW):
                n_active = np.count_nonzero(lengths > window_start)
                offsets = np.arange(window_start, window_start + _SCORING_WINDOW)[
                    :, None
                ]
                in_bounds = offsets < lengths[:n_active]
                positions = starts[:n_active] + offsets * in_bounds
                # Every text is preceded by END_SYMBOL, including the first, where index -1 wraps.
                steps = self._run(segments.values[positions - 1], state[:, :n_active])
                states = np.stack([step[0] for step in steps])
                hidden = states.transpose(0, 2, 1)[in_bounds]
                log_p, _ = self._predict(hidden, segments.values[positions[in_bounds]])
                totals[rows[:n_active]] += np.bincount(np.nonzero(in_bounds)[1], log_p)
                state = states[-1]
        return totals


def initial_weights(
    frequencies: np.ndarray, class_bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return weights that predict symbols in proportion to ``frequencies``, regardless of state."""
    weights = Weights(len(frequencies), len(class_bounds) - 1, width)
    rng = np.random.default_rng(0)
    for matrix in (weights.embedding, weights.input, weights.recurrent):
        matrix[:] = rng.normal(0, 0.5 / math.sqrt(width), matrix.shape)
    # Vary the update gate biases so that some units track words and others the whole text.
    weights.bias[:width, 0] = np.linspace(-2, 3, width)
    weights.classes[:, -1] = np.log(
        np.add.reduceat(frequencies, class_bounds[:-1]) / frequencies.sum()
    )
    weights.members[:, -1] = np.log(frequencies / frequencies.sum())
    return weights.flat


class Trainer:
    """Truncated backpropagation through time, with Adam updates."""

    def __init__(self, network: Network, window: int, rate: float):
        self.network = network
        self.window = window
        self.rate = rate
        self.mean, self.square = np.zeros((2, len(network.weights.flat)), np.float32)
        self.n_updates = 0

    def learn(self, stream: np.ndarray, batch_size: int) -> None:
        """Train for one pass over concatenated texts, split into ``batch_size`` sequences."""
        positions = (
            np.arange(-(-len(stream) // batch_size) * batch_size)
            .reshape(batch_size, -1)
            .T
        )
        state = np.zeros((self.network.width, batch_size), np.float32)
        for start in range(0, len(positions), self.window):
            window = positions[start : start + self.window]
            inputs = stream.take(window - 1, mode="wrap")
            targets = stream.take(window, mode="wrap")
            _, gradient, state = self.network.backpropagate(inputs, targets, state)
            self._update(gradient.flat / window.size)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, np.linalg.norm(gradient) / _MAX_GRADIENT_NORM)
        self.n_updates += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = (
            self.rate * math.sqrt(1 - 0.99**self.n_updates) / (1 - 0.9**self.n_updates)
        )
        self.network.weights.flat -= (
            step_size * self.mean / (np.sqrt(self.square) + 1e-5)
        )
