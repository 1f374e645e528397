"""A gated recurrent network over symbols, with a class-factored softmax, for use within one task.

Texts run side by side in *lanes*, and the lanes advance by *windows* of some steps. The state is carried
from window to window and cleared after each ``END``; gradients stop at a window's start. Arrays are
indexed by step, feature and lane, so that each gate is a contiguous block.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

END = 0

_PADDING = -1
_MAX_LANES = 512
_MIN_UPDATES = 64
# Scoring takes so many symbols at once. The state is carried over, so scores do not depend on it.
_SYMBOLS_PER_WINDOW = 32768
# In single precision, sums of exponentials of numbers up to this size neither overflow nor vanish.
_SAFE_EXPONENT = 60
# Adam's usual decay rates and guard against division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8


class Weights(NamedTuple):
    """Views of one flat vector. The gates' rows are those of the update gate, the reset gate and the candidate.

    The last column of ``input_gates``, ``classes`` and ``symbols`` is a bias. It meets a constant input of one,
    so the matrix product adds it without a further pass.
    """

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class _ForwardCache(NamedTuple):
    """What the backward pass needs of a window's forward pass."""

    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    after: np.ndarray


class _SoftmaxLayer(NamedTuple):
    """One softmax of a window: the rows ``own`` of the weights called ``name``, for the sorted tokens ``tokens``."""

    name: str
    own: slice
    tokens: slice
    # By choice and token, and where in that matrix, read row by row, each token's target is.
    exponents: np.ndarray
    picked: np.ndarray


def rough_exp(exponents: np.ndarray) -> np.ndarray:
    """The exponential of safe exponents to within 4%, by writing them into a float's bits (Schraudolph, 1999)."""
    bits = exponents * (2**23 / math.log(2))
    bits += 2**23 * (127 - 0.043)
    return bits.astype(np.int32).view(np.float32)


def _add_bias_feature(features: np.ndarray) -> np.ndarray:
    """A contiguous copy with a further feature that is always one."""
    extended = np.ones((*features.shape[:-1], features.shape[-1] + 1), features.dtype)
    extended[..., :-1] = features
    return extended


def _may_overflow(weights: np.ndarray) -> bool:
    """Whether some state, whose features all lie between -1 and 1, could give an unsafe exponent."""
    return np.abs(weights).sum(axis=1).max() > _SAFE_EXPONENT


def _iter_windows(
    grid: np.ndarray, steps: int, first_inputs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The inputs and targets of each window of a grid of symbols by step and lane."""
    inputs = np.vstack([first_inputs, grid[:-1]]).clip(min=END)
    return (
        (inputs[start : start + steps], grid[start : start + steps])
        for start in range(0, len(grid), steps)
    )


class Network:
    """P(symbol | past) = P(its class | state) * P(symbol | its class, state). A class is a range of symbols."""

    def __init__(
        self, class_bounds: np.ndarray, hidden: int, vector: np.ndarray | None = None
    ) -> None:
        symbols = class_bounds[-1]
        classes = len(class_bounds) - 1
        gates = 3 * hidden
        self.class_bounds = class_bounds
        self.hidden = hidden
        # Padding, as symbol -1, falls into a class after all others.
        self._class_of = np.repeat(
            np.arange(classes + 1, dtype=np.uint16), [*np.diff(class_bounds), 1]
        )
        self._shapes = [(symbols, hidden), (gates, hidden + 1), (gates, hidden)]
        self._shapes += [(classes, hidden + 1), (symbols, hidden + 1)]
        self.vector = (
            np.zeros(sum(map(math.prod, self._shapes)), np.float32)
            if vector is None
            else vector.copy()
        )
        self.weights = self.views_of(self.vector)

    def views_of(self, vector: np.ndarray) -> Weights:
        bounds = pairwise(lengths_to_offsets(list(map(math.prod, self._shapes))))
        return Weights(
            *(
                vector[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, self._shapes)
            )
        )

    def start_from(self, frequencies: np.ndarray, seed: int) -> None:
        """Draw the recurrent weights, and set the output to the symbols' positive frequencies whatever the past."""
        weights = self.weights
        generator = np.random.default_rng(seed)
        for matrix in (
            weights.embedding,
            weights.input_gates[:, :-1],
            weights.state_gates,
        ):
            matrix[:] = generator.normal(0, 0.5 / math.sqrt(self.hidden), matrix.shape)
        # An update gate that starts mostly shut lets the state remember.
        weights.input_gates[: self.hidden, -1] = 1
        of_classes = np.add.reduceat(frequencies, self.class_bounds[:-1])
        weights.classes[:, -1] = np.log(of_classes / of_classes.sum())
        weights.symbols[:, -1] = np.log(frequencies / of_classes[self._class_of[:-1]])

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, size = self.weights, self.hidden
        embedded = _add_bias_feature(weights.embedding).take(inputs, axis=0)
        gates = weights.input_gates @ embedded.transpose(0, 2, 1)
        from_state = np.empty_like(gates)
        after = np.empty((len(inputs), *state.shape), gates.dtype)
        before = np.repeat((inputs != END).astype(gates.dtype)[:, None], size, axis=1)
        # A long text leaves few lanes and many steps, so each step is handed all its blocks ready cut.
        blocks = (
            *np.hsplit(gates, 3),
            gates[:, : 2 * size],
            from_state,
            *np.hsplit(from_state, [2 * size]),
        )
        one = np.array(1, gates.dtype)
        half = np.array(0.5, gates.dtype)
        for (
            update,
            reset,
            candidate,
            both,
            of_state,
            both_of_state,
            recalled,
            old,
            new,
        ) in zip(*blocks, before, after):
            old *= state
            np.dot(weights.state_gates, old, out=of_state)
            both += both_of_state
            # The logistic function of twice the sum, in a form that cannot overflow.
            np.tanh(both, out=both)
            both += one
            both *= half
            candidate += reset * recalled
            np.tanh(candidate, out=candidate)
            state = np.subtract(old, candidate, out=new)
            state *= update
            state += candidate
        return _ForwardCache(embedded, gates, from_state[:, 2 * size :], before, after)

    def _backward(
        self,
        inputs: np.ndarray,
        trace: _ForwardCache,
        by_output: np.ndarray,
        gradient: Weights,
    ) -> None:
        weights, size = self.weights, self.hidden
        by_embedded = np.empty((size, *inputs.shape), by_output.dtype)
        by_state = np.zeros_like(trace.after[0])
        # Each step uses up its gates' gradients while they are still in the processor's cache.
        by_gates = np.empty_like(trace.gates[0])
        carried = (inputs != END).astype(by_output.dtype)
        by_update, by_reset, by_candidate = by_gates.reshape(3, size, -1)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = trace.gates[step].reshape(3, size, -1)
            by_state += by_output[step]
            by_kept = by_state * update
            by_state -= by_kept
            by_sum = by_state * (1 - candidate * candidate)
            by_recalled = by_sum * reset
            np.multiply(by_state, 2 * (trace.after[step] - candidate), out=by_update)
            np.multiply(by_recalled * trace.recalled[step], 2 - 2 * reset, out=by_reset)

            by_candidate[:] = by_sum
            gradient.input_gates[:] += by_gates @ trace.embedded[step]
            np.matmul(weights.input_gates[:, :-1].T, by_gates, out=by_embedded[:, step])
            by_candidate[:] = by_recalled
            gradient.state_gates[:] += by_gates @ trace.before[step].T
            by_kept += weights.state_gates.T @ by_gates
            np.multiply(by_kept, carried[step], out=by_state)
        symbols = inputs.ravel().astype(np.intp)
        for column, by_feature in zip(gradient.embedding.T, by_embedded):
            column += np.bincount(symbols, by_feature.ravel(), len(column))

    def _by_class(
        self, targets: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The cells that are not padding, sorted by their target's class, and the output layers' input for each."""
        cells = np.argsort(self._class_of[targets.ravel()], kind="stable")[
            : np.count_nonzero(targets != _PADDING)
        ]
        return cells, _add_bias_feature(states.transpose(0, 2, 1)).reshape(
            targets.size, -1
        ).take(cells, axis=0)

    def _layers(
        self, symbols: np.ndarray, hidden: np.ndarray
    ) -> Iterator[_SoftmaxLayer]:
        """The choice of a class for all sorted target ``symbols``, and then the choice within each class."""
        weights = self.weights
        classes = self._class_of[symbols].astype(np.intp)
        may_overflow = _may_overflow(weights.classes) or _may_overflow(weights.symbols)

        def layer(
            name: str, own: slice, tokens: slice, choices: np.ndarray
        ) -> _SoftmaxLayer:
            exponents = getattr(weights, name)[own] @ hidden[tokens].T
            if may_overflow:
                exponents = np.maximum(
                    exponents - exponents.max(axis=0), -_SAFE_EXPONENT
                )
            return _SoftmaxLayer(
                name,
                own,
                tokens,
                exponents,
                choices * len(choices) + np.arange(len(choices)),
            )

        yield layer("classes", slice(None), slice(len(symbols)), classes)
        token_bounds = np.searchsorted(
            classes, np.arange(len(self.class_bounds))
        ).tolist()
        for (first, end), (start, stop) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(token_bounds)
        ):
            if end - first > 1 and stop > start:
                yield layer(
                    "symbols",
                    slice(first, end),
                    slice(start, stop),
                    symbols[start:stop] - first,
                )

    def window(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The targets' log probabilities, and the next state."""
        states = self._forward(inputs, state).after
        cells, hidden = self._by_class(targets, states)
        found = np.zeros(len(cells), hidden.dtype)
        log_probabilities = np.zeros(targets.size, hidden.dtype)
        for layer in self._layers(targets.take(cells), hidden):
            found[layer.tokens] += layer.exponents.take(layer.picked)
            found[layer.tokens] -= np.log(
                np.exp(layer.exponents, out=layer.exponents).sum(axis=0)
            )
        log_probabilities[cells] = found
        return log_probabilities.reshape(targets.shape), states[-1]

    def add_gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: Weights,
        exp: Callable = np.exp,
    ) -> np.ndarray:
        """Add to ``gradient`` that of minus the targets' summed log probabilities, and return the next state."""
        trace = self._forward(inputs, state)
        cells, hidden = self._by_class(targets, trace.after)
        # All padding shares a last column, which stays zero.
        by_hidden = {
            name: np.zeros((self.hidden, len(cells) + 1), hidden.dtype)
            for name in ("classes", "symbols")
        }
        for name, own, tokens, exponents, picked in self._layers(
            targets.take(cells), hidden
        ):
            errors = exp(exponents)
            errors *= 1 / errors.sum(axis=0)
            errors.ravel()[picked] -= 1
            getattr(gradient, name)[own] += errors @ hidden[tokens]
            np.matmul(
                getattr(self.weights, name)[own, :-1].T,
                errors,
                out=by_hidden[name][:, tokens],
            )
        columns = np.full(targets.size, len(cells))
        columns[cells] = np.arange(len(cells))
        by_output = np.add(*by_hidden.values()).take(
            columns.reshape(targets.shape), axis=1
        )
        self._backward(inputs, trace, by_output.transpose(1, 0, 2), gradient)
        return trace.after[-1]

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log probability of each whole text between the ``bounds``. Each must close with ``END``."""
        lengths = np.diff(bounds)
        lanes = min(_MAX_LANES, len(symbols) // lengths.max())
        # The longest text goes to the emptiest lane. A free cell's number is its step * lanes + its lane.
        free = list(range(lanes))
        firsts = np.empty_like(lengths)
        for text in np.argsort(-lengths).tolist():
            firsts[text] = heapq.heapreplace(free, free[0] + int(lengths[text]) * lanes)
        steps = max(free) // lanes
        cells = concat_ranges(firsts % lanes * steps + firsts // lanes, lengths)
        grid = np.full(lanes * steps, _PADDING, np.int32)
        grid[cells] = symbols

        state = np.zeros((self.hidden, lanes), self.vector.dtype)
        found = []
        by_step = np.ascontiguousarray(grid.reshape(lanes, steps).T)
        for inputs, targets in _iter_windows(
            by_step, _SYMBOLS_PER_WINDOW // lanes, np.full(lanes, END, np.int32)
        ):
            log_probabilities, state = self.window(inputs, targets, state)
            found.append(log_probabilities)
        return np.add.reduceat(
            np.vstack(found).T.ravel()[cells], bounds[:-1], dtype=np.float64
        )


class Trainer:
    """Improves a network in place by truncated backpropagation through time, with Adam.

    Its gradients use ``rough_exp``, whose error is far below the noise between windows. Scores never do.
    """

    def __init__(
        self, network: Network, learning_rate: float, window_steps: int
    ) -> None:
        self._network = network
        self._rate = learning_rate
        self._steps = window_steps
        self._updates = 0
        self._mean, self._square = np.zeros(
            (2, len(network.vector)), network.vector.dtype
        )

    def _descend(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The guard keeps the moments of unused weights from decaying into slow, subnormal numbers.
        gradient += _GUARD**2
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        rate = (
            self._rate
            * math.sqrt(1 - _SQUARE_DECAY**self._updates)
            / (1 - _MEAN_DECAY**self._updates)
        )
        self._network.vector -= rate * self._mean / (np.sqrt(self._square) + _GUARD)

    def learn(self, symbols: np.ndarray) -> None:
        """Pass once over texts laid end to end. They are cut into lanes of equal length."""
        network = self._network
        lanes = min(_MAX_LANES, -(-len(symbols) // (self._steps * _MIN_UPDATES)))
        padded = np.pad(
            symbols.astype(np.int32),
            (0, -len(symbols) % lanes),
            constant_values=_PADDING,
        )
        grid = np.ascontiguousarray(padded.reshape(lanes, -1).T)
        state = np.zeros((network.hidden, lanes), network.vector.dtype)
        for inputs, targets in _iter_windows(
            grid, self._steps, np.insert(grid[-1, :-1], 0, END)
        ):
            gradient = np.zeros_like(network.vector)
            state = network.add_gradient(
                inputs, targets, state, network.views_of(gradient), rough_exp
            )
            self._descend(gradient / (self._steps * lanes))
