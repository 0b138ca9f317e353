"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Tags use BIO encoding: 0 is O, and entity type k has B tag 2k + 1 and I tag 2k + 2.
Arrays are time-major with the batch axis last, so that each step works on contiguous rows.
"""

import math
import string
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from gridtally.llm.batches import counts_to_offsets

# The network reads windows of WIDTH characters, which overlap by twice MARGIN.
WIDTH, MARGIN = 160, 16
# The vocabulary is the ASCII codes, one symbol for all non-ASCII characters, and a padding symbol.
NON_ASCII, PADDING = 128, 129

_STRIDE = WIDTH - 2 * MARGIN
# Up to this many multiplications, OpenBLAS starts no threads that would compete with other tasks.
_SINGLE_THREADED_PRODUCTS = 1 << 18
_CACHE_LINE_BYTES = 64
_EMBEDDING_DIM = 7
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.03
_FORBIDDEN_SCORE = -1e4
# Lower bound on log odds, which keeps products of odds out of the slow subnormal range.
_MIN_LOG_PROB = -30


def _build_symbol_families() -> np.ndarray:
    """Map each symbol to the representative of its family (character class)."""
    families = np.arange(PADDING + 1)
    controls = "".join(map(chr, [*range(33), 127]))
    for family in (
        string.ascii_letters + chr(NON_ASCII),
        string.digits,
        controls,
        "!#$&*?\\^`|~",
    ):
        families[[*map(ord, family)]] = ord(family[0])
    return families


# Each embedding sums a family vector and a per-symbol vector, so rare symbols get a useful prior.
_SYMBOL_TO_FAMILY = _build_symbol_families()


def text_to_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol ID per code point."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), NON_ASCII).astype(
        np.uint8
    )


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array, so SIMD loads do not span two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _may_have_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Check, per sequence, whether paths with spans are jointly more likely than the all-O path.

    If they are not, the Viterbi path cannot contain a span. Overflow is treated as True.
    """
    transition_odds = np.exp(transitions - transitions[0, 0]).T
    odds, incoming, floor = _empty_aligned((3, *emissions.shape[1:]), emissions.dtype)
    incoming[:], floor[:] = 1, _MIN_LOG_PROB
    with np.errstate(over="ignore", invalid="ignore"):
        for emission in emissions:
            np.subtract(emission, emission[0], out=odds)
            np.exp(np.maximum(odds, floor, out=odds), out=odds)
            odds *= incoming
            np.matmul(transition_odds, odds, out=incoming)
        return ~(odds.sum(axis=0) <= 2)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tags of each sequence, assuming an O tag before and after it."""
    scores = np.empty_like(emissions)
    incoming = transitions[0, :, None]
    for step, emission in enumerate(emissions):
        scores[step] = incoming + emission
        incoming = (scores[step, :, None] + transitions[:, :, None]).max(axis=0)
    tags = np.zeros((len(scores) + 1, scores.shape[2]), np.int64)
    for step in range(len(scores) - 1, -1, -1):
        tags[step] = (scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags[:-1]


def tags_to_spans(tags: np.ndarray, offset: int = 0) -> list[tuple[int, int, int]]:
    """Convert BIO tags to (start, end, entity type) spans."""
    boundaries = np.append(
        np.flatnonzero((tags % 2 == 1) | (tags == 0)), len(tags)
    ).tolist()
    return [
        (offset + start, offset + end, int(tags[start]) // 2)
        for start, end in zip(boundaries, boundaries[1:])
        if tags[start]
    ]


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF sequence tagger, with its weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, n_kinds: int, hidden: int) -> "Tagger":
        """Create a tagger with random weights from a fixed seed."""
        rng = np.random.default_rng(0)
        n_tags = 2 * n_kinds + 1
        weights = {
            "families": rng.normal(0, 1, (PADDING + 1, _EMBEDDING_DIM)),
            "symbols": np.zeros((PADDING + 1, _EMBEDDING_DIM)),
            # Per direction, maps [hidden state, embedding, 1] to the i, f, o and g gates.
            "gates": rng.normal(0, 0.2, (2, 4 * hidden, hidden + _EMBEDDING_DIM + 1)),
            "emit": rng.normal(0, 0.2, (n_tags, 2 * hidden)),
            "bias": 3.0 * (np.arange(n_tags) == 0)[:, None],
            "transitions": np.zeros((n_tags, n_tags)),
        }
        weights["gates"][:, hidden : 2 * hidden, -1] += 0.5
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def transitions(self) -> np.ndarray:
        """Return transition scores indexed by [from, to], with invalid BIO transitions masked."""
        tags = np.arange(len(self.weights["bias"]))
        is_inside = (tags > 0) & (tags % 2 == 0)
        same_type = (tags[:, None] + 1) // 2 == (tags + 1) // 2
        return np.where(
            is_inside & ~same_type, _FORBIDDEN_SCORE, self.weights["transitions"]
        )

    def _states(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the BiLSTM and return the hidden states of both directions at every step.

        Sigmoids are computed as (1 + tanh) / 2. Within a step, the unit axis precedes the direction
        axis so that each gate is contiguous in memory. If `cache` is given, the activations needed
        for backpropagation are appended to it.
        """
        kernel = self.weights["gates"]
        hidden, (steps, batch_size) = kernel.shape[1] // 4, windows.shape
        embeddings = (
            self.weights["families"][_SYMBOL_TO_FAMILY] + self.weights["symbols"]
        )
        embeddings = embeddings.take(windows, axis=0).swapaxes(1, 2)
        inputs, gates, cell = (
            _empty_aligned((units, 2, batch_size), kernel.dtype)
            for units in (kernel.shape[2], 4 * hidden, hidden)
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        sigmoids = gates[: 3 * hidden]
        state = inputs[:hidden]
        cell[:], state[:], inputs[-1] = 0, 0, 1
        by_direction = [array.swapaxes(0, 1) for array in (inputs, gates, cell)]
        forward_input, backward_input = by_direction[0][:, hidden:-1]
        states = _empty_aligned((steps, 2, hidden, batch_size), kernel.dtype)
        for step in range(steps):
            forward_input[:], backward_input[:] = embeddings[step], embeddings[~step]
            np.matmul(kernel, by_direction[0], out=by_direction[1])
            np.tanh(gates, out=gates)
            sigmoids += 1
            sigmoids *= 0.5
            if cache is not None:
                cache.append([array.copy() for array in by_direction])
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=candidate)
            np.multiply(output_gate, np.tanh(cell, out=candidate), out=state)
            states[step, 0], states[~step, 1] = state[:, 0], state[:, 1]
        return states.reshape(steps, 2 * hidden, batch_size)

    def _emit(self, states: np.ndarray) -> np.ndarray:
        weight = self.weights["emit"]
        bias = self.weights["bias"]
        emissions = _empty_aligned(
            (len(states), len(weight), states.shape[2]), states.dtype
        )
        return np.add(np.matmul(weight, states, out=emissions), bias, out=emissions)

    def _crf(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its gradients w.r.t. emissions and transitions."""
        transitions = self.transitions()
        emissions = emissions - emissions.max(axis=1, keepdims=True)
        odds = np.exp(emissions.astype(float))
        transition_odds = np.exp(transitions.astype(float))
        alpha = np.empty_like(odds)
        beta = np.ones_like(odds)
        scales = np.empty((len(odds), 1, odds.shape[2]))
        incoming = 1
        for step, step_odds in enumerate(odds):
            unscaled = incoming * step_odds
            scales[step] = unscaled.sum(axis=0)
            incoming = transition_odds.T @ np.divide(
                unscaled, scales[step], out=alpha[step]
            )
        odds /= scales
        for step in range(len(odds) - 1, 0, -1):
            beta[step - 1] = transition_odds @ (odds[step] * beta[step])

        one_hot = np.eye(len(transition_odds))[tags].swapaxes(1, 2)
        observed = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
        expected = transition_odds * (
            alpha[:-1] @ (odds * beta)[1:].swapaxes(1, 2)
        ).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (one_hot * emissions).sum()
            - (observed * transitions).sum()
        )
        return (
            loss,
            (alpha * beta - one_hot).astype(emissions.dtype),
            expected - observed,
        )

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Compute the loss and weight gradients using backpropagation through time."""
        cache, kernel = [], self.weights["gates"]
        hidden, (steps, batch_size) = kernel.shape[1] // 4, windows.shape
        states = self._states(windows, cache)
        loss, d_emissions, d_transitions = self._crf(self._emit(states), tags)
        d_states = (self.weights["emit"].T @ d_emissions).reshape(
            steps, 2, hidden, batch_size
        )
        d_states = np.stack([d_states[:, 0], d_states[::-1, 1]], axis=1)

        inputs, gates, prev_cell = map(np.array, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * candidate)
        dh_dc = output_gate * (1 - tanh_cell**2)
        local_grads = [
            2 * input_gate * (1 - input_gate) * candidate,
            2 * forget_gate * (1 - forget_gate) * prev_cell,
            2 * output_gate * (1 - output_gate) * tanh_cell,
            (1 - candidate**2) * input_gate,
        ]
        d_gates = np.concatenate(local_grads, axis=2)
        d_inputs = np.empty_like(inputs)
        d_state_next, d_cell = 0, 0
        for step in range(steps - 1, -1, -1):
            d_state = d_states[step] + d_state_next
            d_cell = d_cell + d_state * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            np.matmul(kernel.swapaxes(1, 2), d_gates[step], out=d_inputs[step])
            d_state_next = d_inputs[step, :, :hidden]
            d_cell = d_cell * forget_gate[step]

        d_embeds = (d_inputs[:, 0, hidden:-1] + d_inputs[::-1, 1, hidden:-1]).swapaxes(
            0, 1
        )
        d_symbols = [
            np.bincount(windows.ravel(), grad.ravel(), PADDING + 1) for grad in d_embeds
        ]
        d_families = [
            np.bincount(_SYMBOL_TO_FAMILY, grad, PADDING + 1) for grad in d_symbols
        ]
        return loss, {
            "families": np.transpose(d_families),
            "symbols": np.transpose(d_symbols),
            "gates": (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            "emit": (d_emissions @ states.swapaxes(1, 2)).sum(axis=0),
            "bias": d_emissions.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions,
        }

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int) -> None:
        """Update the weights in place with Adam, on random mini-batches of the tagged windows."""
        rng = np.random.default_rng(0)
        first_moments = {
            name: np.zeros(values.shape) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros(values.shape) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch_indices = rng.integers(windows.shape[1], size=_TRAINING_BATCH_SIZE)
            _, gradients = self.gradients(
                windows[:, batch_indices], tags[:, batch_indices]
            )
            norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            for name, gradient in gradients.items():
                clipped = gradient / max(norm, _TRAINING_BATCH_SIZE)
                first_moments[name] += 0.1 * (clipped - first_moments[name])
                second_moments[name] += 0.01 * (clipped**2 - second_moments[name])
                denom = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= lr * first_moments[name] / (1 - 0.9**step) / denom
            # Weight decay keeps a symbol close to its family unless the data says otherwise.
            self.weights["symbols"] *= 1 - lr

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each step of the windows."""
        return self._emit(self._states(windows))

    def _windows_with_spans(
        self, windows: np.ndarray, indices: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return emissions without margins, by window index, for windows that may have a span."""
        batch_size = max(_SINGLE_THREADED_PRODUCTS // self.weights["gates"][0].size, 64)
        candidates = {}
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            emissions = self.emissions(windows[batch_indices].T)
            has_span = _may_have_span(emissions, self.transitions())
            center_emissions = np.moveaxis(emissions[MARGIN:-MARGIN, :, has_span], 2, 0)
            candidates.update(zip(batch_indices[has_span].tolist(), center_emissions))
        return candidates

    def tag(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Return the sorted (start, end, entity type) spans of each text.

        The CRF first screens each window independently. Adjacent windows may disagree where they
        overlap, and a span may be longer than a window, so each run of consecutive candidate
        windows is decoded as one sequence. Each character's emissions come from the window whose
        center region contains it.
        """
        windows, indices, first_indices = build_overlapping_windows(texts)
        center_emissions = self._windows_with_spans(windows, indices)
        runs_by_length = defaultdict(list)
        for _, run in groupby(
            enumerate(center_emissions), lambda pair: pair[1] - pair[0]
        ):
            run = [index for _, index in run]
            runs_by_length[len(run)].append(run)

        spans = [[] for _ in texts]
        for runs in runs_by_length.values():
            joined = [
                np.concatenate([center_emissions[index] for index in run])
                for run in runs
            ]
            for run, tags in zip(
                runs, viterbi(np.stack(joined, axis=2), self.transitions()).T
            ):
                text_index = bisect_right(first_indices, run[0]) - 1
                offset = (run[0] - first_indices[text_index]) * _STRIDE
                spans[text_index] += tags_to_spans(
                    tags[: len(texts[text_index]) - offset], offset
                )
        return [*map(sorted, spans)]


def build_overlapping_windows(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Encode the texts and split them into overlapping windows.

    Returns the windows as rows of symbols, the indices of those whose center regions tile the
    texts, and the index of each text's first window. One window is skipped after each text, which
    keeps that text out of the next one's margin.
    """
    first_indices = counts_to_offsets([-(-len(text) // _STRIDE) + 1 for text in texts])
    symbols = np.full(first_indices[-1] * _STRIDE + WIDTH, PADDING, np.uint8)
    for text, first_index in zip(texts, first_indices):
        symbols[first_index * _STRIDE + MARGIN :][: len(text)] = text_to_symbols(text)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, WIDTH)[::_STRIDE]
    return (
        windows,
        np.delete(np.arange(first_indices[-1]), first_indices[1:] - 1),
        first_indices.tolist(),
    )
