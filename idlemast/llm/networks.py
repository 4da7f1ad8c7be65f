"""The two small neural networks used by the classifiers, with their gradient computations and optimizer."""

from collections.abc import Callable, Iterable
from itertools import pairwise, repeat

import numpy as np

Weights = dict[str, np.ndarray]

# Pads training windows that are longer than their text. This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF
# Inference batch size (small enough for the hidden states to fit in the CPU cache) and time steps per chunk.
_LANES = 512
_STRIDE = 64
_CACHE_BLOCK_BYTES = 2**14
# Maximum segment size (segments are 50-100% of it) and warm-up length, in bytes. Both affect speed only, not results.
_SEGMENT = 2048
_RUN_UP = 256
# Hidden state differences up to this tolerance are treated as float32 rounding error.
_ROUNDING_TOLERANCE = 1e-5


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = values * 0.5
    np.tanh(result, out=result)
    result += 1
    result *= 0.5
    return result


def optimize_with_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place using Adam, with gradient clipping and a learning rate that decays to zero."""
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        gradients = gradient_fn()
        clip_divisor = max(
            1.0,
            float(
                np.sqrt(
                    sum(np.square(gradient).sum() for gradient in gradients.values())
                )
            ),
        )
        step_size = (
            rate
            * min(1, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moment[name] += 0.1 * (gradient / clip_divisor - first_moment[name])
            second_moment[name] += 0.01 * (
                np.square(gradient / clip_divisor) - second_moment[name]
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )


def _init_random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


class TwoLayerNetwork:
    """A binary classifier with one hidden ReLU layer and a single output logit."""

    def __init__(self, inputs: int, hidden: int, rng: np.random.Generator) -> None:
        self.weights = {
            "hidden": _init_random_weights(rng, hidden, inputs),
            "hidden_bias": np.zeros(hidden, np.float32),
            "output": _init_random_weights(rng, hidden),
            "output_bias": np.zeros(1, np.float32),
        }

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return (
            self._activations(features) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, decay: float
    ) -> Weights:
        """Return the gradients of the mean cross-entropy plus an L2 penalty of ``decay / 2`` times the squared weights."""
        activations = self._activations(features)
        error = (
            sigmoid(activations @ self.weights["output"] + self.weights["output_bias"])
            - labels
        ) / len(labels)
        hidden_error = np.outer(error, self.weights["output"]) * (activations > 0)
        return {
            "hidden": hidden_error.T @ features + decay * self.weights["hidden"],
            "hidden_bias": hidden_error.sum(0),
            "output": error @ activations + decay * self.weights["output"],
            "output_bias": error.sum(keepdims=True),
        }

    def _activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            features @ self.weights["hidden"].T + self.weights["hidden_bias"], 0
        )


class ByteTagger:
    """A bidirectional GRU that predicts class probabilities for every byte of a text.

    Texts are batched, so each time step advances many sequences at once. The two directions are stacked along the
    first axis of the weights and the hidden state: forward first, then backward.
    """

    def __init__(self, classes: int, hidden: int, rng: np.random.Generator) -> None:
        self.hidden = hidden
        self.weights = {
            "embedding": rng.normal(0, 1, (256, hidden)).astype(np.float32),
            "input": _init_random_weights(rng, 2, 3 * hidden, hidden),
            "state": _init_random_weights(rng, 2, 3 * hidden, hidden),
            "output": _init_random_weights(rng, 2, classes, hidden),
            "bias": np.zeros((classes, 1), np.float32),
        }

    def fresh_state(self, batch_size: int) -> np.ndarray:
        """Return the initial hidden state, with shape (direction, unit, batch)."""
        return np.zeros((2, self.hidden, batch_size), self.weights["state"].dtype)

    def read_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, byte) for the full texts in ``data``, delimited by ``offsets``.

        Each direction carries its hidden state across the entire text. Long texts are split into segments so they can
        still be batched, and each segment's initial state is estimated from a short warm-up. The estimate is then
        compared with the actual final state of the adjacent segment, and the segment is recomputed until they match.
        """
        splits = [
            np.linspace(start, end, (end - start) // _SEGMENT + 2, dtype=int)
            for start, end in pairwise(offsets)
        ]
        edges = np.unique(np.concatenate([offsets, *splits]))
        lengths = np.diff(edges)
        starts = np.stack([edges[:-1], edges[1:] - 1])
        cuts = np.flatnonzero(~np.isin(edges, offsets))
        initial_state = self.fresh_state(len(lengths))
        warmup_args = (
            edges[cuts] + [[-_RUN_UP], [_RUN_UP - 1]],
            np.full(len(cuts), _RUN_UP),
            self.fresh_state(len(cuts)),
        )
        initial_state[0][:, cuts], initial_state[1][:, cuts - 1] = self._read(
            data, *warmup_args
        )

        # The extra last row absorbs the logits of time steps that run past the end of a segment.
        logits = np.zeros(
            (len(data) + 1, len(self.weights["bias"])), initial_state.dtype
        )
        final_state = initial_state.copy()
        pending = np.arange(len(lengths))
        while len(pending):
            final_state[..., pending] = self._read(
                data,
                starts[:, pending],
                lengths[pending],
                initial_state[..., pending],
                logits,
            )
            expected_state = self.fresh_state(len(lengths))
            expected_state[0][:, cuts], expected_state[1][:, cuts - 1] = (
                final_state[0][:, cuts - 1],
                final_state[1][:, cuts],
            )
            pending = np.flatnonzero(
                (np.abs(expected_state - initial_state) > _ROUNDING_TOLERANCE).any(
                    (0, 1)
                )
            )[:_LANES]
            for segment in pending:
                (
                    initial_state[..., segment],
                    logits[edges[segment] : edges[segment + 1]],
                ) = (expected_state[..., segment], 0)
        for chunk in np.array_split(logits, len(logits) // _CACHE_BLOCK_BYTES + 1):
            chunk[:] = _softmax(np.add(chunk.T, self.weights["bias"], order="C")).T
        return logits[:-1].T

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window) for padded bytes of shape (position, window)."""
        return self._forward(
            _stack_bidirectional(windows), self.fresh_state(windows.shape[1]), []
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, state: np.ndarray | None = None
    ) -> Weights:
        """Return the gradients of the mean per-byte cross-entropy, using backpropagation through time.

        ``labels`` holds the class of every byte and has the same shape as ``windows``. Padding is masked out of the
        loss. The forward pass starts from ``state`` and updates it in place. Backpropagation is truncated at that state.
        """
        weights = self.weights
        hidden_size = self.hidden
        symbols = _stack_bidirectional(windows)
        tape = []
        error = self._forward(
            symbols,
            self.fresh_state(windows.shape[1]) if state is None else state,
            tape,
        )
        error -= labels[:, None] == np.arange(error.shape[1])[:, None]
        error *= (windows != PADDING_BYTE)[:, None] / np.count_nonzero(
            windows != PADDING_BYTE
        )
        grads = {name: np.zeros_like(value) for name, value in weights.items()}
        grads["bias"][:, 0] = error.sum((0, 2))
        d_state, d_embedded = 0, []
        for d_logits, step in zip(_stack_bidirectional(error)[::-1], reversed(tape)):
            embedded, prev_state, gates, recurrent_term, candidate, next_state = step
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            d_state = d_state + _batch_transpose(weights["output"]) @ d_logits
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_gates = (
                np.concatenate(
                    [d_candidate * recurrent_term, d_state * (prev_state - candidate)],
                    1,
                )
                * gates
                * (1 - gates)
            )
            d_input_proj = np.concatenate([d_gates, d_candidate], 1)
            d_state_proj = np.concatenate([d_gates, d_candidate * reset], 1)
            grads["output"] += d_logits @ _batch_transpose(next_state)
            grads["input"] += d_input_proj @ embedded
            grads["state"] += d_state_proj @ _batch_transpose(prev_state)
            d_embedded.append(_batch_transpose(d_input_proj) @ weights["input"])
            d_state = (
                d_state * update + _batch_transpose(weights["state"]) @ d_state_proj
            )
        for unit, unit_grads in enumerate(
            np.array(d_embedded[::-1]).reshape(-1, hidden_size).T
        ):
            grads["embedding"][:, unit] = np.bincount(symbols.ravel(), unit_grads, 256)
        return grads

    def _read(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        state: np.ndarray,
        logits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Advance ``state`` over ``lengths`` bytes from each direction's start, accumulating into ``logits`` if given."""
        for batch in np.array_split(
            np.argsort(-lengths, kind="stable"), len(lengths) // _LANES + 1
        ):
            for offset in range(0, lengths[batch].max(initial=0), _STRIDE):
                batch = batch[lengths[batch] > offset]
                steps = np.arange(offset, offset + _STRIDE)[:, None]
                is_past_end = steps >= lengths[batch]
                positions = np.where(
                    is_past_end,
                    len(data),
                    [starts[0, batch] + steps, starts[1, batch] - steps],
                )
                symbols = data.take(positions, mode="clip").swapaxes(0, 1)
                chunk_logits, state[..., batch] = self._advance(
                    symbols, state.take(batch, axis=2), (~is_past_end).sum(1)
                )
                if logits is not None:
                    # Viewing each row as a single void scalar makes the scatter several times faster.
                    rows = logits.view(f"V{logits[0].nbytes}")[:, 0]
                    for dir_positions, dir_logits in zip(
                        positions, chunk_logits.swapaxes(0, 1)
                    ):
                        rows[dir_positions] = (
                            logits.take(dir_positions, axis=0) + dir_logits
                        ).view(rows.dtype)[..., 0]
        return state

    def _forward(
        self, symbols: np.ndarray, state: np.ndarray, tape: list[tuple]
    ) -> np.ndarray:
        logits, state[:] = self._advance(
            symbols, state.copy(), repeat(symbols.shape[2]), tape
        )
        return _softmax(
            _batch_transpose(logits[:, 0] + logits[::-1, 1]) + self.weights["bias"]
        )

    def _advance(
        self,
        symbols: np.ndarray,
        state: np.ndarray,
        active_counts: Iterable[int],
        tape: list[tuple] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the GRU and return logits of shape (position, direction, batch, class) and the final hidden state.

        ``active_counts`` gives the number of leading sequences in the batch to update at each time step. If ``tape``
        is given, every step is recorded for backpropagation, and padding bytes also leave the state unchanged.
        """
        weights, hidden_size = self.weights, self.hidden
        logits = np.empty((*symbols.shape, len(weights["bias"])), state.dtype)
        output_weights = _batch_transpose(weights["output"]).copy()
        for step_symbols, step_logits, num_active in zip(
            symbols, logits, active_counts
        ):
            embedded = weights["embedding"].take(step_symbols, axis=0)
            input_proj = weights["input"] @ _batch_transpose(embedded)
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            gates[:, hidden_size:, num_active:] = 1
            if tape is not None:
                np.maximum(
                    gates[:, hidden_size:],
                    (step_symbols == PADDING_BYTE)[:, None],
                    out=gates[:, hidden_size:],
                )
            candidate = gates[:, :hidden_size] * state_proj[:, 2 * hidden_size :]
            candidate += input_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[:, hidden_size:]
            state += candidate
            np.matmul(_batch_transpose(state), output_weights, out=step_logits)
            if tape is not None:
                tape.append(
                    (
                        embedded,
                        prev_state,
                        gates,
                        state_proj[:, 2 * hidden_size :],
                        candidate,
                        state,
                    )
                )
        return logits, state


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities in place, with classes along the second-to-last axis."""
    logits -= logits.max(-2, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(-2, keepdims=True)
    return logits


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], 1)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)
