"""Test the analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from idlemast.llm import networks
from idlemast.llm.networks import PADDING_BYTE, ByteTagger, TwoLayerNetwork


def assert_gradients(
    weights: dict, loss_fn: Callable[[], float], gradients: dict
) -> None:
    rng = np.random.default_rng(1)
    for name, initial_value in list(weights.items()):
        direction = rng.normal(size=initial_value.shape)
        losses = []
        for step in (1e-6, -1e-6, 0):
            weights[name] = initial_value + step * direction
            losses.append(loss_fn())
        assert np.isclose(
            (losses[0] - losses[1]) / 2e-6,
            (gradients[name] * direction).sum(),
            rtol=1e-4,
        ), name


def test_backpropagation_through_time():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(classes=3, hidden=5, rng=rng)
    tagger.weights = {
        name: value.astype(float) for name, value in tagger.weights.items()
    }
    windows = rng.integers(97, 105, (9, 4)).astype(np.uint8)
    labels = rng.integers(0, 3, (9, 4))
    windows[6:, 0] = PADDING_BYTE

    def compute_loss() -> float:
        label_probs = np.take_along_axis(
            tagger.probabilities(windows), labels[:, None], 1
        )[:, 0]
        return -np.log(label_probs[windows != PADDING_BYTE]).mean()

    assert_gradients(tagger.weights, compute_loss, tagger.gradients(windows, labels))


def test_tagger_uses_bidirectional_context():
    tagger = ByteTagger(classes=2, hidden=4, rng=np.random.default_rng(0))
    windows = np.array([list(b"abcde"), list(b"xbcde"), list(b"abcdx")], np.uint8).T
    baseline, changed_start, changed_end = tagger.probabilities(windows)[2, 0]
    assert baseline != changed_start and baseline != changed_end


@pytest.mark.parametrize("remembers_long", [False, True])
def test_inference_matches_reference_gru_for_any_text_length(
    monkeypatch, remembers_long
):
    for name, value in {"_SEGMENT": 128, "_RUN_UP": 40, "_LANES": 4}.items():
        monkeypatch.setattr(networks, name, value)
    rng = np.random.default_rng(0)
    tagger = ByteTagger(classes=3, hidden=4, rng=rng)
    weights = tagger.weights
    if remembers_long:
        # Saturate the update gates so that every hidden state estimated from a warm-up window is wrong.
        weights["embedding"][:, 0], weights["input"][:, 4:8, 0] = 1, 6

    def compute_logits(text: np.ndarray, direction: int) -> np.ndarray:
        state, logits = np.zeros(4), []
        for byte in text:
            input_proj = weights["input"][direction] @ weights["embedding"][byte]
            state_proj = weights["state"][direction] @ state
            reset, update = np.split(
                1 / (1 + np.exp(-input_proj[:8] - state_proj[:8])), 2
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[8:] + reset * state_proj[8:]
            )
            logits.append(weights["output"][direction] @ state)
        return np.array(logits)

    lengths = [1, 129, 1500, 128, 65, 64, 64, 3]
    texts = [rng.integers(0, 256, length).astype(np.uint8) for length in lengths]
    exp_logits = np.exp(
        np.concatenate(
            [
                compute_logits(text, 0) + compute_logits(text[::-1], 1)[::-1]
                for text in texts
            ]
        ).T
        + weights["bias"]
    )
    assert np.allclose(
        tagger.read_texts(np.concatenate(texts), np.cumsum([0, *lengths])),
        exp_logits / exp_logits.sum(0),
        atol=1e-5,
    )


def test_padding_does_not_affect_predictions():
    tagger = ByteTagger(classes=2, hidden=4, rng=np.random.default_rng(0))
    padded = np.array([[*b"abc", PADDING_BYTE, PADDING_BYTE]], np.uint8)
    assert np.allclose(
        tagger.probabilities(padded.T)[:3, :, 0].T,
        tagger.read_texts(padded[0, :3], np.array([0, 3])),
    )


def test_two_layer_network_gradients():
    rng = np.random.default_rng(0)
    network = TwoLayerNetwork(inputs=6, hidden=4, rng=rng)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    features = rng.normal(size=(20, 6))
    labels = rng.integers(0, 2, 20)

    def compute_loss() -> float:
        logits = network.logits(features)
        l2_penalty = sum((network.weights[n] ** 2).sum() for n in ("hidden", "output"))
        return np.mean(np.logaddexp(0, logits) - labels * logits) + 0.05 * l2_penalty

    assert_gradients(
        network.weights, compute_loss, network.gradients(features, labels, decay=0.1)
    )
