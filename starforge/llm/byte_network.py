"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each byte is embedded together with a repeat flag that
marks whether the sequence starting there occurred recently, since a narrow filter can't detect
repeated words. Each chunk is convolved with learned filters and max-pooled. The chunk features are
averaged, and a linear output layer produces the text's logit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starforge.llm.arrays import concat_ranges, pack_eight_grams

CHUNK_BYTES = 256
_OVERLAP = 16
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_REPEAT_LOOKBACK = 24
_EMBEDDING, _FILTER_WIDTH, _FILTERS = 8, 4, 24
_CHUNKS_PER_BATCH = 64
_STEPS = 300
_TEXTS_PER_CLASS = 16
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


class Network(NamedTuple):
    """Learned model parameters. `echo` is the embedding of the repeat flag."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Chunks:
    """Overlapping chunks of concatenated texts. Every text has at least one, even if empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        stride = CHUNK_BYTES - _OVERLAP
        self.counts = np.maximum(1, -(-(lengths - _OVERLAP) // stride))
        self.firsts = np.cumsum(self.counts) - self.counts
        self._lengths = np.repeat(lengths, self.counts)
        last_start = (self._lengths - CHUNK_BYTES).clip(0)
        relative_starts = np.minimum(concat_ranges(self.counts) * stride, last_start)
        self._starts = np.repeat(offsets[:-1], self.counts) + relative_starts
        self._windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        in_text = np.arange(CHUNK_BYTES) < self._lengths[index, None]
        return np.where(in_text, self._windows[self._starts[index]], np.uint8(_PADDING))


def predict_proba(network: Network, chunks: Chunks) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    logits = np.empty(len(chunks))
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = slice(start, start + _CHUNKS_PER_BATCH)
        _, feature_maps = _convolve(network, encode_inputs(chunks[batch]))
        logits[batch] = _pool_features(network, feature_maps) @ network.output
    return _sigmoid(
        np.add.reduceat(logits, chunks.firsts) / chunks.counts + network.bias
    )


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, prior: float, seed: int = 0
) -> Network:
    """Train a network with Adam on texts, each given as a matrix of chunks.

    Batches are class-balanced, and the output bias is then adjusted to the `prior` probability of
    label 1. If either class is missing, the network predicts the prior for every text.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, class_indices)):
        input_ids = [encode_inputs(chunks) for chunks in texts]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch = np.concatenate(
                [rng.choice(rows, _TEXTS_PER_CLASS) for rows in class_indices]
            )
            grads = compute_gradient(
                network, [input_ids[row] for row in batch], labels[batch]
            )
            learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
            for param, grad, m, v in zip(network, grads, first_moments, second_moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
                param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return network._replace(bias=network.bias + np.log(prior / (1 - prior)))


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random embeddings and filters. The zeroed output layer always predicts 0.5."""

    def random_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    return Network(
        embedding=random_normal(0.1, 256, _EMBEDDING),
        echo=random_normal(0.5, _EMBEDDING),
        filters=random_normal(0.2, _FILTERS, _FILTER_WIDTH * _EMBEDDING),
        filter_bias=np.zeros(_FILTERS, np.float32),
        output=np.zeros(_FILTERS, np.float32),
        bias=np.zeros(1, np.float32),
    )


def compute_gradient(
    network: Network, texts: Sequence[np.ndarray], labels: np.ndarray
) -> Network:
    """Compute the mean log loss gradient, backpropagating only through each filter's argmax."""
    input_ids = np.concatenate(texts)
    counts = np.array([len(chunks) for chunks in texts])
    windows, feature_maps = _convolve(network, input_ids)
    features = _pool_features(network, feature_maps)
    mean_features = (
        np.add.reduceat(features, np.cumsum(counts) - counts) / counts[:, None]
    )
    grad_logits = (
        _sigmoid(mean_features @ network.output + network.bias) - labels
    ) / len(labels)

    grad_features = np.outer(
        np.repeat(grad_logits / counts, counts), network.output
    ) * (features > 0)
    chunk_idx = np.arange(len(input_ids))[:, None]
    max_pos = feature_maps.argmax(axis=2).T
    pooled_ids = input_ids[
        chunk_idx[..., None], max_pos[..., None] + np.arange(_FILTER_WIDTH)
    ].ravel()
    grad_inputs = (grad_features[..., None] * network.filters).reshape(-1, _EMBEDDING)
    grad_plain, grad_repeat = np.split(
        np.column_stack([np.bincount(pooled_ids, x, 512) for x in grad_inputs.T]), 2
    )
    return Network(
        embedding=grad_plain + grad_repeat,
        echo=grad_repeat.sum(axis=0),
        filters=np.einsum("cf,cfw->fw", grad_features, windows[chunk_idx, max_pos]),
        filter_bias=grad_features.sum(axis=0),
        output=grad_logits @ mean_features,
        bias=grad_logits.sum(keepdims=True),
    )


def encode_inputs(chunks: np.ndarray) -> np.ndarray:
    """Map bytes to input ids, adding 256 where the 8-gram also occurs in the lookback window."""
    grams = pack_eight_grams(chunks.ravel())[:-1].reshape(chunks.shape)[:, :-7].copy()
    is_repeat = np.zeros(chunks.shape, bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[:, lag:-7] |= grams[:, lag:] == grams[:, :-lag]
    return chunks + (is_repeat & (chunks != _PADDING)) * np.int16(256)


def _convolve(network: Network, input_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return input windows by (chunk, position) and feature maps by (filter, chunk, position)."""
    embedding_table = np.concatenate(
        [network.embedding, network.embedding + network.echo]
    )
    embedded = embedding_table.take(input_ids, axis=0).reshape(len(input_ids), -1)
    windows = sliding_window_view(embedded, _FILTER_WIDTH * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    feature_maps = network.filters @ windows.reshape(-1, windows.shape[2]).T
    return windows, feature_maps.reshape(_FILTERS, len(input_ids), -1)


def _pool_features(network: Network, feature_maps: np.ndarray) -> np.ndarray:
    return np.maximum(feature_maps.max(axis=2).T + network.filter_bias, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
