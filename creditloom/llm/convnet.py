"""A small byte-level convolutional network, trained with Adam.

Each text is split into overlapping chunks, whose bytes are embedded and convolved. Max pooling
keeps each filter's top response and its margin over the second highest, which is zero for repeated
text. These features feed a hidden layer, which is averaged over all chunks to give one probability
per text. The overlap ensures that every filter window is fully contained in at least one chunk.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

CHUNK_BYTES = 96
FILTER_BYTES = 6

_STRIDE = CHUNK_BYTES - FILTER_BYTES
_EMBEDDING, _FILTERS, _HIDDEN = 8, 48, 32
# Top-2 margins are much smaller than responses and would be learned too slowly without scaling.
_LEAD_SCALE = 8
# This byte never occurs in UTF-8, so it is safe padding for texts shorter than a chunk.
_PADDING = b"\xff"
_CHUNKS_AT_ONCE, _CHUNKS_IN_CACHE = 256, 24
_EXAMPLES_PER_STEP, _CHUNKS_PER_EXAMPLE = 48, 6
_LEARNING_RATE, _WEIGHT_DECAY = 0.03, 0.1


def index_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding window view of the texts, each chunk's row in it, and chunk counts per text."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    sizes = np.array([len(text) for text in padded])
    counts = 1 - (CHUNK_BYTES - sizes) // _STRIDE
    chunk_offsets = np.minimum(
        concat_ranges(0, counts) * _STRIDE, np.repeat(sizes - CHUNK_BYTES, counts)
    )
    view = sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)
    return view, np.repeat(sizes_to_offsets(sizes)[:-1], counts) + chunk_offsets, counts


class ByteConvNet(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([weights.ravel() for weights in self])

    def with_weights(self, flat_weights: np.ndarray) -> "ByteConvNet":
        """Return a network of the same shape with weights taken from a flat vector."""
        parts = np.split(
            flat_weights, np.cumsum([weights.size for weights in self])[:-1]
        )
        return ByteConvNet(
            *(part.reshape(weights.shape) for part, weights in zip(parts, self))
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        view, starts, counts = index_chunks(texts)
        chunk_logits = np.empty(len(starts))
        for offset in range(0, len(starts), _CHUNKS_AT_ONCE):
            batch = slice(offset, offset + _CHUNKS_AT_ONCE)
            chunk_logits[batch] = (
                self.activations(self.pooled(view[starts[batch]])) @ self.output
            )
        return _sigmoid(
            np.bincount(sizes_to_segment_ids(counts), chunk_logits) / counts
            + self.output_bias
        )

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in each filter window, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)
        return windows[:, ::_EMBEDDING].swapaxes(0, 1)

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Return each chunk's max-pooled filter responses, followed by their scaled top-2 margins."""
        top1, top2 = np.full((2, len(chunks), _FILTERS), -np.inf, self.filters.dtype)
        for window in self.windows(chunks):
            response = window @ self.filters
            np.maximum(top2, np.minimum(top1, response), out=top2)
            np.maximum(top1, response, out=top1)
        return _build_features(top1, top2)

    def peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of the top 2 responses, by rank, chunk and filter."""
        windows = np.ascontiguousarray(self.windows(chunks).swapaxes(0, 1))
        responses = (self.filters.T @ windows.swapaxes(1, 2)).reshape(
            len(chunks) * _FILTERS, -1
        )
        rows = np.arange(len(responses))
        top_indices = []
        top_values = []
        for _ in range(2):
            top_indices.append(responses.argmax(axis=1))
            top_values.append(responses[rows, top_indices[-1]])
            responses[rows, top_indices[-1]] = -np.inf
        return np.reshape(top_indices, (2, -1, _FILTERS)), np.reshape(
            top_values, (2, -1, _FILTERS)
        )

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        """Compute the hidden layer activations for each chunk."""
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def gradients(
        self,
        chunks: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | float = 1.0,
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight array.

        All texts must have the same number of chunks. Each loss is scaled by its sample weight.
        """
        n_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        batches = np.array_split(chunks, -(-len(chunks) // _CHUNKS_IN_CACHE))
        top_indices, top_values = map(np.hstack, zip(*map(self.peaks, batches)))
        pooled = _build_features(*top_values)
        activations = self.activations(pooled)
        means = activations.reshape(n_texts, chunks_per_text, -1).mean(axis=1)

        grad_logit = (
            (_sigmoid(means @ self.output + self.output_bias) - labels)
            * sample_weights
            / n_texts
        )
        grad_hidden = np.outer(
            np.repeat(grad_logit / chunks_per_text, chunks_per_text), self.output
        )
        grad_hidden *= 1 - activations**2
        grad_max, grad_margin = np.hsplit(grad_hidden @ self.hidden.T, 2)
        grad_top_values = np.array(
            [grad_max + _LEAD_SCALE * grad_margin, -_LEAD_SCALE * grad_margin]
        )
        top_indices += np.arange(len(chunks))[:, None] * CHUNK_BYTES
        grad_embedding = np.zeros_like(self.embedding)
        grad_taps = []
        byte_ids = chunks.astype(np.int64)
        for offset, taps in enumerate(
            self.filters.reshape(FILTER_BYTES, _EMBEDDING, _FILTERS)
        ):
            flat_indices = byte_ids.take(top_indices + offset) * _FILTERS + np.arange(
                _FILTERS
            )
            grad_byte = np.bincount(
                flat_indices.ravel(), grad_top_values.ravel(), 256 * _FILTERS
            ).reshape(256, -1)
            grad_embedding += grad_byte @ taps.T
            grad_taps.append(self.embedding.T @ grad_byte)
        grad_filters = np.concatenate(grad_taps)
        grad_hidden_params = [pooled.T @ grad_hidden, grad_hidden.sum(axis=0)]
        return [
            grad_embedding,
            grad_filters,
            *grad_hidden_params,
            grad_logit @ means,
            grad_logit.sum(keepdims=True),
        ]


def init_network(rng: np.random.Generator) -> ByteConvNet:
    """Initialize a network with random filters that predicts 0.5 for every text."""
    fan_in = FILTER_BYTES * _EMBEDDING
    hidden = rng.normal(0, (2 * _FILTERS) ** -0.5, (2 * _FILTERS, _HIDDEN))
    weights = (
        rng.normal(0, 0.5, (256, _EMBEDDING)),
        rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
        # Pooled values are all positive, so many units would never activate without centering.
        hidden - hidden.mean(axis=0),
        np.zeros(_HIDDEN),
        np.zeros(_HIDDEN),
        np.zeros(1),
    )
    return ByteConvNet(*(array.astype(np.float32) for array in weights))


def train(
    initial_network: ByteConvNet,
    texts: Sequence[bytes],
    labels: np.ndarray,
    seed: int,
    min_steps: int = 1,
    lr_scale: float = 1.0,
) -> ByteConvNet:
    """Train a copy of the network for full epochs over all chunks, with labels in [0, 1].

    A text's chunks are interleaved into examples that each span the whole text. Examples are
    weighted so that every text has the same total weight. ``lr_scale`` scales the learning rate.
    """
    rng = np.random.default_rng(seed)
    network = ByteConvNet(*map(np.copy, initial_network))
    view, starts, counts = index_chunks(texts)
    n_examples = -(-counts // _CHUNKS_PER_EXAMPLE)
    text_ids = sizes_to_segment_ids(n_examples)[:, None]
    slots = (
        concat_ranges(0, n_examples)[:, None]
        + np.arange(_CHUNKS_PER_EXAMPLE) * n_examples[text_ids]
    )
    chunk_indices = (
        slots * counts[text_ids] // (_CHUNKS_PER_EXAMPLE * n_examples[text_ids])
    )
    examples = starts[sizes_to_offsets(counts)[text_ids] + chunk_indices]
    labels = np.repeat(labels, n_examples).astype(np.float32)
    sample_weights = np.repeat(n_examples.mean() / n_examples, n_examples).astype(
        np.float32
    )

    n_epochs = -(-min_steps * _EXAMPLES_PER_STEP // len(examples))
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(max(n_epochs, 1))]
    )
    n_steps = -(-len(order) // _EXAMPLES_PER_STEP)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, batch in enumerate(np.array_split(order, n_steps), start=1):
        gradients = network.gradients(
            view[examples[batch]], labels[batch], sample_weights[batch]
        )
        lr = (
            lr_scale
            * _LEARNING_RATE
            * min(1.0, 20 * step / n_steps, 2 * (1 - (step - 1) / n_steps))
        )
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            network, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
            weights -= lr * (update + _WEIGHT_DECAY * weights)
    return network


def _build_features(top1: np.ndarray, top2: np.ndarray) -> np.ndarray:
    return np.hstack([top1, _LEAD_SCALE * (top1 - top2)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
