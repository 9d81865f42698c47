"""A small convolutional network that classifies documents from their raw bytes.

Each document is split into overlapping chunks. A convolution and max pooling extract features from each chunk, a hidden
layer maps them to a logit, and the sigmoid of the mean logit gives the document's probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyroom.llm.tasks import sizes_to_offsets

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
NUM_FILTERS = 32
KERNEL_BYTES = 5
HIDDEN_UNITS = 16

TRAINING_STEPS = 400
LEARNING_RATE = 0.02
DOCUMENTS_PER_STEP = 32

# Chunks randomly sampled per document in each training step. Their mean estimates the mean over all chunks.
CHUNKS_PER_STEP = 4

# Pads documents that are shorter than one chunk.
_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 16


def chunk_text(text: bytes) -> np.ndarray:
    """Split text into one row of byte ids per chunk. The last chunk is end-aligned; empty text is all padding."""
    byte_ids = np.frombuffer(text, np.uint8)
    if len(byte_ids) < CHUNK_BYTES:
        return np.append(
            byte_ids, np.full(CHUNK_BYTES - len(byte_ids), _PADDING_ID, np.uint16)
        )[None]
    last_start = len(byte_ids) - CHUNK_BYTES
    return sliding_window_view(byte_ids, CHUNK_BYTES)[
        [*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start]
    ]


class Network(NamedTuple):
    """Model weights. Each filter has one weight per offset and byte id, so convolution is a sum of table lookups."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialize a network that predicts a probability of 0.5 for every input."""
        filters = rng.normal(0, 0.1, (KERNEL_BYTES, _PADDING_ID + 1, NUM_FILTERS))
        hidden = rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS))
        weights = (
            filters,
            np.zeros(NUM_FILTERS),
            hidden,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probability(self, text: bytes) -> float:
        chunks = chunk_text(text)
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        _, logits = self._head(
            np.concatenate([self._responses(batch).max(axis=0) for batch in batches])
        )
        return float(_sigmoid(logits.mean(dtype=np.float64)))

    def gradient(
        self, documents: Sequence[np.ndarray], labels: np.ndarray
    ) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over a batch of chunked documents."""
        chunks = np.concatenate(documents)
        chunk_counts = np.array([len(doc_chunks) for doc_chunks in documents])
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        activations, logits = self._head(pooled)
        errors = (
            _sigmoid(
                np.add.reduceat(logits, sizes_to_offsets(chunk_counts)[:-1])
                / chunk_counts
            )
            - labels
        )

        grad_logits = np.repeat(errors / chunk_counts / len(chunk_counts), chunk_counts)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling passes the gradient only to the bytes in each filter's highest-scoring window per chunk.
        grad_filters = np.zeros_like(self.filters)
        for offset in range(KERNEL_BYTES):
            byte_ids = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset],
                (byte_ids, np.arange(NUM_FILTERS)),
                grad_pooled.astype(grad_filters.dtype),
            )
        return Network(
            grad_filters,
            grad_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, indexed by position, chunk and filter."""
        byte_ids = chunks.T.astype(np.intp, order="C")
        num_positions = CHUNK_BYTES - KERNEL_BYTES + 1
        feature_maps = self.filters[0].take(byte_ids[:num_positions], axis=0)
        for offset in range(1, KERNEL_BYTES):
            feature_maps += self.filters[offset].take(
                byte_ids[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias
        )
        return activations, activations @ self.output + self.output_bias


def train(
    texts: Sequence[bytes],
    labels: Sequence[float],
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Network:
    """Fit a network to labels in [0, 1] using Adam with linear learning rate decay. Empty input leaves it untrained."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    documents = [chunk_text(text) for text in texts]
    targets = np.array(labels)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if documents else ():
        indices = rng.integers(len(documents), size=DOCUMENTS_PER_STEP)
        batch = [
            documents[i][rng.permutation(len(documents[i]))[:CHUNKS_PER_STEP]]
            for i in indices
        ]
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, m, v, grad in zip(
            network,
            first_moments,
            second_moments,
            network.gradient(batch, targets[indices]),
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
