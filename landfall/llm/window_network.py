"""A feed-forward network that predicts a token from the tokens on both sides of it.

The embeddings of the context window are concatenated, so that position matters, and fed through one hidden layer.
The output is a hierarchical softmax (Morin and Bengio, 2005): a token's probability is the product of the branch
probabilities on its path in a Huffman tree. This is exactly normalised and costs about a dozen dot products per token.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

from landfall.llm.texts import sizes_to_offsets, concat_ranges

SCORING_BATCH_SIZE = 1_024
TRAINING_BATCH_SIZE = 512
# Adagrad learning rates for the per-token and per-node rows, and for the shared hidden layer.
ROW_RATE, LAYER_RATE = 0.15, 0.03


@dataclass(frozen=True)
class WindowNetwork:
    """A flat ``parameters`` vector and each token's Huffman path: internal nodes (``forks``) and branches (``turns``).

    The path of token ``t`` is the slice ``path_edges[t]:path_edges[t + 1]``. A branch is encoded as 1 or -1.
    """

    parameters: np.ndarray
    reach: int
    width: int
    path_edges: np.ndarray
    forks: np.ndarray
    turns: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, window_radius: int, width: int, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that ignores the context and predicts the unigram distribution of ``counts``."""
        log_odds, *paths = _build_huffman_tree(counts)
        num_rows = 2 * len(counts) + 2 * window_radius * width
        network = cls(
            np.zeros(num_rows * width, np.float32), window_radius, width, *paths
        )
        embeddings, hidden_weights, node_weights = network.tables
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        node_weights[:, -1] = log_odds
        return network

    @property
    def padding(self) -> int:
        """The padding token id, used for positions beyond either end of a text. It is never predicted."""
        return len(self.path_edges) - 1

    @property
    def tables(self) -> list[np.ndarray]:
        """Views of the parameters: the embeddings, the hidden layer weights and the internal node weights."""
        sizes = [self.padding + 1, 2 * self.reach * self.width]
        return np.split(self.parameters.reshape(-1, self.width), np.cumsum(sizes))

    def log_probabilities(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token at ``positions`` in a padded ``stream``, given its context."""
        scores = np.zeros(len(positions))
        node_weights = self.tables[2]
        for start in range(
            0, len(positions) if len(node_weights) else 0, SCORING_BATCH_SIZE
        ):
            batch_positions = positions[start : start + SCORING_BATCH_SIZE]
            path_indices, lengths = self.paths(stream[batch_positions])
            hidden = np.repeat(self.encode(stream, batch_positions)[2], lengths, 0)
            logits = np.einsum(
                "ij,ij->i", hidden, node_weights.take(self.forks.take(path_indices), 0)
            )
            odds_against = np.exp(
                np.minimum(-self.turns.take(path_indices) * logits, 30)
            )
            inverse_probs = np.multiply.reduceat(
                1 + odds_against.astype(np.float64), sizes_to_offsets(lengths)[:-1]
            )
            scores[start : start + SCORING_BATCH_SIZE] = -np.log(inverse_probs)
        return scores

    def encode(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context windows, their embeddings and the hidden activations, whose last unit is always 1."""
        embeddings, hidden_weights, _ = self.tables
        windows = stream.take(
            positions[:, None] + np.r_[-self.reach : 0, 1 : self.reach + 1]
        )
        inputs = embeddings.take(windows, 0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ hidden_weights)
        hidden[:, -1] = 1
        return windows, inputs, hidden

    def paths(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens' paths as indices into ``forks`` and ``turns``, and the length of each path."""
        lengths = self.path_edges[tokens + 1] - self.path_edges[tokens]
        return concat_ranges(self.path_edges[tokens], lengths), lengths


class Trainer:
    """Trains a copy of a network with Adagrad on the cross-entropy loss of masked tokens."""

    def __init__(self, network: WindowNetwork):
        self.network = replace(network, parameters=network.parameters.copy())
        self._tables = self.network.tables
        self._squares = [
            np.full((len(table), 1), 0.1, np.float32) for table in self._tables
        ]

    def learn(self, stream: np.ndarray, masked_positions: np.ndarray) -> None:
        """Train the network to predict the tokens at ``masked_positions`` in a padded ``stream``."""
        for start in range(0, len(masked_positions), TRAINING_BATCH_SIZE):
            self._step(stream, masked_positions[start : start + TRAINING_BATCH_SIZE])

    def _step(self, stream: np.ndarray, positions: np.ndarray) -> None:
        network, (_, hidden_weights, node_weights) = self.network, self._tables
        windows, inputs, hidden = network.encode(stream, positions)
        path_indices, lengths = network.paths(stream[positions])
        nodes = network.forks.take(path_indices)
        branch_signs = network.turns.take(path_indices)
        path_hidden = np.repeat(hidden, lengths, 0)
        path_weights = node_weights.take(nodes, 0)
        errors = (
            (
                np.tanh(np.einsum("ij,ij->i", path_hidden, path_weights) / 2)
                - branch_signs
            )
            / 2
        )[:, None]
        grad_hidden = np.add.reduceat(
            errors * path_weights, sizes_to_offsets(lengths)[:-1]
        ) * (1 - hidden**2)
        self._descend(
            0,
            *_sum_gradients_by_row(
                windows.ravel(),
                (grad_hidden @ hidden_weights.T).reshape(-1, network.width),
            ),
            ROW_RATE,
        )
        self._descend(
            1, np.arange(len(hidden_weights)), inputs.T @ grad_hidden, LAYER_RATE
        )
        self._descend(2, *_sum_gradients_by_row(nodes, errors * path_hidden), ROW_RATE)

    def _descend(
        self,
        table_index: int,
        rows: np.ndarray,
        grads: np.ndarray,
        learning_rate: float,
    ) -> None:
        accumulator = (
            self._squares[table_index].take(rows, 0)
            + np.einsum("ij,ij->i", grads, grads)[:, None] / grads.shape[1]
        )
        self._squares[table_index][rows] = accumulator
        self._tables[table_index][rows] = (
            self._tables[table_index].take(rows, 0)
            - learning_rate / np.sqrt(accumulator) * grads
        )


def _sum_gradients_by_row(
    rows: np.ndarray, grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and their summed gradients. Casting to the smallest dtype lets NumPy use radix sort."""
    order = np.argsort(rows.astype(np.min_scalar_type(rows.max())), kind="stable")
    rows = rows.take(order)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[starts], np.add.reduceat(grads.take(order, 0), starts)


def _build_huffman_tree(
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-odds of branch 1 at each internal node, and all token paths in the `WindowNetwork` layout."""
    vocab_size = len(counts)
    parents = np.full(2 * vocab_size - 1, -1)
    branch_signs = np.zeros(2 * vocab_size - 1, np.float32)
    log_odds = np.zeros(vocab_size - 1)
    heap = sorted(zip(counts.tolist(), range(vocab_size)))
    for node in range(vocab_size - 1):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left], parents[right], branch_signs[left], branch_signs[right] = (
            node,
            node,
            1,
            -1,
        )
        log_odds[node] = np.log(left_count / right_count)
        heapq.heappush(heap, (left_count + right_count, vocab_size + node))
    levels = []
    token_ids = np.arange(vocab_size)
    nodes = np.arange(vocab_size)
    while len(nodes):
        token_ids = token_ids[parents[nodes] >= 0]
        nodes = nodes[parents[nodes] >= 0]
        levels.append(np.array([token_ids, nodes], np.int32))
        nodes = vocab_size + parents[nodes]
    token_ids, nodes = np.concatenate(levels, axis=1)
    nodes = nodes[np.argsort(token_ids, kind="stable")]
    return (
        log_odds,
        sizes_to_offsets(np.bincount(token_ids, minlength=vocab_size)),
        parents[nodes].astype(np.int32),
        branch_signs[nodes],
    )
