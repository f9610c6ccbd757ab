"""A tree-structured conditional random field that classifies nodes as content or non-content.

The pairwise potential between a parent and child is a logistic function of the child's features,
with separate weights for each parent state. The unary potential scales the same features by the
node's `mass`, such as its fraction of the page's text, so a thousand comments influence their
container no more than a single long one. Sum-product message passing gives exact marginals.

Trees are concatenated and processed level by level, with a few vectorized operations per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

_L2_PENALTY = 0.02
_STEP, _MOMENTUM, _SMOOTHING = 0.2, 0.9, 0.99


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as flat node arrays. A root has depth 0 and is its own `parent`."""

    parent: np.ndarray
    depth: np.ndarray
    mass: np.ndarray
    features: Sequence[Sequence[str]]

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1])[1:]


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's probability of state 1, both marginal and given each parent state.

    `unary[state, node]` and `pairwise[parent_state, state, node]` are log-potentials.
    """
    subtree_scores = unary.copy()
    conditional = np.zeros_like(unary)
    for nodes in reversed(forest.levels):
        joint = pairwise[:, :, nodes] + subtree_scores[:, nodes]
        messages = np.logaddexp(joint[:, 0], joint[:, 1])
        conditional[:, nodes] = np.exp(joint[:, 1] - messages)
        np.add.at(subtree_scores[1], forest.parent[nodes], messages[1] - messages[0])
    marginal = np.exp(subtree_scores[1] - np.logaddexp(*subtree_scores))
    for nodes in forest.levels:
        parent_probs = _to_state_probabilities(marginal[forest.parent[nodes]])
        marginal[nodes] = (parent_probs * conditional[:, nodes]).sum(axis=0)
    return marginal, conditional


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with three rows of feature `weights`: parent state 0, parent state 1 and unary."""

    columns: dict[str, int]
    weights: np.ndarray

    @classmethod
    def fit(cls, forest: Forest, labels: np.ndarray, steps: int = 120) -> TreeModel:
        """Maximise the likelihood of `labels` with Adam; gradients are observed minus expected."""
        names = dict.fromkeys(chain.from_iterable(forest.features))
        model = cls(
            {name: idx for idx, name in enumerate(names)}, np.zeros((3, len(names) + 1))
        )
        nodes, columns = model._lookup(forest.features)
        moment1, moment2 = np.zeros((2, *model.weights.shape))
        for step in range(steps):
            unary, pairwise = model._potentials(forest, nodes, columns)
            marginal, conditional = sum_product(forest, unary, pairwise)
            prior = np.exp(pairwise[:, 1])
            observed = _to_state_probabilities(labels[forest.parent]) * (labels - prior)
            expected = _to_state_probabilities(marginal[forest.parent]) * (
                conditional - prior
            )
            pairwise_errors = (observed - expected) * (forest.depth > 0)
            errors = [*pairwise_errors, (labels - marginal) * forest.mass]
            grad = np.stack(
                [np.bincount(columns, row[nodes], len(names) + 1) for row in errors]
            )
            grad -= _L2_PENALTY * model.weights
            moment1 += (1 - _MOMENTUM) * (grad - moment1)
            moment2 += (1 - _SMOOTHING) * (grad**2 - moment2)
            model.weights[:] += (
                _STEP * (1 - step / steps) * moment1 / (np.sqrt(moment2) + 1)
            )
        return model

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node is content."""
        potentials = self._potentials(forest, *self._lookup(forest.features))
        return sum_product(forest, *potentials)[0]

    def _lookup(
        self, features: Sequence[Iterable[str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and weight column of every feature.

        Unknown features map to the last column, which is all zeros.
        """
        columns = [self.columns.get(name, -1) for name in chain.from_iterable(features)]
        return np.repeat(np.arange(len(features)), list(map(len, features))), np.array(
            columns
        )

    def _potentials(
        self, forest: Forest, nodes: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_nodes = len(forest.parent)
        scores = np.stack(
            [np.bincount(nodes, row[columns], n_nodes) for row in self.weights]
        )
        log_prob_non_content = -np.logaddexp(0, scores[:2])
        pairwise = np.stack(
            [log_prob_non_content, log_prob_non_content + scores[:2]], axis=1
        )
        return np.stack([np.zeros(n_nodes), forest.mass * scores[2]]), pairwise


def _to_state_probabilities(prob: np.ndarray) -> np.ndarray:
    return np.stack([1 - prob, prob])
