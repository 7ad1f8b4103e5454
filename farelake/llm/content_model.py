"""A conditional random field (CRF) over the DOM tree that separates content from boilerplate.

Each node has one of three states: ``FRAME`` if it only wraps the article, ``ARTICLE`` if it is the
article or contains some of its text, and ``CHROME`` if it contains none. A pairwise potential links
each node to its parent. An upward and a downward sum-product pass give exact marginals.

Each potential is the transition probability from the parent's state times the evidence for the
node's state. Evidence is weighted by the node's share of the page's prose, so its total does not
grow with the number of siblings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farelake.llm.descent import Weights, optimise_adam
from farelake.llm.dom_features import Forest

STATES = FRAME, ARTICLE, CHROME = range(3)
HIDDEN_SIZE = 32
BATCH_PAGES = 12


@dataclass(frozen=True)
class LabelledTree:
    """A training page, with each node's parent, depth, feature vector and ground-truth state."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    states: np.ndarray


def label_node_states(forest: Forest, is_content: np.ndarray) -> np.ndarray:
    """Derive each node's state from a mask of the text nodes that belong to the article."""
    counts = forest.gather(is_content)
    is_wrapper = (forest.of_children(np.maximum, counts) == forest.of_root(counts)) & (
        counts > 1
    )
    return np.where(counts == 0, CHROME, np.where(is_wrapper, FRAME, ARTICLE))


def _normalise(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along the last axis."""
    max_logits = np.maximum.reduce([logits[..., state] for state in STATES])
    exp_logits = np.exp(logits - max_logits[..., None])
    totals = exp_logits @ np.ones(len(STATES))
    return exp_logits / totals[..., None], max_logits + np.log(totals)


def sum_product(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Compute pairwise marginals from log ``potentials``, both ``[node, parent state, state]``.

    A root's parent state is fixed to ``FRAME``.
    """
    child_messages = np.zeros(potentials.shape[:2])
    joint = np.empty(potentials.shape)
    for level in reversed(forest.levels):
        joint[level], messages = _normalise(
            potentials[level] + child_messages[level, None, :]
        )
        if level is not forest.levels[0]:
            np.add.at(child_messages, forest.parents[level], messages)
    joint[forest.levels[0], ARTICLE:] = 0
    for level in forest.levels[1:]:
        joint[level] *= joint[forest.parents[level]].sum(axis=1)[:, :, None]
    return joint


@dataclass(frozen=True)
class ContentModel:
    """Maps node features to CRF potentials. The ``weights`` can be saved with ``numpy.savez``."""

    weights: Weights

    @classmethod
    def fit(
        cls, trees: Sequence[LabelledTree], steps: int, seed: int = 0
    ) -> ContentModel:
        """Train a model by maximising the conditional likelihood of the ground-truth states."""
        rng = np.random.default_rng(seed)
        output_size = (len(STATES) + 1) * len(STATES)
        model = cls(
            {
                "hidden": rng.normal(0, 0.3, (trees[0].features.shape[1], HIDDEN_SIZE)),
                "hidden_bias": np.zeros(HIDDEN_SIZE),
                "output": rng.normal(0, 0.01, (HIDDEN_SIZE, output_size)),
                "output_bias": np.zeros(output_size),
            }
        )

        def compute_batch_gradient() -> Weights:
            batch_indices = rng.integers(len(trees), size=BATCH_PAGES)
            return model.gradient([trees[index] for index in batch_indices])

        optimise_adam(
            model.weights, compute_batch_gradient, steps, rate=0.02, decay=0.02
        )
        return model

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's hidden activations, transition probabilities and log potentials."""
        weights = self.weights
        hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
        outputs = hidden @ weights["output"] + weights["output_bias"]
        logits, evidence = np.split(
            outputs.reshape(len(features), -1, len(STATES)), [-1], axis=1
        )
        transitions, log_norm = _normalise(logits)
        return (
            hidden,
            transitions,
            logits - log_norm[..., None] + features[:, :1, None] * evidence,
        )

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Return the log potentials, indexed by ``[node, parent state, state]``."""
        return self._layers(features)[2]

    def content_marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the probability that each node contains article text."""
        return 1 - sum_product(forest, self.potentials(features))[:, :, CHROME].sum(
            axis=1
        )

    def gradient(self, trees: Sequence[LabelledTree]) -> Weights:
        """Compute the negative log-likelihood gradient from expected minus observed state pairs."""
        forest = Forest.of(
            [tree.parents for tree in trees], [tree.depths for tree in trees]
        )
        features = np.concatenate([tree.features for tree in trees])
        states = np.concatenate([tree.states for tree in trees])
        parent_states = states[forest.parents]
        parent_states[forest.levels[0]] = FRAME

        hidden, transitions, potentials = self._layers(features)
        grad_potentials = sum_product(forest, potentials)
        grad_potentials[np.arange(len(states)), parent_states, states] -= 1
        grad_logits = grad_potentials - transitions * grad_potentials.sum(
            axis=2, keepdims=True
        )
        grad_evidence = features[:, :1, None] * grad_potentials.sum(
            axis=1, keepdims=True
        )
        grad_output = np.concatenate([grad_logits, grad_evidence], axis=1).reshape(
            len(states), -1
        )
        grad_hidden = grad_output @ self.weights["output"].T * (hidden > 0)
        return {
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(axis=0),
        }
