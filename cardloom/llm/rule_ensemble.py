"""RuleFit: a sparse, interpretable rule model (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow gradient-boosted trees generate candidate rules, one for the path to each node. L1-regularized (lasso) logistic
regression then selects a small subset and fits their weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_BINS = 128
_LEARNING_RATE = 0.3
_MIN_NODE_ROWS = 2
_NEWTON_STEPS, _SWEEPS = 15, 20

# (feature index, whether the value must exceed the threshold, threshold)
Split = tuple[int, bool, float]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]
    weight: float

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if {' and '.join(map(str, self.conditions))}"

    def column(self, features: Column) -> Column:
        is_match = reduce(
            and_, (condition.column(features) for condition in self.conditions)
        )
        return F.when(is_match, self.weight).otherwise(0.0)


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.3f} always", *map(str, self.rules)])

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct of features."""
        log_odds = _balanced_sum(
            [F.lit(self.intercept), *(rule.column(features) for rule in self.rules)]
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_rule_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    trees: int,
    depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. If either class is missing, the model predicts the smoothed positive rate."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior)

    # Deduplicate paths that select the same rows, keeping the shortest.
    paths = sorted(
        _iter_boosted_tree_paths(features, labels, prior, trees, depth),
        key=len,
        reverse=True,
    )
    paths = list(
        {
            np.packbits(_evaluate_path(path, features)).tobytes(): path
            for path in paths
        }.values()
    )
    intercept, *weights = fit_lasso_logistic(
        np.array([_evaluate_path(path, features) for path in [(), *paths]]),
        labels,
        penalty,
    )
    rules = [
        Rule(
            tuple(
                Condition(feature_names[feature], above, threshold)
                for feature, above, threshold in path
            ),
            float(weight),
        )
        for path, weight in zip(paths, weights)
        if weight
    ]
    return RuleEnsemble(
        float(intercept), tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def fit_lasso_logistic(
    terms: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one weight per row of the boolean matrix ``terms``. The first row is the unpenalized intercept.

    Minimizes the mean log loss plus ``penalty`` times the L1 norm of the weights. Each Newton step solves its
    quadratic approximation by coordinate descent, followed by a backtracking line search.
    """
    # Collapse samples with identical terms and label into one weighted sample.
    packed = np.ascontiguousarray(np.packbits(np.vstack([terms, labels > 0]), axis=0).T)
    _, unique_indices, counts = np.unique(
        packed.view(f"V{packed.shape[1]}"), return_index=True, return_counts=True
    )
    terms, labels, sample_weights = (
        terms[:, unique_indices].astype(float),
        labels[unique_indices],
        counts / len(labels),
    )
    penalties = np.append(0, np.full(len(terms) - 1, penalty))

    def loss(weights: np.ndarray) -> float:
        log_odds = weights @ terms
        return sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(len(terms))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(weights @ terms)
        neg_grad = terms @ (sample_weights * (labels - predicted))
        active = np.flatnonzero((weights != 0) | (np.abs(neg_grad) >= penalties))
        hessian = (
            terms[active]
            * (sample_weights * np.maximum(predicted * (1 - predicted), 1e-6))
        ) @ terms[active].T
        step = np.zeros(len(terms))
        step[active] = (
            _coordinate_descent(
                hessian, neg_grad[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        current_loss = loss(weights)
        while loss(weights + step) > current_loss + 1e-12:
            step /= 2
        weights += step
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    neg_grad: np.ndarray,
    initial: np.ndarray,
    penalties: np.ndarray,
) -> list:
    weights = initial.tolist()
    diagonal = hessian.diagonal().tolist()
    for _ in range(_SWEEPS):
        for term, penalty in enumerate(penalties.tolist()):
            target = neg_grad.item(term) + diagonal[term] * weights[term]
            new_weight = (target - max(-penalty, min(penalty, target))) / diagonal[term]
            if new_weight != weights[term]:
                neg_grad = neg_grad - (new_weight - weights[term]) * hessian[term]
                weights[term] = new_weight
    return weights


def _iter_boosted_tree_paths(
    features: np.ndarray, labels: np.ndarray, prior: float, trees: int, depth: int
) -> Iterator[tuple[Split, ...]]:
    """Grow gradient-boosted trees, each on a random half of the features, and yield the path to every non-root node."""
    bin_edges = np.quantile(features, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0).T
    binned = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, features.T)
        ],
        np.uint8,
    )
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(0)
    for _ in range(trees):
        predicted = _sigmoid(log_odds)
        all_residuals = labels - predicted
        all_hessians = predicted * (1 - predicted)
        sampled_features = rng.permutation(len(binned))[: -(-len(binned) // 2)].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            residuals, hessians = all_residuals[rows], all_hessians[rows]
            candidates = sampled_features if len(path) < depth else []
            splits = [
                (*_find_best_split(binned[feature, rows], residuals, hessians), feature)
                for feature in candidates
            ]
            gain, split_bin, feature = max(splits, default=(0, None, None))
            if gain <= 0:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
                )
                continue
            threshold = _refine_threshold(
                split_bin,
                binned[feature, rows],
                features[rows, feature],
                residuals,
                hessians,
            )
            for above in (False, True):
                child_path = (*path, (feature, above, threshold))
                nodes.append(
                    (child_path, rows[(features[rows, feature] > threshold) == above])
                )
                yield child_path


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the gain of a node's best split and the last bin of its left child."""
    n_left, res_left, hess_left = (
        np.bincount(bins, weights).cumsum() for weights in (None, residuals, hessians)
    )
    scores = res_left**2 / (hess_left + 1) + (res_left[-1] - res_left) ** 2 / (
        hess_left[-1] - hess_left + 1
    )
    gains = np.where(
        np.minimum(n_left, n_left[-1] - n_left) >= _MIN_NODE_ROWS,
        scores - scores[-1],
        -np.inf,
    )
    return gains.max(), int(gains.argmax())


def _refine_threshold(
    split_bin: int,
    bins: np.ndarray,
    values: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> float:
    """Search all values in the two bins adjacent to a split and return the best midpoint, which maximizes the margin."""
    fine_bins = np.searchsorted(
        np.unique(values[(bins == split_bin) | (bins == bins[bins > split_bin].min())]),
        values,
    )
    is_left = fine_bins <= _find_best_split(fine_bins, residuals, hessians)[1]
    return float(values[is_left].max() + values[~is_left].min()) / 2


def _evaluate_path(path: Sequence[Split], features: np.ndarray) -> np.ndarray:
    masks = (
        (features[:, feature] > threshold) == above
        for feature, above, threshold in path
    )
    return reduce(and_, masks, np.ones(len(features), bool))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
