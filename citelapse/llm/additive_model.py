"""A generalised additive classifier with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of table lookups, one per feature and one per selected feature pair. The
tables are learned by cyclic gradient boosting: shallow trees are fitted to one term at a time with
a small learning rate, so that the effect of correlated features is spread across them.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size and training."""

    max_bins: int = 64
    rounds: int = 60
    n_pairs: int = 8
    pair_rounds: int = 20
    learning_rate: float = 0.1
    shrinkage: float = 1.0


@dataclass
class AdditiveModel:
    """A model with bin edges per feature (``cuts``) and bin-indexed score ``tables`` per term."""

    intercept: float
    cuts: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.stack(list(map(np.searchsorted, self.cuts, features.T)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[*bins[list(term)]]
        return _sigmoid(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If a class is missing, it predicts the smoothed base rate."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    bin_edges = [_compute_bin_edges(values, params.max_bins) for values in features.T]
    model = AdditiveModel(
        float(np.log((n_positive + 1) / (n_negative + 1))), bin_edges, {}
    )
    if n_positive and n_negative:
        trainer = _Trainer(model, model.bins(features), labels, params)
        non_constant = [
            feature for feature, edges in enumerate(bin_edges) if len(edges)
        ]
        trainer.boost([(feature,) for feature in non_constant], params.rounds)
        pairs = trainer.strongest(list(combinations(non_constant, 2)))
        trainer.boost(pairs, params.pair_rounds)
    return model


class _Trainer:
    """Histogram-based Newton boosting on the logistic loss."""

    def __init__(
        self,
        model: AdditiveModel,
        bins: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams,
    ):
        self.model = model
        self.bins = bins
        self.labels = labels
        self.boosting = params
        self.log_odds = np.full(len(labels), model.intercept)

    def boost(self, terms: list[Term], rounds: int) -> None:
        """Cycle through ``terms`` for ``rounds`` rounds, adding one tree to each term's table."""
        for term in terms * rounds:
            histogram = self._histogram(term, self._derivatives())
            tree = (
                self._intervals(histogram)
                if len(term) == 1
                else self._quadrants(histogram)[0]
            )
            step = self.boosting.learning_rate * tree
            self.model.tables[term] = self.model.tables.get(term, 0) + step
            self.log_odds += step[*self.bins[list(term)]]

    def strongest(self, pairs: list[Term]) -> list[Term]:
        """Return the top feature pairs by four-quadrant split gain on the current residuals."""
        derivatives = self._derivatives()
        gains = {
            pair: self._quadrants(self._histogram(pair, derivatives))[1]
            for pair in pairs
        }
        return sorted(pairs, key=gains.get, reverse=True)[: self.boosting.n_pairs]

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        predicted = _sigmoid(self.log_odds)
        return self.labels - predicted, predicted * (1 - predicted)

    def _histogram(
        self, term: Term, derivatives: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Sum the residuals and the Hessians for each cell of a term's table."""
        shape = [len(self.model.cuts[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(self.bins[list(term)], shape)
        sums = [
            np.bincount(cell_indices, values, np.prod(shape)) for values in derivatives
        ]
        return np.reshape(sums, (2, *shape))

    def _leaf(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] / (sums[1] + self.boosting.shrinkage)

    def _gain(self, *leaves: np.ndarray) -> np.ndarray:
        return sum(sums[0] * self._leaf(sums) for sums in leaves)

    def _intervals(self, histogram: np.ndarray, depth: int = 2) -> np.ndarray:
        """Fit a greedy tree on one feature and return the leaf value of each bin."""
        n_bins = histogram.shape[1]
        total = histogram.sum(axis=1, keepdims=True)
        if depth == 0 or n_bins == 1:
            return np.full(n_bins, self._leaf(total))
        left = histogram.cumsum(axis=1)[:, :-1]
        children = np.split(
            histogram, [_middle_argmax(self._gain(left, total - left)) + 1], 1
        )
        return np.concatenate([self._intervals(child, depth - 1) for child in children])

    def _quadrants(self, histogram: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the per-cell values and the gain of the best tree with one split per feature."""
        sums = histogram.cumsum(axis=1).cumsum(axis=2)
        top_left = sums[:, :-1, :-1]
        top = sums[:, :-1, -1:]
        left = sums[:, -1:, :-1]
        leaves = [
            top_left,
            top - top_left,
            left - top_left,
            sums[:, -1:, -1:] - top - left + top_left,
        ]
        gains = self._gain(*leaves)
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        values = np.reshape([self._leaf(leaf[:, i, j]) for leaf in leaves], (2, 2))
        rows, columns = np.indices(histogram.shape[1:])
        return values[(rows > i).astype(int), (columns > j).astype(int)], gains[i, j]


def _middle_argmax(gains: np.ndarray) -> int:
    """Return the best split. Empty bins cause ties; the middle one maximises the margin."""
    best_splits = np.flatnonzero(gains == gains.max())
    return best_splits[len(best_splits) // 2]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges for gaps between clusters."""
    if not len(values):
        return np.empty(0)
    levels = np.linspace(0, 1, max_bins // 2)
    edges = np.union1d(
        np.quantile(values, levels), values.min() + levels * np.ptp(values)
    )
    return edges[edges < values.max()]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
