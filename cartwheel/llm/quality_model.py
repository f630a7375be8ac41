"""An interpretable quality classifier: a generalized additive model with pairwise interactions.

The log-odds of a text are a sum of table lookups, one per feature and one per selected feature pair.
The tables are learned by cyclic gradient boosting of shallow trees, each fitted to a single feature
or pair. A low learning rate lets correlated features share their effect. Scoring sums the bin values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.arrays import to_list_array, flatten_list_array, logistic
from cartwheel.llm.frames import sample_labelled_docs, make_text_udf
from cartwheel.llm.text_features import FEATURES, extract_features

THRESHOLD = 0.5

# Limits the number of feature rows collected to the driver for training.
MAX_TRAINING_ROWS = 30_000

_FEATURE_QUANTILES, _PAIR_QUANTILES = 32, 8
_MAX_LEAVES = 3
_LEAF_SHRINKAGE = 1.0


class Term(NamedTuple):
    """A lookup table of log-odds contributions for one binned feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table. A value on an edge falls into the lower bin."""
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """An additive model consisting of an intercept and one lookup table per term."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        baseline = np.full(len(values), self.intercept)
        return logistic(
            sum(
                (term.table.ravel()[term.cells(values)] for term in self.terms),
                baseline,
            )
        )

    def as_table(
        self, spark: SparkSession, feature_names: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Serialize the model to a DataFrame with the ``log_odds`` of each cell of each ``term``.

        ``up_to`` holds the cell's inclusive upper bounds for its ``features``; a value belongs to the
        first matching cell. Term 0 is the intercept and has no features.
        """
        rows = [(0, [], [], self.intercept)]
        for term_id, term in enumerate(self.terms, 1):
            features = [feature_names[i] for i in term.features]
            upper_bounds = product(*([*edges.tolist(), np.inf] for edges in term.edges))
            rows += [
                (term_id, features, *cell)
                for cell in zip(upper_bounds, term.table.ravel().tolist(), strict=True)
            ]
        return spark.createDataFrame(
            rows,
            "term int, features array<string>, up_to array<double>, log_odds double",
        )

    @classmethod
    def from_table(
        cls, model_df: DataFrame, feature_names: Sequence[str] = FEATURES
    ) -> AdditiveModel:
        """Load a model from the output of :meth:`as_table`, regardless of row order."""
        intercept_row, *rows = sorted(model_df.collect())
        terms = []
        for _, term_rows in groupby(rows, lambda row: row.term):
            _, features, upper_bounds, log_odds = zip(*term_rows, strict=True)
            edges = tuple(
                np.unique(column)[:-1] for column in np.transpose(upper_bounds)
            )
            lookup_table = np.reshape(
                log_odds, [len(feature_edges) + 1 for feature_edges in edges]
            )
            terms.append(
                Term(tuple(map(feature_names.index, features[0])), edges, lookup_table)
            )
        return cls(intercept_row.log_odds, terms)


def fit_additive(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    num_rounds: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost a main effect per feature, then the top ``pairs`` interactions ranked by gain on the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), intercept)

    def init_terms(features_per_term: int, num_quantiles: int) -> list[Term]:
        edges = [_bin_edges(column, num_quantiles) for column in values.T]
        return [
            Term(
                features,
                tuple(edges[i] for i in features),
                np.zeros([len(edges[i]) + 1 for i in features]),
            )
            for features in combinations(range(len(edges)), features_per_term)
        ]

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        probs = logistic(margins)
        sums = [
            np.bincount(cells, weights, term.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> list[Term]:
        terms_with_cells = [(term, term.cells(values)) for term in terms]
        for term, cells in terms_with_cells * num_rounds:
            update = learning_rate * fit_tree(build_histograms(term, cells))
            term.table[:] += update
            margins[:] += update.ravel()[cells]
        return terms

    def score_interaction(term: Term) -> float:
        return (
            _gain(_quadrant_sums(build_histograms(term, term.cells(values))))
            .sum(axis=0)
            .max()
        )

    main_effects = boost(init_terms(1, _FEATURE_QUANTILES), _fit_interval_tree)
    top_interactions = sorted(
        init_terms(2, _PAIR_QUANTILES), key=score_interaction, reverse=True
    )[:pairs]
    return AdditiveModel(
        intercept, main_effects + boost(top_interactions, _fit_quadrant_tree)
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from the ``FEATURES`` of at most ``max_rows`` labelled texts.

    Null labels are ignored. If there are no labels, every text scores 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _feature_matrix(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    features_col = make_text_udf(docs.sparkSession, featurize, "array<double>")(
        "text"
    ).alias("features")
    sample_df = sample_labelled_docs(docs, labels, "quality", max_rows).select(
        "doc_id", "label", features_col
    )
    rows = sample_df.toArrow().sort_by("doc_id")
    return fit_additive(
        flatten_list_array(rows["features"])[0].reshape(-1, len(FEATURES)),
        rows["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, scoring its full text independently and without a shuffle.

    Null text is treated as empty. Other columns are ignored.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.probabilities(_feature_matrix(texts))),
        "double",
    )
    return docs.select("doc_id", score_udf("text").alias("score"))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_features(texts).values()))


def _bin_edges(column: np.ndarray, num_quantiles: int) -> np.ndarray:
    """Combine quantiles of all values and of distinct values; the latter add resolution for mostly-zero features."""
    if not len(column):
        return column
    levels = np.arange(num_quantiles) / num_quantiles
    return np.unique(
        [
            np.quantile(values, levels, method="lower")
            for values in (column, np.unique(column))
        ]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from its gradient and Hessian sums."""
    return sums[0] * _leaf_value(sums)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_SHRINKAGE)


def _fit_interval_tree(sums: np.ndarray) -> np.ndarray:
    """Greedily fit a tree with at most ``_MAX_LEAVES`` leaves and return the leaf value for each bin."""
    prefix_sums = np.pad(np.cumsum(sums, axis=1), ((0, 0), (1, 0)))

    def find_best_split(start: int, stop: int) -> tuple[float, int]:
        left = prefix_sums[:, start:stop] - prefix_sums[:, [start]]
        total = prefix_sums[:, [stop]] - prefix_sums[:, [start]]
        gains = _gain(left) + _gain(total - left) - _gain(total)
        return gains.max(), start + int(gains.argmax())

    splits = [0, sums.shape[1]]
    for _ in range(_MAX_LEAVES - 1):
        splits = sorted(
            {
                *splits,
                max(find_best_split(start, stop) for start, stop in pairwise(splits))[
                    1
                ],
            }
        )
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for a candidate split after each cell."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    top = prefix_sums[:, :, -1:]
    left = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    return np.stack(
        [
            prefix_sums,
            top - prefix_sums,
            left - prefix_sums,
            total - top - left + prefix_sums,
        ],
        axis=1,
    )


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    quadrants = _quadrant_sums(sums)
    split_row, split_column = np.unravel_index(
        _gain(quadrants).sum(axis=0).argmax(), sums.shape[1:]
    )
    rows, columns = np.indices(sums.shape[1:])
    return _leaf_value(quadrants[:, :, split_row, split_column])[
        2 * (rows > split_row) + (columns > split_column)
    ]
