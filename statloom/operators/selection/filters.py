"""A common interface for filter-based feature selection. Each filter ranks features per training set, best first."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.learning.forest import RandomForest
from statloom.operators.learning.matrix import SampleMatrix
from statloom.operators.learning.resampling import Split
from statloom.operators.ordering import TIE_DECIMALS, top_k
from statloom.operators.selection.jmim import jmim
from statloom.operators.selection.kruskal import kruskal_wallis
from statloom.operators.selection.relief import relief_scores
from statloom.operators.selection.uncertainty import uncertainty_scores
from statloom.runtime import release_shuffles, union_all


def rank_features(
    scores_df: DataFrame, k: int, tie_decimals: int | None = TIE_DECIMALS
) -> DataFrame:
    """Return the top `k` `(feature, score)` rows of one training set, with a `rank` and one-based feature indices.

    Null scores sort last, and ties are broken by the lower feature index.
    """
    score = F.col("score") if tie_decimals is None else F.round("score", tie_decimals)
    return top_k(scores_df, [score.desc_nulls_last(), "feature"], k).withColumn(
        "feature", F.col("feature") + 1
    )


def _argsort_descending(scores: np.ndarray) -> np.ndarray:
    return np.argsort(-scores.round(TIE_DECIMALS), axis=1, kind="stable")


def _make_ranker(
    score_func: Callable[[SampleMatrix, Sequence[Split]], DataFrame],
) -> Callable:
    def rank(matrix: SampleMatrix, splits: Sequence[Split], k: int) -> np.ndarray:
        scores_df = score_func(matrix, splits)
        table = scores_df.toArrow()
        release_shuffles(scores_df)
        scores = np.full((len(splits), matrix.width), np.nan)
        scores[table["split"].to_numpy(), table["feature"].to_numpy()] = table[
            "score"
        ].to_numpy()
        return _argsort_descending(scores)

    return rank


def _relief(matrix: SampleMatrix, splits: Sequence[Split]) -> DataFrame:
    return union_all(
        relief_scores(matrix, split).withColumn("split", F.lit(i))
        for i, split in enumerate(splits)
    )


FILTERS = {
    "kruskal_scores": _make_ranker(kruskal_wallis),
    "symmetrical_uncertainty": _make_ranker(uncertainty_scores),
    "relief": _make_ranker(_relief),
    "jmim_select": lambda matrix, splits, k: [
        search.picks for search in jmim(matrix, splits, k)
    ],
    "forest_importance": lambda matrix, splits, k: _argsort_descending(
        RandomForest().importances(matrix, splits)
    ),
}


def select_top_features(
    matrix: SampleMatrix, splits: Iterable[Split], method: str, k: int
) -> dict[Split, list[int]]:
    """Return each split's top `k` zero-based feature indices, ranked by one of `FILTERS` on its training set only.

    Rankings are cached on the matrix, so any number of learners and cut-offs share one computation.
    """
    cache_key = (method, k) if method == "jmim_select" else method
    rankings = matrix.per_split(
        cache_key,
        splits,
        lambda uncached_splits: FILTERS[method](matrix, uncached_splits, k),
    )
    return {split: list(map(int, ranking[:k])) for split, ranking in rankings.items()}
