"""Cross-validation and grid search for random forests.

Most candidates in a grid are nested: the first trees of a forest form a smaller forest, and depth or
node-size limits only truncate trees. One superset forest is therefore fitted per fold for each row and
feature sampling strategy, and every candidate is derived from it by pruning. The default grid needs 10 fits
instead of 720, and all candidates are scored in one pass over each fold.

A subset of trees is sampled the same way as a smaller forest, but is not identical to the forest MLlib would fit
with the same seed. A candidate's score therefore depends on the rest of the grid as well as on the seed.
"""

import itertools
import logging
import math
import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cohortwise import runtime
from cohortwise.functions.vectors import posexplode_sql, input_columns, apply_matrix_udf
from cohortwise.models.forest import (
    Forest,
    ForestSettings,
    TrainingSpec,
    fit_forests,
    training_partitions,
)
from cohortwise.operators.metrics import probability_summary, regression_summary
from cohortwise.operators.reshape import stack
from cohortwise.operators.sampling import N_FOLDS
from cohortwise.runtime import (
    freeing_intermediates,
    materialise,
    run_concurrently,
    create_local_df,
    choose_task_count,
)

log = logging.getLogger(__name__)

Grid = Mapping[str, Sequence]

# Hyperparameter grid for the outcome forest (144 candidates).
OUTCOME_GRID = {
    "bootstrap": [True, False],
    "max_depth": [3, 5, 7],
    "feature_subset": ["sqrt", "log2"],
    "min_split_rows": [6, 8, 10, 12],
    "n_trees": [400, 500, 600],
}

# Smaller grid for the score forest (12 candidates), which trains on far more rows and features.
SCORE_GRID = {
    "max_depth": [3, 5, 7],
    "feature_subset": ["third"],
    "min_split_rows": [10, 100],
    "n_trees": [15, 30],
}

# Hyperparameters always included in result tables. Others are included only if they appear in the grid.
PARAM_TYPES = {
    "bootstrap": "boolean",
    "max_depth": "int",
    "feature_subset": "string",
    "min_split_rows": "int",
    "n_trees": "int",
}

# Metric -> (summary column, short name in result tables, function that selects the best value).
METRICS = {
    "roc_auc": ("auc", "auc", max),
    "accuracy": ("accuracy", "accuracy", max),
    "f1": ("f1_score", "f1", max),
    "mse": ("mse", "mse", min),
}
CLASSIFIER_METRICS = ["roc_auc", "accuracy", "f1"]

# During MLlib training, each node uses roughly this much driver heap,
# and executors cache a bag count and a node id for each row and tree.
HEAP_BYTES_PER_NODE = 4_000
CACHED_BYTES_PER_ROW_AND_TREE = 8
# Histogram-based fits cache nothing. This many concurrent fits keep the cores busy between tree levels.
MAX_CONCURRENT_UNCACHED_FITS = 5
# Up to this total node count, scoring rows in place is cheaper than shuffling them.
MAX_NODES_IN_PLACE = 50_000


@dataclass(frozen=True)
class GridSearchResult:
    """Grid search output: a table with one row per candidate, and the best settings."""

    table: DataFrame
    best: ForestSettings


@dataclass(frozen=True)
class CrossValidationResults:
    """Per-fold metric summaries for each grid candidate, with None for empty folds."""

    spark: SparkSession
    grid: Grid
    summaries: dict[ForestSettings, list[Row | None]]

    def by_fold(self, candidate: ForestSettings, metric: str) -> list[float | None]:
        return [
            summary and summary[METRICS[metric][0]]
            for summary in self.summaries[candidate]
        ]

    def mean(self, candidate: ForestSettings, metric: str) -> float | None:
        scores = [
            score for score in self.by_fold(candidate, metric) if score is not None
        ]
        return statistics.fmean(scores) if scores else None

    def best(self, metric: str) -> ForestSettings:
        """Return the candidate with the best mean score, using grid order for ties or if none has a score."""
        scored_candidates = [
            candidate
            for candidate in self.summaries
            if self.mean(candidate, metric) is not None
        ]
        return METRICS[metric][2](
            scored_candidates,
            key=partial(self.mean, metric=metric),
            default=next(iter(self.summaries)),
        )

    def search(self, metric: str) -> GridSearchResult:
        best = self.best(metric)
        short_name = METRICS[metric][1]
        log.info(
            "The best setting is %s, with a mean %s of %s",
            asdict(best),
            short_name,
            self.mean(best, metric),
        )
        rows = [
            (
                candidate,
                self.by_fold(candidate, metric),
                self.mean(candidate, metric),
                candidate == best,
            )
            for candidate in self.summaries
        ]
        return GridSearchResult(
            self._table(
                rows,
                f"fold_{short_name}s array<double>, mean_{short_name} double, is_best boolean",
            ),
            best,
        )

    def winners(self, metrics: Sequence[str]) -> DataFrame:
        """Return the best candidate for each metric, with its mean score on all the given metrics."""
        rows = [
            (
                self.best(objective),
                *[self.mean(self.best(objective), metric) for metric in metrics],
                objective,
            )
            for objective in metrics
        ]
        means_schema = ", ".join(
            f"mean_{METRICS[metric][1]} double" for metric in metrics
        )
        results_df = self._table(rows, f"{means_schema}, metric string")
        return results_df.select("metric", *results_df.columns[:-1])

    def _table(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        """Build a DataFrame, expanding each row's leading candidate into one column per hyperparameter."""
        param_types = PARAM_TYPES | {
            name: "int" for name in self.grid if name not in PARAM_TYPES
        }
        rows = [
            (*[getattr(candidate, name) for name in param_types], *rest)
            for candidate, *rest in rows
        ]
        return create_local_df(
            self.spark,
            rows,
            "".join(f"{name} {dtype}, " for name, dtype in param_types.items())
            + schema,
        )


def expand_grid(grid: Grid) -> list[ForestSettings]:
    """Return the Cartesian product of the grid's values, in order. Other settings keep their defaults."""
    return [
        ForestSettings(**dict(zip(grid, values)))
        for values in itertools.product(*grid.values())
    ]


def out_of_fold(
    folded: DataFrame,
    problem: TrainingSpec,
    candidates: Sequence[ForestSettings],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add a ``predictions`` array with one entry per candidate, from a forest fitted without the row's ``fold``."""
    spark, folded, n_features = (
        folded.sparkSession,
        materialise(folded),
        len(problem.features),
    )
    sizes = _fold_sizes(folded)
    n_rows = sum(sizes.values())
    candidate_groups: dict[tuple, list[int]] = {}
    for index, candidate in enumerate(candidates):
        candidate_groups.setdefault(
            (
                candidate.bootstrap,
                candidate.features_per_split(n_features),
                candidate.max_bins,
            ),
            [],
        ).append(index)

    settings = [
        _superset_settings([candidates[index] for index in indices])
        for indices in candidate_groups.values()
    ]
    training_sizes = {
        f"fold != {fold}": n_rows - sizes.get(fold, 0) for fold in range(n_folds)
    }
    parallelism = choose_fit_parallelism(
        spark, settings, [problem.n_fitted(size) for size in training_sizes.values()]
    )
    forests = fit_forests(folded, problem, training_sizes, settings, parallelism)
    forests_by_fold = list(itertools.batched(forests, len(candidate_groups)))
    input_cols = input_columns(problem.features)

    def predict(fold_forests: Sequence[Forest], rows: np.ndarray) -> np.ndarray:
        predictions = np.zeros((len(rows), len(candidates)))
        for indices, forest in zip(candidate_groups.values(), fold_forests):
            predictions[:, indices] = forest.predict(
                rows, [candidates[index] for index in indices]
            )
        return predictions

    def predict_by_fold(rows: np.ndarray) -> np.ndarray:
        predictions = np.zeros((len(rows), len(candidates)))
        for fold, fold_forests in enumerate(forests_by_fold):
            is_held_out = rows[:, 0] == fold
            predictions[is_held_out] = predict(fold_forests, rows[is_held_out, 1:])
        return predictions

    if (
        n_rows > runtime.ROWS_PER_TASK
        and sum(len(forest.tree) for forest in forests) <= MAX_NODES_IN_PLACE
    ):
        validation_df = folded.filter(folded["fold"].isin(*range(n_folds)))
        return materialise(
            validation_df.withColumn(
                "predictions", apply_matrix_udf(["fold", *input_cols], predict_by_fold)
            ).drop(*input_cols)
        )

    # Score each fold in a separate job, so a task holds only that fold's forests.
    def score_fold(fold: int, fold_forests: Sequence[Forest]) -> DataFrame:
        n_tasks = math.ceil(choose_task_count(spark, n_rows, min_rows=250) / n_folds)
        validation_df = folded.filter(f"fold = {fold}").repartition(
            n_tasks, *problem.key
        )
        return materialise(
            validation_df.withColumn(
                "predictions",
                apply_matrix_udf(input_cols, partial(predict, fold_forests)),
            ).drop(*input_cols)
        )

    return stack(
        run_concurrently(
            spark,
            [
                partial(score_fold, *fold_args)
                for fold_args in enumerate(forests_by_fold)
            ],
        )
    )


def cross_validate_classifiers(
    folded: DataFrame,
    problem: TrainingSpec,
    grid: Grid = OUTCOME_GRID,
    n_folds: int = N_FOLDS,
) -> CrossValidationResults:
    """Evaluate every candidate on every fold using all ``CLASSIFIER_METRICS``."""
    with freeing_intermediates():
        folded = materialise(folded)
        max_fold_size = max(_fold_sizes(folded).values(), default=0)
        return _cross_validate(
            folded,
            problem,
            grid,
            n_folds,
            partial(probability_summary, max_group_rows=max_fold_size),
        )


def search_by_auc(
    folded: DataFrame,
    problem: TrainingSpec,
    grid: Grid = OUTCOME_GRID,
    n_folds: int = N_FOLDS,
) -> GridSearchResult:
    """Find the classifier with the highest mean ROC AUC over the folds."""
    return cross_validate_classifiers(folded, problem, grid, n_folds).search("roc_auc")


def search_by_mse(
    folded: DataFrame,
    problem: TrainingSpec,
    grid: Grid = SCORE_GRID,
    n_folds: int = N_FOLDS,
) -> GridSearchResult:
    """Find the regressor with the lowest mean squared error over the folds."""
    with freeing_intermediates():
        return _cross_validate(
            folded, problem, grid, n_folds, regression_summary
        ).search("mse")


def _cross_validate(
    folded: DataFrame,
    problem: TrainingSpec,
    grid: Grid,
    n_folds: int,
    evaluate: Callable[..., DataFrame],
) -> CrossValidationResults:
    candidates = expand_grid(grid)
    canonical_candidates = _canonicalise_candidates(candidates, len(problem.features))
    distinct_candidates = list(dict.fromkeys(canonical_candidates))

    predictions_df = out_of_fold(
        folded, problem, distinct_candidates, n_folds
    ).selectExpr(
        "fold", problem.label, posexplode_sql("predictions", "candidate", "prediction")
    )
    metric_rows = evaluate(
        predictions_df, problem.label, "prediction", ["candidate", "fold"]
    ).collect()
    metrics_lookup = {
        (distinct_candidates[row.candidate], row.fold): row for row in metric_rows
    }
    summaries = {
        candidate: [metrics_lookup.get((canonical, fold)) for fold in range(n_folds)]
        for candidate, canonical in zip(candidates, canonical_candidates)
    }
    return CrossValidationResults(folded.sparkSession, grid, summaries)


def _fold_sizes(folded: DataFrame) -> dict[int, int]:
    return dict(folded.groupBy("fold").count().collect())


def _canonicalise_candidates(
    candidates: Sequence[ForestSettings], n_features: int
) -> list[ForestSettings]:
    """Normalise each candidate's ``feature_subset`` to the first strategy with the same features-per-split count."""
    strategy_by_count: dict[int, str] = {}
    return [
        replace(
            candidate,
            feature_subset=strategy_by_count.setdefault(
                candidate.features_per_split(n_features), candidate.feature_subset
            ),
        )
        for candidate in candidates
    ]


def _superset_settings(candidates: Sequence[ForestSettings]) -> ForestSettings:
    """Return the settings of the smallest forest that can be pruned to each of the candidates."""
    return replace(
        candidates[0],
        max_depth=max(candidate.max_depth for candidate in candidates),
        min_split_rows=min(candidate.min_split_rows for candidate in candidates),
        n_trees=max(candidate.n_trees for candidate in candidates),
    )


def choose_fit_parallelism(
    spark: SparkSession, settings: Sequence[ForestSettings], sizes: Sequence[int]
) -> int:
    """Choose the number of concurrent fits for the given training set sizes. Only MLlib fits are limited by memory."""
    mllib_sizes = [
        n_rows
        for n_rows in sizes
        if any(params.uses_mllib(n_rows) for params in settings)
    ]
    return (
        choose_mllib_parallelism(spark, settings, max(mllib_sizes))
        if mllib_sizes
        else MAX_CONCURRENT_UNCACHED_FITS
    )


def choose_mllib_parallelism(
    spark: SparkSession, settings: Sequence[ForestSettings], n_rows: int
) -> int:
    """Choose enough concurrent MLlib fits to keep all cores busy between tree levels, within heap and cache limits."""
    target_parallelism = max(
        2,
        3
        * spark.sparkContext.defaultParallelism
        // training_partitions(n_rows, alone=False),
    )
    heap_bytes_per_fit = HEAP_BYTES_PER_NODE * max(
        params.most_nodes(n_rows) for params in settings
    )
    cache_bytes_per_fit = (
        CACHED_BYTES_PER_ROW_AND_TREE
        * max(n_rows, 1)
        * max(params.n_trees for params in settings)
    )
    return max(
        1,
        min(
            target_parallelism,
            runtime.max_heap_bytes(spark) // heap_bytes_per_fit,
            runtime.storage_bytes(spark) // cache_bytes_per_fit,
        ),
    )
