"""Cross-validated tuning of the random forest's maximum depth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, lit, when

from holdfast.concurrency import map_concurrently, run_concurrently
from holdfast.modeling.scoring import score
from holdfast.modeling.training import TrainingSet, compact_forest
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.ranking_quality import compute_auc_roc
from holdfast.operators.reshape import create_small_table
from holdfast.operators.splits import assign_folds
from holdfast.sources.scratch import materialize

DEPTHS = (5, 8)
N_FOLDS = 2


@dataclass(frozen=True)
class TuningResult:
    """AUC-ROC per depth and fold, the best depth, and the model refitted on all rows at that depth."""

    scores: DataFrame
    best_depth: int
    model: PipelineModel


def cross_validate(
    df: DataFrame, depths: Sequence[int] = DEPTHS, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return ``auc_fold_<n>``, ``mean_auc`` and ``is_best`` per ``max_depth``, breaking ties by lowest depth.

    Folds are assigned per subscriber to prevent replica leakage, and the encoding is fitted without the
    held-out fold. Spark's ``CrossValidator`` would report only the mean of a binned AUC.
    """
    spark = df.sparkSession
    folds_df = assign_folds(df, n_folds)
    folds = range(1, n_folds + 1)
    training_sets = map_concurrently(
        spark, lambda fold: TrainingSet.of(folds_df.filter(col("fold") != fold)), folds
    )

    def score_held_out_fold(trial: tuple[int, int]) -> DataFrame:
        depth, fold = trial
        scores = score(
            training_sets[fold].fit(compact_forest(depth)),
            folds_df.filter(col("fold") == fold),
        )
        return scores.select(lit(depth).alias("max_depth"), "fold", "p_churn", "churn")

    scores_by_trial = map_concurrently(
        spark, score_held_out_fold, product(depths, folds)
    )
    auc_by_trial = compute_auc_roc(
        materialize(reduce(DataFrame.unionByName, scores_by_trial.values())),
        ["max_depth", "fold"],
    )
    auc_by_depth = auc_by_trial.groupBy("max_depth").agg(
        *[
            F.max(when(col("fold") == fold, col("auc_roc"))).alias(f"auc_fold_{fold}")
            for fold in folds
        ],
        avg("auc_roc").alias("mean_auc"),
    )
    ranked_df = top_n_per_group(
        auc_by_depth, [], [desc_nulls_last("mean_auc"), "max_depth"], len(depths)
    )
    return ranked_df.withColumn("is_best", col("rank_no") == 1).drop("rank_no")


def tune_forest(
    df: DataFrame, depths: Sequence[int] = DEPTHS, n_folds: int = N_FOLDS
) -> TuningResult:
    """Cross-validate the candidate depths and refit on all of ``df`` with the best one."""
    spark = df.sparkSession
    scores, training_set = run_concurrently(
        spark, lambda: cross_validate(df, depths, n_folds), lambda: TrainingSet.of(df)
    )
    score_rows = scores.collect()
    best_depth = next(row.max_depth for row in score_rows if row.is_best)
    model = training_set.fit(compact_forest(best_depth))
    return TuningResult(
        create_small_table(spark, score_rows, scores.schema.toDDL()), best_depth, model
    )
