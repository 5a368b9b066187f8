"""Feature selection jobs: forest scoring, Shapley attribution and ranking.

``*_given_forest`` jobs score and explain the feature table with the saved
forest in ``forest_nodes``; the learned jobs first train an MLlib regression
forest on the feature rows (written to the run folder first, so training
reads a materialised table rather than recomputing the windows), save it, and
explain it the same way.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import forest, forest_training, group_forest, sampling
from tickwork.operators.screens import forward_returns
from tickwork.operators.tree_shapley import Forest
from tickwork.plans.bars import feature_table
from tickwork.schema import CALENDAR_COLUMNS, PREDICTORS, TARGET
from tickwork.sources.store import run_folder, table_path, write_table
from tickwork.sources.tables import read_table

KEYS = ["symbol", "date"]
TOP_K = 20
SAMPLE_SIZE = 1000
SEED = 42
# Learned forest settings: 100 bootstrapped trees, every predictor tried at each split.
NUM_TREES = 100
MAX_DEPTH = 6
# A symbol gets its own forest only with at least this many feature rows.
MIN_SYMBOL_ROWS = 50
# Last day that the forest learns from when its error is measured on later ones.
TRAIN_UNTIL = "2024-06-30"
# First years of the blocks that returns are forecast for, each by a forest of its own.
FORECAST_BLOCKS = (2006, 2011, 2016, 2021)
# What the forest may see when its error is measured. The moving average and the
# price's ratio to it give away the same day's close.
PREDICTOR_SETS = {
    "all": PREDICTORS,
    "no_leak_pair": [c for c in PREDICTORS if c not in ("price_ma_ratio", "ma_20")],
    "known_before": [c for c in PREDICTORS if "_lag_" in c or c in CALENDAR_COLUMNS],
}


def _given(spark: SparkSession, tables_dir: str) -> Forest:
    return forest.collect_forest(read_table(spark, tables_dir, "forest_nodes"), len(PREDICTORS))


def forest_predict_given_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.forest_predict(feature_table(spark, tables_dir), _given(spark, tables_dir), PREDICTORS, KEYS)


def shap_values_given_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.shap_values(feature_table(spark, tables_dir), _given(spark, tables_dir), PREDICTORS, KEYS)


def shap_importance_given_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.shap_importance_of_rows(feature_table(spark, tables_dir), _given(spark, tables_dir), PREDICTORS)


def top_features_given_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.rank_features(shap_importance_given_forest(spark, tables_dir), TOP_K)


def shap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.shap_summary(shap_values_given_forest(spark, tables_dir))


def shap_interactions_given_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pairs of predictors the saved forest uses together, such as two that jointly give away
    the same day's close: one row per pair, to read before trusting a ranking of single predictors.
    """
    return forest.shap_interactions_of_rows(feature_table(spark, tables_dir), _given(spark, tables_dir), PREDICTORS)


def reduce_features(features: DataFrame, ranking: DataFrame, k: int = TOP_K) -> DataFrame:
    """Keys, the top ``k`` predictors in rank order, then the target.

    Only the ranking (at most one row per predictor) is collected.
    """
    top = [r["feature"] for r in ranking.where(F.col("rank") <= k).orderBy("rank").collect()]
    return features.select(*KEYS, *top, TARGET)


def reduced_table_given_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top predictors under the saved forest, then close; the feature table is computed once for both steps."""
    rows = feature_table(spark, tables_dir)
    importance = forest.shap_importance_of_rows(rows, _given(spark, tables_dir), PREDICTORS)
    return reduce_features(rows, forest.rank_features(importance, TOP_K))


def sample_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_n(feature_table(spark, tables_dir), SAMPLE_SIZE, SEED, KEYS)


def sample_with_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = feature_table(spark, tables_dir)
    return sampling.with_target(sampling.sample_n(features, SAMPLE_SIZE, SEED, KEYS), features, KEYS, TARGET)


def assembled(features: DataFrame, predictors: list[str] = PREDICTORS) -> DataFrame:
    return VectorAssembler(inputCols=predictors, outputCol="_x").transform(features)


def fit_forest(
    features: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
    predictors: list[str] = PREDICTORS, target: str = TARGET,
):
    """Train the regression forest on all rows: predictors against same-day close, or another ``target``."""
    learner = RandomForestRegressor(
        featuresCol="_x",
        labelCol=target,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        bootstrap=True,
        seed=seed,
    )
    return forest_training.train(features, predictors, learner)


def trained_forest(spark: SparkSession, tables_dir: str, job: str, max_depth: int = MAX_DEPTH, seed: int = SEED):
    """(materialised feature rows, fitted model, saved model path) for one run."""
    rows = feature_table(spark, tables_dir)
    run_dir = run_folder(rows, job)
    model = fit_forest(rows, max_depth=max_depth, seed=seed)
    model_path = table_path(run_dir, "forest")
    model.write().save(model_path)
    return rows, model, model_path


def saved_forest(spark: SparkSession, model_path: str) -> Forest:
    """A saved MLlib forest, read from its node data."""
    return forest.collect_forest(spark.read.parquet(os.path.join(model_path, "data")), len(PREDICTORS))


def forest_fit(
    spark: SparkSession, tables_dir: str, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    """Train and save the forest; returns its saved node table."""
    _, _, model_path = trained_forest(spark, tables_dir, "forest_fit", max_depth, seed)
    return spark.read.parquet(os.path.join(model_path, "data"))


def forest_predictions_learned(
    spark: SparkSession, tables_dir: str, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    rows, model, _ = trained_forest(spark, tables_dir, "forest_predictions_learned", max_depth, seed)
    return model.transform(assembled(rows)).select(*KEYS, TARGET, "prediction")


def feature_ranking_learned(
    spark: SparkSession, tables_dir: str, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    rows, _, model_path = trained_forest(spark, tables_dir, "feature_ranking_learned", max_depth, seed)
    table = saved_forest(spark, model_path)
    importance = forest.shap_importance_of_rows(rows, table, PREDICTORS)
    return forest.rank_features(importance)


def run_selection(
    spark: SparkSession, tables_dir: str, job: str, k: int = TOP_K, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> tuple[DataFrame, str]:
    """Train, attribute, rank, and keep the top ``k`` predictors plus close.

    Writes the ranking and the reduced table into the run folder; returns the
    reduced table read back and the run folder.
    """
    rows, _, model_path = trained_forest(spark, tables_dir, job, max_depth, seed)
    table = saved_forest(spark, model_path)
    importance = forest.shap_importance_of_rows(rows, table, PREDICTORS)
    run_dir = os.path.dirname(model_path)
    ranking = write_table(forest.rank_features(importance), table_path(run_dir, "ranking"))
    return write_table(reduce_features(rows, ranking, k), table_path(run_dir, "reduced")), run_dir


def shap_values_learned(
    spark: SparkSession, tables_dir: str, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    """Per-row Shapley attributions under the forest trained on all feature rows.

    One row per (feature row, predictor): symbol, date, feature, value, phi;
    the attributions of a row sum to its prediction minus the forest's base
    value. The trained forest is saved beside the attributions.
    """
    rows, _, model_path = trained_forest(spark, tables_dir, "shap_values_learned", max_depth, seed)
    values = forest.shap_values(rows, saved_forest(spark, model_path), PREDICTORS, KEYS)
    return write_table(values, table_path(os.path.dirname(model_path), "shap_values"))


def shap_summary_learned(
    spark: SparkSession, tables_dir: str, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    """The attribution summary of :func:`shap_summary` under the forest trained on all feature rows."""
    rows, _, model_path = trained_forest(spark, tables_dir, "shap_summary_learned", max_depth, seed)
    return forest.shap_summary(forest.shap_values(rows, saved_forest(spark, model_path), PREDICTORS, KEYS))


def select_features(
    spark: SparkSession, tables_dir: str, k: int = TOP_K, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    """The reduced feature table: keys, the ``k`` most important predictors in rank order, close."""
    reduced, _ = run_selection(spark, tables_dir, "select_features", k, max_depth, seed)
    return reduced


def forest_holdout_error(
    spark: SparkSession, tables_dir: str, train_until: str = TRAIN_UNTIL,
    max_depth: int = MAX_DEPTH, seed: int = SEED,
) -> DataFrame:
    """The forest's error on days after ``train_until``, for each of ``PREDICTOR_SETS``.

    ``previous_close_mae`` is the error of taking yesterday's close, to compare with.
    """
    rows = feature_table(spark, tables_dir)
    trained = F.col("date") <= F.lit(train_until).cast("date")
    train, test = rows.where(trained), rows.where(~trained)
    train_rows = train.count()
    results = []
    for name, predictors in PREDICTOR_SETS.items():
        guess = F.lit(None).cast("double").alias("prediction")
        scored = test.select("*", guess)
        if train_rows:
            model = fit_forest(train, max_depth=max_depth, seed=seed, predictors=predictors)
            scored = model.transform(assembled(test, predictors))
        miss = F.col("prediction") - F.col(TARGET)
        results.append(scored.agg(
            F.lit(name).alias("predictor_set"),
            F.lit(len(predictors)).alias("predictors"),
            F.lit(train_rows).cast("bigint").alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(F.abs(miss)).alias("mae"),
            F.sqrt(F.avg(miss * miss)).alias("rmse"),
            F.avg(F.abs(F.col("close_lag_1") - F.col(TARGET))).alias("previous_close_mae"),
        ))
    return reduce(DataFrame.unionByName, results)


def walk_forward_forecast(
    spark: SparkSession, tables_dir: str, blocks: tuple[int, ...] = FORECAST_BLOCKS,
    num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
) -> DataFrame:
    """Forecast each feature row's return to its symbol's next one, with forests that saw only earlier days.

    ``blocks`` are the first years of the test blocks. A block's forest learns from the rows whose
    next day lies before the block, so that no return it was shown reaches into it. Its forecasts are null without
    such rows. Forecasts of a block are written before the next forest is trained.
    """
    rows = forward_returns(feature_table(spark, tables_dir))
    run_dir = run_folder(rows, "walk_forward_forecast")
    rows = write_table(rows, table_path(run_dir, "labelled"))
    starts = [F.make_date(F.lit(year), F.lit(1), F.lit(1)) for year in blocks]
    parts = []
    for i, start in enumerate(starts):
        train = rows.where((F.col("target_date") < start) & F.col("actual_return").isNotNull())
        test = rows.where(F.col("date") >= start)
        test = test.where(F.col("date") < starts[i + 1]) if i + 1 < len(starts) else test
        train_rows = train.count()
        predicted = test.withColumn("prediction", F.lit(None).cast("double"))
        if train_rows:
            model = fit_forest(train, num_trees, max_depth, seed, target="actual_return")
            predicted = model.transform(assembled(test))
        predicted = predicted.select(
            *KEYS, "target_date", "actual_return", F.lit(train_rows).cast("bigint").alias("train_rows"),
            F.col("prediction").alias("predicted_return"),
        )
        parts.append(write_table(predicted, table_path(run_dir, f"forecast-{blocks[i]}")))
    return reduce(DataFrame.unionByName, parts)


def feature_ranking_per_symbol(
    spark: SparkSession, tables_dir: str, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    """Rank the predictors separately for each symbol, under a forest of its own.

    Symbols never share a model, so price level across symbols cannot drive
    the ranking. The feature rows are written first; each symbol then trains,
    attributes and scores in one task (see :mod:`tickwork.operators.group_forest`),
    and the rankings are saved beside them. Symbols with fewer than
    ``MIN_SYMBOL_ROWS`` feature rows get no ranking.
    """
    rows = feature_table(spark, tables_dir)
    run_dir = run_folder(rows, "feature_ranking_per_symbol")
    importance = group_forest.importance_by_group(
        rows, "symbol", PREDICTORS, TARGET, NUM_TREES, max_depth, seed, MIN_SYMBOL_ROWS
    )
    ranking = group_forest.rank_within_groups(importance, "symbol")
    return write_table(ranking, table_path(run_dir, "ranking"))


def reduced_csv_export(
    spark: SparkSession, tables_dir: str, location: str | None = None,
    max_depth: int = MAX_DEPTH, seed: int = SEED,
) -> DataFrame:
    """Run the selection and export its reduced table as per-symbol CSV; returns the lines written.

    The header is ``Date``, the chosen predictors in rank order, then
    ``Close``; dates ascend within each symbol's file. With a ``location``, the
    export replaces the one last made there.
    """
    from tickwork.sources.bar_csv import csv_lines, replace_symbol_csv

    reduced, run_dir = run_selection(spark, tables_dir, "reduced_csv_export", TOP_K, max_depth, seed)
    path = replace_symbol_csv(reduced, location or table_path(run_dir, "csv"))
    return csv_lines(spark, path, reduced.schema)
