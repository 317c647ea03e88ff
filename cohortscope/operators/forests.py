"""Random forests for survey targets, with one-call workflows.

Training uses MLlib's distributed random forest (binned split search,
one pass over the cached, bagged training rows per tree level).  Forests
always get a seed.  The workflows prepare features, split by key, fit, score
the held-out rows and evaluate them with the distributed metrics, returning
every intermediate result instead of printing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.features import PREPARED, prepare_features, prepared_passthrough, preview
from cohortscope.operators.metrics import classification_report, classification_summary, regression_metrics
from cohortscope.operators.sampling import is_train, train_test_split

FOREST_DEFAULTS = dict(max_depth=5, max_bins=32, num_trees=20, feature_subset_strategy="auto", seed=0)


def forest_params(target: str, features_col: str = PREPARED, max_depth: int = 5, max_bins: int = 32,
                  num_trees: int = 20, feature_subset_strategy: str = "auto", seed: int = 0) -> dict:
    """The settings of a forest as its estimator takes them."""
    return dict(labelCol=target, featuresCol=features_col, maxDepth=max_depth, maxBins=max_bins,
                numTrees=num_trees, featureSubsetStrategy=feature_subset_strategy, seed=seed)


def rf_regression_predict(train: DataFrame, test: DataFrame, target: str, features_col: str = PREPARED,
                          max_depth: int = 5, max_bins: int = 32, num_trees: int = 20,
                          feature_subset_strategy: str = "auto", seed: int = 0
                          ) -> tuple[RandomForestRegressionModel, DataFrame]:
    """Fit a regression forest on ``train``; return it and ``test`` with ``prediction``."""
    est = RandomForestRegressor(**forest_params(target, features_col, max_depth, max_bins, num_trees,
                                                feature_subset_strategy, seed))
    model = est.fit(train)
    return model, model.transform(test)


def rf_classification_predict(train: DataFrame, test: DataFrame, target: str, features_col: str = PREPARED,
                              max_depth: int = 5, max_bins: int = 32, num_trees: int = 20,
                              feature_subset_strategy: str = "auto", seed: int = 0
                              ) -> tuple[RandomForestClassificationModel, DataFrame]:
    """Fit a classification forest (numeric integer labels) on ``train``; score ``test``."""
    est = RandomForestClassifier(**forest_params(target, features_col, max_depth, max_bins, num_trees,
                                                 feature_subset_strategy, seed))
    model = est.fit(train)
    return model, model.transform(test)


def _leaf_values(nodes: pd.DataFrame, depths: Sequence[int]) -> np.ndarray:
    """What each leaf predicts if its tree ends at a depth, by depth, tree and leaf.

    ``nodes`` come parents first, and leaves in the order in which the model numbers them.
    """
    trees = []
    for _, tree in nodes.sort_values(["tree", "id"]).groupby("tree"):
        value, left, right = tree["prediction"].to_numpy(), tree["left"].to_numpy(), tree["right"].to_numpy()
        level, ends = np.zeros(len(tree), int), np.tile(value, (len(depths), 1))
        for node in np.flatnonzero(left >= 0):
            for child in (left[node], right[node]):
                level[child] = level[node] + 1
                cut = level[child] > np.array(depths)
                ends[cut, child] = ends[cut, node]
        trees.append(ends[:, left < 0])
    most = max(ends.shape[1] for ends in trees)
    return np.stack([np.pad(ends, ((0, 0), (0, most - ends.shape[1]))) for ends in trees], axis=1)


def rmse_by_depth(model: RandomForestRegressionModel, rows: DataFrame, target: str, depths: Sequence[int],
                  path: str) -> list[float]:
    """The RMSE on ``rows`` of the forest as it is at each of ``depths``, from one pass.

    Trees grow level by level, so a forest of a smaller depth is the upper part
    of a deeper one with the same seed (if the nodes of a level fit into its
    ``maxMemoryInMB``; else it is one with other random choices): where a tree
    ends earlier, it predicts the mean of the node it ends in.  The model is
    saved at ``path``, which must not exist, because only a saved model tells
    what its inner nodes predict.
    """
    model.write().save(path)
    node = F.col("nodeData")
    values = _leaf_values(rows.sparkSession.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("id"), node["prediction"].alias("prediction"),
        node["leftChild"].alias("left"), node["rightChild"].alias("right")).toPandas(), depths)

    def squares(batches):
        for batch in batches:
            leaves = np.array(batch["leaves"].tolist(), int).reshape(len(batch), values.shape[1])
            predicted = values[:, np.arange(values.shape[1]), leaves].mean(axis=2)
            errors = ((predicted - batch["label"].to_numpy()) ** 2).sum(axis=1)
            yield pd.DataFrame({"depth": depths, "n": len(batch), "squares": errors})

    leaves = model.copy().setLeafCol("leaves").setPredictionCol("").transform(rows)
    sums = leaves.select(F.col(target).cast("double").alias("label"), vector_to_array("leaves").alias("leaves")) \
        .mapInPandas(squares, "depth int, n long, squares double") \
        .groupBy("depth").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse")).collect()
    if not sums:
        raise ValueError("there are no rows to measure errors on")
    found = {r["depth"]: r["rmse"] for r in sums}
    return [found[depth] for depth in depths]


@dataclass
class WorkflowResult:
    """Everything a forest workflow produced."""
    pipeline: object
    model: object
    prepared: DataFrame
    predictions: DataFrame
    metrics: DataFrame
    feature_preview: DataFrame
    prediction_preview: DataFrame
    report: DataFrame | None = None
    summary: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def _prepare_and_split(df, target, features, categorical, train_fraction, prepare, key, fit_on, seed):
    if prepare:
        if fit_on == "train":
            if key is None:
                raise ValueError("fit_on='train' needs a key to split before fitting")
            train_rows = df.where(is_train(key, seed, train_fraction))
            prepared, pipeline = prepare_features(df, target, features, categorical, key, fit_rows=train_rows)
        elif fit_on == "all":
            prepared, pipeline = prepare_features(df, target, features, categorical, key)
        else:
            raise ValueError("fit_on must be 'all' or 'train'")
    else:
        if len(features) != 1:
            raise ValueError("without preparation, features names the one vector column")
        prepared, pipeline = prepared_passthrough(df, target, features[0], key), None
    train, test = train_test_split(prepared, train_fraction, seed, key)
    return prepared, pipeline, train, test


def rf_regression_workflow(df: DataFrame, target: str, features: Sequence[str], categorical: Sequence[str] = (),
                           train_fraction: float = 0.8, prepare: bool = True, key: str | None = None,
                           fit_on: str = "all", preview_rows: int = 10, **forest) -> WorkflowResult:
    """Prepare, split, fit a regression forest, score the test side and compute error metrics."""
    params = {**FOREST_DEFAULTS, **forest}
    prepared, pipeline, train, test = _prepare_and_split(
        df, target, list(features), list(categorical), train_fraction, prepare, key, fit_on, params["seed"])
    model, scored = rf_regression_predict(train, test, target, **params)
    order = key or None
    keep = ([key] if key else []) + ["prediction", target, PREPARED]
    return WorkflowResult(
        pipeline=pipeline, model=model, prepared=prepared, predictions=scored,
        metrics=regression_metrics(scored, target),
        feature_preview=preview(prepared, preview_rows, order),
        prediction_preview=preview(scored.select(*keep), preview_rows, order))


def rf_classification_workflow(df: DataFrame, target: str, features: Sequence[str], categorical: Sequence[str] = (),
                               train_fraction: float = 0.8, prepare: bool = True, key: str | None = None,
                               fit_on: str = "all", preview_rows: int = 10, **forest) -> WorkflowResult:
    """Prepare, split, fit a classification forest, score the test side and report per class."""
    params = {**FOREST_DEFAULTS, **forest}
    prepared, pipeline, train, test = _prepare_and_split(
        df, target, list(features), list(categorical), train_fraction, prepare, key, fit_on, params["seed"])
    model, scored = rf_classification_predict(train, test, target, **params)
    order = key or None
    keep = ([key] if key else []) + ["prediction", target, PREPARED]
    summary = classification_summary(scored, target)
    return WorkflowResult(
        pipeline=pipeline, model=model, prepared=prepared, predictions=scored, metrics=summary,
        feature_preview=preview(prepared, preview_rows, order),
        prediction_preview=preview(scored.select(*keep), preview_rows, order),
        report=classification_report(scored, target), summary=summary)
