"""Attribution of an MLlib-trained forest, checked against MLlib's own predictions."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from tickwork.operators.features import feature_table
from tickwork.plans import bars, selection


def test_saved_forest_node_layout_is_pinned(spark):
    """The attribution code reads MLlib's saved node table; fail loudly if its layout moves."""
    df = spark.createDataFrame([(float(i), float(i % 7), float(2 * i)) for i in range(200)], "a double, b double, y double")
    model = RandomForestRegressor(featuresCol="_x", labelCol="y", numTrees=2, maxDepth=3, seed=1).fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="_x").transform(df)
    )
    path = os.path.join(tempfile.mkdtemp(prefix="layout-", dir="/tmp"), "model")
    model.write().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    assert nodes.schema.simpleString() == (
        "struct<treeID:int,nodeData:struct<id:int,prediction:double,impurity:double,"
        "impurityStats:array<double>,rawCount:bigint,gain:double,leftChild:int,rightChild:int,"
        "split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>>"
    )


def test_the_forest_does_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(3000).selectExpr("id", "id % 97 * 1.0 a", "id % 31 * 1.0 b", "id % 97 * 2.0 + id % 31 y")
    fit = [
        selection.fit_forest(df, num_trees=3, max_depth=3, predictors=["a", "b"], target="y")
        for df in (rows.repartition(3, "a"), rows.repartition(5, "b"))
    ]
    scored = [m.transform(selection.assembled(rows, ["a", "b"])).orderBy("id").toPandas()["prediction"] for m in fit]
    assert scored[0].nunique() > 3 and scored[0].sub(scored[1]).abs().max() < 1e-9
