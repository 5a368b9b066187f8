"""Laws of the jobs that train forests."""

from pyspark.sql import functions as F
from tickwork.plans import selection


def test_holdout_error(spark, odd):
    rows = {r.predictor_set: r for r in selection.forest_holdout_error(spark, odd).collect()}
    assert {name: r.predictors for name, r in rows.items()} == {"all": 36, "no_leak_pair": 34, "known_before": 15}
    features = selection.feature_table(spark, odd)
    mean = features.where("date <= '2024-06-30'").agg(F.avg("close")).first()[0]
    naive = features.where("date > '2024-06-30'").agg(F.avg(F.abs(F.col("close") - mean))).first()[0]
    assert all(0 <= r.mae <= r.rmse and r.train_rows + r.test_rows == features.count() for r in rows.values())
    assert rows["all"].mae < naive


def test_selection_takes_its_size_and_depth(spark, odd):
    reduced = selection.select_features(spark, odd, k=3, max_depth=3)
    assert len(reduced.columns) == 2 + 3 + 1 and reduced.columns[-1] == "close"


def test_the_trained_forest_takes_its_depth_and_seed(spark, odd):
    def splits(seed):
        nodes = selection.forest_fit(spark, odd, max_depth=1, seed=seed).select("treeID", "nodeData.*").collect()
        assert max(n.id for n in nodes) == 2  # a root and its two leaves
        return sorted((n.treeID, n.split.featureIndex, n.split.leftCategoriesOrThreshold) for n in nodes if n.id == 0)

    assert splits(1) == splits(1) != splits(2)
