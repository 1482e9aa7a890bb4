"""Tree and forest jobs on the windows' 30-value feature vectors.

Models are fitted on the Train windows of supervised sessions and score their Test
windows; the root-split reports look at the delivered samples. Fitted node tables
are saved under the output folder so a model can be reused without refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark import SERIES_KEYS
from actspark.operators import features as FE
from actspark.operators import forest as FO
from actspark.operators import tree as TR
from actspark.operators.sampling import bootstrap_weights
from actspark.plans.windows import SEED, load_windows
from actspark.session import checkpoint, path_exists, source_tag, table_path

N_TREES = 100
TREE_DEPTH = 5


def _features(spark: SparkSession, data_dir: str, split: str, sessions: bool = True) -> DataFrame:
    return FE.all_features(load_windows(spark, data_dir, [split], sessions)).select(*SERIES_KEYS, "label", "features")


def _train(spark: SparkSession, data_dir: str, sessions: bool = True) -> DataFrame:
    return checkpoint(_features(spark, data_dir, "Train", sessions))


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return table_path(spark, "models", source_tag(data_dir), name)


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoints between consecutive distinct values of every feature at the root."""
    train = _train(spark, data_dir, sessions=False)
    return TR.candidate_scores(train, TR.collect_labels(train)).select("feature", "threshold")


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy gain of every root candidate threshold."""
    train = _train(spark, data_dir, sessions=False)
    return TR.candidate_scores(train, TR.collect_labels(train), "entropy")


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root split of largest information gain."""
    train = _train(spark, data_dir, sessions=False)
    return TR.best_root_split(train, TR.collect_labels(train), "entropy")


def fitted_tree(spark: SparkSession, data_dir: str) -> TR.FittedTrees:
    """Fit the tree on the Train windows and save its nodes with the names of the features in order."""
    fitted = TR.fit_trees(_train(spark, data_dir), TR.TreeParams("entropy", TREE_DEPTH, 2, None, SEED))
    names = F.array(*[F.lit(n) for n in FE.feature_names("all")])
    fitted.nodes.withColumn("feature_names", names).write.mode("overwrite").parquet(_model_path(spark, data_dir, "tree"))
    return fitted


def saved_tree(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Nodes of the saved tree and the number of features it takes.

    The tree is fitted only if none was saved for this folder; ``tree_fit`` replaces it.
    """
    path = _model_path(spark, data_dir, "tree")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        fitted_tree(spark, data_dir)
    saved = spark.read.parquet(path)
    names = saved.first()["feature_names"]
    if names != FE.feature_names("all"):
        raise ValueError(f"the saved tree takes other features: {', '.join(names)}")
    return saved.drop("feature_names"), len(names)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 entropy tree on the Train windows, as its node table."""
    return fitted_tree(spark, data_dir).nodes.drop("tree_id")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of every Test window as the saved tree predicts it."""
    test = _features(spark, data_dir, "Test")
    return TR.predict_tree(test, *saved_tree(spark, data_dir)).select(*SERIES_KEYS, "label", "prediction")


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised gain-weighted importance of each feature in the saved tree."""
    return TR.tree_importances(*saved_tree(spark, data_dir)).select("feature", "importance")


def tree_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, leaf count and node count of the saved tree."""
    return TR.tree_shape(saved_tree(spark, data_dir)[0]).select("depth", "n_leaves", "n_nodes")


def fitted_forest(spark: SparkSession, data_dir: str) -> TR.FittedTrees:
    fitted = FO.fit_forest(
        _train(spark, data_dir), SERIES_KEYS, N_TREES, "entropy", TREE_DEPTH, 2, "sqrt", True, SEED
    )
    fitted.nodes.write.mode("overwrite").parquet(_model_path(spark, data_dir, "forest"))
    return fitted


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap weights of the Train windows for each of 100 trees."""
    train = _features(spark, data_dir, "Train", sessions=False).select(*SERIES_KEYS)
    return bootstrap_weights(train, N_TREES, SEED, SERIES_KEYS)


def feature_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features drawn at every searched node of the forest."""
    sub = fitted_forest(spark, data_dir).subsample
    if sub is None:
        return spark.createDataFrame([], "tree_id int, node_id bigint, draw int, feature int")
    return sub


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree bagged entropy forest, depth 5, five features per node."""
    return fitted_forest(spark, data_dir).nodes


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard majority vote of the forest for every Test window."""
    fitted = fitted_forest(spark, data_dir)
    test = _features(spark, data_dir, "Test")
    votes = FO.forest_votes(test, fitted.nodes, N_TREES, fitted.n_features, SERIES_KEYS)
    return test.select(*SERIES_KEYS, "label").join(votes, SERIES_KEYS).select(
        *SERIES_KEYS, "label", "prediction", "votes"
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean normalised importances of the forest's trees."""
    fitted = fitted_forest(spark, data_dir)
    return FO.forest_importances(fitted.nodes, fitted.n_features)


def baseline_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib's depth-5 Gini tree on the same features, scoring Test windows."""
    scored = FO.baseline_tree(_train(spark, data_dir), _features(spark, data_dir, "Test"), TREE_DEPTH, "gini", SEED)
    return scored.select(*SERIES_KEYS, "label", F.col("prediction").cast("int"))
