"""Bagged forests: bootstrap weights, per-node feature subsets, hard voting.

All trees of a forest grow together: every level of growth is one pass over the
``(tree_id, node_id)``-keyed rows. A window that a tree draws several times is one
row with a weight; each tree still has its own row for every window it drew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actspark.operators.impurity import check_criterion
from actspark.operators.sampling import bootstrap_weights
from actspark.operators.tree import (
    FittedTrees,
    TreeParams,
    check_vector_length,
    fit_trees,
    max_features_for,
    route,
    tree_importances,
    validate_features,
)


def fit_forest(
    rows: DataFrame,
    keys: list[str],
    n_trees: int = 100,
    criterion: str = "entropy",
    max_depth: int = 10,
    min_samples_split: int = 2,
    max_features="sqrt",
    bootstrap: bool = True,
    seed: int = 42,
    features: str = "features",
    label: str = "label",
) -> FittedTrees:
    """Grow ``n_trees`` trees; features tried per node default to max(1, floor(sqrt(F)))."""
    check_criterion(criterion)
    if n_trees < 1:
        raise ValueError("n_trees must be at least 1")
    n_features = validate_features(rows, features, label)
    params = TreeParams(
        criterion=criterion,
        max_depth=max_depth,
        min_samples_split=min_samples_split,
        max_features=max_features_for(n_features, max_features),
        seed=seed,
    )
    weights = bootstrap_weights(rows.select(*keys), n_trees, seed, keys, bootstrap)
    return fit_trees(rows, params, features, label, weights=weights, keys=keys)


def forest_votes(
    rows: DataFrame, nodes: DataFrame, n_trees: int, n_features: int, keys: list[str], features: str = "features"
) -> DataFrame:
    """``*keys, prediction, votes``: the label most trees predict, smallest label on a tie."""
    if n_trees < 1:
        raise RuntimeError("the forest has not been fitted")
    checked = check_vector_length(rows.select(*keys, features), n_features, features)
    per_tree = checked.select(*keys, features, F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id"))
    routed = route(per_tree, nodes, features)
    counts = routed.groupBy(*keys, "prediction").agg(F.count(F.lit(1)).alias("_v"))
    best = counts.groupBy(*keys).agg(F.min(F.struct(-F.col("_v"), F.col("prediction"))).alias("_b"))
    return best.select(
        *keys, F.col("_b.prediction").alias("prediction"), (-F.col("_b.col1")).cast("int").alias("votes")
    )


def forest_importances(nodes: DataFrame, n_features: int) -> DataFrame:
    """Normalised tree importances summed per feature and divided by the grand total."""
    per_tree = tree_importances(nodes, n_features)
    summed = per_tree.groupBy("feature").agg(F.sum("importance").alias("_s"))
    total = F.sum("_s").over(Window.partitionBy())
    return summed.select(
        "feature", F.coalesce(F.try_divide(F.col("_s"), total), F.lit(0.0)).alias("importance")
    )


def baseline_tree(
    train: DataFrame,
    test: DataFrame,
    max_depth: int = 5,
    impurity: str = "gini",
    seed: int = 42,
    features: str = "features",
    label: str = "label",
) -> DataFrame:
    """Fit MLlib's decision tree on ``train`` and add ``prediction`` to ``test``.

    MLlib bins thresholds and needs labels indexed from 0, so labels are mapped to
    their rank among the training labels and back.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector

    from actspark.operators.tree import collect_labels

    validate_features(train, features, label)
    labels = collect_labels(train, label)
    index = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    back = F.array(*[F.lit(lab) for lab in labels])
    prepared = train.select(array_to_vector(features).alias("_vec"), F.element_at(index, F.col(label)).alias("_y"))
    model = DecisionTreeClassifier(
        featuresCol="_vec", labelCol="_y", maxDepth=max_depth, impurity=impurity, seed=seed
    ).fit(prepared)
    scored = model.transform(test.withColumn("_vec", array_to_vector(features)))
    return scored.withColumn(
        "prediction", F.element_at(back, F.col("prediction").cast("int") + 1).cast("int")
    ).drop("_vec", "rawPrediction", "probability")
