"""Exact CART classification trees grown level by level as Spark jobs.

A fitted tree is a ``nodes`` table: ``tree_id, node_id, depth, is_leaf, feature,
threshold, prediction, n_samples, impurity, gain``. The root is node 1 and the
children of node i are 2i (``value <= threshold``) and 2i + 1. Every node stores
its majority label (smallest label on a tie), so a shallower tree is a
truncation of a deeper one.

One driver loop iteration searches every open node of every tree at one depth:

1. rows walk down the trees grown so far, which are sent to every task once, as arrays
   beside the rows. A row stands in one node per tree that drew it, so the rows themselves are
   stored once, whatever the number of trees;
2. running class counts along each feature's sorted distinct values. A tree's rows
   are dealt out by blocks of features, and each block is sorted as arrays and keeps
   only the splits whose gain is within rounding of a node's best;
3. for trees too large for that, values are counted per (tree, node, feature, value)
   with map-side combining, and cut into quantile ranges so that ranges are ranked in
   separate tasks. Range totals give each range its offset: exact counts without
   sending a whole feature column to one task;
4. gain of each midpoint between consecutive distinct values, and the best
   split per node (largest gain rounded to 12 places, then first feature, then
   lowest threshold). The running counts of the chosen split are the children's
   class counts.

Only the chosen splits with their class counts reach the driver; rows are never collected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actspark.functions.draws import uniform
from actspark.operators.impurity import check_criterion
from actspark.session import bounded_broadcast, checkpoint

# Quantile ranges per (tree, node, feature) for the running-count pass.
VALUE_RANGES = 32
# Nodes with at most this many rows rank each feature's values in one window task;
# larger nodes cut the values into quantile ranges first.
MAX_WINDOW_ROWS = 2_000_000
# Values that a block of features holds at most, and its features at most. A block has
# at least one feature, so a tree's open nodes may have ``MAX_WINDOW_ROWS`` rows.
BLOCK_VALUES = 4_000_000
BLOCK_FEATURES = 16
# Node tables up to this many rows are broadcast while routing rows.
MAX_BROADCAST_NODES = 1_000_000
# Nodes of all trees that grow together; their splits (about 40 bytes each) go to every task.
MAX_GROWN_NODES = 2_000_000
# Places of rows in trees that a task follows down at once.
WALKS = 1_000_000
# Trees up to this many nodes are compiled into one expression (a full tree of depth 7).
MAX_COMPILED_NODES = 255
# Gains are compared after rounding to this many decimals, so the order of
# floating-point summation cannot pick the split.
GAIN_DECIMALS = 12
# Splits whose gain is this close to a node's best are scored again in full.
NEAR_BEST = 1e-11

NODE_COLUMNS = [
    "tree_id",
    "node_id",
    "depth",
    "is_leaf",
    "feature",
    "threshold",
    "prediction",
    "n_samples",
    "impurity",
    "gain",
]


@dataclass(frozen=True)
class TreeParams:
    criterion: str = "entropy"
    max_depth: int = 5
    min_samples_split: int = 2
    max_features: int | None = None
    seed: int = 42

    def validate(self) -> "TreeParams":
        check_criterion(self.criterion)
        if self.max_depth < 0:
            raise ValueError("max_depth must be non-negative")
        if self.min_samples_split < 1:
            raise ValueError("min_samples_split must be at least 1")
        if self.max_features is not None and self.max_features < 1:
            raise ValueError("max_features must be at least 1")
        return self


@dataclass
class FittedTrees:
    nodes: DataFrame
    subsample: DataFrame | None
    n_features: int
    labels: list[int]


def validate_features(df: DataFrame, features: str = "features", label: str = "label") -> int:
    """Reject empty input, unequal vector lengths, null labels and null or NaN features.

    Returns the vector length.
    """
    bad = F.exists(features, lambda x: x.isNull() | F.isnan(x))
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size(features)).alias("lo"),
        F.max(F.size(features)).alias("hi"),
        F.count_if(F.col(features).isNull() | bad).alias("bad"),
        F.count_if(F.col(label).isNull()).alias("no_label"),
    ).first()
    if not s["n"]:
        raise ValueError("no training rows")
    if s["lo"] != s["hi"]:
        raise ValueError(f"feature vectors have unequal lengths ({s['lo']} to {s['hi']})")
    if s["bad"]:
        raise ValueError(f"{s['bad']} rows have a null or NaN feature")
    if s["no_label"]:
        raise ValueError(f"{s['no_label']} rows have no label")
    if s["lo"] < 1:
        raise ValueError("feature vectors are empty")
    return int(s["lo"])


def _count_cols(labels: list[int]) -> list[str]:
    return [f"_c{k}" for k in range(len(labels))]


def _class_sums(labels: list[int], prefix: str = "_c"):
    return [
        F.expr(f"sum(CASE WHEN label = {lab} THEN weight ELSE 0 END) AS {prefix}{k}") for k, lab in enumerate(labels)
    ]


def impurity_sql(counts: list[str], total: str, criterion: str) -> str:
    """SQL for the entropy (base 2) or Gini impurity of class counts; 0 when empty."""
    check_criterion(criterion)
    n = f"CAST({total} AS DOUBLE)"
    if criterion == "entropy":
        terms = [f"(CASE WHEN {c} > 0 THEN ({c} / {n}) * log2({c} / {n}) ELSE 0D END)" for c in counts]
        body = f"(0D - ({' + '.join(terms)}))"
    else:
        terms = [f"(({c} / {n}) * ({c} / {n}))" for c in counts]
        body = f"(1D - ({' + '.join(terms)}))"
    return f"(CASE WHEN {total} > 0 THEN {body} + 0D ELSE 0D END)"


def _drawn_features(n_features: int, max_features: int, seed: int) -> Column:
    """``max_features`` distinct features of a row's ``tree_id`` and ``node_id``, in the order drawn."""
    every = F.sequence(F.lit(0), F.lit(n_features - 1))
    drawn = F.transform(every, lambda f: F.struct(uniform(seed, "features", F.col("tree_id"), F.col("node_id"), f).alias("u"), f.alias("f")))
    return F.transform(F.slice(F.array_sort(drawn), 1, max_features), lambda d: d["f"])


def _value_counts(live: DataFrame, open_nodes: DataFrame, labels: list[int]) -> DataFrame:
    """Weighted class counts per (tree, node, tried feature, distinct value)."""
    rows = live.join(open_nodes.select("tree_id", "node_id", "drawn"), ["tree_id", "node_id"])
    tried = F.coalesce("drawn", F.sequence(F.lit(0), F.size("features") - 1))
    values = F.transform(tried, lambda f: F.struct(f.alias("feature"), F.get("features", f).alias("value")))
    exploded = rows.select("tree_id", "node_id", "label", "weight", F.inline(values))
    return exploded.groupBy("tree_id", "node_id", "feature", "value").agg(*_class_sums(labels))


def _running_counts(vc: DataFrame, labels: list[int], ranged: bool) -> DataFrame:
    """Left-side class counts at every distinct value and the next distinct value.

    With ``ranged`` the values of each (tree, node, feature) are first cut into
    quantile ranges, ranked per range, and shifted by the totals of earlier
    ranges; otherwise one window per (tree, node, feature) does it.
    """
    cols = _count_cols(labels)
    g = "tree_id, node_id, feature"
    if not ranged:
        over = f"PARTITION BY {g} ORDER BY value"
        return vc.selectExpr(
            "tree_id", "node_id", "feature", "value",
            f"lead(value) OVER ({over}) AS next_value",
            *[f"sum({c}) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _left{c}" for c in cols],
        )
    fracs = ", ".join(str(i / VALUE_RANGES) for i in range(1, VALUE_RANGES))
    bounds = vc.groupBy("tree_id", "node_id", "feature").agg(
        F.expr(f"percentile_approx(value, array({fracs}), {4 * VALUE_RANGES}) AS _bounds")
    )
    ranged_vc = vc.join(bounds, ["tree_id", "node_id", "feature"]).selectExpr(
        "*", "size(filter(_bounds, b -> b < value)) AS _r"
    ).drop("_bounds")
    inside = f"PARTITION BY {g}, _r ORDER BY value"
    local = ranged_vc.selectExpr(
        "tree_id", "node_id", "feature", "value", "_r",
        f"lead(value) OVER ({inside}) AS _next",
        *[f"sum({c}) OVER ({inside} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _l{c}" for c in cols],
    )
    totals = ranged_vc.groupBy("tree_id", "node_id", "feature", "_r").agg(
        *[F.expr(f"sum({c}) AS _t{c}") for c in cols], F.expr("min(value) AS _min")
    )
    over = f"PARTITION BY {g} ORDER BY _r"
    offsets = totals.selectExpr(
        "tree_id", "node_id", "feature", "_r",
        *[f"coalesce(sum(_t{c}) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _o{c}" for c in cols],
        f"lead(_min) OVER ({over}) AS _next_range",
    )
    return local.join(offsets, ["tree_id", "node_id", "feature", "_r"]).selectExpr(
        "tree_id", "node_id", "feature", "value",
        "coalesce(_next, _next_range) AS next_value",
        *[f"_l{c} + _o{c} AS _left{c}" for c in cols],
    )


def _child_impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Impurity of each row of class counts, times its total."""
    total = counts.sum(axis=1)
    if criterion == "entropy":
        return total * np.log2(total) - (counts * np.log2(np.maximum(counts, 1))).sum(axis=1)
    return total - (counts * counts).sum(axis=1) / total


def _best_in_block(
    nodes: np.ndarray, classes: np.ndarray, values: np.ndarray, criterion: str
) -> tuple[np.ndarray, ...]:
    """Splits of largest gain of each node over a block of features.

    ``nodes`` has each row's node, ``classes`` its weight in the column of its class and
    ``values`` a column per feature. Returns each split's node, column, value, next value and
    the class counts on its left.
    """
    known, place = np.unique(nodes, return_inverse=True)
    by_node = np.argsort(place, kind="stable")
    place, classes, values = place[by_node], classes[by_node], values[by_node] + 0.0  # -0.0 equals 0.0
    edges = np.searchsorted(place, np.arange(len(known)))
    totals = np.add.reduceat(classes, edges, axis=0)
    earlier = np.cumsum(totals, axis=0) - totals
    sizes = totals.sum(axis=1)
    best, found = np.full(len(known), np.inf), []
    for column in range(values.shape[1]):
        order = np.lexsort((values[:, column], place))
        x = values[order, column]
        cut = np.flatnonzero((x[1:] != x[:-1]) & (place[1:] == place[:-1]))
        node = place[cut]
        left = np.cumsum(classes[order], axis=0)[cut] - earlier[node]
        mixed = (_child_impurity(left, criterion) + _child_impurity(totals[node] - left, criterion)) / sizes[node]
        np.minimum.at(best, node, mixed)
        near = mixed <= best[node] + NEAR_BEST
        found.append((mixed[near], node[near], np.full(near.sum(), column), x[cut[near]], x[cut[near] + 1], left[near]))
    mixed, node, column, value, after, left = (np.concatenate(x) for x in zip(*found, strict=True))
    near = mixed <= best[node] + NEAR_BEST
    return known[node[near]], column[near], value[near], after[near], left[near]


def _near_best_counts(live: DataFrame, open_nodes: DataFrame, labels: list[int], criterion: str, n_rows: int) -> DataFrame:
    """Rows of ``_running_counts`` for the splits that may be a node's best.

    ``n_rows`` is the most rows that one tree's open nodes have. Of splits with equal
    counts in a block only the first feature's lowest stays.
    """
    width = max(1, min(BLOCK_FEATURES, BLOCK_VALUES // max(n_rows, 1)))
    cols = _count_cols(labels)
    tried = F.array_sort("drawn")
    n_tried = F.when(F.col("drawn").isNull(), F.size("features")).otherwise(F.size("drawn"))
    start = F.col("_block") * width + 1
    drawn_values = F.transform(F.slice(tried, start, F.lit(width)), lambda f: F.get("features", f))
    rows = live.join(open_nodes.select("tree_id", "node_id", "drawn"), ["tree_id", "node_id"])
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.floor((n_tried - 1) / width).cast("int"))).alias("_block")).select(
        "tree_id", "_block", "node_id", "label", "weight",
        F.when(F.col("drawn").isNull(), F.slice("features", start, F.lit(width))).otherwise(drawn_values).alias("_values"),
    )

    def search(table: pa.Table) -> pa.Table:
        weights = table["weight"].to_numpy()
        classes = np.zeros((len(weights), len(labels)), np.int64)
        classes[np.arange(len(weights)), np.searchsorted(labels, table["label"].to_numpy())] = weights
        values = table["_values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(weights), -1)
        node, column, value, after, left = _best_in_block(table["node_id"].to_numpy(), classes, values, criterion)
        place = (table["_block"][0].as_py() * width + column).astype(np.int32)
        splits = pd.DataFrame({"node_id": node, "_place": place, "value": value, "next_value": after})
        splits = splits.assign(**{f"_left{c}": left[:, k] for k, c in enumerate(cols)})
        splits = splits.drop_duplicates(["node_id", *(f"_left{c}" for c in cols)])
        splits.insert(0, "tree_id", np.int32(table["tree_id"][0].as_py()))
        return pa.Table.from_pandas(splits, preserve_index=False)

    schema = "tree_id int, node_id long, _place int, value double, next_value double, " + ", ".join(f"_left{c} long" for c in cols)
    found = rows.groupBy("tree_id", "_block").applyInArrow(search, schema)
    feature = F.coalesce(F.get(tried, F.col("_place")), "_place").alias("feature")
    found = found.join(open_nodes.select("tree_id", "node_id", "drawn"), ["tree_id", "node_id"])
    return found.select("tree_id", "node_id", feature, "value", "next_value", *[f"_left{c}" for c in cols])


def _scored_candidates(
    live: DataFrame,
    open_nodes: DataFrame,
    labels: list[int],
    criterion: str,
    ranged: bool,
) -> DataFrame:
    """``tree_id, node_id, feature, threshold, n_left, n_right, gain`` and the left side's
    class counts for every midpoint between consecutive distinct values of the open nodes.

    ``open_nodes`` holds ``tree_id, node_id, _n, _parent``, the node's class counts and
    the features to try (``drawn``; null for all).
    """
    vc = _value_counts(live, open_nodes, labels)
    run = _running_counts(vc, labels, ranged).where(F.col("next_value").isNotNull())
    return _scored(run, open_nodes, labels, criterion)


def _scored(run: DataFrame, open_nodes: DataFrame, labels: list[int], criterion: str) -> DataFrame:
    """Threshold, side counts and gain for rows of running class counts."""
    cols = _count_cols(labels)
    c = run.join(open_nodes, ["tree_id", "node_id"])
    n_left = " + ".join(f"_left{k}" for k in cols)
    c = c.selectExpr("*", f"({n_left}) AS n_left").selectExpr("*", "_n - n_left AS n_right")
    left_imp = impurity_sql([f"_left{k}" for k in cols], "n_left", criterion)
    right_imp = impurity_sql([f"({k} - _left{k})" for k in cols], "n_right", criterion)
    gain = (
        "CASE WHEN n_left = 0 OR n_right = 0 THEN 0D ELSE "
        f"_parent - CAST(n_left AS DOUBLE) / _n * {left_imp} - CAST(n_right AS DOUBLE) / _n * {right_imp} END"
    )
    mid = "((value + next_value) / 2D)"
    return c.selectExpr(
        "tree_id",
        "node_id",
        "feature",
        f"CASE WHEN {mid} >= next_value THEN value ELSE {mid} END AS threshold",
        "CAST(n_left AS BIGINT) AS n_left",
        "CAST(n_right AS BIGINT) AS n_right",
        f"{gain} AS gain",
        *[f"_left{k}" for k in cols],
    )


def _best_splits(scored: DataFrame) -> DataFrame:
    """Per node: largest gain rounded to 12 places, then first feature, then lowest threshold."""
    counts = [c for c in scored.columns if c.startswith("_left")]
    best = (
        scored.where(F.expr(f"round(gain, {GAIN_DECIMALS}) > 0"))
        .groupBy("tree_id", "node_id")
        .agg(F.expr(f"min(struct(-round(gain, {GAIN_DECIMALS}), feature, threshold, gain, {', '.join(counts)})) AS _b"))
    )
    return best.select("tree_id", "node_id", *[f"_b.{c}" for c in ("feature", "threshold", "gain", *counts)])


def _single_tree_rows(rows: DataFrame, features: str, label: str) -> DataFrame:
    return rows.select(
        F.lit(0).alias("tree_id"),
        F.lit(1).cast("long").alias("node_id"),
        F.col(label).cast("int").alias("label"),
        F.lit(1).cast("long").alias("weight"),
        F.col(features).alias("features"),
    )


@dataclass
class Node:
    """A node while its tree grows; ``counts`` are the weighted rows of each class."""

    tree_id: int
    node_id: int
    counts: tuple[int, ...]
    feature: int | None = None
    threshold: float | None = None
    gain: float = 0.0

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1

    @property
    def n(self) -> int:
        return sum(self.counts)

    def impurity(self, criterion: str) -> float:
        shares = [c / self.n for c in self.counts if c]
        if criterion == "entropy":
            return 0.0 - sum(p * math.log2(p) for p in shares)
        return 1.0 - sum(p * p for p in shares)

    def row(self, labels: list[int], criterion: str) -> tuple:
        """The node as a row of the node table."""
        majority = min(zip((-c for c in self.counts), labels))[1]
        leaf = self.feature is None
        return (
            self.tree_id, self.node_id, self.depth, leaf, self.feature, self.threshold, majority, self.n,
            self.impurity(criterion), self.gain,
        )


def _open_node_table(spark, nodes: list[Node], labels: list[int], criterion: str, drawn: Column | None = None) -> DataFrame:
    schema = "tree_id int, node_id bigint, _n bigint, _parent double, " + ", ".join(f"{c} bigint" for c in _count_cols(labels))
    table = spark.createDataFrame([(n.tree_id, n.node_id, n.n, n.impurity(criterion), *n.counts) for n in nodes], schema)
    table = table.withColumn("drawn", F.lit(None).cast("array<int>") if drawn is None else drawn)
    return bounded_broadcast(table, MAX_BROADCAST_NODES, len(nodes))


def _needs_ranges(nodes: list[Node]) -> bool:
    return max((n.n for n in nodes), default=0) > MAX_WINDOW_ROWS


def _largest_tree(nodes: list[Node]) -> int:
    """The most rows that the nodes of one tree have together."""
    rows = Counter()
    for n in nodes:
        rows[n.tree_id] += n.n
    return max(rows.values(), default=0)


def _roots(live: DataFrame, labels: list[int]) -> list[Node]:
    """The root of every tree of ``live`` with its class counts."""
    counts = live.groupBy("tree_id").agg(*_class_sums(labels)).orderBy("tree_id").collect()
    return [Node(r["tree_id"], 1, tuple(int(r[c]) for c in _count_cols(labels))) for r in counts]


def _walker(grown: dict[int, list[Node]], n_features: int) -> Callable[..., Column]:
    """Function of columns: features, and the trees that drew a row, to the node that the row reaches in each.

    The trees' splits are arrays that every task gets once, with one place per node.
    A leaf leads to itself.
    """
    nodes = [n for t in sorted(grown) for n in grown[t]]
    if len(nodes) > MAX_GROWN_NODES:
        raise ValueError(f"the trees have over {MAX_GROWN_NODES} nodes, too many to send to every task; limit their depth")
    place = {(n.tree_id, n.node_id): i for i, n in enumerate(nodes)}
    roots = np.array([place.get((t, 1), 0) for t in range(max(grown) + 1)], np.int32)
    left, right = (
        np.array([place.get((n.tree_id, 2 * n.node_id + side), i) for i, n in enumerate(nodes)], np.int32) for side in (0, 1)
    )
    feature = np.array([n.feature or 0 for n in nodes], np.int32)
    threshold = np.array([n.threshold or 0.0 for n in nodes])
    node_ids = np.array([n.node_id for n in nodes], np.int64)
    depth = max(n.depth for n in nodes)

    @F.arrow_udf("array<long>")
    def walk(features: pa.Array, trees: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
        drawn, rows = trees.flatten().to_numpy(), pc.list_parent_indices(trees).to_numpy()
        reached = np.empty(len(drawn), np.int64)
        for start in range(0, len(drawn), WALKS):
            part = slice(start, start + WALKS)
            at = roots[drawn[part]]
            for _ in range(depth):
                at = np.where(values[rows[part], feature[at]] <= threshold[at], left[at], right[at])
            reached[part] = node_ids[at]
        edges = np.cumsum([0, *pc.list_value_length(trees).to_numpy()])
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(reached))

    return walk


def _placed(rows: DataFrame, grown: dict[int, list[Node]], n_features: int) -> DataFrame:
    """One row per row and tree that drew it: ``tree_id, node_id, label, weight, features``.

    ``grown`` has each tree's nodes so far.
    """
    reached = _walker(grown, n_features)(F.col("features").cast("array<double>"), F.col("drawn_by.tree_id"))
    placed = rows.withColumn("node_id", reached).select("label", "features", F.inline(F.arrays_zip("drawn_by", "node_id")))
    return placed.select("drawn_by.tree_id", "node_id", "label", "drawn_by.weight", "features")


def _root_candidates(rows: DataFrame, labels: list[int], criterion: str, features: str, label: str) -> DataFrame:
    live = _single_tree_rows(rows, features, label)
    roots = _roots(live, labels)
    return _scored_candidates(live, _open_node_table(rows.sparkSession, roots, labels, criterion), labels, criterion, _needs_ranges(roots))


CANDIDATE_SCHEMA = "feature int, threshold double, n_left bigint, n_right bigint, gain double"


def candidate_scores(
    rows: DataFrame, labels: list[int], criterion: str = "entropy", features: str = "features", label: str = "label"
) -> DataFrame:
    """Every root candidate threshold with its side counts and gain (unit weights).

    An empty fitting set has no candidates.
    """
    check_criterion(criterion)
    if not labels:
        return rows.sparkSession.createDataFrame([], CANDIDATE_SCHEMA)
    return _root_candidates(rows, labels, criterion, features, label).select(
        "feature", "threshold", "n_left", "n_right", "gain"
    )


def best_root_split(
    rows: DataFrame, labels: list[int], criterion: str = "entropy", features: str = "features", label: str = "label"
) -> DataFrame:
    """The root split of largest rounded gain; no row when no gain is positive."""
    check_criterion(criterion)
    if not labels:
        return rows.sparkSession.createDataFrame([], "feature int, threshold double, gain double")
    scored = _root_candidates(rows, labels, criterion, features, label)
    return _best_splits(scored).select("feature", "threshold", "gain")


def collect_labels(df: DataFrame, label: str = "label") -> list[int]:
    rows = df.select(label).distinct().collect()
    return sorted(int(r[label]) for r in rows if r[label] is not None)


NODE_SCHEMA = (
    "tree_id int, node_id bigint, depth int, is_leaf boolean, feature int, threshold double, "
    "prediction int, n_samples bigint, impurity double, gain double"
)


def fit_trees(
    rows: DataFrame,
    params: TreeParams,
    features: str = "features",
    label: str = "label",
    weights: DataFrame | None = None,
    keys: list[str] | None = None,
) -> FittedTrees:
    """Grow one tree per ``tree_id``.

    ``rows`` holds the fitting set (``label`` and ``features``). ``weights``, when
    given, holds ``tree_id, *keys, weight`` (bootstrap counts); repeats count
    towards node sizes. Without it a single tree 0 with unit weights is grown.

    Per level the driver receives the chosen split of each open node with its class
    counts, which is bounded by the number of nodes, not by the data.
    """
    params.validate()
    n_features = validate_features(rows, features, label)
    labels = collect_labels(rows, label)
    spark = rows.sparkSession
    base = rows.select(*(keys or []), F.col(label).cast("int").alias("label"), F.col(features).alias("features"))
    if weights is None:
        once = F.array(F.struct(F.lit(0).alias("tree_id"), F.lit(1).cast("long").alias("weight")))
        base = base.select("label", "features", once.alias("drawn_by"))
    else:
        # At most one entry per tree, however large the data.
        entry = F.struct(F.col("tree_id").cast("int").alias("tree_id"), F.col("weight").cast("long").alias("weight"))
        base = base.join(weights.groupBy(*keys).agg(F.collect_list(entry).alias("drawn_by")), keys).drop(*keys)
    base = checkpoint(base)
    level = _roots(base.select("label", F.inline("drawn_by")), labels)
    grown = {n.tree_id: [n] for n in level}
    drawn = None
    if params.max_features is not None:
        drawn = _drawn_features(n_features, min(params.max_features, n_features), params.seed)
    searched = []
    for _ in range(params.max_depth):
        level = [n for n in level if n.n >= params.min_samples_split and sum(map(bool, n.counts)) > 1]
        if not level:
            break
        searched += [(n.tree_id, n.node_id) for n in level]
        open_nodes = _open_node_table(spark, level, labels, params.criterion, drawn)
        placed, n_rows = _placed(base, grown, n_features), _largest_tree(level)
        if n_rows <= MAX_WINDOW_ROWS:
            run = _near_best_counts(placed, open_nodes, labels, params.criterion, n_rows)
            scored = _scored(run, open_nodes, labels, params.criterion)
        else:
            scored = _scored_candidates(placed, open_nodes, labels, params.criterion, _needs_ranges(level))
        parents = {(n.tree_id, n.node_id): n for n in level}
        level = []
        for best in sorted(_best_splits(scored).collect()):
            node = parents[best["tree_id"], best["node_id"]]
            node.feature, node.threshold, node.gain = best["feature"], best["threshold"], best["gain"]
            left = tuple(int(best[f"_left{c}"]) for c in _count_cols(labels))
            right = tuple(n - k for n, k in zip(node.counts, left, strict=True))
            level += [Node(node.tree_id, 2 * node.node_id + i, counts) for i, counts in enumerate((left, right))]
        for node in level:
            grown[node.tree_id].append(node)
    nodes = spark.createDataFrame([n.row(labels, params.criterion) for t in grown.values() for n in t], NODE_SCHEMA)
    subsample = None
    if drawn is not None:
        tried = spark.createDataFrame(searched, "tree_id int, node_id bigint").select("tree_id", "node_id", F.posexplode(drawn).alias("draw", "feature"))
        subsample = tried.withColumn("draw", F.col("draw") + 1)
    return FittedTrees(nodes, subsample, n_features, labels)


def route(rows: DataFrame, nodes: DataFrame, features: str = "features") -> DataFrame:
    """Add ``tree_id``-matched ``node_id`` of the leaf each row reaches and its ``prediction``.

    ``rows`` must carry ``tree_id``. Each pass moves every row one level down with
    a join against the split nodes; null and NaN values go right.
    """
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("d")).first()
    if not stats["n"]:
        raise RuntimeError("the tree has not been fitted")
    splits = bounded_broadcast(
        nodes.where(~F.col("is_leaf")).select("tree_id", "node_id", F.col("feature").alias("_f"), F.col("threshold").alias("_t")),
        MAX_BROADCAST_NODES,
        stats["n"],
    )
    pos = rows.withColumn("node_id", F.lit(1).cast("long"))
    for _ in range(int(stats["d"])):
        step = 2 * F.col("node_id") + F.when(
            F.element_at(features, F.col("_f") + 1) <= F.col("_t"), F.lit(0)
        ).otherwise(F.lit(1))
        pos = pos.join(splits, ["tree_id", "node_id"], "left").withColumn(
            "node_id", F.when(F.col("_f").isNull(), F.col("node_id")).otherwise(step).cast("long")
        ).drop("_f", "_t")
    leaves = bounded_broadcast(nodes.select("tree_id", "node_id", "prediction"), MAX_BROADCAST_NODES, stats["n"])
    return pos.join(leaves, ["tree_id", "node_id"], "left")


def check_vector_length(rows: DataFrame, n_features: int, features: str = "features") -> DataFrame:
    return rows.withColumn(
        features,
        F.when(
            F.size(features) != F.lit(n_features),
            F.raise_error(F.lit(f"feature vectors must hold {n_features} values")),
        ).otherwise(F.col(features)),
    )


def compiled_tree(nodes: list, features: str = "features") -> Column:
    """One tree's rows of the node table as a single expression that gives the prediction.

    Values up to a node's threshold go left; null and NaN go right. Scoring needs no
    join and no further Spark job, so the expression also works on streams.
    """
    by_id = {r["node_id"]: r for r in nodes}
    if 1 not in by_id:
        raise RuntimeError("the tree has not been fitted")
    built: dict[int, Column] = {}
    for i in sorted(by_id, reverse=True):  # children have larger numbers than their parent
        r = by_id[i]
        if r["is_leaf"]:
            built[i] = F.lit(r["prediction"]).cast("int")
        else:
            left = F.element_at(features, r["feature"] + 1) <= F.lit(r["threshold"])
            built[i] = F.when(left, built.pop(2 * i)).otherwise(built.pop(2 * i + 1))
    return built[1]


def predict_tree(rows: DataFrame, nodes: DataFrame, n_features: int, features: str = "features") -> DataFrame:
    """Route every row through tree 0 and add ``prediction``.

    A tree of up to ``MAX_COMPILED_NODES`` nodes becomes one expression; rows go down a
    larger one by a join per level.
    """
    checked = check_vector_length(rows, n_features, features)
    small = nodes.limit(MAX_COMPILED_NODES + 1).collect()
    if len(small) <= MAX_COMPILED_NODES:
        return checked.withColumn("prediction", compiled_tree(small, features))
    return route(checked.withColumn("tree_id", F.lit(0)), nodes, features).drop("tree_id", "node_id")


def tree_importances(nodes: DataFrame, n_features: int) -> DataFrame:
    """``tree_id, feature, importance``: gain x n_samples per feature, normalised per tree."""
    raw = nodes.where(~F.col("is_leaf")).groupBy("tree_id", "feature").agg(
        F.sum(F.col("gain") * F.col("n_samples")).alias("_raw")
    )
    grid = nodes.select("tree_id").distinct().select(
        "tree_id", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1))).alias("feature")
    )
    j = grid.join(raw, ["tree_id", "feature"], "left").withColumn("_raw", F.coalesce("_raw", F.lit(0.0)))
    total = F.sum("_raw").over(Window.partitionBy("tree_id"))
    return j.select(
        F.col("tree_id").cast("int"),
        F.col("feature").cast("int"),
        F.coalesce(F.try_divide(F.col("_raw"), total), F.lit(0.0)).alias("importance"),
    )


def tree_shape(nodes: DataFrame) -> DataFrame:
    """Per tree: depth in edges (deepest leaf), leaf count and node count."""
    return nodes.groupBy("tree_id").agg(
        F.coalesce(F.max(F.when(F.col("is_leaf"), F.col("depth"))), F.lit(0)).cast("int").alias("depth"),
        F.count_if(F.col("is_leaf")).alias("n_leaves"),
        F.count(F.lit(1)).alias("n_nodes"),
    )


def truncate(nodes: DataFrame, max_depth: int) -> DataFrame:
    """The tree that growth with a smaller ``max_depth`` would have produced."""
    cut = nodes.where(F.col("depth") <= max_depth)
    return cut.withColumns(
        {
            "is_leaf": F.col("is_leaf") | (F.col("depth") == max_depth),
            "feature": F.when(F.col("depth") == max_depth, F.lit(None).cast("int")).otherwise(F.col("feature")),
            "threshold": F.when(F.col("depth") == max_depth, F.lit(None).cast("double")).otherwise(F.col("threshold")),
            "gain": F.when(F.col("depth") == max_depth, F.lit(0.0)).otherwise(F.col("gain")),
        }
    )


def max_features_for(n_features: int, rule: str | int | None) -> int | None:
    if rule is None:
        return None
    if rule == "sqrt":
        return max(1, int(math.floor(math.sqrt(n_features))))
    return int(rule)
