"""Classification metrics as aggregates over one confusion-count table.

Every score comes from ``groupBy(keys, label, prediction).count()``: one shuffle
that collapses the prediction rows to at most K x K cells per group, after which
everything else runs on that small table. The class set of a group is the union
of its true and predicted labels, so a class that is only ever predicted still
counts (with recall 0). A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actspark.operators.labels import MAX_BROADCAST_CODES
from actspark.session import bounded_broadcast

AVERAGES = ("macro", "weighted")


def confusion_cells(pairs: DataFrame, keys=("run_id",)) -> DataFrame:
    """Non-empty cells: ``keys, label, prediction, n``."""
    return pairs.groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_set(cells: DataFrame, keys=("run_id",)) -> DataFrame:
    """Sorted union of true and predicted labels per group: ``keys, class``."""
    return (
        cells.select(*keys, F.col("label").alias("class"))
        .union(cells.select(*keys, F.col("prediction").alias("class")))
        .distinct()
    )


def confusion_matrix(pairs: DataFrame, keys=("run_id",), labels=None) -> DataFrame:
    """Dense matrix in long form: every ordered pair of the group's classes, empty cells 0.

    With ``labels`` the matrix is restricted to and ordered by that list; a pair is
    dropped when either side is missing from it.
    """
    keys = list(keys)
    cells = confusion_cells(pairs, keys)
    if labels is not None:
        allowed = [int(v) for v in labels]
        cells = cells.where(F.col("label").isin(allowed) & F.col("prediction").isin(allowed))
        classes = cells.select(*keys).distinct().withColumn("class", F.explode(F.array(*map(F.lit, allowed))))
    else:
        classes = class_set(cells, keys)
    grid = classes.select(*keys, F.col("class").alias("label")).join(
        classes.select(*keys, F.col("class").alias("prediction")), keys
    )
    return grid.join(cells, [*keys, "label", "prediction"], "left").select(
        *keys, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def per_class_counts(pairs: DataFrame, keys=("run_id",)) -> DataFrame:
    """``keys, class, tp, predicted, support`` for every class of the group."""
    keys = list(keys)
    cells = confusion_cells(pairs, keys)
    tp = cells.where(F.col("label") == F.col("prediction")).select(
        *keys, F.col("label").alias("class"), F.col("n").alias("tp")
    )
    predicted = cells.groupBy(*keys, F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    support = cells.groupBy(*keys, F.col("label").alias("class")).agg(F.sum("n").alias("support"))
    out = class_set(cells, keys)
    for part in (tp, predicted, support):
        out = out.join(part, [*keys, "class"], "left")
    return out.select(
        *keys,
        F.col("class").cast("int").alias("class"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tp", "predicted", "support")],
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_scores(pairs: DataFrame, keys=("run_id",)) -> DataFrame:
    """``keys, class, tp, predicted, support, precision, recall, f1``."""
    c = per_class_counts(pairs, keys)
    return c.withColumns(
        {
            "precision": _ratio(F.col("tp"), F.col("predicted")),
            "recall": _ratio(F.col("tp"), F.col("support")),
            "f1": _ratio(2 * F.col("tp"), F.col("predicted") + F.col("support")),
        }
    )


def accuracy(pairs: DataFrame, keys=("run_id",)) -> DataFrame:
    """``keys, n, n_correct, accuracy`` per group with rows."""
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def averaged_scores(pairs: DataFrame, average: str, keys=("run_id",)) -> DataFrame:
    """Macro (plain mean over classes) or weighted (by true support) precision, recall, F1."""
    if average not in AVERAGES:
        raise ValueError(f"unknown average: {average!r}; expected one of {AVERAGES}")
    s = per_class_scores(pairs, keys)
    metrics = ("precision", "recall", "f1")
    if average == "macro":
        aggs = [F.avg(m).alias(m) for m in metrics]
    else:
        aggs = [
            _ratio(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(m) for m in metrics
        ]
    return s.groupBy(*keys).agg(*aggs)


def classification_report(pairs: DataFrame, codes: DataFrame | None = None, keys=("run_id",)) -> DataFrame:
    """Report rows per group: one per class (positions 1..K), then accuracy, macro avg
    and weighted avg. Class names come from ``codes`` when every class of the group
    has one, else the class number is used. The accuracy row holds accuracy in f1."""
    keys = list(keys)
    s = per_class_scores(pairs, keys)
    if codes is not None:
        names = bounded_broadcast(codes.select(F.col("label").alias("class"), "name"), MAX_BROADCAST_CODES)
        s = s.join(names, "class", "left")
    else:
        s = s.withColumn("name", F.lit(None).cast("string"))
    w_all = Window.partitionBy(*keys)
    s = s.withColumns(
        {
            "position": F.row_number().over(w_all.orderBy("class")).cast("int"),
            "_all_named": F.min(F.col("name").isNotNull().cast("int")).over(w_all),
            "_k": F.count(F.lit(1)).over(w_all),
        }
    )
    class_rows = s.select(
        *keys,
        "position",
        F.when(F.col("_all_named") == 1, F.col("name")).otherwise(F.col("class").cast("string")).alias("name"),
        "precision",
        "recall",
        "f1",
        F.col("support").cast("long").alias("support"),
    )
    summary = s.groupBy(*keys).agg(
        F.first("_k").alias("_k"),
        F.sum("support").alias("_n"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
    )
    def row(off, name, p, r, f):
        return F.struct(
            (F.col("_k") + off).alias("off"),
            F.lit(name).alias("name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
        )

    none = F.lit(None)
    rows = F.explode(
        F.array(
            row(1, "accuracy", none, none, _ratio(F.col("_tp"), F.col("_n"))),
            row(2, "macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
            row(3, "weighted avg", F.col("wp"), F.col("wr"), F.col("wf")),
        )
    )
    summary_rows = summary.select(*keys, "_n", rows.alias("r")).select(
        *keys,
        F.col("r.off").cast("int").alias("position"),
        F.col("r.name").alias("name"),
        F.col("r.precision").alias("precision"),
        F.col("r.recall").alias("recall"),
        F.col("r.f1").alias("f1"),
        F.col("_n").cast("long").alias("support"),
    )
    return class_rows.unionByName(summary_rows)
