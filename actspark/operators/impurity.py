"""Label impurity and majority from class counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CRITERIA = ("entropy", "gini")


def check_criterion(criterion: str) -> str:
    if criterion not in CRITERIA:
        raise ValueError(f"unknown criterion {criterion!r}; expected one of {CRITERIA}")
    return criterion


def impurity(counts: list[Column], total: Column, criterion: str) -> Column:
    """Entropy (base 2) or Gini impurity of class counts; 0 for an empty set."""
    check_criterion(criterion)
    n = total.cast("double")
    if criterion == "entropy":
        terms = [
            F.when(c > 0, (c.cast("double") / n) * F.log2(c.cast("double") / n)).otherwise(F.lit(0.0))
            for c in counts
        ]
        value = -sum(terms[1:], terms[0]) if terms else F.lit(0.0)
    else:
        terms = [(c.cast("double") / n) * (c.cast("double") / n) for c in counts]
        value = F.lit(1.0) - sum(terms[1:], terms[0]) if terms else F.lit(0.0)
    return F.when(total > 0, value + F.lit(0.0)).otherwise(F.lit(0.0))


def label_impurity(windows: DataFrame, group: str = "split", criterion: str = "entropy", label: str = "label"):
    """Impurity of the label distribution per group, from one count per (group, label)."""
    check_criterion(criterion)
    counts = windows.groupBy(group, label).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group)
    p = counts.withColumn("_n", F.sum("_c").over(w)).withColumn("_p", F.col("_c") / F.col("_n"))
    term = F.col("_p") * F.log2("_p") if criterion == "entropy" else F.col("_p") * F.col("_p")
    agg = p.groupBy(group).agg(F.first("_n").alias("n_windows"), F.sum(term).alias("_s"))
    value = -F.col("_s") + F.lit(0.0) if criterion == "entropy" else F.lit(1.0) - F.col("_s")
    name = "entropy" if criterion == "entropy" else "gini"
    return agg.select(group, F.col("n_windows").cast("long"), value.alias(name))
