"""Reports on class labels: distributions, examples and classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.ordering import top_k_per_group


def class_distribution(
    rows: DataFrame,
    column: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
    *,
    whole: int = 100,
    places: int = 2,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and ``share`` per listed class, out of all rows with a non-null class.

    The share is scaled to ``whole`` (100 for percentages) and rounded half up with integer
    arithmetic, so ties are not affected by floating-point error. For pre-aggregated input,
    ``weight`` names the column that holds each row's count.
    """

    def count_where(condition: Column) -> Column:
        if weight is None:
            return F.count_if(condition)
        return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))

    counts = F.array(*[count_where(F.col(column) == name) for name in classes])
    total = count_where(F.isnotnull(column))
    totals = rows.groupBy(*by).agg(counts.alias("counts"), total.alias("total"))
    scaled_share = F.expr(
        f"({2 * whole * 10**places} * n_rows + total) div (2 * greatest(total, 1))"
    )
    return totals.selectExpr("*", "posexplode(counts) AS (position, n_rows)").select(
        *by,
        F.get(F.lit(list(classes)), "position").alias(column),
        "n_rows",
        (scaled_share / 10**places).alias("share"),
    )


def class_examples(
    rows: DataFrame,
    column: str,
    classes: Sequence[str],
    row_id: str,
    by: Sequence[str] = (),
    n: int = 5,
) -> DataFrame:
    """Return the first ``n`` titles of each listed class, ordered by ``row_id``."""
    filtered_df = rows.filter(F.col(column).isin(*classes)).select(
        *by, column, row_id, "title"
    )
    examples = top_k_per_group(filtered_df, [*by, column], [row_id], n, "example_no")
    return examples.select(*by, column, "example_no", row_id, "title")


def confusion_matrix(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows for every ``target_class`` and ``pred_class`` pair, including empty cells."""
    class_names = F.lit(list(classes))
    n_classes = len(classes)
    target_no, pred_no = (
        F.array_position(class_names, F.col(c)) for c in ("target_class", "pred_class")
    )
    cells = predictions.select(
        *by, ((target_no - 1) * n_classes + pred_no - 1).alias("cell")
    )
    counts_sql = ", ".join(
        f"count_if(cell = {cell})" for cell in range(n_classes * n_classes)
    )
    cell_counts = (
        cells.groupBy(*by)
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (cell, n_rows)")
        .selectExpr(
            "*",
            f"int(cell div {n_classes}) + 1 AS target_no",
            f"cell % {n_classes} + 1 AS pred_no",
        )
    )
    return cell_counts.select(
        *by,
        F.element_at(class_names, F.col("target_no")).alias("target_class"),
        F.element_at(class_names, F.col("pred_no")).alias("pred_class"),
        "target_no",
        "pred_no",
        "n_rows",
    )


def class_accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and the fraction where ``pred_class`` equals ``target_class``."""
    return predictions.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(int(pred_class = target_class)) AS accuracy"),
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 per observed class, plus overall accuracy.

    Includes macro and weighted averages. A metric with a zero denominator is reported as 0.
    """
    cells = predictions.groupBy(*by, "target_class", "pred_class").agg(
        F.count("*").alias("n")
    )
    unpivot_sql = """stack(2,
        target_class, n, 0L, IF(target_class = pred_class, n, 0L),
        pred_class, 0L, n, 0L
    ) AS (class_name, support, predicted, correct)"""
    class_counts = (
        cells.selectExpr(*by, unpivot_sql)
        .groupBy(*by, "class_name")
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "correct")])
    )
    metrics = {
        "class_precision": F.expr("coalesce(try_divide(correct, predicted), 0D)"),
        "class_recall": F.expr("coalesce(try_divide(correct, support), 0D)"),
        "f1": F.expr("2 * correct / (predicted + support)"),
    }

    def build_row(name: Column, values: Sequence[Column], support: Column) -> Column:
        fields = [value.alias(metric) for metric, value in zip(metrics, values)]
        return F.struct(name.alias("class_name"), *fields, support.alias("support"))

    support = F.col("support")
    total = F.sum("support")
    class_rows = F.collect_list(
        build_row(F.col("class_name"), list(metrics.values()), support)
    )
    average_rows = F.array(
        build_row(
            F.lit("macro avg"), [F.avg(metric) for metric in metrics.values()], total
        ),
        build_row(
            F.lit("weighted avg"),
            [F.sum(m * support) / total for m in metrics.values()],
            total,
        ),
    )
    report = class_counts.groupBy(*by).agg(
        F.concat(class_rows, average_rows).alias("lines"),
        (F.sum("correct") / total).alias("accuracy"),
    )
    return report.select(*by, F.inline("lines"), "accuracy")
