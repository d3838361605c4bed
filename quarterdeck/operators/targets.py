"""Prediction targets: next quarter's excess return as a binary label or one of five classes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.operators.quantiles import exact_quantiles

TRAIN_END = date(2020, 12, 31)
MIN_TRAINING_ROWS = 10

# Return classes from worst to best, and the training set quantiles that separate them.
RETURN_CLASSES = (
    "High Excess Loss",
    "Excess Loss",
    "Neutral",
    "Excess Return",
    "High Excess Return",
)
CLASS_CUTS = (0.2, 0.4, 0.6, 0.8)
OUTPERFORMING_CLASSES = ("Excess Return", "High Excess Return")


def with_target(df: DataFrame, excess_return_col: str = "excess_ret") -> DataFrame:
    """Add the excess return from the ticker's next row and a label for whether it is positive.

    A null return produces a null label, so the row is never used as a negative training example.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("quarter")
    with_next = df.withColumn(
        "next_excess_ret", F.lead(excess_return_col).over(ticker_window)
    )
    return with_next.selectExpr("*", "int(next_excess_ret > 0) AS y_outperf")


def with_split(
    df: DataFrame, train_end: date = TRAIN_END, test_start: date | None = None
) -> DataFrame:
    """Add ``split``: 'train' through ``train_end``, and 'test' after it or from ``test_start``.

    The split is null for unlabelled rows and for rows in any gap between the two dates.
    """
    quarter = F.col("quarter")
    is_test = quarter > train_end if test_start is None else quarter >= test_start
    split = F.when(quarter <= train_end, "train").when(is_test, "test")
    return df.withColumn("split", F.when(F.isnotnull("y_outperf"), split))


def select_labelled_rows(
    df: DataFrame, train_end: date = TRAIN_END, test_start: date | None = None
) -> DataFrame:
    """Add ``split`` and keep only the train and test rows."""
    return with_split(df, train_end, test_start).filter("split IS NOT NULL")


def outperform_targets(fundamentals: DataFrame, returns: DataFrame) -> DataFrame:
    """Return each panel row's key, current and next excess returns, and label."""
    join_keys = list(QUARTER_KEY)
    joined = fundamentals.select(*join_keys).join(
        returns.select(*join_keys, "excess_ret"), join_keys, "left"
    )
    return with_target(joined)


def split_summary(labelled: DataFrame) -> DataFrame:
    """Summarise the row count, class balance and date range of each split."""
    return labelled.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.sum("y_outperf").alias("n_positive"),
        F.avg("y_outperf").alias("positive_share"),
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
    )


def return_class_name(class_index: ColumnOrName) -> Column:
    """Map a 0-based class index to its return class name."""
    return F.get(F.lit(list(RETURN_CLASSES)), class_index)


def with_return_class(labelled: DataFrame) -> DataFrame:
    """Add ``class_index`` and ``target_class`` by binning returns at the training set quintiles.

    A return equal to a threshold falls in the lower class. Scans ``labelled`` several times.
    """
    train_df = labelled.filter("split = 'train'")
    returns = train_df.selectExpr("0 AS series", "next_excess_ret AS value")
    n_rows, thresholds = exact_quantiles(returns, CLASS_CUTS).get(0, (0, []))
    if n_rows < MIN_TRAINING_ROWS:
        raise ValueError(
            f"return classes need {MIN_TRAINING_ROWS} training rows, found {n_rows}"
        )
    class_index = sum(
        (F.col("next_excess_ret") > threshold).cast("int") for threshold in thresholds
    )
    indexed = labelled.withColumn("class_index", class_index)
    return indexed.withColumn("target_class", return_class_name("class_index"))
