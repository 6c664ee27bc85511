"""Category-model jobs over ``labelled_messages``.

The model is trained on the train split and saved below a fresh folder of the shared checkpoint
root; evaluation and categorisation reload it from there, as a separate job would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import category_model as C
from ..session import fresh_folder, prepare
from ..sources.tables import load


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(prepare(spark), tables_dir, "labelled_messages")


def _split(labelled: DataFrame) -> DataFrame:
    split = C.stratified_split(labelled)
    return labelled.select("example_id", "text").join(split, "example_id")


def stratified_split(spark, tables_dir):
    return C.stratified_split(_labelled(spark, tables_dir))


def train(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Trains on the train split and saves the model; returns its path and the split rows."""
    rows = _split(_labelled(spark, tables_dir)).cache()
    path = fresh_folder(spark, "category-model")
    C.train_category_model(rows.filter(F.col("split") == "train"), path)
    return path, rows


def train_category_model(spark, tables_dir):
    """Saves the model and reports the training rows per class."""
    _, rows = train(spark, tables_dir)
    return rows.filter(F.col("split") == "train").groupBy("category").agg(F.count(F.lit(1)).alias("train_rows"))


def evaluate_category_model(spark, tables_dir):
    path, rows = train(spark, tables_dir)
    return C.evaluate(C.load_category_model(path), rows.filter(F.col("split") == "test"))


def categorize(spark, tables_dir):
    path, _ = train(spark, tables_dir)
    labelled = _labelled(spark, tables_dir).select("example_id", "text")
    return C.categorize(labelled, C.load_category_model(path)).select("example_id", "category")
