"""Held-out accuracy of the learned genre classifier and page-count estimator."""

from pyspark.sql import functions as F

from folio.plans import learning
from folio.plans.catalogue import latest_revision_per_key
from folio.session import read_table
from tests.conftest import tables


def _current(spark):
    books = read_table(spark, tables("sf0.01"), "book_records")
    return latest_revision_per_key(books).select(
        "key", learning.genre_label(F.col("genres")).alias("truth"), "number_of_pages")


def test_genre_classifier_beats_majority(spark):
    current = _current(spark)
    pred = learning.run_genre_classifier(spark, tables("sf0.01"))
    held = pred.where("held_out").join(current, "key")
    accuracy = held.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).first()[0]
    train = current.join(pred.select("key"), "key", "left_anti").where("truth IS NOT NULL")
    majority = train.groupBy("truth").count().orderBy(F.desc("count"), "truth").first()[0]
    baseline = held.agg(F.avg((F.col("truth") == F.lit(majority)).cast("double"))).first()[0]
    assert accuracy >= 0.2 and accuracy >= baseline + 0.05
    labels = {r.truth for r in train.select("truth").distinct().collect()}
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= labels
    unlabeled = current.where("truth IS NULL").count()
    assert pred.where(~F.col("held_out")).count() == unlabeled


def test_page_estimates_beat_median(spark):
    current = _current(spark)
    pred = learning.run_page_count_imputation(spark, tables("sf0.01"))
    assert pred.where(F.col("predicted_pages") <= 0).count() == 0
    held = pred.where("held_out").join(current, "key")
    mae = held.agg(F.avg(F.abs(F.col("predicted_pages") - F.col("number_of_pages")))).first()[0]
    train = (current.join(pred.select("key"), "key", "left_anti")
             .where(F.col("number_of_pages").between(21, 5000)))
    median = train.agg(F.median("number_of_pages")).first()[0]
    baseline = held.agg(F.avg(F.abs(F.lit(median) - F.col("number_of_pages")))).first()[0]
    assert mae <= 0.95 * baseline
