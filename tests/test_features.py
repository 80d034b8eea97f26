"""Feature table, labels and exports over the smallest tables."""

import pytest
from pyspark.sql import functions as F

from courtside.plans import features as feat


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return feat.Inputs(spark, sf0001)


def test_score_is_the_mean_of_period_norms(inputs):
    f = inputs.features
    norms = [F.coalesce(F.col(c), F.lit(0.0)) for c in feat.NORMS]
    bad = f.where(F.abs(F.col("composite_score") - sum(norms) / len(norms)) > 1e-9)
    assert f.count() > 0 and bad.count() == 0
    ranges = f.groupBy("league_id", "season").agg(
        *[F.min(c).alias(f"lo_{c}") for c in feat.NORMS],
        *[F.max(c).alias(f"hi_{c}") for c in feat.NORMS]).collect()
    for r in ranges:
        for c in feat.NORMS:
            assert r[f"lo_{c}"] is None or 0.0 <= r[f"lo_{c}"] <= r[f"hi_{c}"] <= 1.0


def test_csv_export_round_trip(spark, inputs, tmp_path):
    path = str(tmp_path / "export")
    table = inputs.features
    want = sorted(tuple(r) for r in table.collect())
    first = feat.export_features_csv(spark, table, path)
    assert first.count() == len(want)
    again = feat.export_features_csv(spark, table, path)
    assert sorted(tuple(r) for r in again.collect()) == want


def test_top_n_and_labels(inputs):
    top = feat.top_n_per_period(inputs.features, 3)
    per = top.groupBy("league_id", "season").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert per.where("n > 3 OR m > 3").count() == 0
    labels = inputs.labels
    counts = {r.award_class: r.n for r in labels.groupBy("award_class").agg(
        F.count("*").alias("n")).collect()}
    assert set(counts) <= {0, 1, 2, 3} and counts.get(3, 0) >= 1
    assert labels.count() == inputs.entities.count()
