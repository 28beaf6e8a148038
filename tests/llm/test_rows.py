"""Tests for row sampling."""

from roamledger.llm.rows import uniform_sample


def test_uniform_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = uniform_sample(df, 200).collect()
    assert 150 <= len(sample) <= 200
    assert uniform_sample(df.repartition(7), 200).collect() == sample


def test_uniform_sample_returns_all_rows_for_small_input(spark):
    assert uniform_sample(spark.range(30), 200).count() == 30
    assert uniform_sample(spark.range(0), 200).count() == 0
