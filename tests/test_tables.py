"""Landed-table readers: optional tables and the forecast reader."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.sources.tables import read_forecasts, read_table, schema_of


def test_optional_missing_table_reads_empty_with_its_schema(spark):
    empty = tempfile.mkdtemp(prefix="no-tables-")
    df = read_table(spark, empty, "forum_posts", required=False)
    assert df.count() == 0 and df.schema == schema_of("forum_posts")
    with pytest.raises(Exception):
        read_table(spark, empty, "forum_posts")


def test_forecasts_carry_their_direction(spark, sf001):
    got = read_forecasts(spark, sf001).collect()
    assert len(got) == read_table(spark, sf001, "forecasts").count() > 0
    for r in got:
        if r.predicted_price is None:
            assert r.price_direction is None
        else:
            assert r.price_direction == pytest.approx(r.predicted_price - r.current_price)


def test_forecasts_without_a_needed_column_are_rejected(spark):
    root = tempfile.mkdtemp(prefix="bad-forecasts-")
    # A made-up forecast table that lacks current_price.
    spark.createDataFrame([("KWX", 1.0)], "symbol string, predicted_price double") \
        .write.parquet(os.path.join(root, "forecasts.parquet"))
    with pytest.raises(ValueError, match="current_price"):
        read_forecasts(spark, root)
