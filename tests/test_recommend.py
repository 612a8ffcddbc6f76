"""Per-tier allocation roll-ups against grouping the full recommendations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketlens.plans import market
from marketlens.plans.loaders import REPETITIVE, write_table
from marketlens.session import output_dir
from marketlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def many_symbols(spark, tmp_path_factory):
    """Made-up tables: 300 symbols with 31 bars each, and 3,000 investors of mixed tiers."""
    rng, root, day = random.Random(5), str(tmp_path_factory.mktemp("many")), datetime(2024, 1, 1)
    bars = [(f"S{i}", day + timedelta(days=k), *[rng.uniform(90, 91 + i % 9)] * 4, 10, 0.0, 0.0, None, day)
            for i in range(300) for k in range(31)]
    tiers = ["conservative", "moderate", "aggressive", None]
    investors = [(i, 30, 1e4 + i, 9, rng.choice(tiers), 1e5 + i, 0.1, None, day) for i in range(3000)]
    for name, rows in {"bars": bars, "investors": investors, "listings": [], "forecasts": [],
                       "scored_headlines": []}.items():
        schema = ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name, product", [("recommendations", market.recommendations),
                                           ])
def test_repeated_symbol_lists_take_little_space(spark, many_symbols, name, product):
    rows = product(spark, many_symbols).count()
    size = sum(f.stat().st_size for f in Path(output_dir(spark, name)).glob("*.parquet"))
    assert rows > 300_000
    assert size < 0.2 * rows


def test_investors_of_one_file_spread_over_tasks(spark, tmp_path):
    """40,000 made-up investors in one file, those of a tier next to each other."""
    columns = [F.lit(None).cast(t).alias(c) for c, t in SCHEMAS["investors"][1:] if c != "risk_preference"]
    tier = F.when(F.col("id") < 20_000, "conservative").otherwise("aggressive").alias("risk_preference")
    spark.range(0, 40_000, 1, 1).select(F.col("id").alias("user_id"), tier, *columns).write.parquet(
        str(tmp_path / "investors.parquet"))
    investors = market.investors_by_tier(spark, str(tmp_path))
    per_task = investors.groupBy(F.spark_partition_id(), "risk_preference").count().collect()
    assert len(per_task) == 2 * 8
    assert sum(r["count"] for r in per_task) == 40_000
    assert max(r["count"] for r in per_task) < 3_000


def test_repeats_of_a_long_list_take_little_space(spark, tmp_path):
    """A list of 9,001 made-up numbers, 600 times over."""
    length, times = 9001, 600
    rows = spark.range(0, length * times, 1, 1).select(
        F.xxhash64(F.col("id") % length).cast("double").alias("x"))
    write_table(rows, str(tmp_path / "lists"), options=REPETITIVE)
    size = sum(f.stat().st_size for f in (tmp_path / "lists").glob("*.parquet"))
    assert size < 0.2 * length * times
