"""Readers for the landed tables.

Each landed table is one Parquet data set ``{root}/{name}.parquet``.  Reads
select explicit columns so that Parquet column pruning and filter pushdown
reach the scan, and floating NaN is read as NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import nan_to_null

# Declared column order and types of every landed table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "bars": [
        ("symbol", "string"), ("ts", "timestamp"), ("open", "double"),
        ("high", "double"), ("low", "double"), ("close", "double"),
        ("volume", "bigint"), ("dividends", "double"), ("stock_splits", "double"),
        ("capital_gains", "double"), ("fetched_at", "timestamp"),
    ],
    "listings": [
        ("symbol", "string"), ("name", "string"), ("sector", "string"),
        ("asset_class", "string"), ("exchange", "string"), ("listed_on", "date"),
    ],
    "investors": [
        ("user_id", "bigint"), ("age", "int"), ("income", "double"),
        ("investment_horizon", "int"), ("risk_preference", "string"),
        ("existing_portfolio_value", "double"), ("savings_rate", "double"),
        ("financial_goals", "string"), ("updated_at", "timestamp"),
    ],
    "forum_posts": [
        ("post_id", "string"), ("forum", "string"), ("title", "string"),
        ("body", "string"), ("score", "bigint"), ("upvote_ratio", "double"),
        ("num_comments", "bigint"), ("created_utc", "timestamp"), ("url", "string"),
        ("author", "string"), ("fetched_at", "timestamp"),
    ],
    "feed_articles": [
        ("link", "string"), ("feed_url", "string"), ("source", "string"),
        ("title", "string"), ("summary", "string"), ("published", "timestamp"),
        ("author", "string"), ("fetched_at", "timestamp"),
    ],
    "news_items": [
        ("symbol", "string"), ("channel", "string"), ("fetched_at", "timestamp"),
        ("feed_pos", "bigint"), ("body", "string"),
    ],
    "scored_headlines": [
        ("seq", "bigint"), ("scored_at", "timestamp"), ("ts", "timestamp"),
        ("symbol", "string"), ("headline", "string"), ("source", "string"),
        ("url", "string"), ("sentiment", "string"), ("confidence", "double"),
    ],
    "forecasts": [
        ("symbol", "string"), ("date", "date"), ("predicted_price", "double"),
        ("current_price", "double"), ("model_version", "string"),
        ("made_at", "timestamp"),
    ],
    "lexicon": [("token", "string"), ("valence", "double"), ("kind", "string")],
}


def schema_of(name: str) -> T.StructType:
    """The declared StructType of a landed table (used for streaming reads)."""
    return T._parse_datatype_string(
        "struct<" + ",".join(f"{c}:{t}" for c, t in SCHEMAS[name]) + ">"
    )


def _cast(x, t: str):
    x = x.cast(t)
    return nan_to_null(x) if t == "double" else x


def typed(df: DataFrame, name: str) -> DataFrame:
    """Cast a landed frame to its declared schema, NaN read as NULL."""
    return df.select(*[_cast(df[c], t).alias(c) for c, t in SCHEMAS[name]])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema.

    A missing table is an error, unless ``required`` is False: then it reads
    as an empty table of the declared schema (for optional inputs such as
    sentiment, whose absence leaves the features at their defaults).
    """
    try:
        return typed(spark.read.parquet(table_path(root, name)), name)
    except AnalysisException:
        if required:
            raise
        return spark.createDataFrame([], schema_of(name))


FORECAST_COLUMNS = ["symbol", "date", "predicted_price", "current_price"]


def read_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts with ``price_direction`` = predicted - current price.

    The four columns a signal needs must be present; a table lacking one is
    rejected before any job runs.
    """
    raw = spark.read.parquet(table_path(root, "forecasts"))
    missing = [c for c in FORECAST_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"forecasts lack columns {missing}")
    df = raw.select(*[_cast(raw[c], t).alias(c) for c, t in SCHEMAS["forecasts"]
                      if c in raw.columns])
    return df.withColumn("price_direction", F.col("predicted_price") - F.col("current_price"))
