"""marketlens: market analytics as Spark DataFrame jobs.

Turns landed daily price bars, forum posts, feed articles, news payloads,
scored headlines, forecasts and investor profiles into clean tables,
technical indicators, risk snapshots, sentiment features, price-confirmed
labels, forecast metrics, trading signals and risk-matched allocations.

Every transform is a plain ``DataFrame -> DataFrame`` function that runs over
all symbols and investors at once; nothing loops over symbols on the driver.
"""

__version__ = "0.1.0"
