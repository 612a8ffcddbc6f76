"""Price files in the collector's CSV layout: writer, readers and catalogue.

The collector keeps one CSV per symbol, ``{prefix}_{SYMBOL}.csv``, plus a
combined file ``{prefix}_combined.csv``.  Headers are capitalised field
names, the date carries its UTC offset (``2020-01-02 00:00:00-05:00``) and
only funds have a ``Capital_Gains`` column, so files of one folder differ in
their columns.  A plain multi-file CSV scan binds cells by position and would
shift values between such files; here every file is bound through its own
header, still in one scan:

1. all files are read as rows of text cells, each row tagged with its file;
2. each file's header is its first line: the first row of the file's first
   block, found with a grouped ``min_by`` (map-side combined, so only one
   row per file and task is shuffled);
3. rows are joined with their file's header (broadcast while the number of
   files is under a bound, a shuffled join beyond it) and each field is
   taken from the position its name has in that header.

The date field is the first column whose name contains "date" or "time"; a
file without one, or without any of open/high/low/close, is skipped, as the
collector's loader does.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import nan_to_null, utc_date

DEFAULT_PREFIX = "historical_prices"
# Files up to this count have their headers broadcast to every task.
BROADCAST_FILES = 50_000

# Output fields of the readers and their types, in order.
PRICE_FIELDS = [
    ("open", "double"), ("high", "double"), ("low", "double"), ("close", "double"),
    ("volume", "bigint"), ("dividends", "double"), ("stock_splits", "double"),
    ("capital_gains", "double"),
]
PRICE_COLUMNS = ["symbol", "ts", "date", *[n for n, _ in PRICE_FIELDS]]

# Header names the collector writes, in its column order.
FILE_HEADERS = {
    "ts": "Date", "open": "Open", "high": "High", "low": "Low", "close": "Close",
    "volume": "Volume", "dividends": "Dividends", "stock_splits": "Stock_Splits",
    "capital_gains": "Capital_Gains", "symbol": "Symbol",
}
FILE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _normalised(name: Column) -> Column:
    """Header name as a field name: trimmed, lower case, spaces as underscores."""
    return F.regexp_replace(F.lower(F.trim(name)), r"\s+", "_")


def _position(header: Column, field: str) -> Column:
    """1-based position of ``field`` in a header array, 0 when absent."""
    return F.array_position(F.transform(header, _normalised), F.lit(field)).cast("int")


def _date_position(header: Column) -> Column:
    """1-based position of the first column named like a date or time, else 0."""
    hits = F.transform(header, lambda h: F.coalesce(
        F.lower(h).contains("date") | F.lower(h).contains("time"), F.lit(False)))
    return F.array_position(hits, F.lit(True)).cast("int")


def parse_file_time(text: Column) -> Column:
    """Instant of a date text with or without time and offset; NULL if unreadable."""
    return F.try_to_timestamp(F.trim(text))


def _typed(cell: Column, kind: str) -> Column:
    if kind == "double":
        return nan_to_null(cell.try_cast("double"))
    return F.coalesce(cell.try_cast(kind), cell.try_cast("double").try_cast(kind))


def standardize_prices(cells: DataFrame, header: str = "_header",
                       row: str = "_cells", symbol: Column | None = None,
                       keep: dict[str, Column] | None = None) -> DataFrame:
    """Map rows of text cells to typed price fields by their header's names.

    ``cells`` holds, per row, the header array and the row's cell array.
    The output has the fixed columns ``PRICE_COLUMNS``: fields a header
    lacks are NULL.  ``ts`` is the UTC instant; ``date`` is the day the text
    states, i.e. the trading day in the bar's own offset.  ``symbol`` is the
    file's Symbol column, else the given fallback.  ``keep`` adds columns.
    """
    h, r = F.col(header), F.col(row)

    def cell(pos: Column) -> Column:
        return F.when(pos > 0, F.element_at(r, F.greatest(pos, F.lit(1))))

    date_text = cell(_date_position(h))
    sym = F.nullif(F.trim(cell(_position(h, "symbol"))), F.lit(""))
    if symbol is not None:
        sym = F.coalesce(sym, symbol)
    return cells.select(
        sym.alias("symbol"),
        parse_file_time(date_text).alias("ts"),
        F.coalesce(F.try_to_date(F.substring(F.trim(date_text), 1, 10)),
                   utc_date(parse_file_time(date_text))).alias("date"),
        *[_typed(cell(_position(h, n)), t).alias(n) for n, t in PRICE_FIELDS],
        *[c.alias(n) for n, c in (keep or {}).items()],
    )


def _cells_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def _cells(spark: SparkSession, paths: Sequence[str], glob: str | None = None,
           max_columns: int | None = None) -> DataFrame:
    """All lines of CSV files as arrays of text cells, with their file and place."""
    options = {"recursiveFileLookup": True} | ({"pathGlobFilter": glob} if glob else {})
    if max_columns is None:
        lines = spark.read.options(**options).text(list(paths))
        commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
        max_columns = (lines.agg(F.max(commas)).first()[0] or 0) + 1
    reader = (spark.read.schema(_cells_schema(max_columns))
              .option("header", False).option("mode", "PERMISSIVE").options(**options))
    return reader.csv(list(paths)).select(
        F.array(*[F.col(f"_c{i}") for i in range(max_columns)]).alias("_cells"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _headers(cells: DataFrame) -> DataFrame:
    """Each file's header and the ``status`` it gives the file: loaded, or why not."""
    headers = (cells.where(F.col("_block") == 0).groupBy("_file")
               .agg(F.min_by("_cells", "_row").alias("_header")))
    ohlc = [_position(F.col("_header"), n) for n in ("open", "high", "low", "close")]
    return headers.withColumn("status", F.when(_date_position(F.col("_header")) == 0, "no date column")
                              .when(F.greatest(*ohlc) == 0, "no price column").otherwise("loaded"))


def _data_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines of usable files with their file's header, but for the header lines."""
    # The header line itself names the date column where a row has a date.
    at = _date_position(F.col("_header"))
    return cells.join(headers.where("status = 'loaded'"), "_file").where(
        ~F.element_at("_cells", at).eqNullSafe(F.element_at("_header", at)))


def _symbol_of_file(file: Column, prefix: str) -> Column:
    """The symbol in a path ending in ``{prefix}_{SYMBOL}.csv``; null for other names."""
    name = F.regexp_extract(F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B"))), r"([^/]+)$", 1)
    return F.nullif(F.regexp_extract(name, "^" + re.escape(prefix) + r"_(.+)\.csv$", 1), F.lit(""))


def read_price_files(spark: SparkSession, paths: Sequence[str], prefix: str | None = None,
                     max_columns: int | None = None,
                     broadcast_files: int = BROADCAST_FILES) -> DataFrame:
    """Read CSV price files, each bound through its own header.

    ``paths`` are files or folders (searched recursively).  Without a Symbol
    column, the symbol comes from a file name ``{prefix}_{SYMBOL}.csv``.
    ``max_columns`` is the number of cells in the widest line; when it is not
    given, the files are scanned for it first.
    """
    raw = _cells(spark, paths, max_columns=max_columns)
    headers = _headers(raw)
    if len(raw.inputFiles()) <= broadcast_files:
        headers = F.broadcast(headers)
    from_name = None if prefix is None else _symbol_of_file(F.col("_file"), prefix)
    return standardize_prices(_data_rows(raw, headers), symbol=from_name)


def import_price_archive(spark: SparkSession, folder: str, table: str, symbols: Sequence[str] | None = None,
                         prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Load a folder of per-symbol price files into one typed table, and report on every file.

    The bars are written to ``table``, with the name of their file.  Files of
    other names, and the combined file, are ignored.  A file without a date or
    price column is set aside and does not stop the import.  With ``symbols``,
    only their files are read; symbols without a file are skipped.

    Returns per file: file, symbol, status ('loaded', 'no date column' or 'no
    price column'), and rows, first_date, last_date and mean_close of the bars
    loaded.  Files of no bytes are invisible to Spark's readers and get no row.
    """
    glob = f"{prefix}_*.csv"
    symbol = _symbol_of_file(F.col("_file"), prefix)
    wanted = symbol != F.lit("combined")
    if symbols is not None:
        wanted = wanted & symbol.isin(list(symbols))
    cells = _cells(spark, [folder], glob).where(wanted)
    headers = _headers(cells)
    rows = _data_rows(cells, headers).withColumn("_symbol", symbol)
    keep = {"file": F.regexp_extract("_file", r"([^/]+)$", 1)}
    standardize_prices(rows, symbol=F.col("_symbol"), keep=keep).write.mode("overwrite").parquet(table)
    loaded = spark.read.parquet(table).groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.min(utc_date("ts")).alias("first_date"),
        F.max(utc_date("ts")).alias("last_date"), F.avg("close").alias("mean_close"))
    files = headers.select(keep["file"].alias("file"), symbol.alias("symbol"), "status")
    return files.join(loaded, "file", "left").select(
        "file", "symbol", "status", F.coalesce("rows", F.lit(0)).alias("rows"), "first_date", "last_date",
        "mean_close")


def read_combined_prices(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All bars from the folder's combined file, whose rows name their symbol; it must exist."""
    return read_price_files(spark, [posixpath.join(folder, f"{prefix}_combined.csv")])


def _symbol_files(spark: SparkSession, folder: str, prefix: str) -> list[tuple[str, str]]:
    """(path, symbol) of the per-symbol files in ``folder``, from the listing alone."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}_*.csv")
             .load(folder).select("path").inputFiles())
    combined = f"{prefix}_combined.csv"
    return [(p, posixpath.basename(p)[len(prefix) + 1:-len(".csv")])
            for p in sorted(files) if posixpath.basename(p) != combined]


def price_catalog(spark: SparkSession, folder: str,
                  prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per-symbol price files of a folder: (file, symbol), the combined file left out.

    Only the file listing is used; no file is opened.
    """
    return spark.createDataFrame(_symbol_files(spark, folder, prefix),
                                 "file string, symbol string")


def read_price_folder(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX,
                      **kwargs) -> DataFrame:
    """Every per-symbol price file of ``folder`` (not the combined one).

    The symbol comes from the file's Symbol column, else from its name.
    """
    files = [path for path, _ in _symbol_files(spark, folder, prefix)]
    if not files:
        return spark.createDataFrame([], _typed_schema())
    return read_price_files(spark, files, prefix, **kwargs)


def read_prices_for(spark: SparkSession, folder: str, symbols: Sequence[str],
                    prefix: str = DEFAULT_PREFIX, **kwargs) -> DataFrame:
    """The price files of ``symbols``; symbols without a file are skipped."""
    wanted = set(symbols)
    files = [path for path, sym in _symbol_files(spark, folder, prefix) if sym in wanted]
    if not files:
        return spark.createDataFrame([], _typed_schema())
    return read_price_files(spark, files, prefix, **kwargs)


def read_prices(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """One price file (or a folder of files), such as the combined file."""
    return read_price_files(spark, [path], **kwargs)


def _typed_schema() -> T.StructType:
    types = {"symbol": "string", "ts": "timestamp", "date": "date", **dict(PRICE_FIELDS)}
    return T._parse_datatype_string(
        "struct<" + ",".join(f"{c}:{types[c]}" for c in PRICE_COLUMNS) + ">")


def write_price_files(bars: DataFrame, folder: str) -> None:
    """Write bars in the collector's layout, one folder of CSV files per symbol.

    Files carry a header with the collector's names and the date with its
    offset.  Symbols that never have capital gains are written without that
    column, as the collector does for everything but funds.  ``bars`` needs
    ``symbol``, ``ts`` and the price fields; it is read twice, so pass a
    materialised table.
    """
    has_gains = F.max(F.col("capital_gains").isNotNull().cast("int")).over(
        Window.partitionBy("symbol"))
    marked = (bars.repartition("symbol").withColumn("_gains", has_gains)
              .sortWithinPartitions("symbol", "ts"))
    # The UTC wall time with its offset, whatever the session time zone.
    utc_wall = F.to_utc_timestamp("ts", F.current_timezone())
    base = [F.concat(F.date_format(utc_wall, FILE_DATE_FORMAT), F.lit("+00:00"))
            .alias(FILE_HEADERS["ts"])]
    values = [F.col(n).alias(FILE_HEADERS[n]) for n, _ in PRICE_FIELDS if n != "capital_gains"]
    tail = [F.col("symbol").alias(FILE_HEADERS["symbol"]), F.col("symbol").alias("ticker")]
    groups = [
        (marked.where(F.col("_gains") == 1),
         [*base, *values, F.col("capital_gains").alias(FILE_HEADERS["capital_gains"]), *tail]),
        (marked.where(F.col("_gains") == 0), [*base, *values, *tail]),
    ]
    mode = "overwrite"
    for rows, cols in groups:
        (rows.select(*cols).write.mode(mode).option("header", True)
         .option("partitionOverwriteMode", "static").partitionBy("ticker").csv(folder))
        mode = "append"
