"""CSV price files: header-wise binding, skipped files and catalogue."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from marketlens.sources import price_files as pf

# Made-up price files in the collector's layout: a stock without capital
# gains, a fund with them, a file with another date name, column order and no
# Symbol column, a non-price file, the combined file and an unrelated table.
FILES = {
    "historical_prices_AAA.csv": (
        "Date,Open,High,Low,Close,Volume,Dividends,Stock_Splits,Symbol\n"
        "2020-01-02 00:00:00-05:00,1.5,2,1,1.75,100,0.0,0.0,AAA\n"
        "2020-01-03 00:00:00-05:00,1.6,2.1,,1.8,200,0.1,0.0,AAA\n"),
    "historical_prices_FND.csv": (
        "Date,Open,High,Low,Close,Volume,Dividends,Stock_Splits,Capital_Gains,Symbol\n"
        "2020-01-02 00:00:00-05:00,10,11,9,10.5,5,0.0,0.0,0.25,FND\n"),
    "historical_prices_NOSYM.csv": "Datetime,Close,Open\n2021-03-04T00:00:00Z,7,6\n",
    "historical_prices_BAD.csv": "Name,Value\nx,1\n",
    "historical_prices_combined.csv": (
        "Date,Open,High,Low,Close,Volume,Dividends,Stock_Splits,Symbol\n"
        "2020-01-02 00:00:00-05:00,1.5,2,1,1.75,100,0.0,0.0,AAA\n"),
    "user_profiles.csv": "user_id,age\n1,30\n",
}


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="price-files-")
    for name, text in FILES.items():
        with open(os.path.join(path, name), "w") as f:
            f.write(text)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.select(*pf.PRICE_COLUMNS).collect())


def test_folder_binds_each_file_by_its_header(spark, folder):
    got = _rows(pf.read_price_folder(spark, folder))
    utc = dt.datetime
    assert got == [
        ("AAA", utc(2020, 1, 2, 5), dt.date(2020, 1, 2), 1.5, 2.0, 1.0, 1.75, 100, 0.0, 0.0, None),
        ("AAA", utc(2020, 1, 3, 5), dt.date(2020, 1, 3), 1.6, 2.1, None, 1.8, 200, 0.1, 0.0, None),
        ("FND", utc(2020, 1, 2, 5), dt.date(2020, 1, 2), 10.0, 11.0, 9.0, 10.5, 5, 0.0, 0.0, 0.25),
        ("NOSYM", utc(2021, 3, 4), dt.date(2021, 3, 4), 6.0, None, None, 7.0, None, None, None,
         None),
    ]


def test_catalogue_lists_symbol_files_only(spark, folder):
    got = sorted(r.symbol for r in pf.price_catalog(spark, folder).collect())
    assert got == ["AAA", "BAD", "FND", "NOSYM"]


def test_selected_symbols_skip_missing_files(spark, folder):
    got = _rows(pf.read_prices_for(spark, folder, ["FND", "ZZZ"]))
    assert [r[0] for r in got] == ["FND"]
    assert _rows(pf.read_prices_for(spark, folder, ["ZZZ"])) == []


def test_combined_file_reads_alone(spark, folder):
    got = _rows(pf.read_prices(spark, os.path.join(folder, "historical_prices_combined.csv")))
    assert [(r[0], r[6]) for r in got] == [("AAA", 1.75)]


def test_missing_folder_is_an_error(spark, folder):
    with pytest.raises(Exception):
        pf.read_price_folder(spark, os.path.join(folder, "nope"))


def test_shuffled_header_join_gives_the_same_rows(spark, folder):
    files = [os.path.join(folder, n) for n in FILES if n.startswith("historical_prices_")
             and "combined" not in n]
    broadcast = _rows(pf.read_price_files(spark, files, "historical_prices"))
    shuffled = _rows(pf.read_price_files(spark, files, "historical_prices", broadcast_files=0))
    assert broadcast == shuffled and len(broadcast) == 4


def test_symbol_selection_keeps_close_and_prunes_the_scan(spark, sf001):
    from marketlens.operators.series import select_symbols
    from marketlens.sources.tables import read_table

    bars = read_table(spark, sf001, "bars")
    picked = select_symbols(bars, ["KWX"], ["volume"])
    assert picked.columns == ["symbol", "ts", "volume", "close"]
    assert {r.symbol for r in picked.select("symbol").distinct().collect()} <= {"KWX"}
    assert picked.count() == bars.where("symbol = 'KWX'").count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        picked.explain()
    plan = out.getvalue()
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,KWX)]" in plan
    assert select_symbols(bars).count() == bars.count()


def test_import_takes_symbol_files_or_the_combined_one(spark, tmp_path):
    """Made-up files: a plain one, one of a header only and the combined one."""
    (tmp_path / "historical_prices_A-USD.csv").write_text("Date,Close\n2024-01-02 00:00:00-05:00,1.5\n2024-01-03,\n")
    (tmp_path / "historical_prices_B.csv").write_text("Date,Close\n")
    with pytest.raises(AnalysisException):
        pf.read_combined_prices(spark, str(tmp_path)).collect()
    (tmp_path / "historical_prices_combined.csv").write_text("Date,Close,Symbol\n2024-01-02,1.5,A\n2024-01-02,2,C\n")
    report = pf.import_price_archive(spark, str(tmp_path), str(tmp_path / "bars")).orderBy("file").collect()
    assert [(r.symbol, r.status, r.rows, r.mean_close) for r in report] == [
        ("A-USD", "loaded", 2, 1.5), ("B", "loaded", 0, None)]
    assert str(report[0].first_date) == "2024-01-02"
    assert sorted((r.symbol, r.close) for r in pf.read_combined_prices(spark, str(tmp_path)).collect()) == [
        ("A", 1.5), ("C", 2.0)]
