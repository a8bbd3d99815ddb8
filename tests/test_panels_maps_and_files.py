"""Wide price panels, portfolio maps, statement files and preambles on small written files."""

from __future__ import annotations

import datetime as dt
import os

from foliokit.sources.files import NumberedLinesReader, lines_of, packed
from foliokit.sources.models import allocations_from_maps
from foliokit.sources.panels import read_price_panels
from foliokit.sources.statements import read_statement_files, statement_fields
from foliokit.sources.store import read_store, snapshots, superseded, write_store


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)


def test_panels_of_both_kinds(spark, scratch_dir):
    # Invented symbols: with a dot, a space, a comma and quotes, in two cases, and named like a field or header.
    write(f"{scratch_dir}/a", "flat.csv", 'Date,A.B,"X Y","Q,""R""",Close,abc\n2026-01-05,1.5,2,3,4,5\n2026-01-06,,NaN,text,1e1,\n')
    write(f"{scratch_dir}/b", "fields.csv", "Price,Close,Open,Volume,Close,Close\nTicker,ABC,ABC,ABC,Date,Ticker\nDate,,,,,\n"
                                          "2026-01-05,7,8,9,10,11\n2026-01-06,12,13,14\n")
    day, next_day = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    assert {tuple(r) for r in read_price_panels(spark, scratch_dir).collect()} == {
        ("A.B", day, 1.5), ("X Y", day, 2.0), ('Q,"R"', day, 3.0), ("Close", day, 4.0), ("abc", day, 5.0), ("Close", next_day, 10.0),
        ("ABC", day, 7.0), ("Date", day, 10.0), ("Ticker", day, 11.0), ("ABC", next_day, 12.0)}


def test_maps_become_rows_and_null_weights_are_quarantined(spark):
    rows = [(1, "one", {"AAA": 0.5, " b ": 0.25}), (2, None, {"AAA": None, "BBB": 1.0}), (3, "empty", {}), (4, "none", None)]
    good, bad = allocations_from_maps(spark.createDataFrame(rows, "portfolio_id long, portfolio_name string, weights map<string,double>"))
    assert {tuple(r) for r in good.collect()} == {(1, "one", "AAA", 0.5), (1, "one", " b ", 0.25)}
    assert {(r.portfolio_id, r.reason) for r in bad.collect()} == {(2, "null_weight"), (4, "missing_map")}


def test_long_quoted_fields_and_empty_last_lines(spark, scratch_dir):
    long = "a,b" * 30_000 + '""' * 20_000
    text = f'\n\n\n\nSymbol,Security,Shares,Market Value\nAAA,"{long}",1,2\n\n'
    write(scratch_dir, "7.csv", text)
    lines = read_statement_files(spark, scratch_dir)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5, 6, 7]
    row, = statement_fields(lines).collect()
    assert (row.symbol, row.shares, row.market_value, row.security) == ("AAA", "1", "2", long.replace('""', '"'))


def test_known_statements_are_read_without_listing_the_folder(spark, scratch_dir, monkeypatch):
    for name in ("1.csv", "2.csv", "30.csv", "notes.csv"):
        write(scratch_dir, name, f"{name}\n\nend")
    monkeypatch.setattr(NumberedLinesReader, "partitions", None)
    known = spark.createDataFrame([(1,), (30,), (30,), (4,)], "statement_id long")
    found = {tuple(r) for r in read_statement_files(spark, scratch_dir, known).collect()}
    assert found == {(i, n, line) for i in (1, 30) for n, line in ((1, f"{i}.csv"), (2, ""), (3, "end"))}


def test_lines_across_reads_and_files_across_tasks():
    text = b"a\r\n\nlong line\nb\rc\n\xc3\xa9\n\nend"
    for size in (1, 2, 5, 100):
        chunks = iter([text[i : i + size] for i in range(0, len(text), size)])
        assert list(lines_of(chunks)) == ["a", "", "long line", "b\rc", "é", "", "end"]
    assert list(lines_of(iter([]))) == [] and list(lines_of(iter([b"\n"]))) == [""]
    groups = packed([(str(i), 100_000 * i) for i in range(30)], 2_000_000)
    assert sorted(x for g in groups for x in g) == sorted(str(i) for i in range(30))
    assert all(len(g) == 1 or sum(100_000 * int(x) for x in g) < 2_000_000 for g in groups) and len(groups) < 30


def test_preambles_of_any_length(spark):
    header, position = "Security,Symbol,Shares,Market Value", "Name,{},1,2"
    rows = [(i, k, line) for i, n in ((1, 0), (2, 3), (3, 6), (4, 1), (5, 1))
            for k, line in enumerate([*[header] * n, header if i != 4 else "Security,Symbol", position.format(f"S{i}"), ""], 1)]
    lines = spark.createDataFrame(rows, "statement_id long, line_no int, line string")
    preambles = spark.createDataFrame([(1, 0), (2, 3), (3, 6), (4, 1), (5, None)], "statement_id long, n_lines int")
    assert {(r.statement_id, r.line_no, r.symbol) for r in statement_fields(lines.union(lines), preambles).collect()} == {
        (1, 2, "S1"), (2, 5, "S2"), (3, 8, "S3")}


def test_a_snapshot_counts_once_the_manifest_names_it(spark, scratch_dir):
    row = lambda symbol, year: (symbol, dt.date(year, 1, 5), 1.0, dt.date(year, 1, 6), year)
    rows = lambda *x: spark.createDataFrame([*x], "symbol string, trade_date date, close double, loaded_on date, year int")
    symbols = lambda df: {r.symbol for r in df.collect()}
    path = f"{scratch_dir}/prices"
    assert read_store(spark, path) is None
    write_store(rows(row("OLD", 2020), row("OLD", 2021)), path, dt.date(2024, 12, 31))
    # A write that ended after its data and before its manifest row.
    rows(row("HALF", 2022)).write.partitionBy("year").parquet(f"{path}/snapshots/{2**62}")
    assert symbols(read_store(spark, path)) == {"OLD"} and superseded(spark, path, dt.datetime(2100, 1, 1)) == []
    write_store(rows(row("NEW", 2021)), path, dt.date(2025, 12, 31))
    assert symbols(read_store(spark, path)) == {"NEW"}
    assert symbols(read_store(spark, path, dt.date(2024, 12, 31))) == {"OLD"} and read_store(spark, path, dt.date(2020, 1, 1)) is None
    write_store(rows(row("NEWER", 2021)), path, dt.date(2025, 12, 31))
    old, = superseded(spark, path, dt.datetime(2100, 1, 1))
    assert symbols(spark.read.parquet(old)) == {"NEW"} and snapshots(spark, path).count() == 3
