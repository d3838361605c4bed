"""Tests for file readers, writers and input loaders."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterdeck.functions.headers import ABSENT_FROM, MissingColumnError
from quarterdeck.sources import loaders
from quarterdeck.sources.archive import ARCHIVE_SCHEMA, RunArchive
from quarterdeck.sources.csv_files import read_csv, write_csv
from quarterdeck.sources.quarterly_table import QuarterlyTable, replacing
from quarterdeck.sources.tables import open_input
from tests.comparing import assert_rows_equal

MARCH, JUNE = date(2020, 3, 31), date(2020, 6, 30)


@pytest.fixture
def csv_input(spark, tmp_path):
    def write_and_open(text: str, row_id: str = "line_no"):
        path = tmp_path / "input.csv"
        path.write_bytes(text.encode("utf-8"))
        return open_input(spark, str(path), row_id)

    return write_and_open


def test_csv_round_trip_preserves_arbitrary_text(spark, table, tmp_path):
    # Synthetic strings that cover CSV quoting and encoding edge cases.
    fragments = ["", " ", '"', ",", "\n", "\r", "\\", "#", "a", "\ufeff", "😀"]
    texts = [
        None,
        *{"".join(parts) for parts in product(fragments, repeat=3)},
        "long " * 20_000,
    ]
    rows = [(t, i, t) for i, t in enumerate(texts)]
    schema = "first string, id int, last string"
    write_csv(table(rows, schema), str(tmp_path / "out"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), schema), rows)


def test_load_facts_resolves_columns_by_name(csv_input):
    raw_df = csv_input(
        'Filed,note,END,Val,label,ticker\r\nsoon,x,2020-03-31,1e3,"A, ""B"" ", ab\r\n'
    )
    expected = (1, "AB", 'A, "B"', 1000.0, None, datetime(2020, 3, 31), None)
    assert_rows_equal(loaders.load_facts(raw_df), [expected])


def test_load_prices_drops_invalid_bars(csv_input):
    lines = ["a,2020-01-02,0,", " ,2020-01-02,1,1", "a,later,1,1", "a,2020-01-02,nan,1"]
    raw_df = csv_input(
        "\n".join(["\ufeffTicker,Date,Close,Volume", *lines, "a-b,2020-01-02,-1,5"])
    )
    day = datetime(2020, 1, 2)
    assert_rows_equal(
        loaders.load_prices(raw_df),
        [(1, "A", day, 0.0, None), (5, "A-B", day, -1.0, 5.0)],
    )


def test_title_is_optional_in_labelled_headlines(csv_input):
    raw_df = csv_input("TICKER,Date,Sentiment\na,2020-01-02, Mixed \na,,positive\n")
    expected = (1, "mine", "A", datetime(2020, 1, 2), None, None, "mixed")
    assert_rows_equal(loaders.load_labelled_headlines(raw_df, "mine"), [expected])


def test_reads_csv_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "a 1.csv").write_text("ticker,date,sentiment\na,2020-01-02,positive\n")
    (tmp_path / "b.csv").write_text(
        "Sentiment,Title,Published,Ticker\nneutral,t,2020-01-02,b\n"
    )
    (tmp_path / "c.csv").write_text("ticker,date,sentiment\nc,2020-01-02,negative\n")
    loaded_df = loaders.load_labelled_headlines(open_input(spark, str(tmp_path)))
    expected = [
        (1, "A", None, "positive"),
        (2, "B", "t", "neutral"),
        (3, "C", None, "negative"),
    ]
    assert_rows_equal(
        loaded_df.select("line_no", "ticker", "title", "sentiment"), expected
    )


@pytest.mark.parametrize("absent", ["ticker", "date", "sentiment"])
def test_missing_column_error_includes_column_name(table, absent):
    raw_df = table([], "ticker string, date string, sentiment string").drop(absent)
    with pytest.raises(MissingColumnError, match=f"'{absent}'"):
        loaders.load_labelled_headlines(raw_df)


@pytest.mark.parametrize(
    ("load", "header", "absent"),
    [
        (loaders.load_labelled_headlines, "ticker,date,sentiment", "ticker"),
        (loaders.load_labelled_headlines, "ticker,date,sentiment", "sentiment"),
        (loaders.load_prices, "ticker,date,close,volume", "date"),
        (loaders.load_facts, "line_no,ticker,label,val,end,filed", "val"),
    ],
)
def test_raises_if_any_csv_file_lacks_required_column(
    spark, tmp_path, load, header, absent
):
    row = ",".join("1" for _ in header.split(","))
    for name, columns in {
        "a": header,
        "b": header.replace(absent, "note"),
        "c": header,
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"{columns}\n{row}\n")
    with pytest.raises(MissingColumnError, match=rf"'{absent}' column in .*/b\.csv"):
        load(open_input(spark, str(tmp_path)))


@pytest.fixture
def parquet_input(spark, tmp_path):
    def write_and_open(**files: dict):
        input_dir = tmp_path / "input.parquet"
        input_dir.mkdir()
        for name, columns in files.items():
            pq.write_table(pa.table(columns), input_dir / f"{name}.parquet")
        return open_input(spark, str(input_dir))

    return write_and_open


@pytest.mark.parametrize(
    "absent, bad", [("ticker", "a"), ("date", "b"), ("sentiment", "c")]
)
def test_raises_if_any_parquet_file_lacks_required_column(parquet_input, absent, bad):
    columns = {"ticker": ["AA"], "date": [MARCH], "sentiment": ["positive"]}
    files = dict.fromkeys("abc", columns) | {
        bad: {name: columns[name] for name in columns if name != absent}
    }
    with pytest.raises(
        MissingColumnError, match=rf"'{absent}' column in .*/{bad}\.parquet"
    ):
        loaders.load_labelled_headlines(parquet_input(**files))


def test_distinguishes_missing_from_all_null_parquet_columns_across_types(
    parquet_input,
):
    noon = datetime(2020, 3, 31, 12)
    arrays = [
        pa.array([value])
        for value in ("x", 1, 1.5, Decimal("12.50"), Decimal(7), MARCH, noon)
    ]
    arrays += [pa.array([1], pa.int32()), pa.array([1], pa.float32())]
    arrays += [pa.array([noon], pa.timestamp("us", "UTC"))]
    populated_columns = {f"Column.{i}": array for i, array in enumerate(arrays)}
    null_columns = {
        name: pa.nulls(1, array.type) for name, array in populated_columns.items()
    }
    raw_df = parquet_input(a={"note": ["x"]}, b=null_columns, c=populated_columns)
    for name in populated_columns:
        (file_path,) = raw_df.schema[name.lower()].metadata[ABSENT_FROM]
        assert file_path.endswith("/a.parquet")
    expected = [(1, None, None), (2, None, None), (3, "x", 1)]
    assert_rows_equal(raw_df.select("line_no", "`column.0`", "`column.1`"), expected)


def test_parquet_files_may_use_column_aliases_and_omit_optional_columns(parquet_input):
    raw_df = parquet_input(
        a={
            "Ticker": ["aa"],
            "date": ["2020-03-31"],
            "sentiment": pa.nulls(1, pa.string()),
        },
        b={
            "sentiment": ["Neutral"],
            "title": ["Up"],
            "published": [JUNE],
            "ticker": ["BB"],
        },
    )
    loaded_df = loaders.load_labelled_headlines(raw_df)
    assert_rows_equal(loaded_df.select("line_no", "ticker"), [(1, "AA"), (2, "BB")])
    assert loaded_df.filter("title = 'Up'").count() == 1


def test_load_symbols_preserves_order_and_uses_last_security_name(csv_input):
    raw_df = csv_input(
        "Code,Security Name\n zz ,Old\n#aa,Gone\n,None\nb.c,\nZZ, New \n", "list_pos"
    )
    expected = [(1, 1, "ZZ", "New"), (4, 2, "B.C", ""), (5, 3, "ZZ", "New")]
    assert_rows_equal(loaders.load_symbols(raw_df), expected)


def test_load_symbols_finds_symbol_column_in_any_position(csv_input):
    raw_df = csv_input("No.,SYMBOL\n1,aa\n", "list_pos")
    assert_rows_equal(loaders.load_symbols(raw_df), [(1, 1, "AA", "")])


def test_load_symbols_raises_when_list_has_no_symbols(csv_input):
    with pytest.raises(ValueError, match="no symbol"):
        loaders.load_symbols(csv_input("Symbol\n# none yet\n", "list_pos"))


def test_line_numbers_are_sequential_across_files_and_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "0")
    for name, numbers in {
        "a": range(1, 11),
        "b": range(11, 900),
        "c": range(900, 950),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["n", *map(str, numbers)]))
    numbered_df = open_input(spark, str(tmp_path))
    # Change the input split boundaries, as happens when executors are added or removed.
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.leafNodeDefaultParallelism", "5")
    assert_rows_equal(numbered_df, [(str(n), n) for n in range(1, 950)])


@pytest.mark.parametrize(
    ("value", "is_split"), [('a ""b"", c', True), ('a\n""b"",\n', False)]
)
def test_csv_file_is_split_unless_it_has_multiline_values(
    spark, configure, tmp_path, value, is_split
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    (tmp_path / "a.csv").write_text(
        "n,text\n" + "".join(f'{n},"{value}"\n' for n in range(200))
    )
    df = open_input(spark, str(tmp_path / "a.csv"), "n")
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_rows_equal(df, [(str(n), value.replace('""', '"')) for n in range(200)])


def test_reads_hundreds_of_csv_files_with_different_schemas(spark, tmp_path):
    templates = [
        'line_no,"a,b"\n{0},x{0}\n',
        '\n"A,B",extra,Line_No\r\nx{0},"e,e",{0}\r\n',
    ]
    for n in range(250):
        (tmp_path / f"{n}.csv").write_text(templates[n % 2].format(n))
    expected = [(f"x{n}", "e,e" if n % 2 else None, str(n)) for n in range(250)]
    assert_rows_equal(open_input(spark, str(tmp_path)), expected)


def test_archive_overwrites_only_the_target_run(spark, table, tmp_path):
    series_keys = [
        ("007", "1e3", ""),
        ("007", "a/b=é", "_x"),
        ("7", "", "%41"),
        ("", "*", ".."),
    ]
    rows = [(*key, "A", MARCH, 0.5, 0.1, 1) for key in series_keys]
    archive = RunArchive(spark, str(tmp_path / "archive"))
    assert_rows_equal(archive.read(), [])
    archive.write_runs(table(rows, ARCHIVE_SCHEMA))
    assert_rows_equal(archive.read(), rows)
    archive.write_run(table(rows[1:], ARCHIVE_SCHEMA), "007")
    assert_rows_equal(archive.read(), rows[1:])
    assert_rows_equal(archive.read("7"), [rows[2]])


def test_interrupted_update_is_recovered_by_next_update(
    spark, table, tmp_path, monkeypatch
):
    schema = "ticker string, quarter date, n int"
    quarterly_table = QuarterlyTable(spark, str(tmp_path), schema)
    upsert = partial(replacing, key=["ticker", "quarter"])
    quarterly_table.update(table([], schema), upsert)
    quarterly_table.update(
        table([("A", MARCH, 1), ("B", MARCH, 1), ("A", JUNE, 1)], schema), upsert
    )

    def truncate_partition_and_fail(_):
        table([], "ticker string, n int").write.parquet(
            f"{quarterly_table.path}/quarter={MARCH}", "overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(QuarterlyTable, "_publish", truncate_partition_and_fail)
        quarterly_table.update(table([("A", MARCH, 2)], schema), upsert)
    quarterly_table.update(table([("C", JUNE, 3)], schema), upsert)
    assert_rows_equal(
        quarterly_table.read(),
        [("A", MARCH, 2), ("B", MARCH, 1), ("A", JUNE, 1), ("C", JUNE, 3)],
    )
