"""Tests for reading and writing CSV files. All file contents, including malformed lines, are synthetic."""

import csv
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from riskloom.jobs.ingest import Feed, inspect_feed, load_feed, merge_feeds
from riskloom.operators.csv_lines import audit_files
from riskloom.runtime import session_settings
from riskloom.schema import IDENTITY_SCHEMA
from riskloom.sources.csv_files import read_csv, read_lines, unpack_feed, write_csv
from riskloom.sources.sinks import FolderTable
from tests.support import INF, NAN, assert_rows_equal, recorded_plans

CSV_SCHEMA = {
    "transactionid": "bigint",
    "count": "int",
    "amount": "double",
    "note": "string",
}
ARCHIVE_SCHEMA = "feed string, file_name string, line_no bigint, line_text string"
LINES = [
    "TransactionID,count,amount,note",
    '1,2,3.5," a,""b""\\ "',
    "2,3.0,n/a,NaN",
    '"3",,12f,""',
    "",
    "  ",
    "4,1",
    "5,1,1,x,surplus",
    ",1,1,x",
    "6.0,1,1,x",
    "TransactionID,count,amount,note",
]


def test_write_csv_round_trips_values(table, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "e\u0301",
        "'",
        "NaN",
        "0042",
    ]
    strings = [
        "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(1500)
    ] + ["x" * 100_000]
    numbers = [0.1 + 0.2, 5e-324, 1e300, -INF]
    rows = [
        (row_id, text, rng.choice(numbers), rng.choice(strings))
        for row_id, text in enumerate(strings)
    ]
    written_df = write_csv(
        table("id bigint, a string, b double, c string", *rows), str(tmp_path / "out")
    )
    assert sorted(map(tuple, written_df.collect())) == rows


def test_write_csv_writes_standard_csv_and_overwrites_previous_output(
    spark, table, tmp_path
):
    schema = "id int, amount double, note string"
    path = tmp_path / "out"
    write_csv(table(schema, (9, 9.0, "earlier")), str(path))
    written_df = write_csv(
        table(schema, (1, NAN, ""), (2, None, 'a,"b"')).coalesce(1), str(path)
    )
    assert_rows_equal(written_df, [(1, None, None), (2, None, 'a,"b"')])
    counts = [
        spark.read.csv(str(path), header=True, recursiveFileLookup=recursive).count()
        for recursive in (False, True)
    ]
    assert counts == [2, 2]
    assert [file.read_text() for file in path.rglob("*.csv")] == [
        'id,amount,note\n1,,\n2,,"a,""b"""\n'
    ]
    assert any(
        "earlier" in file.read_text()
        for file in (tmp_path / "_replaced").rglob("*.csv")
    )


def test_failed_write_preserves_previous_output(spark, table, tmp_path):
    (tmp_path / "out").mkdir()
    path = str(tmp_path / "out")
    write_csv(table("id int", (1,)), path)
    with pytest.raises(PySparkException, match="disk full"):
        write_csv(
            spark.range(2).selectExpr("if(id = 1, raise_error('disk full'), id) AS id"),
            path,
        )
    assert_rows_equal(read_csv(spark, path), [(1,)])


@pytest.mark.parametrize("target", [".", "notes.csv"])
def test_write_csv_refuses_to_overwrite_unrelated_files(table, tmp_path, target):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(FileExistsError, match="not replaced"):
        write_csv(table("id int", (1,)), str(tmp_path / target))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["keep me"]


def test_file_with_unescaped_quote_remains_splittable(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,note\n1,5" screen\n' + "2,plain\n" * 4000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(spark, str(tmp_path))
        assert (df.count(), df.rdd.getNumPartitions()) == (4001, 4)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ['say "hi"', "two\nlines"])
def test_reads_valid_csv_with_inferred_or_explicit_schema(
    spark, tmp_path, line_end, note
):
    path = tmp_path / "in.csv"
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["ID", "Amount", "Note"], [1, 2.5, note], [2, "", "x"]]
        )
    inferred_df = read_csv(spark, str(path), multiline="\n" in note)
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("amount", "double"),
        ("note", "string"),
    ]
    assert_rows_equal(inferred_df, [(1, 2.5, note), (2, None, "x")])
    explicit_df = read_csv(
        spark,
        str(path),
        {"id": "bigint", "amount": "string", "note": "string"},
        "\n" in note,
    )
    assert_rows_equal(explicit_df, [(1, "2.5", note), (2, None, "x")])


def test_load_feed_keeps_valid_lines_and_quarantines_malformed_lines_once(
    spark, tmp_path
):
    (tmp_path / "a b+c.csv").write_text("\r\n".join(LINES), encoding="utf-8-sig")
    feed = Feed(str(tmp_path / "*.csv"), types=CSV_SCHEMA)
    rejects = FolderTable(spark, str(tmp_path / "rejects"))
    for run in ("first", "again"):
        with recorded_plans(spark) as plans:
            df = load_feed(spark, feed, rejects, str(tmp_path / run))
            valid_rows = [
                (1, 2, 3.5, ' a,"b"\\ '),
                (2, None, None, "NaN"),
                (3, None, None, None),
            ]
            assert_rows_equal(df, [("a b+c.csv", *row) for row in valid_rows])
        assert sum("from_csv" in plan for plan in plans) == 1
        reasons = ["wrong_width", "wrong_width", "no_key", "no_key", "no_key"]
        assert_rows_equal(
            rejects.read(),
            [("a b+c.csv", reason, line) for reason, line in zip(reasons, LINES[6:])],
        )


def test_load_feed_parses_multiline_fields_when_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Ref,note,other\n1," two\nlines, ""q""\\",\n2,cut\n3,,x\n'
    )
    rejects = FolderTable(spark, str(tmp_path / "rejects"))
    df = load_feed(
        spark,
        Feed(str(tmp_path / "a.csv"), "ref", multiline=True),
        rejects,
        str(tmp_path / "parsed"),
    )
    assert_rows_equal(
        df, [("a.csv", 1, ' two\nlines, "q"\\', None), ("a.csv", 3, None, "x")]
    )
    assert_rows_equal(rejects.read(), [("a.csv", "wrong_width", "2,cut")])


def test_read_lines_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("transactionid,amount\n1,2\n")
    (tmp_path / "b.csv").write_text("amount,transactionid\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_lines(spark, str(tmp_path))[1].collect()


def test_audit_counts_each_line_under_first_failed_check(table):
    lines = [("t", "a.csv", line_no, line) for line_no, line in enumerate(LINES)] + [
        ("t", "b.csv", 0, LINES[0])
    ]
    assert_rows_equal(
        audit_files(table(ARCHIVE_SCHEMA, *lines), CSV_SCHEMA),
        [("a.csv", "t", 10, 2, 2, 3, 2, 1), ("b.csv", "t", 0, 0, 0, 0, 0, 0)],
    )


def test_schema_inference_picks_narrowest_compatible_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "a,b,c,d,e\n1,2147483648,3.0,1f,\n" + "-2,,1,1,\n" * 9 + "cut,line\n"
    )
    assert_rows_equal(
        inspect_feed(spark, str(tmp_path)),
        [
            ("a", 0, "int", 10, 0, False),
            ("b", 1, "bigint", 10, 9, False),
            ("c", 2, "double", 10, 0, False),
            ("d", 3, "string", 10, 0, False),
            ("e", 4, "string", 10, 10, True),
        ],
    )


def test_unpack_feed_preserves_lines_and_file_names(spark, table, tmp_path):
    names = ["007", "a b+c%20=.csv"]
    archive_df = table(
        ARCHIVE_SCHEMA,
        *[
            ("transaction", name, *line)
            for name in names
            for line in enumerate([*LINES, "#1,2"])
        ],
    )
    columns, lines_df = read_lines(
        spark, unpack_feed(archive_df.repartition(3), "transaction", str(tmp_path))
    )
    assert columns == LINES[0].split(",")
    assert_rows_equal(
        lines_df,
        [
            (name, line)
            for name in names
            for line in [*LINES[1:], "#1,2"]
            if line.strip()
        ],
    )


@pytest.mark.parametrize(
    "lines", [[], [("identity", "a.csv", 0, ",".join(IDENTITY_SCHEMA))]]
)
def test_empty_feed_retains_columns(spark, table, tmp_path, lines):
    columns, unpacked_df = read_lines(
        spark, unpack_feed(table(ARCHIVE_SCHEMA, *lines), "identity", str(tmp_path))
    )
    assert (columns, unpacked_df.count()) == (list(IDENTITY_SCHEMA), 0)


def test_merge_feeds_fans_out_duplicate_join_keys_and_preserves_raw_values(
    spark, tmp_path
):
    (tmp_path / "identity.csv").write_text(
        'device,Ref\n" x,y",1\n0042,1\nalone,2\nno key,\n'
    )
    (tmp_path / "transaction.csv").write_text("REF,amount\n01,n/a\n1,1.50\n3,7\n1\n")
    paths = [
        str(tmp_path / name) for name in ("identity.csv", "transaction.csv", "merged")
    ]
    merge_feeds(spark, *paths, join_column="Ref")
    merged_df = merge_feeds(spark, *paths, join_column="ref")
    assert merged_df.columns == ["Ref", "device", "amount"]
    assert_rows_equal(
        merged_df,
        [
            (1, device, amount)
            for device in (" x,y", "0042")
            for amount in ("n/a", "1.50")
        ],
    )
    rejects = FolderTable(spark, str(tmp_path / "merged_rejects" / "transaction"))
    assert_rows_equal(rejects.read(), [("transaction.csv", "wrong_width", "1")])
