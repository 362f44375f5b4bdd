"""The commands, chained as an operator would chain them. The CSV files are made up for the test."""

import pytest

from riskloom.cli import main
from riskloom.sources.sinks import FolderTable
from tests.support import assert_rows_equal


def test_train_merge_publish_and_score_csv_files_end_to_end(spark, tmp_path, capsys):
    def run(command, *paths, options=()):
        main([command, *[str(tmp_path / path) for path in paths], *options])

    transactions = [
        f"{key},{int(key % 5 == 0)},9.5,{500 if key % 5 == 0 else key}.5"
        for key in range(60)
    ]
    transactions += ["60,0,n/a,n/a", "61,0"]
    (tmp_path / "t.csv").write_text(
        "\n".join(["TransactionID,isFraud,TransactionAmt,Velocity", *transactions])
    )
    identities = [f'{key},"a,{key % 3}"' for key in range(50)]
    (tmp_path / "i.csv").write_text(
        "\n".join(["TransactionID,DeviceInfo", *identities])
    )

    run("inspect", "t.csv")
    assert "|isFraud       |1        |int" in capsys.readouterr().out
    run(
        "train", "t.csv", "i.csv", "model", options=["--trees", "2", "--max-depth", "1"]
    )
    assert '"held_out_pr_auc": 1.0' in capsys.readouterr().out
    run("merge", "i.csv", "t.csv", "merged")
    run("publish", "merged", "topic")
    run("publish", "merged", "topic", options=["--model", str(tmp_path / "model")])
    run("land", "topic", "archive", "landing-progress", options=["--once"])
    run("promote", "model", "registry")
    run(
        "serve",
        "registry",
        "archive",
        "streamed",
        "rejects",
        "progress",
        options=["--once", "--registry"],
    )
    run("score", "model", "t.csv", "i.csv", "direct")
    run("recover", "model", "rejects", "streamed", "settled")
    run("maintain", "streamed", "old")
    assert ": open" in capsys.readouterr().out

    streamed_df, batch_df = (
        FolderTable(spark, str(tmp_path / name)).read()
        for name in ("streamed", "direct")
    )
    assert_rows_equal(streamed_df.select(batch_df.columns), batch_df.collect())
    assert_rows_equal(
        batch_df.select("transactionid", "prediction"),
        [(key, float(key % 5 == 0)) for key in range(50)],
    )


def test_query_command_runs_builtin_query_by_name(spark, tiny_dir, tmp_path):
    main(["query", "table_shape", tiny_dir, "--output", str(tmp_path / "shape")])
    assert spark.read.parquet(str(tmp_path / "shape")).count() == 6
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", tiny_dir])
