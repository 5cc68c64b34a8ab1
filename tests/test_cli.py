"""End-to-end CLI tests, from raw input files to scores."""

import pytest

from riskloom import cli
from riskloom.sources.tables import read_table
from tests.helpers import assert_rows_equal


def test_commands_run_end_to_end(spark, odd_dir, tmp_path, capsys):
    histories, updates, labels, applicants = (
        f"{odd_dir}/{table}.parquet"
        for table in (
            "credit_history",
            "history_updates",
            "credit_target",
            "scoring_history",
        )
    )
    for command in (
        f"validate {histories} @checked --prefix part-0",
        f"merge-updates {histories} {updates} @merged @rejected",
        f"export-csv @merged {labels} @export",
        f"build-matrix @merged {labels} @matrix",
        f"export-unlabelled {applicants} @unlabelled --offset 1 --count 1",
        f"export-parts {histories} @parts --count 1",
        f"assemble-parts @parts @assembled.csv --labels {labels} --offset 1 --count 3",
        "split @matrix @sets",
        f"train @merged {labels} @trained --family fast_balanced --max-trees 1 --partitions 2 --positive-weight 2",
        "select @export/matrix.csv @model --candidates @trained/model",
        f"score {applicants} @model @scores",
        f"follow-scores {applicants} @model @streamed",
    ):
        cli.main(command.replace("@", f"{tmp_path}/").split())

    scores = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("scores", "streamed")
    )
    assert_rows_equal(*(table.select("id", "probability") for table in scores))
    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in ("n_accepted", "test_auc", "fast_balanced", "target_pred")
    )


def test_missing_path_argument_raises_usage_error():
    with pytest.raises(SystemExit):
        cli.parse_args(["score", "applicants"])
