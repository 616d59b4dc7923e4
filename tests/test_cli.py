"""End-to-end CLI tests, from synthetic CSV input to stored results."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_matches_sql
from tests.shop import customer, collect_sorted_rows
from tillwise.cli import COMMANDS, main
from tillwise.jobs import JOBS
from tillwise.plans.recommender_steps_sql import CONCAT_PREDICTIONS
from tillwise.sources.store import Table

ANN = customer(1)
BO = customer(2)
CY = customer(3)


def write_input(input_dir: Path, *purchases: str) -> None:
    input_dir.mkdir(exist_ok=True)
    lines = [
        "t_dat,customer_id,article_id,price,sales_channel_id",
        *(f"{line},0.05,2" for line in purchases),
    ]
    (input_dir / "purchases.csv").write_text("\n".join(lines) + "\n")
    (input_dir / "audience.csv").write_text(f"customer_id,prediction\n{CY},x\n{BO},x\n")


@pytest.fixture
def submit(spark, tmp_path, capsys):
    def run(*options: str) -> list[str]:
        main(
            [
                "submit",
                "--input",
                f"{tmp_path}/in",
                "--output",
                f"{tmp_path}/out",
                *options,
            ],
            spark,
        )
        submission_dir = capsys.readouterr().out.split("submission: ")[-1].strip()
        return [
            line
            for part in sorted(Path(submission_dir).glob("*.csv"))
            for line in part.read_text().splitlines()
        ]

    return run


def test_submit_mines_companions_once_per_input(submit, tmp_path):
    def count_companion_commits() -> int:
        return len(list((tmp_path / "out" / "companions").rglob("_commit.json")))

    history = [
        f"2020-01-05,{BO},0100000001",
        f"2020-01-06,{ANN},0100000001",
        f"2020-09-20,{ANN},0100000002",
    ]
    write_input(tmp_path / "in", *history)
    assert submit() == [
        "customer_id,prediction",
        f"{CY},0100000002",
        f"{BO},0100000001 0100000002 0100000002",
    ]
    assert submit("--set", "k=1", "--set", "since=2020-01-01")[1:] == [
        f"{CY},0100000001",
        f"{BO},0100000001",
    ]
    assert count_companion_commits() == 1

    write_input(tmp_path / "in", *history, *[f"2020-02-01,{ANN},0100000003"] * 2)
    assert submit()[2] == f"{BO},0100000001 0100000003 0100000002"
    assert count_companion_commits() == 2


def test_submit_publishes_nothing_on_invalid_customer_id(submit, tmp_path):
    write_input(tmp_path / "in", "2020-09-20,not-hex,0100000002")
    with pytest.raises(PySparkException, match="Unreadable customer id: not-hex"):
        submit()
    assert not (tmp_path / "out" / "submission").exists()


@pytest.mark.parametrize("command", ["prepare", "explore"])
def test_command_stores_each_job_result(spark, odd_shop, tmp_path, command):
    main([command, "--input", odd_shop, "--output", str(tmp_path)], spark)
    for job_name in COMMANDS[command][1]:
        assert not Table(spark, f"{tmp_path}/results/{job_name}").read().isEmpty()
    if command == "explore":
        assert Table(spark, f"{tmp_path}/articles_head_tail").read().count() == 10


def test_personal_candidates_are_also_stored_as_text(spark, odd_shop, tmp_path):
    main(
        ["run", "personal_candidates", "--input", odd_shop, "--output", str(tmp_path)],
        spark,
    )
    assert_matches_sql(
        Table(spark, f"{tmp_path}/candidate_texts").read(), CONCAT_PREDICTIONS, odd_shop
    )


def test_run_passes_options_to_any_job(spark, odd_shop, tmp_path):
    main(
        [
            "run",
            "histogram_fixed",
            "--input",
            odd_shop,
            "--output",
            str(tmp_path),
            "--set",
            "bins=3",
        ],
        spark,
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            Table(spark, f"{tmp_path}/results/histogram_fixed").read()
        )
    ] == [0, 1, 2]


@pytest.mark.parametrize("option", ["colour=red", "k=many", "since=yesterday", "k"])
def test_invalid_option_fails_fast(option):
    with pytest.raises(SystemExit):
        main(["submit", "--input", "in", "--output", "out", "--set", option])


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
