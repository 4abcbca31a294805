"""End-to-end CLI tests, from raw exports to reports."""

import json
from pathlib import Path

import pytest

from reviewtone.cli import main
from reviewtone.plans.catalog import JOBS
from reviewtone.schemas import RECORD_COLUMNS
from reviewtone.sources.batches import BatchTable
from reviewtone.sources.stores import read_predictions
from tests.support import make_table_df, table_rows


def read_json_lines(directory: Path, pattern: str) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.glob(pattern)
        for line in path.read_bytes().splitlines()
    ]


def run(work_dir: Path, *commands: str) -> None:
    for command in commands:
        main([argument.format(work_dir) for argument in command.split()])


@pytest.fixture(scope="module")
def work(spark, data_root, tmp_path_factory) -> Path:
    """Run split, train, publish, archive and score on the sample exports, and return the working directory."""
    work_dir = tmp_path_factory.mktemp("work")
    lines = [
        row["line_text"]
        for row in table_rows(str(data_root / "sf0.001"), "review_lines")
    ]
    (work_dir / "export.json").write_bytes("\n".join(lines).encode())
    run(
        work_dir,
        "split {0}/export.json {0}",
        "train {0}/splits {0}/model --preset tuned",
        "publish {0}/splits/split=test {0}/topic {0}/unpublished",
        "archive {0}/topic {0}/archive --state {0}/archiver --drain",
        "score {0}/topic {0}/store --model {0}/model --state {0}/scorer --start earliest --drain",
    )
    return work_dir


def test_archive_and_report_match_published_test_split(work, capsys):
    test_split = read_json_lines(work, "splits/split=test/*.json")
    assert sorted(map(json.dumps, read_json_lines(work, "archive/*/*.txt"))) == sorted(
        map(json.dumps, test_split)
    )
    run(work, "report {0}/store overall-sentiment")
    report = json.loads(capsys.readouterr().out)
    assert (
        sum(entry["count"] for entry in report)
        == sum("reviewText" in review for review in test_split)
        > 0
    )


def test_dashboard_feed_matches_report_and_watch_prints_scorer_output(work, capsys):
    run(
        work,
        "feeds {0}/store {0}/feeds --state {0}/counts --drain",
        "report {0}/store sentiment-by-date",
    )
    assert (
        work / "feeds/sentiment-by-date.json"
    ).read_text() == capsys.readouterr().out.strip()
    run(work, "watch {0}/scorer")
    assert {"sample_reviewer_id", "review_text"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )


def test_import_is_idempotent_and_produces_valid_job_inputs(spark, work):
    command = "import {0}/data --exports {0}/export.json --topic {0}/topic --store {0}/store --model {0}/model"
    run(work, command, command)
    data_dir = f"{work}/data"
    num_with_text = sum(
        "reviewText" in review for review in read_json_lines(work, "splits/*/*.json")
    )
    assert (
        JOBS["score_reviews_batch"](spark, data_dir)
        .select("review_id")
        .distinct()
        .count()
        == num_with_text
    )
    assert JOBS["score_missed_messages"](spark, data_dir).isEmpty()
    changed = [
        row.changed for row in JOBS["rescore_prediction_log"](spark, data_dir).collect()
    ]
    assert changed == [False] * read_predictions(spark, f"{work}/store").count()


def test_import_assigns_higher_ids_to_later_batches(spark, tmp_path):
    store = BatchTable(spark, f"{tmp_path}/store")
    record_df = make_table_df(spark, "prediction_log", [{}]).select(*RECORD_COLUMNS)
    for batch_id in (0, 4):
        store.write(record_df, batch_id)
        run(tmp_path, "import {0}/data --store {0}/store")
    first, second = sorted(
        table_rows(f"{tmp_path}/data", "prediction_log"),
        key=lambda row: row["batch_id"],
    )
    assert first["prediction_id"] < second["prediction_id"]


def test_jobs_are_listed_and_run_by_name(spark, awkward, tmp_path, capsys):
    main(["list"])
    assert capsys.readouterr().out.splitlines()[::2] == list(JOBS)
    main(["run", "confusion_matrix", awkward, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 9
    with pytest.raises(SystemExit, match="takes no --model-name"):
        main(["run", "confusion_matrix", awkward, "--model-name", "tuned"])
