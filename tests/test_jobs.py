"""End-to-end tests that run jobs through the CLI, from text input to written reports."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from starlode import cli
from starlode.sources.json_lines import REVIEW_FIELDS
from tests.compare import assert_rows_equal, read_part_files

# Synthetic input data, including deliberately malformed lines.
REVIEWS = [
    ("u1", "b1", 5.0, 2, "great"),
    ("u1", "b2", 4.5, 0, "café olé"),
    ("u2", "b1", 4, 1, "ok"),
    ("u2", "b3", 1.0, -1, ""),
    ("u3", "b4", 3.0, 0, "so so"),
    ("u10", "b6", 4.5, 3, "fine"),
]
STATES = {"b1": "AZ", "b2": "NV", "b3": "AZ", "b5": "WI", "b6": "CA"}
FILES = {
    "reviews.json": [
        *[json.dumps(dict(zip(REVIEW_FIELDS, row))) for row in REVIEWS],
        '{"user_id": "cut off',
    ],
    "businesses.json": [
        json.dumps({"business_id": key, "state": STATES[key]}) for key in STATES
    ],
    "visits.csv": (
        "user,shop u1,10 u1,10 u1,2 u1,9 u2,10 u2,2 user,shop u2,9 u3,10 u3,2 u4,9 u4,7 u5"
    ).split(),
    "ratings.csv": (
        "user,shop,stars u1,b1,5 u1,b2,3 u1,b3,2 u2,b1,4 u2,b2,2 u2,b4,5 u3,b1,1 u3,b2,5 u3,b4,2 "
        "u4,b1,2 u4,b2,2 u5,b1,5 u5,b2,4 u5,b3,n/a"
    ).split(),
    "requests.csv": "user,shop u9,b1 u1,b4 u2,b3 u4,b3 u5,b4 u1,b9 u1,b4".split(),
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that resolves FILES names to temp paths and returns the output path."""
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    def run_command(command: str):
        paths = {name: str(tmp_path / name) for name in (*FILES, "out")}
        cli.main([paths.get(arg, arg) for arg in command.split()], spark)
        return tmp_path / "out"

    return run_command


def test_profile_writes_single_json_object(spark, run):
    output = run("profile reviews.json out")

    def build_ranking(**counts):
        return [{"id": key, "count": count} for key, count in counts.items()]

    assert json.loads(read_part_files(output / "profile")) == {
        "n_review_useful": 3,
        "n_review_5_star": 3,
        "n_characters": 8,
        "n_user": 4,
        "top20_user": build_ranking(u1=2, u2=2, u10=1, u3=1),
        "n_business": 5,
        "top20_business": build_ranking(b1=2, b2=1, b3=1, b4=1, b6=1),
    }
    (rejected,) = spark.read.parquet(f"{output}/rejected/reviews").collect()
    assert rejected.file_name.endswith("reviews.json")
    assert rejected.line == FILES["reviews.json"][-1]
    assert (rejected.line_id, rejected.status) == (7, "malformed")


def test_states_are_ranked_by_mean_review_rating(run):
    ranking = read_part_files(
        run("state-stars reviews.json businesses.json out") / "ranking"
    )
    assert ranking == f"state,stars\nCA,4.5\nNV,4.5\nAZ,{10 / 3}\n"


BUSINESS_SETS = (
    "('10'),('2'),('9')\n\n('10', '2'),('10', '9'),('2', '9')\n\n('10', '2', '9')\n\n"
)
USER_SETS = (
    "('u1'),('u2'),('u3'),('u4')\n\n('u1', 'u2'),('u1', 'u3'),('u2', 'u3')\n\n"
    "('u1', 'u2', 'u3')\n\n"
)


@pytest.mark.parametrize(
    "command, expected",
    [
        ("frequent-sets 1 2 visits.csv out", BUSINESS_SETS),
        ("frequent-sets 2 2 visits.csv out --chunks 2", USER_SETS),
        ("active-sets 2 2 visits.csv out", BUSINESS_SETS),
        ("active-sets 3 2 visits.csv out", ""),
    ],
)
def test_itemset_reports(run, command, expected):
    candidates, frequent = read_part_files(run(command) / "report").split(
        "Frequent Itemsets:\n"
    )
    assert frequent == expected
    assert candidates.startswith("Candidates:\n")
    assert all(
        itemset.strip(",\n") + ")" in candidates for itemset in frequent.split(")")[:-1]
    )


@pytest.mark.parametrize("method", ["exact", "minhash"])
def test_similarity_threshold_is_inclusive(run, method):
    assert read_part_files(
        run(f"similar visits.csv out --method {method}") / "pairs"
    ) == ("business_id_1, business_id_2, similarity\n10,2,1.0\n10,9,0.5\n2,9,0.5\n")


def read_predictions(output) -> list[float]:
    header, *lines = read_part_files(output / "predictions").splitlines()
    assert header == "user_id, business_id, stars"
    assert [line.rpartition(",")[0] for line in lines] == FILES["requests.csv"][1:]
    return [float(line.rpartition(",")[2]) for line in lines]


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ("2 out", [3, 14 / 3, 7 / 3, 2, 5, 3, 14 / 3]),
        ("2 out --min-weight 2.5", [3, 10 / 3, 11 / 3, 2, 4.5, 3, 10 / 3]),
        ("3 out", [3.6, 10 / 3, 11 / 3, 2, 4.5, 3.6, 10 / 3]),
    ],
)
def test_predictions_preserve_request_order(run, arguments, expected):
    output = run(f"predict ratings.csv requests.csv {arguments}")
    assert read_predictions(output) == pytest.approx(expected)


def test_als_predictions_are_within_rating_range(run):
    stars = read_predictions(run("predict ratings.csv requests.csv 1 out"))
    assert stars[0] == stars[5] == 3.0
    assert stars[1] == stars[6]
    assert all(1 <= value <= 5 for value in stars)


def test_load_ratings_separates_parsed_rows_from_rejected_lines(spark, run):
    output = run("load-ratings ratings.csv out")
    ratings = (
        spark.read.parquet(f"{output}/ratings/status=ok").orderBy("line_id").collect()
    )
    lines = [f"{row.user_id},{row.business_id},{row.stars:g}" for row in ratings]
    assert lines == FILES["ratings.csv"][1:-1]
    rejected = spark.read.parquet(f"{output}/rejected/ratings")
    assert_rows_equal(rejected.select("line", "status"), [("u5,b3,n/a", "bad_stars")])


def test_runs_query_by_name(spark, run, sample_folder):
    output = run(f"query top_states {sample_folder} out")
    assert spark.read.parquet(f"{output}/top_states").count() == 5


def test_saved_model_scores_requests_in_separate_job(spark, run, odd_folder, tmp_path):
    run(f"train {odd_folder}/ratings.parquet {tmp_path}/model")
    output = run(f"score {tmp_path}/model {odd_folder}/score_requests.parquet out")
    predictions = spark.read.parquet(f"{output}/predictions").filter(
        "stars BETWEEN 1 AND 5"
    )
    requests = spark.read.parquet(f"{odd_folder}/score_requests.parquet")
    assert_rows_equal(predictions.select(*requests.columns), requests)
    assert not predictions.filter("NOT is_cold").isEmpty()
    assert pd.read_parquet(output / "predictions").request_id.is_monotonic_increasing


@pytest.mark.parametrize(
    "command",
    [
        "frequent-sets 1 0 visits.csv out",
        "frequent-sets 3 2 visits.csv out",
        "active-sets 2 -1 visits.csv out",
        "similar visits.csv out --threshold 0",
        "predict ratings.csv requests.csv 4 out",
    ],
)
def test_invalid_arguments_raise_before_writing_output(run, tmp_path, command):
    with pytest.raises(ValueError):
        run(command)
    assert not (tmp_path / "out").exists()


def test_existing_output_is_not_overwritten(run, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "keep.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        run("profile reviews.json out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["keep.txt"]
