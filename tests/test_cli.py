"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from answerpace import cli
from answerpace.registry import all_jobs
from answerpace.streaming.ingest import DumpIngest
from tests import golden_site
from tests.sites import part_files, record, sorted_rows, write_site, write_text


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def posts(tmp_path):
    return write_text(tmp_path / "landing/posts.xml", map(record, golden_site.POSTS))


@pytest.fixture
def users(tmp_path):
    return write_text(tmp_path / "users.xml", map(record, golden_site.USERS))


def stored(spark, path):
    return sorted_rows(spark.read.parquet(str(path)))


def test_list_describes_every_job(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()
    assert all(summary.endswith(".") for summary in descriptions.values())


def test_run_writes_job_output(spark, run, tmp_path):
    site = write_site(
        tmp_path / "site", posts=golden_site.POSTS, users=golden_site.USERS
    )
    assert (
        run("run", "answer_speed_leaderboard", site, "--output", tmp_path / "out") == 0
    )
    assert stored(spark, tmp_path / "out") == sorted(golden_site.LEADERBOARD)


def test_staged_exits_with_one_when_output_exists(run, tmp_path, posts, users):
    assert run("staged", posts, users, tmp_path / "out", "--report-parts", 2) == 0
    assert len(part_files(tmp_path / "out/report")) == 2
    assert run("staged", posts, users, tmp_path / "out") == 1


def test_single_file_takes_users_before_posts(run, tmp_path, posts, users):
    assert run("single-file", users, posts, tmp_path / "out", "--strict") == 0
    assert part_files(tmp_path / "out")[0][0] == "(5.0,(2,Юля))"


def test_resumable_resumes_from_last_completed_stage(
    spark, run, tmp_path, posts, users
):
    assert run("resumable", posts, users, tmp_path / "stages", "--until", "pairs") == 0
    assert (
        run(
            "resumable",
            "gone",
            users,
            tmp_path / "stages",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert stored(spark, tmp_path / "out") == sorted(golden_site.LEADERBOARD)


def test_catalog_builds_leaderboard_from_loaded_tables(
    spark, run, tmp_path, posts, users
):
    assert run("load", "posts", posts, "cli_posts", tmp_path / "p") == 0
    assert run("load", "users", users, "cli_users", tmp_path / "u") == 0
    assert (
        run(
            "catalog",
            "cli_posts",
            "cli_users",
            "--min-seconds",
            61,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert stored(spark, tmp_path / "out") == golden_site.LEADERBOARD[-1:]


def test_archive_and_ingest_load_all_lines(spark, run, tmp_path, posts):
    assert run("archive", posts, tmp_path / "lines") == 0
    assert [line for *_, line in stored(spark, tmp_path / "lines")] == list(
        map(record, golden_site.POSTS)
    )
    assert run("ingest", tmp_path / "landing", tmp_path / "job") == 0
    assert DumpIngest(spark, str(tmp_path / "job")).read().count() == len(
        golden_site.POSTS
    )


def test_usage_errors_exit_with_one_and_help_with_zero(run):
    assert (
        run("staged", "too-few"),
        run("run", "no_such_job", "data"),
        run("--help"),
    ) == (1, 1, 0)


def test_run_writes_job_tables_to_new_folder(spark, run, tmp_path):
    site = write_site(tmp_path / "site", posts=golden_site.POSTS * 2)
    output_dir = tmp_path / "kept"
    assert run("run", "clean_posts_table", site, "--folder", output_dir) == 0
    assert len(stored(spark, output_dir / "posts")) == len(golden_site.POSTS)
    assert run("run", "clean_posts_table", site, "--folder", output_dir) == 1
    assert run("run", "latency_histogram", site, "--folder", tmp_path / "unused") == 1


def test_staged_writes_nothing_when_input_is_missing(run, tmp_path, posts):
    assert run("staged", posts, tmp_path / "no-users", tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


def test_readme_lists_all_jobs_except_individual_steps():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    jobs = [name for name, job in all_jobs().items() if ".steps." not in job.__module__]
    assert [name for name in jobs if f"| `{name}` |" not in readme] == []
