"""Tests for the XML dump to text report jobs. Malformed input lines are synthetic."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from answerpace.operators.sorting import sort_single_partition
from answerpace.plans.leaderboard import facts, staged
from answerpace.plans.leaderboard.reconcile import compare_reports, reconcile_reports
from answerpace.plans.leaderboard.resumable import leaderboard_restart, run_resumable
from answerpace.plans.leaderboard.single_file import run_single_file
from answerpace.plans.steps.combination import counted_latencies
from answerpace.session import session_settings
from answerpace.sources import reports
from answerpace.sources.lines import restore_files, scan_numbered_lines
from answerpace.sources.quarantine import RejectedInputError
from tests import golden_site
from tests.sites import (
    answer,
    frame,
    part_files,
    question,
    record,
    collect_rows,
    sorted_rows,
    make_thread,
    write_text,
)


def write_dumps(
    folder, posts=golden_site.POSTS, users=golden_site.USERS
) -> tuple[str, str]:
    def write_dump(root, rows):
        lines = [
            '\ufeff<?xml version="1.0"?>',
            f"<{root}>",
            '  <row Id="cut',
            *map(record, rows),
        ]
        return write_text(folder / root / "dump.xml", [*lines, f"</{root}>"])

    return write_dump("posts", posts), write_dump("users", users)


def all_lines(folder) -> list[str]:
    return [line for part in part_files(folder) for line in part]


def snapshot_mtimes(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_staged_job_writes_each_stage_in_expected_format(spark, tmp_path):
    output = tmp_path / "out"
    staged.run_staged(spark, *write_dumps(tmp_path), str(output))

    pairs = all_lines(output / "pairs")
    assert len(pairs) == 10
    assert "16\t2020-01-03T00:00:00.000\x012020-01-03T00:00:05.000\x012\x01" in pairs
    assert "2\tЮля\x015.0" in all_lines(output / "means")
    assert all_lines(output / "report") == [
        *("Юля\x012\x015.0", "Ada\x011\x0115.5", "Community\x01-1\x0145.0"),
        *("Ada\x013\x0145.0", "(a,b)\x015\x011.0E7"),
    ]
    entries = sorted_rows(staged.read_sequence(spark, str(output / "sequence")))
    assert entries == sorted(
        (mean, name, user, mean) for user, name, mean in golden_site.LEADERBOARD
    )
    classes = b"#org.apache.hadoop.io.DoubleWritable\x19org.apache.hadoop.io.Text"
    uncompressed_header = b"SEQ\x06" + classes + b"\0\0"
    assert (
        next((output / "sequence").glob("part-*"))
        .read_bytes()
        .startswith(uncompressed_header)
    )


def test_stage_output_is_partitioned_by_key_with_bounded_file_count(
    spark, sample_dir, tmp_path
):
    dumps = [
        restore_files(spark, sample_dir, table)
        for table in ("post_lines", "user_lines")
    ]
    staged.run_staged(spark, *dumps, str(tmp_path / "out"))

    for stage, max_parts in (("pairs", 10), ("means", 5)):
        keys = [
            {line.split("\t")[0] for line in part}
            for part in part_files(tmp_path / "out" / stage)
        ]
        assert 1 < len(keys) <= max_parts
        assert sum(map(len, keys)) == len(set().union(*keys))
    means = [
        float(line.split("\x01")[2]) for line in all_lines(tmp_path / "out/report")
    ]
    assert means == sorted(means)
    assert len(part_files(tmp_path / "out/report")) == 5


def test_single_file_job_writes_one_sorted_file_matching_staged_report(spark, tmp_path):
    users = [
        *golden_site.USERS,
        {"id": 1},
        {"id": 1, "display_name": "two\nlines\tand a tab"},
    ]
    posts_path, users_path = write_dumps(tmp_path, users=users)
    run_single_file(spark, users_path, posts_path, str(tmp_path / "single"))
    assert part_files(tmp_path / "single") == [
        [
            *(
                "(5.0,(2,Юля))",
                "(15.5,(1,Ada))",
                "(15.5,(1,null))",
                "(15.5,(1,two lines\tand a tab))",
            ),
            *("(45.0,(-1,Community))", "(45.0,(3,Ada))", "(1.0E7,(5,(a,b)))"),
        ]
    ]
    staged.run_staged(spark, posts_path, users_path, str(tmp_path / "staged"))
    comparison = compare_reports(
        spark, str(tmp_path / "staged/report"), str(tmp_path / "single")
    )
    assert sorted_rows(comparison) == sorted(
        (u, m, m, "match") for u, _, m in golden_site.LEADERBOARD
    )


def run_job(name, spark, posts, users, output, strict=False):
    if name == "staged":
        staged.run_staged(spark, posts, users, str(output), strict)
    else:
        run_single_file(spark, users, posts, str(output), strict)


def test_reconciliation_parses_each_dump_once(spark, awkward_dir, parquet_writes):
    reconcile_reports(spark, awkward_dir)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df in parquet_writes
    ]
    assert sum(plan.count("from_xml") for plan in plans) == 2


def test_jobs_sharing_parsed_dumps_match_standalone_runs(spark, awkward_dir, tmp_path):
    shared = tmp_path / "shared"
    standalone = tmp_path / "alone"
    reconcile_reports(spark, awkward_dir, folder=str(shared))
    dumps = [
        restore_files(spark, awkward_dir, table)
        for table in ("post_lines", "user_lines")
    ]
    for name in ("staged", "single_file"):
        run_job(name, spark, *dumps, standalone / name)

    for stage in ("staged/pairs", "staged/means"):
        assert (
            sorted(all_lines(shared / stage))
            == sorted(all_lines(standalone / stage))
            != []
        )
    for report in ("staged/report", "single_file"):
        assert all_lines(shared / report) == all_lines(standalone / report) != []

    def read_rejects(folder, dump):
        paths = (
            f"{folder}/staged/quarantine/{dump}",
            f"{folder}/single_file.quarantine/*/{dump}",
        )
        return [sorted_rows(spark.read.parquet(path)) for path in paths]

    for dump in ("posts", "users"):
        staged_rejects, single_file_rejects = read_rejects(shared, dump)
        assert [staged_rejects, single_file_rejects] == read_rejects(standalone, dump)
        assert staged_rejects != single_file_rejects


@pytest.mark.parametrize("name", ["staged", "single_file"])
def test_existing_output_raises_and_is_not_modified(spark, tmp_path, name):
    dumps = write_dumps(tmp_path)
    write_text(tmp_path / "out/earlier", ["keep me"])
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        run_job(name, spark, *dumps, tmp_path / "out")
    assert snapshot_mtimes(tmp_path) == mtimes_before


QUESTION, ANSWER = make_thread(50, 1, 10)
INVALID_ID_CASES = {
    "accepted id": (
        [{**QUESTION, "accepted_answer_id": "x"}],
        [],
        {"staged", "single_file"},
    ),
    "answer id": ([{**ANSWER, "id": "x"}], [], {"staged", "single_file"}),
    "no answer id": ([{**ANSWER, "id": None, "body": "x"}], [], {"staged"}),
    "answer owner": ([{**ANSWER, "owner_user_id": "x"}], [], {"single_file"}),
    "user id": ([], [{"id": "x"}], {"staged"}),
    "question id and owner": (
        [{**QUESTION, "id": "x", "owner_user_id": "x"}],
        [],
        set(),
    ),
}


@pytest.mark.parametrize("name", ["staged", "single_file"])
@pytest.mark.parametrize("case", INVALID_ID_CASES)
def test_strict_mode_fails_only_on_invalid_ids_the_job_reads(
    spark, tmp_path, case, name
):
    posts, users, failing_jobs = INVALID_ID_CASES[case]
    dumps = write_dumps(tmp_path, golden_site.POSTS + posts, golden_site.USERS + users)
    report = tmp_path / ("out/report" if name == "staged" else "out")
    if name in failing_jobs:
        with pytest.raises(RejectedInputError, match='="x"'):
            run_job(name, spark, *dumps, tmp_path / "out", strict=True)
        assert not report.exists()
    else:
        run_job(name, spark, *dumps, tmp_path / "out", strict=True)
        assert len(all_lines(report)) == len(golden_site.LEADERBOARD)


def test_invalid_ids_are_quarantined_when_not_strict(spark, tmp_path):
    invalid_answer = {**ANSWER, "id": "x"}
    posts, _ = write_dumps(tmp_path, [*golden_site.POSTS, invalid_answer])
    staged.write_pairs(spark, posts, str(tmp_path / "pairs"), str(tmp_path / "rejects"))
    rejects = sorted_rows(spark.read.parquet(str(tmp_path / "rejects/posts")))
    assert rejects == [
        ("bad Id", record(invalid_answer)),
        ("malformed", '  <row Id="cut'),
    ]


def rows_scanned(df) -> int:
    """Execute a DataFrame and return its scan's row count. The plan must only filter and project."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_first_stage_does_only_one_full_scan_of_parsed_posts(
    spark, tmp_path, parquet_writes
):
    threads = [row for number in range(10) for row in make_thread(number, 1, 10)]
    posts, _ = write_dumps(tmp_path, [*threads, *map(question, range(100, 130))])
    with patch.object(staged, "match_folded", wraps=staged.match_folded) as match_spy:
        staged.write_pairs(
            spark, posts, str(tmp_path / "pairs"), str(tmp_path / "rejects")
        )
    (_, rejects), (questions, answers) = parquet_writes, match_spy.call_args.args
    assert [rows_scanned(df) for df in (rejects, questions, answers)] == [1, 10, 50]


def test_first_stage_keeps_duplicates_and_null_dates_but_skips_null_join_keys(
    spark, tmp_path
):
    undated = {**question(None, accepts=7), "creation_date": None}
    invalid_question = question(2, accepts="x")
    unmatched = [
        question(3),
        answer(None, 0, 1),
        answer(7, 0),
        invalid_question,
        invalid_question,
    ]
    accepting_answer = {**answer(7, 9, 4), "accepted_answer_id": 7}
    posts, _ = write_dumps(tmp_path, [undated] * 2 + [accepting_answer] * 3 + unmatched)
    staged.write_pairs(spark, posts, str(tmp_path / "pairs"), str(tmp_path / "rejects"))
    assert (
        all_lines(tmp_path / "pairs") == ["7\t\x012020-01-01T00:00:09.000\x014\x01"] * 6
    )
    reasons = [
        row[0]
        for row in sorted_rows(spark.read.parquet(str(tmp_path / "rejects/posts")))
    ]
    assert reasons == [
        "bad AcceptedAnswerId",
        "bad AcceptedAnswerId",
        "bad Id",
        "malformed",
    ]


def test_second_stage_rejects_pair_lines_without_an_owner(spark, tmp_path):
    valid = "1\t2020-01-01T00:00:00.000\x012020-01-01T00:00:07.000\x011\x01"
    inputs = (
        write_text(tmp_path / "pairs.txt", [valid, "2\tcut short"]),
        write_dumps(tmp_path)[1],
    )
    staged.write_means(
        spark, *inputs, str(tmp_path / "means"), str(tmp_path / "rejects")
    )
    assert all_lines(tmp_path / "means") == ["1\tAda\x017.0"]
    assert collect_rows(spark.read.parquet(str(tmp_path / "rejects/pairs"))) == [
        ("bad owner id", "2\tcut short")
    ]
    with pytest.raises(RejectedInputError, match="cut short"):
        staged.write_means(
            spark, *inputs, str(tmp_path / "m2"), str(tmp_path / "r2"), strict=True
        )


def test_resumed_run_skips_completed_stages_and_ignores_partial_output(spark, tmp_path):
    posts, users = write_dumps(tmp_path)
    stages = tmp_path / "stages"
    missing = str(tmp_path / "missing")
    with pytest.raises(AnalysisException, match="missing"):
        run_resumable(spark, posts, missing, str(stages))
    write_text(stages / "leaderboard.0123456789ab/part-00000.parquet", ["half written"])

    assert (
        collect_rows(run_resumable(spark, missing, users, str(stages)))
        == golden_site.LEADERBOARD
    )
    mtimes_before = snapshot_mtimes(stages)
    assert (
        collect_rows(run_resumable(spark, missing, missing, str(stages)))
        == golden_site.LEADERBOARD
    )
    assert snapshot_mtimes(stages) == mtimes_before


@pytest.mark.parametrize("site", ["sample_dir", "awkward_dir"])
def test_range_partitions_contain_every_pair_in_order(spark, request, site):
    data_dir = request.getfixturevalue(site)
    output_rows = sorted_rows(facts.sort_pairs_into_ranges(spark, data_dir))
    pairs = sorted_rows(
        counted_latencies(spark, data_dir).select("latency_ms", "user_id", "answer_id")
    )
    assert [(row[0], row[2:]) for row in output_rows] == list(enumerate(pairs, 1))
    file_indexes = [row[1] for row in output_rows]
    assert file_indexes == sorted(file_indexes)
    assert set(file_indexes) == set(range(5))
    assert max(Counter(file_indexes).values()) < 0.4 * len(file_indexes)


def test_lines_are_numbered_in_order_when_files_are_split_across_tasks(spark, tmp_path):
    files = {
        name: [f"{name} {n}" for n in range(size)]
        for name, size in (("a", 5), ("b", 900), ("c", 300))
    }
    for name, lines in files.items():
        write_text(tmp_path / name, lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = sorted_rows(scan_numbered_lines(spark, str(tmp_path)))
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    assert actual == [(number, *line) for number, line in enumerate(ordered_lines, 1)]


def test_display_name_bom_is_preserved_at_start_of_report_file(spark, tmp_path):
    rows = [(user, "\ufeffAnn", float(user)) for user in range(20)]
    leaderboard_df = frame(
        spark, "user_id bigint, display_name string, answer_speed double", rows
    )
    reports.sink_delimited_report(leaderboard_df, f"{tmp_path}/the report")
    lines = reports.scan_report_lines(spark, f"{tmp_path}/the report")
    assert sorted_rows(reports.parse_delimited_report(lines).drop("position")) == rows


@pytest.mark.usefixtures("as_if_large")
def test_sort_single_partition_concatenates_ranges_sorted_in_parallel(spark):
    sorted_df = sort_single_partition(
        spark.range(5000).select(F.hash("id").alias("key")), ["key"]
    )
    assert (
        collect_rows(sorted_df) == sorted_rows(sorted_df)
        and len(sorted_df.inputFiles()) == 8
    )
    assert "Sort" not in sorted_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("as_if_large")
def test_resumable_leaderboard_is_sorted_fastest_first(spark, sample_dir):
    speeds = [
        speed for *_, speed in collect_rows(leaderboard_restart(spark, sample_dir))
    ]
    assert speeds == sorted(speeds)
