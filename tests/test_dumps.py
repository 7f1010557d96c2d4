"""Tests for loading, validating and exporting dumps. The malformed lines are synthetic."""

import pytest

from answerpace import DEFAULT
from answerpace.plans.dumps import inspection, loading
from answerpace.plans.leaderboard.catalog import build_catalog_leaderboard
from answerpace.sources.dumps import scan_xml_rows, write_dump
from answerpace.sources.tables import SCHEMAS, read_table
from answerpace.streaming.ingest import stream_dump_ingest
from tests import golden_site
from tests.sites import (
    frame,
    make_line_rows,
    part_files,
    record,
    collect_rows,
    sorted_rows,
    write_site,
    write_text,
)


def test_load_creates_leaderboard_inputs_and_quarantines_invalid_rows(spark, tmp_path):
    posts = write_text(
        tmp_path / "posts.xml", ["<posts>", "<row Id=", *map(record, golden_site.POSTS)]
    )
    users = write_text(
        tmp_path / "users.xml", ['<row Id="x" />', *map(record, golden_site.USERS * 2)]
    )
    loading.load_posts(spark, posts, "golden_posts", str(tmp_path / "p"))
    loaded_users = loading.load_users(spark, users, "golden_users", str(tmp_path / "u"))

    assert loaded_users.count() == len(golden_site.USERS)
    leaderboard = build_catalog_leaderboard(
        spark, "golden_posts", "golden_users", DEFAULT
    )
    assert collect_rows(leaderboard) == golden_site.LEADERBOARD
    assert collect_rows(spark.read.parquet(str(tmp_path / "p/quarantine"))) == [
        ("malformed", "<row Id=")
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "u/quarantine"))) == [
        ("bad_id", '<row Id="x" />')
    ]
    with pytest.raises(FileExistsError, match="already exists"):
        loading.load_posts(spark, posts, "golden_posts", str(tmp_path / "again"))


def test_reads_dump_with_bom_and_crlf_line_endings(spark, tmp_path):
    dump = write_text(
        tmp_path / "posts.xml", ['\ufeff<row Id="1" />\r', '<row Id="2" />\r']
    )
    assert sorted_rows(scan_xml_rows(spark, dump, "id bigint")) == [(1,), (2,)]


@pytest.mark.parametrize("site", ["sample_dir", "awkward_dir"])
def test_dump_export_round_trips(spark, request, tmp_path, site):
    data_dir = request.getfixturevalue(site)
    posts = read_table(spark, data_dir, "posts").drop("loaded_at")
    write_dump(posts, str(tmp_path / "dump"))
    schema = SCHEMAS["posts"].removesuffix(", loaded_at timestamp")
    assert sorted_rows(
        scan_xml_rows(spark, str(tmp_path / "dump"), schema)
    ) == sorted_rows(posts)

    exported_df = loading.export_posts_dump(spark, data_dir).drop("line")
    assert sorted_rows(exported_df) == sorted_rows(posts.select(*exported_df.columns))


def test_lines_are_classified_as_wrapper_valid_or_quarantined(spark, tmp_path):
    valid_line = record(golden_site.POSTS[0])
    invalid_lines = {
        "malformed": valid_line[:-1],
        "bad_id": valid_line.replace('Id="10"', 'Id=""'),
        "bad_type": valid_line.replace('PostTypeId="1"', 'PostTypeId="1 "'),
        "bad_reference": valid_line.replace('OwnerUserId="4"', 'OwnerUserId="four"'),
        "bad_date": valid_line.replace(".000", ""),
    }
    posts = frame(
        spark,
        "post_lines",
        make_line_rows(
            {"p": ["<posts>", valid_line, valid_line, *invalid_lines.values()]}
        ),
    )
    users = frame(spark, "user_lines", make_line_rows({"u": ['\t<row Id="1"/>', ""]}))
    quarantined_df = inspection.quarantine_invalid_lines(
        inspection.union_dumps(posts, users), str(tmp_path / "out")
    )

    assert dict(collect_rows(quarantined_df.select("reason", "line"))) == invalid_lines
    assert sum(part_files(tmp_path / "out/posts/sound"), []) == [valid_line, valid_line]
    assert sum(part_files(tmp_path / "out/users/sound"), []) == ['\t<row Id="1"/>']


def test_bom_prefixed_line_is_malformed_even_at_start_of_landing_file(spark, tmp_path):
    lines = ["\ufeff" + record(row) for row in golden_site.POSTS]
    data_dir = write_site(tmp_path, post_lines=make_line_rows({"dump.xml": lines}))
    assert inspection.dump_file_manifest(
        spark, data_dir
    ).first().malformed_count == len(lines)
    assert loading.load_posts_dump(spark, data_dir).count() == 0
    assert stream_dump_ingest(spark, data_dir).count() == 0
