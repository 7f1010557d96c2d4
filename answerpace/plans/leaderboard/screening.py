"""Dump parsing and id validation for the file-based jobs.

Each job validates only the ids it uses; a question's owner id, for example, is never read. A record
with a malformed id in a validated attribute is quarantined, and fails the job in strict mode. The
staged job also rejects answers with a missing id.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.text import is_blank, is_malformed_id, is_valid_long
from answerpace.operators.rows import union_tagged
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.dumps import (
    POST_ATTRIBUTES,
    USER_ATTRIBUTES,
    ParsedDump,
    parse_dump,
    parse_lines,
    validate_dump,
    typed_columns,
)
from answerpace.sources.lines import scan_lines
from answerpace.sources.tables import USER_NAMES_SCHEMA, read_tables

_POST_IDS_AND_DATE = (
    "id bigint, accepted_answer_id bigint, creation_date string, owner_user_id bigint"
)

# Maps each validated attribute to the condition under which a record is rejected.
ValidationRules = Mapping[str, Column]
# A dump path, or a dump shared by several jobs and already parsed with all of their checks.
Dump = str | ParsedDump


@dataclass(frozen=True)
class IdChecks:
    """A job's id validation rules for the posts and users dumps."""

    job: str
    posts: Callable[[], ValidationRules] = dict
    users: Callable[[], ValidationRules] = dict


def _has_type(post_type: int) -> Column:
    """Match the post type as a string, as the file-based jobs do, so ``01`` is not a question."""
    return F.col("PostTypeId") == str(post_type)


def _staged_post_id_checks() -> ValidationRules:
    return {
        "AcceptedAnswerId": _has_type(QUESTION) & is_malformed_id("AcceptedAnswerId"),
        "Id": _has_type(ANSWER) & is_valid_long("OwnerUserId") & ~is_valid_long("Id"),
    }


def _single_file_post_id_checks() -> ValidationRules:
    has_date = ~is_blank("CreationDate")
    complete_answer = (
        _has_type(ANSWER) & has_date & ~is_blank("Id") & ~is_blank("OwnerUserId")
    )
    guards = {
        "AcceptedAnswerId": has_date,
        "Id": complete_answer,
        "OwnerUserId": complete_answer,
    }
    return {name: guard & is_malformed_id(name) for name, guard in guards.items()}


STAGED_CHECKS = IdChecks(
    "staged", _staged_post_id_checks, users=lambda: {"Id": is_malformed_id("Id")}
)
SINGLE_FILE_CHECKS = IdChecks("single_file", _single_file_post_id_checks)


def _first_error(rules: ValidationRules) -> Column | None:
    errors = [F.when(is_invalid, f"bad {name}") for name, is_invalid in rules.items()]
    return F.coalesce(*errors) if errors else None


def parse_posts(
    spark: SparkSession, path: str, *checks: IdChecks, extract_accepting: bool = False
) -> ParsedDump:
    """Parse a posts dump once for all the jobs whose ``checks`` are given.

    If ``extract_accepting`` is set, the dump's ``extract`` holds posts with an accepted answer id.
    """
    post_type = F.when(_has_type(QUESTION), QUESTION).when(_has_type(ANSWER), ANSWER)
    columns = [post_type.alias("post_type_id"), *typed_columns(_POST_IDS_AND_DATE)]
    errors = {check.job: _first_error(check.posts()) for check in checks}
    extract_filter = F.isnotnull("accepted_answer_id") if extract_accepting else None
    return parse_dump(
        scan_lines(spark, path), POST_ATTRIBUTES, columns, errors, extract_filter
    )


def parse_users(spark: SparkSession, path: str, *checks: IdChecks) -> ParsedDump:
    """Parse a users dump once for all the jobs whose ``checks`` are given."""
    errors = {check.job: _first_error(check.users()) for check in checks}
    return parse_dump(
        scan_lines(spark, path),
        USER_ATTRIBUTES,
        typed_columns(USER_NAMES_SCHEMA),
        errors,
    )


def read_validated_posts(
    spark: SparkSession,
    dump: Dump,
    checks: IdChecks,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Validate a posts dump and return the columns the leaderboard needs; dates remain strings."""
    parsed = dump if isinstance(dump, ParsedDump) else parse_posts(spark, dump, checks)
    return validate_dump(parsed, checks.job, f"{quarantine_dir}/posts", strict)


def read_validated_users(
    spark: SparkSession,
    dump: Dump,
    checks: IdChecks,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Validate a users dump and return the columns the leaderboard needs."""
    parsed = dump if isinstance(dump, ParsedDump) else parse_users(spark, dump, checks)
    return validate_dump(parsed, checks.job, f"{quarantine_dir}/users", strict)


def _violations(
    records: DataFrame, rules_by_job: Mapping[str, ValidationRules]
) -> DataFrame:
    violation_exprs = [
        F.when(
            is_invalid,
            F.struct(
                F.lit(job_name).alias("job"),
                F.lit(name).alias("attribute"),
                F.col(name).alias("bad_value"),
            ),
        )
        for job_name, rules in rules_by_job.items()
        for name, is_invalid in rules.items()
    ]
    exploded = records.select(
        "line_id", F.explode(F.array(*violation_exprs)).alias("finding")
    )
    return exploded.filter(F.col("finding").isNotNull()).select("line_id", "finding.*")


def find_id_violations(post_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Return one row per job, line and attribute that fails id validation."""
    checks = {"staged": STAGED_CHECKS, "single_file": SINGLE_FILE_CHECKS}
    post_violations = _violations(
        parse_lines(post_lines, POST_ATTRIBUTES),
        {name: c.posts() for name, c in checks.items()},
    )
    user_violations = _violations(
        parse_lines(user_lines, USER_ATTRIBUTES),
        {name: c.users() for name, c in checks.items()},
    )
    violations = union_tagged(
        {"posts": post_violations, "users": user_violations}, "dump"
    )
    return violations.select("job", "dump", "line_id", "attribute", "bad_value")


@job
def strict_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw id value that would fail the staged or single-file job in strict mode."""
    return find_id_violations(*read_tables(spark, data_dir, "post_lines", "user_lines"))
