"""Rules that determine which answers count towards the leaderboard."""

from dataclasses import dataclass

# Values of ``post_type_id``.
QUESTION = 1
ANSWER = 2


@dataclass(frozen=True)
class Rules:
    """Options for measuring latency and handling data quality issues.

    Attributes:
        min_seconds: Minimum latency; faster answers are treated as pre-written and excluded.
            ``None`` keeps every pair, including those with negative latency.
        whole_seconds: Truncate both timestamps to the second before subtracting them.
        require_question_type: If false, a post of any type may accept an answer.
        invalid_date_as_epoch: Treat unparsable dates as 1970-01-01 instead of dropping the post.
        blank_date_as_epoch: Apply the same fallback to null or blank dates.
        drop_user_zero: Exclude user id 0, treating it as a placeholder rather than an account.
        distinct_users: If false, duplicate user rows produce duplicate leaderboard rows.
    """

    min_seconds: float | None = 5
    whole_seconds: bool = False
    require_question_type: bool = True
    invalid_date_as_epoch: bool = False
    blank_date_as_epoch: bool = False
    drop_user_zero: bool = False
    distinct_users: bool = True


DEFAULT = Rules()
WHOLE_SECONDS = Rules(whole_seconds=True)
STAGED = Rules(
    invalid_date_as_epoch=True, blank_date_as_epoch=True, distinct_users=False
)
SINGLE_FILE = Rules(
    require_question_type=False,
    invalid_date_as_epoch=True,
    drop_user_zero=True,
    distinct_users=False,
)
