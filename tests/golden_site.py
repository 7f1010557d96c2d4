"""Synthetic golden dataset with a hand-computed leaderboard that is the same for every rule set."""

from tests.sites import DAY, answer, question

POSTS = [
    *(question(10, 0, accepts=11, owner=4), answer(11, 10, owner=1)),
    # A self-answer that crosses midnight.
    *(question(12, DAY - 10, accepts=13, owner=1), answer(13, DAY + 11, owner=1)),
    answer(14, 30, owner=4),
    # Latency boundaries: exactly the minimum, just below it, and negative.
    *(question(15, 2 * DAY, accepts=16), answer(16, 2 * DAY + 5, owner=2)),
    *(question(17, 3 * DAY, accepts=18), answer(18, 3 * DAY + 4.999, owner=2)),
    *(question(19, 4 * DAY + 60, accepts=20), answer(20, 4 * DAY, owner=3)),
    # Two questions with the same accepted answer.
    *(question(21, 5 * DAY, accepts=23), question(22, 5 * DAY + 30, accepts=23)),
    answer(23, 5 * DAY + 60, owner=3),
    # No accepted answer, a dangling answer id, a null owner and an owner missing from USERS.
    *(question(24, 6 * DAY), question(25, 6 * DAY, accepts=999)),
    *(question(26, 7 * DAY, accepts=27), answer(27, 7 * DAY + 10)),
    *(question(28, 8 * DAY, accepts=29), answer(29, 8 * DAY + 10, owner=77)),
    # A negative user id that ties with user 3, and an accepted answer id that points to a question.
    *(question(30, 9 * DAY, accepts=31), answer(31, 9 * DAY + 45, owner=-1)),
    question(32, -DAY, accepts=10),
    # A mean latency large enough to be printed in scientific notation.
    *(question(33, 0, accepts=34), answer(34, 10_000_000, owner=5)),
]

USERS = [
    {"id": user_id, "display_name": name}
    for user_id, name in [
        (-1, "Community"),
        (1, "Ada"),
        (2, "Юля"),
        (3, "Ada"),
        (4, "Idle"),
        (5, "(a,b)"),
    ]
]

LEADERBOARD = [
    (2, "Юля", 5.0),
    (1, "Ada", 15.5),
    (-1, "Community", 45.0),
    (3, "Ada", 45.0),
    (5, "(a,b)", 1e7),
]
