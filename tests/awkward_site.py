"""A small synthetic site dataset that consists mostly of edge cases.

Ids and timestamps are sampled from small pools, so duplicates, conflicts and ties are common. Every
nullable column contains some nulls.
"""

import random

from tests.sites import (
    DAY,
    HOUR,
    MINUTE,
    answer,
    make_change,
    date_string_at,
    timestamp_at,
    make_line_rows,
    post,
    question,
    record,
    make_thread,
)

USER_IDS = [-1, 0, 17, *range(100, 114)]
NAMES = [
    *("Ada", "ada", " Ada ", "ÄDA", "Юля", "null", "", " ", None),
    *("tab\there", "two\nlines", "a,b)", "(5.0,(1,x))", 'say "hi" & <go>', "😀"),
]
BAD_DATES = [
    *("2023-02-30T00:00:00.000", "2023-03-01T24:00:00.000", "2023-03-01T00:00:05"),
    *(
        "2023-03-01T00:00:05.1234",
        "2023-03-01T00:00:05.900Z",
        " 2023-03-01T00:00:05.900",
    ),
    *("", " ", "junk"),
]
BAD_IDS = ["x", " 7 ", "7.0", "", " ", "9223372036854775808"]
TAGS = ["<a>", "<a><b>", "<B><a><b>", "<c++><>", "", None, "loose text"]
LATENCIES = [
    -60,
    0,
    4.2,
    4.999,
    5,
    5.001,
    10,
    20,
    59.999,
    60,
    300,
    HOUR,
    HOUR + 0.001,
    130 * DAY,
]
LOAD_DELAYS = [0, 0, 0.0005, MINUTE, HOUR, DAY, DAY + 0.000001, 30 * DAY, -3 * DAY]

# Around midnight at a month boundary, at both DST transitions and on either side of 1 July 2023.
_DAYS = [1095, 1096, 1127, 1166, 1167, 1276, 1277, 1292, 1404, 1405]
_TIMES = [
    day * DAY + offset
    for day in _DAYS
    for offset in (-4.1, 0, 0.9, 30 * MINUTE, 9.5 * HOUR)
]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _generate_posts(rng: random.Random) -> list[dict]:
    def pick_owner():
        return rng.choice([*USER_IDS, 17, 17, 17, 17, 999])

    rows = []
    for thread_id in range(1, 260):
        ts = rng.choice(_TIMES)
        text_fields = {
            "tags": rng.choice(TAGS),
            "title": "Why?",
            "body": ' <p>Id="9" &amp;\t\r\n</p> ',
        }
        rows += make_thread(
            thread_id,
            pick_owner(),
            rng.choice(LATENCIES),
            ts,
            pick_owner(),
            **text_fields,
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            answer_id = rng.choice([rng.randrange(1, 520), rng.randrange(1000, 9000)])
            rows.append(
                answer(
                    answer_id, ts + rng.choice(LATENCIES), pick_owner(), 2 * thread_id
                )
            )
    for _ in range(40):
        post_id = rng.randrange(1, 560)
        ts = rng.choice(_TIMES)
        rows.append(question(post_id, ts, rng.randrange(1, 560), pick_owner()))
        rows.append(post(post_id + 600, 5, ts, accepted_answer_id=post_id, score=-1))
    rows += make_thread(400, 100, 6, at=-50 * 365.25 * DAY - 0.5, asker=101)

    for row in rows:
        row["loaded_at"] += timestamp_at(rng.choice(LOAD_DELAYS)) - timestamp_at(0)
        if rng.random() < 0.05:
            row["creation_date"] = rng.choice(BAD_DATES)
        elif row["creation_date"].endswith("00"):
            row["creation_date"] = row["creation_date"][: rng.choice([-2, -1, None])]
    rows = [_inject_nulls(rng, row) for row in rows]
    reloaded = [
        {**row, "loaded_at": timestamp_at(rng.choice(_TIMES))}
        for row in rng.sample(rows, 30)
    ]
    rows += (
        rng.choices(rows, k=60) + reloaded + make_thread(401, 17, 7, _TIMES[0], 17) * 12
    )
    rng.shuffle(rows)
    return rows


def _generate_users(rng: random.Random) -> list[dict]:
    rows = [
        {
            "id": user_id,
            "display_name": NAMES[index % len(NAMES)],
            "reputation": rng.choice([1, 500, None]),
            "creation_date": rng.choice(
                [date_string_at(0), date_string_at(1500 * DAY), *BAD_DATES[:1]]
            ),
            "location": rng.choice([None, "", "x\x01y"]),
        }
        for index, user_id in enumerate([*USER_IDS, 17, 100, 101, None, 555])
    ]
    return rows + rows[:4]


def _generate_dump_lines(
    rng: random.Random, root_tag: str, rows: list[dict]
) -> list[dict]:
    """Generate two XML dumps with malformed records (the second unclosed) and one blank file."""
    lines = []
    for row in rows:
        row = {**row, "location": None}
        for name in (
            "id",
            "post_type_id",
            "accepted_answer_id",
            "owner_user_id",
            "reputation",
        ):
            if row.get(name) is not None and rng.random() < 0.05:
                row[name] = rng.choice(
                    [*BAD_IDS, f"{row[name]:+}", f"{row[name]:04}", "3000000000"]
                )
        line = record(row)
        malformed = [
            line[:30],
            line[30:],
            line.replace("<row", "<rowset"),
            line[:-2] + 'A="&" />',
        ]
        edge_cases = [
            "",
            "<row/>",
            f"\t{line} ",
            line + line,
            line.replace(" Id=", " id="),
        ]
        lines += (
            [line] if rng.random() < 0.9 else [line, rng.choice(malformed + edge_cases)]
        )
    midpoint = len(lines) // 2
    header = ['\ufeff<?xml version="1.0" encoding="utf-8"?>', f"<{root_tag}>"]
    first = [*header, *lines[:midpoint], f" </{root_tag}> ", ""]
    second = [*header, *lines[midpoint:]]
    return make_line_rows(
        {
            f"{root_tag}-0.xml": first,
            f"{root_tag}-1.xml": second,
            f"{root_tag}-2.xml": [""],
        }
    )


def _generate_pair_lines(rng: random.Random) -> list[dict]:
    lines = ["", "\t\x01", "7\t2023-01-01T00:00:00.000"]
    for pair_id in range(200):
        ts = rng.choice(_TIMES)
        fields = [
            pair_id,
            date_string_at(ts),
            date_string_at(ts + rng.choice(LATENCIES)),
            rng.choice(USER_IDS),
        ]
        if rng.random() < 0.2:
            fields[rng.randrange(4)] = rng.choice(BAD_IDS + BAD_DATES)
        line_formats = ["{}\t{}\x01{}\x01{}\x01"] * 6 + [
            "{}\x01{}\t{}\t{}\tspare",
            "{}\t\t{}\x01{}\x01{}",
        ]
        lines.append(rng.choice(line_formats).format(*fields))
    return make_line_rows({"pairs-0.txt": lines + lines[:20]})


def _generate_change_log(
    rng: random.Random, rows: list[dict], first_day: int, days: int
) -> list[dict]:
    """Generate shuffled change events with some duplicates; timestamps need not follow id order."""
    changes = []
    for change_id, row in enumerate(rows, 1):
        op = rng.choice(["insert", "update", "update", "delete"])
        values = {"id": row["id"]} if op == "delete" and rng.random() < 0.8 else row
        changes.append(
            make_change(change_id, (first_day + rng.randrange(days)) * DAY, op, values)
        )
    changes += rng.sample(changes, len(changes) // 10)
    rng.shuffle(changes)
    return changes


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every site table, keyed by table name."""
    rng = random.Random(seed)
    posts = _generate_posts(rng)
    users = _generate_users(rng)
    edited_posts = [
        row for row in rng.choices(_generate_posts(rng), k=300) if row["id"] is not None
    ]
    renamed_users = [
        {
            "id": rng.choice([*USER_IDS[1:], 17, 17, 777]),
            "display_name": rng.choice(NAMES[5:10]),
        }
        for _ in range(150)
    ]
    return {
        "posts": posts,
        "users": users,
        "post_lines": _generate_dump_lines(
            rng, "posts", posts[100:] + edited_posts[:100]
        ),
        "user_lines": _generate_dump_lines(rng, "users", users * 2),
        "pair_lines": _generate_pair_lines(rng),
        "post_changes": _generate_change_log(
            rng, edited_posts, first_day=1461, days=60
        ),
        "user_changes": _generate_change_log(
            rng, renamed_users, first_day=1160, days=10
        ),
    }
