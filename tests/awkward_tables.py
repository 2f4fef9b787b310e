"""A small edge-case dataset for the tests. All data, including the malformed text, is synthetic.

Traffic clusters around the Unix epoch, a midnight and the year 10000 to cross window, block and
calendar boundaries. It is skewed: one IP sends about a third of it.
"""

from __future__ import annotations

import random

from tests.support import epoch_to_datetime, message, summary

MIDNIGHT = 1_741_478_400
ADDRESSES = [
    *(f"10.{host % 2}.{host % 3}.{host}" for host in range(12)),
    *[
        "",
        " ",
        "A",
        "a",
        "a ",
        "10.0.0.01",
        "10.0.0.256",
        "10.0.0.1:80",
        "10.0.0.1\n",
        "::1",
    ],
    *[
        "１０.0.0.1",
        "\uffff",
        "😀",
        "a, event rate: 1",
        'quote"\\',
        "null",
        "%",
        "x" * 300,
    ],
]
EVENT_TYPES = ["view"] * 5 + ["click"] * 5 + ["Click", "click ", "", "表示"]
TTL_VALUES = [-1, 0, 1, 60, 600, 3_600]
MALFORMED_MESSAGES = [
    "",
    " ",
    "null",
    "7",
    "{}",
    "[]",
    "plain text",
    '{"unix_time": 5, "category_id": ',
    message(5) + message(6),
    message(5) + " tail",
    message("5"),
    message(5.5),
    message(2**63),
    message(5, ip=7),
    message(5, kind=None),
    message(5, category=[1]),
    message(5).upper(),
]


def _generate_traffic(rng, count):
    """Generate bursts of (event time, category, IP, event type, arrival time) tuples."""
    events = []
    while len(events) < count:
        ip = "192.0.2.1" if rng.random() < 0.33 else rng.choice(ADDRESSES)
        arrival = MIDNIGHT + rng.choice(
            [rng.uniform(-30, 30), rng.uniform(-7_000, 7_000)]
        )
        start_times = [arrival, arrival - 45, arrival - 4_000, -25, -(10**11)]
        start_time = rng.choices(start_times, [9, 2, 2, 2, 1])[0]
        interval = rng.choice([0, 0.4, 1, 7, 60, 61])
        n_categories = rng.choice([1, 3, 40])
        for i in range(rng.choice([1, 1, 2, 5, 11, 12, 30])):
            category = rng.randrange(n_categories) * 2**31 - 1
            elapsed = i * interval
            events.append(
                (
                    int(start_time + elapsed),
                    category,
                    ip,
                    rng.choice(EVENT_TYPES),
                    arrival + elapsed,
                )
            )
    return events


def _generate_ad_events(rng):
    traffic = _generate_traffic(rng, 2_500)
    for burst in range(6):
        time = MIDNIGHT + 100 * burst
        traffic += [(time, 900, f"ring-{member}", "click", time) for member in range(4)]
        traffic += [
            (time, 901, f"crowd-{member}", "click", time) for member in range(51)
        ]
        for edge in range(9):
            traffic += [
                (time, 910 + edge, f"chain-{edge + endpoint}", "click", time)
                for endpoint in (0, 1)
            ]
    for crawler in range(5):
        pages = range(1_000, 1_024 + 3 * (crawler // 2))
        ip = f"crawler-{crawler}"
        traffic += [(MIDNIGHT + page, page, ip, "view", MIDNIGHT) for page in pages]
    for gap in (599, 600, 601):
        for i, event_type in enumerate(["view", "click", "click"]):
            traffic.append(
                (MIDNIGHT - 300 + i * gap, 5, f"gap-{gap}", event_type, MIDNIGHT)
            )
    traffic += [(-(10**11) + 61 * i, 5, "ancient", "view", MIDNIGHT) for i in range(3)]
    records = []
    for event_id, (*fields, arrival) in zip(
        rng.sample(range(-(10**12), 10**12), 9_999), traffic
    ):
        fields = [None if rng.random() < 0.005 else value for value in fields]
        records += [(event_id, *fields, epoch_to_datetime(arrival))] * rng.choices(
            [1, 2, 12], [95, 4, 1]
        )[0]
    return rng.sample(records, len(records))


def _generate_messages(rng, count):
    for time, category, ip, event_type, arrival in _generate_traffic(rng, count):
        text = message(time, ip, event_type, category)
        if rng.random() < 0.08:
            text = rng.choice(MALFORMED_MESSAGES)
        yield text, arrival


def _generate_topic_records(rng):
    records = []
    offsets = {0: 0, 1: 60, 2: 2**40, 7: -70}
    far_future_messages = [
        (message(253_402_300_790 + 10 * i), MIDNIGHT + 90_000) for i in range(5)
    ]
    for text, arrival in [*_generate_messages(rng, 1_500), *far_future_messages]:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choices([1, 2, 64, 1_000], [90, 4, 3, 3])[0]
        value = rng.choices([text.encode(), None, b'{"ip": "\xff"}'], [98, 1, 1])[0]
        records.append(
            (partition, offsets[partition], None, value, epoch_to_datetime(arrival))
        )
    records.append(
        (8, 5, b"key", message(MIDNIGHT).encode(), epoch_to_datetime(MIDNIGHT))
    )
    records += [
        (9, offset, None, None, epoch_to_datetime(MIDNIGHT)) for offset in (63, 64)
    ]
    return rng.sample(records, len(records))


def _generate_log_lines(rng):
    files = {
        "empty": ["[]"],
        "": ["[]"],
        "_hidden": ["[", "]"],
        "blank": [""],
        "記録" * 42: ["[" + message(5) + "]"],
        "windows": ["\ufeff[" + message(5) + ",", "\ufeff", message(6) + "]\r"],
        "a/b=c%20+": ["[[{}]]"],
    }
    for name in ["web", ".dot", "größe 😀", "7"]:
        texts = [text for text, _ in _generate_messages(rng, 200)]
        files[name] = [
            "[" + texts[0] + ",",
            *(text + rng.choice(",,,, ") for text in texts[1:]),
        ]
        files[name].append(message(253_402_300_800 if name == "7" else 5) + "]")
    files |= {
        "copy": files["web"],
        "Copy": files["web"],
        "cut": files["web"][:-1],
        "reversed": files["web"][::-1],
        "twice-a": ["a", "a"],
        "twice-b": ["b", "b"],
    }
    records = []
    for name, lines in files.items():
        step, arrival = rng.choice([1, 1, 50_000]), epoch_to_datetime(
            MIDNIGHT + rng.randrange(2)
        )
        records += [(name, 3 + i * step, line, arrival) for i, line in enumerate(lines)]
    return rng.sample(records, len(records))


def _generate_summary(rng):
    ip = rng.choice(ADDRESSES)
    event_count = rng.randrange(3)
    text = summary(ip, event_count, 0, rng.choice([1, 10**17, 10**18]), "007")
    return rng.choices(
        [text, "", text[:-4], text + "\n", " " + text], [16, 1, 1, 1, 1]
    )[0]


def _key(rng):
    prefix = rng.choices(["stat_", "bot_", "BOT_", "botx", ""], [6, 6, 1, 1, 1])[0]
    return prefix + rng.choice(ADDRESSES + ["192.0.2.1"] * 15)


def _generate_epoch_seconds(rng):
    return MIDNIGHT + 30 * rng.randrange(-100, 100) + rng.choice([0, 0, 1, -1])


def _generate_partial_stats(rng):
    for partial_id in rng.sample(range(10**6), 900):
        categories = [
            rng.choice([None, *range(25)]) for _ in range(rng.choice([0, 1, 4, 9, 25]))
        ]
        counts = [rng.randrange(-1, 9) for _ in range(3)]
        ip = rng.choice([None, *ADDRESSES])
        yield partial_id, ip, 10 * rng.randrange(-3, 4), *counts, categories


def _generate_user_activity(rng):
    valid_templates = ['{"k": %d}', '{"k":%d}', '{"j": 0, "k": -%d}']
    props_templates = [*valid_templates, '{"k": "%d"}', '{"k": %d.5}', "[%d]", "{%d"]
    for event_id in range(600):
        text = rng.choices(props_templates, [9, 3, 3, 1, 1, 1, 1])[0] % rng.randrange(
            1, 12
        )
        time = epoch_to_datetime(rng.uniform(-600_000, 600_000))
        fields = [time, rng.randrange(12), rng.choice(EVENT_TYPES), text]
        yield event_id // 2, *(
            None if rng.random() < 0.02 else value for value in fields
        )


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    records = _generate_topic_records(rng)
    commits = [
        (
            commit_id,
            rng.choice(["detector", "Detector", ""]),
            record[0],
            record[1],
            epoch_to_datetime(0),
        )
        for commit_id, record in enumerate(rng.sample(records, 30))
        if record[0] != 1
    ]
    write_times = [
        -7,
        593,
        1_192,
        MIDNIGHT - 1_200,
        MIDNIGHT - 600,
        MIDNIGHT - 599,
        MIDNIGHT,
    ]
    return {
        "ad_events": _generate_ad_events(rng),
        "topic_records": records,
        "log_lines": _generate_log_lines(rng),
        "offset_commits": [*commits, (99, "gone", 55, 0, epoch_to_datetime(0))],
        "partial_stats": list(_generate_partial_stats(rng)),
        "key_writes": [
            (
                write_id,
                _key(rng),
                _generate_summary(rng),
                _generate_epoch_seconds(rng),
                rng.choice(TTL_VALUES),
            )
            for write_id in rng.sample(range(10**6), 1_200)
        ],
        "set_writes": [
            (
                write_id,
                rng.choice(["statistics", "bots", "Bots"]),
                _generate_summary(rng),
                rng.choice(write_times),
            )
            for write_id in rng.sample(range(10**6), 500)
        ],
        "registry_snapshot": [
            (
                key,
                _generate_summary(rng),
                rng.choice([None, MIDNIGHT, _generate_epoch_seconds(rng)]),
            )
            for key in sorted({_key(rng) for _ in range(30)})
        ],
        "lookup_requests": [
            (
                request_id,
                _key(rng)[: rng.choice([0, 4, 9, 999, 999])] if request_id else None,
                _generate_epoch_seconds(rng),
            )
            for request_id in range(400)
        ],
        "ip_labels": [
            (ip, rng.choice([True, False, False, None]), rng.randrange(1, 6))
            for ip in [*ADDRESSES[3:], "never seen"]
        ],
        "rule_profiles": [
            ("default", 10, 10, 3, 10),
            ("odd", 7, 2, 0, 1),
            ("no ratio", 3_600, 20, None, 5),
            ("off", 10, None, None, None),
            ("no window", 0, 1, 1, 1),
        ],
        "events": list(_generate_user_activity(rng)),
    }
