"""A small, spatially dense test dataset with deliberately malformed feeds. All data is synthetic."""

import random
from datetime import datetime, timedelta

from lotwatch import FEEDS
from lotwatch.feeds import MONEY_COLUMNS
from tests.support import (
    add_deliveries,
    add_records,
    address,
    make_call,
    make_crime,
    make_delivery,
    make_permit,
    make_ticket,
)

SKEWED_POINT = (42.33142, -83.04572)
EDGE_CASE_POINTS = [
    (42.257, -83.308),
    (42.453, -82.896),
    (42.45300000000001, -83.0),
    (42.3, -83.30800000000002),
    (-83.04, 42.33),
    (42.33, 83.04),
    (0.0, 0.0),
    (999999.0, 999999.0),
    (float("nan"), -83.1),
    (42.33, float("-inf")),
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    "PO BOX 7",
    "1 A ST (REAR)\n(42.33, -83.04)",
    "1 A ST (SIDE\n(42.33, -83.04)",
    "((42.33, -83.04))",
    "(42.33,\n-83.04)",
    "(42.33)",
    "(, )",
    "()",
    "(42.33, ?)",
    "(\b+4.233E1\t,-83.04, 9)",
    "(42.33d, -83.04f)",
    "(NaN, Infinity)",
    "(-42.33142, 96.95428)",
    "(91.0, 10.0)",
    "1 A ST (15555550123)",
    "(1e14, -1e999)",
    ") , (",
]
AMOUNTS = [
    "$50.00",
    "$300.00",
    "$612.50",
    "$1,500.00",
    "250,00",
    "-$5",
    "$.50",
    "1e3",
    "＄２５０",
    "n/a",
    "",
    None,
]
RATINGS = [
    "1",
    "5",
    "19",
    "3.7",
    "-1",
    "-0.5",
    " 4 ",
    "+3",
    "1e1",
    "2147483647.9",
    "2147483648",
    "five",
    "",
    None,
]
LABELS = [
    "A-1",
    "a-1",
    "A-1 ",
    "unknown",
    "UNKNOWN",
    "Café",
    "Cafe\u0301",
    'say "hi",\tthen\\\nleave',
    "",
    None,
]
EDGE_CASE_TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(2024, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(1969, 12, 31),
]


def write_edge_case_dataset(data_dir):
    """Write feed tables and a delivery archive, skewed so that a third of all records share one point."""
    rng = random.Random(7)
    for _ in range(3):
        records = generate_edge_case_records(rng, 250)
        add_records(data_dir, records + rng.sample(records, 40))

    files = []
    for feed in FEEDS:
        for line_end in ("\n", "\r\n"):
            records = [
                record
                for record in generate_edge_case_records(rng, 60)
                if record[0] is feed
            ]
            file_id, name, body = make_delivery(len(files), records, line_end)
            short_row = f"12{feed.delimiter}soon"
            long_row = feed.delimiter.join(["x"] * 25)
            files.append(
                (file_id, name, f"{line_end}{body}\n\r\n{short_row}\r\n{long_row}")
            )
        files.append((len(files), feed.name, files[-1][2]))
        files.append((len(files), feed.name, feed.delimiter.join(feed.columns)))
        files.append((-len(files), feed.name, ""))
    return add_deliveries(data_dir, [*files, (99, "parking", "a,b\n1\n")])


def generate_edge_case_records(rng, count):
    """Generate on the order of ``count`` random records for each feed."""

    def random_point():
        if rng.random() < 1 / 3:
            return SKEWED_POINT
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_POINTS)
        # Quarter-cell steps put many points exactly on cell boundaries.
        return tuple(
            round(origin + int(rng.gauss(0, 25)) * 0.000025, 6)
            for origin in (42.33, -83.045)
        )

    def random_timestamp():
        timestamp = datetime(2022, 1, 1) + timedelta(
            days=10 * rng.randrange(100), microseconds=rng.randrange(2)
        )
        return rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.1 else timestamp

    def random_address():
        return (
            rng.choice(EDGE_CASE_ADDRESSES)
            if rng.random() < 0.15
            else address(random_point())
        )

    def random_time_fields():
        return {
            "at": random_timestamp(),
            "recorded_at": random_timestamp() or datetime(2023, 1, 1),
        }

    records = []
    for i in range(count):
        ticket_fields = {name: rng.choice(AMOUNTS) for name in MONEY_COLUMNS}
        for name in (
            "violation_code",
            "description",
            "mailing_city",
            "mailing_state",
            "payment_status",
        ):
            ticket_fields[name] = rng.choice(LABELS)
        ticket_fields |= {
            "violation_address": random_address(),
            "mailing_address": random_address(),
        }
        ticket_fields["violation_street_number"] = rng.choice([None, *range(40)])
        ticket_fields["violation_street_name"] = rng.choice(
            ["MAIN ST", "Main St ", "ELM AVE", "", None]
        )
        records.append(
            make_ticket(
                rng.randrange(300),
                random_point(),
                **random_time_fields(),
                **ticket_fields,
            )
        )
        records.append(
            make_call(
                i // 2, random_point(), rng.choice(RATINGS), **random_time_fields()
            )
        )
        records += [
            make_crime(i // 2, random_point(), **random_time_fields()) for _ in range(2)
        ]
        if i % 3 == 0:
            records.append(
                make_permit(
                    i // 4,
                    random_point(),
                    **random_time_fields(),
                    site_location=random_address(),
                )
            )
    return records
