"""Small edge-case tables. All customers, messages and malformed lines are synthetic test data."""

import random
from datetime import datetime, timedelta

from holdfast.bank import CUSTOMER_TYPES

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(CUSTOMER_TYPES)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [None, "", " ", "a", "a ", "A", "É", "unknown", "Ａ", "\U0001f600"]

BODIES = [
    None,
    "",
    " \t\n",
    "?!...",
    "the THE The",
    "CAN'T, won’t 'can't' can''t can't've scan't gonna Gonna2",
    "Can't sign_in 24/7",
    "see (HTTPS://x.example/a), xwww.y http:/z ½cup ٤٢ a1-b kept too\u0085here",
    "café café 口座 СЧЁТ 👍fine👍",
    "fees fees closed saw",
    "fees fees closed saw",
    "word " * 3000 + "last",
    "a'" * 5000 + "a",
]


def make_csv_line(**fields: object) -> str:
    defaults = dict.fromkeys(CUSTOMER_TYPES, "1") | {
        "employer": "Mill",
        "gender": "F",
        "region": "N",
        "segment": "mass",
    }
    return ",".join(map(str, (defaults | fields).values()))


def make_csv_lines() -> list[str]:
    employers = [
        '"a,b"',
        '"say ""hi"""',
        '""',
        '"NA"',
        " NA",
        'in"side',
        ' "x"',
        '"open',
        '"a"b"',
        '"a" ',
        '"',
        " - ",
    ]
    integers = [
        " +7 ",
        "007",
        '"42"',
        "2147483647",
        "2147483648",
        "-2147483648",
        "1.0",
        "1e2",
        "٤",
        "\t5",
        " ",
        "+",
    ]
    doubles = [
        "1e3",
        "-1.5E-2",
        ".5",
        "5.",
        "1e999",
        "Infinity",
        "inf",
        "NAN",
        "0x10",
        "1d",
        "1f",
        '"1,5"',
        "1_0",
        ".",
    ]
    labels = [0, 0, 1, "n/a", 9]
    ids = ["", "None", "9223372036854775807", "9223372036854775808", "-5"]
    return [
        *[
            make_csv_line(customer_id=100 + i, employer=text)
            for i, text in enumerate(employers)
        ],
        *[
            make_csv_line(customer_id=200 + i, age=text, churn=i % 2)
            for i, text in enumerate(integers)
        ],
        *[
            make_csv_line(customer_id=300 + i, balance=text, gender=f"g{i}")
            for i, text in enumerate(doubles)
        ],
        *[make_csv_line(customer_id=text) for text in ids],
        *[
            make_csv_line(
                customer_id=7, churn=label, age=999, region=" ÉAST ", credit_score=-1
            )
            for label in labels
        ],
        make_csv_line(
            customer_id=8,
            employer='"' + 'x"",' * 20000 + '"',
            gender="UNKNOWN ",
            segment="?",
        ),
        make_csv_line(customer_id="", age="forty"),
        make_csv_line(customer_id=9) + ",",
        make_csv_line(customer_id=9)[:-2],
        "," * 16,
        "",
        "   ",
        "\t",
    ]


def _random_features(rng: random.Random) -> dict:
    return {
        "branch_id": rng.choice([None, 100, 100, 100, 2, 10, rng.randrange(1000)]),
        "gender": rng.choice(TEXTS),
        "region": rng.choice(["north", "north", "south", None]),
        "segment": None,
        "age": rng.choice([None, 999, *range(18, 40)]),
        "tenure_months": rng.choice([0, 0, 1, 5, 2**31 - 1]),
        "credit_score": None,
        "product_count": rng.randint(1, 3),
        "complaint_count": rng.choice([0] * 9 + [4]),
        "days_inactive": int(rng.betavariate(2, 7) * 100),
        "statement_days": rng.choice([30, None]),
        "balance": rng.choice(
            [None, NAN, INF, -INF, 0.0, -0.0, *[rng.gauss(0, 1000) for _ in range(6)]]
        ),
        "salary": rng.choice([NAN, 0.1, 0.1, 0.1]),
        "monthly_inflow": rng.lognormvariate(0, 4),
    }


def _random_timestamps(rng: random.Random) -> tuple[datetime | None, datetime]:
    event_time = datetime(
        2025,
        rng.randint(1, 3),
        rng.choice([1, 28]),
        rng.choice([0, 23]),
        rng.choice([0, 59]),
    )
    return rng.choice([event_time] * 9 + [None]), event_time + timedelta(
        days=rng.choice([-1, 0, 0, 45])
    )


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)
    customers = [
        {
            "customer_id": rng.choice([1, -1, 2**40]) * i,
            "employer": rng.choice([*TEXTS, f"firm {i}"]),
            "churn": rng.choice([0, 0, 0, 1, 1, None, 9]),
            **_random_features(rng),
        }
        for i in range(1, 301)
    ]
    customers += [{**customers[0], "customer_id": 1000 + offset} for offset in range(3)]

    requests, reviews = [], []
    for index in range(120):
        event_time, received_at = _random_timestamps(rng)
        common = {
            "received_at": received_at,
            "customer_id": rng.choice([None, 1, 1, 1, 2, 3, index]),
        }
        unseen_values = {
            "region": rng.choice(["north", "new", None]),
            "segment": "mass",
            "credit_score": index,
        }
        requests.append(
            {
                "request_id": index,
                "requested_at": event_time,
                **common,
                **_random_features(rng),
                **unseen_values,
            }
        )
        outcomes = {
            "desk": rng.choice([None, "", "a", "a", "A", f"desk {index}"]),
            "risk_score": rng.choice(
                [None, NAN, INF, 35.0, -0.0, 0.0, 1.0, 0.29, 0.35, 0.57, rng.random()]
            ),
            "expected_outcome": rng.choice([None, "", "stay", "leave", "Leave"]),
            "actual_outcome": rng.choice([None, "stay", "leave", "leave", "closed"]),
        }
        reviews.append(
            {"review_id": index, "reviewed_at": event_time, **common, **outcomes}
        )

    lines = [
        (f"part{i % 3}.csv", line)
        for i, line in enumerate([HEADER] * 3 + make_csv_lines())
    ]
    lines.append(("only header.csv", HEADER))
    expansions = {"can't": "cannot", "won't": "will NOT", "gonna": "can't $1 \\"}
    lexicon_entries = [
        ("fees", "fee", "NOUN", 5),
        ("closed", "closed", "VERB", 9),
        ("closed", "shut", "ADJ", 9),
        ("closed", "close", "ADJ", 9),
        ("saw", "see", "VERB", 2**31 - 1),
        ("saw", "saw", "NOUN", -(2**31)),
    ]
    return {
        "bank_customers": customers,
        "bank_csv": [
            {"line_id": 2 * i, "file_name": name, "line": line}
            for i, (name, line) in enumerate(lines)
        ][::-1],
        "scoring_requests": requests + requests[:5] + requests[7:8] * 60,
        "risk_reviews": reviews + reviews[:5] + reviews[7:8] * 60,
        "customer_feedback": [
            {
                "feedback_id": i,
                "customer_id": customers[i]["customer_id"] if i % 5 else None,
                "body": body,
            }
            for i, body in enumerate(BODIES + BODIES[:9])
        ],
        "contractions": [
            {"contraction": short, "expansion": full}
            for short, full in expansions.items()
        ],
        "stop_words": [
            {"word": word} for word in ("The", "the", None, "", "in", "not", "can't")
        ],
        "lexicon": [
            dict(zip(("word", "lemma", "pos", "frequency"), entry))
            for entry in lexicon_entries
        ],
    }
