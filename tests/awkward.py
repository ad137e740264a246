"""Generate random input tables with far more data quality issues than real data.

Every column includes boundary values for the rules. The tables contain timestamp ties, duplicate rows
and keys, and a hot key covering a third of the rows. All data is synthetic, including malformed CSV lines.
"""

import csv
import io
from random import Random

from creditloom.operators.hot_keys import SAMPLE_FRACTION_SETTING
from creditloom.schemas import CREDIT_COLUMNS, ENTITIES, INPUT_TABLES, LOAN_EXTRACT
from tests.building import day

# Force small tables through the large-data code paths: hot key detection and shuffle joins.
LARGE_DATA_CONF = {
    SAMPLE_FRACTION_SETTING: "1.0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_NAN, _INFINITY = float("nan"), float("inf")
_STATUSES = [
    "Fully Paid",
    "Current",
    "Charged Off",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Default",
]
_MONTHS = (
    [
        "Jan-2017",
        "Feb-2017",
        "Jan-2018",
        "Dec-2019",
        "Jan-2020",
        "Nov-2023",
        "Dec-2023",
    ],
    [
        "Mar-2025",
        " Mar-2019",
        "mar-2019",
        "Mar-0999",
        "Mar-2019\n",
        "2019-03",
        "Foo-2019",
    ],
)
_PAYMENT_MONTHS = (_MONTHS[0], [*_MONTHS[1], "0", "0.0", "-0.00", " 0 ", "312.5"])
_COUNT_VALUES = (
    [0, 0, 0, 1, 2, 3, 5, 6],
    [0.4, 1.7, 5.9, -0.0, -0.5, -1, 3e9, _NAN, _INFINITY],
)
_EDGE_CASE_STRINGS = [
    'a "b", c',
    "back\\slash\\",
    "Zoë",
    "Zoë",
    "\U0001f3e0",
    "\tx",
    "a\nb",
    "#1",
    '"',
]

# (typical values, edge cases) per column. Any column may also be null, and strings may be blank.
_VALUES_BY_COLUMN = {
    "loan_amnt": ([1000, 5000], [0]),
    "funded_amnt": ([1000, 2000, 4999.99], [0, -100]),
    "term": (
        [" 36 months", "60 months"],
        ["42 months", "unknown", "0", "99999999999 months"],
    ),
    "int_rate": ([7.37, 12, 24.99], [0, -1, 900]),
    "installment": ([33.21, 100, 100.2], [0, -10, 0.01]),
    "emp_title": (
        ["Baker", "Nurse", "Clerk", "n/a"],
        [" baker ", "BAKER  II", *_EDGE_CASE_STRINGS],
    ),
    "emp_length": (
        ["10+ years", "< 1 year", "4 years", "n/a"],
        ["1.5", "3000000000", "007"],
    ),
    "home_ownership": (
        ["OWN", "RENT", "MORTGAGE"],
        ["ANY", "NONE", "UNKNOWN", " rent "],
    ),
    "annual_inc": ([30000 + 250 * n for n in range(40)], [0, 12000000]),
    "verification_status": (["Verified", "Not Verified"], ["verified"]),
    "issue_d": _MONTHS,
    "loan_status": (
        _STATUSES,
        ["Old: Fully Paid", " CURRENT ", "fully paid, charged off", "New"],
    ),
    "description": ([None], _EDGE_CASE_STRINGS),
    "purpose": (["car", "other", "house"], ["Car", " car ", "boat"]),
    "title": (["A car", "Something else", "New house"], _EDGE_CASE_STRINGS),
    "zip_code": (["481xx", "100xx", "920xx"], [" 481XX"]),
    "addr_state": (["MI", "NY"], ["C", "Cal", " MI ", "NA", "\U0001f3e0\U0001f3e0"]),
    "total_pymnt": ([499.99, 500, 600, 2500], [0, 0, -1]),
    "total_rec_prncp": ([100, 500, 1000], [0, -100, 9000]),
    "total_rec_int": ([0, 100], [-500]),
    "total_rec_late_fee": ([0], [15]),
    "last_pymnt_amnt": ([49, 100, 150, 150.3, 150.31], [0, -10, -7]),
    "last_pymnt_d": _PAYMENT_MONTHS,
    "next_pymnt_d": _PAYMENT_MONTHS,
    "application_type": (["Individual"], ["Joint App"]),
    "annual_inc_joint": ([None], [90000]),
    "verification_status_joint": ([None], ["Verified"]),
    "delinq_amnt": ([0, 25.5], [-3]),
    "tot_hi_cred_lim": (
        [2000, 5000, 9999.99, *(10000 + 500 * n for n in range(30))],
        [0, -5000],
    ),
    "delinq_2yrs": _COUNT_VALUES,
    "inq_last_6mths": _COUNT_VALUES,
    "mths_since_last_delinq": _COUNT_VALUES,
    "mths_since_last_record": _COUNT_VALUES,
    "pub_rec": _COUNT_VALUES,
    "pub_rec_bankruptcies": _COUNT_VALUES,
}
_EDGE_CASE_NUMBERS = [
    "n/a",
    "13.5%",
    "1e3",
    " 7",
    "+7",
    "7.",
    ".5",
    "1,000",
    "2.345",
    "-0",
    "9" * 17,
]
_SCORECARDS = [
    (
        "standard",
        0,
        100,
        250,
        500,
        650,
        800,
        750,
        1000,
        1500,
        2000,
        2500,
        0.2,
        0.45,
        0.35,
    ),
    (
        "upside down",
        800,
        651,
        499,
        253,
        101,
        -7,
        2500,
        2000,
        1500,
        1000,
        750,
        9.99,
        -0.01,
        0.33,
    ),
]
_NUM_LOANS = 450


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    extract = _sample_with_duplicates(
        rng, [_generate_loan(rng, number) for number in range(_NUM_LOANS)]
    )
    tables = {
        f"raw_{name}": _sample_with_duplicates(
            rng, [_generate_book_row(rng, number) for number in range(_NUM_LOANS)]
        )
        for name in ENTITIES
    }
    exclusion_rows = [
        {
            "member_id": _make_member_id(rng.randrange(_NUM_LOANS + 50)),
            "list_name": rng.choice("aAb"),
        }
        for _ in range(40)
    ]
    return tables | {
        "loan_extract": extract,
        "extract_lines": _generate_extract_lines(rng),
        "repayment_updates": _sample_with_duplicates(
            rng, [_generate_update(rng, number) for number in range(1500)]
        ),
        "credit_updates": _sample_with_duplicates(
            rng, [_generate_credit_report(rng, number) for number in range(600)]
        ),
        "exclusion_lists": [*exclusion_rows, {"member_id": None, "list_name": "b"}],
        "scorecards": [
            dict(zip(INPUT_TABLES["scorecards"].names, scorecard))
            for scorecard in _SCORECARDS
        ],
    }


def _generate_values(rng: Random) -> dict:
    row = {}
    for column, (typical_values, edge_cases) in _VALUES_BY_COLUMN.items():
        blank_values = ["", "  "] if isinstance(edge_cases[0], str) else []
        candidates = rng.choices(
            [typical_values, edge_cases, [None, *blank_values]], [85, 12, 3]
        )[0]
        row[column] = rng.choice(candidates)
    grade = rng.choice("ABCDEFG")
    row |= {"grade": grade, "sub_grade": f"{grade}{rng.randint(1, 5)}"}
    if rng.random() < 0.1:
        edge_case_grade = rng.choice([None, "", "a", " B ", "B1", "A6"])
        row[rng.choice(["grade", "sub_grade"])] = edge_case_grade
    return row


def _make_member_id(number: int) -> str:
    return "hot" if number % 3 == 0 else f"m{number}"


def _maybe_corrupt_key(rng: Random, key: str, *blank_values: str | None) -> str | None:
    return rng.choice([f" {key}", *blank_values]) if rng.random() < 0.05 else key


def _sample_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Sample 95% of the rows in random order and duplicate 5% of the sample."""
    sampled_rows = rng.sample(rows, len(rows) * 19 // 20)
    return rng.sample(sampled_rows, len(sampled_rows) // 20) + sampled_rows


def _generate_loan(rng: Random, number: int) -> dict:
    row = _generate_values(rng) | {
        "id": _maybe_corrupt_key(rng, str(rng.randrange(900)), "", None)
    }
    if number % 3 == 0:
        row |= {
            "id": rng.choice(["pool", None]),
            "emp_title": "n/a",
            "emp_length": None,
        }
        row |= {"home_ownership": "ANY", "annual_inc": 50000, "zip_code": "000xx"}
        row |= {
            "addr_state": "ZZ",
            "grade": "C",
            "sub_grade": "C3",
            "verification_status": None,
        }
        if rng.random() < 0.1:
            row |= {"emp_title": None, "emp_length": "n/a"}
    return row


def _generate_book_row(rng: Random, number: int) -> dict:
    loan_id = _maybe_corrupt_key(
        rng, "pool" if number % 15 == 0 else str(number), "", None
    )
    member_id = _maybe_corrupt_key(
        rng, _make_member_id(number + (rng.random() < 0.05)), " "
    )
    return _generate_values(rng) | {"loan_id": loan_id, "member_id": member_id}


def _generate_timestamps(rng: Random, event_time_column: str) -> dict:
    """Generate timestamps at coarse intervals to produce ties and gaps of exactly 7, 30 and 45 days."""
    day_offset = 15 * rng.randrange(14) + rng.choice([0, 0, 0, 1e-6, 0.99])
    return {
        event_time_column: day(day_offset),
        "received_at": day(day_offset + rng.choice([0, 0, 7, 7.00001, 15, 60])),
    }


def _generate_update(rng: Random, number: int) -> dict:
    loan_id = (
        "1"
        if number % 3 == 0
        else rng.choice([*map(str, range(200)), "pool", "unknown"])
    )
    keys = {"update_id": number, "loan_id": _maybe_corrupt_key(rng, loan_id, "", None)}
    delete_flag = {"is_deleted": rng.random() < 0.1}
    return (
        _generate_values(rng)
        | keys
        | delete_flag
        | _generate_timestamps(rng, "updated_at")
    )


def _generate_credit_report(rng: Random, number: int) -> dict:
    member_id = (
        "m1"
        if number % 3 == 0
        else rng.choice([*map(_make_member_id, range(200)), "unknown"])
    )
    reported_values = _generate_values(rng) | dict.fromkeys(
        rng.sample(CREDIT_COLUMNS, 2)
    )
    keys = {"report_id": number, "member_id": _maybe_corrupt_key(rng, member_id)}
    return reported_values | keys | _generate_timestamps(rng, "reported_at")


def _generate_csv_record(rng: Random, number: int) -> str:
    values = map(_generate_loan(rng, number).get, LOAN_EXTRACT.names)
    fields = [
        "" if value is None else str(value).replace("\n", " ") for value in values
    ]
    corruption = rng.choices(
        ["none", "number", "short", "long", "cut"], [80, 10, 4, 3, 3]
    )[0]
    if corruption == "number":
        fields[rng.choice([1, 2, 4, 20, 37])] = rng.choice(_EDGE_CASE_NUMBERS)
    fields = {"short": fields[:9], "long": [*fields, ""], "cut": fields[:15]}.get(
        corruption, fields
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue() + (',"breaks ""off"", here' if corruption == "cut" else "")


def _generate_extract_lines(rng: Random) -> list[dict]:
    header = ",".join(LOAN_EXTRACT.names)
    records = [_generate_csv_record(rng, number) for number in range(300)]
    files = {
        "a.csv": [header, *records[:200], "", "TOTAL,1,-5.00", "TOTAL,x"],
        "B.csv": [header, *records[200:], " "],
        "balanced.csv": [header, "TOTAL,9,9.00", "7,1,20.50", "TOTAL,1,20.50"],
        "header only.csv": [header],
        "other.csv": [
            'a,"b,c",,d,e',
            "1,3000000000,,1.5,x",
            "-2,1,,99999999999999999999,1",
            "x",
        ],
    }
    numbered_lines = [
        (file_name, *line)
        for file_name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    numbered_lines.append(("headless.csv", 2, _generate_csv_record(rng, 1)))
    rng.shuffle(numbered_lines)
    columns = INPUT_TABLES["extract_lines"].names
    return [
        dict(zip(columns, (line_id, *row)))
        for line_id, row in enumerate(numbered_lines)
    ]
