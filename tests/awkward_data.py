"""Generate small raw tables with a high proportion of edge cases, ties and skewed keys.

All people, companies, addresses and corrupted text are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tallyhouse.hospital.deliveries import DELIVERY_HEADER
from tallyhouse.sources import schemas

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
MISSING = [None, ""]
EDGE_CASE_NUMBERS = [
    *MISSING,
    " ",
    " 7 ",
    "+3",
    "-2",
    "0",
    "007",
    "1e3",
    "2\n",
    "\t4",
    "５",
    "two",
    "1,5",
]
EDGE_CASE_AMOUNTS = [
    *EDGE_CASE_NUMBERS,
    "1.005",
    "-1.005",
    "2.",
    ".5",
    "$4",
    "9999999999.99",
    "9999999999.995",
]
EDGE_CASE_DATES = [
    *MISSING,
    " ",
    "1999-02-29",
    "2024-1-05",
    " 2024-01-05",
    "0000-01-01",
    "1500-03-01",
]
EDGE_CASE_TIMES = [
    *MISSING,
    "2018-11-04T00:30Z",
    "2018-11-03T23:45:00",
    "2021-02-30T10:00Z",
    "2021-03-01T24:00:00Z",
    "2021-03-01T23:59:60Z",
    "2021-03-01T10:00:00+01:00",
    "2021-03-01 10:00:00",
    "1969-12-31T23:59:59Z",
]
EDGE_CASE_ORDER_DATES = [
    *MISSING,
    "Order Date",
    "3/7/19 9:05",
    "13/45/19 09:05",
    "02/29/19 10:00",
    "05/05/19 24:00",
    "05/05/19 10:00\n",
    "05/05/１９ 10:00",
    "01/28/19 14:15",
    "12/31/69 23:59",
    "01/01/70 00:00",
    "01/01/20 00:00",
    "12/31/20 23:59",
    "11/04/18 00:30",
]
PRODUCTS = [
    "USB Cable",
    "Long Cable",
    "AA Batteries (8-pack)",
    "Monitor Stand",
    "Wide TV",
    "Lamp",
]
LONG_NAME = "x" * 1200 + " Dryer"
EDGE_CASE_PRODUCTS = [
    *MISSING,
    "usb cable",
    "iPhone",
    "Laptop ",
    "Phone batteries",
    LONG_NAME,
]
ADDRESSES = ["1 Depot Rd, Aston, XX 1"] * 3 + [
    "2 A St, Brill, XX 2",
    "3 B St, Brill, YY 3",
]
EDGE_CASE_ADDRESSES = [
    *MISSING,
    " nocomma ",
    "4 C St,,XX",
    "5 D St, aston",
    f"6,{NO_BREAK_SPACE}Aston",
]
EDGE_CASE_COMPANIES = [*MISSING, "cafe ltd", "Cafe\N{COMBINING ACUTE ACCENT} Ltd", " "]
SKILLS = ["SQL", "Charts", "Scripting", "Statistics", "Q++", "Naïve Models"]
EDGE_CASE_SKILLS = [
    "",
    " SQL ",
    "sql",
    "A,B",
    'say "hi"',
    "back\\slash",
    "tab\t",
    "y" * 300,
    "end,",
]
SALARIES = ["Â£30k - Â£40k", "â‚¬40,000 - â‚¬55,000", "$40K - $55k", "€35k", "£30k-£41"]
EDGE_CASE_SALARIES = [
    *MISSING,
    "Competitive",
    "$40k - £50k",
    "$40k - ",
    "$40k – $50k",
    f"$40kÂ{NO_BREAK_SPACE}- $50k",
    "$20/hr",
    "$999999999k",
    "$1234567890",
    "$1 - $2 - $3",
    "âÂ‚¬5",
]
N_PATIENTS, N_VISITS = 60, 300


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_value, edge_cases):
        """Return `typical_value` with 75% probability, otherwise a random edge case."""
        return typical_value if self.random() < 0.75 else self.choice(edge_cases)

    def amount(self):
        return self.mostly(
            self.choice(["0.00", "10", "99.95", "250.5"]), EDGE_CASE_AMOUNTS
        )

    def patient(self):
        valid_id = f"p{self.choice([0, self.randrange(N_PATIENTS)])}"
        return self.mostly(
            valid_id, [valid_id, valid_id, valid_id, *MISSING, "P1", "unknown"]
        )

    def times(self):
        start = datetime(2021, 8, 1) + timedelta(
            self.randrange(300), hours=self.choice([0, 23])
        )
        stop = start + timedelta(minutes=self.choice([-61, -59, 59, 60, 2160]))
        return [
            self.mostly(f"{ts.isoformat()}Z", EDGE_CASE_TIMES) for ts in (start, stop)
        ]

    def with_copies(self, rows):
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 3)
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def _make_sales(pick):
    order_lines = []
    for _ in range(500):
        order_ts = datetime(2019, 1, 1) + timedelta(
            hours=pick.randrange(365 * 24), minutes=59
        )
        order_lines.append(
            (
                pick.mostly(
                    str(pick.choice([1, pick.randrange(90)])),
                    [*EDGE_CASE_NUMBERS, "9" * 19],
                ),
                pick.mostly(pick.choice(PRODUCTS), EDGE_CASE_PRODUCTS),
                pick.mostly(
                    pick.choice("123"), [*EDGE_CASE_NUMBERS, "2147483647", "2147483648"]
                ),
                pick.amount(),
                pick.mostly(f"{order_ts:%m/%d/%y %H:%M}", EDGE_CASE_ORDER_DATES),
                pick.mostly(pick.choice(ADDRESSES), EDGE_CASE_ADDRESSES),
            )
        )
    order_lines += [(None,) * 6, ("",) * 6, (None, "") * 3, (" ", *[None] * 5)]
    return [
        (*line, f"2019-0{pick.randint(1, 4)}") for line in pick.with_copies(order_lines)
    ]


def _make_visit(pick, visit_index):
    return (
        f"e{visit_index}",
        *pick.times(),
        pick.patient(),
        pick.mostly("o1", ["o2", "o3", None, "unknown"]),
        pick.mostly("y1", ["y2", "y3", "", "Y1"]),
        pick.mostly(
            pick.choice(["emergency", "wellness"]), [*MISSING, "Wellness", "wellness "]
        ),
        "007",
        pick.choice(["Review, with advice", 'Short "walk-in"', " padded ", None]),
        pick.amount(),
        pick.amount(),
        pick.amount(),
        None,
        pick.choice(MISSING),
    )


def _make_encounters(pick):
    visits = [_make_visit(pick, index) for index in range(N_VISITS)]
    visits[0] = (*visits[0][:3], "p0", "o1", "y1", *visits[0][6:])
    return pick.with_copies(visits)


def _make_procedures(pick):
    def make_encounter_id():
        return pick.mostly(
            f"e{pick.randrange(N_VISITS)}", [*MISSING, "e0", "e1", "e1", "E2"]
        )

    return pick.with_copies(
        [
            (
                *pick.times(),
                pick.patient(),
                make_encounter_id(),
                "1",
                "Scan",
                pick.amount(),
            )
            for _ in range(300)
        ]
    )


def _make_patients(pick):
    return [
        {
            "id": f"p{index}",
            "birth_date": pick.mostly("1980-02-29", EDGE_CASE_DATES),
            "death_date": pick.mostly("", ["2022-03-04", *EDGE_CASE_DATES]),
            "first_name": pick.mostly(
                "Ana12", [*MISSING, " aNA3 ", "Éva", "éva", "42", "Ana１"]
            ),
            "last_name": pick.mostly(
                f"Lee{chr(97 + pick.randrange(25))}7", [*MISSING, "LEEA"]
            ),
            "address": pick.mostly(
                f"{pick.randrange(25)} A St", [*MISSING, " ", " 1 a st"]
            ),
            "gender": pick.choice(["F", "M", None]),
        }
        for index in range(N_PATIENTS)
    ]


def _make_organizations(_):
    return [("o1", "NORTH"), ("o2", "NORTH"), ("o3", None), ("o4", "UNUSED")]


def _make_payers(_):
    return [("y1", "Fund"), ("y2", None), ("y3", "SELF_PAY")]


def _files(pick):
    header = ",".join(DELIVERY_HEADER)

    def format_csv_field(value):
        text = value or ""
        should_quote = "," in text or '"' in text or pick.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def make_csv_line():
        valid_line = ",".join(
            map(format_csv_field, _make_visit(pick, N_VISITS - 15 + pick.randrange(30)))
        )
        line_without_id = valid_line[valid_line.index(",") :]
        malformed_lines = [valid_line + ",x", valid_line[:30], '"' + valid_line]
        return pick.mostly(
            valid_line, ["", header.lower(), *malformed_lines, line_without_id]
        )

    def make_csv_content():
        edge_case_headers = [
            BYTE_ORDER_MARK + header,
            "ï»¿" + header.upper(),
            header[::-1],
            " " + header,
        ]
        line_ending = pick.choice(["\n", "\r\n"])
        lines = [
            pick.mostly(header, edge_case_headers),
            *(make_csv_line() for _ in range(pick.randrange(9))),
        ]
        return line_ending.join(lines) + pick.choice([line_ending, "", "\r"])

    file_contents = [
        *MISSING,
        BYTE_ORDER_MARK,
        header,
        *(make_csv_content() for _ in range(40)),
    ]
    return [
        (index, f"visits_{index}.csv", datetime(2024, 1, pick.randint(1, 5)), content)
        for index, content in enumerate(file_contents)
    ]


def _make_postings(pick):
    def make_posting():
        skills = [
            pick.mostly(pick.choice(SKILLS), EDGE_CASE_SKILLS)
            for _ in range(pick.randrange(7))
        ]
        date_posted = datetime(2024, 1, 1) + timedelta(pick.randrange(366))
        return (
            pick.mostly(
                "Online Data Analyst",
                [*MISSING, "ONLINE data analyst", "Risk Analyst "],
            ),
            pick.mostly("Café Ltd", EDGE_CASE_COMPANIES),
            pick.mostly(
                pick.choice(["Aston", "Brill"]), [*MISSING, " ASTON", "As ton"]
            ),
            pick.mostly(pick.choice(["Senior", "Lead"]), [*MISSING, "senior"]),
            pick.mostly(pick.choice(SALARIES), EDGE_CASE_SALARIES),
            pick.mostly(
                ", ".join(skills), [*MISSING, ", ".join(SKILLS + EDGE_CASE_SKILLS)]
            ),
            pick.mostly(
                pick.choice(["Yes", "No"]), [*MISSING, "yes", "NO", "No ", "Hybrid"]
            ),
            pick.choice(["Yes", "No", None]),
            pick.mostly(
                str(pick.randrange(200)), [*EDGE_CASE_NUMBERS, "Over 200", "2147483647"]
            ),
            pick.mostly(f"{date_posted:%Y-%m-%d}", EDGE_CASE_DATES),
        )

    return pick.with_copies([make_posting() for _ in range(300)] + [(None,) * 10])


_TABLE_FACTORIES = {
    schemas.SALES_EXTRACTS.name: _make_sales,
    schemas.ENCOUNTERS.name: _make_encounters,
    schemas.PROCEDURES.name: _make_procedures,
    schemas.PATIENTS.name: _make_patients,
    schemas.ORGANIZATIONS.name: _make_organizations,
    schemas.PAYERS.name: _make_payers,
    schemas.ENCOUNTER_FILES.name: _files,
    schemas.JOB_POSTINGS.name: _make_postings,
}


def rows_of(table, seed=0):
    """Generate the rows of a raw table, deterministically for a given seed."""
    return _TABLE_FACTORIES[table.name](_RandomDataGenerator(f"{table.name} {seed}"))
