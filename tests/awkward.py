"""Small edge-case input tables with nulls, NaN, duplicates, ties and invalid values.

All data is synthetic, including the deliberately malformed JSON and HTML.
"""

import datetime as dt
import json
import random
from decimal import Decimal

NAN = float("nan")
TEXTS = [
    "NA",
    "",
    " padded ",
    'a "quote", a comma; more',
    "two\nlines",
    "Łódź 🛫",
    "back\\",
    None,
]
STATIONS = ["NORTH", "NORTH", "SOUTH", "north", "", None]
TAILS = ["N1", "N1", "N1", "N2", "n1", " N1", "", "N9", None]
AIRPORTS = [1, 1, 1, 2, 2, 3, 4, 9, None]

FLIGHT_VALUES = {
    "year": [2019] * 8 + [2020, None],
    "month": [2] * 6 + [12, 13, None],
    "day_of_month": [1] * 4 + [22, 28, 29, 31, 0, None],
    "day_of_week": [1, 5, 6, 7, 9, None],
    "op_unique_carrier": ["NA", "NA", "ZZ", "", None],
    "tail_num": TAILS,
    "op_carrier_fl_num": [1, 1, 2, None],
    "origin_airport_id": AIRPORTS,
    "dest_airport_id": AIRPORTS,
    "crs_dep_time": [*range(500, 2500, 100), 9999, None],
    "crs_arr_time": [30, 1200, 2400, None],
    "dep_time_blk": TEXTS,
    "dep_delay_new": [
        0.0,
        0.5,
        1.0,
        15.0,
        16.0,
        30.0,
        81.0,
        91.0,
        1990.0,
        2001.0,
        -3.0,
        NAN,
        None,
    ],
    "cancelled": [0.0] * 12 + [1.0, 2.0, NAN, None],
    "distance": [0.0, 100.0, 100.5, 733.0, 2475.0, 2476.0, -1.0, NAN, None],
    "distance_group": [1, 2, 11, None],
    "nas_delay": [0.0, NAN, None],
}
AIRCRAFT_VALUES = {
    "tail_num": [*TAILS[:-2], None],
    "manufacture_year": [0, 1987, 1988, 1990, 2017, None, None],
    "number_of_seats": [50.0, 180.5, NAN, None],
}
AIRPORT_VALUES = {
    "origin_airport_id": [1, 2, 3, 4, None],
    "display_airport_name": TEXTS,
    "origin_city_name": TEXTS,
    "name": STATIONS,
}
WEATHER_VALUES = {
    "station": ["S1", "S2", "", None],
    "name": STATIONS,
    "date": [
        "2019-02-01",
        "2019-2-1",
        "2019-02-22",
        "2019-2-28",
        "2019-02-29",
        "2019",
        "",
        None,
    ],
    "prcp": [0.0, 0.0, 0.3, -1.0, NAN, None],
    "snow": [0.0, 0.0, 2.0, NAN, None],
    "tmax": [-4.0, 31.95, 32.0, 71.0, NAN, None],
    "awnd": [3.0, 11.5, None],
}
MONEY = [
    Decimal(text) for text in ("0.00", "0.01", "700.00", "700.00", "9000.10", "-5.00")
]
DAYS = [
    dt.date(1990, 12, 31),
    dt.date(1991, 1, 1),
    dt.date(1992, 2, 29),
    dt.date(1995, 4, 19),
]
LOAN_VALUES = {
    "account_id": [1] * 8 + [*range(2, 20), None],
    "date": [*DAYS, dt.date(2018, 1, 1), None],
    "amount": [*MONEY, None],
    "payments": [*MONEY[:3], None],
    "status": ["A", "a", "B", "C", "d", " A", "X", None],
    "account_district_id": [1, 2, 3, None],
}
DISP_VALUES = {
    "client_id": [*range(1, 36), None],
    "account_id": [1, 1, *range(1, 24), None],
    "type": ["OWNER", "OWNER", "oWner", " OWNER", "USER", None],
    "card_id": [1, 2, 3, None],
    "card_issued": [*DAYS, None],
}
CLIENT_VALUES = {
    "gender": ["F", "M", "f", None],
    "birth_date": [*DAYS, None],
    "district_id": [1, 2, 3, None],
    "a2": ["Alt", "Zell", "Éld", None],
    "a3": TEXTS,
}
EMPLOYMENT_DATES = [
    dt.date(1999, 12, 31),
    dt.date(2000, 1, 1),
    dt.date(2000, 2, 29),
    dt.date(2000, 10, 11),
    dt.date(2000, 10, 12),
    dt.date(2001, 3, 31),
    dt.date(2003, 5, 5),
]
EMPLOYMENT_END_DATES = [*EMPLOYMENT_DATES, dt.date(9999, 1, 1), None]
MALFORMED_BODIES = [
    '[{"YEAR": 2019}, {"YE',
    '{"error": "busy"}',
    "[]",
    "[1]",
    "[{}] x",
    "",
    None,
]
SALARY_TEXTS = [
    "10&nbsp;000 &ndash; 15\xa0000 PLN",
    "5 000 PLN",
    "29 500 PLN",
    "4 000 – 6 001 PLN",
    "0 PLN",
    "9 000 EUR",
    "7 000 - 8 000 PLN",
    "ask us",
]
TITLES = [
    "SENIOR Łowca",
    'Analyst; "BI", <b>mid</b>\nlevel',
    "R&amp;D",
    "NA",
    "#1 \\",
    " ",
]
CITIES = ["Warsaw", "WARSZAWA", "Wroclaw", "Zdalnie", "Łódź", ""]
JOBS = ["data analyst", "data engineer", "data scientist"] * 2 + [
    "inżynier ml",
    "c++_dev",
    "",
]


def _rows(rng, count, column_values, id_column=None):
    rows = [
        {name: rng.choice(choices) for name, choices in column_values.items()}
        for _ in range(count)
    ]
    rows += rng.sample(rows, count // 10)
    return (
        rows
        if id_column is None
        else [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]
    )


def _generate_weather(rng):
    valid_readings = [
        {"name": name, "date": f"2019-12-{day}", "prcp": rng.random()}
        | {"tmax": float(rng.randrange(90)), "awnd": float(rng.randrange(20))}
        for name in ("NORTH", "SOUTH")
        for day in (1, 22, 28, 29)
    ]
    readings = _rows(rng, 80, WEATHER_VALUES) + valid_readings
    return [{"id": row_id, **reading} for row_id, reading in enumerate(readings)]


def _generate_response_body(rng, endpoint):
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_BODIES)
    column_values = {
        "flight": FLIGHT_VALUES,
        "weather": WEATHER_VALUES,
        "aircraft": AIRCRAFT_VALUES,
        "airport": AIRPORT_VALUES,
    }[endpoint]

    def fuzz_value(value):
        if isinstance(value, int) and rng.random() < 0.2:
            return rng.choice(
                [float(value), float(value), value + 0.5, str(value), True, [value]]
            )
        return "NaN" if value is NAN else value

    records = [
        {k.upper(): fuzz_value(v) for k, v in row.items()}
        for row in _rows(rng, 10, column_values)
    ]
    return json.dumps(
        records[0] if endpoint == "airport" else records, indent=rng.choice([None, 1])
    )


def _generate_replies(rng):
    replies = []
    for reply_id in range(1, 121):
        endpoint = rng.choice(["flight", "flight", "weather", "aircraft", "airport"])
        replies.append(
            {
                "reply_id": reply_id,
                "endpoint": endpoint,
                "airport_id": rng.choice([*range(1, 12), None]),
                "request_month": rng.choice(
                    ["2019-02", "2019-02", "2020-03", "2019-2", None]
                ),
                "status": rng.choice([200] * 6 + [204, 204, 500, None]),
                "fetched_at": dt.datetime(
                    2023, 3, 26, rng.randint(1, 3), rng.choice([0, 59])
                ),
                "body": _generate_response_body(rng, endpoint),
            }
        )
    no_flights = {
        "endpoint": "flight",
        "request_month": "2019-02",
        "status": 204,
        "body": "",
    }
    replies.append(replies[0] | no_flights | {"reply_id": 0, "airport_id": 99})
    return replies + rng.choices(replies, k=40)


def build_listing_html(title, salary, city, company="Acme", technology="SQL"):
    return (
        f'<a href="/job?a=1&amp;b=>"><H3 class="big posting-title__position"> {title}\n</H3>'
        f'<span class="posting-title__company">{company}</span><img alt="a > b"><br/>'
        f"<posting-item-tags><span>{salary}</span><posting-item-tag><object><a><span>{technology}"
        f"</span></a></object></posting-item-tag></posting-item-tags>"
        f"<span class='tw-text-ellipsis'>&nbsp;{city}<!----></span></a>"
    )


def _generate_page(rng):
    def make_listing():
        return build_listing_html(
            rng.choice(TITLES), rng.choice(SALARY_TEXTS), rng.choice(CITIES)
        )

    def make_container():
        listings = [
            rng.choice([make_listing(), make_listing(), "<a></a>"])
            for _ in range(rng.randrange(9))
        ]
        return f'<div class="x list-container">{"".join(listings)}<div>{make_listing()}</div></div>'

    fragments = [
        make_container(),
        make_container(),
        f"<script>var row = '{make_container()}';</script>",
        f"<!-- {make_container().replace('<!---->', '')} -->",
        f'<div class="list-container-empty">{make_listing()}</div>',
        "<ul><li>unclosed<li>items</ul></p>",
    ]
    return "".join(rng.sample(fragments, rng.randrange(6))) or None


def _generate_history(rng, key_column, key_values, column_values):
    return [
        {"emp_no": emp_no, **_rows(rng, 1, column_values)[0], key_column: key_value}
        for emp_no in range(1, 31)
        for key_value in rng.sample(key_values, rng.randrange(len(key_values)))
    ]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    run_dates = [dt.date(2023, 5, 19), dt.date(2023, 5, 20), dt.date(2023, 5, 21)]
    page_values = {
        "search_id": [1, 2, 3],
        "run_date": run_dates,
        "job": JOBS,
        "page": range(1, 7),
    }
    salary_values = {
        "salary": [0, 100, 250, 999, None],
        "to_date": EMPLOYMENT_END_DATES,
    }
    dept_emp_values = {
        "dept_name": ["Tools", "Sales", None],
        "gender": ["F", "M", None],
        "from_date": [*EMPLOYMENT_DATES, None],
        "to_date": EMPLOYMENT_END_DATES,
    }
    return {
        "flight": _rows(rng, 1500, FLIGHT_VALUES, "id"),
        "aircraft": _rows(rng, 14, AIRCRAFT_VALUES, "id"),
        "airport_list": [
            *_rows(rng, 10, AIRPORT_VALUES, "id"),
            (20, 1, "First", None, "NORTH"),
            (21, 2, None, "Second", "SOUTH"),
            (22, 3, "Third", "Third", "NORTH"),
        ],
        "airport_weather": _generate_weather(rng),
        "api_replies": _generate_replies(rng),
        "offer_pages": [
            {**page, "html": _generate_page(rng)}
            for page in _rows(rng, 60, page_values, "page_id")
        ],
        "loan": _rows(rng, 150, LOAN_VALUES, "loan_id"),
        "disp": _rows(rng, 45, DISP_VALUES, "disp_id"),
        "bank_client": _rows(rng, 28, CLIENT_VALUES, "client_id"),
        "salaries": _generate_history(
            rng, "from_date", EMPLOYMENT_DATES, salary_values
        ),
        "dept_emp": _generate_history(
            rng, "dept_no", ["d1", "d2", "d3", "d4"], dept_emp_values
        ),
        "actor_analytics": _rows(
            rng, 43, {"actor_payload": [*MONEY, None]}, "actor_id"
        ),
    }
