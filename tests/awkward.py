"""Small synthetic input tables covering malformed data and edge cases."""

import math
import random
import re
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendmap import schemas
from spendmap.session import as_struct

TABLE_SCHEMAS = {
    "purchases": schemas.PURCHASES,
    "purchase_lines": schemas.FEED,
    "networks": schemas.NETWORKS,
    "network_lines": schemas.NUMBERED_LINES,
    "network_releases": schemas.NETWORK_RELEASES,
    "countries": schemas.COUNTRIES,
    "country_lines": schemas.NUMBERED_LINES,
    "landed_lines": schemas.LANDED_LINES,
}

GATEWAY_IP = "10.1.2.3"
START_TIME = datetime(2017, 9, 30, 22)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " pen ",
    "PEN",
    "\\N",
    "null",
    '12"',
    '""',
    "a\\b",
    "#1",
    "茶",
    "🌿",
    "ｘ",
    "é",
]
EDGE_CASE_TEXTS += [
    "é",
    "tab\tbed",
    "issue 2018-01-01",
    "x" * 40_000,
    "a b",
    "one, two",
]
EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.001,
    0.125,
    1.005,
    2.675,
    -7.5,
]
EDGE_CASE_PRICES += [1e-9, 123456789012.345, 4e15, 1e16, 1e22]
EDGE_CASE_PRICE_STRINGS = [
    "",
    "NaN",
    "Infinity",
    "$5.00",
    "1e999",
    " 5 ",
    "+.5",
    "5.",
    "1e2",
    "1.2.3",
]
EDGE_CASE_PRICE_STRINGS += ["5d", "0x10", "\t5", "５", "-0.005", "1e16", "1_0"]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2017-09-31 10:00:00",
    "2017-10-01 24:00:00",
    "2017-10-01T10:00:00",
    "2017-10-01",
]
EDGE_CASE_TIMESTAMPS += [
    "2017-10-01 10:00:60",
    " 2017-10-01 10:00:00",
    "2017-10-01 10:00:00.5",
]
EDGE_CASE_TIMESTAMPS += [
    "2017-1-1 1:1:1",
    "2017-03-12 02:30:00",
    "2017-11-05 01:30:00",
    "1969-12-31 23:59:59",
]
EDGE_CASE_TIMESTAMPS += [
    "0000-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
]
EDGE_CASE_DATES = [
    None,
    "",
    "_x",
    "2017-09-31",
    "0000-01-01",
    "2017-10-1",
    "a/b=c",
    "1970-01-01",
]
IP_ADDRESSES = ["1.0.0.0", "1.0.0.5", "1.0.0.255", "1.0.1.0", "001.000.000.005"]
IP_ADDRESSES += [
    "10.0.0.0",
    "10.1.0.0",
    "10.1.2.0",
    "10.1.2.8",
    "10.1.2.9",
    "10.1.2.10",
]
IP_ADDRESSES += ["10.1.2.127", "10.1.2.255", "10.9.9.9"]
IP_ADDRESSES += [
    "10.255.255.255",
    "192.0.2.4",
    "192.0.2.5",
    "192.0.2.7",
    "200.0.0.1",
    "201.0.0.1",
]
IP_ADDRESSES += [
    "202.0.0.1",
    "203.0.0.1",
    "255.255.255.255",
    "0.0.0.0",
    "00.0.0.0",
    "9.9.9.9",
]
EDGE_CASE_IP_ADDRESSES = [
    "",
    "1.2",
    "1.2.3.4.5",
    "256.0.0.1",
    "::1",
    " 1.0.0.5",
    "1.0.0.5:80",
    "１.0.0.5",
]

NETWORKS = [
    ("0.0.0.0/30", 3, None, None, 0, 0),
    ("1.0.0.0/24", 1, None, None, 0, 0),
    ("1.0.0.0/24", 1, None, None, 0, 0),
    ("1.0.1.0/024", None, 1, None, 0, 1),
    ("10.1.2.3/8", 2, None, None, 0, 0),
    ("10.1.0.0/16", None, None, None, 1, 0),
    ("10.1.2.0/24", 4, 99, None, 0, 1),
    ("10.1.2.0/24", 3, None, None, 1, None),
    ("10.1.2.0/25", None, None, 5, 0, 0),
    ("10.1.2.8/31", 6, None, None, 2, 0),
    ("10.1.2.10/32", 1, None, None, 0, 0),
    ("192.0.2.4/30", 7, None, None, 0, 0),
    ("200.0.0.0/8", 99, None, None, 0, 0),
    ("201.0.0.0/8", None, None, None, None, None),
    ("202.0.0.0/8", 0, None, None, 0, 0),
    ("203.0.0.0/8", -5, None, None, 0, 0),
    ("224.0.0.0/3", 8, None, None, 0, 0),
    ("1.0.0.0/33", 1, None, None, 0, 0),
    ("300.0.0.0/8", 1, None, None, 0, 0),
    (" 9.0.0.0/8", 1, None, None, 0, 0),
    ("9.0.0.0/8\n", 1, None, None, 0, 0),
    ("2001:db8::/48", 1, None, None, 0, 0),
    ("", 1, None, None, 0, 0),
    (None, 1, None, None, 0, 0),
    (None, None, None, None, None, None),
]
COUNTRY_NAMES = {
    1: "Alba",
    2: 'The "Free", Isles',
    3: "alba",
    4: "Alba",
    5: None,
    6: "",
    7: "Ünal",
}
COUNTRY_NAMES |= {8: " Padded ", -5: "\\N"}

NETWORK_HEADER = "network,geoname_id,registered,represented,proxy,satellite"
NETWORK_LINES = [
    NETWORK_HEADER,
    "1.0.0.0/24,1,1,,0,0",
    "1.0.0.0/24,1,1,,0,0",
    "\t10.0.0.0/8,2,,,0,0,,  ",
    '"10.1.2.0/24", +3 ,"",,"0",0,extra',
    "10.1.2.0/24,4,,,0,0",
    "10.1.2.8/31,4,,,0,0",
    "192.0.2.4/30,n/a,1.5,9223372036854775808,2147483648,-1",
    "200.0.0.0/8,,,,0,0",
    "201.0.0.0/8,1,,,0,",
    "202.0.0.0/8,1",
    "",
    "   ",
    ",,,,,",
    "#9.0.0.0/8,1,,,0,0",
    NETWORK_HEADER,
    "\ufeff" + NETWORK_HEADER,
]
COUNTRY_HEADER = (
    "geoname_id,locale_code,continent_code,continent_name,iso_code,country_name"
)
COUNTRY_LINES = [
    "\ufeff" + COUNTRY_HEADER,
    "1,en,EU,Europe,AL,Alba",
    '2,en,EU,Europe,FI,"The ""Free"", Isles"',
    '2,en,EU,Europe,FI,"Free Isles"',
    "4,en,NA,North\\,NA, Zed ",
    "4,en,NA,null,NA,Abe",
    "n/a,en,EU,Europe,UN,Ünal",
    ",en,EU,Europe,NO,Nowhere",
    "5,en,EU,Europe,,",
    "6,en,EU",
    "",
    COUNTRY_HEADER,
    "\ufeff" + COUNTRY_HEADER,
]


def tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    rows_by_table = {
        "purchases": _generate_purchases(rng),
        "purchase_lines": _generate_feed(rng),
        "networks": NETWORKS,
        "network_lines": _add_line_numbers(NETWORK_LINES, rng),
        "network_releases": _generate_releases(rng),
        "countries": [
            (geo_id, "en", None, None if geo_id % 3 else "Europe", None, name)
            for geo_id, name in COUNTRY_NAMES.items()
        ],
        "country_lines": _add_line_numbers(COUNTRY_LINES, rng),
    }
    return rows_by_table | {
        "landed_lines": _inject_landing_errors(rows_by_table["purchase_lines"], rng)
    }


def write_tables(output_dir, rows_by_table):
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(as_struct(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def _maybe_inject_edge_case(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _generate_ip_address(rng):
    return (
        GATEWAY_IP
        if rng.random() < 0.4
        else _maybe_inject_edge_case(
            rng, rng.choice(IP_ADDRESSES), EDGE_CASE_IP_ADDRESSES
        )
    )


def _generate_purchases(rng):
    rows = []
    for _ in range(1500):
        event_time = START_TIME + timedelta(
            minutes=15 * rng.randrange(300), seconds=rng.randrange(2)
        )
        row = (
            _maybe_inject_edge_case(
                rng,
                f"item {int(rng.expovariate(0.3))}",
                [None, "two\r\nlines", *EDGE_CASE_TEXTS],
            ),
            _maybe_inject_edge_case(
                rng, rng.randrange(900, 1100) / 100, EDGE_CASE_PRICES
            ),
            _maybe_inject_edge_case(
                rng, str(event_time), [None, *EDGE_CASE_TIMESTAMPS]
            ),
            _maybe_inject_edge_case(
                rng, rng.choice(["toys", "toys", "bath"]), [None, *EDGE_CASE_TEXTS]
            ),
            _maybe_inject_edge_case(
                rng, _generate_ip_address(rng), [None, GATEWAY_IP, GATEWAY_IP]
            ),
            _maybe_inject_edge_case(rng, str(event_time.date()), EDGE_CASE_DATES),
        )
        rows += [row] * _maybe_inject_edge_case(rng, 1, [2, 3])
    return rows + [(None,) * 6] * 2


def _generate_feed(rng):
    """Generate feed lines with arrival gaps and delays at and around the streaming thresholds."""
    arrival_gaps = [0, 0, 0.001, 5, 5, 15, 15, 30, 60, 60.001, 600, 1800]
    delays = [-3601, -3600, 1800, 5400, 86_399, 86_400, 86_401, 300_000]
    arrival_time, rows = START_TIME, []
    for line_no in rng.sample(range(-100, 5000), 1500):
        arrival_time += timedelta(seconds=rng.choice(arrival_gaps))
        if rng.random() < 0.3:
            arrival_time = arrival_time.replace(microsecond=0) + timedelta(seconds=1)
        event_time = arrival_time.replace(microsecond=0) - timedelta(
            seconds=_maybe_inject_edge_case(rng, 0, delays)
        )
        fields = [
            _maybe_inject_edge_case(
                rng, f"item {int(rng.expovariate(0.2))}", [*EDGE_CASE_TEXTS, "a\rb"]
            ),
            _maybe_inject_edge_case(
                rng, f"{rng.randrange(2000) / 100}", EDGE_CASE_PRICE_STRINGS
            ),
            _maybe_inject_edge_case(rng, str(event_time), EDGE_CASE_TIMESTAMPS),
            _maybe_inject_edge_case(rng, rng.choice(["toys", "bath"]), EDGE_CASE_TEXTS),
            _generate_ip_address(rng),
            "extra",
        ]
        text = ",".join(fields[: _maybe_inject_edge_case(rng, 5, range(7))])
        if rows and rng.random() < 0.2:
            text = rng.choice(rows[-3:])[2]
        rows.append((line_no, arrival_time, text))
    rng.shuffle(rows)
    return rows


def _inject_landing_errors(feed, rng):
    """Drop, duplicate or assign the wrong partition date to some lines, leaving one day intact."""
    rows = []
    for _, _, text in feed:
        day = next(iter(re.findall("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)), None)
        faulty_rows = [
            (_maybe_inject_edge_case(rng, day, EDGE_CASE_DATES), text)
        ] * _maybe_inject_edge_case(rng, 1, [0, 2, 3])
        rows += [(day, text)] if day == "2017-10-02" else faulty_rows
    return rows


def _generate_releases(rng):
    non_null_networks = [row for row in NETWORKS if row[0] is not None]
    return [
        (
            date(2017, 10, day),
            network,
            _maybe_inject_edge_case(rng, geo_id, [None, 1, 2]),
            *rest,
        )
        for day in (1, 2, 4, 20)
        for network, geo_id, *rest in non_null_networks
        if rng.random() < 0.8
    ]


def _add_line_numbers(lines, rng):
    rows = [(10 + 3 * i, text) for i, text in enumerate(lines)]
    rng.shuffle(rows)
    return rows
