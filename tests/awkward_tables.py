"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gablemark.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
START_TIME = datetime(2024, 1, 1)
HEADER = "square_feet,bedrooms,bathrooms,age,location,price"
VALID_LINE = "1500,3,2.0,10,Rural,250000"

PRICE_PER_SQFT = {"Downtown": 240, "Suburbs": 175, "Rural": 135}
EDGE_CASE_VALUES = {
    "square_feet": [None, 0, -1, 499, 500, 1500, 2500, 3500, 5000, 5001, 90_000],
    "bedrooms": [None, 0, -2, 10, 11],
    "bathrooms": [None, NAN, INF, 0.0, -0.0, 0.5, 6.0, -3.0],
    "age": [None, NAN, INF, -INF, -2.0, 0.0, 10.0, 10.5, 50.0, 51.0, 200.0],
    "location": [None, "", " Rural", "rural", "Rurál", "郊外", "NA"],
    "price": [None, NAN, INF, -INF, 0.0, -5.0, 50_000.0, 2_000_000.0, 3e7],
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table, rows):
    """Write dicts to one Parquet file using the table's schema. Missing keys become null."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_rows(f"{folder}/{name}.parquet", name, rows)
    return str(folder)


def plain_home(chance):
    location = chance.choice(list(PRICE_PER_SQFT))
    sqft = chance.randint(700, 3600)
    bedrooms = chance.randint(1, 5)
    age = chance.randint(1, 60)
    price = (
        sqft * PRICE_PER_SQFT[location]
        + 3000 * bedrooms
        - 300 * age
        + chance.gauss(40_000, 9000)
    )
    return {
        "square_feet": sqft,
        "bedrooms": bedrooms,
        "bathrooms": 0.75 * bedrooms + chance.choice([0.0, 0.25, 0.5]),
        "age": float(age),
        "location": location,
        "price": round(price, -2),
    }


def odd_home(chance):
    home = plain_home(chance)
    for name, values in EDGE_CASE_VALUES.items():
        if chance.random() < 0.08:
            home[name] = chance.choice(values)
    return home


def _random_timestamp(chance):
    return START_TIME + timedelta(
        days=chance.randrange(150), hours=chance.choice([0, 12, 23])
    )


def homes(n_rows=900, home_factory=odd_home, seed=1):
    """Generate skewed sales: a third are in one district, and many of those duplicate one sale."""
    rng = random.Random(seed)
    repeated_home, rows = plain_home(rng), []
    for home_id in rng.sample(range(-50, 10 * n_rows), n_rows):
        district_id = 1 if rng.random() < 1 / 3 else rng.choice([None, *range(2, 40)])
        home = (
            repeated_home
            if district_id == 1 and rng.random() < 0.4
            else home_factory(rng)
        )
        timestamps = {
            "sold_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
        }
        rows.append(
            {"home_id": home_id, "district_id": district_id, **home, **timestamps}
        )
    return rows


def _degenerate_homes():
    """Generate degenerate groups: a single sale, constant size, constant price and no price."""
    base = {**plain_home(random.Random(0)), "received_at": START_TIME}
    variants = [
        {"district_id": 50, "location": "Lone"},
        *(
            {"district_id": 51, "location": "OneSize", "price": 1e5 * n}
            for n in (1, 2, 3)
        ),
        *(
            {"district_id": 52, "location": "OnePrice", "square_feet": 900 * n}
            for n in (1, 2, 3)
        ),
        {"district_id": 53, "location": "NoPrice", "price": None},
    ]
    return [
        {**base, **variant, "home_id": 10**12 + n} for n, variant in enumerate(variants)
    ]


def listings(n_rows=700, seed=2):
    """Generate revisions with skew (a third in one listing), tied timestamps and duplicates."""
    rng = random.Random(seed)
    remarks = [None, "", " padded ", 'two\nlines, "quoted"', "long " * 900]
    rows = [
        {
            "revision_id": revision_id,
            "listing_id": 1 if rng.random() < 1 / 3 else rng.randrange(2, 300),
            "feed": (feed := rng.choice(["tidy", "messy", "Messy", ""])),
            **(plain_home(rng) if feed == "tidy" else odd_home(rng)),
            "remarks": rng.choice(remarks),
            "withdrawn": rng.random() < 0.15,
            "updated_at": START_TIME + timedelta(days=20 * rng.randrange(6)),
            "received_at": _random_timestamp(rng),
        }
        for revision_id in range(n_rows)
    ]
    rows.append(
        {**rows[0], "revision_id": -1, "feed": "lonely", "age": NAN, "price": None}
    )
    rows += rng.choices(rows, k=n_rows // 10)
    rng.shuffle(rows)
    return rows


def valuations(home_ids, n_rows=800, seed=3):
    rng = random.Random(seed)
    rows = []
    for valuation_id in range(n_rows):
        home = odd_home(rng)
        actual = rng.choice([home["price"]] * 20 + [250_000.0, 900_000.0, 900_001.0])
        error = rng.choice(
            [rng.gauss(0, 30_000)] * 8 + [40_000, -40_000, 150_000, NAN, INF]
        )
        rows.append(
            {
                "valuation_id": valuation_id,
                "home_id": rng.choice(
                    [home_ids[0], rng.choice(home_ids), valuation_id]
                ),
                "model_name": rng.choice(["busy", "busy", "Busy", "é"]),
                "location": home["location"],
                "actual": actual,
                "predicted": (
                    None if valuation_id % 97 == 0 else (actual or 0.0) + error
                ),
                "valued_at": _random_timestamp(rng),
                "received_at": _random_timestamp(rng),
            }
        )
    overrides = {
        "valuation_id": -1,
        "model_name": "once",
        "actual": 0.0,
        "predicted": 9e4,
    }
    return [*rows, {**rows[1], **overrides}]


LINES_BY_FILE = {
    1: [
        HEADER,
        *[VALID_LINE] * 19,
        "500,1,0.5,NA,Suburbs,50000",
        "",
        'bro"ken',
        VALID_LINE + ",x",
    ],
    2: [HEADER],
    3: [
        '"price","location",age,bathrooms,bedrooms,square_feet',
        '"2000000","Rural",0,6,10,"5000"',
    ],
    4: [HEADER + ",notes,price", VALID_LINE + ',"a, ""b""",word', VALID_LINE + ',""'],
    5: [HEADER.replace(",", ";"), VALID_LINE.replace(",", ";")],
    6: ["", VALID_LINE],
    7: ['"square_feet,bedrooms', VALID_LINE],
    8: [None, VALID_LINE],
    9: [
        HEADER,
        HEADER,
        "1500.0,+3,2.,.5,rural,1e5",
        " 1500,3 ,two,-1,Rural ,2000000.01",
        '99999999999999999999,-0,"NaN","NA","",49999',
        "1500,3",
        ",,,,,",
        '""',
        '1500,3,2,10,"Old Quarter, East","$250,000"',
        '1500,3,2,10,"Rural"x,250000',
        "１５００,3,0,10,Rural,250000\r",
    ],
    10: [HEADER.removesuffix(",price"), "1500.5,2.5,1,4,Downtown", "900,2,0,4,Rural"],
    11: [HEADER + ",,NA, age", VALID_LINE + ",a,b,c"],
    12: [HEADER + ",notes", VALID_LINE + ',"' + 'long, ""text"" ' * 4000 + '"'],
}


def home_file_lines(lines_by_file=None):
    """Build one row per file line. ``None`` entries represent missing lines."""
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "line_text": text,
            "file_name": "a",
            "received_at": START_TIME,
        }
        for file_id, lines in (lines_by_file or LINES_BY_FILE).items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def price_requests():
    home = {
        "square_feet": 1500,
        "bedrooms": 3,
        "bathrooms": 2.0,
        "age": 10,
        "location": "Rural",
    }
    valid = json.dumps(home)
    edge_values = [
        None,
        "1500",
        "NaN",
        "",
        True,
        [1],
        {"a": 1},
        0,
        -3,
        1.5,
        10**30,
        "Downtown",
    ]
    payloads = [
        valid,
        json.dumps(home, indent=2),
        f" \t{valid}\r\n",
        json.dumps({**home, "extra": {"age": None}, "Age": "old", "_end_of_text": "1"}),
        json.dumps({"home": home}),
        valid.replace("1500", "1.5e3"),
        valid.replace("1500", "1e999"),
        valid.replace("Rural", "\\u0052ural"),
        valid.replace('"age"', '"AGE"'),
        *(json.dumps({**home, key: value}) for key in home for value in edge_values),
        *(
            None,
            "",
            " ",
            "{}",
            "[]",
            "null",
            "7",
            '"text"',
            "price please",
            valid[:-1],
            valid[:20],
        ),
        *(
            f"[{valid}]",
            valid + "x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]",
            valid + ",",
        ),
        *(
            valid.replace("1500", sqft)
            for sqft in ("NaN", "Infinity", "01500", "+1500", "1500.")
        ),
        valid.replace('"', "'"),
        valid.replace("}", ",}"),
        valid.replace("Rural", "Ru\nral"),
        valid.replace("{", "{/* note */"),
        valid.replace("}", ', "extra": [1,]}'),
    ]
    rows = [
        {"request_id": n, "payload": p, "received_at": START_TIME}
        for n, p in enumerate(payloads)
    ]
    return rows + rows[::7]


def saved_models(n_models=4):
    """Generate saved models, with the two most recent tied on ``saved_at``."""
    rng = random.Random(4)
    names = [
        field.split()[0]
        for field in SCHEMAS["saved_models"].split(", ")
        if "w_" in field
    ]
    weights = [180, 2500, 4000, -350, 5, 2500, -600, 12_000, -220_000, -130_000]
    return [
        {
            "model_id": model_id,
            "model_name": "ridge",
            "saved_at": START_TIME + timedelta(days=9 if model_id in (1, 2) else 1),
            "intercept": rng.uniform(1.2e5, 1.5e5),
            **{
                name: w * rng.uniform(0.9, 1.1)
                for name, w in zip(names, weights, strict=True)
            },
        }
        for model_id in range(n_models)
    ]


def districts():
    """Generate districts with duplicate and null names, omitting some that sales reference."""
    rng = random.Random(5)
    return [
        {
            "district_id": district_id,
            "district_name": rng.choice([None, "Ashby", "Ashby", "Östra"]),
            "location": rng.choice([*PRICE_PER_SQFT, *PRICE_PER_SQFT, None, "rural"]),
        }
        for district_id in [*range(1, 35), 50, 51, 52, 53, 99]
    ]


def build_tables():
    sales = homes() + _degenerate_homes()
    return {
        "homes": sales,
        "listings": listings(),
        "valuations": valuations([home["home_id"] for home in sales]),
        "home_file_lines": home_file_lines(),
        "price_requests": price_requests(),
        "saved_models": saved_models(),
        "districts": districts(),
    }
