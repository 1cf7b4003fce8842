"""A small synthetic city dataset covering the edge cases that the schemas allow.

Malformed values are deliberate. The data is skewed: location, date and report number each have a hot key
covering a third of the reports. Coordinates include the poles and the antimeridian, and times fall on
exact boundaries and in the hour skipped by daylight saving.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from blotter.sources import schemas
from tests.support import make_station

EDGE_CASE_DATES = [
    None,
    "",
    "UNKNOWN",
    "02/30/2015",
    "02/29/2016",
    "02/29/2015",
    "1/5/2015 12:00:00 AM",
    "2015-01-05T00:00:00",
    "25/12/2015",
    "+1/01/2015",
    "-1/01/-201",
    " 1/01/ 15 ",
    "01/1 /2015",
    "01/01/0000",
    "10/10/1582",
    "12/31/9999",
    "03/09/2025",
    "01/01/20159",
    "03",
    "٠١/٠١/٢٠١٥",
]
EDGE_CASE_TIMES = [
    None,
    "",
    " ",
    "5",
    "75",
    "830",
    " 0830 ",
    "0459",
    "0500",
    "1159",
    "1659",
    "1700",
    "2059",
    "2100",
    "2359",
    "2400",
    "1275",
    "08:30",
    "+830",
    "-5",
    "00830",
    "830\n",
    "830.0",
    "99999999999",
    "0230",
]
EDGE_CASE_AREAS = [
    None,
    "",
    "N/A",
    " 1",
    "2 ",
    "+1",
    "-1",
    "1.0",
    "1\n",
    "000000003",
    "0000000003",
    "99",
    "0",
]
EDGE_CASE_WEAPONS = [None, "", "NONE", "1", "102.0", " 102", "0102", "400"]
EDGE_CASE_PREMISES = [
    None,
    "",
    " ",
    "street",
    "STREET ",
    "SIDE STREET",
    "café",
    'SO-CALLED "CLUB", UPSTAIRS',
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " \t",
    "1  main\tst ",
    "1 MAIN\nST",
    "1 Main St",
    "2 ÖSTRA Väg",
    "2 östra väg",
    "3 A\\B",
]
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-0.0, -118.3),
    (0.0, -118.3),
    (34.0, 0.0),
    (None, None),
    (None, -118.3),
    (34.0, None),
    (None, 0.0),
    (-118.3, 34.0),
    (34.0, 118.3),
    (math.nan, -118.3),
    (34.0, math.inf),
    (33.7, -118.7),
    (34.4, -118.1),
    (10.0, 179.9996),
    (10.0003, -179.9997),
    (10.0, 180.0),
    (89.9996, 5.0),
    (89.9997, -170.0),
]
EDGE_CASE_ZIPS = [
    None,
    "1046",
    "ZIP 10463",
    "10463-1084",
    "01234;10120",
    "104631",
    " 10463",
]
EDGE_CASE_INCOMES = [
    None,
    "N/A",
    "",
    "$",
    "41321",
    "$1,000,000,000",
    "-5",
    "$0",
    " 50000",
]

# A ladder graph of districts, a path via a district with no reports, two disconnected pairs, and redundant or invalid edges.
BORDERS = [(f"{n:04d}", f"{n + step:04d}") for n in range(15) for step in (1, 2)]
BORDERS += [("0000", "0099"), ("0099", "0017"), ("0018", "0019"), ("0097", "0098")]
BORDERS += [("0001", "0000"), ("7", "7"), ("", None)]

HOTSPOT_POINT = (34.0016, -118.3003)
FEED_START = datetime(2025, 3, 2, 2, 30)


def generate_tables(seed=7):
    rng = random.Random(seed)
    points = [
        (round(rng.gauss(34.0, 0.006), 4), round(rng.gauss(-118.3, 0.006), 4))
        for _ in range(150)
    ]
    points += [
        (round(rng.uniform(33.8, 34.3), 4), round(rng.uniform(-118.6, -118.2), 4))
        for _ in range(40)
    ]
    past, recent = (
        [_generate_report(rng, points) for _ in range(size)] for size in (800, 400)
    )
    stations = [
        make_station(4, "1", "NORTH", 34.011, -118.304),
        make_station(2, "01", "NORTH, ANNEX", 34.011, -118.304),
        make_station(3, " 2", "SOUTH", 33.983, -118.297),
        make_station(9, "3", None, 34.153, -118.452),
        make_station(7, None, "SOUTH", 33.902, -118.251),
        make_station(8, "30", "north", 34.397, -118.693),
    ]
    return dict(
        crimes_past=past + rng.sample(past, 30),
        crimes_recent=recent + rng.sample(recent, 20) + rng.sample(past, 20),
        crime_updates=_generate_change_feed(rng, points),
        police_stations=stations,
        geocodes=[
            dict(
                lat=lat,
                lon=lon,
                zip_code=_maybe_edge_case(
                    rng, f"{rng.randrange(9995, 10005):05d}", EDGE_CASE_ZIPS
                ),
            )
            for lat, lon in rng.choices(points + EDGE_CASE_POINTS, k=300)
        ],
        zip_income=[
            dict(
                zip_code=f"{code:05d}",
                median_income=_maybe_edge_case(
                    rng, f"${rng.randint(1, 6) * 10_000:,}", EDGE_CASE_INCOMES
                ),
            )
            for code in rng.choices(range(9995, 10005), k=25)
        ],
        crime_lines=_assign_line_ids(rng, _generate_crime_files(rng, points)),
        lookup_lines=_assign_line_ids(rng, _build_lookup_files(stations)),
        district_borders=[
            dict(district_a=district_a, district_b=district_b)
            for district_a, district_b in BORDERS
        ],
    )


def _maybe_edge_case(rng, normal_value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.2 else normal_value


def _maybe_hot_key(rng, hot_key, normal_key):
    return hot_key if rng.random() < 1 / 3 else normal_key


def _generate_report(rng, points):
    day = datetime(rng.choice([2014, 2015, 2015, 2017, 2023, 2024]), 1, 1) + timedelta(
        rng.randrange(120)
    )
    day = _maybe_hot_key(rng, datetime(2015, 2, 2), day)
    lat, lon = _maybe_hot_key(
        rng, HOTSPOT_POINT, _maybe_edge_case(rng, rng.choice(points), EDGE_CASE_POINTS)
    )
    mo_codes = rng.sample(
        ["1", "10", "2", "A", "a", "É", *"BCDEFGHIJKL"],
        rng.choice([1, 2, 3, 3, 4, 4, 7, 9, 12, 15]),
    )
    return {
        **dict.fromkeys(schemas.CRIMES.names),
        "dr_no": _maybe_hot_key(rng, 5, rng.randrange(-5, 900)),
        "date_occ": _maybe_edge_case(
            rng, f"{day:%m/%d/%Y} 12:00:00 AM", EDGE_CASE_DATES
        ),
        "date_rptd": _maybe_edge_case(
            rng, f"{day + timedelta(rng.randint(-2, 30)):%m/%d/%Y}", EDGE_CASE_DATES
        ),
        "time_occ": _maybe_edge_case(
            rng, rng.choice(["0230", "0830", "1200", "1845"]), EDGE_CASE_TIMES
        ),
        "area": _maybe_edge_case(
            rng, rng.choice(["01", "01", "02", "03", "04"]), EDGE_CASE_AREAS
        ),
        "rpt_dist_no": _maybe_edge_case(
            rng, f"{rng.randrange(20):04d}", [None, "", "7"]
        ),
        "crm_cd": _maybe_edge_case(
            rng, rng.choice(["110", "110", "210", "330", "440"]), [None, "", "110 "]
        ),
        "mocodes": _maybe_edge_case(
            rng, " ".join(mo_codes), [None, "", "  ", "A  A 1", " 10 1 "]
        ),
        "vict_age": rng.choice([None, 0, 30]),
        "vict_sex": rng.choice([None, "F"]),
        "vict_descent": _maybe_edge_case(
            rng, rng.choice("MNm"), [None, "-", "é", "MM", "M\n"]
        ),
        "premis_desc": _maybe_edge_case(
            rng, rng.choice(["STREET", "PARK"]), EDGE_CASE_PREMISES
        ),
        "weapon_used_cd": _maybe_edge_case(
            rng, rng.choice(["102", "115", None]), EDGE_CASE_WEAPONS
        ),
        "status_cd": _maybe_edge_case(
            rng, rng.choice(["OP", "AR", "CO"]), [None, "ar", " co ", "WITHDRAWN"]
        ),
        "address": _maybe_edge_case(
            rng, f"{rng.randrange(400)} SIDE AV", EDGE_CASE_ADDRESSES
        ),
        "lat": lat,
        "lon": lon,
        "area_name": [None, "", "North", "north", "North "][day.day % 5],
        "crm_cd_desc": [None, "THEFT", "É"][len(mo_codes) % 3],
    }


def _generate_change_feed(rng, points):
    changes = []
    for update_id in rng.sample(range(10_000), 500):
        changed_at = FEED_START + timedelta(
            hours=12 * rng.randrange(50), microseconds=rng.choice([0, 0, 0, 1])
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, microseconds=1),
                timedelta(9),
            ]
        )
        change_type = rng.choice(
            ["NEW", "NEW", "AMEND", "AMEND", "WITHDRAW", "withdraw"]
        )
        report = _generate_report(rng, points[:12]) if change_type != "WITHDRAW" else {}
        report["dr_no"] = _maybe_hot_key(rng, 5, rng.randrange(120))
        changes.append(
            dict(
                report,
                update_id=update_id,
                change_type=change_type,
                changed_at=changed_at,
            )
            | {"received_at": changed_at + delay}
        )
    feed = changes + rng.sample(changes, 60) + [changes[0]] * 200
    rng.shuffle(feed)
    return feed


def _to_csv_lines(rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue().split("\n")[:-1]


def _generate_crime_files(rng, points):
    header = ",".join(
        name.upper().replace("_", " ") for name in schemas.CRIMES.names
    ).replace("DR NO", "DR_NO")
    headers = {"old.csv": header.replace("AREA,", "AREA ,"), "new.v2.csv": header}
    invalid_lines = [
        "",
        "   ",
        ",",
        "7,short",
        '"8" ,"a"b,01/01/2015',
        '9,5" NAIL,x',
        '10,"never closed,',
        *headers.values(),
    ]
    files = {}
    for name, file_header in headers.items():
        lines = [file_header]
        for _ in range(200):
            extra_fields = ["surplus"] * (rng.random() < 0.05)
            lines += _to_csv_lines(
                [[*_generate_report(rng, points).values(), *extra_fields]]
            )
            lines += [rng.choice(invalid_lines)] * (rng.random() < 0.15)
        files[name] = lines
    return {**files, "only_header.csv": [header]}


def _build_lookup_files(stations):
    rows = [[row[name] for name in schemas.STATIONS.names] for row in stations]
    return {
        "police_stations.v2.csv": _to_csv_lines(
            [schemas.STATIONS.names, *rows, [0, 0, 11, "NOWHERE", "", 2]]
        ),
        "numbers.csv": [
            'Small,Big ,"Very, big",Point.Five,Spaced,Unused',
            "+007,2147483648,9223372036854775808,1.0, 1,",
            '-2147483648,-1,1,2,2,""',
        ],
    }


def _assign_line_ids(rng, files):
    """Assign sparse line IDs, interleaved across files, and return the rows in random order."""
    ids = rng.sample(range(-(10**15), 10**15), sum(map(len, files.values())))
    rows = []
    for name, lines in files.items():
        file_line_ids = sorted(ids.pop() for _ in lines)
        rows += [
            dict(line_id=line_id, file_name=name, line_text=text)
            for line_id, text in zip(file_line_ids, lines)
        ]
    rng.shuffle(rows)
    return rows
