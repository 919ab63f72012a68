"""Small tables full of nulls, NaN, copies, ties and hot keys. All content is made up for the tests."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flockwise.plans.bounded import to_nullable_arrow_schema
from flockwise.sources.dataset import SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 1, 20, tzinfo=UTC)

ALL_SCHEMAS = {
    **SCHEMAS,
    "customer": "c_custkey bigint, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Synthetic CSV export lines, many of them intentionally malformed.
SHEET_LINES = [
    "1,1.5,2.5,plain",
    '"2"," 3 ","-4e1","quoted, with a ""quote"""',
    " 0003 , +.5 , 7. ,padded",
    "4,,1,no x",
    '5,"",2,',
    "6,1e999,2,too large",
    "7,1e-999,2,too small to see",
    '8, "1",2,space before the quote',
    '9,1,2,stray " quote',
    '10,1,2,"never closed',
    "11,1,2",
    "12,1,2,3,4",
    "13;1;2;semicolons",
    '14,"1,5",2,decimal comma',
    "15,NaN,Infinity,words",
    "16,1d,0x10,suffix and hex",
    "-17,1,2,negative id",
    "1234567890123456789,1,2,19 digits",
    "999999999999999999,80,80,18 digits",
    "١٨,1,2,other digits",
    "19,\t1,2,tab",
    "20,.,e1,no digits",
    "\ufeff21,1,2,byte order mark",
    '22,60,61,"line\nbreak"',
    "id,x_val,y_val,remark",
    "",
    '23,50,50,"' + 'long ""remark"" ' * 5_000 + '"',
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in the dataset to Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_nullable_arrow_schema(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def sample_point() -> tuple:
        draw = rng.random()
        if draw < 0.1:
            return rng.choice(
                [(None, 1.0), (2.0, None), (NAN, 3.0), (4.0, INF), (-INF, NAN)]
            )
        if draw < 0.4:
            return rng.choice([0.0, -0.0]), 0.0
        x, y = rng.choice([(20, 70), (80, 70), (50, 15), (100, 100)])
        return x + round(rng.gauss(0, 9) * 4) / 4, y + round(rng.gauss(0, 9) * 4) / 4

    def sample_event_time() -> datetime:
        return START + timedelta(
            days=rng.choice([0, 1, 3, 9]), minutes=30 * rng.randrange(16)
        )

    def sample_arrival_time(event_time: datetime) -> datetime:
        return event_time + timedelta(
            seconds=rng.choice([-5, 10, 10, 3600, 3601, 86_400])
        )

    def sample_skewed_key(n_keys: int) -> int:
        return 1 if rng.random() < 0.35 else rng.randint(2, n_keys)

    def sample_vector(size: int) -> list | None:
        values = [rng.choice([0, 6]) + rng.gauss(0, 1) for _ in range(size)]
        edge_cases = [
            None,
            values[1:],
            [None, *values[1:]],
            [NAN, *values[1:]],
            *[[0.5] * size] * 4,
        ]
        return rng.choice(edge_cases + [values] * 12)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )

    def make_position(i: int) -> tuple:
        seen_at = sample_event_time()
        zone = rng.choice([None, 0, 1, 1, 2, 3, 9])
        dwell = rng.choice([None, -1, 0, 1, 30, 2**31 - 1])
        return (
            2**40 + i,
            sample_skewed_key(9) if i else 10,
            maybe_null(sample_skewed_key(70)),
            *sample_point(),
            zone,
            dwell,
            seen_at,
            sample_arrival_time(seen_at),
            None,
        )

    def make_change(i: int) -> tuple:
        changed_at = sample_event_time()
        return (
            i,
            sample_skewed_key(150),
            rng.random() < 0.25,
            *sample_point(),
            changed_at,
            sample_arrival_time(changed_at),
        )

    def make_person(person_id: int) -> tuple:
        badge = rng.choice([None, "", "GUEST", "GUEST", "guest ", f"B{person_id}"])
        height = maybe_null(
            rng.choice(
                [Decimal(0), *(Decimal(rng.randint(1200, 1900)) / 10 for _ in range(9))]
            )
        )
        age = rng.randint(8, 60)
        weight = rng.choice([NAN, 40.5, 70.0])
        steps = rng.randint(0, 20_000)
        group = rng.choice([None, "", " ", "Staff", " staff", "Élèves", "pupils"])
        return (
            person_id,
            badge,
            sample_skewed_key(9),
            maybe_null(age),
            height,
            maybe_null(weight),
            maybe_null(steps),
            sample_vector(8),
            group,
        )

    def make_event(i: int) -> tuple:
        return (
            i // 2,
            maybe_null(sample_event_time().replace(tzinfo=None)),
            maybe_null(i % 7),
            "view",
            sample_point()[0],
            maybe_null("{}"),
        )

    def sample_centre() -> tuple:
        return (
            (None, 1.0)
            if rng.random() < 0.04
            else (rng.uniform(0, 100), rng.uniform(0, 100))
        )

    version_starts = {1: [START + timedelta(hours=5 * i) for i in range(1, 40)]}
    version_starts |= {2: [START], 3: [START + timedelta(days=2)]}
    version_starts |= {
        site: [START - timedelta(days=1), START + timedelta(days=1)]
        for site in (4, 5, 6, 7, 10, 11)
    }
    site_centres = [
        (site, start, label, *sample_centre())
        for site, starts in version_starts.items()
        for start in starts
        for label in range(1, rng.randint(2, 5))
    ]
    site_centres += [
        (8, START + timedelta(days=day), 1, zero, 5.0)
        for day, zero in enumerate((0.0, -0.0))
    ]
    site_centres += [(8, START + timedelta(days=day), 2, NAN, None) for day in (0, 1)]

    segments = [None, "", "a", "A", "a ", "é", "e\N{COMBINING ACUTE ACCENT}"]
    labelled_points = [
        (i, *sample_point(), rng.choice([None, -1, 1, 1, 2, 4]), rng.choice(segments))
        for i in range(1, 120)
    ]
    csv_files = {
        "b sheet+1%.csv": SHEET_LINES,
        "é/2.csv": [
            f"{sample_skewed_key(60)},{rng.randint(0, 99)},{rng.randint(0, 99)},"
            for _ in range(80)
        ],
        "Z.csv": ["2,9,9,older"],
        "only header.csv": [],
    }
    return {
        "points": [(3 * i, *sample_point()) for i in range(330)]
        + [(1000 + i, 140.0, -40.0) for i in range(30)],
        "labelled_points": [
            *labelled_points,
            (500, None, 1.0, 6, "no place"),
            (501, 131.5, 131.5, 7, "alone"),
        ],
        "point_changes": add_duplicates([make_change(i) for i in range(120)]),
        "positions": add_duplicates([make_position(i) for i in reversed(range(400))]),
        "people": [make_person(i) for i in range(1, 65)],
        "sites": [
            (site, None, k) for site, k in enumerate([3, 1, 0, None, 400, 2, -1, 4], 1)
        ]
        + [(99, "unused", 2)],
        "site_centres": site_centres,
        "sheet_lines": [
            (name, line_no, line)
            for name, lines in csv_files.items()
            for line_no, line in enumerate(["1,1,1,", *lines], 1)
        ],
        "boxes": [
            (7, 300, 10.0, 20.0, -5.0, 1.0),
            (3, 5, 1.0, 0.0, 2.0, 0.0),
            (4, None, 0.0, 1.0, 0.0, 1.0),
            (5, 0, 0.0, 1.0, 0.0, 1.0),
            (6, 9, NAN, 1.0, 0.0, 1.0),
            (8, 9, 0.0, -1.0, 0.0, INF),
            (9, 70_000, 0.0, 100.0, 0.0, 100.0),
        ],
        "centres": make_centre_sets(rng),
        "legend_names": [
            ("short", 1, " One"),
            ("short", 2, ""),
            ("short", 4, None),
            ("long", 7, "Seven"),
        ],
        "job_requests": job_requests(),
        "customer": [
            (i, rng.choice([None, NAN, *(rng.uniform(-900, 9000) for _ in range(9))]))
            for i in range(50)
        ],
        "orders": [
            (
                i,
                maybe_null(sample_skewed_key(60)),
                rng.choice([None, INF, rng.uniform(900, 400_000)]),
            )
            for i in range(400)
        ],
        "events": add_duplicates([make_event(i) for i in range(100)]),
        "embeddings": [
            (i, sample_vector(64), maybe_null(sample_skewed_key(4))) for i in range(90)
        ],
    }


def make_centre_sets(rng: random.Random) -> list[tuple]:
    centre_sets = {
        "rough": [(41.0, 52.5), (51.0, 63.5), (59.25, 61.0)],
        "current": [
            (24.5, 69.0),
            (85.0, 58.0),
            (NAN, 1.0),
            (85.0, 58.0),
            (1.0, 0.0),
            (-1.0, 0.0),
            (422.0, 394.0),
        ],
        "proposed": [
            (76.0, 20.0),
            (18.0, 26.5),
            (52.0, 85.0),
            (None, None),
            (83.0, 62.0),
        ],
        "fine": [
            (float(rng.randint(0, 100)), float(rng.randint(40, 60))) for _ in range(90)
        ]
        + [(INF, 1.0)],
    }
    return [
        (name, label, *centre)
        for name, centres in centre_sets.items()
        for label, centre in enumerate(centres, 1)
    ]


def job_requests() -> list[tuple]:
    # The unsafe identifiers are synthetic SQL injection cases, used to verify that they are never executed.
    requests = [
        ("cluster", "Points", "ID", "x_val", "Y_VAL", None, "_1", 2),
        ("cluster", "nowhere", None, None, None, None, "_1", 0),
        ("cluster", "points", "id", "x_val", "y_val", None, "PEOPLE", 2),
        ("cluster", "people", "badge_code", "age", "weight_kg", None, "select", 2),
        (
            "cluster",
            "labelled_points",
            "pk_col",
            "clust_id",
            "clust_id",
            None,
            "Select",
            2_000_000_000,
        ),
        ("cluster", "points ", "id", "x_val", "y_val", None, "padded", 2),
        ("cluster", "points", "id", "x_val + 1", "y_val", None, "expression", 2),
        ("cluster", "points", "id", "x_val", "y_val", None, "a`; DROP TABLE b --", 2),
        ("cluster", "points", "id", "x_val", "y_val", None, "ends_in_newline\n", 2),
        (
            "cluster",
            "labelled_points",
            "p\N{KELVIN SIGN}_col",
            "x_val",
            "y_val",
            None,
            "kelvin_sign",
            2,
        ),
        ("cluster", "people", "person_id", "traits", "age", None, "not_numeric", 2),
        ("cluster", "points", "id", "x_val", "y_val", None, "no_k", None),
        ("Cluster", "points", "id", "x_val", "y_val", None, "other_job", 2),
        ("score", "LABELLED_points", "pk_col", "y_val", "x_val", "Segment", None, None),
        ("score", "people", "person_id", "age", "daily_steps", "height_cm", None, None),
        (
            "score",
            "people",
            "badge_code",
            "age",
            "height_cm",
            "known_group",
            None,
            None,
        ),
        ("score", "points", "id", "x_val", "y_val", None, None, None),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests, 1)][
        ::-1
    ]
