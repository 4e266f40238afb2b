"""A small dataset of edge-case rows. All values, including the invalid ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from aislewise.models.layers import DenseLayers
from aislewise.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}
DAY_MS = 86_400_000
NOON = datetime(2025, 3, 9, 12)
USERS = [None, -5, 2**40, *[7] * 20, *range(40)]
ITEMS = [None, -5, 2**33, *[7] * 15, *range(30)]
EVENTS = [
    *["view"] * 12,
    *["addtocart"] * 5,
    *["transaction"] * 4,
    None,
    "",
    "View",
    " view",
    "é",
]

# Synthetic CSV files with intentionally malformed content.
CSV_FILES = {
    "plain.csv": [
        "timestamp,visitorid,event,itemid",
        "1,10,view,20",
        "1,10,view,20",
        "",
        "soon,-007,transaction,",
        "2,,addtocart,9223372036854775807",
        "3,10,view,9223372036854775808",
        "3, 10,view,20",
        "3,+10,view,20",
        "3,١٠,view,20",
        "4,10,View,20",
        "4,10,,20",
        "5,10,view",
        "5,10,view,20,",
        '6,10,"view,20',
        '6,10,vi"ew,20',
        '6,10,"view"s,20',
        "timestamp,visitorid,event,itemid",
    ],
    "Zeta + 100%/ü.csv.gz": [
        '"itemid",note,event,"visitorid",event',
        '"21","a, ""b""","view","11",transaction',
        f'22,"{"x" * 20_000}",addtocart,"",view',
    ],
    "_only header": ["visitorid,event,itemid"],
    "wrong case.csv": ["VisitorID,event", "1,view", ""],
    "marked.csv": ["\ufeffvisitorid,event,itemid", "1,view,2", "\x1b", "\ufeff"],
    "я" * 125
    + "1.csv": [
        "visitorid,event,itemid,price,,",
        "1,view,2,.5,+7,",
        '1,view,2,-1E2,"",',
    ],
    "": ["", "visitorid,event,itemid", "1,view,2"],
}


def make_arrow_table(table_name, rows):
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder, **tables):
    """Write all tables as Parquet and return the directory path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(folder, table_name),
        )
    return str(folder)


def make_additive_model(users, items, version=1, is_production=True):
    """Build the tables for a simple model that scores a pair as max(user value + item value, 0)."""
    units = [(1, unit, [1.0, 1.0], 0.0) for unit in range(64)] + [
        (2, 0, [1.0] + [0.0] * 63, 0.0)
    ]
    return {
        "model_versions": [(version, None, 1, 1, is_production, NOON)],
        "dense_layers": [(version, *unit) for unit in units],
        "user_vectors": [(user, version, [value]) for user, value in users.items()],
        "item_vectors": [(item, version, [value]) for item, value in items.items()],
    }


def write_edge_case_dataset(folder):
    rng = random.Random(1)

    def make_event(row_id):
        timestamp_ms = rng.choice(
            [None, 0, -1, *[1_741_000_000_000 + rng.randrange(30) * DAY_MS] * 9]
        )
        return (
            row_id,
            timestamp_ms,
            rng.choice(USERS),
            rng.choice(EVENTS),
            rng.choice(ITEMS),
        )

    def make_vectors(ids):
        return [
            (entity_id, version, [rng.gauss(0, 1) for _ in range(dim)])
            for version, dim in ((1, 2), (2, 3))
            for entity_id in dict.fromkeys(ids[1:])
            if rng.random() < 0.8
        ]

    def make_prediction(row_id, version):
        score = rng.choice(
            [None, math.nan, math.inf, -math.inf, -0.5, *[0.25, rng.random()] * 6]
        )
        timestamp = rng.choice([None, *[NOON + timedelta(hours=rng.randrange(72))] * 5])
        ids = rng.choice(USERS[1:]), rng.choice(ITEMS[1:])
        return (
            row_id,
            version,
            *ids,
            row_id % 3 / 2,
            math.nan if version == 9 else score,
            timestamp,
        )

    visitor_events = [make_event(3 * index - 30) for index in range(420)]
    incoming_events = [
        *visitor_events[:5],
        *[make_event(row[0]) for row in visitor_events[5:25]],
        *map(make_event, range(2000, 2060)),
    ]
    incoming_events += [(3000, 5, 1000, "view", 1001), (3001, None, None, None, None)]
    return write_tables(
        folder,
        visitor_events=rng.sample(visitor_events, len(visitor_events)),
        incoming_events=incoming_events + incoming_events[::3],
        event_csv_lines=[
            (file_name, 10 * index - 5, line)
            for file_name, lines in CSV_FILES.items()
            for index, line in reversed(list(enumerate(lines)))
        ],
        user_vectors=make_vectors(USERS),
        item_vectors=make_vectors(ITEMS),
        dense_layers=[
            (version, *unit)
            for version, dim in ((1, 2), (2, 3))
            for unit in reversed(DenseLayers.seeded(dim, version).units())
        ],
        model_versions=[
            (1, "a", 2, 5, False, NOON),
            (2, "b", 3, None, True, NOON),
            (3, None, 3, 5, False, NOON),
            (4, "d", 3, 5, False, NOON),
            (5, "e", 3, 5, False, NOON),
        ],
        run_metrics=[
            ("a", "neural_rmse", 0.2, NOON),
            ("a", "neural_rmse", None, NOON),
            ("b", "neural_rmse", 0.1, NOON - timedelta(days=1)),
            ("b", "neural_rmse", 0.3, NOON),
            ("d", "neural_rmse", 0.2, NOON),
            ("d", "neural_rmse", 0.2, NOON),
            ("e", "neural_rmse", 0.05, NOON),
            ("e", "neural_rmse", math.nan, NOON),
            ("e", "Neural_RMSE", 0.01, NOON),
            ("stray", "neural_rmse", 0.0, NOON),
        ],
        logged_predictions=[
            make_prediction(row_id, version)
            for row_id in range(150)
            for version in (7, 8, 9)
            if rng.random() < 0.95
        ],
        ranking_candidates=[
            (request_id, user, rng.choice(ITEMS), None)
            for request_id, user in [
                (index // 2, rng.choice(USERS)) for index in range(60)
            ]
            for _ in range(rng.randrange(1, 40))
        ],
        erasure_requests=[
            (n, visitor, None) for n, visitor in enumerate([7, 7, None, -5, 999])
        ],
    )
