"""Synthetic fleet sampled from a few edge-case values, so that ties, reused names and boundary cases are common."""

from datetime import datetime
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from fleetgauge.sources.schemas import CAPTURED_TABLES, EXPORT_SCHEMAS, USER_COUNTERS
from tests.fleets import Capture, Database, Fleet, Table, day

DATABASE_NAMES = ["Shop", "SHOP", "Shop ", "o'Brien]", "a/b\r\n..", "Счёт📦"]
TABLE_NAMES = [
    "Orders",
    "Orders",
    "orders",
    "c",
    "bc",
    "SysDiagrams",
    "sysdiagrams\n",
    "it's]",
    "",
    "\ufffd",
    "📦",
]
INDEX_NAMES = ["IX_A", "IX_A", "IX_B", "ix_a", "IX_A ", "d'IX]", "IX\r\nC"]
COLUMN_NAMES = ["a", "b]", "R&D<1>", "line\nbreak"]
FILTERS = [None, None, None, None, "", "  ", "\n", "([a]>(0))", "([a]='x\r\ny')"]
PATHS = [
    r"D:\a",
    r"d:\b",
    r"\\NAS\Share\a",
    r"\\nas\share",
    r"\\nas",
    "/vol1/a",
    "/Vol1",
    "//a",
    "a\nd:",
    "",
]
SIZES = [0, 1, 128, 1000, 1000, 1280, 1280, 9472, 13_000_000_000]
SELECTORS = [
    None,
    "",
    "ALL",
    "-HEAP,all",
    " xml ,\r\nSpatial",
    "nonclustered_columnstore",
    "-ALL,XML",
    "--HEAP,ALL",
]

# 02:30 on this date falls in the daylight saving gap of the tests' time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
CAPTURE_DAYS = [
    5,
    6,
    7,
    9,
    11,
    12,
    12.5,
    13,
    19,
    19.5,
    20,
    21,
    26,
    27,
    33,
    34,
    36,
    37,
    38,
    39 + 2.5 / 24,
]


class _StableRandom:
    """Random sampler that caches its choices across captures and occasionally resamples them."""

    def __init__(self, rng: Random):
        self.random = rng
        self._held = {}

    def steady(
        self, entity_key: dict, attribute: object, options: list, change: float = 0.04
    ):
        """Return the cached choice for an entity's attribute, resampling it with probability ``change``."""
        cache_key = (
            *(value for name, value in entity_key.items() if name != "captured_at"),
            attribute,
        )
        if cache_key not in self._held or self.random.random() < change:
            self._held[cache_key] = self.random.choice(options)
        return self._held[cache_key]


def generate_edge_case_fleet(spark: SparkSession, folder: Path, seed: int) -> Fleet:
    """Generate four servers with missing rows, duplicate rows and random nulls, plus five tenant servers."""
    fleet, rng = Fleet(spark, folder), Random(seed)
    sampler = _StableRandom(rng)
    for server_id in range(501, 505):
        start_day = -20
        for capture_day in CAPTURE_DAYS[: -4 if server_id == 504 else None]:
            start_day = rng.choice(
                [start_day] * 15
                + [capture_day - 0.25, capture_day, capture_day + 0.125]
            )
            export_day = capture_day + rng.choice([0, 0, 0, 0, 0.25, 1, 1.5, 9])
            _populate_capture(
                fleet.capture(
                    capture_day,
                    start_day,
                    server_id,
                    export_day,
                    is_complete=rng.random() > 0.08,
                ),
                sampler,
            )
        for _ in range(5):
            fleet.request(
                rng.choice([*DATABASE_NAMES, "shop", "absent", None]),
                rng.choice(SELECTORS),
                server_id,
            )
    for table in CAPTURED_TABLES:
        fleet.rows[table] = _corrupt_rows(
            fleet.rows[table], EXPORT_SCHEMAS[table].required, rng
        )
    for server_id in range(505, 510):
        _add_tenant(fleet.capture(CAPTURE_DAYS[-1], server=server_id), rng)
    return fleet


def _add_tenant(capture: Capture, rng: Random) -> None:
    """Add a tenant's copy of an application database, with overlapping indexes that vary slightly by tenant."""
    table = capture.database(rng.choice(["Tenant", "TENANT"])).table()
    for index_id, keys in enumerate(["a", "ab", "abc", "b", "ba", "c"], start=2):
        if rng.random() < 0.8:
            includes = rng.choice(["", "", "", "d", "fe"])
            table.index(
                f"IX_{keys}", index_id, keys, includes, user_updates=rng.randrange(50)
            )


def _corrupt_rows(
    rows: list[dict], required_columns: list[str], rng: Random
) -> list[dict]:
    rows_with_nulls = [
        {
            name: value if name in required_columns or rng.random() > 0.02 else None
            for name, value in row.items()
        }
        for row in rows
    ]
    return [
        row
        for row in rows_with_nulls
        for _ in range(rng.choices([0, 1, 2, 5], [2, 90, 7, 1])[0])
    ]


def _populate_capture(capture: Capture, sampler: _StableRandom) -> None:
    for entry in range(2):
        name = sampler.steady(
            capture.key, ("restored", entry), [*DATABASE_NAMES, "shop"]
        )
        capture.restore(
            name,
            sampler.steady(
                capture.key, ("restore time", entry), [None, day(-900), DST_GAP_TIME]
            ),
        )
    for database_id in (2, 5, 6, 7):
        key = {**capture.key, "database_id": database_id}
        database = capture.database(
            sampler.steady(key, "name", DATABASE_NAMES),
            database_id,
            state_code=sampler.steady(key, "state", [0] * 9 + [6], change=0.3),
            source_database_id=sampler.steady(key, "source", [None] * 9 + [5]),
        )
        for file_id in (1, 2):
            _add_file(database, file_id, sampler)
        for object_id in (100, 101, 102):
            name = sampler.steady(key, ("table", object_id), TABLE_NAMES)
            schema = sampler.steady(
                key, ("schema", object_id), ["dbo", "dbo", "dbo", "dbo", "a", "ab"]
            )
            flags = sampler.steady(
                key,
                ("kind", object_id),
                [{}] * 9 + [{"is_user_table": False}, {"is_ms_shipped": True}],
            )
            table = database.table(
                name, object_id, COLUMN_NAMES, schema_name=schema, **flags
            )
            for index_id in range(6):
                if sampler.steady(
                    table.key, ("exists", index_id), [True, True, False], change=0.2
                ):
                    _add_index(table, index_id, sampler)


def _add_file(database: Database, file_id: int, sampler: _StableRandom) -> None:
    key = {**database.key, "file_id": file_id}
    size = sampler.steady(key, "size", SIZES, change=0.3)
    database.file(
        size,
        sampler.steady(
            key,
            "used",
            [None, 0, 16, 333, size * 9 // 10, size - size // 50, size, size + 16],
            change=0.6,
        ),
        file_id,
        sampler.steady(key, "path", PATHS, change=0.1),
        type_desc=sampler.steady(key, "type", ["ROWS", "ROWS", "rows", "LOG"]),
        growth=sampler.steady(key, "growth", [0, 1, 10, 64, 8192]),
        is_percent_growth=sampler.steady(key, "percent", [True, False]),
        max_size=sampler.steady(key, "limit", [-1, -1, -2, 0, 1280, 1300, 268_435_456]),
    )


def _add_index(table: Table, index_id: int, sampler: _StableRandom) -> None:
    key = {**table.key, "index_id": index_id}
    rng = sampler.random
    col1, col2, col3, col4 = COLUMN_NAMES
    partitions = [
        {
            "partition_number": number,
            "data_compression": i % 3,
            "data_compression_desc": ["NONE", "ROW", "PAGE"][i % 3],
            "row_count": rng.choice([0, 40, 40, 3_000_000_000]),
            "used_page_count": rng.choice([0, 52, 952, 1000]),
        }
        for i, number in enumerate(
            sampler.steady(key, "partitions", [[], [1], [1], [1], [1, 1], [2, 1, 3, 2]])
        )
    ]
    usage = {
        name: sampler.steady(key, name, [0, 0, 0, 1, 25, 100, 2**40], change=0.3)
        for name in USER_COUNTERS
    }
    table.index(
        sampler.steady(key, "name", INDEX_NAMES, change=0.1) if index_id else None,
        index_id,
        keys=sampler.steady(
            key, "keys", [[], [col1], [col1], [col1], [col1, col2], [col2, col1]]
        ),
        includes=sampler.steady(
            key, "includes", [[], [], [col2], [col3], [col4, col3]]
        ),
        descending=sampler.steady(key, "descending", [[], [], [], [col1]]),
        partitions=partitions,
        type_code=sampler.steady(
            key, "type", [[0], [1, 1, 5], [2] * 9 + [3, 4, 6, 7]][min(index_id, 2)]
        ),
        filter_definition=sampler.steady(table.key, ("filter", index_id == 5), FILTERS),
        fill_factor=sampler.steady(key, "fill", [0, 80, 100]),
        compression_delay=0,
        **{
            flag: sampler.steady(key, flag, [False] * 7 + [True])
            for flag in (
                "is_unique",
                "is_primary_key",
                "is_unique_constraint",
                "is_disabled",
                "is_hypothetical",
            )
        },
        **(usage if sampler.steady(key, "is used", [True, True, False]) else {}),
    )
