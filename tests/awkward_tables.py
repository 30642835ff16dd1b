"""Generate small random tables of edge cases that still satisfy the schemas' key constraints.

All locations, products and malformed lines are synthetic. Values have low cardinality, so
collisions, ties, duplicates and reloads that revert to an earlier version are common.
"""

import hashlib
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from strongroom.retail.model import (
    CSV_SCHEMA,
    DELIVERIES,
    DELIVERY_LINES,
    KEY_REQUESTS,
    PAST_DELIVERIES,
    PAST_SALES,
    RETAIL,
    SNAPSHOT_TIMES,
    STAGED_SALES,
    STORE_RECORDS,
)

OPEN_END = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)
STORED_TIMES = [
    datetime(2024, 3, 1, 0, 0, 0, 250_000, tzinfo=UTC),
    datetime(2024, 11, 30, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 1, 15, tzinfo=UTC),
    datetime(2025, 1, 15, 0, 0, 0, 1, tzinfo=UTC),
    datetime(2025, 6, 1, tzinfo=UTC),
]
FIRST_ARRIVAL = datetime(2025, 6, 29, 23, 59, 59, tzinfo=UTC)

KEYS = {
    "location": [
        ("X", "N", "S", "Ayr", "01"),
        ("X", "N", "S", "ayr ", "1"),
        ("X", "N", "S", "Ary", "01"),
        ("X", "N", "S", "Café  Sud", "02"),
        ("X", "N", "S", "CAFÉ sud", "002"),
        ("X", "W", "S", "Ayr", "02"),
        ("X", "N", "S~T", "U", "3"),
        ("X", "N", "S", "T~U", "3"),
        ("X", "N", "S~T~U", "", ""),
        ("X", "N", "S", "T", "U~~"),
        ("", "", "", "\U0001f31f", "000"),
        ("", "", "", "￥", "NULL"),
        ("Y", "N", "S", "z" * 100, "01"),
    ],
    "product_category": [
        ("a~b", "c"),
        ("a", "b~c"),
        ("a\\", "~c"),
        ("A", ""),
        ("É", " "),
    ],
    "segment": [("home",), ("",)],
    "ship_mode": [("air",), ("it's",)],
    "calendar": [
        (date(2024, 1, 1),),
        (date(2024, 2, 1),),
        (date(2024, 12, 1),),
        (date(2025, 1, 1),),
        (date(2025, 1, 20),),
        (date(2025, 2, 1),),
        (date(2025, 5, 1),),
    ],
}
NEW_MONTH = date(2025, 7, 1)
PAYLOADS = [
    ("10", 1, "0.30", "-4"),
    ("10", 1, "0.30", None),
    ("10", None, "0.30", "1"),
    (None, None, None, None),
    (None, 2, "1", "-3"),
    ("7.0001", 3, "1", "-8"),
    ("-20.0003", -1, "0.15", "-5"),
    ("0.0001", 1, "-4.12", "0"),
    ("900", 1, "0", "300.5"),
    ("0", 0, "1.50", "-0.0001"),
    ("33.3333", 2_000_000_000, "0.33", "2"),
]
HUGE_PAYLOAD = ("600000000000.0003", 1, "0.99", "-999999999999.9999")

TEXTS = [
    "a",
    "b c",
    " ",
    '"q"',
    '"x,y"',
    '"a""b"',
    '""""',
    "\\",
    "#",
    "\U0001f31f" * 100,
    "a~b",
]
NUMBERS = ["1", "-0", "+007", '"12"', "", '""']
FRACTIONS = ["0.00005", "-0.00005", "0.995", "0." + "4" * 50]
BAD_FIELDS = [
    *['a"b', '"a"b', ' "a"', '"', "a,b", "x" * 101, '"' + 'y""' * 3000 + '"'],
    *["1e3", "1.", ".5", " 1", "1 ", "5%", "١", '"1,5"', "NaN", "--1", "1 "],
    *["99.995", "2147483648", "-2147483648", "999999999999.99995", "9" * 60],
]


def md5_hash_key(*parts: object) -> bytes:
    return hashlib.md5(
        "~".join("" if p is None else str(p) for p in parts).encode()
    ).digest()


def write_tables(output_dir: Path, seed: int, keep_rows: bool = True) -> str:
    """Write each input table to ``NAME.parquet``. The tables are empty if ``keep_rows`` is false."""
    generator = _TableGenerator(random.Random(seed))
    deliveries = generator.deliveries()
    staged = generator.staged(deliveries)
    rows_by_table = {
        DELIVERIES: deliveries,
        STAGED_SALES: staged,
        DELIVERY_LINES: generator.lines(deliveries),
        SNAPSHOT_TIMES: generator.snapshots(),
        KEY_REQUESTS: generator.requests(),
        RETAIL.link_table: generator.link(),
        RETAIL.satellite_table: generator.satellite(),
        **{hub.table: generator.hub(hub) for hub in RETAIL.hubs},
    }
    tables = {"lineitem": generator.line_items()}
    past_deliveries = generator.past_deliveries()
    rows_by_table |= {
        PAST_DELIVERIES: past_deliveries,
        PAST_SALES: generator.staged(past_deliveries),
    }
    rows_by_table[STORE_RECORDS] = generator.store_records()
    for table, rows in rows_by_table.items():
        fields = [
            field for field in to_arrow_schema(table.schema) if field.name != "shard"
        ]
        tables[table.name] = pa.Table.from_pylist(rows, schema=pa.schema(fields))
    for name, table in tables.items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_payload(
    sales: str | None, quantity: int | None, discount: str | None, profit: str | None
):
    def to_decimal(text: str | None, quantum: str) -> Decimal | None:
        return None if text is None else Decimal(text).quantize(Decimal(quantum))

    values = (
        to_decimal(sales, "0.0001"),
        quantity,
        to_decimal(discount, "0.01"),
        to_decimal(profit, "0.0001"),
    )
    return dict(zip(RETAIL.payload, values, strict=True))


def _link_hash(keys: tuple) -> bytes:
    return md5_hash_key(*(md5_hash_key(*key).hex() for key in keys))


class _TableGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        links = {tuple(map(rng.choice, KEYS.values())) for _ in range(160)}
        links |= {(*keys[:-1], (NEW_MONTH,)) for keys in sorted(links)[::8]}
        # The vault and the deliveries sample from the same two member groups for each link.
        self.contents = {
            keys: [self._members() for _ in range(2)] for keys in sorted(links)
        }
        existing_links = {
            _link_hash(keys): keys for keys in self.contents if keys[-1] != (NEW_MONTH,)
        }
        self.stored = list(existing_links.values())

    def _members(self) -> list[dict]:
        size = self.rng.choice([1, 1, 2, 3, 4, 25])
        payloads = self.rng.choices(
            [*PAYLOADS, HUGE_PAYLOAD], [4] * len(PAYLOADS) + [1], k=size
        )
        members = [_make_payload(*values) for values in payloads]
        return sorted(members, key=lambda m: [(v is None, v or 0) for v in m.values()])

    def _sometimes(self, probability: float) -> bool:
        return self.rng.random() < probability

    def _load(self) -> dict:
        return {"s_load_dts": self.rng.choice(STORED_TIMES), "s_load_source": "OLD"}

    def deliveries(self) -> list[dict]:
        months = [
            NEW_MONTH,
            *(month for (month,) in self.rng.sample(KEYS["calendar"], 2)),
        ]
        extract_times = [
            None,
            None,
            *(FIRST_ARRIVAL + timedelta(days=n) for n in (-3, -2, -1, 4, 12)),
        ]
        return [
            {
                "delivery_id": delivery_id,
                "report_period": self.rng.choice(months),
                "load_source": self.rng.choice(["A", "B"]),
                "is_full": self._sometimes(0.6),
                "extracted_at": self.rng.choice(extract_times),
                "load_ts": FIRST_ARRIVAL + timedelta(days=4 * (n // 2), seconds=n % 2),
            }
            for n, delivery_id in enumerate(self.rng.sample(range(-2, 40), 16))
        ]

    def past_deliveries(self) -> list[dict]:
        load_times = [
            load_ts + timedelta(seconds=offset)
            for load_ts in STORED_TIMES
            for offset in (0, 1)
        ]
        return [
            {
                "delivery_id": delivery_id,
                "report_period": self.rng.choice(KEYS["calendar"])[0],
                "load_source": "OLD",
                "is_full": True,
                "load_ts": load_ts,
            }
            for delivery_id, load_ts in enumerate(
                self.rng.sample(load_times, len(load_times))
            )
        ]

    def store_records(self) -> list[dict]:
        extract_times = [*STORED_TIMES, datetime(2025, 2, 1, tzinfo=UTC), FIRST_ARRIVAL]
        store_attributes = [
            ("Corner", "small", Decimal("12.5"), date(2020, 2, 29)),
            ("Corner", "Small", Decimal("0.0"), None),
            ("a~b", "large", Decimal("9999999.9"), None),
            (None, "", Decimal("-1.0"), None),
            ("", None, Decimal("-1.0"), None),
        ]
        rows = []
        for record_id in self.rng.sample(range(-5, 200), 120):
            key = list(self.rng.choice(KEYS["location"][1:]))
            if self._sometimes(0.1):
                key[self.rng.randrange(len(key))] = None
            metadata = (
                record_id,
                self.rng.choice(extract_times),
                self.rng.choice(["REG", "OLD"]),
            )
            values = *metadata, *key, *self.rng.choice(store_attributes)
            rows.append(dict(zip(STORE_RECORDS.schema.names, values, strict=True)))
        return rows

    def staged(self, deliveries: list[dict]) -> list[dict]:
        rows = []
        empty, original, redelivery, *with_null_keys = self.rng.sample(deliveries, 5)
        for delivery in [*deliveries, {"delivery_id": 99, "report_period": NEW_MONTH}]:
            for keys, member_groups in (
                self.contents.items() if delivery not in (empty, redelivery) else ()
            ):
                if self._sometimes(
                    0.7 if keys[-1] == (delivery["report_period"],) else 0.03
                ):
                    key_values = dict(
                        zip(RETAIL.key_columns, sum(keys, ()), strict=True)
                    )
                    if delivery in with_null_keys and self._sometimes(0.3):
                        key_values[self.rng.choice(RETAIL.key_columns)] = None
                    key_values["delivery_id"] = delivery["delivery_id"]
                    rows += [
                        key_values | member for member in self.rng.choice(member_groups)
                    ]
        id_override = {"delivery_id": redelivery["delivery_id"]}
        rows += [
            row | id_override
            for row in rows
            if row["delivery_id"] == original["delivery_id"]
        ]
        return self.rng.sample(rows, len(rows))

    def hub(self, hub) -> list[dict]:
        keys = self.rng.sample(KEYS[hub.name], len(KEYS[hub.name]))
        keys_by_hash = {
            md5_hash_key(*key): key for key in (keys[1:] if len(keys) > 2 else keys)
        }
        if len(keys) > 2:
            # Simulate a stale hash key: give one row the omitted business key without rehashing.
            keys_by_hash[md5_hash_key(*keys[1])] = keys[0]
        return [
            {
                hub.hash_key: hash_key,
                **dict(zip(hub.columns, key, strict=True)),
                **self._load(),
            }
            for hash_key, key in keys_by_hash.items()
        ]

    def link(self) -> list[dict]:
        rows = {}
        for keys in self.stored:
            modified_keys = (*keys[:-1], self.rng.choice(KEYS["calendar"]))
            referenced_keys = modified_keys if self._sometimes(0.15) else keys
            if self._sometimes(0.85):
                hashes = dict(
                    zip(
                        RETAIL.hub_hashes,
                        (md5_hash_key(*key) for key in referenced_keys),
                        strict=True,
                    )
                )
                hashes[RETAIL.link_hash] = _link_hash(keys)
                rows[_link_hash(referenced_keys)] = hashes | self._load()
        return list(rows.values())

    def satellite(self) -> list[dict]:
        rows = []
        end_times = [None, OPEN_END, OPEN_END, FIRST_ARRIVAL, *STORED_TIMES]
        for keys in self.stored:
            start_times = sorted(
                self.rng.sample(STORED_TIMES, self.rng.choice([0, 1, 1, 2, 4]))
            )
            for start in start_times:
                end = self.rng.choice(end_times)
                is_active = start == start_times[-1] or self._sometimes(0.2)
                load_metadata = {"s_load_dts": start, "s_load_source": "OLD"}
                load_metadata = self._load() if self._sometimes(0.2) else load_metadata
                members = self.rng.choice(self.contents[keys])
                for sub_id, member in enumerate(
                    members, -4 if self._sometimes(0.05) else 1
                ):
                    row = {
                        RETAIL.link_hash: _link_hash(keys),
                        "sub_id": sub_id,
                        "hash_diff": (
                            md5_hash_key("?")
                            if self._sometimes(0.01)
                            else md5_hash_key(*member.values())
                        ),
                        "valid_from": start,
                        "valid_to": (
                            self.rng.choice(end_times) if self._sometimes(0.2) else end
                        ),
                        "is_active": is_active != self._sometimes(0.03),
                    }
                    rows.append(row | member | load_metadata)
        return rows

    def _instant(self) -> datetime | None:
        jitter = timedelta(microseconds=self.rng.choice([-1, 0, 0, 1]))
        return (
            None
            if self._sometimes(0.1)
            else self.rng.choice([*STORED_TIMES, OPEN_END]) + jitter
        )

    def snapshots(self) -> list[dict]:
        return [
            {"snapshot_id": snapshot_id, "as_of": self._instant()}
            for snapshot_id in range(-1, 9)
        ]

    def requests(self) -> list[dict]:
        rows = []
        for request_id in range(150):
            hub = self.rng.choice(list(KEYS))
            values = [str(value) for value in self.rng.choice(KEYS[hub])]
            if self._sometimes(0.2):
                values = self.rng.choice(
                    [None, [], [None], [*values, None], ["~".join(values)]]
                )
            hub_name = (
                self.rng.choice([None, "Location", "segment"])
                if self._sometimes(0.1)
                else hub
            )
            request = {
                "request_id": request_id,
                "hub_name": hub_name,
                "key_values": values,
            }
            rows.append(request | {"as_of": self._instant()})
        return rows

    def _line(self, allow_missing_keys: bool) -> str:
        text_fields = [
            self.rng.choice(TEXTS) if self._sometimes(0.1) else "a" for _ in range(9)
        ]
        numeric_fields = [
            self.rng.choice(NUMBERS + FRACTIONS * (n != 1)) for n in range(4)
        ]
        fields = text_fields + numeric_fields
        if allow_missing_keys and self._sometimes(0.3):
            fields[self.rng.randrange(9)] = self.rng.choice(["", '""'])
        while self._sometimes(0.35):
            fields[self.rng.randrange(6, 13)] = self.rng.choice(BAD_FIELDS)
        line = ",".join(fields)
        header = ",".join(CSV_SCHEMA.names)
        malformed_lines = [
            "",
            " ",
            header,
            line[:-5],
            line + ",",
            line.replace(",", ";"),
        ]
        return self.rng.choice(malformed_lines) if self._sometimes(0.1) else line

    def lines(self, deliveries: list[dict]) -> list[dict]:
        ids = [99, *(delivery["delivery_id"] for delivery in deliveries[:5])]
        rows = []
        for file_id in range(7):
            for line_no in range(1, 60):
                # The last file mixes all the deliveries, and every file has missing lines.
                delivery_id = (
                    ids[file_id] if file_id < len(ids) else self.rng.choice(ids)
                )
                if self._sometimes(0.95):
                    metadata = {
                        "file_id": file_id,
                        "line_no": line_no,
                        "delivery_id": delivery_id,
                    }
                    rows.append(
                        metadata | {"raw_line": self._line(delivery_id == ids[1])}
                    )
        return self.rng.sample(rows, len(rows))

    def line_items(self) -> pa.Table:
        ship_dates = [
            None,
            datetime(1999, 1, 2, 23, 59),
            datetime(1999, 1, 2),
            datetime(1998, 12, 31),
        ]
        columns = {
            "l_orderkey": (pa.int64(), [1, 2, -3]),
            "l_partkey": (pa.int64(), [1, 20, None]),
            "l_suppkey": (pa.int64(), [1, 1, 1, None]),
            "l_linenumber": (pa.int32(), [2, 10, None]),
            "l_shipdate": (pa.timestamp("us"), ship_dates),
            "l_returnflag": (pa.string(), ["A", "a", "", None]),
            "l_linestatus": (pa.string(), ["F", "~", None]),
        }
        return pa.table(
            {
                name: pa.array(self.rng.choices(values, k=300), dtype)
                for name, (dtype, values) in columns.items()
            }
        )
