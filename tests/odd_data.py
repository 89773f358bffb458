"""Generate snapshots containing edge cases and malformed data. All values are synthetic."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from pyarrow import parquet

from quayside import rules, schema
from quayside.plans.files import DOCUMENT_FIELDS
from quayside.schema import ENTITIES, Entity, Field
from tests.builders import make_arrow_table

VALID_TEXTS = [
    "",
    " ",
    "null",
    "NULL",
    "Null",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    "\\N",
    " padded ",
    "#1",
    "\t",
    "007",
]
VALID_TEXTS += [
    "ç",
    "c\u0327",
    "\U0001f600\U0001f600",
    "\uff5e",
    "\uffff",
    "\u2028",
    "\x85",
    "\x00",
    "\ufeff",
    "'",
]
UNLOADABLE_TEXTS = ["two\nlines", "two\r\nlines", "\n", "ends\r", 'a"\n\n"b', "\ufffd"]

VALID_DATES = [
    "2024-02-29",
    "2000-02-29",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "2025-01-31",
    "2025-06-30",
]
INVALID_DATES = [
    "2023-02-29",
    "1900-02-29",
    "2025-04-31",
    "0000-01-01",
    "2025-9-7",
    "2025",
    "2025-13-01",
    " 2025-01-01",
]
INVALID_DATES += [
    "2025-01-01 ",
    "2025-01-01T00",
    "01/02/2025",
    "+2025-01-01",
    "12025-01-01",
    "2025-01-00",
    "2025-02-31",
]
INVALID_NUMBERS = [
    "12,50",
    "abc",
    " 1",
    "1 ",
    "1e3",
    ".5",
    "5.",
    "-",
    "NaN",
    "0x1F",
    "1d",
    "\u0661",
    "1.2.3",
    "9" * 40,
]

FOLDER_PREFIXES = [
    "",
    "plain/",
    "two words/",
    "deep/er/",
    "a+b%20c/",
    "ação #1?/",
    "[x]{y,z}*/",
    "_hid/.den/",
    "k=v/",
    "t:1/",
]
FOLDER_PREFIXES += ["deep/", " back\\slash's /", "100%2E/"]
FILE_SUFFIXES = [
    "",
    ".gz",
    ".0001",
    ".0003.gz",
    " (1)",
    ".GZ",
    ".bz2",
    ".3fa91c07-00002",
    ".12345678901",
]

_VALID_CODES = {
    "status": rules.ORDER_STATUSES,
    "channel": rules.CHANNELS,
    "customer_segment": rules.SEGMENTS,
    "gender": rules.GENDERS,
}


def good_field(random: Random, field: Field) -> str:
    """Return a valid raw string for the field, often a boundary value."""
    if random.random() < 0.1:
        return random.choice(["", "null", "NULL"])
    if field.is_text:
        return random.choice([*VALID_TEXTS, "é" * field.limit, '"' * field.limit])[
            : field.limit
        ]
    if field.is_date:
        return random.choice(VALID_DATES)
    if random.random() < 0.6 or field.name == "quantity":
        return random.choice(
            ["{}", "+{}", "00{}", "-{}", "{}.5", "-{}.005", "{}.4999"]
        ).format(random.randint(0, 30))
    if field.sql_type == "bigint":
        return random.choice(
            [
                f"{2**63 - 1}",
                f"{2**63 - 1}.49",
                f"{-(2**63)}",
                "0" * 50 + "1",
                "-0.4",
                "9" * 18,
            ]
        )
    nines = "9" * field.whole_digits
    return random.choice(
        [f"{nines}.99", f"-{nines}.9949", f"{nines[1:]}.999", "0." + "4" * 60, "-0.004"]
    )


def bad_field(random: Random, field: Field) -> str:
    """Return an invalid raw string for the field, often just outside the valid range."""
    if field.is_text:
        return random.choice(
            [
                "x" * (field.limit + 1),
                "x" + " " * field.limit,
                "\ufffd",
                "\ufffd" * 2000,
            ]
        )
    if field.is_date:
        return random.choice(INVALID_DATES)
    if field.sql_type == "bigint":
        return random.choice(
            [*INVALID_NUMBERS, f"{2**63}", f"{2**63 - 1}.5", f"{-(2**63)}.5"]
        )
    return random.choice(
        [
            *INVALID_NUMBERS,
            "9" * field.whole_digits + ".995",
            "1" + "0" * field.whole_digits,
        ]
    )


def generate_fuzzed_line(random: Random, entity: Entity, error_rate: float) -> str:
    """Return a CSV line that may have missing, extra or needlessly quoted fields, with invalid values at `error_rate`."""

    def generate_csv_field(field: Field) -> str:
        if random.random() < error_rate / 4:
            return random.choice(['"open', '"closed"on', '"a" ', '"""'])
        text = (bad_field if random.random() < error_rate else good_field)(
            random, field
        )
        needs_quotes = "," in text or text.startswith('"') or random.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    fields = [
        *map(generate_csv_field, entity.fields),
        "extra \ufffd",
        generate_csv_field(random.choice(entity.fields)),
    ]
    return ",".join(
        fields[: len(entity.fields) + random.choice([0, 0, 0, 0, -2, -1, 1, 2])]
    )


def write_empty_snapshot(folder: Path) -> None:
    for name, fields in _get_table_schemas().items():
        parquet.write_table(make_arrow_table(fields, []), folder / f"{name}.parquet")


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> None:
    """Write a snapshot with nulls, duplicates, ties, orphans, extreme values and a hot key in a third of the rows."""
    generator = _EdgeCaseRowGenerator(Random(seed))
    tables = {
        schema.ARCHIVE_TABLE: generator.lines(),
        schema.HISTORY_TABLE: generator.history(),
        schema.LOG_TABLE: generator.log(),
        "documents": generator.documents(),
        **{entity.table: generator.staged(entity) for entity in ENTITIES},
        schema.UPLOAD_TABLE: generator.uploads(),
    }
    for name, fields in _get_table_schemas().items():
        rows = list(tables[name])
        generator.random.shuffle(rows)
        parquet.write_table(make_arrow_table(fields, rows), folder / f"{name}.parquet")


def _get_table_schemas() -> dict[str, tuple[Field, ...]]:
    return {
        schema.ARCHIVE_TABLE: schema.ARCHIVE_FIELDS,
        schema.HISTORY_TABLE: schema.HISTORY_FIELDS,
        schema.LOG_TABLE: schema.LOG_FIELDS,
        "documents": DOCUMENT_FIELDS,
        **{entity.table: entity.staged_fields for entity in ENTITIES},
        schema.UPLOAD_TABLE: schema.UPLOAD_FIELDS,
    }


class _EdgeCaseRowGenerator:
    def __init__(self, random: Random):
        self.random = random
        self.files = {
            folder + entity.file_prefix + suffix: (entity, self.time())
            for folder in FOLDER_PREFIXES
            for entity in random.sample(ENTITIES, 4)
            for suffix in random.sample(FILE_SUFFIXES, random.choice([1, 1, 2]))
        }

    def time(self) -> datetime:
        """Return a timestamp at or near one of the cutoffs used by the plans."""
        cutoff = self.random.choice(
            [datetime(2025, month, 1) for month in (1, 7, 10, 12)]
        )
        step = self.random.choice(
            [timedelta(microseconds=1), timedelta(minutes=30), timedelta(days=3)]
        )
        return cutoff + self.random.randint(-2, 2) * step

    def value(self, field: Field) -> object:
        random = self.random
        if random.random() < 0.08:
            return None
        if field.name.endswith("_id"):
            return random.choice(
                [1] * 20 + [*range(-2, 35), 2**40, 2**63 - 1, -(2**63)]
            )
        if field.name in _VALID_CODES and random.random() < 0.8:
            return random.choice(_VALID_CODES[field.name])
        if field.name in ("email", "phone") and random.random() < 0.8:
            return random.choice(
                ["{}@example.com", " {}@EXAMPLE.com", "(00) {}", "00{}"]
            ).format(random.randrange(25))
        if field.is_text:
            return random.choice(VALID_TEXTS + UNLOADABLE_TEXTS)[: field.limit]
        if field.name == "order_date":
            return random.choice(
                [
                    self.time().date(),
                    date(2026, 1, 1) - timedelta(random.randint(-2, 95)),
                ]
            )
        if field.is_date:
            return date.fromisoformat(random.choice(VALID_DATES))
        if field.sql_type == "bigint":
            return random.choice([-1, 0, 1, 2, 3, 10, 500, 10**9])
        return Decimal(
            random.choice(
                [
                    "0",
                    "-0.01",
                    "0.5",
                    "6.03",
                    "10.05",
                    "50",
                    "9" * field.whole_digits + ".99",
                ]
            )
        )

    def file_of(self, entity: Entity) -> str:
        entity_files = [
            name
            for name, (file_entity, _) in self.files.items()
            if file_entity is entity
        ]
        return self.random.choice(
            [*entity_files[:3], "gone/\uff5e.csv", "gone/\U0001f600.csv", "gone/Z.csv"]
        )

    def staged(self, entity: Entity) -> Iterator[dict]:
        values = {}
        for row_number in range(1, 250):
            if not values or self.random.random() < 0.8:
                values = {field.name: self.value(field) for field in entity.fields}
            if entity.key == "item_id" and self.random.random() < 0.7:
                values["item_id"] = row_number
            load_metadata = {
                "stg_file_name": self.file_of(entity),
                "stg_row_number": row_number,
                "stg_load_ts": self.time(),
            }
            yield {**values, **load_metadata}

    def lines(self) -> Iterator[dict]:
        random, first_records_by_entity = self.random, {}
        unmatched_files = dict.fromkeys(
            ["Orders.csv", "plain/orders", "orders_2.csv", "x.csv/_y"],
            (ENTITIES[0], self.time()),
        )
        for name, (entity, modified) in {**self.files, **unmatched_files}.items():
            error_rate = random.choice([0, 0, 0, 0, 0.05])
            records = [
                generate_fuzzed_line(random, entity, error_rate)
                for _ in range(random.choice([0, 1, 12, 25]))
            ]
            duplicate_records = first_records_by_entity.setdefault(entity, records)
            body_lines = [
                *random.choice(
                    [
                        records,
                        records,
                        records,
                        duplicate_records,
                        duplicate_records[::-1],
                    ]
                )
            ]
            body_lines.insert(
                random.randint(0, len(body_lines)), random.choice(["", "   "])
            )
            columns = entity.columns
            header = ",".join(
                random.choice(
                    [
                        columns,
                        columns[::-1],
                        columns[:2],
                        [*columns, ""],
                        [""],
                        ['\ufeff"open'],
                    ]
                )
            )
            line_end = random.choice(["", "\r"])
            line_no = random.choice([-5, 0, 2**40])
            for age_seconds, text in enumerate([header, *body_lines]):
                line_no += random.choice([1, 1, 1000])
                modified_at = modified - timedelta(seconds=age_seconds)
                yield {
                    "file_name": name,
                    "line_no": line_no,
                    "line_text": text + line_end,
                    "modified_at": modified_at,
                }

    def uploads(self) -> Iterator[dict]:
        random = self.random
        for name, (entity, modified) in list(self.files.items())[::2]:
            for offset_micros in random.sample(
                [0, 1, 10**13], random.choice([1, 1, 2])
            ):
                error_rate = random.choice([0, 0, 0, 0.05])
                lines = [
                    "header",
                    *(
                        generate_fuzzed_line(random, entity, error_rate)
                        for _ in range(random.choice([0, 3, 12]))
                    ),
                ]
                content = "\r\n".join(lines).encode() + random.choice(
                    [b"", b"\n", b"\n", b"\n1,\xe9\r\n"]
                )
                content = random.choice([content] * 8 + [b""])
                if name.endswith(".gz"):
                    compressed = gzip.compress(content[:9]) + gzip.compress(content[9:])
                    content = random.choice(
                        [compressed] * 5
                        + [compressed[:-3], compressed + b"\0", content, b""]
                    )
                yield {
                    "file_name": name,
                    "modified_at": modified + timedelta(microseconds=offset_micros),
                    "content": content,
                }

    def history(self) -> Iterator[dict]:
        random = self.random
        for name in random.choices(list(self.files)[::2], k=120):
            entity, modified = self.files[name]
            row = {
                "file_name": name,
                "table_name": random.choice(
                    [entity.table] * 8 + [entity.table.upper()]
                ),
                "stage_location": random.choice([None, "", "plain"]),
                "file_modified": random.choice(
                    [modified, modified - timedelta(microseconds=1), None]
                ),
                "load_time": self.time(),
                "status": random.choice([schema.LOADED, schema.FAILED, "loaded", None]),
                "row_count": random.choice([None, 0, 1, 2]),
                "row_parsed": random.choice([None, 2]),
                "first_error_message": random.choice([None, *UNLOADABLE_TEXTS]),
            }
            yield from [row] * random.choice([1, 1, 2])

    def log(self) -> Iterator[dict]:
        random = self.random
        for log_id in random.sample(range(-10, 1000), 150):
            end_ts = self.time()
            yield {
                "log_id": log_id,
                "table_name": random.choice(
                    ["stg_orders", "stg_orders", "STG_ORDERS", f"rare_{log_id % 20}"]
                ),
                "stage_path": random.choice([None, "", "plain"]),
                "rows_loaded": random.choice([None, 0, 7, 10**6]),
                "status": random.choice([schema.LOADED, schema.FAILED, "loaded", None]),
                "error_message": random.choice([None, *UNLOADABLE_TEXTS]),
                "load_start_ts": end_ts
                - timedelta(minutes=random.choice([-30, 0, 30, 60])),
                "load_end_ts": end_ts,
            }

    def documents(self) -> Iterator[dict]:
        texts = [None, *VALID_TEXTS, *UNLOADABLE_TEXTS, "long, " * 50_000]
        for doc_id, text in enumerate(texts):
            yield {
                "doc_id": doc_id,
                "text": text,
                "lang": texts[-doc_id],
                "source": text,
                "n_chars": None,
            }
