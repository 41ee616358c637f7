"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed text and bytes. Values are sampled from short lists so
that ties, duplicates and near matches are frequent.
"""

import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbflow.schemas import (
    DOUBLE,
    FHV_TRIP_SCHEMA,
    FLOAT,
    GREEN_TRIP_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    YELLOW_TRIP_SCHEMA,
)
from curbflow.sources.dataset import table_path
from tests.helpers import DATASET_TRIP, DATASET_ZONE, at, make_line_rows

ZONES = [
    (1, "North", "Astoria", "a"),
    (2, "North", "Astoria", None),
    (3, "South", "astoria", ""),
    (4, "South", "Astoria ", "a"),
    (5, None, None, None),
    (6, None, None, "a"),
    (7, "", "", "a"),
    (8, "South", "ｚ", "a"),
    (9, "North", "\U0001f695", "a"),
    (10, "Idle", "No trips", "a"),
    (5_000_000_000, "North", 'Far, "out"', "a"),
]
LOCATION_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 99, -1, 5_000_000_000, None]

TIMESTAMPS = [
    "2019-01-01 00:00:00",
    "2019-01-01 23:59:59",
    "2019-01-15 10:00:00",
    "2019-01-15 23:55:00",
    "2018-01-15 08:00:00",
    "2018-12-31 23:30:00",
    "2019-02-28 23:59:59",
    "2019-03-10 01:45:00",
    "2019-03-10 02:30:00",
    "2019-06-20 12:00:00",
    "2019-06-25 12:00:00",
    "2019-11-03 01:30:00",
    "1969-12-31 23:58:00",
    "0001-01-02 00:10:00",
    "9999-12-20 23:00:00",
]
OFFSET_SECONDS = [0, 0, 1, 299, 300, 301, 600, 1800, 1801, 3600, 3601, 3 * 86400, -60]
AMOUNTS = [
    0.0,
    -0.0,
    0.3,
    0.5,
    2.5,
    7.25,
    -7.25,
    12.0,
    -12.0,
    0.125,
    -0.125,
    1.005,
    2.675,
    0.004,
    1e-9,
]
EXTREME_AMOUNTS = [None, None, math.nan, math.inf, -math.inf, 1e12, 9.9e11, -3e30]

BASES = [
    "B1",
    "B1",
    "b1",
    " B1 ",
    "B2",
    "B3",
    "b4",
    "B5",
    "Velló",
    "VELLÓ",
    "",
    " ",
    'A, "B"',
    "B\t1",
    None,
]
ID_TEXTS = [
    "1",
    "1",
    "1",
    "01",
    " 1",
    "1.0",
    "+2",
    "5",
    "6",
    "99",
    "none",
    "",
    "1.",
    "9" * 20,
    None,
]

VALID_TEXTS = {
    "whole": ["1", "2", "3", "007", "+4", " 2 "],
    "number": [
        "1",
        "2.5",
        "5.",
        ".5",
        "-7.25",
        "1e2",
        "1E-2",
        " 0.125 ",
        "-0",
        "1e-60",
        "2e12",
    ],
    "text": ["N", "Y", " ", "é", "\U0001f695"],
}
INVALID_TEXTS = {
    "whole": [
        "1.7",
        "-0.9",
        "1.",
        "40000",
        "3000000000",
        "9" * 19,
        "1e3",
        "two",
        "\t1",
        "٣",
        "- 1",
        " ",
    ],
    "number": [
        "NaN",
        "Infinity",
        "1e39",
        "1e999",
        "1d",
        "1f",
        "0x10",
        ".",
        "1e",
        "$9",
        "1,5",
        "1\u2028",
    ],
    "text": ["NO", "N ", 'say "x"', "a, b", "x" * 3000],
    "time": [
        "2019-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2019-01-15 24:00:00",
        "2019-01-15 10:00:60",
        "2019-01-15T10:00:00",
        "2019-01-15 10:00:00.5",
        "2019-1-15 10:00:00",
        "2019-01-15",
    ],
}
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\xf3",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xf0\x9f\x9a",
]

ZONE_HEADER = "LocationID,Borough,Zone,service_zone"
ZONE_FILES = {
    "z/01.csv": [
        ZONE_HEADER,
        "1,North,Astoria,a",
        '2,North,Astoria,""',
        "",
        '"3", South ,"a, ""b""",',
    ],
    "z/02.csv": [ZONE_HEADER, "4,South,Astoria ,a", "007,,,", "20,x,y,z"],
    "z/03.csv": [ZONE_HEADER, "20,loses,to,02", "21,x,y,z"],
    "z/04.csv": [ZONE_HEADER, "21,free,after,03", "22,x,y,z"],
    "z/05.csv": [ZONE_HEADER, "22,loses,to,04", "23,x,y,z"],
    "z/06.csv": [
        '"broken header',
        "23,free,after,05",
        "5,,,",
        "24,x," + "é" * 255 + ",z",
    ],
    "z/07.csv": [ZONE_HEADER, "30,x,y,z", "30,x,y,z"],
    "z/08.csv": [ZONE_HEADER, ",x,y,z", "31,x,y,z"],
    "z/09.csv": [
        ZONE_HEADER,
        '"",x,y,z',
        "3000000000,x,y,z",
        f"32,x,{'y' * 256},z",
        "33,x",
        '34,x",y,z',
    ],
    "z/10.csv": [ZONE_HEADER],
}


class EdgeCaseDataGenerator:
    def __init__(self, seed, size):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size

    def tables(self):
        yellow_months = ["2019-01", "2019-02", "2019-04", "2018-11"]
        yellow_rows = [
            (self.pick(yellow_months), *row) for row in self.trips(YELLOW_TRIP_SCHEMA)
        ]
        month_field = pa.field("source_month", "string")
        return {
            "taxi_zone": (to_arrow_schema(DATASET_ZONE), ZONES),
            "trip": (to_arrow_schema(DATASET_TRIP), self.trips(DATASET_TRIP)),
            "yellow_trip": (
                to_arrow_schema(YELLOW_TRIP_SCHEMA).insert(0, month_field),
                yellow_rows,
            ),
            "fhv_trip": (to_arrow_schema(FHV_TRIP_SCHEMA), self.fhv_trips()),
            "zone_csv": (to_arrow_schema(LINE_SCHEMA), make_line_rows(ZONE_FILES)),
            "green_csv": (
                to_arrow_schema(LINE_SCHEMA),
                make_line_rows(self.green_files()),
            ),
            "yellow_csv": (
                to_arrow_schema(LINE_SCHEMA),
                make_line_rows(self.yellow_files()),
            ),
            "fhv_csv": (to_arrow_schema(LINE_SCHEMA), make_line_rows(self.fhv_files())),
            "topic_message": (to_arrow_schema(MESSAGE_SCHEMA), self.messages()),
        }

    def chance(self, probability):
        return self.random.random() < probability

    def later(self, timestamp, fractional_seconds=(0,)):
        return timestamp + timedelta(
            seconds=self.pick(OFFSET_SECONDS) + self.pick(fractional_seconds)
        )

    def ride_times(self):
        fractional_seconds = (0, 0, 0, 0.25, 0.999999)
        pickup = self.later(at(self.pick(TIMESTAMPS)), fractional_seconds)
        return [
            None if self.chance(0.05) else time
            for time in (pickup, self.later(pickup, fractional_seconds))
        ]

    def value(self, field):
        if "location" in field.name:
            return self.pick(LOCATION_IDS)
        if field.dataType in (FLOAT, DOUBLE):
            return self.pick(EXTREME_AMOUNTS if self.chance(0.15) else AMOUNTS)
        return self.pick(
            ["N", "n", "", None] if field.dataType == TEXT else [1, 1, 1, 2, 3, 0, None]
        )

    def trips(self, schema):
        total_index = schema.names.index("total_amount")
        rows = []
        for _ in range(self.size):
            row = [self.value(field) for field in schema]
            row[1:3] = self.ride_times()
            rows += [tuple(row)] * self.pick([1, 1, 1, 2, 3])
            if row[total_index] and self.chance(0.2):
                row[total_index] = -row[total_index]
                rows += [tuple(row)] * self.pick([1, 2])
        return rows

    def fhv_trips(self):
        bases = [*BASES, "two\nlines", "return\r"]
        rows = []
        for index in range(self.size):
            location_ids = self.pick(ID_TEXTS), self.pick(ID_TEXTS)
            base = self.pick(bases) if self.chance(0.9) else f"chain{index % 12}"
            affiliated_base = (
                self.pick([base, None]) if base in bases else f"CHAIN{index % 12 + 1}"
            )
            flag = self.pick(["1", "1", "1", " 1", None])
            rows += [
                (base, *self.ride_times(), *location_ids, flag, affiliated_base)
            ] * self.pick([1, 1, 2])
        return rows

    def field_text(self, field, error_rate):
        if "base" in field.name:
            return self.pick(BASES) or ""
        if "location" in field.name and error_rate:
            return self.pick(ID_TEXTS) or ""
        kind_by_type = {TIMESTAMP_NTZ: "time", FLOAT: "number", DOUBLE: "number"}
        kind = (
            "text"
            if "flag" in field.name
            else kind_by_type.get(field.dataType, "whole")
        )
        if self.chance(error_rate):
            return self.pick(INVALID_TEXTS[kind])
        if self.chance(0.08):
            return ""
        if kind == "time":
            return self.pick(["", "", " "]) + self.later(
                at(self.pick(TIMESTAMPS))
            ).isoformat(" ")
        return self.pick(VALID_TEXTS[kind])

    def field_texts(self, fields, error_rate):
        texts = [self.field_text(field, error_rate) for field in fields]
        if self.chance(error_rate * 3):
            return self.pick(
                [texts[: self.random.randint(1, len(texts))], [*texts, "more"]]
            )
        return texts

    def csv_line(self, fields, error_rate):
        csv_values = []
        for text in self.field_texts(fields, error_rate):
            is_quoted = (
                "," in text or '"' in text or self.chance(0.03 if text else error_rate)
            )
            csv_values.append(
                '"' + text.replace('"', '""') + '"' if is_quoted else text
            )
        line = ",".join(csv_values)
        malformed_lines = ["", f'"{line}', f'x"{line}', f'{line},"a"b', " "]
        return self.pick(malformed_lines) if self.chance(error_rate * 2) else line

    def csv_file(self, header, fields, error_rate, num_records=None):
        return [
            header,
            *(
                self.csv_line(fields, error_rate)
                for _ in range(num_records or self.size // 8)
            ),
        ]

    def green_files(self):
        header = ",".join(GREEN_TRIP_SCHEMA.names)
        unknown_zone_line = "1,,,N,1,99,1" + "," * 13
        return {
            "a/sound.csv.gz": [
                *self.csv_file(header, GREEN_TRIP_SCHEMA, 0, self.size),
                "",
            ],
            "a/late_fault.csv": [
                *self.csv_file(header, GREEN_TRIP_SCHEMA, 0, 100),
                header,
            ],
            "a/orphan.csv": [
                *self.csv_file(header, GREEN_TRIP_SCHEMA, 0),
                unknown_zone_line,
            ],
            "b/dirty.csv.gz": self.csv_file(header, GREEN_TRIP_SCHEMA, 0.05, self.size),
            "b/broken_header.csv": self.csv_file('a,"b', GREEN_TRIP_SCHEMA, 0),
            "b/empty_header.csv": self.csv_file("", GREEN_TRIP_SCHEMA, 0),
            "b/header_only.csv": [header],
        }

    def yellow_files(self):
        header = ",".join(YELLOW_TRIP_SCHEMA.names)
        reversed_fields = YELLOW_TRIP_SCHEMA.fields[::-1]
        edge_case_header = 'VendorID,VENDORID,file_path,fields,"a.b, c",`tick`, spaced ,,positions,Fare_Amount'
        return {
            "a/yellow_tripdata_2019-01.csv.gz": self.csv_file(
                header.upper(), YELLOW_TRIP_SCHEMA, 0
            ),
            "b/yellow_tripdata_2019-01.csv.gz": self.csv_file(
                edge_case_header, YELLOW_TRIP_SCHEMA, 0.05
            ),
            "c/yellow_tripdata_2019-01.csv.gz": self.csv_file(
                f'"{header}', YELLOW_TRIP_SCHEMA, 0.05
            ),
            "a/yellow_tripdata_2019-03.csv.gz": self.csv_file(
                header, YELLOW_TRIP_SCHEMA, 0.05, self.size
            ),
            "a/yellow_tripdata_2019-04.csv.gz": [header, "", 'only"malformed'],
            "a/yellow_tripdata_2019-05.csv.gz": [header],
            "yellow_tripdata_2019-08.csv.gz": self.csv_file(
                ",".join(YELLOW_TRIP_SCHEMA.names[::-1]), reversed_fields, 0
            ),
            "a/yellow_tripdata_2019-09.csv.gz": self.csv_file(
                header, YELLOW_TRIP_SCHEMA, 0.05
            ),
            "a/yellow_tripdata_2018-12.csv.gz": self.csv_file(
                header, YELLOW_TRIP_SCHEMA, 0
            ),
            "a/yellow_tripdata_2019-13.csv.gz": self.csv_file(
                header, YELLOW_TRIP_SCHEMA, 0
            ),
            "a/old_yellow_tripdata_2019-01.csv.gz": self.csv_file(
                "", YELLOW_TRIP_SCHEMA, 0
            ),
        }

    def fhv_files(self):
        header = ",".join(FHV_TRIP_SCHEMA.names)
        return {
            "a/dirty.csv": self.csv_file(header, FHV_TRIP_SCHEMA, 0.1, self.size),
            "a/head.csv": [header, "", 'bad"', header, '""', ",", "fifth", "sixth"],
        }

    def message_value(self, schema):
        value = ", ".join(self.field_texts(schema, 0.03)).encode()
        if self.chance(0.05):
            insert_at = self.random.randint(0, len(value))
            return value[:insert_at] + self.pick(INVALID_UTF8_BYTES) + value[insert_at:]
        if self.chance(0.08):
            return self.pick(
                [None, b"", b"\xff", b"\xfe", value.replace(b", ", b","), value + b"\n"]
            )
        return value

    def messages(self):
        schemas = {
            "green_tripdata": GREEN_TRIP_SCHEMA,
            "fhv_tripdata": FHV_TRIP_SCHEMA,
            "Green_tripdata": FHV_TRIP_SCHEMA,
        }
        rows = []
        for topic, schema in schemas.items():
            offset = -3
            for _ in range(self.size):
                value = self.message_value(schema)
                key = self.pick([b"1", b"2", b"", b"\xff", None])
                for _ in range(self.pick([1, 1, 1, 2])):
                    offset += self.pick([1, 1, 1, 1, 2, 70_000])
                    arrival_time = self.later(
                        at(self.pick(TIMESTAMPS)) + timedelta(hours=2), (0, 0.5)
                    )
                    rows.append(
                        (
                            self.pick([0, 0, 1, 7]),
                            offset,
                            arrival_time,
                            key,
                            value,
                            topic,
                        )
                    )
        return rows


def write_edge_case_dataset(folder, seed=0, size=400):
    generator = EdgeCaseDataGenerator(seed, size)
    for name, (schema, rows) in generator.tables().items():
        shuffled = generator.random.sample(rows, len(rows))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in shuffled], schema
        )
        pq.write_table(table, table_path(folder, name))
