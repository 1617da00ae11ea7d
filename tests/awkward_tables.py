"""Edge-case data for small giveaway tables: nulls, NaN, ties, duplicates and malformed text.

All data is synthetic, including the deliberately corrupted lines.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabforge.sources.schemas import TABLE_SCHEMAS
from tests.support import INF, NAN

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

HEADER = "serial no.,Game,Start,End,Genre"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
TITLES = [
    None,
    "",
    " padded ",
    'Say "when", 2',
    "back\\slash\\",
    "e\N{COMBINING ACUTE ACCENT} \N{GAME DIE}",
    "Part \N{ROMAN NUMERAL FOUR}\N{SUPERSCRIPT TWO}",
    "Part \N{ARABIC-INDIC DIGIT THREE}",
]
VALID_DATES = [
    "1-2-2019",
    "01-02-2019",
    "9-02-2019",
    "31-12-2018",
    "29-02-2024",
    "10-10-1582",
]
INVALID_DATES = [
    None,
    "",
    "31-02-2019",
    "29-2-1900",
    "1-2-19",
    " 1-2-2019",
    "1-2-2019\n",
]
INVALID_DATES += [
    "2019-02-01",
    "1/2/2019",
    "0-1-2019",
    "1-13-2019",
    "1-1-0000",
    "001-2-2019",
]
GENRES = [
    None,
    "",
    " ",
    "Other",
    "Unknown",
    "other",
    "ARPG",
    "faction\r\nPUZZLE",
    "Simulator",
]
GENRES += [
    "open-world",
    "open\N{NON-BREAKING HYPHEN}world",
    "big AAA horror",
    "FPS, strategy",
]
# These two values sort in the opposite order in UTF-16.
GENRES += ["\N{FULLWIDTH TILDE}", "\N{GAME DIE}"]
CSV_LINES = [
    "",
    "\r",
    "1,a,b,c,d",
    '"2","a ""b"", c","","x",\r',
    "3,a,b,c",
    "4,a,b,c,d,e",
    '5,a"b,c,d,e',
    '6,"a"b,c,d,e',
    '7,"open,c,d,e',
    "8.5,a,b,c,d",
    ",a,b,c,d",
    "-9,1,2.,.5e-3,1e",
    "1234567890123456789,1,2,3,4",
    '010, a ,\\,"\\",d\r\r',
    BOM + "11,a,b,c,d",
    '12,"' + 'long ""text"", ' * 3000 + '",b,c,d',
    HEADER,
]
HEADERS = [
    HEADER,
    BOM + HEADER + "\r",
    HEADER + " ",
    '"x",,"",y,z',
    'bro"ken',
    "",
    "1,a,b,c",
]
NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, 1.0, 2.5, 2.5, 4.25, 900.0]
TIMESTAMPS = [
    None,
    *[datetime(2024, 3, day, hour, tzinfo=UTC) for day in (1, 2) for hour in (0, 23)],
]
TIMESTAMPS += [datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named giveaway table's schema."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_empty_tables(data_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)
