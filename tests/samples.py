"""Small synthetic datasets and builders for the tests."""

import csv
import io
import warnings
import zipfile
from datetime import UTC, date, datetime

from tallyhouse.plans.ingest.inspection import EXPECTED_HEADER
from tallyhouse.schema import DELIVERY, LINE, SALES
from tallyhouse.session import create_literal_df
from tallyhouse.sources.datasets import LAYOUTS

# Order 100 is an exact duplicate, 102 has a later conflicting version, and 104 has a zero price.
GOLDEN_CSV_ROWS = """\
Europe,France,Cereal,Online,H,2015-01-02,100,2015-01-05,10,20.00,12.00
Europe,France,Cereal,Online,H,2015-01-02,100,2015-01-05,10,20.00,12.00
Europe,Spain,Fruits,Offline,L,2015-01-02,101,2015-01-12,4,2.50,2.00
Asia,Japan,Cereal,Offline,C,2015-01-03,102,2015-01-03,5,20.00,12.00
Asia,Japan,Fruits,Online,M,2015-02-01,102,2015-02-09,99,2.50,2.00
Asia,India,Fruits,Online,M,2015-01-04,103,2015-01-10,8,2.50,2.00
Europe,France,Samples,Offline,H,2015-01-04,104,2015-01-08,3,0.00,0.00
"""
GOLDEN_CSV_FILE = f"{EXPECTED_HEADER}\n" + GOLDEN_CSV_ROWS.replace("\n", ",a note\n")

_TYPE_PARSERS = {
    "string": str,
    "date": date.fromisoformat,
    "bigint": int,
    "double": float,
}


def parse(text):
    """Parse CSV text into sales rows, treating empty fields as null."""
    parsers = {name: _TYPE_PARSERS[dtype] for name, dtype in SALES.items()}
    return [
        {
            name: parsers[name](field) if field else None
            for name, field in record.items()
        }
        for record in csv.DictReader(text.splitlines(), list(SALES))
    ]


def jan(day):
    return date(2015, 1, day)


def sale(order_id, day=2, **changes):
    """Build a valid row for load 1, ordered on ``day`` of January 2015, with column overrides."""
    load_metadata = {"load_no": 1, "loaded_at": datetime(2015, 2, 1, tzinfo=UTC)}
    order = {"order_id": order_id, "order_date": day and jan(day), "ship_date": jan(31)}
    return parse(GOLDEN_CSV_ROWS)[0] | load_metadata | order | changes


def frame(spark, rows, schema):
    return create_literal_df(
        spark, [[row[name] for name in schema] for row in rows], schema
    )


def sales(spark, *rows):
    return frame(spark, rows, SALES)


def deliveries(spark, *rows):
    return frame(spark, rows, DELIVERY)


def make_golden_df(spark, extra_csv_rows=""):
    return sales(spark, *parse(GOLDEN_CSV_ROWS + extra_csv_rows))


def make_csv_line(**changes):
    """Build a valid CSV line for a landing file, with optional field overrides."""
    defaults = dict(zip(SALES, GOLDEN_CSV_ROWS.splitlines()[0].split(","), strict=True))
    return ",".join((defaults | {"note": ""} | changes).values())


def lines(spark, *files):
    """Build a DataFrame from one list of lines per file, numbering files and lines from 1."""
    rows = [
        (file_id, line_no, text)
        for file_id, file_lines in enumerate(files, 1)
        for line_no, text in enumerate(file_lines, 1)
    ]
    return create_literal_df(spark, rows, LINE)


def make_zip(*members):
    """Build an uncompressed ZIP archive from (name, content) pairs, allowing duplicate names."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archives_df(spark, *contents):
    rows = [(n, f"{n}.zip", None, content) for n, content in enumerate(contents, 1)]
    return create_literal_df(spark, rows, LAYOUTS["source_archives"])
