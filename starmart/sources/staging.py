"""Stage extracts as CSV files that round-trip losslessly.

The files are UTF-8 with a header and RFC 4180 quoting. An empty field is null and a quoted empty
field is an empty string, so there is no null sentinel and "NULL" remains an ordinary string.
"""

import uuid

from pyspark.sql import DataFrame

from starmart.errors import MissingOutputError
from starmart.schema import Columns, conform, ddl
from starmart.storage.files import Location

# Multiline CSV files are not splittable (one task reads each), so limit their size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    # An explicit line separator stops the parser from rewriting carriage returns inside values.
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, columns: Columns, folder: Location) -> None:
    """Write `df` as CSV to a staging folder, which must not already exist."""
    writer = conform(df, columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(folder.uri)


def read_csv(folder: Location, columns: Columns) -> DataFrame:
    """Read staged CSV files, failing on an incomplete write, header mismatch or malformed value."""
    if not (folder / "_SUCCESS").exists() or not folder.count("*.csv"):
        raise MissingOutputError(f"no complete set of staged files in {folder.uri}")
    reader = folder.spark.read.schema(ddl(columns)).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        # Spark reads strings equal to this option as null; the default would null empty strings.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(folder.uri)
