"""Read and write the hospital registry and the incident archive as CSV with a header row (RFC 4180).

Files whose quoted values may contain line breaks are not splittable, so deliver such large tables as many files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from geodispatch.sources.tables import create_overwrite_writer

# Maps each CSV header to its table column name and data type.
CsvLayout = Mapping[str, tuple[str, str]]

HOSPITALS_LAYOUT: CsvLayout = {
    "FACILITY_ID": ("facility_id", "bigint"),
    "NAME": ("name", "string"),
    "X": ("x", "double"),
    "Y": ("y", "double"),
    "STATE": ("state", "string"),
    "STATUS": ("status", "string"),
    "BEDS": ("beds", "double"),
}
HOSPITALS_WITH_ICU_LAYOUT: CsvLayout = {
    **HOSPITALS_LAYOUT,
    "ICU_Beds": ("icu_beds", "int"),
}
ACCIDENTS_LAYOUT: CsvLayout = {
    "ID": ("id", "string"),
    "Severity": ("severity", "int"),
    "Start_Time": ("start_time", "string"),
    "Start_Lat": ("start_lat", "double"),
    "Start_Lng": ("start_lng", "double"),
    "Description": ("description", "string"),
}

# If the registry has no ID column, derive a surrogate key by hashing the facility's attributes.
_FALLBACK_EXPRS = {"FACILITY_ID": "xxhash64(NAME, X, Y, STATE, STATUS, BEDS)"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout, single_lines: bool = False
) -> DataFrame:
    """Read a CSV file or directory, matching columns by header name rather than position.

    Empty and malformed values become null, extra columns are ignored, and a missing required column raises an error.
    Set ``single_lines`` only if no value contains a line break; it lets Spark split a large file across tasks.
    """
    headers = spark.read.csv(
        path, multiLine=not single_lines, **_CSV_OPTIONS
    ).columns or list(layout)
    dtypes = {header.lower(): dtype for header, (_, dtype) in layout.items()}
    schema = ", ".join(
        f"`{header}` {dtypes.get(header.lower(), 'string')}" for header in headers
    )
    df = spark.read.csv(
        path, schema, multiLine=not single_lines, enforceSchema=False, **_CSV_OPTIONS
    )

    present_headers = {header.lower() for header in headers}
    column_exprs = _FALLBACK_EXPRS | {
        header: f"`{header}`" for header in layout if header.lower() in present_headers
    }
    if missing := [header for header in layout if header not in column_exprs]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(f"{column_exprs[header]} AS {name}" for header, (name, _) in layout.items())
    )


def write_csv(df: DataFrame, path: str, layout: CsvLayout) -> None:
    """Write the layout's columns to a directory of CSV files, overwriting any previous output."""
    renamed = df.selectExpr(
        *(f"{name} AS `{header}`" for header, (name, _) in layout.items())
    )
    create_overwrite_writer(renamed, path).csv(path, emptyValue="", **_CSV_OPTIONS)
