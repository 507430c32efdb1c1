"""Write and read headerless CSV exports for downstream tools."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.sources.folders import list_names

_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null marker that never occurs, an empty field still reads as null, but `""` reads as an empty string.
_READ_OPTIONS = {
    "nullValue": "\0",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Matches the files and folders left by a completed or interrupted export.
_EXPORT_ENTRY_PATTERN = re.compile(
    r"\.?(part-.*\.csv(\.\w+)?|_SUCCESS|_temporary)(\.crc)?"
)


def export_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to `folder` as CSV, overwriting any previous export.

    Raises FileExistsError if the folder contains anything else, so a mistyped path cannot delete unrelated data.
    """
    unexpected = [
        name
        for name in list_names(df.sparkSession, folder)
        if not _EXPORT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} is not an earlier export: it holds {unexpected[0]}."
        )
    # Cast timestamps to string so that fractional seconds are written only when nonzero.
    timestamp_cols = {
        name: F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_cols).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        folder
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Read the output of `export_csv`. If no value spans lines, disable `multi_line` to make files splittable."""
    return (
        spark.read.schema(schema)
        .options(multiLine=multi_line, **_CSV_OPTIONS, **_READ_OPTIONS)
        .csv(folder)
    )
