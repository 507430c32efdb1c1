"""Tab-separated bar files with the header `time open high low close volume`.

All files at any depth below the input are read. A file belongs to the instrument that a folder
`symbol=<name>` on its path names, or else to the one named like its first folder below the input.
Files that lie directly in the input belong to one instrument whose symbol is empty.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.parsing import (
    BAR_TIME_FORMAT,
    finite_or_null,
    parse_bar_time,
    parse_decimal,
)
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.sources.folders import absolute_path
from ledgersift.sources.tables import BAR_FIELDS, PRICE_FIELDS
from ledgersift.sources.text_files import (
    ParsedFiles,
    is_blank,
    get_header_value,
    read_lines,
)

# Maps each bar field to its column name in the file header.
_HEADER_NAMES = dict(
    zip(BAR_FIELDS, ("time", "open", "high", "low", "close", "volume"))
)

# Sort key for a symbol's lines: file path in natural sort order, then position within the file.
LINE_ORDER = ("file_order", "block", "line_id")

_MAX_HEADERS = 256


@dataclass(frozen=True)
class InferredLoad:
    """Non-blank data `lines` with their `symbol` and a unique `line_id`, plus load statistics."""

    lines: DataFrame
    undated_lines: int
    files: int
    has_symbols: bool


@dataclass(frozen=True)
class TypedLoad:
    """Complete `bars` with their `LINE_ORDER` columns, and `rejected` lines with their source `file`."""

    bars: DataFrame
    rejected: DataFrame


def read_inferred(
    spark: SparkSession, path: str, time_format: str = BAR_TIME_FORMAT
) -> InferredLoad:
    """Read bar files, taking column names from each file's header and inferring types from the values.

    Each column gets the narrowest type that parses all its values. Headers are case-insensitive, may list
    columns in any order and may include extra columns. A blank header falls back to the default header.
    Raises ValueError if a header is missing a bar field.
    """
    parsed = _split_lines(spark, path)
    normalized_header = F.transform(
        F.col("header.fields"), lambda name: F.lower(F.trim(name))
    )
    files = parsed.summarize(
        get_header_value(F.struct("is_blank", "fields")).alias("header")
    )
    files = files.withColumns(
        {
            "header": F.when(
                F.col("header.is_blank"), F.lit(list(_HEADER_NAMES.values()))
            ).otherwise(normalized_header),
            "symbol": _extract_symbol(spark, path),
        }
    )
    columns, file_count, has_symbols = _validate_headers(files)

    positions = F.array(
        *((F.array_position("header", name) - 1).cast("int") for name in columns)
    )
    lines = parsed.data_lines(
        files.withColumn("places", positions).drop("header")
    ).where(~F.col("is_blank"))
    raw_cols = (
        _get_field(F.col("places")[index]).alias(f"text_{index}")
        for index in range(len(columns))
    )
    lines = lines.select(*raw_cols, "symbol", "line_id")

    # Candidate parse expressions for each column, from the narrowest type to the raw string.
    time, *other_cols = map(F.col, lines.columns[: len(columns)])
    candidates = [[parse_bar_time(time, time_format), time]]
    candidates += [
        [_parse_integer(text), parse_decimal(text), text] for text in other_cols
    ]
    total, *valid_counts = lines.agg(
        F.count("*"), *(F.array(*map(F.count, exprs)) for exprs in candidates)
    ).first()
    typed_cols = [
        exprs[counts.index(counts[-1])].alias(name)
        for name, exprs, counts in zip(columns, candidates, valid_counts)
    ]
    return InferredLoad(
        lines.select(*typed_cols, "symbol", "line_id"),
        total - valid_counts[0][0],
        file_count,
        has_symbols,
    )


def conform_to_bar_schema(
    lines: DataFrame, time_format: str = BAR_TIME_FORMAT
) -> DataFrame:
    """Convert lines from `read_inferred` to the standard bar schema, regardless of the inferred types.

    A single malformed value makes a whole column infer as string, so values are parsed individually with
    the rules used for inference. Unparseable and non-finite values become null.
    """
    is_string = {name: dtype == "string" for name, dtype in lines.dtypes}

    def to_finite_double(name: str) -> Column:
        return finite_or_null(
            parse_decimal(F.col(name))
            if is_string[name]
            else F.col(name).cast("double")
        )

    time = F.col("time")
    volume = to_finite_double("volume")
    return lines.select(
        "symbol",
        (parse_bar_time(time, time_format) if is_string["time"] else time).alias(
            "bar_time"
        ),
        *(to_finite_double(_HEADER_NAMES[name]).alias(name) for name in PRICE_FIELDS),
        F.when(volume % 1 == 0, volume.try_cast("int")).alias("volume"),
        "line_id",
    )


def read_typed(spark: SparkSession, path: str) -> TypedLoad:
    """Read bar files by column position with an explicit, non-nullable schema. The time remains a string.

    Rejected lines keep the fields that parsed successfully and list the others in `missing`.
    """
    parsed = _split_lines(spark, path)
    file_order = F.regexp_replace(
        F.regexp_replace("file", r"(\d+)", "0" * 20 + "$1"), r"0*(\d{20,})", "$1"
    )
    files = parsed.summarize().withColumns(
        {"symbol": _extract_symbol(spark, path), "file_order": file_order}
    )
    time, *prices, volume = map(_get_field, range(len(BAR_FIELDS)))
    values = [
        time,
        *(finite_or_null(parse_decimal(price)) for price in prices),
        _parse_integer(volume),
    ]
    lines = with_columns_no_pushdown(
        parsed.data_lines(files).where(~F.col("is_blank")),
        dict(zip(BAR_FIELDS, values)),
    )

    is_complete = reduce(and_, (F.col(name).isNotNull() for name in BAR_FIELDS))
    missing = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in BAR_FIELDS)
    ).alias("missing")
    return TypedLoad(
        lines.where(is_complete).select("symbol", *BAR_FIELDS, *LINE_ORDER),
        lines.where(~is_complete).select("symbol", "file", *BAR_FIELDS, missing),
    )


def _split_lines(spark: SparkSession, path: str) -> ParsedFiles:
    parsed_cols = {
        "fields": F.split("line_text", "\t"),
        "is_blank": is_blank(F.col("line_text")),
    }
    return ParsedFiles.of(
        read_lines(spark.read, path), lambda lines: lines.withColumns(parsed_cols)
    )


def _validate_headers(files: DataFrame) -> tuple[list[str], int, bool]:
    """Validate headers and return all columns (bar fields first), the file count and whether any file has a symbol."""
    required = list(_HEADER_NAMES.values())
    layouts = (
        files.groupBy("header")
        .agg(F.min("file"), F.count("*"), F.max("symbol"))
        .take(_MAX_HEADERS + 1)
    )
    if len(layouts) > _MAX_HEADERS:
        raise ValueError(f"The bar files have over {_MAX_HEADERS} different headers.")
    for header, file, _, _ in layouts:
        if missing := [name for name in required if name not in header]:
            raise ValueError(f"The header of {file} lacks: {', '.join(missing)}.")
    extra = {name for header, *_ in layouts for name in header} - {
        "",
        "symbol",
        "line_id",
        *required,
    }
    return (
        required + sorted(extra),
        sum(count for _, _, count, _ in layouts),
        any(symbol for *_, symbol in layouts),
    )


def _extract_symbol(spark: SparkSession, path: str) -> Column:
    """Extract the symbol from the `file` URL. Values in `symbol=` partition folders are URL-encoded twice."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    depth = (
        re.sub(r"/[^/]*[*?\[{].*", "", absolute_path(spark, path))
        .rstrip("/")
        .count("/")
    )
    file_path = F.regexp_replace("file", "^[^/]*(//[^/]*)?", "")
    partition_value = F.regexp_extract(file_path, ".*/symbol=([^/]*)/", 1)
    folder_name = F.regexp_extract(file_path, f"^(?:/[^/]+){{{depth}}}/([^/]+)/", 1)
    # Spark writes an empty partition value under this name.
    partition_symbol = F.replace(
        url_decode(url_decode(partition_value)), F.lit("__HIVE_DEFAULT_PARTITION__")
    )
    return F.when(partition_value != "", partition_symbol).otherwise(
        url_decode(folder_name)
    )


def _get_field(place: Column | int) -> Column:
    return F.nullif(F.get("fields", place), F.lit(""))


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
