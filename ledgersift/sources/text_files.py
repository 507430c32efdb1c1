"""Read text files, always treating each file's first line as its header.

Spark's CSV reader uses the first non-blank line as the header and applies one file's header to all files.
To avoid that, lines are read as plain text, assigned ids and parsed once into a scratch table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgersift.operators.joins import join_groups
from ledgersift.workspace import materialize

# Maximum file count for broadcasting per-file metadata. Above this, joining it to the lines needs a shuffle.
FEW_FILES = 20_000


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file, or a folder recursively, into rows of `file`, `block` offset and `line_text`."""
    return reader.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


@dataclass(frozen=True)
class ParsedFiles:
    """A materialized table of parsed `lines`. Sorting by `block`, then `line_id`, gives each file's line order."""

    lines: DataFrame
    are_few: bool

    @classmethod
    def of(
        cls, lines: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
    ) -> ParsedFiles:
        """Apply `parse_fn` and materialize the result. `lines` must be whole, unshuffled files from `read_lines`."""
        with_ids = lines.withColumn("line_id", F.monotonically_increasing_id())
        return cls(
            materialize(parse_fn(with_ids).drop("line_text")),
            0 < len(lines.inputFiles()) <= FEW_FILES,
        )

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Return one row per `file` with `header_id`, `line_count` and `aggregates`, which must be bounded in size."""
        files = self.lines.groupBy("file").agg(
            F.min(_id_in_first_block()).alias("header_id"),
            F.count("*").alias("line_count"),
            *aggregates,
        )
        return (
            files.sparkSession.createDataFrame(files.toArrow())
            if self.are_few
            else materialize(files)
        )

    def data_lines(self, files: DataFrame) -> DataFrame:
        """Return the non-header lines joined to `files`, the per-file metadata from `summarize`."""
        is_data = F.col("line_id") != F.col("header_id")
        if self.are_few:
            return self.lines.join(F.broadcast(files), "file").where(is_data)
        return join_groups(self.lines, files, ["file"], "line_count", where=is_data)


def get_header_value(value: Column) -> Column:
    """Build an aggregate for `summarize` that returns `value` from the file's first line."""
    return F.min_by(value, _id_in_first_block())


def _id_in_first_block() -> Column:
    return F.when(F.col("block") == 0, F.col("line_id"))
