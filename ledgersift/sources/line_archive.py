"""Restore source text files from an archive table with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.session import get_shuffle_partitions


def restore_files(
    lines: DataFrame, folder: str, subfolders: Sequence[str] = ()
) -> None:
    """Write `(file_id, line_no, line_text)` rows as text files in a new folder, verbatim and in line order.

    Output is partitioned by the `subfolders` columns, then by `file_id`. A file must be written
    sequentially, so a single task writes it, using a sort that can spill to disk.
    """
    partition_cols = [*subfolders, "file_id"]
    (
        lines.repartition(get_shuffle_partitions(lines.sparkSession), *partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(folder)
    )
