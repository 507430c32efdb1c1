"""Build packed training sequences from raw documents: `python corpus_pipeline.py <corpus dir> <new output dir>`.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Stages accept nulls in any column, duplicate rows and extra columns of any name. Empty input gives empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm.decontamination import Decontaminator
from ledgersift.llm.line_templates import TemplateTree
from ledgersift.llm.near_dedup import NearDuplicateDetector
from ledgersift.llm.quality import drop_rejected, fit_quality_classifier
from ledgersift.llm.queries import document_site, packing_manifest
from ledgersift.llm.tables import read_table
from ledgersift.session import build_session
from ledgersift.workspace import materialize_and_clean_up, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on the `labels` table.

    Documents with no words are always dropped. Without labels, nothing else is.
    """
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, classifier, *document_site())


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template. All rows are kept, and null text stays null.

    The first document with a given template keeps its lines. Otherwise a large cluster of near-duplicates
    would lose all its text here, leaving the next stage no representative to keep.
    """
    return TemplateTree(keep_first=True).drop_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words form one cluster."""
    return NearDuplicateDetector().drop_copies(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text counts as a single EOS token."""
    return packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous = docs
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        release(previous)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "source", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.target)
