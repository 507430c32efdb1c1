"""Queries that run each operator with its production settings on the tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.chat import ChatFormatter
from ledgersift.llm.decontamination import Decontaminator
from ledgersift.llm.embedding_dedup import group_similar_embeddings
from ledgersift.llm.lattice import PieceModel
from ledgersift.llm.line_templates import TemplateTree
from ledgersift.llm.lm_scoring import score_documents
from ledgersift.llm.near_dedup import NearDuplicateDetector
from ledgersift.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_pieces
from ledgersift.llm.personal_data import DISCOVERED, RULES, PiiDetector
from ledgersift.llm.quality import fit_quality_classifier, classify_documents
from ledgersift.llm.repeats import remove_repeats
from ledgersift.llm.tables import read_table
from ledgersift.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
SCORING_VOCABULARY = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited, and which one."""
    return Decontaminator().report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate from each document: lines whose template recurs across documents."""
    return TemplateTree().clean_texts(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document piece in the 2048-token training sequences."""
    return packing_manifest(read_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 token ids."""
    return assemble_sequences(
        pack_pieces(_pieces(read_table(spark, folder, "documents")))
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render the conversations that are not a prefix of another as ChatML, with the spans to train on."""
    return ChatFormatter().render(read_table(spark, folder, "conversations"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts per kind and a digest of the rule matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    doc_spans = PiiDetector().find(read_table(spark, folder, "documents"))
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span.kind != DISCOVERED)), 256
    ).alias("base_sha256")
    return doc_spans.select(
        "doc_id",
        *map(count_spans, RULES),
        digest,
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's group and its number of neighbors with a cosine similarity of at least 0.9."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log10 probability of every document, holding one seventh of them out of training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = PieceModel.from_sentencepiece(resolve_tokenizer_path(SCORING_VOCABULARY))
    return score_documents(read_table(spark, folder, "documents"), model, is_held_out)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is kept as the representative."""
    return NearDuplicateDetector().classes(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the 100-byte substrings that occurred earlier in the corpus."""
    return remove_repeats(read_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remaining text."""
    return texts_without_repeats(spark, folder).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probabilities of being junk or toxic, and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    classifier = fit_quality_classifier(documents, read_table(spark, folder, "labels"))
    return classify_documents(documents, classifier, *document_site())


def document_site() -> tuple[Column, Column]:
    """Return `source` and `lang` as the host and path columns, since the `documents` table has no URL."""
    return F.col("source"), F.col("lang")


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed pieces of `documents`, with a checksum in place of their token ids."""
    return pack_pieces(
        _pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _pieces(documents: DataFrame) -> DataFrame:
    return tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
