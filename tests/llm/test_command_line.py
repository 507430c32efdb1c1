"""Tests that the CLI writes an operator's actual output."""

from ledgersift.llm.__main__ import main
from tests.llm.made_up import documents, generate_text


def test_pack_writes_sequences_of_token_ids(spark, tmp_path):
    documents(spark, [(1, generate_text(1, 10)), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["pack", str(tmp_path), str(tmp_path / "out")])
    [sequence] = spark.read.parquet(str(tmp_path / "out")).collect()
    assert [piece.doc_id for piece in sequence.pieces] == [1, 2]
    assert len(sequence.ids) == 4 * sum(
        piece.length for piece in sequence.pieces
    ) and sequence.ids.endswith(bytes(8))
