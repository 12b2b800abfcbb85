from __future__ import annotations

from cinelake.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples


def test_writes_query_result_to_output_directory(spark, tmp_path):
    documents(spark, ["one two", None]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        ["packed_sequences", "--data", str(tmp_path), "--output", f"{tmp_path}/pieces"]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/pieces"), "doc_id", "length"
    ) == [(0, 3), (1, 1)]
