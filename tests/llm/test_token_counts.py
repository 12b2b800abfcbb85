from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from tokenizers import Tokenizer

from cinelake.llm.token_counts import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from cinelake.llm.tokens import load_encoder
from cinelake.sources.store import TableStore
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.support import collect_sorted_tuples


def counts(spark, *rows):
    return with_conflicting_columns(
        table(
            spark, "source string, lang string, tokenizer string, n_tokens long", rows
        )
    )


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_counts_match_reference_tokenizer(spark, file, by_word):
    encoder = load_encoder(file, by_word=by_word)
    tokenizer = Tokenizer.from_str(encoder.definition)
    expected = [
        (n, len(tokenizer.encode(text or "").ids), encoder.name)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_TEXTS).withColumnRenamed("lang", "n_tokens"), encoder
    )
    assert (
        collect_sorted_tuples(counts_df, "doc_id", "n_tokens", "tokenizer") == expected
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    web_row = ("web", "en", "v1", 10)
    book_row = ("book", "de", "v1", 5)
    null_row = (None, None, "v1", None)
    ledger.commit(
        "1",
        insert_deltas(
            counts(spark, web_row, web_row, book_row, null_row, ("web", "en", "v2", 7))
        ),
    )
    ledger.commit(
        "2",
        update_deltas(counts(spark, web_row), counts(spark, ("web", "fr", "v1", 12))),
    )
    ledger.commit("3", delete_deltas(counts(spark, book_row)))
    assert ledger.commit("4", insert_deltas(counts(spark)))
    assert collect_sorted_tuples(ledger.totals()) == [
        (None, None, "v1", 1, 0),
        ("web", "en", "v1", 1, 10),
        ("web", "en", "v2", 1, 7),
        ("web", "fr", "v1", 1, 12),
    ]
    assert collect_sorted_tuples(ledger.changes("3")) == [("book", "de", "v1", -1, -5)]
    grand_totals_df = ledger.rollup().filter("all_sources AND all_langs")
    assert collect_sorted_tuples(
        grand_totals_df, "tokenizer", "n_documents", "n_tokens"
    ) == [("v1", 3, 22), ("v2", 1, 7)]


def test_batch_commit_is_idempotent_across_crashes_and_retries(
    spark, tmp_path, monkeypatch
):
    def fail_before_commit(*_):
        raise OSError("the writer died before its commit")

    ledger = TokenLedger(spark, str(tmp_path))
    batch_df = insert_deltas(counts(spark, ("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", fail_before_commit)
        ledger.commit("1", batch_df)
    assert collect_sorted_tuples(TokenLedger(spark, str(tmp_path)).totals()) == []
    assert TokenLedger(spark, str(tmp_path)).commit("1", batch_df)
    assert not ledger.commit("1", batch_df)
    with pytest.raises(ValueError, match="never added"):
        ledger.commit("2", delete_deltas(counts(spark, ("web", "en", "v1", 11))))
    assert collect_sorted_tuples(ledger.totals()) == [("web", "en", "v1", 1, 10)]


def test_stream_counts_batch_exactly_once_after_post_commit_failure(
    spark, tmp_path, monkeypatch
):
    batch_df = counts(spark, ("web", "en", "v1", 10))
    original_commit = TokenLedger.commit

    def ingest_batch() -> TokenLedger:
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        ledger = TokenLedger(spark, f"{tmp_path}/ledger")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{tmp_path}/inbox"
        )
        ledger.follow("crawl", insert_deltas(stream_df)).awaitTermination()
        return ledger

    def fail_after_commit(*args) -> None:
        original_commit(*args)
        raise OSError("the writer died before Spark recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the writer died"
    ):
        patch.setattr(TokenLedger, "commit", fail_after_commit)
        ingest_batch()
    assert collect_sorted_tuples(ingest_batch().totals()) == [
        ("web", "en", "v1", 2, 20)
    ]
