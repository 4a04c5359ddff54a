import os

import tiktoken

from retailmine.llm import bpe
from tests.llm.conftest import ODD_TEXTS

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_a_reference_encoder_and_decode_to_the_text(spark, odd_documents, small_tables):
    ranks = bpe.read_ranks(RANKS)
    plain = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    stored = spark.read.parquet(f"{small_tables}/documents.parquet").select("text")
    for frame, at_least in ((odd_documents, len(ODD_TEXTS)), (stored, 100)):
        rows = bpe.round_trip(frame, RANKS).collect()
        assert len(rows) >= at_least
        for row in rows:
            assert row.token_ids == plain.encode_ordinary(row.text or "")
            assert bytes(row.decoded) == (row.text or "").encode()


def test_existing_id_column_is_replaced_and_empty_tables_work(spark):
    model = bpe.serialise_model(bpe.read_ranks(RANKS))
    docs = spark.createDataFrame([("ab", "old")], "text string, token_ids string")
    assert bpe.encode_texts(docs, model).first().token_ids
    assert bpe.encode_texts(docs.limit(0), model).count() == 0
