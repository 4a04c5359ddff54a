import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from retailmine.llm import sequences

DEFINITION = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_files_hold_the_ids_of_every_document_in_order(spark, tmp_path, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    odd = [(-3, None), (-2, ""), (-1, "Ö ö x\x1cy <|endoftext|> 's  it's\r\n"), (10**9, "word " * 30_000)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).repartition(5)
    plain = Tokenizer.from_file(DEFINITION)
    plain.encode_special_tokens = True
    with open(DEFINITION, encoding="utf-8") as file:
        files = sequences.write_sequences(docs, file.read(), 2, str(tmp_path / "out"), length=128)
    found = {r.id: (r.start, r.n_tokens, r.ids_crc32) for r in sequences.read_documents(spark, files).collect()}
    start, want = 0, {}
    for row in sorted(docs.collect()):
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
        want[row.doc_id] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert found == want
    for file in files.collect():
        with pa.memory_map(f"{file.path}.arrow") as source:
            table = pa.ipc.open_file(source).read_all()
        assert table["input_ids"].type.list_size == 128
        assert sum(map(sum, table["mask"].to_pylist())) == file.n_tokens


def test_odd_and_empty_tables(spark, tmp_path, odd_documents):
    with open(DEFINITION, encoding="utf-8") as file:
        definition = file.read()
    for name, frame in (("a", odd_documents), ("b", odd_documents.limit(0))):
        files = sequences.write_sequences(frame, definition, 2, str(tmp_path / name))
        assert sequences.read_documents(spark, files).count() == frame.count()
