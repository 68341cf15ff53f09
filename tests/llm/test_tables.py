"""Which documents models learn from."""

from __future__ import annotations

from zlib import crc32

from jobsift.llm.tables import held_out


def test_held_out_ids_with_nulls(spark):
    ids = [None, *range(40)]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", held_out("doc_id").alias("out")).collect()
    assert {r["doc_id"]: r["out"] for r in rows} == {i: crc32(b"" if i is None else str(i).encode()) % 4 == 2 for i in ids}
