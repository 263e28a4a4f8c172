"""The corpus stages on documents whose ids are missing or repeated.

All texts are made up for the tests.
"""

import corpus_pipeline
from tests.llm.test_text_operators import words


def test_missing_and_repeated_ids(spark, tmp_path):
    item, *texts = (" ".join(words(60, seed)) for seed in range(6))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked = f"{texts[0]} {item}"
    rows = [(None, texts[1]), (None, texts[1]), (3, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4])]
    rows += [(None, leaked), (7, leaked + " more"), (8, None), (8, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    expected = [(3, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, leaked + " more"), (8, None), (None, None)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted((r for r in rows if item not in (r[1] or "")), key=str)
