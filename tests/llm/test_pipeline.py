"""The pipeline over a small corpus of made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    text = lambda i: " ".join(f"word{(i * 37 + j * j) % 997}" for j in range(60))
    rows = [(i, text(i), ("en", "fr")[i % 2], f"s{i % 3}", None) for i in range(40)]
    rows += [(100, text(3), None, "s0", 5), (101, "12 34", "en", None, 5), (102, None, None, None, None), (103, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Further columns with names that stages use themselves.
    own = ["row", "owner", "_letter", "score", "lang_pred", "kept", "n_removed", "size", "copies", "component", "further_columns", "a.b"]
    docs = docs.select(*[F.col("doc_id").alias(c) for c in own[:6]], "*", *[F.col("doc_id").alias(c) for c in own[6:]])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen, columns = [], docs.columns
    for number, (_, function) in enumerate(corpus_pipeline.STAGES[:-1]):
        function(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns
        assert all(r[c] == r.doc_id for r in docs.collect() for c in own)
        seen.append(sorted(r.doc_id for r in docs.collect()))
    assert seen[0] == [*range(40), 100]
    assert seen[1] == seen[2] == list(range(40))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(seen[3])
