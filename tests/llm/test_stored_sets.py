from shoplens.llm.near_duplicates import shingled


def test_shingle_sets_are_kept_as_a_compressed_table(spark):
    docs = spark.createDataFrame([(1, "a short text"), (2, "a short text"), (3, None)], "doc_id long, text string")
    sets = shingled(docs)
    assert sets.inputFiles() and all(file.endswith(".zstd.parquet") for file in sets.inputFiles())
    assert {(r.doc_id, r.n_shingles, r.copy_of) for r in sets.collect()} == {(1, 1, 1), (2, 1, 1), (3, 0, 3)}
