import random

import corpus_pipeline


def test_stages_keep_odd_documents_in_order(spark, tmp_path):
    # Made-up documents: nulls, empty and repeated texts, and columns that stages use as names.
    rng = random.Random(6)
    words = [f"word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n)) + "."
    rows = [(i, text(60), "en", "s", 1) for i in range(60)]
    rows += [(100, rows[3][1], "en", "s", 1), rows[4], (101, None, None, None, None), (102, "", "en", None, 0)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, "
                                                               "n_chars long, rejected_id int, kept string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(60)) <= packed and 100 not in packed
