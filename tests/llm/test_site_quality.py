from pyspark.sql import functions as F

from sparkworks.llm import site_quality
from tests.conftest import sf_dir


def test_sites_shift_doubtful_documents(spark):
    # Made-up texts: good ones have no symbols, bad ones one a word, doubtful ones half of that.
    text = lambda symbols: " ".join(f"word{i}{'#' * (i % 10 < symbols)}" for i in range(60))
    rows = [(i, text(0 if i % 2 else 10), "mixed", "en") for i in range(400)]
    rows += [(1000 + i, text(0), "fine", "en") for i in range(300)] + [(2000 + i, text(10), "junk", "en") for i in range(300)]
    rows += [(3000, text(5), "fine", "en"), (3001, text(5), "junk", "en"), (3002, text(5), "new", "en"),
             (3003, None, None, None), (None, text(0), "fine", None), (1000, text(0), "fine", "en")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, lang string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in site_quality.assess(docs, labels).collect()}
    assert all(got[i].kept == (i % 2 == 1) for i in range(400))
    assert all(got[1000 + i].kept and not got[2000 + i].kept for i in range(300))
    assert got[3000].score > got[3002].score > got[3001].score  # sparse sites lie in between
    assert got[3000].path_share > 0.9 and got[3001].path_share < 0.1
    left = site_quality.without_rejected(docs, labels)
    assert left.columns == docs.columns and left.where("doc_id is null").count() == 1
    named = docs.withColumns({"rejected_id": F.lit(1), "kept": F.lit(1)})
    assert site_quality.without_rejected(named, labels).count() == left.count()
    assert site_quality.assess(docs, labels.limit(0)).where("not kept").count() == 0
    assert site_quality.assess(docs.limit(0), labels).count() == 0


def test_documents_match_labels(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    judged = site_quality.assess(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).collect()
    assert dict(right)[1] > 0.98 and dict(right)[0] > 0.8
