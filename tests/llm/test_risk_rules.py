import math
import re
from collections import Counter

from sparkworks.llm import risk_rules


def plain_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(re.findall("[A-Z]", text)))


def test_metrics_of_odd_texts():
    for text in ["", " \n\t", "a", "a b c", "a a a a", "A b\x85c é# d|\nA b\x85c é# d|\n\n \n", "x y z q x y z\x1cw x y z",
                 "日本 語 <b> \U0001f600 " * 3, "one two " * 200]:
        assert risk_rules.measure(text.encode()) == plain_metrics(text), text


def test_metrics_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = risk_rules.measured(docs, "lang").drop("stratum").collect()
    want = [(r.doc_id, *plain_metrics(r.text or "")) for r in docs.collect()]
    assert sorted(map(tuple, got)) == sorted(want)


def test_binomial_bound_is_exact():
    for n, rate, error in [(50, 0.02, 0.01), (300, 0.02, 0.01), (1000, 0.1, 0.05), (1000, 0.01, 0.3)]:
        total, k = 0.0, -1
        while total + math.comb(n, k + 1) * rate ** (k + 1) * (1 - rate) ** (n - k - 1) <= error:
            k += 1
            total += math.comb(n, k) * rate ** k * (1 - rate) ** (n - k)
        assert risk_rules.most_rejections(n, rate, error) == k
    assert 9_900_000 < risk_rules.most_rejections(10**9, 0.01, 0.001) < 10**7


def test_rules_reject_bad_and_bound_good(spark):
    # Made-up texts: good ones carry up to 0.4 symbols a word, bad ones two.
    words = " ".join(f"w{i}" for i in range(100))
    rows = [(i, words + " #" * (i % 40), "en") for i in range(2000)]
    rows += [(i, words + "## " * 100, "en") for i in range(2000, 2300)]
    rows += [(3000, words + "## " * 100, "xx"), (3001, words, None), (3002, None, "en"), (None, words, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 2000)) for i in range(2300)] + [(5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in risk_rules.apply_rules(docs, labels).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(2000)) and got[3001].kept and got[None].kept
    assert not any(got[i].kept for i in range(2000, 2300)) and "symbols" in got[2000].broken_rules
    assert not got[3000].kept  # a stratum without labels takes the overall cutoff
    assert got[3002].base_failed and not got[3002].kept
    assert risk_rules.apply_rules(docs, labels.limit(0)).where("not base_failed and not kept").count() == 0
    assert risk_rules.apply_rules(docs.limit(0), labels).count() == 0


def test_overall_cutoff_needs_the_labels_of_each_stratum(spark):
    # Made-up texts: prose has symbols only when it is bad, good code is full of them.
    words, symbols = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}##" for i in range(60))
    rows = [(i, words, "prose") for i in range(3000)] + [(i, symbols, "prose") for i in range(3000, 3300)]
    rows += [(i, symbols, "code") for i in range(4000, 4020)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], int(not 3000 <= r[0] < 3300)) for r in rows], "doc_id long, quality int")
    got = {r.doc_id: r for r in risk_rules.apply_rules(docs, labels).collect()}
    assert not any(got[i].kept for i in range(3000, 3300))
    assert all(got[i].kept for i in range(4000, 4020))
