import random

import numpy as np

from sparkworks.llm import paragraphs, passages


def test_equal_runs_share_an_anchor():
    rng = np.random.default_rng(3)
    for _ in range(300):
        shared = rng.integers(1, 2**63, passages.LEAST, np.uint64)
        codes = [set(passages.anchors(np.concatenate((
            rng.integers(1, 2**63, rng.integers(0, 80), np.uint64), shared,
            rng.integers(1, 2**63, rng.integers(0, 80), np.uint64))))[1].tolist()) for _ in range(2)]
        assert codes[0] & codes[1]
    for said in ([7], [7, 8], [7, 8, 9]):  # over and over
        assert len(passages.anchors(np.resize(np.array(said, np.uint64), 10_000))[0]) < 1000


def test_word_bounds():
    for text in ("", " ", "a", " añ\u3000b\x1c😀c\x85\n ", "la la"):
        assert [text[a:b] for a, b in passages.word_bounds(text)] == text.split()


def test_repeats_within_other_text(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"Wé{rng.randrange(10**7)}" for _ in range(n))
    short, exact, long, twice, line = words(49), words(50), words(3000), words(70), words(60)
    rows = [(1, f"{words(40)} {exact} {words(30)}\n{line}"), (2, f"{words(7)} {exact.upper()}  {words(90)}"),
            (3, f"{words(20)} {short} {words(30)}"), (4, f"{words(33)} {short} {words(30)}"),
            (5, f"{words(300)} {long} {words(10)}"), (6, f"{long}, {words(4000)}"), (6, f"{long}, {words(4000)}"),
            (7, f"{words(60)} {twice} {words(60)} {twice} {words(9)}"), (8, None), (9, ""), (10, "la " * 5000),
            (None, f"{words(80)} {exact} {words(80)}"), (12, f"{words(99)} {exact}"), (13, f"{exact} {words(99)}"), (14, f"{words(9)}\n{line}")]
    docs = spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], "doc_id long, text string, start string, n_chars int")
    got = {(r.doc_id, r.kept_doc_id, r.n_words) for r in passages.repeated_passages(docs).collect()}
    assert got == {(2, 1, 50), (None, 1, 50), (12, 1, 50), (13, 1, 50), (6, 5, 2999), (14, 1, 60),
                   (6, 6, 50)}  # two texts with this id go on with a comma where the fifth has none
    texts = dict(reversed(rows))
    for r in passages.repeated_passages(docs.where("doc_id in (1, 2, 12)")).collect():
        assert texts[r.doc_id][r.start:r.start + r.length].lower() == exact.lower()
        assert texts[r.kept_doc_id][r.kept_start:].startswith(exact)
    assert {r.kind for r in paragraphs.all_repeats(docs).collect()} == {"paragraph", "passage"}
    left = paragraphs.without_repeats(docs)
    assert left.dtypes == docs.dtypes
    left = left.collect()
    assert len(left) == len(rows) and sum(exact.lower() in (r.text or "").lower() for r in left) == 1
    assert all(r.n_chars == len(r.text or "") for r in left)
    assert {r.doc_id: r.text for r in left}[7] == texts[7] and {r.doc_id: r.text for r in left}[3] == texts[3]
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_overlapping_spans_are_cut_once():
    assert passages.without_spans("0123456789", [(4, 3), (1, 2), (5, 1), (6, 3)]) == "039"


def test_passages_with_a_common_lead(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(10**7)}" for _ in range(n))
    lead = words(45)  # the first document has it too, so it shares under 50 words with the others
    rows = [(0, f"{words(30)} {lead} {words(30)}")]
    for i in range(1, 41):
        passage = f"{lead} {words(10)}"
        rows += [(i, f"{words(30)} {passage} {words(30)}"), (100 + i, f"{words(20)} {passage} {words(40)}")]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept_doc_id, r.n_words) for r in got) == [(100 + i, i, 55) for i in range(1, 41)]
