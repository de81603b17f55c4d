"""Quality rules whose cutoffs bound how many good documents they reject.

A rule rejects a document when a ratio, such as symbols per word, exceeds a cutoff.
Labelled documents certify cutoffs per stratum (by default the language): a cutoff
is certified when so few good labelled documents exceed it that, were its true
rejection rate above the allowed one, an exact binomial test would see that few
with probability ``error`` at most. The allowed error is divided by the number of
rules and strata tested (Bonferroni). Rejections only fall as a cutoff rises, so
one test holds for all cutoffs of a rule and any certified one may be chosen: the
one that rejects most bad documents for each good one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sparkworks.llm.common import held, materialize, text_bytes

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

#: Ratio of each rule, in thousandths, rounded up.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
TOP = 10_000
FALSE_REJECTION_COST = 10


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found at least twice."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words])
    codes = ids
    for k in range(1, window):
        if k > 1 and len(known) >= 1 << 20:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes[:-1] * len(known) + ids[k:]
    _, place, counts = np.unique(codes, return_inverse=True, return_counts=True)
    again = counts[place] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(window):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The ``METRICS`` of one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (len(words), len(text.translate(None, NOT_CHARACTERS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(text) - len(text.translate(None, CAPITALS)))


def measured(docs: DataFrame, stratum: str) -> DataFrame:
    """``doc_id``, ``stratum`` and the metrics of each row's whole text; null has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("measures")
        for batch in batches:
            rows = np.array([measure(x) for x in text_bytes(batch["text"])], np.int64).reshape(-1, len(METRICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["stratum"], *map(pa.array, rows.T.copy())],
                                             ["doc_id", "stratum", *METRICS])
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit(""))
                        .alias("stratum"), "text")
            .mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in METRICS)))


def most_rejections(n: int, rate: float, error: float) -> int:
    """Largest k with P(Binomial(n, rate) <= k) <= error, or -1 if none has it."""
    low = max(0, int(n * rate - 40 * math.sqrt(n * rate) - 40))  # nothing of note lies below
    k = np.arange(low, max(low + 1, int(n * rate) + 1))
    first = (math.lgamma(n + 1) - math.lgamma(low + 1) - math.lgamma(n - low + 1)
             + low * math.log(rate) + (n - low) * math.log1p(-rate))
    steps = np.log((n - k[:-1]) / (k[:-1] + 1) * rate / (1 - rate))
    at_most = np.cumsum(np.exp(first + np.concatenate(([0.0], np.cumsum(steps)))))
    return low + int(np.searchsorted(at_most, error, side="right")) - 1 if at_most[0] <= error else -1


def ratio(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.ceil(F.lit(1000) * F.col(part) / F.greatest(F.col(whole), F.lit(1))), F.lit(TOP)).cast("int")


def choose_cutoffs(labelled: DataFrame, false_rejection: float, error: float) -> DataFrame:
    """Cutoff of each rule and stratum, in thousandths; rules without a certified one are absent.

    A stratum without a useful cutoff of its own takes the one chosen over all documents,
    if the stratum's own labels certify it.
    ``labelled`` has the metrics, ``stratum`` (null: all documents) and boolean ``good``.
    """
    ratios = labelled.select("stratum", "good", F.explode(F.create_map(
        *[x for rule in RULES for x in (F.lit(rule), ratio(rule))])).alias("rule", "value"))
    by_value = ratios.groupBy("stratum", "rule", "value").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    group = Window.partitionBy("stratum", "rule")  # at most TOP + 1 values each
    above = group.orderBy("value").rowsBetween(1, Window.unboundedFollowing)
    counted = by_value.select(
        "stratum", "rule", "value", F.sum("good").over(group).alias("n_good"), F.sum("bad").over(group).alias("n_bad"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_above"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_above"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = [most_rejections(n, false_rejection / len(RULES), each) for n in batch["n_good"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["stratum"], pa.array(most, pa.int64())], ["stratum", "allowed"])

    strata = labelled.groupBy("stratum").agg(F.count_if("good").alias("n_good"))
    each = error / max(1, len(RULES) * strata.count())
    allowed = strata.mapInArrow(run, "stratum string, allowed long")
    gain = (F.col("bad_above") / F.greatest("n_bad", F.lit(1))
            - FALSE_REJECTION_COST * F.col("good_above") / F.greatest("n_good", F.lit(1)))
    allowed = materialize(allowed.withColumnRenamed("stratum", "s"), "allowed-rejections")
    same = F.col("stratum").eqNullSafe(F.col("s"))
    chosen = materialize(counted.join(allowed, same).where((F.col("good_above") <= F.col("allowed")) & (gain > 0))
                         .groupBy("stratum", "rule").agg(F.max_by("value", F.struct(gain, "value")).alias("cutoff")), "chosen-cutoffs")
    # The test of a stratum holds for all cutoffs, so also for the one chosen over all documents.
    overall = chosen.where("stratum is null").select("rule", "cutoff")
    certified = (by_value.where("stratum is not null").join(overall, "rule").groupBy("stratum", "rule", "cutoff")
                 .agg(F.sum(F.when(F.col("value") > F.col("cutoff"), F.col("good")).otherwise(0)).alias("good_above"))
                 .join(allowed, same).where(F.col("good_above") <= F.col("allowed")))
    return chosen.union(certified.join(chosen, ["stratum", "rule"], "left_anti").select("stratum", "rule", "cutoff"))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                false_rejection: float = 0.1, error: float = 0.1) -> DataFrame:
    """Metrics and verdict of every row of ``docs`` (``doc_id``, ``text`` and ``stratum``).

    ``labels`` has ``doc_id`` and ``quality`` (1: good); repeated ids count once, with
    the lowest quality. With probability ``1 - error`` the rules reject at most
    the share ``false_rejection`` of the good documents of each stratum that has labelled
    ones. A rule that such a stratum's labels cannot certify is off there. Strata without
    any labels take the cutoffs certified over all documents, which promise nothing for
    them alone. Texts under 50 words, or with more than half their words
    in repeated windows, fail without a rule; null texts have no words.
    """
    rows = materialize(measured(docs, stratum).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "rule-metrics")
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    held_out = rows.where(~F.col("base_failed")).join(known, "doc_id")
    pooled = held_out.withColumn("stratum", F.lit(None).cast("string"))
    cutoffs = (choose_cutoffs(held_out.union(pooled.select(held_out.columns)), false_rejection, error)
               .groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")))
    cutoffs = materialize(cutoffs, "rule-cutoffs")
    own = (held_out.select("stratum").distinct().join(cutoffs, "stratum", "left").withColumn("labelled", F.lit(True))
           .withColumnsRenamed({rule: f"max_{rule}" for rule in RULES}))
    overall = cutoffs.where("stratum is null").agg(*[F.max(rule).alias(rule) for rule in RULES]).first()
    broken = [F.coalesce(ratio(r) > F.when(F.col("labelled"), F.col(f"max_{r}")).otherwise(F.lit(overall[r])), F.lit(False)) for r in RULES]
    return (rows.join(own, "stratum", "left")
            .withColumn("broken_rules", F.array_compact(F.array(
                *[F.when(b, F.lit(r)) for r, b in zip(RULES, broken)])))
            .select("doc_id", *METRICS[:5], "base_failed",
                    (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"),
                    "n_capitals", "broken_rules"))
