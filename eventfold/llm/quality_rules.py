"""Rule-based quality filter with a guaranteed bound on rejected good documents.

Two fixed rules reject texts that are very short or mostly repetition. Further rules
compare a ratio of the text with a cutoff. The cutoffs are not guessed: labelled
documents decide them, separately for each stratum (by default the language). A cutoff
is used only if an exact binomial test shows that it rejects less than ``max_loss`` of
the stratum's good documents. Cutoffs of a rule are tested from the mildest to the
strictest and testing stops at the first failure, which keeps the error level over the
whole sequence; the level itself is divided by the number of rules and strata
(Bonferroni). With probability 1 - ``error``, no stratum loses more than ``max_loss`` of
its good documents to these rules.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.runtime import staged
from eventfold.llm.text_statistics import text_counts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule rejects a text whose ratio is above the cutoff; the first column is divided
# by the second.
RATIOS = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "shouts": ("n_shouts", "word_chars"),
}

# Candidate cutoffs from the mildest to the strictest: 1, then each a fifth lower, to 0.001.
CUTOFFS = tuple(0.8 ** k for k in range(32))

MAX_LOSS = 0.05
ERROR = 0.05


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """P(X <= hits) for X ~ Binomial(trials, rate), exact below the mean; 1 from there on,
    which only makes the test more cautious."""
    if hits >= trials * rate:
        return 1.0
    term = math.exp(
        math.lgamma(trials + 1) - math.lgamma(hits + 1) - math.lgamma(trials - hits + 1)
        + hits * math.log(rate) + (trials - hits) * math.log1p(-rate))
    total = 0.0
    for k in range(hits, -1, -1):  # terms fall off quickly, so the sum ends early
        total += term
        if term < total * 1e-16:
            break
        term *= k * (1 - rate) / ((trials - k + 1) * rate)
    return total


def certified_cutoff(good: list[int], bad: list[int], max_loss: float, level: float) -> float | None:
    """The cutoff to use for one rule in one stratum, or None.

    ``good[k]`` and ``bad[k]`` count the labelled documents whose ratio is above exactly the
    strictest k cutoffs. Among the cutoffs that pass the test, the one that rejects the
    largest share of bad documents less the share of good ones is used, the mildest on a tie."""
    best, gain = None, 0.0
    n_good, n_bad = sum(good), sum(bad)
    lost = caught = 0
    for k in range(len(CUTOFFS)):  # the mildest first: it rejects what is above all cutoffs
        lost += good[len(CUTOFFS) - k]
        caught += bad[len(CUTOFFS) - k]
        if not n_good or binomial_tail(lost, n_good, max_loss) > level:
            break
        if n_bad and caught / n_bad - lost / n_good > gain:
            best, gain = CUTOFFS[k], caught / n_bad - lost / n_good
    return best


def _ratio(name: str) -> Column:
    part, whole = RATIOS[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def choose_cutoffs(counts: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS,
                   error: float = ERROR) -> dict[str, dict[str, float]]:
    """For each rule the cutoff of each stratum that has one.

    ``counts`` has doc_id, stratum and the columns of ``text_counts``; ``labels`` has doc_id
    and quality (1 good, 0 bad; others are ignored). Only histograms reach Spark's driver:
    one row for each stratum, rule, label and number of cutoffs exceeded.
    """
    above = [
        F.struct(F.lit(name).alias("rule"), sum((_ratio(name) > c).cast("int") for c in CUTOFFS).alias("above"))
        for name in RATIOS]
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    histogram = (
        counts.where(~base_failed()).join(known, "doc_id")
        .select("stratum", "quality", F.inline(F.array(*above)))
        .groupBy("stratum", "quality", "rule", "above").count().collect())
    tally = defaultdict(lambda: ([0] * (len(CUTOFFS) + 1), [0] * (len(CUTOFFS) + 1)))
    for row in histogram:
        tally[row["rule"], row["stratum"]][1 - row["quality"]][row["above"]] += row["count"]
    chosen: dict[str, dict[str, float]] = {name: {} for name in RATIOS}
    for (rule, stratum), (good, bad) in tally.items():
        cutoff = certified_cutoff(good, bad, max_loss / len(RATIOS), error / len(tally))
        if cutoff is not None:
            chosen[rule][stratum] = cutoff
    return chosen


def base_failed() -> Column:
    """Whether the fixed rules reject a text, over the columns of ``text_counts``."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _broken_rules(cutoffs: Mapping[str, Mapping[str, float]]) -> Column:
    """The names of the rules that a text breaks, over stratum and the columns of ``text_counts``."""
    broken = []
    for name, by_stratum in cutoffs.items():
        if by_stratum:
            pairs = F.create_map(*(F.lit(x) for pair in by_stratum.items() for x in pair))
            broken.append(F.when(_ratio(name) > F.try_element_at(pairs, "stratum"), F.lit(name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def _counted(docs: DataFrame, stratum: str, kept: Column | str) -> DataFrame:
    """The column ``kept`` of ``docs`` with the document's stratum and the columns of ``text_counts``."""
    stratum = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    return docs.select(kept, stratum, text_counts("text").alias("counts")).select("*", "counts.*").drop("counts")


def _passes(cutoffs: Mapping[str, Mapping[str, float]]) -> Column:
    return ~base_failed() & (F.size(_broken_rules(cutoffs)) == 0)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = MAX_LOSS,
          error: float = ERROR) -> DataFrame:
    """One row for each row of ``docs`` (columns doc_id, text and ``stratum``) with the counts
    of ``text_counts``, ``base_failed``, the names of the ``broken_rules`` and ``kept``.

    A null text has no words and fails. A null stratum is a stratum of its own. In a stratum
    with too few labelled documents no cutoff can be shown to be safe, so only the fixed
    rules apply there. Strata must be few, since the cutoffs are part of the plan. Repeated rows
    are judged alike, each by itself; texts are read whole, whatever their length.
    """
    counts = staged(_counted(docs, stratum, "doc_id"), "text-counts")
    cutoffs = choose_cutoffs(counts, labels, max_loss, error)
    return counts.withColumns(
        {"base_failed": base_failed(), "broken_rules": _broken_rules(cutoffs), "kept": _passes(cutoffs)})


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = MAX_LOSS,
              error: float = ERROR) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns.

    Once the cutoffs are known, each text is judged where it is read, by counting it again:
    that is cheaper than sending texts to a join with their verdicts."""
    cutoffs = choose_cutoffs(staged(_counted(docs, stratum, "doc_id"), "text-counts"), labels, max_loss, error)
    return _counted(docs, stratum, F.struct(*docs.columns).alias("row")).where(_passes(cutoffs)).select("row.*")


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`judge` without its working columns."""
    return judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")
