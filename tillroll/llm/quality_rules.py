"""Quality rules whose cutoffs come with a guarantee on what they wrongly reject.

Two fixed limits hold everywhere.  Every further rule rejects documents whose
statistic reaches a cutoff, and the cutoffs are learned together: all of them
follow one strictness, labelled documents count how many good ones the rules
would jointly reject, and an exact binomial test must show that the true share
stays below the allowed one.  Tests share the error probability over all strata
(Bonferroni) and, within a stratum, go from the mildest cutoffs to stricter ones
and stop at the first that fail, which needs no further correction.
"""

from __future__ import annotations

from collections import Counter
from math import exp, lgamma, log, log1p

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import words
from tillroll.operators.ordering import materialize

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_lines long, n_capital_words long, n_marked_words long")
LEVELS = 100
MARKS = tuple(b"!?#*$%&|<>=_~^")


def _repeated(found: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(found, found[1:], found[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = upto = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, upto)
            upto = at + 3
    return covered


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The STATISTICS of one text; all zero for a null or empty one."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    found = words(text)
    lines = [line for line in raw.split(b"\n") if line.split()]
    return (len(found), len(text) - len(raw) + sum(map(len, found)), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(found), len(lines), sum(map(bytes.isupper, found)),
            sum(w[-1] in MARKS for w in found))


def statistics(text: Column) -> Column:
    """Struct of STATISTICS of a text column."""
    @F.pandas_udf(STATISTICS)
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=[s.split()[0] for s in STATISTICS.split(", ")])
    return counted(text)


def base_failed(stats: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def rule_levels(stats: Column) -> Column:
    """Map from rule to its statistic on a scale of 0 to LEVELS; higher is worse."""
    words_, lines = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_lines"], F.lit(1))
    share = lambda n, of: F.least(F.floor(LEVELS * n / of), F.lit(LEVELS)).cast("int")
    return F.create_map(
        F.lit("symbols"), share(stats["n_symbols"], words_),
        F.lit("marked_words"), share(stats["n_marked_words"], words_),
        F.lit("capital_words"), share(stats["n_capital_words"], words_),
        F.lit("repeated_words"), share(stats["n_repeat_words"], words_),
        F.lit("repeated_lines"), share(stats["n_dup_lines"], lines),
        F.lit("long_words"), share(stats["word_chars"] / 50, words_))


#: Level from which each rule's statistic is unusual in running text.  All cutoffs are the same multiple of these.
UNUSUAL = {"symbols": 10, "marked_words": 10, "capital_words": 30, "repeated_words": 30, "repeated_lines": 30,
           "long_words": 20}
#: Strictness steps from a cutoff of zero to UNUSUAL.
STEPS_TO_UNUSUAL = 10
BROADCAST_STRATA = 10_000


def cutoffs_at(step: int) -> dict[str, int]:
    """Cutoffs of all rules at a step from LEVELS, the mildest, down to 1; rules that could not reject are left out."""
    cutoffs = {rule: -(-level * step // STEPS_TO_UNUSUAL) for rule, level in UNUSUAL.items()}
    return {rule: cutoff for rule, cutoff in cutoffs.items() if cutoff <= LEVELS}


def rejecting_step(levels: Column) -> Column:
    """The mildest step whose cutoffs reject a document with these rule levels; 0 if none does."""
    steps = [F.floor(STEPS_TO_UNUSUAL * levels[rule] / level) for rule, level in UNUSUAL.items()]
    return F.least(F.greatest(*steps), F.lit(LEVELS)).cast("int")


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly from the largest term down."""
    total = 0.0
    for i in range(k, -1, -1):
        term = exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p))
        total += term
        if i < n * p and term < total * 1e-17:
            break
    return min(total, 1.0)


def certified_cutoff(good: dict[int, int], bad: dict[int, int], allowed: float, error: float) -> int | None:
    """Strictest certified cutoff on a scale of LEVELS in one stratum, or None if even the mildest fails.

    ``good`` and ``bad`` count labelled documents per level.  A stricter cutoff
    is only taken if it rejects at least a hundredth more bad documents, so
    that good ones keep their distance.
    """
    n_good = sum(good.values())
    rejected_good = rejected_bad = 0
    chosen, most = None, 0
    for cutoff in range(LEVELS, 0, -1):
        rejected_good += good.get(cutoff, 0)
        rejected_bad += bad.get(cutoff, 0)
        if binomial_tail(rejected_good, n_good, allowed) > error:
            break
        if rejected_bad > 1.01 * most:
            chosen, most = cutoff, rejected_bad
    return chosen


def learn_cutoffs(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text", false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs) with ``cutoffs`` a map from rule to level.

    ``labels`` has the id and quality, 1 for good documents.  With probability
    1 - ``error`` the learned rules together reject at most ``false_rejection``
    of the good documents of every stratum.  Documents that fail the fixed
    limits are left out.  A stratum with too few labels gets no cutoffs, and
    null is a stratum of its own.
    """
    stats = F.col("stats")
    measured = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
                           statistics(F.col(text_col)).alias("stats"))
    marked = labels.where("quality is not null").select(F.col(id_col).alias("id"), "quality")
    steps = materialize(measured.where(~base_failed(stats))
                        .select("id", "stratum", rejecting_step(rule_levels(stats)).alias("step"))
                        .join(marked, "id").groupBy("stratum", "quality", "step").count())
    strata = max(steps.select("stratum").distinct().count(), 1)

    def certify(counts: pd.DataFrame) -> pd.DataFrame:
        good, bad = (dict(counts.loc[counts["quality"] == q, ["step", "count"]].to_numpy().tolist()) for q in (1, 0))
        step = certified_cutoff(good, bad, false_rejection, error / strata)
        return pd.DataFrame({"stratum": [counts["stratum"].iloc[0]], "cutoffs": [cutoffs_at(step) if step else {}]})

    # At most 2 x (LEVELS + 1) rows per stratum.
    return steps.groupBy("stratum").applyInPandas(certify, "stratum string, cutoffs map<string,int>")


def judge(docs: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(row, stats, base_failed, kept) with ``row`` the whole input row.

    A document is kept unless it fails a fixed limit or reaches a cutoff of
    its stratum.  Null and empty texts have no words and fail.
    """
    stats = F.col("stats")
    measured = docs.select(F.struct(*docs.columns).alias("row"), F.col(stratum_col).cast("string").alias("of"),
                           statistics(F.col(text_col)).alias("stats"))
    known = cutoffs.where(F.size("cutoffs") > 0)
    if known.count() <= BROADCAST_STRATA:
        known = F.broadcast(known)
    reached = F.exists(F.map_entries("cutoffs"), lambda c: F.element_at(rule_levels(stats), c["key"]) >= c["value"])
    return (measured.join(known, F.col("of").eqNullSafe(F.col("stratum")), "left")
            .select("row", "stats", base_failed(stats).alias("base_failed"),
                    (~base_failed(stats) & ~F.coalesce(reached, F.lit(False))).alias("kept")))
