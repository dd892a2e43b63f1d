"""URL filtering by host and path rules, and by a word model where no rule fits.

Host names run words together.  They are cut into the most probable sequence
of known words (Viterbi over word frequencies), and multinomial naive Bayes,
learned from the URLs that the rules decide, judges the words of host and path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 20
#: Cost of a letter that belongs to no known word, in natural-log units.
UNKNOWN_LETTER = 12.0


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``; ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(after, F.lit(""))
    return (F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    longest_first = sorted(rules, key=lambda r: -len(r.name))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in longest_first])


def page_words(html: Column) -> Column:
    """Lower-case Latin words of a page's text, tags and scripts left out."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(r"[a-z]+"), F.lit(0))


def _best_split(name: str, words: dict[tuple[int, int], float]) -> list[str]:
    """Cheapest cut of a name; ``words`` has the cost of every known word by its place in it."""
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + UNKNOWN_LETTER, end - 1)]
        options += [(best[start] + words[start, end], start) for start in range(max(0, end - LONGEST_WORD), end)
                    if (start, end) in words]
        cost, start = min(options)
        best.append(cost)
        cut.append(start)
    parts, end = [], len(name)
    while end:
        parts.append(name[cut[end]:end])
        end = cut[end]
    return parts[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct ``names``; ``counts`` has the frequency of each known word.

    All parts of a name are looked up in the word table by a join, so the
    vocabulary may be of any size.  Names without a known word are cut into letters.
    """
    total = counts.agg(F.sum("count")).first()[0] or 1
    starts = F.explode(F.sequence(F.lit(0), F.length("name") - 1))
    parts = (names.where("name != ''").distinct().select("name", starts.alias("start"))
             .select("name", "start", F.explode(F.sequence(F.lit(1), F.least(
                 F.lit(LONGEST_WORD), F.length("name") - F.col("start")))).alias("length"))
             .withColumn("word", F.expr("substring(name, start + 1, length)")))
    known = (parts.join(counts, "word", "left").groupBy("name")
             .agg(F.collect_list(F.when(F.col("count").isNotNull(), F.struct(
                 "start", (F.col("start") + F.col("length")).alias("end"),
                 (F.lit(log(total)) - F.log("count")).alias("cost")))).alias("known")))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([_best_split(n, {(w["start"], w["end"]): w["cost"] for w in found})
                          for n, found in zip(name, known)])

    return known.select("name", split("name", "known").alias("words"))


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html", block_odds: float = 1.0) -> DataFrame:
    """(id, host, path, rule, verdict, block_score) per page.

    A fitting rule decides.  Otherwise the page is blocked if the log-odds of
    ``block`` over ``allow`` exceed ``block_odds``.  Word frequencies come from
    the texts of all pages, and the word model from all URLs that a rule
    decides; without such URLs the rest is allowed.  Null URLs have an empty
    host and path, fit no rule and are allowed.  Repeated rows stay.
    """
    host, path = url_parts(F.col(url_col))
    parsed = materialize(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
                         .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    counts = materialize(pages.select(F.explode(page_words(F.col(html_col))).alias("word"))
                         .where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count())
    # Pages of one host and kind of path share their words, so each is judged once.
    place = parsed.select("host", F.regexp_extract_all(
        F.translate("path", UPPER, LOWER), F.lit("[a-z]+"), F.lit(0)).alias("path_words"), "rule.verdict")
    places = materialize(place.groupBy("host", "path_words", "verdict").agg(F.count(F.lit(1)).alias("pages")))
    labels = places.select("host").distinct().select(
        "host", F.explode(F.split("host", r"[^a-z]+")).alias("name"))
    segments = segment_names(labels.select("name"), counts)
    host_words = (labels.join(segments, "name").groupBy("host")
                  .agg(F.flatten(F.collect_list("words")).alias("host_words")))
    tokens = materialize(places.join(host_words, "host", "left").select(
        "host", "path_words", "verdict", "pages",
        F.explode_outer(F.concat(F.coalesce("host_words", F.array().cast("array<string>")),
                                 F.transform("path_words", lambda w: F.concat(F.lit("/"), w)))).alias("token")))
    seen = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("pages")).otherwise(0))
    model = materialize(tokens.where("token is not null").groupBy("token")
                        .agg(seen("block").alias("block"), seen("allow").alias("allow")))
    sums = model.agg(F.sum("block"), F.sum("allow"), F.count(F.lit(1))).first()
    prior = places.agg(seen("block"), seen("allow")).first()
    block, allow, size = (s or 0 for s in sums)
    odds = F.log((F.col("block") + 1) / F.lit(block + size + 1.0)) - F.log((F.col("allow") + 1) / F.lit(allow + size + 1.0))
    start = log(((prior[0] or 0) + 1) / ((prior[1] or 0) + 1))
    scores = (tokens.where("verdict is null").join(model.select("token", odds.alias("odds")), "token", "left")
              .groupBy("host", "path_words")
              .agg((F.lit(start) + F.coalesce(F.sum("odds"), F.lit(0.0))).alias("block_score")))
    path_words = F.regexp_extract_all(F.translate("path", UPPER, LOWER), F.lit("[a-z]+"), F.lit(0))
    return (parsed.withColumn("path_words", path_words).join(scores, ["host", "path_words"], "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("rule.rule").alias("rule"),
                    F.coalesce("rule.verdict", F.when((F.col("block_score") > block_odds) & (F.col("host") != ""),
                                                      "block").otherwise("allow")).alias("verdict"), "block_score"))
