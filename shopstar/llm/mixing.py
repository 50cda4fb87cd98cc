"""Mixing a corpus so that its domains reach target shares, with DataFrame functions only.

Documents belong to domains by degrees: a naive Bayes classifier, counted from a table of labelled documents, gives
each text a posterior over the domains. Every document then gets a rate, the number of times it is to be read.
Projected gradient descent fits the rates so that the expected tokens of the domains match their targets; the state
it carries from step to step is one number for each domain.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import stash
from shopstar.sources.tables import read_table

#: Bins of each feature, and the pseudo-count of a bin.
BINS, SMOOTHING = 16, 1.0
#: Exponent that evens out the shares of the domains where no targets are given.
TEMPER = 0.7
#: Fewest times a document is read; at 1 the mix repeats documents and loses none.
LEAST_RATE = 1.0
#: The fit ends when every domain is this close to its target, or after so many steps.
CLOSE, STEPS = 1e-4, 60


def text_features(text: Column) -> list[Column]:
    """Bins (0 to ``BINS`` - 1) of what tells prose from lists, shouting, tables and repetition."""
    words = F.split(text, r"\s+")
    chars, n = F.greatest(F.length(text), F.lit(1)), F.size(words)

    def share(part: Column, whole: Column, scale: float = 1.0) -> Column:
        return F.least(F.floor(part / whole * BINS * scale), F.lit(BINS - 1)).cast("int")

    lines = F.split(text, "\n")
    return [
        F.least(F.floor(F.log2(chars)), F.lit(BINS - 1)).cast("int"),
        F.least(F.floor(chars / n), F.lit(BINS - 1)).cast("int"),
        share(F.size(F.array_distinct(words)), n),
        share(F.size(F.array_distinct(lines)), F.size(lines)),
        share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")), chars, 4),
        share(F.regexp_count(text, F.lit(r"\p{Lu}")), chars, 2),
    ]


class Mixture(NamedTuple):
    """A fitted mix: turns a document's feature bins into its posterior and its rate."""

    domains: list[str]
    priors: list[float]
    tables: list[list[list[float]]]  # log likelihoods by domain, feature and bin
    steps: list[list[float]]

    def posterior(self, bins: Column) -> Column:
        """Array of the domains' probabilities."""
        scores = [sum((F.element_at(F.array(*map(F.lit, row)), F.element_at(bins, i + 1) + 1)
                       for i, row in enumerate(table)), F.lit(prior))
                  for prior, table in zip(self.priors, self.tables)]
        # One over the sum of the ratios to all domains, so that each score appears in few places.
        return F.transform(F.array(*scores), lambda s: 1 / F.aggregate(
            F.array(*scores), F.lit(0.0), lambda total, other: total + F.exp(F.least(other - s, F.lit(600.0)))))

    def rate(self, posterior: Column) -> Column:
        """How often to read a document: one, moved along every step of the fit and never below ``LEAST_RATE``."""
        if not self.steps:
            return F.lit(1.0)
        moves = F.array(*(F.array(*map(F.lit, step)) for step in self.steps))
        return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(LEAST_RATE), rate - F.aggregate(
            F.zip_with(posterior, step, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)))


def copies(rate: Column, *key: Column) -> Column:
    """Whole number of copies whose mean over many documents is ``rate``; the same key always rounds alike."""
    return F.floor(rate + F.pmod(F.xxhash64(F.lit("copies"), *key), F.lit(1 << 20)) / (1 << 20)).cast("int")


def _measure(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.when(F.trim(text) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+")))
                       .cast("long").alias("tokens"), F.array(*text_features(text)).alias("bins"))


def _classifier(measured: DataFrame, labels: DataFrame) -> Mixture:
    known = labels.where("doc_id IS NOT NULL AND domain IS NOT NULL").groupBy("doc_id").agg(
        F.min("domain").alias("domain"))
    counts = (measured.join(known, "doc_id").select("domain", F.posexplode("bins").alias("feature", "bin"))
              .groupBy("domain", "feature", "bin").count().collect())  # domains x features x bins
    domains = sorted({r["domain"] for r in counts}) or ["all"]
    seen = {(r["domain"], r["feature"], r["bin"]): r["count"] for r in counts}
    features = 1 + max((r["feature"] for r in counts), default=0)
    tables, priors = [], []
    for domain in domains:
        rows = [[seen.get((domain, f, b), 0) + SMOOTHING for b in range(BINS)] for f in range(features)]
        tables.append([[log(n / sum(row)) for n in row] for row in rows])
        priors.append(log(sum(rows[0])))
    return Mixture(domains, priors, tables, [])


def fit_mixture(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> tuple[Mixture, DataFrame]:
    """The fitted mix, and ``doc_id, tokens, posterior`` of every row of ``docs``.

    ``labels`` has ``doc_id, domain`` with a few distinct domains. ``targets`` gives the wanted share of each; without
    it the present shares are evened out. The mix is as small as it can be without reading any domain less than once,
    so documents are repeated rather than lost. Null labels are ignored; without labels there is one domain, and all
    rates are 1. A null text is empty and has no tokens.
    """
    measured = stash(_measure(docs), "mixing")
    mixture = _classifier(measured, labels)
    table = stash(measured.select("doc_id", "tokens", mixture.posterior(F.col("bins")).alias("posterior")), "mixing")
    n = len(mixture.domains)

    def totals() -> list[float]:
        weight = F.col("tokens") * mixture.rate(F.col("posterior"))
        row = table.agg(*(F.sum(weight * F.element_at("posterior", d + 1)) for d in range(n))).first()
        return [float(x or 0) for x in row]

    first = now = totals()
    if n == 1 or min(first) <= 0:
        return mixture, table
    wanted = targets or {d: (x / sum(first)) ** TEMPER for d, x in zip(mixture.domains, first)}
    shares = [wanted.get(d, 0.0) / sum(wanted.values()) for d in mixture.domains]
    size = 1.05 * max(x / s for x, s in zip(first, shares) if s > 0)
    goal = [size * s for s in shares]
    while len(mixture.steps) < STEPS and any(abs(x - g) > CLOSE * size for x, g in zip(now, goal)):
        # The gradient of the squared misses, each scaled by the tokens that a domain can move.
        mixture.steps.append([(x - g) / x0 for x, g, x0 in zip(now, goal, first)])
        now = totals()
    return mixture, table


def quality_domains(labels: DataFrame) -> DataFrame:
    """The labelled table's quality marks as domains."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
                         .alias("domain"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` of every document, in a mix of good and poor text."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    mixture, table = fit_mixture(docs, quality_domains(labels))
    rated = table.withColumn("rate", mixture.rate(F.col("posterior")))
    return rated.select("doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, mixture.domains)), "posterior")
                        .alias("posterior"), "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def mixed_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says; the columns stay as they are."""
    mixture, _ = fit_mixture(docs, quality_domains(labels))
    names = [f"{part}_{max(map(len, docs.columns), default=0) * '_'}" for part in ("bins", "posterior", "times")]
    bins, posterior, times = map(F.col, names)  # longer than any column of docs, so they cannot clash
    rated = (docs.withColumn(names[0], F.array(*text_features(F.coalesce("text", F.lit("")))))
             .withColumn(names[1], mixture.posterior(bins))
             .withColumn(names[2], copies(mixture.rate(posterior), F.col("doc_id"))))
    # An outer explode keeps the optimizer from moving a copy of the whole computation into a filter.
    return (rated.withColumn(names[0], F.explode_outer(F.array_repeat(F.lit(1), times)))
            .where(bins.isNotNull()).select(docs.columns))
