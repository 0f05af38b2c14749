"""Document rates that bring the token totals of text domains to target weights.

A document rarely belongs to one domain alone. A naive Bayes classifier over
letter counts, learned from a labelled table, gives each document a posterior
over the domains; each domain is credited with its share of the document's
tokens. Projected-gradient least squares then finds a nonnegative rate for every
document (how often to read it) so that the expected totals match the targets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stored

# The twelve most frequent letters of western European languages; all others count together.
LETTERS = "enasirtuldoh"
# Without targets, a domain's weight follows its token share to this power, which lifts small domains.
SMOOTHING = 0.5
STEPS, TOLERANCE = 60, 1e-4


class Domains(NamedTuple):
    """Domain names with log priors and log letter probabilities."""

    names: list[str]
    prior: np.ndarray
    letters: np.ndarray


def _vector(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def letter_counts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, tokens, letters): words and letter counts of each whole text; null texts count as empty."""
    plain = docs.select(F.col(doc_id).alias("doc"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    size = F.length("text")
    counts = [size - F.length(F.replace("text", F.lit(c), F.lit(""))) for c in LETTERS]
    return (plain.select("doc", F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("tokens"), size.alias("size"), *[c.alias(f"l{i}") for i, c in enumerate(counts)])
            .select("doc", "tokens", F.array(*[F.col(f"l{i}").cast("double") for i in range(len(LETTERS))],
                                             (F.col("size") - sum(F.col(f"l{i}") for i in range(len(LETTERS)))).cast("double")).alias("letters")))


def learn_domains(counts: DataFrame, labelled: DataFrame) -> Domains:
    """Letter statistics per domain from (doc, domain) labels; one small row per domain reaches the driver."""
    sums = (counts.join(labelled, "doc").groupBy("domain")
            .agg(F.count("*").alias("n"), *[F.sum(F.get("letters", F.lit(i))).alias(f"l{i}") for i in range(len(LETTERS) + 1)])
            .orderBy("domain").collect())
    table = np.array([[row[f"l{i}"] for i in range(len(LETTERS) + 1)] for row in sums]).reshape(len(sums), len(LETTERS) + 1) + 1.0
    n = np.array([row["n"] for row in sums], float)
    return Domains([row["domain"] for row in sums], np.log(n / max(n.sum(), 1)), np.log(table / table.sum(1, keepdims=True)))


def posterior(domains: Domains, letters: Column) -> Column:
    """Probability of each domain, in the order of its names."""
    logs = F.array(*[_dot(letters, _vector(row)) + float(prior) for prior, row in zip(domains.prior, domains.letters)])
    odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda total, y: total + y))


def _rate(member: Column, steps: list[np.ndarray]) -> Column:
    """The rate after the given steps: from 1, each step adds its share and stops at 0."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.array(*[_vector(s) for s in steps]), F.lit(1.0),
                       lambda rate, step: F.greatest(F.lit(0.0), rate + _dot(member, step)))


def fit_rates(members: DataFrame, targets: np.ndarray | None, size: int) -> list[np.ndarray]:
    """Steps of projected-gradient descent over (tokens, member) rows.

    Errors are measured in the metric of the domains' second moments and rates
    in that of document tokens, in which a full step never overshoots. Only
    sums per domain leave the tasks.
    """
    at = lambda i: F.get("member", F.lit(i))
    moments = members.agg(*[F.sum(F.col("tokens") * at(i) * at(j)) for i in range(size) for j in range(size)]).first()
    moment = np.array([x or 0.0 for x in moments], float).reshape(size, size)
    inverse = np.linalg.pinv(moment, rcond=1e-9, hermitian=True)
    totals = moment.sum(1)
    if targets is None:
        targets = totals**SMOOTHING
    wanted = totals.sum() * targets / max(targets.sum(), 1e-300)
    steps: list[np.ndarray] = []
    while np.abs(totals - wanted).sum() > TOLERANCE * wanted.sum() and len(steps) < STEPS:
        steps.append(inverse @ (wanted - totals))
        rated = members.select("member", (F.col("tokens") * _rate(F.col("member"), steps)).alias("read"))
        totals = np.array([x or 0.0 for x in rated.agg(*[F.sum(F.col("read") * at(i)) for i in range(size)]).first()])
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, doc_id: str = "doc_id",
                 text: str = "text", domain: str = "lang") -> DataFrame:
    """(doc_id, domain, tokens, domains, rate) for every document.

    `labelled` (doc_id, `domain`) teaches the classifier; null labels are
    skipped. `targets` maps domains to weights of any sum, 0 where missing. `domains`
    maps them to posteriors and `domain` names the likeliest. Texts without
    tokens keep the rate that their posterior gives them. Without labels all
    rates are 1 and `domain` is null. Targets that no rates reach are met as
    closely as possible.
    """
    counts = stored(letter_counts(docs, doc_id, text))
    domains = learn_domains(counts, labelled.select(F.col(doc_id).alias("doc"), F.col(domain).cast("string").alias("domain"))
                            .dropna().distinct())
    if not domains.names:
        return counts.select(F.col("doc").alias(doc_id), F.lit(None).cast("string").alias("domain"), "tokens",
                             F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    members = stored(counts.select("doc", "tokens", posterior(domains, F.col("letters")).alias("member")))
    weights = None if targets is None else np.array([float(targets.get(name, 0)) for name in domains.names])
    steps = fit_rates(members, weights, len(domains.names))
    names = F.array(*[F.lit(name) for name in domains.names])
    likeliest = F.array_position("member", F.array_max("member")).cast("int")
    return members.select(F.col("doc").alias(doc_id), F.element_at(names, likeliest).alias("domain"), "tokens",
                          F.map_from_arrays(names, F.col("member")).alias("domains"), _rate(F.col("member"), steps).alias("rate"))
