"""Mixing documents to target weights of domains, with DataFrame operations only.

A classifier learned from labelled documents gives each document its probability of
each domain. Nonnegative rates, how often each document is to be used, are then fitted
by projected-gradient least squares, so that the expected tokens of each domain meet
its target. Each step is one aggregation over the documents to a few sums.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import stored

#: Labelled documents that the classifier learns from, about, and words that it uses.
TRAIN_DOCS, VOCABULARY = 20_000, 2000
#: Standard errors by which a word's share has to differ between domains.
SIGNIFICANT = 5.0
#: Probability of domains with target 0 from which on a document is not used.
UNWANTED = 0.2
#: Steps at most, and the distance from the targets, in shares of all tokens, to stop at.
STEPS, TOLERANCE = 50, 1e-4

#: Domains of labelled documents, and the share of the tokens that each is to have.
TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0, "toxic_poor": 0.0}


def _words(text: Column) -> Column:
    """What stands between white space and common punctuation; other signs can tell
    domains apart."""
    return F.array_remove(F.split(F.lower(text), r'[\s.,;:?"()]+'), "")


def word_weights(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``word`` and ``weights``, what it adds to the log probability of each domain, for the
    at most ``VOCABULARY`` words that tell domains apart best. The empty word has what a
    document without any of them starts from. ``labels`` has ``doc_id`` and ``domain``."""
    labels = labels.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    share = min(1.0, TRAIN_DOCS / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "domain").dropDuplicates(["doc_id"])
    known = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # TRAIN_DOCS bounds it
    counts = (
        known.select("domain", F.explode(F.array_append(F.array_distinct(_words(F.col("text"))), F.lit(""))).alias("word"))
        .groupBy("word").agg(*(F.count(F.when(F.col("domain") == k, 1)).alias(k) for k in domains))
    )
    counts = stored(counts, "word-counts")
    sizes = counts.where("word = ''").first()
    sizes = {k: (sizes[k] if sizes else 0) for k in domains}
    total = max(1, sum(sizes.values()))
    everywhere = sum((F.col(k) for k in domains), F.lit(0)) / total
    apart = F.greatest(*(
        F.abs(F.col(k) / max(1, sizes[k]) - everywhere) / F.sqrt(everywhere * (1 - everywhere) / max(1, sizes[k]) + 1e-12) for k in domains
    ))
    has = [(F.col(k) + 0.5) / (sizes[k] + 1.0) for k in domains]  # a document of the domain has the word
    words = counts.where("word <> ''").withColumn("apart", apart).where(F.col("apart") >= SIGNIFICANT)
    words = stored(words.orderBy(F.desc("apart"), "word").limit(VOCABULARY).select("word", *(h.alias(k) for h, k in zip(has, domains, strict=True))), "words")
    none = words.agg(*(F.coalesce(F.sum(F.log(1 - F.col(k))), F.lit(0.0)) for k in domains)).first()
    start = F.array(*(F.lit(float(np.log((sizes[k] + 0.5) / (total + 1)) + x)) for k, x in zip(domains, none, strict=True)))
    odds = F.array(*(F.log(F.col(k)) - F.log(1 - F.col(k)) for k in domains))
    return words.select("word", odds.alias("weights")).union(docs.sparkSession.range(1).select(F.lit(""), start))


def domain_shares(docs: DataFrame, weights: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the probability of each domain, by its name. Rows that
    share an id count as one document, those without an id too."""
    words = _words(F.coalesce("text", F.lit("")))
    matched = (
        docs.select("doc_id", words.alias("words"))
        .select("doc_id", F.size("words").alias("size"), F.explode(F.array_append(F.array_distinct("words"), F.lit(""))).alias("word"))
        .join(F.broadcast(weights), "word")  # VOCABULARY bounds it
    )
    sums = matched.groupBy("doc_id").agg(
        F.sum(F.when(F.col("word") == "", F.col("size")).otherwise(0)).alias("n_tokens"),
        *(F.sum(F.col("weights")[i]).alias(k) for i, k in enumerate(domains)),
    )
    most = F.greatest(*domains)
    total = sum((F.exp(F.col(k) - most) for k in domains), F.lit(0.0))
    return sums.select("doc_id", "n_tokens", *((F.exp(F.col(k) - most) / total).alias(k) for k in domains))


def fit_rates(shares: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Add ``rate``, at least 0 and near 1 where the targets allow it.

    A document that is of domains with target 0 by a chance of over ``UNWANTED`` has rate 0.

    Minimizes the squared distances between each domain's expected tokens, the sum of
    ``rate * n_tokens * probability``, and its target share of all tokens. A step goes
    along the gradient, scaled by the domains' overlaps in the documents still in use,
    and is projected to nonnegative rates. A rate follows from the steps so far, so that
    only these, a number for each domain and step, are kept.
    """
    domains = [k for k, share in targets.items() if share > 0]
    goal = np.array([targets[k] for k in domains])
    unwanted = sum((F.col(k) for k, share in targets.items() if share <= 0), F.lit(0.0)) > UNWANTED
    steps: list[list[float]] = []

    def rate() -> Column:
        out = F.lit(1.0)
        for step in steps:
            out = F.greatest(F.lit(0.0), out + sum((F.lit(s) * F.col(k) for s, k in zip(step, domains, strict=True)), F.lit(0.0)))
        return F.when(unwanted, 0.0).otherwise(out)

    pairs = [(i, j) for i in range(len(domains)) for j in range(i, len(domains))]
    best: tuple[float, int] = (np.inf, 0)
    for _ in range(STEPS):
        used = shares.withColumn("rate", rate())
        token = F.col("n_tokens").cast("double")
        row = used.agg(
            F.sum(token),
            *(F.sum(F.col("rate") * token * F.col(k)) for k in domains),
            *(F.sum(F.when(F.col("rate") > 0, token * F.col(domains[i]) * F.col(domains[j]))) for i, j in pairs),
        ).first()
        if not row[0]:
            break
        values = np.array([x or 0.0 for x in row[1:]]) / row[0]
        missing = goal - values[: len(domains)]
        if np.abs(missing).max() < best[0]:
            best = (np.abs(missing).max(), len(steps))
        if np.abs(missing).max() <= TOLERANCE or len(steps) - best[1] >= 5:
            break
        overlap = np.zeros((len(domains), len(domains)))
        for (i, j), value in zip(pairs, values[len(domains) :], strict=True):
            overlap[i, j] = overlap[j, i] = value
        steps.append(np.linalg.lstsq(overlap + 1e-6 * np.eye(len(domains)), missing, rcond=None)[0].tolist())
    del steps[best[1] :]
    return shares.withColumn("rate", rate())


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, each domain's probability and ``rate`` of every document.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). Rows with a null in any of
    them are not learned from. A document without words has 0 tokens and the domains'
    general shares.
    """
    targets = targets or TARGETS
    domain = F.expr("case when toxic = 0 then if(quality = 1, 'good', 'poor') when toxic = 1 then if(quality = 1, 'toxic', 'toxic_poor') end")
    domains = list(targets)
    weights = stored(word_weights(docs, labels.where("quality is not null").select("doc_id", domain.alias("domain")), domains), "word-weights")
    return fit_rates(stored(domain_shares(docs, weights, domains), "domain-shares"), targets)


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for a corpus of good text."""
    return mixing_rates(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def mixed_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """The documents that are used at all, with their ``rate``; a column of that name is
    replaced. A row without an id can't be looked up and is used once."""
    rates = mixing_rates(docs, labels, targets).select("doc_id", "rate")
    out = docs.drop("rate").join(rates, "doc_id", "left").withColumn("rate", F.when(F.col("doc_id").isNull(), 1.0).otherwise(F.col("rate")))
    return out.where("rate > 0").select(*docs.drop("rate").columns, "rate")
