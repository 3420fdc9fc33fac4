"""Mixing documents to target weights when their domain is only known in part.

A small classifier, trained on labelled documents, gives each document a probability for
every domain.  A rate per document (how many copies to take) is then fitted so that the
expected tokens of each domain meet the target weights.  The fit is a projected gradient
descent on the squared gap: each step needs one sum over the corpus, and a document's
rate follows from its own probabilities and the short list of steps, so no state per
document is stored or shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize

DOMAINS = ("clean", "low", "toxic")
#: Share of the mix's tokens wanted from each domain.
WEIGHTS = (0.95, 0.049, 0.001)

#: Labelled documents the classifier is trained on, at most.
TRAINING_DOCUMENTS = 6000
#: Terms the classifier looks at: those that tell most about the domain.
TERMS = 200
#: A term counts if this share of a domain's documents hold it, and so many times the share in the first domain.
MIN_SHARE = 0.05
MIN_LIFT = 4.0
#: Documents' worth of the overall frequency mixed into each domain's term frequency.
SMOOTHING = 2.0
#: Letters of a word's beginning, and the share of a text's terms that must go on from one beginning to count.
BEGINNING = 5
FREQUENT = 0.01

MAX_STEPS = 25
TOLERANCE = 1e-3


def terms(text: Column) -> Column:
    """Runs of letters and runs of signs other than points and commas, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+|[^\p{L}\p{M}\s.,]+"), F.lit(0))


def beginnings(found: Column, among: list[str] | None = None) -> Column:
    """The beginnings that a text's longer terms often share, written ``begin+``; all of them or those ``among`` a list.

    Words of one stem with many endings are each rare; their common beginning is not.
    In sorted order, a beginning that occurs ``often`` times meets itself so many places on.
    """
    often = F.greatest(F.lit(2), F.ceil(F.size(found) * FREQUENT).cast("int"))

    def wanted(term: Column) -> Column:
        longer = F.length(term) > BEGINNING
        return longer if among is None else longer & F.substring(term, 1, BEGINNING).isin([b[:-1] for b in among])

    begun = F.transform(F.filter(found, wanted), lambda t: F.concat(F.substring(t, 1, BEGINNING), F.lit("+")))
    repeated = F.transform(F.array(F.sort_array(begun)), lambda b: F.filter(b, lambda t, i: t == F.get(b, i + often - 1)))
    return F.array_distinct(repeated[0])


@dataclass(frozen=True)
class Classifier:
    """A naive Bayes model over a few telling terms: at most ``TERMS`` of them, so it travels inside the plan."""

    bias: tuple[float, ...]
    weights: dict[str, tuple[float, ...]]

    def hits(self, found: Column) -> Column:
        """The telling terms and beginnings among ``found``, each once."""
        begun = [t for t in self.weights if len(t) == BEGINNING + 1 and t[0].isalpha() and t.endswith("+")]
        whole = F.array_intersect(found, F.array(*(F.lit(t) for t in self.weights)).cast("array<string>"))
        return F.concat(whole, beginnings(found, begun)) if begun else whole

    def scores(self, hits: Column) -> Column:
        """Log odds of every domain, up to a common constant."""

        def score(k: int) -> Column:
            if not self.weights:
                return F.lit(self.bias[k])
            weight = F.create_map(*(F.lit(x) for t, w in self.weights.items() for x in (t, w[k])))
            return F.aggregate(F.transform(hits, lambda t: F.element_at(weight, t)), F.lit(self.bias[k]), lambda s, w: s + w)

        return F.array(*(score(k) for k in range(len(self.bias))))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later steps read many times; the one-row generator keeps Spark from repeating the expression in each."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def train(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Learn the domains from labelled documents.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic`` (0 or 1, a null counts as not
    flagged).  At most ``TRAINING_DOCUMENTS`` of them are used, chosen by a hash of the id.
    """
    domain = F.when(F.max("toxic") == 1, 2).when(F.min("quality") == 0, 1).otherwise(0)
    chosen = (
        labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(domain.alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")
    found = _once(labelled, "_terms", terms(F.col("text")))
    sample = materialize(found.select("domain", F.array_union("_terms", beginnings(F.col("_terms"))).alias("terms")), "labelled")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    n = [sizes.get(k, 0) for k in range(len(DOMAINS))]
    total = sum(n)
    if not total:
        return Classifier((0.0, *(-50.0 for _ in DOMAINS[1:])), {})
    counted = sample.select("domain", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("df"), *(F.count_if(F.col("domain") == k).alias(f"n{k}") for k in range(len(DOMAINS)))
    )
    # How far each domain's count is from its share of the term's documents, in squared deviations.
    surprise = sum(
        (F.pow(F.col(f"n{k}") - n[k] / total * F.col("df"), F.lit(2)) / (n[k] / total * F.col("df")) for k in range(len(DOMAINS)) if n[k]), F.lit(0.0)
    )
    telling = F.lit(False)
    for k in range(1, len(DOMAINS)):
        share = F.col(f"n{k}") / max(1, n[k])
        telling = telling | ((share >= MIN_SHARE) & (share >= MIN_LIFT * F.col("n0") / max(1, n[0])))
    best = counted.where(telling & (F.col("df") >= 3)).orderBy(surprise.desc(), "term").limit(TERMS).collect()
    bias = [math.log((x + 1) / (total + len(DOMAINS))) for x in n]
    weights = {}
    for r in best:
        # Share of the domain's documents that hold the term; its absence tells something too.
        share = [(r[f"n{k}"] + SMOOTHING * r["df"] / total) / (n[k] + SMOOTHING) for k in range(len(DOMAINS))]
        share = [min(x, 0.999) for x in share]
        weights[r["term"]] = tuple(math.log(x / (1 - x)) for x in share)
        bias = [b + math.log(1 - x) for b, x in zip(bias, share)]
    return Classifier(tuple(bias), weights)


def classify(documents: DataFrame, model: Classifier) -> DataFrame:
    """The documents with ``tokens`` (their terms counted) and ``domains``, one probability for each domain."""
    found = _once(documents.drop("tokens", "domains"), "_terms", terms(F.col("text")))
    scored = _once(found, "_hits", model.hits(F.col("_terms"))).withColumn("tokens", F.size("_terms").cast("long")).drop("_terms")
    scored = _once(scored, "_scores", model.scores(F.col("_hits"))).drop("_hits")
    parts = range(len(model.bias))
    probabilities = (1 / sum((F.exp(F.col("_scores")[j] - F.col("_scores")[k]) for j in parts), F.lit(0.0)) for k in parts)
    return scored.withColumn("domains", F.array(*probabilities)).drop("_scores")


@dataclass(frozen=True)
class Mix:
    """The steps of a fit; ``rate`` gives a document's copies from its ``domains``."""

    steps: tuple[tuple[float, ...], ...]

    def rate(self) -> Column:
        rate = F.lit(1.0)
        for step in self.steps:
            push = sum((F.element_at("domains", k + 1) * v for k, v in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(0.0), rate - push)
        return rate


def fit(classified: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> Mix:
    """Fit rates whose expected tokens per domain are in proportion to ``weights``.

    The mix is sized so that the first domain, which is the one to keep, is taken once.
    The fit ends when the targets are met or a step closes less than a tenth of the gap:
    what is left then is the classifier's doubt about documents that are kept.
    """
    size = len(weights)
    p = [F.element_at("domains", k + 1) for k in range(size)]
    first = classified.agg(*(F.sum(F.col("tokens") * a * b) for a in p for b in p), *(F.sum(F.col("tokens") * a) for a in p)).first()
    values = np.array([x or 0.0 for x in first], float)
    spread, have = values[: size * size].reshape(size, size), values[size * size :]
    target = np.array(weights) * have[0] / weights[0]
    inverse = np.linalg.pinv(spread)
    steps: list[tuple[float, ...]] = []
    gap = np.full(size, np.inf)
    for _ in range(MAX_STEPS):
        gap, before = have - target, np.abs(gap).sum()
        if np.abs(gap).sum() <= TOLERANCE * target.sum() or np.abs(gap).sum() > 0.9 * before:
            break
        steps.append(tuple(float(x) for x in inverse @ gap))
        rate = Mix(tuple(steps)).rate()
        have = np.array([x or 0.0 for x in classified.agg(*(F.sum(F.col("tokens") * rate * a) for a in p)).first()], float)
    return Mix(tuple(steps))


def copies(rate: Column, key: Column) -> Column:
    """Whole copies whose expected number is ``rate``, drawn by a hash of ``key``.

    A rate within 0.05 of one is one, so that small errors of the classifier do not drop
    or repeat single documents of a domain that is kept whole.  All other rates are drawn,
    so a domain that is thinned to a few in a hundred keeps these few.
    """
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return F.when(F.abs(rate - 1) <= 0.05, 1).otherwise(F.floor(rate + draw)).cast("int")


def with_copies(classified: DataFrame, fitted: Mix) -> DataFrame:
    """Add the fitted ``rate`` and the whole ``copies`` drawn from it."""
    return classified.drop("rate", "copies").withColumn("rate", fitted.rate()).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def mix(documents: DataFrame, labels: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents with ``tokens``, ``domains``, ``rate`` and ``copies``.

    A null text has no terms and is judged by their absence.  Input columns of these
    names are replaced.  Without labels all documents count as the first domain.
    """
    classified = classify(documents, train(documents, labels))
    return with_copies(classified, fit(materialize(classified.select("tokens", "domains"), "posteriors"), weights))


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document for the default weights."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train(docs, load_table(spark, sf_dir, "labels"))
    classified = materialize(classify(docs, model).drop("text"), "posteriors")
    probabilities = (F.element_at("domains", k + 1).alias(f"p_{name}") for k, name in enumerate(DOMAINS))
    return with_copies(classified, fit(classified)).select("doc_id", "tokens", *probabilities, "rate", "copies")
