"""Document quality from the text and from where it was published.

A classifier reads the text. Its probabilities are then pooled by host, and
within a host by section, into empirical-Bayes posteriors: the mean of a group
is shrunk toward the level above it, and the more so the fewer documents the
group has. How strongly is estimated from the groups themselves, by comparing
their spread with the spread that chance alone would give. A document's score
adds the log odds of its section over the whole corpus to its own evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm import logistic
from emporium.session import stored

#: From this probability of good quality on a document is kept.
THRESHOLD = 0.5
#: Weight of a section's log odds beside a document's own.
SITE_WEIGHT = 0.5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIGNS = "!#$%&*|<>{}=~^\\_"
_DIGITS = "0123456789"


@dataclass
class QualityModel:
    intercept: float
    weights: tuple[float, ...]


def evidence(text: Column | str) -> list[Column]:
    """Numbers that describe a text's form; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    size = F.length(text)

    def share(characters: str) -> Column:
        return (size - F.length(F.translate(text, characters, ""))) / F.greatest(size, F.lit(1))

    words = F.split(F.trim(text), r"\s+")
    count = F.size(words)
    # A text in its usual vocabulary repeats words about as often as a power of its length.
    variety = F.log(F.size(F.array_distinct(words)).cast("double")) / F.log(count + F.lit(1.0))
    return [
        F.log1p(size.cast("double")),
        variety,
        F.size(F.array_distinct(words)) / count,
        F.sqrt(share(_UPPER)),
        F.sqrt(share(_SIGNS)),
        F.sqrt(share(_DIGITS)),
        F.sqrt(share(".,;:?")),
        size / count / 10,
    ]


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit the text classifier on a bounded sample of labelled documents."""
    sample = logistic.sampled_documents(docs.select("doc_id", "text"), logistic.sample_labels(labels, label))
    rows = sample.select(F.array(*evidence("text")).alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), -1)
    if not len(rows):
        return QualityModel(0.0, ())
    intercept, weights = logistic.fit(x, rows["label"].to_numpy(float))
    return QualityModel(intercept, tuple(map(float, weights)))


def text_log_odds(text: Column | str, model: QualityModel) -> Column:
    """Log odds that a text is good, by its form alone."""
    # Plain arithmetic, so that generated code splits each text only once.
    return sum((weight * x for weight, x in zip(model.weights, evidence(text))), F.lit(model.intercept))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``host, section, site_log_odds``: each section's shrunk mean, as log odds over the whole corpus.

    ``scored`` has ``host``, ``section`` and the probability ``p``.
    """
    sections = stored(
        scored.groupBy("host", "section").agg(
            F.count("p").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")
        )
    )
    hosts = sections.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])
    mean = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = 0.5 if mean is None else mean
    host_prior, section_prior = prior_strength(hosts), prior_strength(sections)
    host_means = hosts.select(
        F.col("host").alias("of_host"), ((F.col("good") + host_prior * mean) / (F.col("n") + host_prior)).alias("host_mean")
    )
    shrunk = sections.join(host_means, F.col("host").eqNullSafe(F.col("of_host"))).withColumn(
        "section_mean", (F.col("good") + section_prior * F.col("host_mean")) / (F.col("n") + section_prior)
    )
    return shrunk.select("host", "section", (_logit(F.col("section_mean")) - _logit(F.lit(mean))).alias("site_log_odds"))


def prior_strength(groups: DataFrame) -> float:
    """How many documents the prior of a group counts for, by the method of moments.

    The variance between group means, less what chance gives, tells how much
    groups really differ; the prior weighs the variance within groups
    against it.
    """
    known = groups.where("n > 0")
    total = known.agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum("good").alias("good"),
        F.sum("squares").alias("squares"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("between"),
        F.sum(F.col("n") * F.col("n").cast("double")).alias("n2"),
    ).first()
    if total["groups"] < 2 or total["n"] <= total["groups"]:
        return 100.0
    within = (total["squares"] - total["between"]) / (total["n"] - total["groups"])
    spread = total["between"] - total["good"] ** 2 / total["n"] - (total["groups"] - 1) * within
    spread /= total["n"] - total["n2"] / total["n"]
    return float(np.clip(within / max(spread, 1e-9), 1.0, 1e6))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def score_documents(
    docs: DataFrame, model: QualityModel, host: Column | str = "source", section: Column | str = "lang"
) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``keep`` (from ``THRESHOLD`` on).

    ``host`` and ``section`` name the publisher and the part of it that a
    document comes from; null is a group like any other. Null texts count as
    empty. Columns of these names are replaced; all rows and other columns
    stay.
    """
    return pool_evidence(docs, text_log_odds("text", model), host, section)


def pool_evidence(
    docs: DataFrame, log_odds: Column, host: Column | str = "source", section: Column | str = "lang"
) -> DataFrame:
    """As ``score_documents``, from log odds that are known already; ``docs`` needs no texts then."""
    docs = docs.drop("quality_score", "keep")
    host = F.col(host) if isinstance(host, str) else host
    section = F.col(section) if isinstance(section, str) else section
    own = F.struct(
        log_odds.alias("log_odds"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(section.cast("string"), F.lit("")).alias("section"),
    )
    scored = docs.select(own.alias("own"))
    sites = site_posteriors(
        scored.select("own.host", "own.section", (1 / (1 + F.exp(-F.col("own.log_odds")))).alias("p"))
    )
    sites = stored(sites).select(F.struct("host", "section").alias("site"), "site_log_odds")
    joined = docs.select(F.struct(*docs.columns).alias("doc"), own.alias("own")).join(
        sites, F.struct("own.host", "own.section") == F.col("site"), "left"
    )
    total = F.col("own.log_odds") + SITE_WEIGHT * F.coalesce("site_log_odds", F.lit(0.0))
    probability = 1 / (1 + F.exp(-total))
    return joined.select("doc.*", probability.alias("quality_score"), (probability >= THRESHOLD).alias("keep"))
