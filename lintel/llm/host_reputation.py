"""Filter URLs by host reputation, using only built-in Spark functions.

Bad-page rates follow a hierarchical beta-binomial model: a host's prior is centred on the rate of
its registered domain, a domain's on its public suffix, and a suffix's on the global rate. Each
level's intraclass correlation is estimated from the data (empirical Bayes) with the moment
estimator of Kleinman, "Proportions with Extraneous Variance" (1973). Hosts with few labels are
therefore shrunk towards their prior, while hosts with many stay close to their observed rate.
"""

import re
import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sqrt,
    translate,
    when,
)

from lintel.llm.joins import join_lookup, broadcast_if_small
from lintel.sources.scratch import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)

_HIERARCHY_LEVELS = ("host", "domain", "suffix")
# Each level's correlation uses this prior, weighted as one observation, and is clamped to the limits.
_DEFAULT_CORRELATION = 0.1
_CORRELATION_LIMITS = (0.001, 0.5)


class UrlRule(NamedTuple):
    """A manual verdict override for a host and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.4,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add a ``verdict`` column, allow or block, to ``pages`` (url).

    The longest match in ``rules`` takes precedence and is recorded in ``rule``. Otherwise a page
    is blocked when its host's bad-page rate exceeds ``max_bad_rate`` with the given posterior
    ``confidence``. Also adds ``host``, ``path`` and the columns of :func:`host_reputation`.
    A URL that is null or lacks ``://`` has an empty host and path.
    """
    parsed_pages = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    reputation = host_reputation(pages, outcomes, confidence, suffixes)
    scored_pages = join_lookup(
        parsed_pages,
        broadcast_if_small(reputation, len(_HIERARCHY_LEVELS) * octet_length("host")),
        "host",
    )

    host = concat(lit("."), "host")
    path = col("path")
    rule_conditions = [
        (rule, host.endswith(f".{rule.host}") & path.startswith(rule.path))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    rule_names = [when(condition, rule.name) for rule, condition in rule_conditions]
    rule_verdicts = [
        when(condition, rule.verdict) for rule, condition in rule_conditions
    ]
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return scored_pages.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*rule_verdicts, reputation_verdict),
        }
    )


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of every host in ``pages`` (url) or ``outcomes`` (url, bad).

    Returns host, domain, suffix, n_labelled, n_bad, the posterior mean ``bad_rate`` and its
    lower credible bound ``bad_rate_bound``. Each outcome row counts once, unless ``bad`` is
    null. Unlabelled hosts fall back to their prior; with no outcomes at all, no host is rated bad.
    """
    observations = pages.select("url", lit(None).cast("int").alias("bad")).unionByName(
        outcomes.select("url", col("bad").cast("int"))
    )
    counts = observations.groupBy(url_host(col("url")).alias("host")).agg(
        count("bad").alias("n"), count_if(col("bad") != 0).alias("bad")
    )
    hosts = counts.withColumns(_domain_and_suffix(col("host"), suffixes))
    alpha, beta = col("alpha"), col("beta")
    return _with_posteriors(hosts, _HIERARCHY_LEVELS).select(
        *_HIERARCHY_LEVELS,
        col("n").alias("n_labelled"),
        col("bad").alias("n_bad"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, confidence).alias("bad_rate_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a Beta distribution, by Paulson's approximation.

    Biased towards 0 for small shape parameters: slightly around 1, and strongly below 0.5.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - a) ** 2 - z * z * a
    root = margin / ((1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * margin))
    bound = 1 - beta / (beta + alpha * root**3)
    return when(alpha < 0.5, 0.0).when(margin <= 0, 0.0).otherwise(bound)


def _domain_and_suffix(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract a host's registered domain and public suffix. An IP address is its own domain."""
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    suffix_pattern = "|".join([*map(re.escape, suffixes), r"[^.]*"])
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])$")
    domain = regexp_extract(hostname, rf"(?:^|\.)([^.]+\.(?:{suffix_pattern}))$", 1)
    return {
        "domain": when(is_ip_address | (domain == ""), hostname).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(
            regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})$", 1)
        ),
    }


def _with_posteriors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add posterior parameters ``alpha`` and ``beta`` to one level's nodes (levels..., n, bad)."""
    nodes = materialize(nodes, levels[0])
    parent_levels = levels[1:]
    n, bad = col("n"), col("bad")
    correlation = _intraclass_correlation(nodes, parent_levels)
    sample_weight = _effective_sample_weight(correlation)
    parents = nodes.groupBy(*parent_levels).agg(
        F.sum(n * sample_weight).alias("n"), F.sum(bad * sample_weight).alias("bad")
    )
    if parent_levels:
        mean = col("alpha") / (col("alpha") + col("beta"))
        priors = _with_posteriors(parents, parent_levels).select(
            *parent_levels, mean.alias("prior")
        )
        priors = broadcast_if_small(
            priors, len(parent_levels) * octet_length(parent_levels[0])
        )
        nodes = join_lookup(
            nodes, priors, {level: col(level) for level in parent_levels}
        )
    else:
        totals = parents.first()
        nodes = nodes.withColumn(
            "prior", lit(((totals.bad or 0) + 1) / ((totals.n or 0) + 2))
        )
    prior_strength = 1 / correlation - 1
    prior = col("prior")
    return nodes.withColumns(
        {
            "alpha": prior_strength * prior + bad,
            "beta": prior_strength * (1 - prior) + n - bad,
        }
    )


def _effective_sample_weight(correlation: float) -> Column:
    """Return the weight of each of a node's ``n`` correlated pages (the inverse design effect)."""
    return 1 / (1 + greatest(col("n") - 1, lit(0)) * correlation)


def _intraclass_correlation(nodes: DataFrame, parent_levels: Sequence[str]) -> float:
    """Estimate the intraclass correlation from the overdispersion of sibling nodes' rates."""
    n = col("n")
    weight = n * _effective_sample_weight(_DEFAULT_CORRELATION)
    rate = col("bad") / n
    total_weight = F.sum(weight)
    mean = F.sum(weight * rate) / total_weight
    sum_squares = F.sum(weight * rate * rate) - total_weight * mean * mean

    def expected_sum_squares(variance_factor: Column) -> Column:
        weighted = weight * variance_factor
        return (
            mean
            * (1 - mean)
            * (F.sum(weighted) - F.sum(weight * weighted) / total_weight)
        )

    binomial_ss = expected_sum_squares(1 / n)
    max_ss = expected_sum_squares(lit(1))
    parent_stats = (
        nodes.filter(n > 0)
        .groupBy(*parent_levels)
        .agg(
            (sum_squares - binomial_ss).alias("excess"),
            (max_ss - binomial_ss).alias("room"),
        )
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("room")).first()
    lower, upper = _CORRELATION_LIMITS
    return min(
        max(((excess or 0) + _DEFAULT_CORRELATION) / ((max_excess or 0) + 1), lower),
        upper,
    )
