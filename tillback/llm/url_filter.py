"""Filter URLs with explicit allow/block rules, falling back to host reputation.

A host's bad-page rate is estimated with hierarchical empirical Bayes. Each host's observed rate is
shrunk towards its registered domain, each domain's towards its public suffix, and each suffix's
towards the global rate. At each level, the strength of the beta prior is fitted to the observed
variance of the rates. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.operators.relational import lookup_join
from tillback.sources.scratch import materialize

# Second-level labels that many country-code TLDs use as public suffixes, such as co.uk or com.au.
_REGISTRY_LABELS = "ac|co|com|edu|go|gob|gov|mil|ne|net|or|org"
_HOST_LEVELS = ("suffix", "domain", "host")
_REPUTATION_COLUMNS = ("labelled_pages", "bad_rate", "bad_rate_bound")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains, with ``path`` as path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a verdict is allow or block")

    @property
    def text(self) -> str:
        """The rule as results name it, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class ReputationSettings:
    """Settings for reputation-based blocking.

    A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``.
    ``strength_limits`` is the minimum and maximum prior strength, as a pseudo-count of pages.
    ``suffixes`` adds multi-label public suffixes, such as a blog platform's, to the built-in ones.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    strength_limits: tuple[float, float] = (2.0, 50.0)
    suffixes: tuple[str, ...] = ()


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings | None = None,
) -> DataFrame:
    """Add a ``verdict`` column (allow or block) based on each row's ``url``.

    ``labels_df`` has a ``url`` and a boolean ``bad`` per labelled page. The longest matching rule
    applies, with block winning ties, and is recorded in ``rule``. If no rule matches, a page is
    blocked when its host's ``bad_rate_bound`` exceeds ``settings.max_bad_rate``. Also adds
    ``host``, ``path``, ``labelled_pages`` and ``bad_rate``. Columns of the same name are replaced.

    A host with no labels falls back to the prior of its domain or suffix. A URL that is null or
    lacks ``://`` gets an empty host and path and no reputation, and is allowed. Label rows with
    such a URL or a null ``bad`` are ignored, and duplicates each count. If there are no labels,
    only rules can block a page. Duplicate pages are each classified, URL length is unlimited, and
    empty input produces empty output.
    """
    settings = settings or ReputationSettings()
    parsed_df = pages_df.drop(*_REPUTATION_COLUMNS).withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    reputation_df = compute_host_reputation(
        parsed_df.select("host"), labels_df, settings
    )
    scored_df = lookup_join(
        parsed_df, reputation_df.select("host", *_REPUTATION_COLUMNS), "host", "left"
    )
    matched_rule = _longest_matching_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > settings.max_bad_rate, "block"
    )
    verdict = F.coalesce(matched_rule["verdict"], reputation_verdict, F.lit("allow"))
    return scored_df.withColumns({"rule": matched_rule["rule"], "verdict": verdict})


def compute_host_reputation(
    hosts_df: DataFrame, labels_df: DataFrame, settings: ReputationSettings
) -> DataFrame:
    """Compute the Beta(``alpha``, ``beta``) posterior of each distinct host's bad-page rate.

    ``bad_rate`` is the posterior mean and ``bad_rate_bound`` its lower credible bound. Pages are
    pre-aggregated by host before any shuffle, and one scalar per level is collected to the driver.
    """
    labelled_df = labels_df.filter("bad IS NOT NULL").select(
        extract_host("url").alias("host"),
        F.expr("1L AS n"),
        F.expr("bigint(bad) AS bad"),
    )
    counts_df = labelled_df.unionByName(
        hosts_df.selectExpr("host", "0L AS n", "0L AS bad")
    )
    sum_exprs = F.expr("sum(n) AS n"), F.expr("sum(bad) AS bad")
    per_host_df = counts_df.filter("host != ''").groupBy("host").agg(*sum_exprs)
    per_host_df = materialize(_with_suffix_and_domain(per_host_df, settings.suffixes))
    n_total, n_bad = (count or 0 for count in per_host_df.agg(*sum_exprs).first())
    parent_df = None
    for depth, level in enumerate(_HOST_LEVELS):
        group_cols = _HOST_LEVELS[: depth + 1]
        groups_df = (
            per_host_df
            if level == "host"
            else per_host_df.groupBy(*group_cols).agg(*sum_exprs)
        )
        if parent_df is None:
            groups_df = groups_df.withColumns(
                {"alpha": F.lit(n_bad + 1.0), "beta": F.lit(n_total - n_bad + 1.0)}
            )
        else:
            groups_df = lookup_join(groups_df, parent_df, _HOST_LEVELS[depth - 1])
        # A group's prior is its parent's posterior excluding the group's own pages, to avoid
        # double-counting them at every level.
        groups_df = groups_df.withColumn(
            "prior", F.expr("(alpha - bad) / (alpha + beta - n)")
        )
        groups_df = materialize(groups_df.select(level, "n", "bad", "prior"))
        strength = _estimate_prior_strength(groups_df, settings.strength_limits)
        prior = F.col("prior")
        posterior_df = groups_df.select(
            level,
            F.col("n").alias("labelled_pages"),
            (F.col("bad") + strength * prior).alias("alpha"),
            (F.col("n") - F.col("bad") + strength * (1 - prior)).alias("beta"),
        )
        parent_df = posterior_df.drop("labelled_pages")
    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), settings.confidence)
    mean = F.expr("alpha / (alpha + beta)")
    return posterior_df.withColumns({"bad_rate": mean, "bad_rate_bound": lower_bound})


def extract_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(F.coalesce(url_col, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the value a Beta(alpha, beta) variable exceeds with probability ``confidence``.

    The variable is a / (a + b) for two gamma variables whose cube roots are approximately normal
    (Wilson and Hilferty; Paulson), so the ratio of the cube roots solves a quadratic. The error is
    within 0.015 when both parameters are at least 1. ``beta`` is clamped to a minimum of 0.2, which
    lowers the bound.
    """
    z2 = NormalDist().inv_cdf(confidence) ** 2
    beta = F.greatest(beta, F.lit(0.2))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant = mean_a * mean_a - z2 * var_a
    quad_coef = mean_b * mean_b - z2 * var_b
    root = constant / (
        mean_a * mean_b + F.sqrt((mean_a * mean_b) ** 2 - quad_coef * constant)
    )
    odds = root**3 * alpha / beta
    return F.when((mean_a > 0) & (constant > 0), odds / (1 + odds)).otherwise(0.0)


def _estimate_prior_strength(
    groups_df: DataFrame, limits: tuple[float, float]
) -> float:
    """Estimate the beta-binomial prior strength, in pages, by the method of moments across groups.

    With correlation r = 1 / (strength + 1), a count has variance n p (1 - p) (1 + (n - 1) r).
    """
    excess_var = "sum(pow(bad - n * prior, 2) / n - prior * (1 - prior))"
    scale = "sum((n - 1) * prior * (1 - prior))"
    correlation = (
        groups_df.filter("n > 1")
        .selectExpr(f"try_divide({excess_var}, {scale})")
        .first()[0]
    )
    if correlation is None or correlation <= 0:
        return limits[1]
    return min(max(1 / correlation - 1, limits[0]), limits[1])


def _with_suffix_and_domain(hosts_df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the public ``suffix`` and the registered ``domain``. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?\z", "")
    custom_suffixes = "".join(rf"\Q{suffix}\E|" for suffix in suffixes)
    suffix_pattern = rf"({custom_suffixes}(?:{_REGISTRY_LABELS})\.[a-z]{{2}}|[^.]*)\z"
    domain_pattern = rf"(?:^|\.)((?:[^.]*\.)??{suffix_pattern})"
    is_ip = hostname.rlike(r"^[0-9.]+\z|^\[")
    return hosts_df.withColumns(
        {
            "domain": F.when(is_ip, hostname).otherwise(
                F.regexp_extract(hostname, domain_pattern, 1)
            ),
            "suffix": F.when(is_ip, "").otherwise(
                F.regexp_extract(hostname, domain_pattern, 2)
            ),
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule matching host and path, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict), reverse=True)
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
