"""Test URL rules on handwritten cases and host reputation on simulated labels. Hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import rows
from tests.llm.corpus import collect_by_key
from tillback.llm.queries import URL_RULES
from tillback.llm.url_filter import (
    ReputationSettings,
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_labelled_pages(spark, counts):
    pages = [
        (f"s://{host}/", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame(pages, "url string, bad boolean")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://m.example.com/de/a://b": (
            "m.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\n1": ("É.org", "/fr/\n1", "org/fr/", "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_by_key(
        classify_urls(
            make_urls_df(spark, cases), make_labelled_pages(spark, {}), URL_RULES
        ),
        "url",
    )
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in actual.items()
    } == cases


def test_evidence_is_pooled_by_domain_and_required_to_block(spark):
    counts = {
        f"www.site{n}.{suffix}": (n % 4, 40)
        for n in range(10)
        for suffix in ("com", "co.uk")
    }
    counts |= {
        "a.spam.co.uk": (570, 600),
        "b.spam.co.uk": (590, 600),
        "unlucky.com": (1, 1),
    }
    counts |= {
        "clean.spam.co.uk": (0, 12),
        "hacked.site1.com": (190, 200),
        "bad.org": (50, 50),
    }
    verdicts = {
        "a.spam.co.uk/": "block",
        "new.spam.co.uk:8080/": "block",
        "clean.spam.co.uk/": "allow",
        "new.other.co.uk/": "allow",
        "hacked.site1.com/": "block",
        "www.site1.com/": "allow",
        "unlucky.com/": "allow",
        "bad.org/en/": "block",
        "bad.org/fr/": "allow",
        "10.0.0.1/": "allow",
    }
    pages = make_urls_df(spark, (f"s://{url}" for url in verdicts))
    classified = classify_urls(pages, make_labelled_pages(spark, counts), URL_RULES)
    assert {
        url[4:]: verdict for url, verdict in rows(classified, "url", "verdict")
    } == verdicts


def test_shrinkage_matches_posterior_mean_and_bound_covers_true_rate(spark):
    rng = np.random.default_rng(0)
    true_rates = {f"site{n}.com": rate for n, rate in enumerate(rng.beta(3, 9, 1500))}
    counts = {
        host: (int(rng.binomial(8, rate)), 8) for host, rate in true_rates.items()
    }
    hosts = spark.createDataFrame([], "host string")
    actual = collect_by_key(
        compute_host_reputation(
            hosts, make_labelled_pages(spark, counts), ReputationSettings()
        ),
        "host",
    )
    posterior_means = {host: (bad + 3) / 20 for host, (bad, _) in counts.items()}
    assert {host: row.bad_rate for host, row in actual.items()} == pytest.approx(
        posterior_means, abs=0.04
    )
    assert (
        np.mean(
            [actual[host].bad_rate_bound < rate for host, rate in true_rates.items()]
        )
        > 0.93
    )


def test_beta_lower_bound_approximates_true_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.3, 1.0, 2.5, 40.0, 5e4) for b in (1.0, 3.0, 60.0, 1e5)
    ]
    df = spark.createDataFrame(shapes, "a double, b double")
    for a, b, bound in df.withColumn("q", beta_lower_bound(df.a, df.b, 0.95)).collect():
        samples = np.random.default_rng(0).beta(a, b, 100_000)
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.015)


def test_handles_duplicates_null_labels_column_collisions_and_empty_input(spark):
    invalid_rows = [("s://a.com/", None), (None, True)] * 50
    labels = spark.createDataFrame(invalid_rows, "url string, bad boolean")
    pages = make_urls_df(spark, ["s://a.com/"] * 2)
    pages = pages.withColumns(
        dict.fromkeys(("host", "verdict", "bad_rate", "alpha"), F.lit("x"))
    )
    actual = rows(
        classify_urls(pages, labels), "host", "labelled_pages", "verdict", "alpha"
    )
    assert actual == [("a.com", 0, "allow", "x")] * 2
    assert classify_urls(pages.limit(0), labels.limit(0)).collect() == []
