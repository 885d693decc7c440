"""Test host reputation and URL rules. All hosts and outcomes are synthetic."""

import re

import numpy as np
from pyspark.sql.functions import col, when

from lintel.llm import queries
from lintel.llm.host_reputation import beta_lower_bound, host_reputation, classify_urls
from lintel.sql_files import load_sql
from tests.llm.support import executed_plan, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows


def urls_frame(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def outcomes_frame(spark, host_counts):
    """Create a DataFrame of labelled URLs from (host, page count, bad page count) tuples."""
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, n_pages, n_bad in host_counts
        for n in range(n_pages)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_url_rules_match_reference_sql_without_python_udfs(
    spark, sample_dir, stored_plans
):
    verdicts = queries.url_verdicts(spark, sample_dir)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    actual = verdicts.select("page_id", "host", "path", "rule", rule_verdict)
    assert_matches_sql(actual, load_sql("llm", "url_rules"), sample_dir)
    assert not re.search(
        "Python|Arrow|NestedLoop", "".join([*stored_plans, executed_plan(verdicts)])
    )


def test_classifies_edge_case_urls_without_outcomes(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://org/?a=/es/", "org", "/", "org/", "allow"),
        (
            "HTTP://WWW.Example.ORG/es/#x",
            "www.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/en/12", "notexample.org", "/en/12", "org/", "allow"),
        ("x://É.com/de/a\nb?c", "É.com", "/de/a\nb", "com/de/", "block"),
        ("a?b://c.com#/de/://d", "c.com", "", None, "allow"),
        ("a?b://c.com#/de/://d", "c.com", "", None, "allow"),
    ]
    pages = urls_frame(spark, [row[0] for row in expected])
    pages = with_conflicting_columns(
        pages, "verdict", "Host", "n", "bad", "prior", "_found_host"
    )
    verdicts = classify_urls(pages, outcomes_frame(spark, []), queries.URL_RULES)
    actual = verdicts.select(
        "url", "host", "path", "rule", "verdict", "bad", "prior", "_found_host"
    )
    assert_same_rows(actual, [(*row, "mine", "mine", "mine") for row in expected])


def test_large_samples_override_prior_and_small_samples_shrink_toward_it(
    spark, either_join
):
    host_counts = [(f"h{n}.site{n // 4}.com", 30, n % 3) for n in range(60)]
    host_counts += [(f"h{n}.spam.co.uk", 30, 29) for n in range(8)]
    host_counts += [("unlucky.site1.com", 2, 2), ("me@new.spam.co.uk.:8080", 2, 2)]
    host_counts += [("hacked.site2.com", 3000, 2900)]
    expected = {
        "h0.site0.com": ("site0.com", "com", "allow"),
        "unlucky.site1.com": ("site1.com", "com", "allow"),
        "hacked.site2.com": ("site2.com", "com", "block"),
        "new.site2.com": ("site2.com", "com", "allow"),
        "me@new.spam.co.uk.:8080": ("spam.co.uk", "co.uk", "block"),
        "unheard.example": ("unheard.example", "example", "allow"),
        "192.0.2.1": ("192.0.2.1", "", "allow"),
    }
    pages = urls_frame(spark, [f"https://{host}/" for host in expected])
    verdicts = classify_urls(pages, outcomes_frame(spark, host_counts))
    actual = verdicts.select("host", "domain", "suffix", "verdict")
    assert_same_rows(actual, [(host, *fields) for host, fields in expected.items()])


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng, true_rates = np.random.default_rng(1), {}
    for domain in range(150):
        domain_rate = rng.beta(2, 4)
        for host in range(6):
            true_rates[f"h{host}.d{domain}.com"] = rng.beta(
                20 * domain_rate, 20 * (1 - domain_rate)
            )
    host_counts = [
        (host, 6, int(rng.binomial(6, rate))) for host, rate in true_rates.items()
    ]
    estimates = host_reputation(
        urls_frame(spark, []), outcomes_frame(spark, host_counts)
    ).collect()

    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in estimates]
    )
    raw_mse = np.mean(
        [(row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in estimates]
    )
    assert shrinkage_mse < 0.5 * raw_mse
    assert (
        0.88
        < np.mean([true_rates[row.host] > row.bad_rate_bound for row in estimates])
        < 0.99
    )


def test_lower_bound_approximates_beta_quantile_and_is_conservative_for_small_shapes(
    spark,
):
    shapes = [
        (a, b) for a in (0.01, 0.6, 1.0, 3.0, 40.0, 1e6) for b in (1.0, 5.0, 300.0)
    ]
    bound = beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in (
        spark.createDataFrame(shapes, ["a", "b"]).select("*", bound).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 100_000)
        assert (
            -0.003
            < np.quantile(samples, 0.05) - actual
            < (0.003 if min(a, b) >= 3 else 0.02)
        )
