"""Shared pytest fixtures for the Spark session and table store."""

import pytest
from hypothesis import HealthCheck, settings

from tillback.session import build_session
from tillback.sources.store import Store

pytest.register_assert_rewrite("tests.comparing")

# Each example runs a Spark job, so disable timing checks. Use the same examples on every run.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so test with one far from UTC.
    "spark.sql.session.timeZone": "Australia/Adelaide",
    # Disable the optimising JIT compiler (C2): it only adds overhead for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.driver.memory": "4g",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session options, restoring them after the test."""
    previous_options = []

    def set_options(options):
        for key, value in options.items():
            previous_options.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield set_options
    for key, value in reversed(previous_options):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
