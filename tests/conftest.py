import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from essflow.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="essflow-tests")
    yield session
    session.stop()


@pytest.fixture
def many_pieces(spark):
    """Keep small shuffles in as many partitions as planned."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)
