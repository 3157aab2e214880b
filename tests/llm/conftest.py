"""Spark config for tests that run many stages on few rows, where code generation costs more than execution."""

import pytest


@pytest.fixture(autouse=True, scope="package")
def light_settings(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.wholeStage": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
