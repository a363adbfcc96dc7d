"""Register the fixtures once so that all test directories share one Spark session."""

pytest_plugins = ["tests.fixtures"]
