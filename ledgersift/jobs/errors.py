"""User-facing error reporting for unreadable or invalid job inputs."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

FILE_ERROR_PREFIX = "Error processing file: "


@contextmanager
def reporting_errors(prefix: str = FILE_ERROR_PREFIX) -> Iterator[None]:
    """Report any Spark exception raised in the block, then re-raise it."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        report_error(str(getattr(exc, "java_exception", exc)), prefix)
        raise


def report_error(message: str, prefix: str = FILE_ERROR_PREFIX) -> None:
    """Print the first line of `message` to stderr."""
    print(prefix + message.partition("\n")[0], file=sys.stderr)
