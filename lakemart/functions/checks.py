"""Checks that run inside a job, so that refusing bad rows costs no pass of its own."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

_WRONG_YEAR_MESSAGE = "Refused a record of year "


class WrongYearError(ValueError):
    """Rows were offered for a year that they do not belong to."""


def validate_year(year: str, allowed: Column) -> Column:
    """The year column, failing the job at a value that is not in the list `allowed`."""
    found = F.coalesce(year, F.lit("null"))
    message = F.concat(
        F.lit(_WRONG_YEAR_MESSAGE),
        found,
        F.lit(" offered for "),
        allowed.cast("string"),
    )
    belongs = F.array_contains(allowed, F.col(year))
    return F.when(belongs, F.col(year)).otherwise(F.raise_error(message))


@contextmanager
def raising_wrong_year() -> Iterator[None]:
    """Report a job that `checked_year` stopped as a `WrongYearError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if refusal := re.search(rf"{_WRONG_YEAR_MESSAGE}.*?\]", str(error)):
            raise WrongYearError(refusal.group()) from None
        raise
