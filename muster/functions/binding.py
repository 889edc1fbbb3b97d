"""Let-bindings for reusing an intermediate result within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body references it.

    Spark does not eliminate common subexpressions inside higher-order functions, so without this a page
    would be rescanned for every field extracted from it.
    """
    return transform(array(value), body)[0]
