"""String formatting expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_template(template: str, *values: Column | str) -> Column:
    """Fill in a ``%s``-only template like ``format_string``, but without reparsing the template for every row."""
    prefix, *literals = template.split("%s")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        column = F.col(value) if isinstance(value, str) else value
        parts += [F.coalesce(column.cast("string"), F.lit("null")), F.lit(literal)]
    return F.concat(*parts)
