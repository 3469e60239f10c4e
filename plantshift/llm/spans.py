"""Column expressions for arrays of character spans. Offsets are zero-based, in code points, and end-exclusive."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every element, wherever a lambda references it.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sums or maxima) in a logarithmic number of passes."""

    def apply_pass(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            apply_pass,
        )

    return let(values, scan)


def cut(text: Column, spans: Column) -> Column:
    """Extract the text of each ``start, end`` span. Fixed-width encoding makes the cost independent of its offset."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = utf32.substr(
            (4 * span["start"] + 1).cast("int"),
            (4 * (span["end"] - span["start"])).cast("int"),
        )
        # The decoder strips a leading byte-order mark, so prepend one to preserve any that belongs to the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
