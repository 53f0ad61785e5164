"""Extract the main text of an HTML page using line-based text density (Chen, 2010).

Stripping the markup turns a page into a list of lines, with empty lines at layout boundaries. Text
density is the sum of line lengths over a sliding window. The main text starts where the density
rises sharply and ends where it drops to zero. Pages are processed row by row, without a shuffle.
"""

import operator
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import iter_text_slices, limit_arrow_batch_size
from tallyhouse.llm.columns import let, sanitize_text
from tallyhouse.llm.html_lines import ARTICLE, MAIN, PAGE, page_lines

_BLOCKS_SCHEMA = "array<struct<text: string, weight: int, scope: int, gap: boolean, is_title: boolean>>"

# A density segment, or an untitled article or main section, is treated as secondary content if it
# has less than this fraction of the text.
_MINOR_SHARE = 1 / 3


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    output: str = "text",
    window: int = 3,
    min_peak: int = 250,
) -> DataFrame:
    """Add or replace the ``output`` column with the main text extracted from each full page.

    Runs of nonzero sums over ``window`` lines form segments. The largest segment is selected, along
    with any of comparable size whose peak reaches ``min_peak`` characters. The text spans from the
    start of the first selected segment, which preserves a short title, to the end of the last.
    Lines outside a marked article or main section count as empty, as do lines outside an article
    that are mostly links. Blocks are joined by a single newline, with character references decoded
    and whitespace collapsed.

    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows are processed
    independently.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    limit_arrow_batch_size(pages.sparkSession)
    block_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    @arrow_udf(_BLOCKS_SCHEMA)
    def strip_markup(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (part for batch in batches for part in iter_text_slices(batch)):
            yield pa.array(map(page_lines, part.to_pylist()), block_type)

    def extract_text(lines: Column) -> Column:
        sums = let(lines["weight"], lambda weights: _window_sums(weights, window))
        content = let(
            let(sums, _find_density_peaks),
            lambda segments: _select_content_lines(lines["text"], segments, min_peak),
        )
        return coalesce(array_join(content, "\n"), lit(""))

    lines = let(
        strip_markup(sanitize_text(html)), lambda blocks: _pad_lines(blocks, window)
    )
    return pages.withColumn(output, let(lines, extract_text))


def _select_main_scope(blocks: Column) -> Column:
    """Return the narrowest scope that has a title or more than ``_MINOR_SHARE`` of the text."""

    def has_main_content(scope: int) -> Column:
        in_scope = F.filter(blocks, lambda block: block["scope"] >= scope)
        is_large = _array_sum(in_scope["weight"]) > _MINOR_SHARE * _array_sum(
            blocks["weight"]
        )
        return array_contains(in_scope["is_title"], True) | is_large

    return (
        when(has_main_content(ARTICLE), ARTICLE)
        .when(has_main_content(MAIN), MAIN)
        .otherwise(PAGE)
    )


def _pad_lines(blocks: Column, window: int) -> Column:
    """Build (``text``, ``weight``) lines, with ``window`` empty lines at each gap and both ends."""
    empty = struct(lit(None).cast("string").alias("text"), lit(0).alias("weight"))
    gap = array_repeat(empty, window)

    def build_lines(scope: Column) -> Column:
        def block_to_lines(block: Column) -> Column:
            content = struct(
                block["text"].alias("text"), block["weight"].alias("weight")
            )
            line = array(when(block["weight"] > 0, content).otherwise(empty))
            padded = when(block["scope"] < scope, gap).when(
                block["gap"], concat(gap, line)
            )
            return padded.otherwise(line)

        return flatten(transform(blocks, block_to_lines))

    return concat(gap, let(_select_main_scope(blocks), build_lines), gap)


def _window_sums(weights: Column, window: int) -> Column:
    def sum_window(_: Column, start: Column) -> Column:
        return sum(
            coalesce(get(weights, start + offset), lit(0)) for offset in range(window)
        )

    return transform(weights, sum_window)


def _find_density_peaks(sums: Column) -> Column:
    """Return each positive run's start (``foot``), end (``dive``), ``peak`` and ``area``."""

    def find_edges(compare: Callable) -> Column:
        def get_edge_index(total: Column, index: Column) -> Column:
            return when(compare(total > 0, get(sums, index - 1) > 0), index)

        return array_compact(transform(sums, get_edge_index))

    def build_segment(start: Column, end: Column) -> Column:
        densities = F.slice(sums, start + 1, end - start)
        fields = {
            "foot": start,
            "dive": end,
            "peak": array_max(densities),
            "area": _array_sum(densities),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return zip_with(find_edges(operator.gt), find_edges(operator.lt), build_segment)


def _select_content_lines(texts: Column, segments: Column, min_peak: int) -> Column:
    def filter_segments(max_area: Column) -> Column:
        def is_content(segment: Column) -> Column:
            is_significant = (segment["peak"] >= min_peak) & (
                segment["area"] > _MINOR_SHARE * max_area
            )
            return is_significant | (segment["area"] == max_area)

        return F.filter(segments, is_content)

    def slice_lines(selected: Column) -> Column:
        start = array_min(selected["foot"])
        return F.slice(texts, start + 1, array_max(selected["dive"]) - start)

    return let(let(array_max(segments["area"]), filter_segments), slice_lines)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)
