"""Remove lines from a text column."""

from pyspark.sql import Column
from pyspark.sql.functions import array_except, concat_ws, size, split, transform, when

from starmart.llm.expressions import indices, let


def remove_lines(content: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers`. An empty array leaves the text as is."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indices(size(lines)), line_numbers)
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    return when(
        size(line_numbers) > 0, let(split(content, "\n"), join_remaining_lines)
    ).otherwise(content)
