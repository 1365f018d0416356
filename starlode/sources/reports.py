"""Writers for human-readable output: sorted CSV, a single JSON object, and the itemset report.

Each writer creates a new folder of part files in parallel. Reading the parts in numeric order
yields the rows in report order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starlode.functions.sets import format_itemset
from starlode.plans.branches import union_all
from starlode.plans.ranking import SortOrder, is_first_of_partition
from starlode.sources.filesystem import Folder

_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(
    df: DataFrame, path: str, columns: Sequence[str], order_by: SortOrder
) -> None:
    """Write sorted CSV with a header in every part file, quoting values as needed."""
    df.orderBy(*order_by).select(*columns).write.csv(
        path, header=True, escape='"', **_NO_TRIM_OPTIONS
    )


def write_unquoted_csv(
    df: DataFrame, path: str, columns: Sequence[str], order_by: SortOrder
) -> None:
    """Write sorted CSV without quoting or escaping, for IDs that were read from unquoted CSV.

    Every part file starts with a header that has a space after each comma. The text writer is
    used because Spark's CSV writer always quotes certain values.
    """
    header = ", ".join(columns) + "\n"
    observation = Observation()
    line = F.concat_ws(
        "", F.when(is_first_of_partition(), header), F.concat_ws(",", *columns)
    )
    df.orderBy(*order_by).select(line).observe(
        observation, F.count("*").alias("rows")
    ).write.text(path)
    if not observation.get["rows"]:
        Folder(df.sparkSession, path).write_text("part-header.txt", header)


def write_partitioned_unquoted_csv(
    df: DataFrame, path: str, columns: Sequence[str], partition_key: str
) -> None:
    """Write unquoted CSV partitioned by ``partition_key``, without sorting or shuffling.

    Values must be non-empty and contain no commas or line breaks. This makes it safe to use a
    carriage return as the quote, escape and comment character, effectively disabling all three.
    """
    header_names = [columns[0], *[f" {name}" for name in columns[1:]]]
    writer = (
        df.select(partition_key, *columns)
        .toDF(partition_key, *header_names)
        .write.partitionBy(partition_key)
    )
    writer.options(quote="\r", escape="\r", comment="\r").csv(
        path, header=True, **_NO_TRIM_OPTIONS
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as one JSON object, including null fields."""
    df.write.json(path, ignoreNullFields=False)


def write_itemset_report(sections: Mapping[str, DataFrame], path: str) -> None:
    """Write each section title, then a line of sorted ``items`` and a blank line per itemset size.

    A line contains all itemsets of one size and may be too large to build in a single task.
    Instead, each itemset is written with its own prefix, and lines can span part files. The full
    report is the concatenation of the part files, ending with ``part-end.txt``.
    """
    itemsets_df = union_all(
        df.select(
            F.lit(section).alias("section"), F.size("items").alias("size"), "items"
        )
        for section, df in enumerate(sections.values())
    )
    first_itemsets = sorted(
        itemsets_df.groupBy("section", "size").agg(F.min("items")).collect()
    )

    prefixes, pending_text = [], ""
    for section, title in enumerate(sections):
        pending_text += f"{title}\n"
        for row in (row for row in first_itemsets if row.section == section):
            is_line_start = (F.col("section") == section) & (
                F.col("items") == F.lit(row[2])
            )
            prefixes.append(F.when(is_line_start, pending_text))
            pending_text = "\n\n"

    # The text writer requires a line separator, so use the closing parenthesis as the separator.
    unclosed_itemset = F.regexp_replace(format_itemset("items"), r"\)\z", "")
    text = F.concat(F.coalesce(*prefixes, F.lit(",")), unclosed_itemset)
    itemsets_df.orderBy("section", "size", "items").select(text).write.text(
        path, lineSep=")"
    )
    Folder(itemsets_df.sparkSession, path).write_text("part-end.txt", pending_text)
