"""Report page blocks, built as SQL structs of plain text that can be rendered in any format.

In a block's SQL expressions, ``r`` refers to the current element of the ``records`` array.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillwise.functions.sql import quote, quote_all, record
from tillwise.operators.relational import project


def table(
    title: str, records: str, cells: Mapping[str, str], bar: str | None = None
) -> str:
    """Build a table from a header-to-expression mapping. ``bar`` adds a bar of length 0 to 100."""
    return _build_block("table", title, records, cells, bar)


def cards(title: str, records: str, name: str, value: str, note: str = "''") -> str:
    """Build a row of headline KPI cards."""
    return _build_block(
        "cards", title, records, {"Figure": name, "Value": value, "Note": note}
    )


def steps(title: str, records: str, text: str = "r") -> str:
    """Build a numbered list."""
    return _build_block("steps", title, records, {"": text})


def page(
    documents: DataFrame,
    report_name: str,
    title: str,
    subtitle: str,
    blocks: Sequence[str],
) -> DataFrame:
    """Build one page per store document, ready for rendering by ``markup``."""
    store_name_expr = "coalesce(store_name, 'Store ' || store_id)"
    return project(
        documents,
        "store_id",
        report=quote(report_name),
        title=f"{store_name_expr} || {quote(f': {title}')}",
        subtitle=f"{subtitle} || coalesce(' Amounts are in ' || currency || '.', '')",
        blocks=f"array({', '.join(blocks)})",
    )


def _build_block(
    block_type: str,
    title: str,
    records: str,
    cells: Mapping[str, str],
    bar: str | None = None,
) -> str:
    cell_exprs = ", ".join(
        f"coalesce(string({cell}), 'n/a')" for cell in cells.values()
    )
    line_expr = record(
        {"cells": f"array({cell_exprs})", "bar": f"double({bar or 'NULL'})"}
    )
    return record(
        {
            "kind": quote(block_type),
            "title": quote(title),
            "headers": f"array({quote_all(cells)})",
            "lines": f"transform({records}, r -> {line_expr})",
        }
    )
