"""Late materialization: select rows with large payloads without shuffling the payloads.

The first scan reads each row's narrow columns and its location, ``place`` (see ``Feeds.placed``).
Rows are selected using only those columns, and a second scan filters to the selected locations.
"""

from pyspark.sql import DataFrame

from tillwise.operators.relational import project, aggregate_by
from tillwise.sources.scratch import materialize_if_large

_BLOCK_KEY_EXPRS = {
    "file_no": "place.file_no",
    "row_block": "shiftright(place.row_no, 6)",
}
_ROW_BIT_EXPR = "shiftleft(1L, int(place.row_no & 63))"


def filter_by_row_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows whose ``place`` is in ``locations``.

    The selection is a bitmap with one bit per row, so far more rows fit under Spark's broadcast
    threshold than with a list of locations. Above the threshold it falls back to a shuffle join,
    with at most 64 rows per join key.
    """
    bitmaps = materialize_if_large(
        aggregate_by(
            project(locations, "place", **_BLOCK_KEY_EXPRS),
            _BLOCK_KEY_EXPRS,
            bits=f"bit_or({_ROW_BIT_EXPR})",
        )
    )
    joined = project(df, "*", **_BLOCK_KEY_EXPRS).join(bitmaps, list(_BLOCK_KEY_EXPRS))
    return joined.filter(f"(bits & {_ROW_BIT_EXPR}) <> 0").drop(
        *_BLOCK_KEY_EXPRS, "bits", "place"
    )
