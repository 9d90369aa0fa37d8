"""Assemble report sections into one nested row per store."""

from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from tillwise.functions.numbers import finite_or_null
from tillwise.functions.sql import format_template, quote, record
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.sources.schemas import to_ddl
from tillwise.sources.scratch import materialize


class SectionEntries(NamedTuple):
    """Section rows serialized as JSON, so different schemas can share one narrow DataFrame."""

    rows: DataFrame
    record_types: dict[str, str]

    @classmethod
    def of(cls, sections: Mapping[str, DataFrame]) -> Self:
        """Lazily serialize and union the given sections."""
        schemas = {
            name: dict(df.drop("store_id").dtypes) for name, df in sections.items()
        }
        return cls(
            union_by_name(
                *(_serialize_section(name, df) for name, df in sections.items())
            ),
            {name: f"struct<{to_ddl(schema)}>" for name, schema in schemas.items()},
        )

    @classmethod
    def written(cls, **sections: DataFrame) -> Self:
        """Materialize the given sections. Small concurrent plans run faster than one large plan."""
        entries, record_types = cls.of(sections)
        return cls(materialize(entries), record_types)

    def section(self, name: str) -> DataFrame:
        """Deserialize the named section into a DataFrame."""
        record_expr = f"from_json(entry, {quote(self.record_types[name])})"
        entries = self.rows.filter(f"section = {quote(name)}")
        return project(entries, "store_id", f"inline(array({record_expr}))")


def build_documents(
    header: DataFrame,
    sections: Mapping[str, DataFrame],
    *extra_sections: SectionEntries,
) -> DataFrame:
    """Build one document per ``header`` row, with its columns and an array of structs per section.

    Each section must have a bounded number of rows per store. Its array is sorted by its columns up
    to ``ord``, and is empty rather than null if there are no rows. NaN and infinite doubles become
    null because JSON cannot represent them.
    """
    section_groups = [SectionEntries.of(sections), *extra_sections]
    entries = union_by_name(*(group.rows for group in section_groups))
    sorted_entries_expr = (
        "listagg(entry, ',') WITHIN GROUP (ORDER BY label, ord, entry)"
    )
    # Repartition explicitly: JSON compresses so well that AQE would leave too few parsing tasks.
    num_partitions = int(header.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_entries = entries.repartition(num_partitions, "store_id")
    entries_by_section = aggregate_by(
        partitioned_entries, ["store_id", "section"], entries=sorted_entries_expr
    )
    section_map_expr = "map_from_entries(collect_list(struct(section, entries)))"
    sections_by_store = aggregate_by(
        entries_by_section, STORE_KEY, lists=section_map_expr
    )

    def parse_section_sql(name: str, record_type: str) -> str:
        json_array_expr = format_template("[{}]", f"coalesce(lists[{quote(name)}], '')")
        return f"from_json({json_array_expr}, {quote(f'array<{record_type}>')})"

    return project(
        join_on_store(header, sections_by_store.hint("merge")),
        "store_id",
        **_json_field_exprs(header),
        **{
            name: parse_section_sql(name, record_type)
            for group in section_groups
            for name, record_type in group.record_types.items()
        },
    )


def _serialize_section(section: str, df: DataFrame) -> DataFrame:
    field_exprs = _json_field_exprs(df)
    columns = list(field_exprs)
    label_columns = columns[: columns.index("ord")] if "ord" in columns else []
    return project(
        df,
        "store_id",
        section=quote(section),
        label=f"concat({', '.join(label_columns)})",
        ord=field_exprs.get("ord", "0"),
        entry=f"to_json({record(field_exprs)})",
    )


def _json_field_exprs(df: DataFrame) -> dict[str, str]:
    return {
        name: finite_or_null(name) if dtype == "double" else name
        for name, dtype in df.dtypes
        if name != "store_id"
    }
