"""Render pages of ``blocks`` as Markdown and HTML, escaping all text that comes from the data."""

from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from tillwise.functions.display import format_fixed
from tillwise.functions.sql import format_template, quote, record, case_by_value
from tillwise.operators.relational import project
from tillwise.sources.storage import StoragePath

_FILE_BATCH_SIZE = 256
_EMPTY_MESSAGE = "Nothing to show."
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
_MARKDOWN_ESCAPE_PATTERN = quote(r"[\\`*_\[\]<>|#~&]")
_LINE_BREAK_PATTERN = quote(r"\R")


def render(pages: DataFrame) -> DataFrame:
    """Render each page as a Markdown row and an HTML row, with ``file_name`` and ``content``."""
    content_exprs = {"md": _markdown_expr(), "html": _html_expr()}
    file_structs = (
        record({"file_format": quote(file_format), "content": expr})
        for file_format, expr in content_exprs.items()
    )
    return project(
        project(
            pages, "store_id", "report", f"inline(array({', '.join(file_structs)}))"
        ),
        "store_id",
        "report",
        "file_format",
        file_name=format_template("{}/{}.{}", "store_id", "report", "file_format"),
        content="content",
    )


def as_json_files(documents: DataFrame, report: str) -> DataFrame:
    """Serialize each store's document to JSON, with the same output schema as ``render``."""
    return project(
        documents,
        "store_id",
        report=quote(report),
        file_format="'json'",
        file_name=format_template(f"{{}}/{report}.json", "store_id"),
        content="to_json(struct(*), map('ignoreNullFields', 'false'))",
    )


def save_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Pass the rows of ``render`` through unchanged, writing each to a file when it is evaluated.

    Spark's built-in writers generate their own file names, but browsers need the right extension.
    Each file is written to a temporary path and then renamed, so failed or retried tasks are safe.
    """
    root_uri = StoragePath(files.sparkSession, output_dir).for_tasks()

    # Nested functions are pickled by value, so executors don't need this package installed.
    def save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                store_dir = f"{base_path}/{file_name}".rpartition("/")[0]
                temp_path = f"{store_dir}/.draft-{uuid4().hex}"
                filesystem.create_dir(store_dir)
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{base_path}/{file_name}")
            yield batch

    return files.mapInArrow(save_batches, files.schema)


def load_files(files: DataFrame, input_dir: str) -> DataFrame:
    """Read each ``file_name`` in a directory into a ``content`` column, null for missing files."""
    root_uri = StoragePath(files.sparkSession, input_dir).for_tasks()

    def load_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)

        def read_content(file_name: str) -> str | None:
            if not filesystem.get_file_info(f"{base_path}/{file_name}").is_file:
                return None
            with filesystem.open_input_stream(f"{base_path}/{file_name}") as file:
                return file.readall().decode(errors="replace")

        for batch in batches:
            for offset in range(0, len(batch), _FILE_BATCH_SIZE):
                chunk = batch[offset : offset + _FILE_BATCH_SIZE]
                contents = list(map(read_content, chunk["file_name"].to_pylist()))
                yield chunk.append_column("content", pa.array(contents, pa.string()))

    return files.mapInArrow(load_batches, f"{files.schema.toDDL()}, content string")


def _map_join(
    array_expr: str, lambda_params: str, lambda_body: str, separator: str = ""
) -> str:
    return f"array_join(transform({array_expr}, {lambda_params} -> {lambda_body}), {quote(separator)})"


def _markdown_expr() -> str:
    def escape_markdown(text: str) -> str:
        single_line = f"regexp_replace({text}, {_LINE_BREAK_PATTERN}, ' ')"
        return f"regexp_replace({single_line}, {_MARKDOWN_ESCAPE_PATTERN}, {quote(r'\\$0')})"

    def format_row(cells: str, cell_expr: str) -> str:
        return format_template("| {} |\n", _map_join(cells, "cell", cell_expr, " | "))

    table = format_template(
        "{}{}{}",
        format_row("block.headers", "cell"),
        format_row("block.headers", "'---'"),
        _map_join(
            "block.lines", "line", format_row("line.cells", escape_markdown("cell"))
        ),
    )
    list_item = format_template(
        "{}. {}\n", "place + 1", escape_markdown("line.cells[0]")
    )
    body = case_by_value(
        "block.kind",
        {"steps": _map_join("block.lines", "(line, place)", list_item)},
        table,
    )
    section = format_template(
        "\n## {}\n\n{}",
        "block.title",
        f"if(size(block.lines) > 0, {body}, '{_EMPTY_MESSAGE}\n')",
    )
    sections = _map_join("blocks", "block", section)
    return format_template(
        "# {}\n\n{}\n{}",
        escape_markdown("title"),
        escape_markdown("subtitle"),
        sections,
    )


def _html_expr() -> str:
    def escape_html(text: str) -> str:
        for character, entity in _HTML_ENTITIES.items():
            text = f"replace({text}, {quote(character)}, '{entity}')"
        return text

    bar_width = format_fixed("least(greatest(line.bar, 0), 100)", 1)
    bar = format_template(
        '<td class="bar" title="{}% of the largest"><div style="width:{}%"></div></td>',
        bar_width,
        bar_width,
    )
    row = format_template(
        "<tr>{}{}</tr>\n",
        _map_join(
            "line.cells", "cell", format_template("<td>{}</td>", escape_html("cell"))
        ),
        f"if(line.bar IS NULL, '', {bar})",
    )
    card = format_template(
        "<dl><dt>{}</dt><dd>{}</dd><dd>{}</dd></dl>\n",
        *(escape_html(f"line.cells[{index}]") for index in range(3)),
    )
    list_item = format_template("<li>{}</li>\n", escape_html("line.cells[0]"))
    bodies_by_kind = {
        "table": format_template(
            "<table><thead><tr>{}</tr></thead><tbody>\n{}</tbody></table>",
            _map_join("block.headers", "cell", format_template("<th>{}</th>", "cell")),
            _map_join("block.lines", "line", row),
        ),
        "cards": format_template(
            '<div class="cards">\n{}</div>', _map_join("block.lines", "line", card)
        ),
        "steps": format_template(
            "<ol>\n{}</ol>", _map_join("block.lines", "line", list_item)
        ),
    }
    body = f"if(size(block.lines) > 0, {case_by_value('block.kind', bodies_by_kind)}, '<p>{_EMPTY_MESSAGE}</p>')"
    return format_template(
        '<!doctype html>\n<html lang="en">\n<head><meta charset="utf-8">'
        '<meta name="viewport" content="width=device-width"><title>{}</title>\n'
        "<style>\n{}</style></head>\n<body><h1>{}</h1>\n<p>{}</p>\n{}</body>\n</html>\n",
        escape_html("title"),
        quote(Path(__file__).with_name("style.css").read_text(encoding="utf-8")),
        escape_html("title"),
        escape_html("subtitle"),
        _map_join(
            "blocks",
            "block",
            format_template(
                "<section><h2>{}</h2>\n{}</section>\n", "block.title", body
            ),
        ),
    )
