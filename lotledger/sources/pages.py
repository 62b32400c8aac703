"""Extract columns and rows from DataFrames of saved HTML pages.

Each page is parsed once, in the task that scans it, and its ``html`` is dropped there, so only
extracted values are shuffled. Other columns pass through unchanged. Catalyst cannot push
projections or filters below the extraction, so select and filter first.
"""

import re
from collections import OrderedDict
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, nullif, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.functions.text import WHITE_SPACE
from lotledger.session import limit_arrow_batch_size
from lotledger.sources.markup import Element, build_tree, split_markup

# Maps a page's text nodes to column values; reusable for every page with the same markup.
Reader = Callable[[list[str]], dict]

# Limits for each task's template cache: total memory, and number of tags per template.
_MAX_CACHE_BYTES = 16 << 20
_MAX_CACHED_TAGS = 1000
# Approximate memory overhead per tag in a template and its tree, excluding the tag's characters.
_TAG_BYTES = 256
# Approximate amount of HTML whose extracted values are held as Python objects at one time.
_MAX_BATCH_BYTES = 1 << 20


class _TemplateCache:
    """Per-task LRU cache of readers, keyed by page template.

    Every page with unique tokens or scripts is a separate template, so the cache is size-bounded.
    """

    def __init__(self, build_reader: Callable[[Element], Reader]):
        self._locate = build_reader
        self._kept: OrderedDict[tuple[str, ...], tuple[Reader, int]] = OrderedDict()
        self._n_bytes = 0

    def reader(self, markup: tuple[str, ...]) -> Reader:
        if cached := self._kept.get(markup):
            self._kept.move_to_end(markup)
            return cached[0]
        reader = self._locate(build_tree(markup))
        if len(markup) <= _MAX_CACHED_TAGS:
            n_bytes = sum(map(len, markup)) + _TAG_BYTES * len(markup)
            self._kept[markup] = reader, n_bytes
            self._n_bytes += n_bytes
            while self._n_bytes > _MAX_CACHE_BYTES:
                _, (_, n_bytes) = self._kept.popitem(last=False)
                self._n_bytes -= n_bytes
        return reader


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at page boundaries whenever the HTML size reaches ``_MAX_BATCH_BYTES``."""
    for batch in batches:
        start, n_bytes = 0, 0
        for end, length in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
            n_bytes += length or 0
            if n_bytes >= _MAX_BATCH_BYTES or end == len(batch):
                yield batch[start:end]
                start, n_bytes = end, 0


def _parse_pages(
    pages: DataFrame, build_reader: Callable[[Element], Reader], schema: str
) -> DataFrame:
    """Replace ``html`` with the columns in ``schema``, using readers from ``build_reader``.

    A portal's pages differ far more in text than in markup, so the tree is built and searched once
    per template rather than once per page. A task holds one batch of pages and a bounded template
    cache, regardless of how many pages it processes.
    """
    limit_arrow_batch_size(pages.sparkSession)
    extracted_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(extracted_schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template_cache = _TemplateCache(build_reader)
        for batch in _split_batches(batches):
            records = [
                template_cache.reader(markup)(texts)
                for markup, texts in (
                    split_markup(html.as_py()) for html in batch["html"]
                )
            ]
            extracted = pa.RecordBatch.from_pylist(records, arrow_schema)
            passthrough = batch.drop_columns("html")
            names = passthrough.schema.names + extracted.schema.names
            yield pa.RecordBatch.from_arrays(
                passthrough.columns + extracted.columns, names
            )

    return pages.mapInArrow(
        extract, StructType(pages.drop("html").schema.fields + extracted_schema.fields)
    )


def _text(texts: list[str], span: slice) -> str:
    return "".join(texts[span]).strip(WHITE_SPACE)


def _find_by_id(
    document: Element, element_id: str, tag: str | None = None
) -> Element | None:
    return next(
        (e for e in document.descendants(tag) if e.attribute("id") == element_id), None
    )


def _steps(path: str) -> list[tuple[str, int]]:
    steps = [
        re.fullmatch(r"(\w+)(?:\[([1-9][0-9]*)\])?", step) for step in path.split("/")
    ]
    if not all(steps):
        raise ValueError(f"not a path such as div[1]/span: {path!r}")
    return [(step[1].lower(), int(step[2] or 1)) for step in steps]


def _find_by_path(element: Element, steps: list[tuple[str, int]]) -> Element | None:
    for tag, position in steps:
        children = element.children(tag)
        if len(children) < position:
            return None
        element = children[position - 1]
    return element


def _find_labelled_values(
    parents: dict[Element, Element], texts: list[str], labels: Mapping[str, str]
) -> dict:
    own_texts = ["".join([texts[i] for i in e.positions]).casefold() for e in parents]
    values = {}
    for name, label in labels.items():
        for parent, own_text in zip(parents.values(), own_texts):
            if label in own_text:
                value_div = next(parent.descendants("div"), None)
                values[name] = value_div and _text(texts, value_div.span())
                break
    return values


def extract_fields(
    pages: DataFrame,
    root_id: str,
    paths: Mapping[str, str] | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per page, with ``is_usable`` and a trimmed text column per path and label.

    A page is usable if it has an element with id ``root_id``. A path, such as
    ``div[1]/div[4]/span``, lists the child steps from that element. A label matches the first
    element whose own text contains it, ignoring case; the value is the first ``div`` inside that
    element's parent. Missing values, and all values of an unusable page, are null.
    """
    path_steps = {name: _steps(path) for name, path in (paths or {}).items()}
    normalized_labels = {
        name: label.casefold() for name, label in (labels or {}).items()
    }

    def build_reader(document: Element) -> Reader:
        root = _find_by_id(document, root_id)
        if root is None:
            return lambda texts: {"is_usable": False}
        spans = {
            name: e.span()
            for name, steps in path_steps.items()
            if (e := _find_by_path(root, steps))
        }
        parents = (
            {e: e.parent for e in document.descendants()} if normalized_labels else {}
        )
        return lambda texts: {
            "is_usable": True,
            **{name: _text(texts, span) for name, span in spans.items()},
            **_find_labelled_values(parents, texts, normalized_labels),
        }

    columns = [
        "is_usable boolean",
        *(f"`{name}` string" for name in [*path_steps, *normalized_labels]),
    ]
    return _parse_pages(pages, build_reader, ", ".join(columns))


def extract_labelled(
    pages: DataFrame, root_id: str, labels: Mapping[str, str]
) -> DataFrame:
    """Extract only the labelled values from each page; see ``extract_fields``."""
    return extract_fields(pages, root_id, labels=labels)


def extract_table(
    pages: DataFrame, table_id: str, columns: Mapping[str, int]
) -> DataFrame:
    """Return one row per page, with ``is_usable`` and the ``body_rows`` of table ``table_id``.

    Each body row holds ``row_no``, ``n_cells`` and the trimmed text of the cells that ``columns``
    selects by 1-based position. An empty cell keeps its position; a missing one is null.
    """

    def get_cell_spans(cells: list[Element]) -> list[slice | None]:
        return [
            cells[pos - 1].span() if pos <= len(cells) else None
            for pos in columns.values()
        ]

    def build_reader(document: Element) -> Reader:
        table = _find_by_id(document, table_id, "table")
        bodies = table.children("tbody") if table else []
        rows = [row.children("td") for body in bodies for row in body.children("tr")]
        layout = [
            (row_no, len(cells), get_cell_spans(cells))
            for row_no, cells in enumerate(rows, 1)
        ]
        is_usable = table is not None
        return lambda texts: {
            "is_usable": is_usable,
            "body_rows": [
                (row_no, n_cells, *[span and _text(texts, span) for span in spans])
                for row_no, n_cells, spans in layout
            ],
        }

    fields = ", ".join(
        ["row_no bigint", "n_cells int", *(f"`{name}` string" for name in columns)]
    )
    return _parse_pages(
        pages, build_reader, f"is_usable boolean, body_rows array<struct<{fields}>>"
    )


def _locate_options(document: Element) -> Reader:
    menus = (
        element
        for element in document.descendants()
        if element.tag == "select"
        or element.tag == "ul"
        and element.attribute("role") == "listbox"
    )
    entries = []
    for list_no, menu in enumerate(menus, 1):
        is_select = menu.tag == "select"
        menu_fields = (list_no, is_select, menu.attribute("id"), menu.attribute("name"))
        for option_no, item in enumerate(
            menu.descendants("option" if is_select else "li"), 1
        ):
            fields = (
                *menu_fields,
                option_no,
                item.attribute("value"),
                item.attribute("label"),
            )
            entries.append((fields, item.span()))
    return lambda texts: {
        "entries": [(*fields, _text(texts, span)) for fields, span in entries]
    }


def extract_options(pages: DataFrame) -> DataFrame:
    """Return one row per option of each ``select`` and ``ul`` with role ``listbox``, in list order.

    A missing value or label falls back to the option's text. ``form_field`` and
    ``value_attribute`` hold the select's name and the option's value as written, with no fallback.
    """
    schema = (
        "entries array<struct<list_no int, is_select boolean, id string, name string, "
        "option_no int, value string, label string, text string>>"
    )
    entries = _parse_pages(pages, _locate_options, schema).withColumn(
        "entry", explode("entries")
    )

    def if_select(value: Column) -> Column:
        return when(col("entry.is_select"), value)

    explicit_label = if_select(nullif("entry.label", lit("")))
    return entries.select(
        *pages.drop("html").columns,
        "entry.list_no",
        "entry.option_no",
        coalesce("entry.id", "entry.name").alias("list_name"),
        if_select(coalesce("entry.value", "entry.text")).alias("option_value"),
        coalesce(explicit_label, "entry.text").alias("option_label"),
        if_select(col("entry.name")).alias("form_field"),
        if_select(col("entry.value")).alias("value_attribute"),
    )
