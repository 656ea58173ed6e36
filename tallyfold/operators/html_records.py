"""Extract records from a table of HTML pages. Each page yields zero or more records."""

import html
import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyfold.session import require_small_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark caps Arrow batches at 10,000 rows by default, which is 4 MB of ASCII at this chunk length.
CHUNK_LENGTH = 400

# The HTML elements that have no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=/]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|/(?!>))*+"""
# Comments, scripts, styles and declarations are skipped entirely and capture no tag name.
_MARKUP_RE = re.compile(
    rf"""<(?: (?i:(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z))
            | (/?[a-zA-Z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) (/?) (?:>|\Z)
            | !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class ElementSelector(NamedTuple):
    """Selects elements by tag, CSS class or both, optionally under a parent or ancestor tag."""

    tag: str | None = None
    css_class: str | None = None
    parent: str | None = None
    ancestor: str | None = None


class RecordLayout(NamedTuple):
    """Defines records as the direct ``record_tag`` children of a container, with named fields."""

    container: ElementSelector
    record_tag: str
    fields: Mapping[str, ElementSelector]


def _parse_classes(attributes: str) -> list[str]:
    for name, *value in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == "class":
            return html.unescape("".join(value)).split()
    return []


class _ParsedPage:
    """A page's elements, each identified by the index of the text segment after its start tag.

    An end tag also closes any unclosed descendants. Unmatched end tags are ignored.
    """

    def __init__(self, markup: str) -> None:
        parts = _MARKUP_RE.split(markup)
        self.texts, _, *tags = (parts[group::5] for group in range(5))
        size = len(self.texts)
        self.names = [None] * size
        self.parents = [0] * size
        self.ends = [size] * size
        self.by_name = defaultdict(list)
        self.by_attributes = defaultdict(list)
        current, open_count = 0, defaultdict(int)
        for index, (name, attributes, self_closing) in enumerate(zip(*tags), start=1):
            if name is None:
                continue
            name = name.lower()
            if name[0] == "/":
                name, closed_tag = name[1:], None
                while closed_tag != name and open_count[name]:
                    closed_tag, self.ends[current] = self.names[current], index
                    open_count[closed_tag] -= 1
                    current = self.parents[current]
                continue
            self.names[index], self.parents[index] = name, current
            self.by_name[name].append(index)
            if attributes:
                self.by_attributes[attributes].append(index)
            if self_closing or name in VOID_TAGS:
                self.ends[index] = index
            else:
                current = index
                open_count[name] += 1

    def find(self, selector: ElementSelector) -> list[int]:
        """Return the indices of the elements matching ``selector``, in document order."""
        matches = self.by_name[selector.tag]
        if selector.css_class:
            candidate_attrs = (
                t for t in self.by_attributes if selector.css_class in t or "&" in t
            )
            matching_attrs = (
                text
                for text in candidate_attrs
                if selector.css_class in _parse_classes(text)
            )
            class_matches = sorted(
                n for text in matching_attrs for n in self.by_attributes[text]
            )
            matches = [
                n for n in class_matches if selector.tag in (None, self.names[n])
            ]
        if selector.parent:
            matches = [
                n for n in matches if self.names[self.parents[n]] == selector.parent
            ]
        if selector.ancestor:
            starts = self.by_name[selector.ancestor]
            max_ends = [0, *accumulate((self.ends[n] for n in starts), max)]
            matches = [n for n in matches if n < max_ends[bisect_left(starts, n)]]
        return matches

    def first_text(self, candidates: list[int], ancestor: int) -> str | None:
        """Return the text content of the first candidate under ``ancestor``, or None if no text."""
        index = bisect_left(candidates, ancestor + 1)
        if index == len(candidates) or candidates[index] >= self.ends[ancestor]:
            return None
        segments = self.texts[candidates[index] : self.ends[candidates[index]]]
        return "".join(map(html.unescape, segments)).strip() or None


def parse_page_records(
    markup: str, layout: RecordLayout
) -> list[dict[str, str | None]] | None:
    """Return a page's records in document order, or None if it has no container."""
    page = _ParsedPage(markup)
    containers = set(page.find(layout.container))
    if not containers:
        return None
    candidates = {name: page.find(selector) for name, selector in layout.fields.items()}
    return [
        {
            name: page.first_text(elements, record)
            for name, elements in candidates.items()
        }
        for record in page.find(ElementSelector(layout.record_tag))
        if page.parents[record] in containers
    ]


def _split_into_chunks(pages: DataFrame, column: str) -> DataFrame:
    """Explode each page into consecutive rows of text chunks, followed by a null terminator row."""
    chunks = F.regexp_extract_all(column, F.lit(f"(?s).{{1,{CHUNK_LENGTH}}}"), 0)
    terminated_chunks = F.array_append(chunks, F.lit(None).cast("string"))
    return pages.withColumn(column, F.explode_outer(terminated_chunks))


def extract_html_records(
    pages: DataFrame, column: str, layout: RecordLayout
) -> DataFrame:
    """Replace the HTML in ``column`` with a ``records`` array, null if the page has no container.

    Pages are parsed in the scan tasks, in small Arrow batches, so only the records move
    downstream. The session's batch byte limit is lowered if it allows larger batches. That
    setting can be reverted before the result is computed, so pages are also sent to Python in
    chunks, which makes the row limit bound the batch size too.
    """
    require_small_batches(pages.sparkSession)
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in layout.fields]))
    spark_type = ArrayType(
        StructType([StructField(name, StringType()) for name in layout.fields])
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            records = []
            for chunk in batch[column].to_pylist():
                if chunk is None:
                    records.append(parse_page_records("".join(chunks), layout))
                    chunks.clear()
                else:
                    chunks.append(chunk)
            completed_pages = batch.filter(batch[column].is_null()).drop_columns(column)
            yield completed_pages.append_column(
                "records", pa.array(records, arrow_type)
            )

    schema = StructType(
        [*pages.drop(column).schema.fields, StructField("records", spark_type)]
    )
    return _split_into_chunks(pages, column).mapInArrow(parse_batches, schema)
