"""Extract the visible text of web pages, with one line per block element."""

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from litdex.llm.batches import add_columns, utf8

# HTML elements that start a new line, and those whose content is not rendered.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table td th title tr ul"
).split()
_HIDDEN_ELEMENTS = ("script", "style", "template")

# As in a browser, an unclosed comment or hidden element extends to the end of the page. Matching stays linear-time
# because no match can fail after a long scan.
_HIDDEN_CONTENT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_HIDDEN_ELEMENTS)})\b.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(_BLOCK_ELEMENTS)})(?:[\s/][^<>]*)?>", re.IGNORECASE
)
_OTHER_TAG = re.compile(r"<[/!?]?[A-Za-z][^<>]*>")


def add_visible_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` by stripping tags, scripts and comments from ``html``, decoding entities and collapsing whitespace."""
    return add_columns(pages, "text string", _extract_visible_text_batch, utf8("html"))


def _extract_visible_text_batch(pages: pa.Array) -> list[list[str]]:
    return [
        [
            _extract_visible_text(page.decode(errors="replace"))
            for page in pages.to_pylist()
        ]
    ]


def _extract_visible_text(page: str) -> str:
    blocks = _BLOCK_TAG.split(_HIDDEN_CONTENT.sub("", page))
    lines = (
        " ".join(html.unescape(_OTHER_TAG.sub("", block)).split())
        for block in blocks
        if block
    )
    return "\n".join(filter(None, lines))
