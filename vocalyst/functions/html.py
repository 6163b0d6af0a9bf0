"""HTML page to plain text, as an Arrow-batched pandas UDF.

Spark has no HTML function, and regular expressions cannot decode the full set
of named character references or tell script text from page text. The UDF runs
the standard-library parser over each page: text nodes in document order, script
and style contents, comments and declarations left out, character references
decoded, each node stripped and the non-empty ones joined by one space.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from vocalyst.session import ship_package

_SKIPPED = {"script", "style"}


class _TextCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self._open: list[str] = []  # pieces of one run of text; a stray "<" splits it
        self._skip = 0

    def end_run(self) -> None:
        if piece := "".join(self._open).strip():
            self.parts.append(piece)
        self._open = []

    def handle_comment(self, data):
        self.end_run()

    def handle_starttag(self, tag, attrs):
        self.end_run()
        if tag in _SKIPPED:
            self._skip += 1

    def handle_endtag(self, tag):
        self.end_run()
        if tag in _SKIPPED and self._skip:
            self._skip -= 1

    def handle_data(self, data):
        if not self._skip:
            self._open.append(data)


def page_text(raw: bytes | str | None) -> str | None:
    """Plain text of one page; bytes are decoded as UTF-8 with invalid bytes dropped."""
    if raw is None:
        return None
    html = raw.decode("utf-8", errors="ignore") if isinstance(raw, (bytes, bytearray, memoryview)) else raw
    if isinstance(html, memoryview):
        html = bytes(html).decode("utf-8", errors="ignore")
    parser = _TextCollector()
    parser.feed(html)
    parser.close()
    parser.end_run()
    return " ".join(parser.parts)


@pandas_udf(StringType())
def _html_to_text_udf(content: pd.Series) -> pd.Series:
    return content.map(page_text)


def html_to_text(content: Column, spark: SparkSession | None = None) -> Column:
    """Plain text of an HTML column (binary or string)."""
    ship_package(spark or SparkSession.active())
    # Marked nondeterministic so that filters on the text do not parse each page a second time.
    return _html_to_text_udf.asNondeterministic()(content)
