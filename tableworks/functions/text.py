"""Text functions for sectioned reports: markup removal, line split, classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character entities decoded after tags are removed, as (entity, text). '&amp;' comes
# last so that an escaped entity such as '&amp;lt;' decodes once, to '&lt;'.
ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)

LINE_BREAK = r"\r\n|\r|\n"


def strip_markup(text: Column) -> Column:
    """Delete every tag (from '<' to the next '>') and decode the common entities."""
    out = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, plain in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(plain))
    return out


def split_lines(text: Column) -> Column:
    """Lines of a text (LF, CRLF or CR breaks), empty ones included, breaks removed."""
    return F.split(text, LINE_BREAK, -1)


def classify_line(line: Column) -> Column:
    """First match wins, case-sensitively: a ';' makes a record, 'Schemes' a category
    heading, 'Mutual Fund' a fund heading; anything else is ignored (null)."""
    return (
        F.when(line.contains(";"), F.lit("record"))
        .when(line.contains("Schemes"), F.lit("category"))
        .when(line.contains("Mutual Fund"), F.lit("fund"))
    )


def split_fields(line: Column, names: Sequence[str], sep: str = ";") -> list[Column]:
    """Positional fields of a delimited line: no quoting, empty fields kept as '',
    missing positions null, extra positions ignored."""
    parts = F.split(line, sep if sep != "|" else r"\|", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]
