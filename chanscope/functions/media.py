"""Simplified media type of a raw message's media object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media classes that map to a fixed simple name; other classes keep their own name.
SIMPLE_CLASS_NAMES = {
    "Photo": "Photo",
    "WebPage": "Webpage",
    "Poll": "Poll",
    "Contact": "Contact",
    "Geo": "Geo",
    "Game": "Game",
}

# Attribute kinds of a document that decide its type, first match in list order wins.
DOCUMENT_KINDS = ("video", "audio", "sticker", "gif")


def media_type(media: Column | str) -> Column:
    """'' without media; documents by their first deciding attribute; else the class name."""
    m = F.col(media) if isinstance(media, str) else media
    cls = m.getField("class")
    first = F.try_element_at(
        F.filter(m.getField("attributes"), lambda a: a.getField("kind").isin(*DOCUMENT_KINDS)),
        F.lit(1),
    )
    kind = first.getField("kind")
    document = (
        F.when(kind == "video", "Video")
        .when((kind == "audio") & F.coalesce(first.getField("voice"), F.lit(False)), "Voice")
        .when(kind == "audio", "Audio")
        .when(kind == "sticker", "Sticker")
        .when(kind == "gif", "GIF")
        .otherwise("Document")
    )
    simple = None
    for raw, name in SIMPLE_CLASS_NAMES.items():
        simple = F.when(cls == raw, name) if simple is None else simple.when(cls == raw, name)
    return (
        F.when(m.isNull(), F.lit(""))
        .when(cls == "Document", document)
        .otherwise(simple.otherwise(cls))
    )
