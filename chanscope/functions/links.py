"""Public link and embed snippet of a message, and the post reference inside a snippet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link base, embed widget script and the widget's post attribute of the
# channel platform, as they appear in the stored message table.
LINK_BASE = "https://channels.example/s"
WIDGET_SOURCE = "https://widgets.example/post.js?22"
POST_ATTRIBUTE = "data-channel-post"


def handle(username: Column, channel_id: Column) -> Column:
    """Channel handle: username when present, else the channel id as text."""
    return F.when(username.isNull() | (username == ""), channel_id.cast("string")).otherwise(username)


def message_url(username: Column, channel_id: Column, message_id: Column,
                base: str = LINK_BASE) -> Column:
    return F.concat_ws("/", F.lit(base), handle(username, channel_id), message_id.cast("string"))


def embed_snippet(username: Column, channel_id: Column, message_id: Column,
                  source: str = WIDGET_SOURCE, attribute: str = POST_ATTRIBUTE) -> Column:
    ref = F.concat_ws("/", handle(username, channel_id), message_id.cast("string"))
    return F.concat(
        F.lit(f'<script async src="{source}" {attribute}="'), ref,
        F.lit('" data-width="100%"></script>'),
    )


def post_ref(embed: Column, attribute: str = POST_ATTRIBUTE) -> Column:
    """Text between the quotes after the first ``attribute=``, NULL when absent."""
    opening = f'{attribute}="'
    at = F.locate(opening, embed)
    found = at > 0
    tail = F.substr(embed, at + F.lit(len(opening)))
    ref = F.substring_index(tail, '"', 1)
    # The closing quote must exist for a reference to count.
    closed = F.locate('"', tail) > 0
    return F.when(found & closed, ref)
