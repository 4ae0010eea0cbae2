"""Declared schemas of message files. Readers never infer types from data."""

from __future__ import annotations

from pyspark.sql import types as T

# A record of a message document as written by the stored-table exports:
# original field names, dates and scores as text.
DOCUMENT_RECORD = T.StructType([
    T.StructField("Archive Row", T.LongType()),
    T.StructField("Message ID", T.LongType()),
    T.StructField("Username", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("Message Text", T.StringType()),
    T.StructField("Date Sent", T.StringType()),
    T.StructField("Views", T.LongType()),
    T.StructField("Score", T.StringType()),
    T.StructField("Label", T.StringType()),
    T.StructField("URL", T.StringType()),
    T.StructField("Embed", T.StringType()),
    T.StructField("Media Type", T.StringType()),
])
DOCUMENT = T.StructType([T.StructField("messages", T.ArrayType(DOCUMENT_RECORD))])

# Field of a document record -> column of the typed message table.
DOCUMENT_COLUMNS = {
    "Archive Row": "archive_row",
    "Message ID": "message_id", "Username": "username", "Title": "title", "Message Text": "message_text",
    "Date Sent": "date_sent", "Views": "views", "Score": "score", "Label": "label", "URL": "url",
    "Embed": "embed", "Media Type": "media_type",
}

# The stored message table as a CSV file: snake_case names, dates, scores and
# labels as text.
STORED_CSV = T.StructType([
    T.StructField("archive_row", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("members_count", T.LongType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("date_sent", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("embed", T.StringType()),
    T.StructField("average_views", T.DoubleType()),
    T.StructField("average_difference", T.DoubleType()),
    T.StructField("score", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("media_size", T.LongType()),
    T.StructField("media_caption", T.StringType()),
    T.StructField("label", T.StringType()),
])

MEDIA = T.StructType([
    T.StructField("class", T.StringType()),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("voice", T.BooleanType())]))),
    T.StructField("size", T.LongType()),
    T.StructField("caption", T.StringType()),
])

# A raw fetched message row.
FETCHED = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("channel_username", T.StringType()),
    T.StructField("fetch_run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("date_sent", T.TimestampNTZType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("forwards", T.LongType()),
    T.StructField("replies", T.LongType()),
    T.StructField("forwarded_from", T.LongType()),
    T.StructField("reply_to", T.LongType()),
    T.StructField("mentioned", T.BooleanType()),
    T.StructField("media", MEDIA),
    T.StructField("edit_date", T.TimestampNTZType()),
    T.StructField("sender_id", T.LongType()),
])

FETCHED_TEXT = T.StructType([f for f in FETCHED.fields if f.name != "media"])

LABEL_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("labelled_at", T.TimestampNTZType()),
    T.StructField("annotator", T.StringType()),
])
