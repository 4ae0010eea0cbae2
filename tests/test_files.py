"""Writers and readers on small hand-made tables in fresh folders."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chanscope.plans import ingest, search
from chanscope.schema import DOCUMENT_COLUMNS, FETCHED_TEXT, STORED_CSV
from chanscope.sinks.files import (EXPORT_COMPRESSION, write, write_csv, write_json_lines, write_messages_documents,
                                   write_version)
from chanscope.sinks.targets import write_all
from chanscope.sources.files import load_message_store, read_csv, read_messages_json, read_messages_or_empty
from chanscope.sources.listing import pick_messages_file
from chanscope.sources.tables import STORED_TABLE, read_table

# Made-up message rows for the tests: quotes, commas, line breaks, tabs, Unicode, '' and NULL.
TEXTS = ['a "quoted", text\nwith a break', "", None, "\ttab  ", "émoji 🔴 кириллица", "\\ backslash", "\\N", "\\\\N"]


def fetched_rows(spark):
    rows = [(i, 10, None if i % 2 else "chan", 1, dt.datetime(2025, 1, 1, 3, 0, 0, 123456),
             dt.datetime(2025, 1, 1, 1, 2, 3, 654321) if i % 3 else None, t, None if i == 2 else i * 10,
             None, None, None, None, True, None, None)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, FETCHED_TEXT)


def test_csv_round_trip_keeps_nulls_and_text(spark, tmp_path):
    df = fetched_rows(spark)
    path = write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, path, FETCHED_TEXT)
    assert sorted(back.collect(), key=lambda r: r.message_id) == sorted(df.collect(), key=lambda r: r.message_id)


def test_unsupported_format_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        write(fetched_rows(spark), str(tmp_path / "x"), "xlsx")


def test_write_all_reports_failing_target(spark, tmp_path):
    statuses = write_all(fetched_rows(spark), [str(tmp_path / "ok"), "no-such-scheme://bucket/x"], "json")
    assert [s.ok for s in statuses] == [True, False] and statuses[1].error


def test_first_readable_location_or_empty(spark, tmp_path):
    stored = spark.createDataFrame([(1, 5, None, 7, "", 3, "x", "NaT", 2, "u", "e", 1.0, 0.0, "n/a", "", 0, None, "1.0")],
                                   STORED_CSV)
    write_csv(stored, str(tmp_path / "b"))
    df, used = read_messages_or_empty(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    row = df.first()
    assert used.endswith("/b") and row.title == "Desconocido" and row.date_sent is None and row.label == 1
    (tmp_path / "nothing").mkdir()
    (tmp_path / "junk.csv").write_text("a,b\n1,2\n")
    (tmp_path / "junk.json").write_text('{"other": 1}')
    (tmp_path / "good.json").write_text('{"messages": [{"Message ID": 4, "Title": "T"}]}')
    skipped = [str(tmp_path / name) for name in ("nothing", "junk.csv", "junk.json")]
    found, used = read_messages_or_empty(spark, [*skipped, str(tmp_path / "good.json"), str(tmp_path / "b")])
    assert used.endswith("good.json") and [(r.message_id, r.title) for r in found.collect()] == [(4, "T")]
    assert found.schema == df.schema
    empty, none = read_messages_or_empty(spark, [str(tmp_path / "missing"), *skipped])
    assert none is None and empty.count() == 0 and empty.schema == df.schema


def test_message_document_round_trip(spark, tmp_path):
    records = spark.createDataFrame(
        [(1, "chan", "T", "text, \"q\"", "2025-01-01 10:00:00+03:00", 5, "1.5", "1.0", "u", "e", "Photo"),
         (2, None, None, None, "bad", None, "NaN", None, None, None, None)],
        "`Message ID` long, Username string, Title string, `Message Text` string, `Date Sent` string, "
        "Views long, Score string, Label string, URL string, Embed string, `Media Type` string")
    path = write_messages_documents(records, str(tmp_path / "doc"), rows_per_document=1)
    rows = {r.message_id: r for r in read_messages_json(spark, path).collect()}
    assert rows[1].date_sent == dt.datetime(2025, 1, 1, 10) and rows[1].score == 1.5 and rows[1].label == 1
    assert rows[2].username is None and rows[2].score is None and rows[2].date_sent is None


def test_every_document_is_a_file_of_its_own(spark, tmp_path):
    numbered = spark.range(1000).select(F.col("id").alias("Message ID"))
    path = write_messages_documents(numbered, str(tmp_path / "doc"), rows_per_document=100)
    assert len(spark.read.text(path).inputFiles()) == 10
    assert sorted(r.message_id for r in read_messages_json(spark, path).collect()) == list(range(1000))


def test_export_is_found_in_its_own_format(spark, tmp_path):
    stored = spark.createDataFrame([(1, 5, None, 7, "", 3, "x\n\"y\"", "NaT", 2, "u", "e", 1.0, 0.0, "n/a", "", 0, None, "1.0")],
                                   STORED_CSV)
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "notes.txt").write_text("no export")
    places = [str(tmp_path / name) for name in ("missing", "old", "new")]
    write_csv(stored, str(tmp_path / "new" / "channel_messages.csv"))
    from_csv, path = load_message_store(spark, places)
    assert path.endswith(".csv") and from_csv.first().file_format == "csv"
    record = stored.select(*[F.col(column).alias(field) for field, column in DOCUMENT_COLUMNS.items()])
    write_messages_documents(record, str(tmp_path / "new" / "channel_messages.json"))
    from_json, path = load_message_store(spark, places)
    assert path.endswith(".json") and from_json.first().file_format == "json"
    assert from_json.drop("file_format").collect() == from_csv.drop("file_format").collect()
    none, path = load_message_store(spark, places[:2])
    assert path is None and none.columns == from_csv.columns and none.isEmpty()


def test_published_versions_are_loaded_whole(spark, odd, tmp_path):
    """Every row of a merged table comes back from its JSON and from its CSV; an older export beside them adds none."""
    result = ingest.run_ingest(spark, odd, str(tmp_path / "versions"))
    store = tmp_path / "store"
    write_csv(read_table(spark, odd, STORED_TABLE), str(store / "old_Channel_Messages.csv"))
    csv_only = tmp_path / "csv only"
    write_csv(read_table(spark, result.version, STORED_TABLE), str(csv_only / "channel_messages.csv"))
    ingest.publish_version(spark, result.version, str(store))
    columns = ["username", "message_id", "archive_row", "channel_id", "message_text", "date_sent", "views",
               "average_views", "score", "label"]
    merged = read_table(spark, result.version, STORED_TABLE)
    expected = merged.select(*[F.nullif(c, F.lit("")) if c in ("username", "message_text") else F.col(c) for c in columns])
    for place, ending in ((store, ".json"), (csv_only, ".csv")):
        loaded, path = load_message_store(spark, [str(place)], columns=columns)
        assert path.endswith(f"/channel_messages{ending}")
        assert sorted(map(repr, map(tuple, loaded.drop("file_format").collect()))) == sorted(
            map(repr, map(tuple, expected.collect())))


def test_exports_may_have_other_columns(spark, tmp_path):
    (tmp_path / "a_channel_messages.csv").write_text("views,message_id,mood\n7,1,calm\n")
    loaded, _ = load_message_store(spark, [str(tmp_path)])
    assert [(r.message_id, r.views, r.title) for r in loaded.collect()] == [(1, 7, "Desconocido")]


def test_pick_messages_file(spark):
    listing = spark.createDataFrame(
        [("b/channel_messages.csv",), ("a/Channel_Messages.JSON",), ("c/channel_messages.json",),
         ("z/channel_messages.json",), ("logs/x.json",)], "object_key string")
    assert pick_messages_file(listing).first().object_key == "c/channel_messages.json"
    only_csv = listing.filter(~F.col("object_key").endswith(".json"))
    assert pick_messages_file(only_csv).first().object_key == "b/channel_messages.csv"
    assert pick_messages_file(listing.filter("object_key like 'logs%'")).count() == 0


def test_keyset_pages_cover_every_row_once(spark, tmp_path):
    rows = [(i, i % 4, None if i % 5 == 0 else f"u{i % 3}", "t", None, i, s, "", None, "u", "e")
            for i, s in enumerate(["1", "NaN", "2", "", "2", "x", "0.5", "2", "bad", "1"] * 3, start=1)]
    schema = ("archive_row long, message_id long, username string, title string, date_sent string, views long, "
              "score string, media_type string, label string, url string, embed string")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "message_archive.parquet"))
    root = str(tmp_path)
    ranked = [r.archive_row for r in search.top_by_score(spark, root).orderBy("rank").collect()]
    seen, after = [], None
    while True:
        page = search.keyset_page(spark, root, after=after, size=4).orderBy("rank").collect()
        if not page:
            break
        seen += [r.archive_row for r in page]
        last = page[-1]
        after = (last.score, last.message_id, last.username, last.archive_row)
    assert seen == ranked


def test_compressed_exports_are_loaded_by_their_format(spark, tmp_path):
    rows = spark.createDataFrame([(7, "line\none", 3)], "message_id long, message_text string, views long")
    for write, name in ((write_csv, "channel_messages.csv"), (write_json_lines, "channel_messages.json")):
        folder = tmp_path / name.rsplit(".", 1)[1]
        write(rows, str(folder / name), compression=EXPORT_COMPRESSION)
        assert {f.suffix for f in (folder / name).glob("part-*")} == {".gz"}
        loaded, path = load_message_store(spark, [str(folder)])
        assert path.endswith(name)
        assert [(r.message_id, r.message_text, r.views) for r in loaded.collect()] == [(7, "line\none", 3)]


def test_published_version_is_compressed(spark, tmp_path):
    version = write_version(spark.createDataFrame([(7, "one")], "message_id long, message_text string"), str(tmp_path / "t"))
    for path in ingest.publish_version(spark, version, str(tmp_path / "store")):
        assert {f.suffix for f in Path(path).glob("part-*")} == {".gz"}
