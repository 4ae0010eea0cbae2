"""A full ingest run writes a new table version and exports that read back equal."""

from pyspark.sql import functions as F

from chanscope.operators.merge import run_rows
from chanscope.plans import search
from chanscope.plans.ingest import run_ingest
from chanscope.plans.labels import write_labelled_version
from chanscope.sources.files import read_csv, read_json_lines
from chanscope.sources.tables import STORED_TABLE, read_table


def test_ingest_run_outputs(spark, sf001, tmp_path):
    result = run_ingest(spark, sf001, str(tmp_path / "out"), run=40)
    version = read_table(spark, result.version, STORED_TABLE)
    schema = version.schema
    assert read_csv(spark, result.csv, schema).exceptAll(version).count() == 0
    assert version.exceptAll(read_csv(spark, result.csv, schema)).count() == 0
    assert read_json_lines(spark, result.json, schema).exceptAll(version).count() == 0
    assert version.groupBy("username", "message_id").count().filter("count > 1").count() == 0
    for c in ("views", "members_count", "media_size"):
        assert version.filter(F.col(c).isNull()).count() == 0
    batch = run_rows(read_table(spark, sf001, "fetched_messages"), 40) \
        .filter(F.col("date_sent").isNotNull()).dropDuplicates()
    counts = result.counts.agg(F.sum("existing"), F.sum("new")).first()
    assert counts[0] + counts[1] == batch.count()
    again = run_ingest(spark, sf001, str(tmp_path / "again"), run=40)
    assert read_table(spark, again.version, STORED_TABLE).exceptAll(version).count() == 0


def test_versions_build_on_each_other(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    runs = [r[0] for r in read_table(spark, sf001, "fetched_messages").select("fetch_run_id").distinct()
            .orderBy("fetch_run_id").tail(2)]
    first = run_ingest(spark, sf001, out, run=runs[0])
    second = run_ingest(spark, sf001, out, run=runs[1], stored=first.version)
    one, two = (read_table(spark, r.version, STORED_TABLE) for r in (first, second))
    assert two.select("archive_row").distinct().count() == two.count() >= one.count()
    key = ["archive_row", "username", "message_id", "channel_id", "message_text", "url", "sender_id"]
    assert one.select(key).exceptAll(two.select(key)).count() == 0
    labelled = write_labelled_version(spark, sf001, out, stored=second.version)
    assert read_table(spark, labelled, STORED_TABLE).count() == two.count()
    assert search.filtered_total(spark, labelled).first()[0] == search.filtered_total(spark, second.version).first()[0]
    assert search.landing_page(spark, labelled).count() > 0
