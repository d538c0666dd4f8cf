import glob
import os

import pytest
from pyspark.sql import functions as F

from postgraph import schemas
from postgraph.operators import graph, posts
from postgraph.plans import storage_jobs
from postgraph.sources import archive, archive_sql, export, replay
from tests import graphs as brute
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    ("ingest_post_archive", archive_sql.ARCHIVE_POSTS),
    ("archive_mention_graph", archive_sql.ARCHIVE_MENTION_GRAPH),
    ("compact_post_archive", archive_sql.ARCHIVE_LINES),
    ("replay_posts_to_stream", archive_sql.REPLAYED_MESSAGES),
])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(storage_jobs, job)(spark, root), duck(root), sql)


def test_export_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up posts with values that break naive delimited text.
    rows = [
        ("1", "u1", "ann", None, 1, "t1", False, 'a\nb "quoted"\t\ttabs, commas', "en",
         [], [], None, None),
        ("2", "u2", "bob", "", 2, "t2", True, "", None, ["9"], ["x,y"], [""], ["http://a?b=1,2"]),
        ("3", "u3", "c\td", "Town, Place 🌧", 3, "t3", False, "\\N", "es", ["1", "2"],
         ["p", "q"], ["Tag", "tag"], []),
    ]
    posts = spark.createDataFrame(rows, schemas.POST)
    path = f"{scratch}/posts"
    export.write_post_rows(posts, path, files=2)
    assert len(glob.glob(f"{path}/part-*")) == 2
    back = export.read_post_rows(spark, path)
    assert rows_of_spark(back) == rows_of_spark(posts)


def test_one_exported_file_is_read_by_many_tasks(spark, scratch):
    # Made-up texts with line breaks and backslashes.
    texts = ["a\nb", "a\r\nb\r", "a\\nb", "\\s\\\\n\\", "\n", "\\r\n\\N"]
    rows = [(str(i), "u", "ann", None, i, "t", False, texts[i % 6], "en", [], ["x\ny"], None, None) for i in range(6000)]
    posts = spark.createDataFrame(rows, schemas.POST)
    export.write_post_rows(posts, f"{scratch}/posts", files=1)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        back = export.read_post_rows(spark, f"{scratch}/posts")
        assert back.rdd.getNumPartitions() > 4
        assert rows_of_spark(back) == rows_of_spark(posts)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_export_of_collection_equals_posts(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    back = storage_jobs.export_post_rows(spark, root, out=scratch)
    assert len(glob.glob(f"{scratch}/posts/part-*")) == 2
    assert rows_of_spark(back) == rows_of_spark(storage_jobs.ingest.posts(spark, root))


def test_compaction_writes_exact_file_count(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    storage_jobs.compact_post_archive(spark, root, files=5, out=scratch)
    assert len(glob.glob(f"{scratch}/lines/part-*.parquet")) == 5


@pytest.mark.parametrize("lines,files", [(12, 12), (13, 12), (20, 12), (5, 5)])
def test_compaction_leaves_no_file_empty(spark, scratch, lines, files):
    df = spark.createDataFrame([("f", i, "x") for i in range(lines)],
                               "source_file string, line_no long, line string")
    archive.compact_archive(df, f"{scratch}/out", 12)
    assert len(glob.glob(f"{scratch}/out/part-*.parquet")) == files


def test_replay_keeps_microseconds(spark, scratch):
    msgs = spark.sql("SELECT 0 AS kafka_partition, 0L AS kafka_offset, 't' AS topic, "
                     "TIMESTAMP '2026-03-14 10:00:00.123456' AS received_at, '{}' AS value")
    replay.publish_messages(msgs, f"{scratch}/out")
    assert replay.read_published(spark, f"{scratch}/out").first().received_at == msgs.first().received_at


def test_archive_line_rules(spark):
    good = "ann\t\tNone\t\t17\t\t55\t\tTrue\t\thi there\t\ten\t\tbob,cy\t\tNone\t\tNone"
    lines = [good, "", "a fragment", good + "\t\textra",
             "ann\t\tPlace\t\tx17\t\t55\t\tTrue\t\tt\t\ten\t\t\t\tA,B\t\thttp://u",
             "bo\t\tPlace\t\t18\t\t56\t\tFalse\t\tt\t\tes\t\t\t\tA,B\t\thttp://u"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)],
                               "source_file string, line_no long, line string")
    posts = archive.archive_posts(df).collect()
    assert len(posts) == 2
    a, b = sorted(posts, key=lambda r: r.timestamp_ms)
    assert (a.location, a.retweet, a.user_mentions, a.hashtags, a.urls) == (None, True, ["bob", "cy"],
                                                                           None, None)
    assert (b.location, b.user_mentions, b.hashtags, b.urls) == ("Place", [], ["A", "B"], ["http://u"])
    assert sorted(r.line_no for r in archive.archive_rejects(df).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("block", ["128m", "40"])
def test_reads_every_line_of_every_part_file(spark, scratch, block):
    """Also where a file spans several blocks: with 40 bytes each, most lines cross one."""
    # Made-up lines that a reader could split, trim or drop.
    texts = {"n0/tweets/tweets-1/part-00000": "l0\nl1\n", "n1/tweets-2/part-00001": "a\n\n", "old-part-3": "x\r\n\t y \n\u0085z",
             "n 1/a+b%20c/part-é": "only\n" * 3, "part-empty": "", "part-long": "".join(f"line {i} of many\n" for i in range(500)),
             "_part-0": "no\n", ".part-1": "no\n", "n0/_SUCCESS": "", "n0/other": "no\n"}
    for path, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = sorted(map(tuple, archive.read_archive_files(spark, scratch).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == sorted((path, i, line) for path, text in texts.items() if "no" not in text
                          for i, line in enumerate((text[:-1] if text.endswith("\n") else text).split("\n")) if text)


def test_merged_graph_counts_shared_edges_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    merged = storage_jobs.merge_user_graphs(spark, root, out=scratch)
    live = storage_jobs.build_user_graph(spark, root, out=f"{scratch}/live")
    archived = storage_jobs.archive_mention_graph(spark, root, out=f"{scratch}/archived")
    for weight, alone in (("live_weight", live), ("archive_weight", archived)):
        assert rows_of_spark(merged.where(f"{weight} > 0").select("src", "dst", weight)) == rows_of_spark(alone)
    assert merged.where("weight < greatest(live_weight, archive_weight) OR weight > live_weight + archive_weight").isEmpty()
    mentions = graph.mention_edges(posts.flatten_posts(storage_jobs.tables.read_post_messages(spark, root)))
    again = graph.merged_edges(mentions, mentions)
    assert rows_of_spark(again.select("src", "dst", "weight")) == rows_of_spark(live)
    ends = merged.selectExpr("explode(array(src, dst)) AS id").distinct()
    assert ends.join(spark.read.parquet(f"{scratch}/vertices"), "id", "left_anti").isEmpty()


def test_archive_report_measures_the_archived_graph(spark, data_dir, scratch):
    report = storage_jobs.archive_graph_analysis_report(spark, f"{data_dir}/sf0.001", out=scratch)
    edges = storage_jobs.archive_mention_graph(spark, f"{data_dir}/sf0.001", out=f"{scratch}/graph").collect()
    rows = {r.id: r for r in report.collect()}
    pairs = [(e.src, e.dst) for e in edges]
    assert {k: r.component for k, r in rows.items()} == brute.components(list(rows), pairs)
    assert {k: r.triangles for k, r in rows.items()} == brute.triangles(list(rows), pairs)
    assert {k: r.pagerank for k, r in rows.items()} == pytest.approx(brute.pagerank(list(rows), pairs))
    assert sum(r.in_degree for r in rows.values()) == sum(r.out_degree for r in rows.values()) == len(pairs)
    summary = spark.read.parquet(f"{scratch}/summary").first()
    assert (summary.n_users, summary.n_edges) == (len(rows), len(pairs))


def test_replay_numbers_in_arrival_order(spark, data_dir, scratch):
    msgs = storage_jobs.tables.read_post_messages(spark, f"{data_dir}/sf0.01").repartition(5)
    replay.publish_messages(msgs, f"{scratch}/out")
    back = replay.read_published(spark, f"{scratch}/out").orderBy("seq").collect()
    assert [r.seq for r in back] == list(range(len(back)))
    keys = [(r.received_at, r.kafka_partition, r.kafka_offset) for r in back]
    assert keys == sorted(keys)


def _check_hub_report(report):
    """20,000 users on either side of a hub, so 400 million two-hop paths."""
    assert report.count() == 40_001
    assert report.where("id LIKE 'a%'").select("paths", "reach", "triangles").distinct().collect() == [(20_000, 20_000, 0)]
    assert report.select("component").distinct().collect() == [("a0",)]


def test_report_on_users_around_a_hub(spark, scratch):
    side = spark.range(20_000)
    named = side.selectExpr("concat('c', id) AS user_name", "array('hub') AS user_mentions").union(
        side.selectExpr("'hub'", "collect_list(concat('a', id))"))
    posts = named.select(*[F.col(f.name) if f.name in named.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schemas.POST.fields])
    _check_hub_report(storage_jobs.measure_users(posts.localCheckpoint(), scratch))


def test_archive_report_on_users_around_a_hub(spark, scratch):
    # Made-up archive lines.
    def line(user, mentions):
        return f"concat_ws('\\t\\t', {user}, 'Town', '1773446472210', '1', 'False', 'text', 'en', {mentions}, 'None', 'None') AS line"

    side = spark.range(20_000)
    lines = side.selectExpr("'f' AS source_file", "id AS line_no", line("concat('c', id)", "'hub'")).union(
        side.selectExpr("'g'", "0L", line("'hub'", "array_join(collect_list(concat('a', id)), ',')")))
    lines.write.parquet(f"{scratch}/post_archive.parquet")
    _check_hub_report(storage_jobs.archive_graph_analysis_report(spark, scratch, f"{scratch}/out"))
