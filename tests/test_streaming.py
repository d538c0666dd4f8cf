import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from postgraph.operators import posts as P
from postgraph.plans import stream_jobs
from postgraph.sources import archive_sql, replay, tables
from postgraph.streaming import collector as C
from tests.messages import log, post
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module")
def log_files(spark, data_dir, tmp_path_factory):
    """The sf0.01 message log split by offset into three files, one per trigger."""
    folder = str(tmp_path_factory.mktemp("log"))
    msgs = tables.read_post_messages(spark, f"{data_dir}/sf0.01")
    n = msgs.count()
    for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        part = msgs.where((F.col("kafka_offset") >= lo) & (F.col("kafka_offset") < hi))
        part.coalesce(1).write.parquet(f"{folder}/stage/{i}")
        (src,) = glob.glob(f"{folder}/stage/{i}/part-*.parquet")
        shutil.copy(src, f"{folder}/log-{i}.parquet")
    return folder


def _stream(spark, folder, glob_pattern="log-*.parquet"):
    return C.message_stream(spark, folder, max_files_per_trigger=1, file_glob=glob_pattern)


def test_ingest_equals_batch_and_survives_restart(spark, data_dir, log_files, scratch):
    root = f"{data_dir}/sf0.01"
    out, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    C.ingest_post_stream(_stream(spark, log_files, "log-0.parquet"), out, ckpt).awaitTermination()
    first = C.read_batches(spark, f"{out}/posts").count()
    assert 0 < first
    # Restart on the whole log; then replay the last trigger as after a crash.
    C.ingest_post_stream(_stream(spark, log_files), out, ckpt).awaitTermination()
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    assert len(commits) == 3
    # Forget the last commit (and its checksum) so the restart replays that trigger.
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    C.ingest_post_stream(_stream(spark, log_files), out, ckpt).awaitTermination()
    posts = C.read_batches(spark, f"{out}/posts")
    assert rows_of_spark(posts) == rows_of_spark(P.flatten_posts(tables.read_post_messages(spark, root)))
    per_trigger = glob.glob(f"{out}/posts/batch=*")
    assert all(len(glob.glob(f"{b}/part-*")) <= 2 for b in per_trigger)
    quarantine = C.read_batches(spark, f"{out}/quarantine")
    assert quarantine.count() + posts.count() == tables.read_post_messages(spark, root).count()


def test_user_and_hashtag_graph_streams(spark, data_dir, log_files, scratch):
    root = f"{data_dir}/sf0.01"
    C.stream_user_graph(_stream(spark, log_files), f"{scratch}/u", f"{scratch}/uc").awaitTermination()
    edges = C.read_batches(spark, f"{scratch}/u/edges")
    assert_same(edges, duck(root), archive_sql.STREAMED_MENTION_EDGES)
    C.stream_hashtag_graph(_stream(spark, log_files), f"{scratch}/h", f"{scratch}/hc").awaitTermination()
    assert_same(C.hashtag_graph_from_store(spark, f"{scratch}/h"), duck(root),
                archive_sql.STREAMED_HASHTAG_GRAPH)


def test_batch_stats_count_every_message_once(spark, data_dir, log_files, scratch):
    root = f"{data_dir}/sf0.01"
    C.stream_batch_stats(_stream(spark, log_files), f"{scratch}/m", f"{scratch}/mc").awaitTermination()
    rows = C.read_batches(spark, f"{scratch}/m/metrics").orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == [0, 1, 2]
    assert all(r.valid + r.rejected == r.messages for r in rows)
    verdicts = P.split_valid_posts(tables.read_post_messages(spark, root))
    assert sum(r.messages for r in rows) == verdicts.count()
    assert sum(r.valid for r in rows) == verdicts.where("valid").count()


def test_graph_merge_equals_batch(spark, data_dir, log_files, scratch):
    root = f"{data_dir}/sf0.01"
    out, ckpt = f"{scratch}/g", f"{scratch}/gc"
    C.stream_graph_merge(_stream(spark, log_files), out, ckpt).awaitTermination()
    assert_same(C.merged_graph(spark, out), duck(root), archive_sql.DAILY_MENTION_GRAPH)


def test_ingest_of_replayed_stream_equals_original(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    msgs = tables.read_post_messages(spark, root)
    replay.publish_messages(msgs, f"{scratch}/topic")
    stream = C.message_stream(spark, f"{scratch}/topic", fmt="json")
    C.ingest_post_stream(stream, f"{scratch}/s", f"{scratch}/sc").awaitTermination()
    assert rows_of_spark(C.read_batches(spark, f"{scratch}/s/posts")) == \
        rows_of_spark(P.flatten_posts(msgs))


def test_log_stored_as_a_folder_streams_too(spark, data_dir, scratch):
    from postgraph.plans import stream_jobs

    root = f"{data_dir}/sf0.001"
    msgs = tables.read_post_messages(spark, root)
    msgs.repartition(3).write.parquet(f"{scratch}/tables/post_messages.parquet")
    out = f"{scratch}/run"
    got = stream_jobs.ingest_post_stream(spark, f"{scratch}/tables", out=out)
    assert rows_of_spark(got) == rows_of_spark(P.flatten_posts(msgs))


def test_graph_merge_outlives_impossible_dates(spark, scratch):
    # Made-up posts; the second one's date does not fit into a timestamp.
    posts = [post("1", mentions=["bob"]), post("2", ts=9_000_000_000_000_000_000, mentions=["bob"]),
             post("3", mentions=["bob"])]
    log(spark, posts).write.parquet(f"{scratch}/log")
    C.stream_graph_merge(C.message_stream(spark, f"{scratch}/log"), f"{scratch}/d", f"{scratch}/dc").awaitTermination()
    assert [(r.src, r.dst, r.weight) for r in C.merged_graph(spark, f"{scratch}/d").collect()] == [("bob", "alice", 2)]


def test_a_long_backlog_drains_in_several_triggers(spark, scratch):
    posts = log(spark, [post(str(i)) for i in range(C.FILES_PER_TRIGGER + 1)])
    posts.repartitionById(C.FILES_PER_TRIGGER + 1, F.col("kafka_offset").cast("int")).write.parquet(f"{scratch}/log")
    C.stream_batch_stats(C.message_stream(spark, f"{scratch}/log"), f"{scratch}/b", f"{scratch}/bc").awaitTermination()
    counts = [r.messages for r in C.read_batches(spark, f"{scratch}/b/metrics").collect()]
    assert sorted(counts) == [1, C.FILES_PER_TRIGGER]


def test_collector_takes_a_large_log_in_bounded_triggers(spark, scratch, monkeypatch):
    log(spark, [post(str(i)) for i in range(4)]).repartitionById(4, F.col("kafka_offset").cast("int")).write.parquet(
        f"{scratch}/post_messages.parquet")
    monkeypatch.setattr(stream_jobs, "BYTES_PER_TRIGGER", 1)
    stored = stream_jobs.ingest_post_stream(spark, scratch, out=f"{scratch}/out")
    assert sorted(r.status_id for r in stored.collect()) == ["0", "1", "2", "3"]
    assert len(glob.glob(f"{scratch}/out/store/posts/batch=*")) == 4
