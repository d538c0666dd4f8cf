"""The chained job, stage by stage, on stored documents with a few planted ones."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from postgraph.sources.tables import read_table


def test_each_stage_removes_what_it_is_for(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    stored = read_table(spark, root, "documents")
    item = max((r.text or "" for r in read_table(spark, root, "benchmark").collect()), key=len)
    draw = random.Random(1)
    # Words made up for the test, so that no stored document shares them.
    prose = [f"{draw.choice(['river', 'stone', 'garden', 'window'])}{draw.randrange(500)}" for _ in range(300)]
    planted = [(-1, " ".join(prose)), (-2, " ".join([*prose[:150], "changed", *prose[151:]])), (-3, f"Answer: {item}")]
    docs = stored.unionByName(spark.createDataFrame(planted, "doc_id long, text string").select(
        F.col("doc_id").cast(stored.schema["doc_id"].dataType), "text", F.lit("en").alias("lang"),
        F.lit("planted").alias("source"), F.length("text").cast(stored.schema["n_chars"].dataType).alias("n_chars")))

    kept = [{r.doc_id for r in docs.collect()}]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == stored.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(later <= earlier for earlier, later in zip(kept, kept[1:]))
    everything, clean, unique, uncontaminated, mixed, written = kept

    toxic = {r.doc_id for r in read_table(spark, root, "labels").where("toxic = 1").collect()} & everything
    assert len(toxic & clean) < len(toxic) / 2 and {-1, -2, -3} <= clean
    assert len({-1, -2} & unique) == 1 and -3 in unique
    assert -3 not in uncontaminated and {-1, -2} & uncontaminated
    assert len(uncontaminated) > 0.9 * len(unique)
    assert written == mixed and len(mixed) > 0
