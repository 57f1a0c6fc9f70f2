"""The order in which the pipeline hands on its documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_file_of_the_mix_has_all_sources(spark):
    """Also where the mix comes in many partitions."""
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 2000).alias("text"), F.concat(F.lit("s"), F.col("id") % 10).alias("source"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = corpus_pipeline.mix(spark, docs, "").select("source", F.spark_partition_id().alias("file")).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Stretches of 100 documents are about 12 blocks.
    stretches = mixed.groupby(["file", mixed.groupby("file").cumcount() // 100]).source
    whole = stretches.nunique()[stretches.size() == 100]
    assert mixed.file.nunique() > 20 and whole.min() >= 8


def test_all_stages_on_odd_documents(spark, scratch):
    """Made-up texts, some null or empty, in a table whose columns are named like those of the stages."""
    prose = [f"{' '.join(f'w{i}x{j}' for j in range(40))}" for i in range(6)]
    texts = [None, "", *prose, prose[0].upper(), prose[1] + " more", *(f"you blockhead n{i} of {i * i}" for i in range(6))]
    rows = [(i, t, None if i % 2 else "s", 0.9, f"slot{i}", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, toxicity double, mix_slot string, others long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i > 9)) for i in range(2, len(rows))], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = [set(range(10)), {1, 3, 4, 5, 6, 7, 8, 9}, {1, 3, 4, 5, 6, 7, 8}, {1, 3, 4, 5, 6, 7, 8}]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, left):
        docs = stage(spark, docs, scratch)
        found = docs.collect()
        assert {r.doc_id for r in found} == expected, name
        assert all(tuple(r) == rows[r.doc_id] for r in found), name
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert set(packed.doc_id) == left[-1] and packed.length.min() >= 1
    spark.createDataFrame([], docs.schema).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{scratch}/labels.parquet").write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
