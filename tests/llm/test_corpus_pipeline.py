import corpus_pipeline
from strata.llm import bpe


def test_each_stage_works_on_what_is_left(spark, documents, prose, tmp_path):
    # Made-up abuse and made-up labels: every fourth text has invented insults, every seventh is too short.
    texts = {i: prose(i, 12 if i % 7 == 0 else 90) + (" you blarg, grumphing snorkle" if i % 4 == 0 else "") for i in range(280)}
    copies = {1000 + i: texts[i] + " once more" for i in range(60)}
    docs = documents([(i, t, "web" if i % 3 else "books") for i, t in (texts | copies).items()] + [(None, None, None)]).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 7 != 0), int(i % 4 == 0)) for i in texts], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.cut(after)
    left = sorted(r["doc_id"] for r in docs.collect())
    assert left == [i for i in texts if i % 7 and i % 4]

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in tokens.select("doc_id").distinct().collect()} <= set(left)
    assert all(r["text"] == texts[r["doc_id"]] for r in bpe.decode(tokens, bpe.read_ranks()).collect())
