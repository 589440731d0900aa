import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from devicecensus.llm.sentence_pieces import default_model


def test_every_stage_takes_effect(spark, tmp_path):
    # Made-up documents: each one has a single reason to be dropped or cut.
    def prose(name, n=120):
        return " ".join(f"{name}{i * i % 997}" for i in range(n))

    passage, leaked = prose("shared", 60), prose("question", 15)
    texts = {
        1: prose("clean"), 2: "you stupid idiot " + prose("rude"), 3: prose("copy"), 4: prose("copy") + " end",
        5: prose("one") + " " + passage, 6: prose("two") + " " + passage + " é", 7: prose("leak") + " " + leaked,
        8: None, 9: "", 10: "short",
    }
    rows = [(i, text, "en", "src", len(text or "")) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r["piece_ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 3, 5, 6, 8, 10}  # 8 and 9 are both empty
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert library.decode(got[5]) == texts[5] and library.decode(got[1]) == texts[1]
    assert "shared" not in library.decode(got[6])[len(prose("two")) + 5:] and library.decode(got[6]).endswith("é")


def test_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.filter(F.lit(False)), sf0001).count() == 0
