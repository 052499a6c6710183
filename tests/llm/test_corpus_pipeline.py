"""The pipeline's stages on a small made-up corpus with planted cases; the insults are there to be filtered."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, doc string"


def _write(spark, folder, docs, benchmark, labels):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_planted_cases_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(4)
    say = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    row = lambda i, text, source=None: (i, text, "en", source or f"s{(i or 0) % 8}", len(text or ""), "x", None)
    docs = [row(i, say(40) + "\n" + say(60)) for i in range(200)]
    toxic = [row(300 + i, say(30) + ". You are a stupid worthless idiot, a pathetic loser. " + say(20)) for i in range(20)]
    passage = say(70)
    spread = [row(400 + i, say(80) + "\n" + passage + "\n" + say(80)) for i in range(12)]
    copies = [row(500 + i, docs[0][1] + f" end{i}") for i in range(10)]
    item = say(40)
    leaked = [row(600 + i, say(20) + " " + item + " " + say(20)) for i in range(5)]
    nameless = row(None, say(50))
    odd = [nameless, nameless, (700, None, None, None, None, None, None), row(701, ""), docs[7]]
    _write(spark, tmp_path, docs + toxic + spread + copies + leaked + odd, [(1, item), (2, None)],
           [(doc[0], 1, int(300 <= doc[0] < 400)) for doc in docs + toxic] + [(None, 0, 1), (5, None, None)])

    stages, kept = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns = kept.columns
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns[:len(columns)] == columns and (name == "mixing" or kept.columns == columns)
        stages[name] = {r.doc_id for r in kept.collect()}
    ids = lambda rows: {r[0] for r in rows}
    everything = ids(docs + toxic + spread + copies + leaked + odd)
    assert stages["toxicity"] == everything - ids(toxic)
    assert stages["line_dedup"] == stages["toxicity"]
    lines = spark.read.parquet(f"{tmp_path}/line_dedup").where("doc_id between 400 and 499")
    assert [r.doc_id for r in lines.collect() if passage in r.text] == [400]
    assert stages["near_duplicates"] == stages["line_dedup"] - ids(copies)
    rows = spark.read.parquet(f"{tmp_path}/near_duplicates")
    assert rows.count() == len(stages["near_duplicates"])  # repeated rows stay once, with and without an id
    assert stages["decontamination"] == stages["near_duplicates"] - ids(leaked)
    assert stages["mixing"] == stages["decontamination"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept.count()


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    _write(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
