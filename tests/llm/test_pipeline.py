"""Stages of the corpus pipeline on small tables the test writes; texts are made up."""

import random

import pytest

import corpus_pipeline as pipeline
from marquee.llm.minhash import keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    item, shared, near, other = (sentence(rng, n) for n in (15, 30, 60, 40))
    texts = {1: f"{shared}\n{item}", 2: f"own start\n{shared}", 3: f"{near} {item}", 4: f"{near} {item[:20]}", 5: other, 6: other, 7: None, 8: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [(i, sentence(rng, 30) + (" moron" if i % 5 == 0 else ""), "en", "web", 1) for i in range(100, 300)]
    rows += [(None, "no id here", None, None, None), (9, "twice the same row of text", "en", "web", 26), (9, "twice the same row of text", "en", "web", 26)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100, 280)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, shared


def test_stages_keep_text_that_clean_documents_share(spark, corpus):
    folder, texts, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        rows = {r.doc_id: r for r in docs.collect()}
        assert {7, 8, None, 9} <= set(rows) and sum(r.doc_id == 9 for r in docs.collect()) == 2, name
        if name == "toxicity":
            assert set(rows) == {*texts, None, 9, *(i for i in range(100, 300) if i % 5)}
        elif name == "near duplicates":
            assert 4 in rows and 3 not in rows and 5 in rows and 6 not in rows
        elif name == "repeated lines":
            assert shared in rows[2].text and shared not in rows[1].text
            assert all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)
    assert 1 not in rows and shared in rows[2].text


def test_whole_run(spark, corpus):
    folder, texts, shared = corpus
    found = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert {2, 4, 5, 7, 8, 9, None} <= set(found) and not {1, 3, 6, 100} & set(found)
    assert len(found[2].ids) > 5 and len(found[7].ids) == 0


def test_repeated_ids_lose_no_text(spark):
    rng = random.Random(9)
    copy, own = sentence(rng, 30), sentence(rng, 30)
    docs = spark.createDataFrame([(1, copy), (2, copy), (2, own), (3, copy)], "doc_id long, text string")
    assert sorted(map(tuple, keep_one_of_each_group(docs).collect())) == sorted([(1, copy), (2, copy), (2, own)])
