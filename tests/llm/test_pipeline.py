"""All stages of the pipeline over small tables made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(5)
    said = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randrange(2, 9))) for _ in range(n)) + "."
    texts = [said(80) for _ in range(120)]
    question = said(12)
    odd = [(500, None), (501, ""), (502, "spam " * 60), (503, texts[7]), (504, f"{said(40)} {question} {said(40)}"), (505, f"{said(60)} call Mr John Smith at 10.20.30.40 {said(9)}"), (None, said(70)), (None, said(70))]
    rows = [(i, t, "en", "ab"[i % 2] if i else None, 1, "clash") for i, t in [*enumerate(texts), *odd] if i is not None]
    rows += [(i, t, "en", "b", None, "clash") for i, t in odd if i is None]
    path = tmp_path_factory.mktemp("corpus")
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, rest string")
    documents.write.parquet(f"{path}/some/documents.parquet")
    documents.limit(0).write.parquet(f"{path}/none/documents.parquet")
    for name in ("some", "none"):
        spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{path}/{name}/labels.parquet")
        spark.createDataFrame([(None, question)], "item_id long, text string").write.parquet(f"{path}/{name}/benchmark.parquet")
    return path, rows


def test_each_stage_drops_what_it_should(spark, folder):
    path, rows = folder
    got = corpus_pipeline.run(spark, f"{path}/some")
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "rest", "n_tokens", "pass", "position"]
    used = got.collect()
    ids, texts = {r.doc_id for r in used}, {r.text for r in used}
    assert not ids & {500, 501, 502, 503, 504} and 505 in ids and {r.rest for r in used} == {"clash"}
    assert len(ids & set(range(120))) > 100 and len({r.text for r in used if r.doc_id is None}) == 2
    assert not any("John Smith" in t or "10.20.30.40" in t for t in texts)


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder[0]}/none").count() == 0
