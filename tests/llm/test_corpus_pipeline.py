"""The pipeline's stages on a small table built here."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(2000)]
    texts = [" ".join(rng.sample(words, 80)) + "." for _ in range(60)]
    texts += [texts[0], texts[1].replace(" ", "  "), texts[2] + " more", "junk", None]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
    kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept == set(range(60)) - {1} | {61}


def test_near_copies_with_scattered_edits_or_added_text_go(spark):
    base, other = [f"a{i}" for i in range(200)], [f"b{i}" for i in range(80)]
    edited = [f"new{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(base)]
    texts = [base, edited, other, other + [f"more{i}" for i in range(16)], other[:40] + base[:40]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.dissimilar_documents(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 2, 4}
