"""All stages of the corpus pipeline, on a small corpus with known answers. All texts are made up for this test."""

import corpus_pipeline
from tests.conftest import data_dir


def story(n):
    """Sixty words that no other story shares."""
    return " ".join(f"word{n}x{i}" for i in range(60)) + "."


def test_every_stage_acts_on_a_known_corpus(spark, scratch_dir):
    texts = {1: story(1), 2: story(1).replace(" ", "  "), 3: story(2), 4: story(2) + " End.", 5: story(3), 6: None, 7: "",
             8: "12 34 !", 9: story(4), 10: story(5)}
    rows = [(i, text, None if i == 9 else "en", None if i == 10 else "web", 7, "x") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    # 2 keeps more white space than 1; either of the near copies 3 and 4 may stay.
    ids = {r.doc_id for r in found}
    assert ids - {3, 4} == {2, 5, 9, 10} and len(ids & {3, 4}) == 1
    assert all(r.n_tokens == len(r.ids) > 60 for r in found)
    assert {(r.doc_id, r.lang, r.source) for r in found} >= {(9, None, "web"), (10, "en", None), (5, "en", "web")}
    counts = {(r.source, r.lang): (r.documents, r.tokens) for r in corpus_pipeline.token_counts(spark, scratch_dir).collect()}
    assert sum(n for n, _ in counts.values()) == len(found)
    assert sum(n for _, n in counts.values()) == sum(r.n_tokens for r in found)


def test_stages_take_empty_tables(spark, scratch_dir):
    empty = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(0)
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
