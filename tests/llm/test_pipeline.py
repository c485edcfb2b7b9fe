"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
from tessera.llm.packing import sequences

SCHEMA = "doc_id long, text string, lang string, source string"


def test_documents_without_labels_stay(spark):
    rows = [(i, text, None, "a") for i, text in enumerate(["some words", "noch ein Text", "12 + 3", "", None])]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id, r.lang_pred) for r in kept) == [(0, "und"), (1, "und")]


def test_repeated_rows_are_kept_once(spark):
    first, other = (1, "a row that is here three times", "en", "a"), (1, "quite another text under the same number", "en", "a")
    rows = [first, first, first, other, (2, first[1], "en", "b"), (3, "one more text with words of its own", "en", "b")]
    kept = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept)) == sorted([first, other, rows[-1]])


def test_packed_documents_hold_their_tokens(spark):
    from tokenizers import Tokenizer

    rows = [(1, "some words to pack", "en", "a"), (2, "and a few more", "en", "a")]
    packed = corpus_pipeline.packed(spark, spark.createDataFrame(rows, SCHEMA), "")
    whole = Tokenizer.from_file(corpus_pipeline.tokenizer_path())
    (sequence,) = sequences(packed).collect()
    want = [[*whole.encode(text, add_special_tokens=False).ids, 1] for _, text, _, _ in rows]
    assert sequence.ids in (want[0] + want[1], want[1] + want[0])
