"""The steps that filter and cut documents for training, on odd rows."""

import random

from shopcast.llm import decontamination, quality, set_join, suffix_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], COLUMNS)


def prose(seed, words=120):
    """Random words, made up for the test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 7))) for _ in range(words))


def test_one_document_of_each_group_stays(spark):
    near = prose(1).split()
    texts = [(5, prose(1)), (3, " ".join(near[:-1])), (9, prose(1)), (4, prose(2)), (4, prose(2)), (6, prose(3)), (6, prose(4))]
    texts += [(None, prose(5)), (None, prose(5)), (7, None), (8, ""), (8, "")]
    got = set_join.keep_one_of_each(table(spark, texts))
    want = [(3, " ".join(near[:-1])), (4, prose(2)), (6, prose(3)), (6, prose(4)), (None, prose(5)), (7, None), (8, "")]
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(want, key=str)


def test_filters_keep_columns_and_accept_empty_tables(spark):
    nothing, some = table(spark, []), table(spark, [(1, prose(1)), (2, None), (3, "")])
    items = spark.createDataFrame([(1, prose(1)[100:400]), (2, None)], "item_id long, text string")
    for step in (quality.keep_good, set_join.keep_one_of_each, lambda d: decontamination.without_test_items(d, items)):
        assert step(nothing).collect() == []
        assert step(some).columns == some.columns
    assert {r.doc_id for r in decontamination.without_test_items(some, items).collect()} == {2, 3}
    assert {r.doc_id for r in decontamination.without_test_items(some, items.where("false")).collect()} == {1, 2, 3}


def test_cut_texts_stay_whole_characters(spark):
    passage = "äöü€" * 40
    cut = suffix_dedup.remove_repeated_strings(table(spark, [(1, "a" + passage), (2, "ß" + passage + "é")]), 50, whole_characters=True)
    texts = {r.doc_id: bytes(r.kept).decode() for r in cut.collect()}
    assert texts[1] == "a" + passage and texts[2] in ("ßé", "ß" + passage[:1] + "é", "ß" + passage[-1:] + "é")
