"""Held-out accuracy of language identification on made-up texts."""

from __future__ import annotations

import random

from pitchlab.llm.languages import different_texts, identify_languages, train_languages

SYLLABLES = {"aa": "ka to mi ru sa ne".split(), "bb": "sch ung ein keit ver ä".split(), "cc": "eau ou é tion que le".split()}


def made_up(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, lang, rng.randrange(4, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "ka to", None)], "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id % 4 <> 2"), rows_per_language=40)
    found = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    tested = [row for row in rows if row[0] % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, _, lang in tested) >= 0.95 * len(tested)
    assert all(0 <= row.score <= 1 for row in found.values())
    assert found[900].lang_pred == "und" and found[901].lang_pred == "aa"
    odd = spark.createDataFrame([(None, "12 34!", 1), (3, "", 2), (3, "", 2), (4, "½ ²", 3)], "doc_id long, text string, score int")
    assert [row.lang_pred for row in identify_languages(odd, model).collect()] == ["und"] * 4


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, train_languages(docs)).first().lang_pred == "und"


def test_a_text_that_fills_a_third_of_the_rows_counts_once(spark):
    rows = [("same", "aa")] * 400 + [(f"text {at}", lang) for at in range(400) for lang in ("aa", "bb")]
    drawn = different_texts(spark.createDataFrame(rows, "text string, lang string"), 50).collect()
    assert len(drawn) == len(set(drawn)) == 100 and sum(row.lang == "aa" for row in drawn) == 50
