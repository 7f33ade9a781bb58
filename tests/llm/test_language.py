"""Languages are told apart on held-out texts; texts unlike any are not accepted."""

from __future__ import annotations

import random

from relaywatch.llm import language

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["the", "ing", "er", "on"], "bb": ["ción", "ado", "que", "ñar"], "cc": ["がく", "せい", "です", "まだ"]}


def made_up(lang: str, n: int, pick: random.Random) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 4))) for _ in range(n))


def test_held_out_texts(spark):
    pick = random.Random(1)
    rows = [(i, lang, made_up(lang, pick.randrange(3, 60), pick)) for i, lang in enumerate([*SYLLABLES] * 80)]
    odd = [(1000, None, None), (1001, "aa", None), (1002, "bb", ""), (1003, None, "12 #! 7"), (1004, None, "ЖЖЖ ЩЩЩ ЖЩЖ ЦЦЦ")]
    known, asked = rows[:150], rows[150:]
    schema = "doc_id long, lang string, text string, score string"
    model = language.train(spark.createDataFrame([(*row, "clash") for row in known + odd], schema))
    assert 3 <= len(model.languages) <= 3 * language.CENTROIDS
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame([(*r, "x") for r in asked + odd], schema), model).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted and 0 < found[i].score <= 1 for i, lang, _ in asked)
    assert [(found[i].lang_pred, found[i].score) for i in range(1000, 1004)] == [("und", 0.0)] * 4
    assert found[1004].lang_pred in SYLLABLES and not found[1004].accepted
    docs = spark.createDataFrame([(*r, "x") for r in asked + odd], schema)
    kept = language.drop_unknown_languages(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, *_ in asked}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    row = language.identify(docs, language.train(docs)).first()
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)
    assert language.identify(docs.limit(0), language.train(docs.limit(0))).count() == 0


def test_documents(spark, sf_dir):
    found = language.document_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    asked = found.where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in asked) >= 0.97 * len(asked)
