import numpy as np
import pyarrow as pa
import pytest

from strata.llm.arrow import slices
from strata.llm.language import UNKNOWN, predict, train

# Invented words with the letters of three made-up languages.
SYLLABLES = {"aa": ["ka", "ti", "mo", "ra"], "bb": ["sch", "ung", "ver", "öl"], "cc": ["eau", "ois", "què", "ont"]}


def text(lang, rng, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    rows = [(i, text(lang, rng, int(rng.integers(3, 80))), lang) for i in range(300) for lang in [sorted(SYLLABLES)[i % 3]]]
    rows += [(300, None, "aa"), (301, "", "bb"), (302, "12 34 !", "cc"), (303, text("cc", rng, 30_000), "cc"), (304, "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy_and_unknown_texts(docs):
    model = train(docs.where("doc_id % 3 != 1 or doc_id % 2 = 0"))
    got = {r.doc_id: r for r in predict(docs, model).collect()}
    assert len(got) == 305
    right = [got[i].lang_pred == got[i].lang for i in range(1, 300, 6)]
    assert np.mean(right) > 0.97
    assert all(0 <= r.lang_score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (300, 301, 302)] == [UNKNOWN] * 3
    assert got[303].lang_pred == "cc"
    assert not any(got[i].lang_accepted for i in (300, 301, 302))
    assert np.mean([got[i].lang_accepted for i in range(300)]) == 1


def test_texts_in_an_unlearned_script_are_rejected(spark, docs):
    for learned in (["aa", "bb", "cc"], ["aa", "bb"]):
        model = train(docs.where(docs.lang.isin(learned)))
        texts = ["这是一个完全不同的语言写成的句子", "Это предложение написано на другом языке", "αυτή είναι μια άλλη γλώσσα"]
        foreign = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        assert not any(r.lang_accepted for r in predict(foreign, model).collect())
        assert all(r.lang_accepted for r in predict(docs.where(docs.lang.isin(learned) & (docs.doc_id < 300)), model).collect())


def test_model_does_not_depend_on_row_order(docs):
    a, b = train(docs), train(docs.orderBy("text"))
    assert np.array_equal(a.table, b.table)


def test_nothing_to_learn_from(docs):
    model = train(docs.limit(0))
    assert {r.lang_pred for r in predict(docs, model).collect()} == {UNKNOWN}
    assert predict(docs.limit(0), train(docs)).count() == 0


def test_slices_cover_all_rows():
    texts = pa.array(["ab", None, "", "é" * 40, "c"])[1:]
    seen = [bytes(data[a:b]).decode() for _, data, at in slices(texts, 10) for a, b in zip(at, at[1:])]
    assert seen == ["", "", "é" * 40, "c"]
