"""The lexicon's weights against a plain search. All texts are made up."""

import random

import pytest

from folio.llm import toxicity


def test_exceptions_cancel_each_term_once():
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " moron ": 4.0}, [" an idiot ", " idiot proof "])
    assert toxicity.weight_in(toxicity.folded("An idiot proof lock, you m0ron"), lexicon.automaton()) == 4.0


def test_weights_match_a_plain_search():
    terms = {" ab ": 1.0, " a": 0.5, " bb ": 2.0, " abba ": 4.0}
    exceptions = [" a ab ", " ab bb ", " bb abba a "]
    automaton = toxicity.Lexicon(terms, exceptions).automaton()
    draw = random.Random(5)
    for _ in range(2000):
        text = f" {' '.join(draw.choices(['a', 'ab', 'bb', 'abba', 'c'], k=draw.randrange(12)))} "
        places = lambda words: [(i, i + len(words)) for i in range(len(text)) if text.startswith(words, i)]
        harmless = [span for phrase in exceptions for span in places(phrase)]
        expected = sum(weight for term, weight in terms.items() for a, b in places(term) if not any(x <= a and b <= y for x, y in harmless))
        assert toxicity.weight_in(text, automaton) == pytest.approx(expected)


def test_two_labels_and_no_documents(spark):
    texts = [(i, f"{'blockhead' if i < 5 else 'friend'} number {i}") for i in range(10)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i < 5)) for i in range(10)), (0, 0), (None, 1)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert " blockhead " in lexicon.terms
    assert [r.toxicity > 0.5 for r in toxicity.score_toxicity(docs, lexicon).orderBy("doc_id").collect()] == [True] * 5 + [False] * 5
    nothing = docs.where("false")
    assert toxicity.score_toxicity(nothing, toxicity.learn_lexicon(nothing, labels)).count() == 0
