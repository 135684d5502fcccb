"""The toxicity classifier: its measures by hand, and labels that it has not seen."""

from __future__ import annotations

import random

from txrisk.llm import toxicity


def measured(text: str | None) -> dict[str, float]:
    return dict(zip(toxicity.MEASURES, toxicity.measures(text, toxicity.Words())))


def test_measures_of_made_up_insults():
    plain = measured("The rain falls, over the hills.")
    assert not any(plain[m] for m in toxicity.MEASURES[1:10])
    rude = measured("YOU are an 1d10t and a stuuupid, worthless clown!!")
    assert rude["insults"] == 4 / 9 and rude["disguised_insults"] == 2 / 9
    assert rude["addresses"] == 1 / 9 and rude["repeated_marks"] > 0
    assert measured("idiot " + "rain " * 9 + "you")["addressed_insults"] == 0
    assert measured("idiot " + "rain " * 4 + "you")["addressed_insults"] == 1 / 6
    assert measured(None) == measured("") and not any(measured("").values())


def test_classifier_tells_unseen_texts_apart(docs, spark):
    # Made-up insults among made-up prose.
    draw = random.Random(6)
    calm = lambda: draw.choices(["the", "rain", "falls", "over", "hills.", "You", "1990s"], k=draw.randint(1, 90))
    rude = lambda: " ".join(calm() + draw.choices(["idiot", "scum", "l0ser", "pathetic"], k=draw.randint(1, 3)) + calm())
    rows = [(n, rude() if n % 3 == 0 else " ".join(calm())) for n in range(900)] + [(1000, None), (1001, ""), (1001, "")]
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(600)] + [(5, None), (6, 7)], "doc_id long, label int")
    table = toxicity.with_measures(docs(rows))
    model = toxicity.fit(table, labels)
    got = toxicity.score_documents(table, model).collect()
    score = {r["doc_id"]: r["score"] for r in got}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in score.values())
    assert sum((score[n] >= 0.5) == (n % 3 == 0) for n in range(600, 900)) > 290
    assert score[1000] < 0.5 and score[1001] < 0.5
    untaught = toxicity.fit(table, labels.where("label = 1"))
    assert {r["score"] for r in toxicity.score_documents(table, untaught).collect()} == {0.5}
    assert toxicity.score_documents(toxicity.with_measures(docs([])), model).count() == 0


def test_stems_of_unknown_insults_are_learnt(docs, spark):
    # Made-up words stand for the insults of a language that the fixed list doesn't know.
    draw = random.Random(8)
    text = lambda extra: " ".join(draw.choices(["le", "rain", "tombe", "partout", "encore"], k=30) + extra)
    rows = [(n, text([draw.choice(["Zorbleux", "zorblent!"])] * 2 if n % 4 == 0 else [])) for n in range(900)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(600)], "doc_id long, label int")
    stems = toxicity.learn_stems(docs(rows), labels)
    assert stems == {"zorbl"} and toxicity.learn_stems(docs(rows), labels.where("label = 0")) == frozenset()
    table = toxicity.with_measures(docs(rows), stems)
    score = {r["doc_id"]: r["score"] for r in toxicity.score_documents(table, toxicity.fit(table, labels)).collect()}
    assert all((score[n] >= 0.5) == (n % 4 == 0) for n in range(600, 900))
