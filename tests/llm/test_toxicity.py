"""Toxicity scores: the term search against plain edit distances, and
accuracy on held-out texts. All texts and terms are made up for the tests."""

import random

from stayledger.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_terms_are_found_as_by_edit_distance():
    rng = random.Random(2)
    word = lambda low, high: "".join(rng.choices("abc", k=rng.randint(low, high)))
    terms = sorted({word(3, 7) for _ in range(25)}, key=lambda t: rng.random())
    automaton = toxicity.TermAutomaton(terms)
    for w in {word(1, 10) for _ in range(3000)}:
        exact = min((i for i, t in enumerate(terms) if w.startswith(t)), default=len(terms))
        edited = min((i for i, t in enumerate(terms) if len(t) >= toxicity.FORGIVING
                      and any(distance(t, w[:n]) == 1 for n in range(len(w) + 1))), default=len(terms))
        found = automaton.find(w)
        assert found[0] == exact
        # One edit may also leave a term as it is, so an exact one may be reported as edited too.
        assert found[1] == edited or found[1] < edited and w.startswith(terms[found[1]])


def test_quotations():
    hits = toxicity.TermAutomaton(["grumpo"]).hits
    assert hits("You grumpo!") == [0]
    assert hits('They wrote "you grumpo" on it.') == [1]
    assert hits("„Du Grumpo“, stand dort") == [1]
    assert hits('An "old" grumpo and a "new" one') == [0]
    assert hits("you grunpo") == [2]
    assert hits("grum") == hits(None) == hits("") == []


def corpus(seed, n):
    rng = random.Random(seed)
    plain = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ba", "di", "fe") for c in ("n", "s", "t")]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 80))
        kind = rng.random()
        if kind < 0.2:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grumpo", "zwirkel", "vlaxid"]))
        elif kind < 0.3:
            words[5:5] = ['"', rng.choice(["grumpo", "zwirkel", "vlaxid"]), '"']
        rows.append((i, " ".join(words), int(kind < 0.2)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(1, 600)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows] + [(900, None, "x", 1), (901, "", "x", 1)], "doc_id long, text string, _toxic string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, None), (901, 0), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    fresh = [*corpus(2, 400), (1000, "you are a grunpo and a zwirkl", 1), (1001, None, 0), (1002, "", 0), (1002, "", 0)]
    got = toxicity.score_texts(spark.createDataFrame([(i, t) for i, t, _ in fresh], "doc_id long, text string"), model).collect()
    assert len(got) == len(fresh)
    predicted = {r.doc_id: r.predicted for r in got}
    wrong = [i for i, _, y in fresh if predicted[i] != y]
    assert len(wrong) <= 4 and not {1000, 1001, 1002} & {*wrong}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in toxicity.score_texts(docs, model).collect()] == [0]
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
