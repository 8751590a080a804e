"""The random field for personal data against exact marginals, and what it adds. All personal data are made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from furrow.llm import personal, queries


def exact(field, weights):
    """Marginals by summing over all labellings."""
    n, k = len(field.found), len(personal.LABELS)
    own = field.forms @ weights.forms
    total = np.zeros((n, k))
    for labels in itertools.product(range(k), repeat=n):
        if all(f in (0, y) for f, y in zip(field.found, labels)):
            score = sum(own[i, y] for i, y in enumerate(labels) if not field.found[i])
            score += sum(weights.pull[d] for i, j, d in field.edges.tolist() if labels[i] == labels[j])
            total[range(n), labels] += np.exp(score)
    return total / total.sum(1, keepdims=True)


@pytest.mark.parametrize("edges, close", [([(0, 1, 0), (1, 2, 1), (1, 3, 0), (3, 4, 1)], 1e-6), ([(0, 1, 0), (1, 2, 0), (0, 2, 1), (2, 3, 0), (3, 4, 0)], 0.05)])
def test_beliefs_are_the_marginals(edges, close):
    rng = np.random.default_rng(13)
    for _ in range(5):
        weights = personal.Weights(rng.normal(size=(personal.FORMS, len(personal.LABELS))) * 0.5, np.array([0.4, 0.8]))
        forms = rng.integers(0, 2, (5, personal.FORMS)).astype(float)
        field = personal.Field([(0, 1)] * 5, np.array([0, 0, 0, 2, 0]), forms, np.array(edges))
        assert np.allclose(personal.beliefs(field, weights, 200), exact(field, weights), atol=close)


def corpus():
    """Letters with personal data in strict form, in loose form, and other numbers."""
    rng = random.Random(14)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(n))
    docs = []
    for i in range(500):
        phone = f"({digits(3)}) {digits(3)}-{digits(4)}"
        strict = f"+1 {phone}" if i % 10 else phone  # one in ten lacks the country code
        docs.append((i, f"{word(30)} {strict} {word(30)} {digits(8)} {word(5)}"))
    return docs


def test_loose_pieces_get_the_label_of_their_kind(spark):
    docs = corpus()
    table = spark.createDataFrame(docs + [(900, None), (901, ""), (902, "12345678 " * 50_000)], "doc_id long, text string")
    weights = personal.train(table.where("doc_id < 900"))
    got = {r.doc_id: r for r in personal.find_personal_data(table, weights).collect()}
    for i, text in docs:
        if i % 10:
            assert [s.split(":")[0] for s in got[i].base] == ["phone"] and got[i].added == []  # eight digits are no phone number
        else:
            start = text.index("(") + 1
            assert got[i].base == [] and len(got[i].added) == 1 and got[i].added[0].startswith("phone_mention:")
            kind, a, b = got[i].added[0].split(":")
            assert text[int(a) : int(b)] == text[start : text.index("-") + 5]
    assert got[900].base == got[900].added == got[901].added == got[902].added == []


def test_repeated_pieces_agree_on_one_label():
    weights = personal.fit(np.zeros((0, 0), int), np.zeros(0))
    filler = "word " * 60
    text = f"Call +1 (605) 555-9305 today. {filler} Again: 605-555-9305, he said. {filler} Not 605-555-1111. {filler} 6055559305!"
    base = personal.patterns(text)
    found = personal.mentions(text, base, personal.Weights(weights.forms * 0.5, np.array([0.2, 6.0])))
    assert [(text[s:e], kind) for s, e, kind in found] == [("605-555-9305", "phone_mention"), ("6055559305", "phone_mention")]


def test_training_without_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "no marks"), (3, "7 apples")], "doc_id long, text string")
    weights = personal.train(docs)
    assert weights.forms.shape == (personal.FORMS, len(personal.LABELS)) and not personal.mentions("605-555-9305 alone", [], weights)


def test_personal_data_query(spark, tmp_path):
    docs = corpus()[:60] + [(900, "Mail ann.b@example.org, card 4111 1111 1111 1111, from 10.0.0.1"), (901, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert (got[900].n_email, got[900].n_ip, got[900].n_card, got[900].n_phone) == (1, 1, 1, 0)
    assert got[900].spans == "email:5:22,card:29:48,ip:55:63" and got[900].base_sha256 == hashlib.sha256(got[900].spans.encode()).hexdigest()
    assert got[901].spans == "" and got[901].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert all(got[i].n_phone == (i % 10 > 0) for i in range(60))
