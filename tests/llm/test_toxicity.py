"""Misspelling search against plain edit distances, and scores of held-out texts."""

import random
import zlib

import pytest

from crease.llm import toxicity
from crease.llm.toxicity import Matcher, Speller, Training, allowed_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_term_equals_plain_edit_distances():
    rng = random.Random(1)
    make = lambda low, high: "".join(rng.choices("abcé", k=rng.randint(low, high)))
    terms = sorted({make(2, 11) for _ in range(40)})
    speller = Speller(terms)
    for word in ["", "x", *terms, *(make(0, 12) + rng.choice(["", "x"]) for _ in range(3000))]:
        near = [(distance(word, t), t) for t in terms if distance(word, t) <= allowed_edits(t)]
        assert speller.nearest(word) == min(near, default=None)


def test_context_tells_quotation_from_abuse():
    # Made-up sentences around made-up insults.
    matcher = Matcher({"blorfen": 2.0, "snarg": 1.0}, frozenset(["blorten"]))
    meant = {text: matcher.matches(text) for text in (
        "you are a blorfen", "what a Blorfen!", 'he said the word "blorfen" once', 'a sign with "blorfen" on it')}
    scores = [m[0][3] for m in meant.values()]
    assert scores[0] > scores[1] > 0.8 and 0.3 > scores[3] > scores[2]
    assert [m[1] for m in matcher.matches("bl*rfen, blorfenn/snarg snargs blorten")] == [1, 0, 1]


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts in which two made-up insults mark abuse; every fifth insult is misspelled."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice("ka lo mi ren tos vel dun par sil".split()) + rng.choice("a e i o u an en".split()) for _ in range(40)]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["blorfen", "grunkelig"] if i % 5 else ["blorfn", "grunkellig"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_documents(spark, labelled):
    rows, labels = labelled
    more = [(1000, None), (1001, ""), (1002, " \n"), (1003, "ka " * 50_000 + "blorfen blorfen grunkelig"), rows[0], (None, "ka blorfen")]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows + more], "doc_id long, text string, toxic string, score double")
    table = spark.createDataFrame([(*x, "y") for x in labels] + [(5000, None, "y"), (None, 1, "y")], "doc_id long, toxic int, text string")
    found = toxicity.toxicity_scores(docs, table, Training(documents=300)).collect()
    assert len(found) == len(rows) + len(more)
    by_id = {r.doc_id: r for r in found}
    for i, toxic in labels:
        assert by_id[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert by_id[i].predicted == toxic and 0 <= by_id[i].score <= 1
    assert by_id[1003].predicted == 1 and by_id[1000].score == by_id[1001].score == by_id[1002].score < 0.1


def test_without_labels_or_documents(spark, labelled):
    docs = spark.createDataFrame(labelled[0][:9], "doc_id long, text string")
    labels = spark.createDataFrame(labelled[1][:9], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
