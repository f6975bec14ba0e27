"""Scores how likely a text abuses somebody, misspelled insults included.

A lexicon of telling terms is learned from labelled documents: words that far
more abusive than other texts hold, in too many places for chance or copies. The
terms form a trie, and the Levenshtein automata of all of them run over it as one:
a state is the set of trie nodes that the letters so far may stand for, with the
edits that each would take. States are made when first reached and then kept, so
nearly every word ends after a few table look-ups.

What stands around a match tells abuse from quotation: quotation marks and words
of reporting speak for a quotation, words of address against it. Such a score,
between 0 and 1, weighs each match, and the weighted matches of a document give
its probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from crease.llm.storage import stored

# A chunk without its outer punctuation; stars and the like inside stay, as they may hide a letter.
WORD = re.compile(r"\w(?:\S*\w)?")
PART = re.compile(r"\w+")
QUOTATION = re.compile(r'"[^"\n]{1,300}"|“[^”\n]{1,300}”|„[^“\n]{1,300}“|«[^»\n]{1,300}»|‘[^’\n]{1,300}’')

# Words that report what somebody said, and words that address somebody, in English, French, German and Spanish.
REPORTING = frozenset("said says wrote writes called calls quoted quote word term insult slur dit écrit appelé mot terme "
                      "sagte schrieb nannte wort begriff dijo escribió llamó palabra término".split())
ADDRESS = frozenset("you your yours you're tu toi vous votre du dich dir ihr euch tú eres usted ustedes".split())

# Words on each side of a match that count as its context.
WINDOW = 8
# What the context adds to the log odds that a match is meant as abuse.
NEUTRAL, QUOTED, REPORTED, ADDRESSED = 2.0, -3.0, -1.5, 1.0
# A misspelled match counts for so much, for each edit.
EDIT_WEIGHT = 0.8

THRESHOLD = 0.7
# Distinct words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000


@dataclass(frozen=True)
class Training:
    """Bounds of what is learned: about so many documents of each label, and the most telling terms of these."""

    documents: int = 4_000
    terms: int = 2_000
    # So many terms may owe their place in the lexicon to chance.
    by_chance: float = 1.0


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Speller:
    """Finds the lexicon term nearest to a word, within the edits that the term allows."""

    def __init__(self, terms):
        self.children, self.ends, self.slack = [{}], [None], [0]
        for term in sorted(set(terms)):
            node, edits = 0, allowed_edits(term)
            self.slack[0] = max(self.slack[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.slack.append(0)
                node = self.children[node][letter]
                self.slack[node] = max(self.slack[node], edits)
            self.ends[node] = term
        self.letters = {letter for below in self.children for letter in below}
        self.numbers, self.states, self.steps, self.found = {}, [], [], []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a state, given the fewest edits for each node; letters may also be left out."""
        todo = sorted(nodes.items())
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.slack[child] and edits + 1 < nodes.get(child, 99):
                    nodes[child] = edits + 1
                    todo.append((child, edits + 1))
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
            full = [(edits, self.ends[node]) for node, edits in nodes.items()
                    if self.ends[node] is not None and edits <= allowed_edits(self.ends[node])]
            self.found.append(min(full, default=None))
        return self.numbers[key]

    def _next(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.states[state].items():
            # The letter is one too many, or stands for a child's letter, rightly or not.
            for target, cost in [(node, 1), *((child, int(own != letter)) for own, child in self.children[node].items())]:
                if edits + cost <= self.slack[target]:
                    nodes[target] = min(edits + cost, nodes.get(target, 99))
        return self._state(nodes)

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Number of edits and term, or None."""
        state = self.start
        for letter in word:
            if letter not in self.letters:
                letter = ""
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._next(state, letter)
            state = steps[letter]
            if not self.states[state]:
                return None
        return self.found[state]


class Matcher(dict):
    """Edits and weight of the nearest term for each word met so far, None where there is none.

    ``terms`` maps each term to its weight. ``harmless`` are proper words that
    look like a misspelled term.
    """

    def __init__(self, terms: dict[str, float], harmless: frozenset = frozenset()):
        super().__init__()
        self.terms, self.harmless, self.speller = terms, harmless, Speller(terms)

    def __missing__(self, word: str) -> tuple[int, float] | None:
        found = [self.speller.nearest(x) for x in {word, *PART.findall(word)} if x not in self.harmless]
        nearest = min((x for x in found if x), default=None)
        self[word] = nearest and (nearest[0], self.terms[nearest[1]] * EDIT_WEIGHT ** nearest[0])
        return self[word]

    def matches(self, text: str) -> list[tuple[str, int, float, float]]:
        """Each match with its edits, its weight and how likely it is meant as abuse."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        text = text.lower()
        if not any(map(self.__getitem__, set(WORD.findall(text)))):
            return []
        words = list(WORD.finditer(text))
        quotations = [m.span() for m in QUOTATION.finditer(text)]
        out, k = [], 0
        for i, word in enumerate(words):
            found = self[word.group()]
            if not found:
                continue
            while k < len(quotations) and quotations[k][1] <= word.start():
                k += 1
            around = {w.group() for w in words[max(0, i - WINDOW):i + WINDOW + 1]}
            odds = (NEUTRAL + QUOTED * (k < len(quotations) and quotations[k][0] < word.start())
                    + REPORTED * (not around.isdisjoint(REPORTING)) + ADDRESSED * (not around.isdisjoint(ADDRESS)))
            out.append((word.group(), *found, 1 / (1 + math.exp(-odds))))
        return out


def _abuse(matches: list[tuple[str, int, float, float]]) -> float:
    return math.log1p(sum(weight * meant for _, _, weight, meant in matches))


def training_part(doc_id):
    """Whether labels of a document may be learned from: two thirds of them, by a checksum of the number."""
    return F.crc32(doc_id.cast("string")) % 3 != 1


def labelled_sample(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> DataFrame:
    """doc_id, text and toxic of about ``training.documents`` documents of each label, chosen by hash."""
    known = labels.where("doc_id is not null and toxic is not null").where(training_part(F.col("doc_id"))).select(
        "doc_id", (F.col("toxic") > 0).alias("toxic")).dropDuplicates(["doc_id"])
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = [training.documents / max(1, counts.get(toxic, 0)) for toxic in (True, False)]
    chosen = known.where(place < F.when(F.col("toxic"), share[0]).otherwise(share[1]))
    return docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")


def learn_terms(sample: DataFrame, training: Training = Training()) -> dict[str, float]:
    """Words that abusive documents hold far more often than chance allows, and by how much, as log odds.

    A document counts for a word only if no document before it holds most of the
    word's places, each known by the words on both sides. So copies of one text
    do not make its words telling.
    """
    def places(batches):
        for batch in batches:
            for doc_id, text, toxic in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic"))):
                words = PART.findall(text.lower())
                found = sorted(set(zip(words, ["", *words], [*words[1:], ""])))
                if found:
                    word, before, after = zip(*found)
                    yield pa.RecordBatch.from_pydict({"doc": [str(doc_id)] * len(word), "toxic": [toxic] * len(word),
                                                      "word": word, "before": before, "after": after})

    found = sample.mapInArrow(places, "doc string, toxic boolean, word string, before string, after string")
    first = F.min("doc").over(Window.partitionBy("word", "before", "after")) == F.col("doc")
    held = (found.withColumn("first", first).groupBy("word", "toxic", "doc").agg(F.avg(F.col("first").cast("int")).alias("own"))
            .groupBy("word", "toxic").agg(F.count_if(F.col("own") > 0.5).alias("n")))
    words = stored(held.groupBy("word").agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == t, F.col("n"))), F.lit(0)).alias(c)
                                              for t, c in ((True, "bad"), (False, "good"))]), "labelled-words")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    tried = words.count()
    if len(sizes) < 2 or not tried:
        return {}
    share = sizes[True] / (sizes[True] + sizes[False])
    total = F.col("bad") + F.col("good")
    # Bound of Chernoff and Hoeffding on the chance that so many of a word's places are in abusive texts.
    rare = F.col("bad") * F.log(F.col("bad") / total / share) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / total / (1 - share))).otherwise(0.0)
    telling = (words.where("bad > 0").where(F.col("bad") / total > 0.8).withColumn("rare", rare)
               .where(F.col("rare") > math.log(tried / training.by_chance)))
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * (1 - share) / share)
    return {r["word"]: r["odds"] for r in telling.orderBy(F.col("rare").desc(), "word").limit(training.terms).select("word", odds.alias("odds")).collect()}


def _harmless(sample: DataFrame, terms: dict[str, float]) -> frozenset:
    """Words of the sample's clean documents that lie within the edits of a term without being one."""
    def near(batches):
        speller, seen = Speller(terms), set()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                text = text.lower()
                new = {*WORD.findall(text), *PART.findall(text)} - seen
                seen |= new
                yield pa.RecordBatch.from_pydict({"word": pa.array([w for w in new if (speller.nearest(w) or (0,))[0]], pa.string())})

    return frozenset(r["word"] for r in sample.where("not toxic").mapInArrow(near, "word string").distinct().collect())


def fit_curve(abuse: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Offset and slope of the logistic curve from abuse to the label, by Newton's method."""
    x, curve = np.stack([np.ones(len(abuse)), abuse], axis=1), np.zeros(2)
    weight = np.diag([ridge, ridge])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + weight, x.T @ (toxic - p) - weight @ curve)
        curve += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(curve[0]), max(0.0, float(curve[1]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> DataFrame:
    """A row for each row of ``docs``: doc_id, held_out, score from 0 to 1, predicted, n_matches and n_misspelled.

    ``labels`` has doc_id and toxic; only ``training_part`` of it is learned from,
    the rest is ``held_out``. Whole texts are scored. A null or blank text has
    the score of any text without a match, and so have all texts where the labels
    show no telling term. Equal texts score equally. A null doc_id is not held
    out. Other columns are ignored, and an empty table gives an empty result.
    """
    sample = stored(labelled_sample(docs, labels, training), "labelled-sample")
    terms = learn_terms(sample, training)
    harmless = _harmless(sample, terms) if terms else frozenset()

    def matched(batches, finish):
        matcher = Matcher(terms, harmless)
        for batch in batches:
            found = [matcher.matches(text) if text else [] for text in batch.column("text").to_pylist()]
            yield finish(batch, found, np.array([_abuse(x) for x in found], float))

    def with_label(batch, found, abuse):
        return pa.RecordBatch.from_arrays([pa.array(abuse), batch.column("toxic")], ["abuse", "toxic"])

    known = sample.select("text", "toxic").mapInArrow(lambda b: matched(b, with_label), "abuse double, toxic boolean").toPandas()
    offset, slope = fit_curve(known["abuse"].to_numpy(float), known["toxic"].to_numpy(float))

    def scored(batch, found, abuse):
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(1 / (1 + np.exp(-(offset + slope * abuse)))),
             pa.array([len(x) for x in found], pa.int32()), pa.array([sum(m[1] > 0 for m in x) for x in found], pa.int32())],
            ["doc_id", "held_out", "score", "n_matches", "n_misspelled"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(~training_part(F.col("doc_id")), F.lit(False)).alias("held_out")
    return (docs.select("doc_id", "text", held_out)
            .mapInArrow(lambda b: matched(b, scored), f"doc_id {kind}, held_out boolean, score double, n_matches int, n_misspelled int")
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_matches", "n_misspelled"))
