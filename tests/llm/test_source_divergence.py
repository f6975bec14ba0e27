"""Word choice by source, against a plain count of every term of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from crease.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, least, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    groups, held, used = sorted({(lang, source) for _, lang, source in rows}), Counter(), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(text.translate(UPPER))
        held.update((lang, t) for t in set(terms))
        used[lang, source].update(terms)
        used[lang].update(terms)
    kept = defaultdict(list)
    for (lang, term), n in held.items():
        if n >= least:
            kept[lang].append(term)

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

    out = []
    for lang, source in groups:
        terms = kept[lang]
        p, usual = shares(used[lang, source], terms), shares(used[lang], terms)
        apart = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms), other)
                 for lang2, other in groups if lang2 == lang and other != source for q in [shares(used[lang, other], terms)]]
        more = [((p[t] - usual[t]) ** 2 // (p[t] + usual[t]), t) for t in terms if used[lang, source][t] and p[t] > usual[t]]
        for part, items, last in (("pair", apart, len(apart)), ("term", more, top)):
            ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:last]
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, merged, terms, cells", [(8 << 20, 1_000_000, 20_000, 2_000_000), (100, 50, 4, 7)])
def test_divergence_equals_a_plain_count(spark, monkeypatch, block, merged, terms, cells):
    for name, value in {"BLOCK_BYTES": block, "MERGED_ROWS": merged, "TASK_TERMS": terms, "TABLE_CELLS": cells}.items():
        monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(7)
    words = ["Sun", "sun,", "(moon)", "l'eau", "É", "é", "x1y", "--", "漢字", "a b", "tree-tree", "12"] + [f"w{chr(97 + i)}" for i in range(12)]
    rows = [(" ".join(rng.choices(words[i % 5:], k=rng.randint(0, 30))), rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "c", None]))
            for i in range(120)]
    rows += [(None, "en", "a"), ("", "en", "only blanks"), (" \n\t", None, "z"), ("rare words", "xx", "p"), ("other", "xx", "q"), rows[0], rows[0]]
    # The last two columns bear names that are used inside.
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "text string, lang string, source string, n int, key string").repartition(3)
    found = source_divergence.source_divergence(docs, 5, 3)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 5, 3)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0
