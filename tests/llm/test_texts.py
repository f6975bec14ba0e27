"""Corpus operators on small tables made up here, against brute-force statements of what they return."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from crease.llm import (byte_bpe, chat, language_id, line_dedup, ngram_join, packing, quality, substring_dedup,
                        token_shards, vector_search)
from crease.llm.components import components
from crease.llm.tokens import END_OF_DOCUMENT, tokenizer_path, word_coder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, block int, row string, kept boolean"


def sentence(rng, n):
    return " ".join(rng.choice(["sun", "moon", "é", "Star", "x1", "rock,", "tree", "漢字"]) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, exact and near copies, shared passages and a repeated row; some columns bear names used inside."""
    rng = random.Random(5)
    passage, base = sentence(rng, 60), sentence(rng, 300)
    texts = [None, "", " \n\t ", "one", "one two three", "One TWO three", base, base, base.replace("moon", "Moon"),
             " ".join(w for i, w in enumerate(base.split()) if i != 150), passage, passage + "\n" + sentence(rng, 30),
             sentence(rng, 40) + "  " + passage, "a b c " * 400, "z " * 34, "z " * 35, "z " * 36, sentence(rng, 9000)]
    texts += [sentence(rng, rng.randint(1, 80)) for _ in range(25)]
    out = [(i, t, "en", None if i % 3 else "s", 1, "r", True) for i, t in enumerate(texts)]
    return out + [out[11], (None, base, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return WORD.findall(text or "")


def test_removed_passages(docs, rows):
    split = [words(r[1]) for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for r, w in zip(rows, split):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[r[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeats(docs).collect())) == want
    left = substring_dedup.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(rows)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[0] is None and texts[2] == " \n\t " and texts[7] == ""


def test_texts_keep_their_line_breaks_and_may_have_text_ids(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    texts = {"a": f"\n  def f():\n\tx = 1\n\n{passage}\nlast  line\n", "b": f"{passage}\r\nown", "c": f"own é\n\n{passage}", "d": passage,
             "e": f"one\n{passage}\ntwo\n\n{passage} three", "f": " as it\nwas ", "g": None}
    docs = spark.createDataFrame(list(texts.items()) + [(None, "no id")], "doc_id string, text string")
    left = {r.doc_id: r.text for r in substring_dedup.without_repeats(docs).collect()}
    assert left == {"a": "def f():\n\tx = 1\nlast  line", "b": "own", "c": "own é", "d": "", "e": "one\ntwo three",
                    "f": " as it\nwas ", "g": None, None: "no id"}
    copies = spark.createDataFrame([("x", passage), ("m", passage + " more"), ("z", "other words"), ("q", None)], "doc_id string, text string")
    groups = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(copies).collect()}
    assert groups == {"x": "m", "m": "m", "z": "z", "q": "q"}


def test_near_duplicate_groups(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for r in rows:
        w = words((r[1] or "").translate(lower))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, ngram_join.near_duplicate_groups(docs).collect())) == want


def test_large_tiles_are_cut_without_losing_links(spark, monkeypatch):
    rng = random.Random(1)
    base = sentence(rng, 120).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 120, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 8)
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 1000)
    assert {r.component_id for r in ngram_join.near_duplicate_groups(docs).collect()} == {0}


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (200, 200), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99, 200: 200}


def test_common_line_blocks_go_from_the_later_document(spark):
    block = ["the first line of a long shared block", "and its second line with more words"]
    texts = [(1, "\n".join(["intro one", *block, "end one"])), (2, "\n".join(["intro two", *block, "", "end two"])),
             (3, "short\nshared"), (4, "shared\nother short"), (5, None), (6, ""), (7, "\n".join(block))]
    texts += [(10 + i, f"own start {i} of this text\na widespread line that stands in very many texts\nown end {i}") for i in range(40)]
    out = {r.doc_id: (r.text, r.n_lines, r.n_removed)
           for r in line_dedup.remove_common_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert out[2] == ("intro two\n\nend two", 5, 2) and out[7] == ("", 2, 2) and out[5] == (None, 0, 0)
    assert all(out[i][0] == t for i, t in texts if i not in (2, 7))
    assert line_dedup.patience_matches(np.array([5, 1, 2, 3]), np.array([1, 2, 9, 3])).tolist() == [-1, 0, 1, 3]


def test_common_lines_go_however_many_documents_hold_them(spark):
    wide = "a line of more than ten words that stands in very many of these texts"
    short = ["four words start it", "then four words more", "and four end it"]
    texts = {i: f"own start {i}\n{wide}\nown end {i}" for i in range(40)}
    texts |= {100 + i: "one line of a text that has very many exact copies here" for i in range(40)}
    # Of the short lines' block, two earlier texts hold only a part each.
    texts |= {200: "\n".join([*short[:2], "x"]), 201: "\n".join(["y", *short[1:]])}
    texts |= {210 + i: "\n".join([f"before {i}", *short, f"after {i}"]) for i in range(40)}
    texts |= {300: f"{wide}\nown words between\n{wide}"}
    left = {r.doc_id: r.text for r in line_dedup.remove_common_lines(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    want = texts | {i: f"own start {i}\nown end {i}" for i in range(1, 40)} | {100 + i: "" for i in range(1, 40)}
    assert left == want | {210 + i: f"before {i}\nafter {i}" for i in range(1, 40)} | {300: "own words between"}


def shared_lines(texts, least):
    """Brute force: lines of every run with at least ``least`` words that an earlier text holds, blank lines aside."""
    gone = {}
    runs_before = set()
    for i, text in sorted(texts.items()):
        filled = [(k, line.strip(" ")) for k, line in enumerate(text.split("\n")) if words(line)]
        own = {}
        for a in range(len(filled)):
            total = 0
            for b in range(a, len(filled)):
                total += len(words(filled[b][1]))
                if total >= least:  # longer runs hold this one and those that start later
                    own.setdefault(tuple(line for _, line in filled[a:b + 1]), []).append((filled[a][0], filled[b][0]))
                    break
        for b in range(len(filled)):
            total = 0
            for a in range(b, -1, -1):
                total += len(words(filled[a][1]))
                if total >= least:
                    own.setdefault(tuple(line for _, line in filled[a:b + 1]), []).append((filled[a][0], filled[b][0]))
                    break
        gone[i] = {k for run in own.keys() & runs_before for a, b in own[run] for k in range(a, b + 1)}
        runs_before |= own.keys()
    return gone


def test_common_blocks_at_every_place_of_long_documents(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SECTION_LINES", 16)
    rng = random.Random(8)
    block = ["one two three", "", "four five", " six seven eight ", "nine ten eleven"]
    texts = {0: "\n".join(["before", *block, "after"])}
    for i in range(1, 40):  # the block starts at line i
        lines = [f"own {i} {k}" for k in range(60)]
        texts[i] = "\n".join(lines[:i] + [x for x in block if x or i % 2] + lines[i:])
    for i in range(40, 80):  # few different short lines, so that blocks are moved, repeated and cut
        texts[i] = "\n".join(rng.choice(["a b c", "d e", "", "f g h i", "j k l", "m"]) for _ in range(rng.randint(0, 60)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: set(r.gone) for r in line_dedup.repeated_lines(docs).collect()}
    want = shared_lines(texts, line_dedup.BLOCK_WORDS)
    assert all(len(want[i]) == 4 + i % 2 for i in range(1, 40))
    assert {i: found.get(i, set()) for i in texts} == want


def test_only_aligned_blocks_are_common():
    assert sorted(line_dedup.aligned_blocks(np.array([7, 1, 2, 2, 3, 1]), np.array([3, 1, 2, 9]))) == [1, 2, 3, 4, 5]
    assert line_dedup.patience_matches(np.array([1, 2, 3]), np.array([3, 1, 2])).tolist() == [1, 2, -1]


def test_quality_measures_and_verdict(spark, docs, rows):
    want = {}
    for r in rows:
        w, lines = words(r[1]), [x for x in (r[1] or "").split("\n") if words(x)]
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        want[r[0]] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r[1] or "")), len(lines) - len(set(lines)), len(again))
    report = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert {k: tuple(r[c] for c in quality.MEASURES) for k, r in report.items()} == want
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in report.values())
    rng = random.Random(2)
    junk = [(i, " ".join(w + "$$$" for w in sentence(rng, 50).split()) if i % 4 == 0 else sentence(rng, 50), "en", "s") for i in range(80)]
    kept = quality.good_documents(spark.createDataFrame(junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(80) if i % 4}


def test_small_sources_are_judged_by_their_own_texts(spark):
    rng = random.Random(3)
    marked = lambda sign, step: " ".join(w + sign * (i % step == 0) for i, w in enumerate(sentence(rng, 50).split()))
    # Made-up texts: prose, a small source with signs as in code, and one text of junk in a source of its own.
    texts = [(i, sentence(rng, 50), "en", "prose") for i in range(300)]
    texts += [(1000 + i, marked("$", 2), "en", "code") for i in range(60)] + [(2000, marked("$$$", 1), "en", "junk")]
    kept = quality.good_documents(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {t[0] for t in texts} - {2000}


def test_byte_encoding_equals_the_library(docs, rows):
    vocabulary = byte_bpe.Vocabulary.from_file(tokenizer_path(None, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    ids = {r[0]: library.encode_ordinary(r[1] or "") for r in rows}
    for r in byte_bpe.encoding_digest(docs).collect():
        text = next(x[1] for x in rows if x[0] == r.doc_id) or ""
        assert (r.n_tokens, r.ids_sha256) == (len(ids[r.doc_id]), hashlib.sha256(" ".join(map(str, ids[r.doc_id])).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    table = byte_bpe.Prefixes(vocabulary, b"the quick brown fox " * 30)
    assert table.replace(100, 103, b"zap!") < 300
    assert table.last == byte_bpe.Prefixes(vocabulary, table.data).last


def test_packing_keeps_every_token_within_the_limits(docs, rows):
    coder = word_coder(tokenizer_path(None, "word_bpe_49k.json"))
    want = Counter()
    for r in rows:
        ids = np.append(coder.encode(r[1]), np.uint32(END_OF_DOCUMENT)).astype("<u4")
        assert ids[:-1].tolist() == coder.tokenizer.encode(r[1] or "", add_special_tokens=False).ids
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want[r[0], piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    packed = packing.pack_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in packed) == want
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == -(-sum(r.length for r in packed) // 4096)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_limit_binds(rule):
    lengths = np.array(sorted(np.random.default_rng(0).integers(1, 60, 500).tolist(), reverse=True))
    chosen = packing.best_fit(lengths, packing.Limits(tokens=100, documents=3, attention=4000, rule=rule))
    for k in range(chosen.max() + 1):
        own = lengths[chosen == k]
        assert own.sum() <= 100 and len(own) <= 3 and (own ** 2).sum() <= 4000


def test_training_order_round_trip(spark, docs, tmp_path):
    for total in (1, 2, 37, 1000):
        assert sorted(token_shards.slot(np.arange(total), total, 9)) == list(range(total))
    path = str(tmp_path / "shards")
    used = token_shards.write_shards(docs, path, length=64, shard_sequences=100)
    tokens = tokenizer_path(None, "word_bpe_49k.json")
    want = Counter(zlib.crc32(r.tokens) for r in token_shards.sequences(docs, tokens, 64).collect())
    found = token_shards.read_shards(spark, path, 64, 100).collect()
    assert Counter(r.tokens_crc32 for r in found) == want
    assert sorted(r.slot for r in found) == sorted(r.slot for r in used.collect()) == list(range(len(found)))
    # The same order by plain whole numbers: a Feistel network over the next square, walked until the number is inside.
    cut = sorted(token_shards.sequences(docs, tokens, 64).collect(), key=lambda r: (r.part, r.place))
    half = -(-(len(cut) - 1).bit_length() // 2)

    def plain_slot(number):
        left, right = divmod(number, 1 << half)
        for turn in range(4):
            mixed = (right + 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) * 0xBF58476D1CE4E5B9 % 2 ** 64
            mixed = (mixed ^ mixed >> 29) * 0x94D049BB133111EB % 2 ** 64
            left, right = right, left ^ (mixed >> 32) % (1 << half)
        number = left << half | right
        return number if number < len(cut) else plain_slot(number)

    assert {r.slot: r.tokens_crc32 for r in found} == {plain_slot(i): zlib.crc32(r.tokens) for i, r in enumerate(cut)}
    one = next(r for r in found if r.slot == 101)
    folder = os.path.join(path, "shard=1")
    data = open(os.path.join(folder, next(f for f in os.listdir(folder) if f.startswith("part-"))), "rb").read()
    assert zlib.crc32(token_shards.read_record(data, 1, 64).tobytes()) == one.tokens_crc32


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(800, None), (820, [0.0] * 12), (840, [float("nan")] * 12), (860, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.nearest_vectors(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype(float), 0
    for q in range(0, 700, 20):
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(700), -scores.round(12))) if i != q][:20]
        hits += len({i for i, _ in found[q]} & set(order))
        assert all(abs(scores[i] - s) < 1e-12 for i, s in found[q]) and len(found[q]) == 20
    assert hits >= 0.9 * 35 * 20 and set(found) == set(range(0, 700, 20))


@pytest.mark.parametrize("lengths, shard", [("equal", 8192), ("near", 8192), ("near", 1500), ("far", 1500)])
def test_vectors_of_any_length_are_found(spark, monkeypatch, lengths, shard):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= {"equal": np.ones((4000, 1)), "near": rng.uniform(0.5, 1.5, (4000, 1)), "far": np.exp(rng.normal(size=(4000, 1)))}[lengths]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table.where("vec_id % 20 = 0"), table).toPandas().groupby("query_id")["vec_id"]
    hits = 0
    for query, ids in found:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 200 and hits >= 0.95 * 200 * 20


def test_conversations_from_events(spark):
    # Made-up logs: streamed deltas, an edit that abandons an answer, a regenerated answer, control strings.
    log = [(1, 0, 1, "message", "user", "hel"), (1, 0, 2, "delta", "user", "lo"), (1, 1, 3, "delta", "assistant", "old answer"),
           (1, 0, 4, "edit", "user", "hi <|end|> <\\|"), (1, 1, 5, "delta", "assistant", "bad"),
           (1, 1, 6, "regenerate", "assistant", "go"), (1, 1, 7, "delta", "assistant", "od <|text|>"),
           (2, None, None, "message", None, None), (2, 0, 0, "message", "assistant", ""), (2, 0, 0, "message", "assistant", "")]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    segments = chat.format_conversations(events).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.position, *chat.read_segment(r.segment)) for r in segments] == [
        (1, 0, "user", "hi <|end|> <\\|"), (1, 1, "assistant", "good <|text|>"), (2, 0, "", ""), (2, 1, "assistant", ""), (2, 2, "assistant", "")]
    one = {r.conv_id: r for r in chat.conversation_digest(events).collect()}[1]
    assert one.n_turns == 2 and one.loss_chars == 13 and one.loss_sha256 == hashlib.sha256(b"good <|text|>").hexdigest()
    assert one.turns_sha256 == hashlib.sha256("user\nhi <|end|> <\\|\nassistant\ngood <|text|>\n".encode()).hexdigest()


def test_languages_of_held_out_documents(spark):
    rng = random.Random(3)
    kinds = {"aa": ["tha", "ing", "wer", "sho"], "bb": ["ção", "que", "lho", "nte"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    rows += [(200, None, "aa"), (201, "12 34", "bb"), (202, "", None), (203, "tha" * 3000, None)]
    small = language_id.Training(steps=60, batch=64)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, small).collect()}
    held = [i for i, _, _ in rows[:120] if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i, r in found.items() if r.held_out and i < 120} == set(held)
    assert sum(found[i].lang_pred == rows[i][2] for i in held) >= 0.95 * len(held)
    assert [found[i].lang_pred for i in (200, 201, 202, 203)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    for operator in (substring_dedup.remove_repeats, substring_dedup.without_repeats, ngram_join.near_duplicate_groups,
                     line_dedup.remove_common_lines, quality.quality_report, byte_bpe.encoding_digest, packing.pack_documents,
                     language_id.identify_languages, token_shards.materialise):
        assert operator(none).count() == 0, operator.__name__
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(vectors, vectors).count() == 0
    events = spark.createDataFrame([], "conv_id long, turn long, seq long, kind string, role string, text string")
    assert chat.conversation_digest(events).count() == 0
