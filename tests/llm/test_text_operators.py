"""Text operators on small, made-up rows, against plain statements of what they compute."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docrecon.llm import bpe, language, licenses, mixing, near_duplicates, passages, quality, url_filter
from docrecon.llm.dart_minhash import sketches, weighted
from docrecon.llm.fm_index import SequenceIndex
from docrecon.llm.lexicon import Lexicon, build_lexicon

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, odd texts and columns named like internal ones."""
    base, shared = prose(1, 300), prose(2, 70)
    near = [*base[:150], "changed", *base[151:]]
    texts = {
        1: " ".join(base), 2: " ".join(base), 3: "\n".join(near), 4: " ".join(prose(3, 80) + shared),
        5: " ".join(shared + prose(4, 90)), 6: None, 7: "", 8: " \t ", 9: "one two", 10: "one two",
        11: "Ünïcode <|endoftext|> it's 12\u0085x y \0 z", 12: "the " * 3000,
    }
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None, 0.5, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    found = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i for i, (c, _) in found.items() if c == 1} == {1, 2, 3}
    assert found[10] == (9, False) and found[9] == (9, True)
    assert all(found[i] == (i, True) for i in (1, 4, 5, 6, 7, 8, 11, 12))
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_sketches_agree_like_the_weighted_sets():
    a, b = Counter({1: 3, 2: 1, 3: 2, 4: 5}), Counter({1: 1, 2: 1, 3: 4, 5: 2})
    hashes = np.array([*a.elements(), *b.elements()], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owner = np.repeat([0, 1], [a.total(), b.total()])
    one, two = sketches(*weighted(hashes, owner), 2, 4000)
    assert abs((one == two).mean() - (a & b).total() / (a | b).total()) < 0.04


def test_repeated_passages(docs, empty):
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    seen, window = {}, 50
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = (row.text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), row.doc_id) < row.doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        got = found[row.doc_id]
        assert (got.n_words, got.n_removed, got.kept_text, got.node) == (len(words), len(gone), kept, "x")
    assert found[5].n_removed == 70 and passages.remove_repeats(empty).count() == 0


def test_very_common_passage_in_parts(docs):
    """Keys that count as too common are searched in parts, with the same result."""
    plain, parts = (passages.repeated_spans(docs, hot_texts=n) for n in (2_000, 1))
    covered = [{r.id: {i for s in r.spans for i in range(s.begin, s.end)} for r in f.collect()} for f in (plain, parts)]
    assert covered[0] == covered[1] and covered[0]


def longest_match(words, texts):
    return max((n for n in range(len(words) + 1) for t in texts for i in range(len(t)) if t[i:i + n] == words[:n]),
               default=0)


def test_index_gives_the_longest_match_with_earlier_owners():
    draw = np.random.default_rng(0)
    for kinds in (1, 2, 3, 12):
        texts = [draw.integers(0, kinds, n).tolist() for n in (9, 4, 30, 2, 17, 17, 1)]
        owners = [7, 3, 9, 1, 5, 5, 9]
        index = SequenceIndex([np.array(t, np.uint64) for t in texts], np.array(owners))
        streamed = [*texts, [0, 99, *texts[2]], [99]]
        before = [*owners, 8, 100]
        found = index.matches([np.array(t, np.uint64) for t in streamed], np.array(before))
        for text, limit, lengths in zip(streamed, before, found, strict=True):
            earlier = [t for t, o in zip(texts, owners, strict=True) if o < limit]
            assert lengths.tolist() == [longest_match(text[i:], earlier) for i in range(len(text))]


def test_tokens_round_trip(docs, empty):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for row in bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, VOCABULARY).count() == 0


def test_lexicon_holds_exactly_its_words(scratch):
    words = {f"{a}{b}ing".encode(): bytes([len(a), 0, 0, 0]) * len(b) for a in ("s", "br", "x") for b in ("", "t", "ea")}
    with open(scratch + "/words", "wb") as file:
        file.write(build_lexicon(words))
    lexicon = Lexicon(scratch + "/words")
    assert all(lexicon.get(w) == i for w, i in words.items())
    assert [lexicon.get(w) for w in (b"", b"s", b"singx", b"ing")] == [None] * 4


def test_forgotten_words_get_the_same_ids(scratch, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 5)
    tokenizer = bpe._tokenizer(bpe.read_vocabulary(VOCABULARY))
    words = [f"word{i}".encode() for i in range(40)] + [b""]
    expected = [np.array(tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    with open(scratch + "/words", "wb") as file:
        file.write(build_lexicon(dict(zip(words[:10], expected))))
    ids = bpe.WordIds(Lexicon(scratch + "/words"), tokenizer)
    for begin in [0, 3, 20, 0, 38, 3]:
        assert ids.get(words[begin:begin + 12]) == expected[begin:begin + 12]


def test_mix_keeps_its_laws(docs, empty):
    rows = mixing.plan_mix(docs, block_words=10).collect()
    assert rows == mixing.plan_mix(docs, block_words=10).collect() and len(rows) == 12
    assert all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 10
    mixed = mixing.mix(docs, block_words=10)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix(empty).count() == 0


def test_sources_of_few_words_come_near_their_targets(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(prose(i, draw.randrange(1, 60))), f"s{i % 60:02}") for i in range(240)]
    planned = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r.source for r in planned}:
        own = [r for r in planned if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 1
    assert all(r.taken <= 2 * r["size"] for r in planned)


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    votes, held = [53, 24, 0, 23, 24], [0] * 5
    for _ in range(17):
        best = max(range(5), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))
        held[best] += 1
    assert mixing.apportion(votes, 17).tolist() == held


def test_languages(spark, empty):
    """Two made-up languages that differ in their letters."""
    draw = random.Random(1)
    rows = [(i, " ".join("".join(draw.choices("abcde" if i % 2 else "defgh", k=5)) for _ in range(30)), "ab"[i % 2])
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train_language(docs, F.col("doc_id") < 100)
    found = {r.doc_id: r for r in docs.select("doc_id", language.identify(F.col("text"), model).alias("f")).collect()}
    assert all(found[i].f.lang == lang for i, _, lang in rows)
    assert {(found[i].f.lang, found[i].f.score) for i in (900, 901)} == {("und", 0.0)}
    assert language.train_language(empty, F.lit(True)) is None


def test_language_of_a_text_does_not_depend_on_its_neighbours(spark):
    """Made-up two-word texts of two languages that share letters."""
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("abcde" if i % 2 else "cdefg", k=4)) for _ in range(2)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.train_language(docs, F.lit(True))
    together = model.probabilities([t.encode() for t in texts])
    assert np.allclose(together[::-1], model.probabilities([t.encode() for t in texts[::-1]]), atol=1e-6)
    assert np.allclose(together, np.concatenate([model.probabilities([t.encode()]) for t in texts]), atol=1e-6)
    assert not model.probabilities(["½ ²".encode(), "① 12_".encode()]).any()


def test_rare_language_is_learned(spark):
    """Three made-up languages that share letters; one has 10 of 3,000 labelled texts."""
    draw = random.Random(2)
    letters = {"a": "abcde", "b": "defgh", "c": "ghija"}
    langs = ["c" if i % 300 == 7 else "ab"[i % 2] for i in range(3000)] + ["c"] * 40
    rows = [(i, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(30)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language(docs, F.col("doc_id") < 3000, sample_rows=100)
    assert model.languages == ["a", "b", "c"]
    found = docs.where("doc_id >= 2900").select("lang", language.identify(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.lang and r.f.score >= 0.5 for r in found)


def test_quality_learns_from_every_labelled_text(spark):
    # Made-up texts: one in 3,000 is good, and only those hold digits.
    texts = spark.range(24_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3_000 == 7, "12 345 67 890")
                                       .otherwise("some plain words").alias("text"))
    labels = texts.select("doc_id", (F.col("doc_id") % 3_000 == 7).cast("int").alias("quality"))
    seen = []
    fit, quality.fit = quality.fit, lambda rows: seen.append(rows.count()) or fit(rows)
    try:
        model = quality.train_quality(texts, labels, F.lit(True))
    finally:
        quality.fit = fit
    assert seen == [24_000]
    assert {r.doc_id % 3_000 for r in quality.score_quality(texts, model).where("score >= 0.5").collect()} == {7}


def test_quality_ranks_unseen_texts(spark, docs, empty):
    """Made-up texts: good ones are plain words, bad ones shout."""
    rows = [(i, " ".join(prose(i, 60)) if i % 3 else " ".join(prose(i, 60)).upper() + "!!!") for i in range(150)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.train_quality(texts, labels, F.col("doc_id") < 100)
    assert all((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in quality.score_quality(texts, model).collect())
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    nothing = quality.train_quality(empty, labels, F.lit(True))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_license_notices(spark, empty):
    filler = " ".join(prose(9, 100))
    rows = [(1, f"{filler} Licensed under the Apache License,\n Version 2.0. {filler}"), (2, filler), (3, None), (4, ""),
            (5, licenses.NOTICES["MIT text"][0].upper()), (6, "the License"), (1, f"{filler} Licensed under CC BY-NC 4.0.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "Apache-2.0"), (1, "CC-BY-NC-4.0"), (5, "MIT text")]
    assert licenses.find_licenses(empty).count() == 0


def test_licences_and_their_versions_are_told_apart(spark):
    wordings = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    wordings += [("MIT", "Distributed under the MIT license"), ("GPL-2.0", "under the GNU General Public License version 2"),
                 ("LGPL text", licenses.NOTICES["LGPL text"][0].replace("program", "library"))]
    filler = " ".join(prose(9, 40))
    docs = spark.createDataFrame([(i, f"{filler} {text} {filler}") for i, (_, text) in enumerate(wordings)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(wordings)]


def test_url_rules(spark):
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "a.org", "/x/1"), url_filter.Rule("allow", "a.org", "/x/12/")]
    want = {"http://A.org/x/1": ("a.org/x/1", "block"), "http://b.a.org/x/15?q": ("a.org/x/1", "block"),
            "http://a.org/x/12/z": ("a.org/x/12/", "allow"), "http://a.org/y": ("org/", "allow"), "http://a.org": (None, "block"),
            "ba.org/x/1": (None, "block"), "http://ba.org/x/1#f": ("org/", "allow"), "": (None, "block"), None: (None, "block")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(want)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, default="block").collect()}
    assert got == dict(enumerate(want.values()))
