"""Token counts, source divergence and ranked search agree with plain Python on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from linetally.llm import ranked_search, source_divergence, terms, token_counts
from linetally.llm.bpe import tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, number long, term string, cnt long, n_tokens long"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: common and rare words, odd characters, empty and null texts, repeated rows."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéß漢Σ") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    texts = [None, "", " \t", "12 34", "\x00\x0b\x1c\x85", "Don't 'S <|endoftext|>x<|ENDOFTEXT|>", "the " * 3000, "x́ ́x Ⅷ½²"]
    for number in range(200):
        chosen = rng.choices(words, weights=[1 / (i + 1) for i in range(300)], k=rng.randint(1, 120))
        texts.append(rng.choice([" ", ", ", "\n"]).join(["The", *chosen]))
    texts += texts[20:30]
    places = [("aa", "one"), ("aa", "two"), ("aa", None), ("aa", ""), ("bb", "one"), (None, "two"), ("aa", "three")]
    return [(i % 150, text, *places[0 if i % 3 == 0 else i % 7], 1, "x", 2, 3) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_token_counts_are_those_of_the_tokenizer(frame, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = token_counts.count_tokens(frame, tokenizer_definition(path))
    assert got.columns == ["doc_id", "lang", "source", "number", "term", "cnt", "n_bytes", "n_tokens"]
    expected = [(r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    assert sorted(tuple(r) for r in got.select("doc_id", "n_bytes", "n_tokens").collect()) == sorted(expected)
    assert token_counts.count_tokens(frame.limit(0), tokenizer_definition(path)).count() == 0


def test_a_worker_that_forgets_rare_words_counts_the_same(monkeypatch):
    definition = tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [" ".join(f"word{i * j % 97}" for i in range(50)).encode() for j in range(20)]
    whole = token_counts.WordLengths(definition, {})
    expected = [whole.count(text) for text in texts]
    monkeypatch.setattr(token_counts, "_REMEMBERED", 10)
    monkeypatch.setattr(terms, "PART_BYTES", 40)
    small = token_counts.WordLengths(definition, {b"word0": 2})
    assert [small.count(text) for text in texts] == expected


def test_words_of_any_characters_have_the_right_length():
    # Made-up words of letters, marks, digits, quotes and special strings.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(5)
    some = ["'", "'S", "'re", "’", "a", "B", "é", "É", "İ", "ſ", "ß", "ÿ", "Ÿ", "e\u0301", "Σ", "漢", "7", "٣", "²", "½", "_", "-", "...",
            "\x7f", "\x01", "\u00a0", "\u2003", "<|endoftext|>", "<|", "×", "😀"]
    words = ["".join(rng.choices(some, k=rng.randint(1, 6))) for _ in range(5000)]
    got = token_counts.PartLengths(tokenizer_definition(path)).of([word.encode() for word in words])
    wrong = [w for w, n in zip(words, got) if n != len(tokenizer.encode(w, add_special_tokens=False).ids)]
    assert not wrong


def _terms(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _divergence(rows, top):
    counts, holders = {}, {}
    for _, text, lang, source, *_ in rows:
        found = Counter(_terms(text, "[^\x00-\x40\x5B-\x60\x7B-\x7F]+"))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        holders.setdefault(lang or "", Counter()).update(found.keys())
    result = []
    for lang, groups in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}
        whole = shares(sum(groups.values(), Counter()))
        own = {source: shares(found) for source, found in groups.items()}
        for source, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in own.items() if other != source]
            marks = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", marks)):
                ranked = sorted(found, key=lambda v: (-v[0], v[1].encode()))[:None if part == "pair" else top]
                result += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("slice_terms,tile", [(50_000, 32), (20, 2)])
def test_divergence_of_sources(frame, rows, monkeypatch, slice_terms, tile):
    monkeypatch.setattr(source_divergence, "_SLICE_TERMS", slice_terms)
    monkeypatch.setattr(source_divergence, "_TILE", tile)
    got = source_divergence.source_divergence(frame, top_terms=20)
    assert sorted(map(tuple, got.collect())) == _divergence(rows, 20)


def test_divergence_without_terms_or_rows(spark, frame):
    bare = spark.createDataFrame([("1 2", "aa", "one"), (None, "aa", "two")], "text string, lang string, source string")
    got = sorted(map(tuple, source_divergence.source_divergence(bare).collect()))
    assert got == [("aa", "one", "pair", "two", 0, 1), ("aa", "two", "pair", "one", 0, 1)]
    assert source_divergence.source_divergence(frame.limit(0)).count() == 0


def _ranking(rows, items, limit):
    pattern = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    documents = [(r[0], Counter(found)) for r in rows if (found := _terms(r[1], pattern))]
    total = sum(c.total() for _, c in documents)
    holders = Counter(t for _, c in documents for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc_id, counts in documents:
            norm = 50 + 50 * counts.total() * len(documents) // total
            score = sum(math.floor(1000 * math.log((2 * len(documents) + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm)) for t in set(_terms(text, pattern)) if counts[t])
            scores += [(-score, doc_id)] if score > 0 else []
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard,limit", [(1 << 16, 50), (20, 3)])
def test_search_finds_the_best_documents(spark, frame, rows, monkeypatch, shard, limit):
    monkeypatch.setattr(ranked_search, "_QUERIES", 10)
    items = [(i, rows[8 + 5 * i][1]) for i in range(25)] + [(90, None), (91, ""), (92, "the the THE"), (93, "nowhere found")]
    index = ranked_search.stored(ranked_search.index_documents(frame.coalesce(1), shard), "index")
    got = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), limit)
    assert sorted(map(tuple, got.collect())) == _ranking(rows, items, limit)


def test_search_without_documents_or_queries(spark, frame):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    empty = ranked_search.stored(ranked_search.index_documents(frame.limit(0)), "index")
    assert ranked_search.search(empty, items).count() == 0
    assert ranked_search.search(ranked_search.index_documents(frame), items.limit(0)).count() == 0


def test_a_very_long_text_is_cut_at_spaces_only():
    text = (b"word " * 2_000_000)[:-1]
    assert b"".join(terms.parts(text)) == text and len(list(terms.parts(text))) > 1
    assert sum(len(part.split()) for part in terms.parts(text)) == 2_000_000
