"""Training-data operators over texts agree with plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linetally.llm import bpe, html_text, jaccard_join, language, mixing, substring_dedup, suffix_dedup, toxicity
from linetally.llm.tables import likely_in
from linetally.session import checkpoint_root
from linetally.sources.fs import list_names

SCHEMA = "doc_id long, text string, note string"


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: shared passages, copies, near copies, odd white space, empty and null texts."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=90))
    rows = [None, "", " ", "one", "One  TWO\n", "a " * 900, "é" * 500, "<|endoftext|> x  <|endoftext|>"]
    for number in range(40):
        text = " ".join(rng.choices(words, k=rng.randint(1, 200)))
        rows.append(f"{text}\t{passage}\n{text[:50]}" if number % 3 == 0 else text)
    base = rng.choices(words, k=300)
    for _ in range(12):
        near = list(base)
        near[rng.randrange(300)] = "changed"
        rows.append(" ".join(near))
    return [(i * 7 % 101, text, "x") for i, text in enumerate(rows + rows[8:12])]


@pytest.fixture(scope="module")
def frame(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_token_ids_match_the_tokenizer_and_decode_to_the_text(frame, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, definition = Tokenizer.from_file(path), bpe.tokenizer_definition(path)
    encoded = bpe.encode_text(frame, definition)
    got = {r.doc_id: (list(r.ids), r.text, r.note) for r in bpe.decode_ids(encoded, definition).collect()}
    assert got == {i: (tokenizer.encode(t or "", add_special_tokens=False).ids, t or "", n) for i, t, n in texts}


def test_repeated_bytes_go_everywhere(frame, texts):
    data = {i: (t or "").encode() for i, t, _ in texts}
    seen: dict = {}
    for i, text in data.items():
        for start in range(len(text) - 399):
            seen.setdefault(text[start:start + 400], []).append((i, start))
    gone = {i: set() for i in data}
    for places in seen.values():
        for i, start in places if len(places) > 1 else ():
            gone[i].update(range(start, start + 400))
    expected = {i: (len(t), len(gone[i]), sum(p - 1 not in gone[i] for p in gone[i]), bytes(b for p, b in enumerate(t) if p not in gone[i]))
                for i, t in data.items()}
    assert any(v[1] for v in expected.values())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.repeated_bytes(frame).collect()}
    assert got == expected


def test_repeated_words_stay_in_the_first_document(frame, texts):
    first: dict = {}
    expected = {}
    for i, text, _ in sorted(texts):
        words = _words(text)
        gone = set()
        for start in range(len(words) - 12):
            if first.setdefault(tuple(words[start:start + 13]), i) < i:
                gone.update(range(start, start + 13))
        expected[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.repeated_words(frame).collect()}
    assert got == expected


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_copies_share_a_component(frame, texts, words, percent):
    sets = {}
    for i, text, _ in texts:
        found = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[p:p + words]) for p in range(max(len(found) - words + 1, min(len(found), 1)))}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(frame, words, percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


def test_linked_sets_share_a_listed_shingle_wherever_they_differ():
    # A made-up worst case: one set lacks exactly the rarest shingles of the other.
    rng = np.random.default_rng(4)
    ranks = rng.permutation(1 << 18).astype(np.uint32)
    one = np.unique(rng.integers(0, 1 << 64, 1000, dtype=np.uint64))
    order = np.argsort(ranks[jaccard_join._buckets(one)])
    listed = set(jaccard_join.rarest_shingles(one, ranks, 90))
    assert len(listed) == 101
    assert listed & set(jaccard_join.rarest_shingles(np.sort(one[order[100:]]), ranks, 90))


def test_groups_hold_together_by_links_past_the_first_set(spark):
    # Made-up chains: each text changes one word of the one before it, so only neighbours link; all share a long line.
    line = " ".join(f"same{i}" for i in range(15))
    rows = []
    for chain in range(6):
        words = [f"c{chain}w{i}" for i in range(60)]
        for step in range(12):
            rows.append((chain * 100 + step, " ".join(words) + " " + line))
            words[step * 5] = f"new{chain}x{step}"
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i // 100 * 100 for i, _ in rows}


def test_linking_leaves_only_its_result_on_disk(spark, frame):
    before = set(list_names(spark, checkpoint_root(spark)))
    linked = jaccard_join.link_documents(frame)
    # Spark looks after its own checkpoints, the folders rdd-*.
    made = {name for name in list_names(spark, checkpoint_root(spark)) if not name.startswith("rdd-")} - before
    assert len(made) == 1 and made.pop().startswith("linked-documents-")
    assert linked.count() == frame.count()


def test_rows_are_thinned_out_before_a_join_without_losing_any(spark):
    rows = spark.range(-50_000, 50_000).select(F.col("id").alias("key"), F.lit("x").alias("text"))
    wanted = rows.where("key % 100 = 0").select("key")
    found = {r.key for r in likely_in(rows, wanted, "key").select("key").collect()}
    assert found >= set(range(-50_000, 50_000, 100)) and len(found) < 1_100
    assert likely_in(rows, wanted.limit(0), "key").count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    # Made-up documents: a row delivered twice, and rows without an id.
    text = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abc"}
    rows = [(1, text["a"]), (1, text["a"]), (2, text["a"]), (None, text["b"]), (None, text["b"]), (None, text["c"]), (None, text["a"])]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text["a"]), (None, text["b"]), (None, text["c"])], key=str)


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "sch"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    models = language.train_languages(spark.createDataFrame([*rows, (900, None, "aa"), (901, "kalo", None)], "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "12 !? \u00bd \u00b2 \u2167 \u2460"), (4, "kalomi lomika"), (5, "strungsch ungstr"), (6, "漢字 漢字漢字")]
    frame = spark.createDataFrame(odd, "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_language(frame, models).collect()}
    assert [got[i] for i in range(1, 6)] == ["und", "und", "und", "aa", "bb"]
    # A model that stays a distributed table answers like a shared one.
    both = frame.unionByName(spark.createDataFrame([r[:2] for r in rows], frame.schema))
    apart = language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), shared_cells=0)
    assert apart.stored is not None
    one, two = (sorted(language.identify_language(both, m).collect(), key=lambda r: (r[0], r[1] or "")) for m in (models, apart))
    assert [r[:3] for r in one] == [r[:3] for r in two] and [r[3:] for r in one] == [pytest.approx(r[3:]) for r in two]
    strict = language.calibrate_rejection(models, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in language.identify_language(frame, strict).collect()}[6] == "und"


def test_rare_sequences_stay_in_a_large_model(spark):
    # Made-up words of random Chinese characters: some 260,000 different sequences.
    rng = random.Random(3)
    words = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(4)) for _ in range(60_000)]
    rows = [(" ".join(words[i:i + 1000]), "zh") for i in range(0, len(words), 1000)]
    models = language.train_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert len(models.tables[5][0]) == len({text for word in words for text in (f" {word}", f"{word} ")})


def test_a_known_character_is_looked_up_once_and_others_fall_back(spark, monkeypatch):
    rows = [("kalomi lomika mikalo", "aa"), ("strung schung Strung", "bb")]
    models = language.train_languages(spark.createDataFrame(rows, "text string, lang string"))
    counts = language.count_grams(spark.createDataFrame(rows, "text string, lang string"))
    learnt = {(r.lang, r.gram): r for r in language.smoothed(counts).collect()}

    def chance(lang: str, before: str, char: str) -> float:
        shorter = chance(lang, before[1:], char) if before else 1e-4
        row, context = learnt.get((lang, before + char)), learnt.get((lang, before))
        return (row and row.share or 0) + (context.weight if context and context.weight is not None else 1) * shorter

    words = ["kalomi", "strung", "kastru", "xyz", "l"]
    expected = [[-sum(math.log(chance(lang, f" {w} "[max(0, i - 4):i], f" {w} "[i])) for i in range(1, len(w) + 2)) for lang in ("aa", "bb")] + [len(w) + 1]
                for w in words]
    assert models.word_costs(words) == pytest.approx(np.array(expected), rel=1e-6)

    searched, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *args, **kwargs: searched.append(np.size(v)) or search(a, v, *args, **kwargs))
    models.word_costs(["kalomi", "schung"] * 100)
    # One search for the place of each character in its word, one in the models.
    assert sum(searched) <= 2 * (7 * 200 + 1)


def test_toxicity_finds_the_marked_word_also_misspelt(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(plain, k=30) + ["villain"] * (i % 4 == 0)), i % 4 == 0) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents, labels)
    tests = [(1, "a villain"), (2, " ".join(plain[:9]) + " villainn"), (3, " ".join(plain[:30])), (4, None), (5, "")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 and scores[2] > 0.5 and max(scores[3], scores[4], scores[5]) < 0.5


def test_mixture_meets_weights_and_passes_shortages_to_siblings(spark):
    rows = [(i, "a", "x", 10) for i in range(100)] + [(100 + i, "a", "y", 10) for i in range(10)] + [
        (200 + i, "b", None, 10) for i in range(200)] + [(999, None, "z", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, domain string, source string, tokens long")
    taken = mixing.mix_sources(frame, ["domain", "source"], {"domain": {"a": 1.0, "b": 1.0}}, "tokens", budget=1000, max_epochs=2)
    got = {(r.domain, r.source): r.n for r in taken.groupBy("domain", "source").agg(F.sum("taken_tokens").alias("n")).collect()}
    # Source y has 100 tokens, so 200 in two epochs; its sibling x takes the rest of a's half.
    assert got == {("a", "x"): 300, ("a", "y"): 200, ("b", None): 500}
    assert mixing.mix_sources(frame.limit(0), ["domain", "source"], {}, "tokens").count() == 0


def test_words_are_counted_like_a_split(spark, frame, texts):
    got = {r[0]: r[1] for r in frame.select("doc_id", mixing.word_tokens(F.col("text"))).collect()}
    assert got == {i: len(_words(t)) for i, t, _ in texts}


@pytest.mark.parametrize("html,text", [
    (None, None), ("", ""), ("<p>a<p>b", "a\n\nb"), ("<div hidden>a</div><span style='display:none'>b</span>c", "c"),
    ("<ul><li>a<li>b</ul><ol><li>c<li>d</ol>", "- a\n- b\n\n1. c\n2. d"), ("x<br>y &amp; z<script>1<2</script>", "x\ny & z"),
    ("<table><tr><th>name<th>n<tr><td>a<td>1</table>", "name  n\na     1"), ("<pre>a  b\n c</pre>", "a  b\n c"), ("a </b> < b", "a < b"),
])
def test_visible_text_keeps_layout(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("html,text", [
    ('<div title="5" tall">text</div>', "text"), ("<a title=don't>link</a>", "link"), ("<a title='a > b' href=x>y</a>", "y"),
    ('<p title = "a>b" hidden>no</p><b x="">yes</b>', "yes"), ('<i a=1/2 style=display:none>no</i>end', "end"),
])
def test_quotes_open_values_only_after_an_equals_sign(html, text):
    assert html_text.visible_text(html) == text


def test_passages_go_from_400_bytes_on(spark):
    # Made-up documents: two share 399 bytes, two share 400, and two share 60 short words (300 bytes).
    rng = random.Random(9)
    noise = lambda size: "".join(rng.choices("abcdefghij", k=size))
    below, just, words = noise(399), noise(400), " ".join(noise(4) for _ in range(60))
    texts = [f"{noise(300)}|{shared}~{noise(300)}" if number % 2 else f"{noise(200)}<{shared}>{noise(100)}"
             for shared in (below, just, words) for number in range(2)]
    rows = suffix_dedup.repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.n_removed, r.n_spans) for r in sorted(rows, key=lambda r: r.doc_id)] == [(0, 0)] * 2 + [(400, 1)] * 2 + [(0, 0)] * 2


@pytest.mark.parametrize("html,text", [
    ("<table>loose <b>words</b> first<tr><td>a<td>b</td></tr>between<tr><td>c<td>d</table>", "loose words firstbetween\na  b\nc  d"),
    ("<table><tbody>in the body<tr><td>a</table>", "in the body\na"),
    ("<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math> holds", "so x=1 holds"),
    ("<p>Sales<svg><title>chart</title><defs/><path d='M0 0'/><g><text>2019</text><text>20<tspan>20</tspan></text></g></svg>end", "Sales 2019 2020 end"),
])
def test_loose_table_text_formulas_and_labels_are_visible(html, text):
    assert html_text.visible_text(html) == text


def test_empty_tables_give_empty_results(frame):
    empty = frame.limit(0)
    for result in (suffix_dedup.repeated_bytes(empty), substring_dedup.repeated_words(empty), jaccard_join.link_documents(empty),
                   bpe.token_digests(empty, bpe.tokenizer_definition()), html_text.extract_text(empty, "text", "plain")):
        assert result.count() == 0


def test_decoded_digest_is_that_of_the_text(frame, texts):
    got = {r.doc_id: r.decoded_sha256 for r in bpe.token_digests(frame, bpe.tokenizer_definition()).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t, _ in texts}


@pytest.mark.parametrize("operator", ["toxicity", "token ids"])
def test_long_columns_of_text_take_little_memory(operator):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(5000)]
    column = pa.array([" ".join(rng.choices(words, k=350)) for _ in range(2000)])  # 4 MB of made-up words
    model = toxicity.ToxicityModel(np.zeros(1 << toxicity.BUCKET_BITS), 0.0)
    table = bpe.WordTable(bpe.tokenizer_definition())
    tracemalloc.start()
    try:
        if operator == "toxicity":
            assert len(model.scores(column)) == len(column)
        else:
            assert sum(len(table.encode(group)[1]) for _, group in bpe._groups(column)) == len(column)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 << 20
