"""Corpus operators on small made-up tables, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorstats.llm import (
    bpe, exact_search, licenses, mixing, near_duplicates, page_text, quality_rules, sharding, token_counts, toxicity,
)
from sensorstats.llm.tokenizer_files import read_tokenizer

# Made-up texts: missing, empty, blank, repeated, with special strings, odd spaces and other scripts.
ODD = [
    None, "", " \n\t", "word", "a b c a b c", "x\n\nx\nx \n", "don't  stop <|endoftext|>now", "İstanbul ΣΑΣ été", "日本語 한국 🙂🙂",
    "\x1c\x1f odd \x85 spaces here", "aaaaaaaaaa" * 50, "same text", "same text", "#*$ %& |<>",
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, size string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, None if i % 4 == 0 else f"s{i % 3}", None, "clash", "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def odd_dir(odd_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    odd_docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    odd_docs.selectExpr("doc_id", "1 quality", "0 toxic").limit(0).write.parquet(f"{folder}/labels.parquet")
    odd_docs.selectExpr("doc_id", "1 quality", "0 toxic").limit(0).write.parquet(f"{folder}/none/labels.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        quality_rules.document_quality, mixing.source_mix, near_duplicates.near_duplicate_classes, licenses.document_licenses,
        token_counts.document_token_counts, sharding.document_shards, toxicity.document_toxicity, bpe.bpe_round_trip,
    ],
)
def test_a_row_for_every_document_odd_or_none(spark, odd_dir, job):
    assert job(spark, odd_dir).count() == len(ODD) + 1
    assert job(spark, f"{odd_dir}/none").count() == 0


def test_quality_counts_match_brute_force(spark, odd_dir):
    for r in quality_rules.document_quality(spark, odd_dir).collect():
        text = ODD[r["doc_id"]] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] and not r["kept"]


def test_rule_order_does_not_change_the_verdict(spark, odd_docs):
    text = " ".join(f"word{i}" for i in range(80))
    docs = odd_docs.union(spark.createDataFrame([(99, text, "en", "s", 1, "", "")], SCHEMA))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [99]
    rules = quality_rules.BASE_RULES + quality_rules.STYLE_RULES
    for order in (rules, rules[::-1]):
        assert docs.filter(quality_rules.passes(order, quality_rules.whole_text())).count() == 1


def test_mix_meets_its_targets_and_repeats_exactly(spark):
    random.seed(3)
    # the first source holds two thirds of all documents
    rows = [(i, "w " * random.randint(1, 60), "en", None if i % 97 == 0 else "abc"[max(0, i % 9 - 6)], 0, "", "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    _, plan = mixing.mix_sources(docs)
    sources = {r["source_key"]: r for r in plan.collect()}
    total, sizes = sum(r["source_size"] for r in sources.values()), {k: r["source_size"] for k, r in sources.items()}
    assert abs(sum(r["target"] for r in sources.values()) - 1.5 * total) < 1e-6 * total
    assert all(r["target"] <= 2 * sizes[k] + 1e-6 for k, r in sources.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken["" if r["source"] is None else "=" + r["source"]] += len(r["text"].split())
    assert all(abs(taken[k] - r["target"]) <= 60 for k, r in sources.items())
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())


def test_near_copies_share_a_class_and_others_do_not(spark):
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    passage = [word() for _ in range(60)]
    texts, family = [], []
    for k in range(60):
        base = [word() for _ in range(150)]
        for copy in range(3):
            own = list(base)
            own[10 + 40 * copy] = "changed"  # one word touches five of about 146 shingles
            texts.append(" ".join(own)), family.append(k)
        texts.append(" ".join(passage + [word() for _ in range(90)])), family.append(f"passage {k}")
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], None, None])), "doc_id bigint, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    families = [*family, family[0], "none 1", "none 2"]
    first = {}
    for i, name in enumerate(families):
        first.setdefault(name, i)
    assert classes == {i: first[name] for i, name in enumerate(families)}
    assert near_duplicates.one_of_each_class(docs).count() == len(first)


def test_classes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 60, 200]))]
        for edits in (0, 1, 2, 4, 7, 12):
            copy = list(base)
            for at in rng.sample(range(len(copy)), min(edits, len(copy))):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [Counter(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in texts]
    want = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == dict(enumerate(want)) and len(set(want)) < len(texts) - 25


def test_copies_in_a_group_of_a_third_of_all_texts_share_a_band(spark):
    rng = random.Random(5)
    groups, serial = [], 0
    for g in range(3):
        words = [f"g{g}w{i}" for i in range(454)]
        group = [words]
        for _ in range(700):
            copy = list(words)
            for at in range(rng.randrange(5, 40), 450, 45):
                copy[at], serial = f"new{serial}", serial + 1
            group.append(copy)
        groups.append([" ".join(w) for w in group])
    docs = spark.createDataFrame([(t,) for group in groups for t in group], "text string")
    weights = near_duplicates.shingle_weights(docs)

    def counted(text: str) -> Counter:
        words = text.split()
        return Counter(zip(*[words[i:] for i in range(5)], strict=False))

    pairs = found = 0
    for group in groups:
        keys, original = near_duplicates.band_keys(group, weights)[:, 1:], counted(group[0])
        for text, own in zip(group[1:], keys[1:], strict=True):
            other = counted(text)
            if (original & other).total() >= 0.8 * (original | other).total():
                pairs, found = pairs + 1, found + bool((own == keys[0]).any())
    assert pairs > 1000
    assert found >= 0.99 * pairs


def test_documents_without_an_id_are_kept_unless_copies(spark, tmp_path):
    # made-up rows: an exact copy without an id, a text of its own without an id, and missing texts
    rows = [(1, "one two three four five six"), (None, "one two three four five six"), (None, "words of its own, all new"), (None, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.one_of_each_class(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[2:]])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    classes = near_duplicates.near_duplicate_classes(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, classes)) == Counter([(1, 1, 2), (None, 1, 2), (None, None, 2), (None, None, 2), (2, 2, 1)])


def test_every_license_notice_gives_its_own_name_even_without_one_of_its_words():
    scanner, telling = licenses.LicenseScanner(licenses.TEMPLATES), {"lesser", "affero"}
    for name, text in licenses.TEMPLATES:
        words = ["before", *licenses.words_of(text), "after"]
        assert [f["license"] for f in scanner.scan(" ".join(words))] == [name]
        for k in range(1, len(words) - 1) if len(words) - 2 >= licenses.SHORT else ():
            if words[k] not in telling:
                edited = [*words[:k], *words[k + 1 :]]
                assert [f["license"] for f in scanner.scan(" ".join(edited))] == [name], (name, words[k])
    assert scanner.scan("SPDX-License-Identifier: unknown, not MIT") == []


def test_licenses_survive_edits_and_differ_by_name(spark):
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)
    mit = dict(licenses.TEMPLATES[:1])["MIT"].replace("free of charge", "gratis").replace("publish, ", "")
    found = scanner.scan(f"some code {mit} more words. {mit} Licensed under CC BY-SA 4.0. Licensed under the Foo License.")
    assert [f["license"] for f in found] == ["MIT", "MIT", "CC-BY-SA"]
    assert 0.8 < found[0]["coverage"] < 1 == found[2]["coverage"]
    assert scanner.scan("the rights of the software and the license") == []


def _page_texts(spark, pages: list[tuple]) -> dict:
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, page string")
    return {r["page_id"]: r["text"] for r in page_text.extracted_pages(table).collect()}


def test_site_templates_go_and_articles_stay(spark):
    menu = "<div><b>Home</b> News</div>"
    pages = [(i, f"http://h.example/{i}", f"{menu}<div><p>Own &amp; only text {i}<br>goes on</div><nav>x</nav>") for i in range(8)]
    article = "<article><h1>T&#233;</h1><p>shared words<div class='ad'>buy</div></article>"
    pages += [(10 + i, "http://h.example/a", menu + article + f"<p>{i}") for i in range(6)] + [(20, None, None), (21, None, "plain")]
    got = _page_texts(spark, pages)
    assert got[3] == "Own & only text 3 goes on"
    assert got[10] == "Té\nshared words"
    assert (got[20], got[21]) == ("", "plain")
    assert _page_texts(spark, []) == {}


def test_a_page_stored_often_is_no_template(spark):
    same = "<div><div><p>The only story of this site, stored under many addresses.</p></div></div>"
    got = _page_texts(spark, [(i, f"http://h.example/?from={i}", same) for i in range(9)])
    assert set(got.values()) == {"The only story of this site, stored under many addresses."}


def test_boxes_that_recur_inside_the_article_go_on_hosts_of_any_size(spark):
    box = "<div>Our newsletter brings the <b>best stories</b> to you</div>"
    own = lambda i: f"<main><h1>Title {i}</h1><p>Story number {i} tells what happened that day, at some length.</p>{box if i < 6 else ''}</main>"
    got = _page_texts(spark, [(i, f"https://h.example/{i}", own(i)) for i in range(200)])
    assert all(got[i] == f"Title {i}\nStory number {i} tells what happened that day, at some length." for i in range(200))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<body class="single no-sidebar"><article><p>All of it</p></article></body>', "All of it"),
        ('<div class="right-sidebar"><article><p>All of it</p></article></div>', "All of it"),
        ("<div><p>The real text is much longer than the card.</p></div><article>Card</article>", "The real text is much longer than the card.\nCard"),
        ('<article><p>Shared <span class="share">5</span> times</p></article>', "Shared 5 times"),
        ('<aside><article>Teaser</article></aside><div><p>The real text stands here.</p></div>', "The real text stands here."),
        ("<main><p>Text<div class='comments'><p>I disagree, and at much greater length</p></div></main>", "Text"),
    ],
)
def test_labels_and_lone_cards_do_not_hide_the_article(page, text):
    assert page_text.main_text(page) == text


def test_deeply_nested_pages_take_time_in_proportion():
    page = "<div>x" * 30_000 + "<article>y"
    assert page_text.main_text(page).startswith("x\nx") and len(page_text.page_subtrees(page)) == 30_001


def _odd_texts() -> list[str]:
    random.seed(11)
    signs = [*"aàbcdeIİΣσß'  \t\n\x0b\x1c\x85\xa0!?.,;0²९Ⅷ日本한🙂́​", "'s", "'ll", "'RE", "<|endoftext|>", "aaa", "the ", "ing"]
    return [t or "" for t in ODD] + ["".join(random.choices(signs, k=random.randint(0, 50))) for _ in range(1500)]


def test_encoding_equals_the_tokenizers_library_and_decodes_back():
    texts = _odd_texts()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    codec = bpe.BytePairCodec(read_tokenizer(bpe.VOCABULARY))
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [codec.decode(x) for x in ids] == texts


def test_round_trip_digests(spark, odd_dir):
    for r in bpe.bpe_round_trip(spark, odd_dir).collect():
        assert r["decoded_sha256"] == hashlib.sha256((ODD[r["doc_id"]] or "").encode()).hexdigest()


def test_token_counts_equal_the_tokenizers_library_in_pieces_too(monkeypatch):
    texts = _odd_texts()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    counts = token_counts.FragmentCounts(read_tokenizer(token_counts.VOCABULARY))
    assert [counts.text(t) for t in texts] == want
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 5)
    assert [counts.text(t) for t in texts] == want


def test_tasks_share_the_pieces_of_long_texts(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    texts = [*_odd_texts(), None, "word " * 300, "unbroken" * 60, "An end. " * 90 + "a", " " * 200]
    rows = [(i if i % 7 else None, text) for i, text in enumerate(texts)]
    rows += rows[-5:] + rows[-3:]  # repeated rows come back as often
    counted = token_counts.token_counts(spark.createDataFrame(rows, "doc_id bigint, text string"), piece_chars=7).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(str, map(tuple, counted))) == sorted(map(str, want))


def test_shards_are_even_and_keep_copies_together(spark):
    # one text makes up a third of all rows
    rows = [(i, 1 if i % 3 == 0 else 2 + i // 4) for i in range(4001)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id bigint, `group` bigint")).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    small = placed[placed["group"] > 1].groupby("group")["shard"].nunique()
    assert (small > 1).mean() < 0.1


def test_large_groups_that_fit_into_a_shard_stay_whole(spark):
    # of 20000 rows, a shard holds 1250: groups of 1000, 600, 400 and 200 rows, pairs, and one of 3000 that must be split
    sizes = [3000, 1000, 1000, 600, 400, 200, *[2] * 6900]
    groups = [g for g, size in enumerate(sizes) for _ in range(size)]
    docs = spark.createDataFrame(list(enumerate(groups)), "doc_id bigint, `group` bigint")
    placed = sharding.balanced_shards(docs).toPandas()
    assert len(placed) == 20000 and set(placed.groupby("shard").size()) == {1250}
    shards = placed.groupby("group")["shard"].nunique()
    assert list(shards[:6]) == [3, 1, 1, 1, 1, 1]
    assert (shards[6:] > 1).sum() <= 15  # one at each cut


def _best_by_brute_force(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, int]]:
    """(-score, id) of the ``k`` best rows for one query, among other rows of its length."""
    scores = [(-int(v @ rows[query]), i) for i, v in rows.items() if i != query and len(v) == len(rows[query])]
    return sorted(scores)[:k]


@pytest.mark.parametrize("wave_numbers", [exact_search.WAVE_NUMBERS, 20])
def test_search_matches_brute_force_with_ties_and_unusable_vectors(spark, wave_numbers):
    values = np.random.default_rng(2).integers(-3, 4, (300, 4)) / 64
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [(300, None), (301, [None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), rows[5]]
    rows += [(320, [1.0, 2.0]), (321, [3.0, -1.0]), (340, []), (360, [1.0, 1.0, 1.0])]  # other lengths, some alone in theirs
    vectors = exact_search.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = exact_search.top_k(vectors.filter("vec_id % 20 = 0"), vectors, 7, wave_numbers).collect()
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows if i < 300 or i > 303}
    for q in [i for i in whole if i % 20 == 0]:
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [(-r["score"], r["vec_id"]) for r in own] == _best_by_brute_force(whole, q, 7)


def test_lists_keep_the_best_rows_in_any_order_and_with_many_equal_ones():
    rng = np.random.default_rng(4)
    table = rng.integers(-40, 40, (20_000, 3))
    table[rng.random(20_000) < 0.4] = [39, 39, 39]  # two of five rows are one vector
    queries = table[:700]
    by_score = np.argsort(table @ [1, 1, 1], kind="stable")  # the best rows come last
    for ids in (rng.permutation(20_000), by_score, by_score[::-1]):
        lists = exact_search.BestLists(queries, 5)
        for part in np.array_split(ids, 3):
            lists.add(part, table[part])
        for q in (0, 1, 350, 699):
            scores = table @ queries[q]
            want = np.lexsort((np.arange(20_000), -scores))[:5]
            assert list(lists.ids[q]) == list(want) and list(lists.scores[q]) == list(scores[want])


def test_search_reads_tables_with_odd_rows_or_none(spark, tmp_path):
    rows = [(i, [float(i), 1.0], 0, 0) for i in range(40)] + [(20, None, 1, 1), (None, [1.0, 1.0], 1, 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score int, query_id int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    found = exact_search.nearest_vectors(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    best = {(r["query_id"], r["vec_id"]) for r in found.filter("rank = 1").collect()}
    assert best == {(0, 1), (20, 39)} and found.count() == 40
    assert exact_search.nearest_vectors(spark, f"{tmp_path}/none").count() == 0


@pytest.fixture(scope="module")
def insult_model(spark):
    """A model learned from made-up texts, half of which hold an invented list of insults, and the maker of such texts."""
    rng = random.Random(9)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 9))) for _ in range(400)]
    insults = ["blockhead", "dimwit", "numbskull"]

    def text(insult: str | None) -> str:
        words = rng.choices(plain, k=40)
        return " ".join([*words[:20], insult, *words[20:]] if insult else words)

    rows = [(i, text(rng.choice(insults) if i % 2 else None)) for i in range(750)]
    docs = spark.createDataFrame([*rows, (750, None), (None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(751)], "doc_id bigint, toxic int")
    return toxicity.fitted_model(docs, labels), text


def test_toxicity_finds_changed_insults_in_texts_it_has_not_seen(insult_model):
    model, text = insult_model
    clean = model.scores([text(None) for _ in range(200)])
    assert (clean < 0.5).mean() > 0.97
    for changed in ("blockhead", "b.l.o.c.k.h.e.a.d", "blockheads", "n*mbskull", "d1mw1t", "b l o c k h e a d", "a d i m w i t"):
        assert model.scores([text(changed)])[0] >= 0.5, changed
    for changed in ("blockxhead", "dimxwit!"):  # a letter inserted: not always beyond the boundary, but far from clean texts
        assert model.scores([text(changed)])[0] > np.quantile(clean, 0.9), changed


def test_single_letters_in_clean_texts_are_no_insults(insult_model):
    model, text = insult_model
    rows = ["a b c d e f g h i j k l m", "x y z", "i o u a e", "n = a + b - c", "p q r s t u v w x y z a b c d"]
    assert (model.scores([text(row) for row in rows]) < 0.5).all()


def test_long_labelled_texts_are_learned_from(spark):
    # made-up texts: the toxic ones hold the insult behind 30,000 characters
    rows = [(i, ("word " * 6000 if i % 2 else "word ") + ("blockhead" if i % 2 else "friend")) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.fitted_model(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, toxic int"))
    assert "blockhead" in model.landmarks
    scores = model.scores(["you blockhead", "you friend", ""])
    assert scores[0] >= 0.5 > scores[1:].max()
