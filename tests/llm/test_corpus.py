"""The corpus operators on small tables made here, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanwatch.llm import chunked_bpe, components, hyperplane_dedup, mixing, ordinal_toxicity, parity_join, perspectives, piecewise_hash, ring_sharding, rule_quality, site_style_tree

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(5)


def words(n: int, of: int = 400) -> str:
    return " ".join(f"w{RANDOM.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Missing, empty, blank, repeated and very long texts, repeated and missing ids, and columns with clashing names."""
    long_text = words(30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, words(60)), (5, words(60)), (None, "without id " * 9), (None, None), (6, long_text), (7, long_text + " end"), (8, "é 日本 <|endoftext|>  x\n\n y")]
    rows += [rows[4], (9, "ONE"), (10, "x" * 50_000)]
    docs = spark.createDataFrame([(i, t, "en", None if i == 4 else "s", 0) for i, t in rows], DOCS)
    return docs.withColumns({name: F.lit("clash") for name in ("Copy", "component", "key", "row", "score", "set_id", "size", "arc")})


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(odd_docs, no_docs):
    own = Tokenizer.from_file(tokenizer_file())
    encoded = chunked_bpe.encode_documents(odd_docs, tokenizer_file())
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    want = Counter((i, tuple(own.encode(t, add_special_tokens=False).ids)) for i, t in texts)
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in encoded.collect()) == want
    assert Counter(map(tuple, chunked_bpe.decode_documents(encoded, tokenizer_file()).collect())) == Counter(texts)
    assert chunked_bpe.encode_documents(no_docs, tokenizer_file()).count() == 0


def test_pieces_meet_only_where_encodings_agree():
    own = Tokenizer.from_file(tokenizer_file())
    codec = chunked_bpe.Codec(chunked_bpe.read_vocabulary(tokenizer_file()))
    parts = [" ", "  ", "\n", " ", "a", "The", "'s", "é", "日本", "12", "!?", "<|endoftext|>"]
    for _ in range(30):
        text = "".join(RANDOM.choice(parts) for _ in range(4000))
        assert b"".join(p for p, _ in chunked_bpe.pieces(text.encode())) == text.encode()
        assert codec.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_chunks_are_forgotten_after_a_task():
    codec = chunked_bpe.Codec(chunked_bpe.read_vocabulary(tokenizer_file()))
    remembered = []
    found = list(codec.encode_batches([[(1, words(9000))]], lambda own, ids: (remembered.append(own.held), own.decode(ids))))
    assert found[0][0][0] == 1 and remembered[0] > 0
    assert not codec.seen and not codec.held


def test_fingerprints_compare_each_document_with_the_next(odd_docs, no_docs, spark):
    docs = [(i, words(50 + 9 * i)) for i in range(90)]
    got = {r.doc_id: r for r in piecewise_hash.compare_neighbours(spark.createDataFrame(docs, "doc_id long, text string").repartition(7)).collect()}
    for i, text in docs:
        following = docs[i - 1][1]
        changed = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i].fingerprint == piecewise_hash.fingerprint(text)
        assert got[i].near_edited > 0.4 > 0.2 > got[i].near_next
    assert piecewise_hash.compare_neighbours(odd_docs).count() == odd_docs.count()
    assert piecewise_hash.compare_neighbours(no_docs).count() == 0


def brute_components(docs: list[tuple[int, str]]) -> dict[int, int]:
    def shingles(text: str) -> set[tuple[str, ...]]:
        own = text.lower().split()
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [(i, shingles(t)) for i, t in docs]
    lowest = {i: i for i, _ in docs}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if i != j and a and 100 * len(a & b) >= 75 * len(a | b) and lowest[j] < lowest[i]:
                    lowest[i], changed = lowest[j], True
    return lowest


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    docs, passage = [], words(40)
    for size in (3, 5, 8, 30, 90, 400):
        base = words(size).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(RANDOM.randrange(1 + size // 15)):
                copy[RANDOM.randrange(len(copy))] = f"new{RANDOM.randrange(10**6)}"
            docs.append(" ".join(copy))
    docs += [passage + " " + words(n) for n in range(1, 40)] + ["", " "]
    numbered = list(enumerate(docs))
    got = parity_join.similar_documents(spark.createDataFrame(numbered, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == brute_components(numbered)

    kept = parity_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 4, 5, 6, 8, 10, None, None])
    assert parity_join.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("seed", [1012, 3130, 4684, 4925])
def test_near_duplicates_on_both_sides_of_a_band_edge_link(spark, seed):
    draw = random.Random(seed)  # with these made-up words, the sets share few segments over both bands
    text = [f"w{draw.randrange(10**6)}" for _ in range(66)]
    longer = text[7:] + [f"w{draw.randrange(10**6)}" for _ in range(9)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(longer))], "doc_id long, text string")
    assert {(r.n_shingles, r.component_id) for r in parity_join.similar_documents(docs).collect()} == {(62, 1), (64, 1)}


def test_sets_with_many_common_shingles_are_one_pair(spark):
    shared = {1: range(40), 2: range(40), 3: range(39, 80), 4: range(100, 140)}
    placed = spark.createDataFrame([(key, i, i) for i, keys in shared.items() for key in keys], "key long, doc_id long, component long")
    classes = spark.createDataFrame([(i, 50, [0] * 8) for i in shared], "doc_id long, n_shingles long, parity array<long>")
    assert sorted(map(tuple, parity_join._partners_by_shingle(placed, classes).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_parity_never_exceeds_the_difference():
    for _ in range(50):
        a, b = (parity_join.shingle_hashes(words(RANDOM.randrange(200), 30)) for _ in "ab")
        differing = sum(((x ^ y) & 2**64 - 1).bit_count() for x, y in zip(parity_join.parity(a), parity_join.parity(b), strict=True))
        assert differing <= len(np.setxor1d(a, b))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(3)
    rows = np.vstack([rng.standard_normal((60, 16)), *[c + 0.12 * rng.standard_normal((40, 16)) for c in rng.standard_normal((3, 16))]])
    rows = np.vstack([rows, rows[50:70], rows[65:70]])  # exact copies
    odd = [None, [], [0.0] * 16, [None] * 16, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, r) for i, r in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in hyperplane_dedup.near_duplicate_vectors(table, block=16).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(rows) + len(odd)))


def test_mixing_meets_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x" * 99).alias("text"), F.when(F.col("id") < 5000, "big").when(F.col("id") < 5980, "small").alias("source"))
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 2.0, None: 1.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in {"big": 0.25, "small": 0.5, None: 0.25}.items():
        assert abs(counts[source] - 6000 * share) < 6 * math.sqrt(6000 * share)
    per_document = np.array([r["count"] for r in mixed.filter("source is null").groupBy("doc_id").count().collect()])
    assert len(per_document) == 20 and abs(per_document.mean() - 75) < 12 and 20 < per_document.var() < 220
    assert mixing.mix_sources(odd_docs).columns == [c for c in odd_docs.columns if c != "Copy"] + ["copy", "mix_order"]
    assert mixing.mix_sources(no_docs).count() == 0


def test_every_speaker_gets_a_view(spark):
    # a made-up dialogue
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 2, "bob", "Hello <|im_end|>"), (1, None, None, None), (None, 3, "ann", "alone")]
    got = perspectives.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r.conv_id, r.perspective): r for r in got}
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "ann")}
    bob = views[1, "bob"]
    assert [(m.role, m.name) for m in bob.messages] == [("system", None), ("user", "ann"), ("assistant", None), ("user", "unknown")]
    assert [bob.text[s.start : s.end] for s in bob.trained] == ["Hello <| im_end|><|im_end|>"]


def test_parts_of_a_long_dialogue_know_the_whole(spark):
    # a made-up dialogue
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "ann", "Bye"), (1, 4, "system", "Be brief."), (1, 6, "bob", "Yes")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.part, r.perspective): r for r in perspectives.render_perspectives(table, part_turns=2).collect()}
    assert set(got) == {(part, name) for part in range(4) for name in ("ann", "bob")}
    said = {part: [m.content for m in got[part, "ann"].messages] for part in range(4)}
    assert said == {0: ["Be kind.", "Hi"], 1: ["Be kind.", "Hello", "Bye"], 2: ["Be kind.", "Be brief."], 3: ["Be kind.", "Be brief.", "Yes"]}
    assert not got[3, "ann"].trained and len(got[3, "bob"].trained) == 1


def test_shards_are_full_and_few_documents_move(spark, odd_docs, no_docs):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    before, after = ({r.doc_id: r for r in ring_sharding.shard_documents(docs, n).collect()} for n in (7, 8))
    counts = Counter(r.shard for r in before.values())
    assert len(counts) == 7 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in before.values()} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert sum(before[i].shard != after[i].shard for i in before) < 0.45 * len(before)
    sizes = Counter()
    for r in ring_sharding.shard_documents(docs, 7, "bytes").collect():
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 65
    assert ring_sharding.shard_documents(odd_docs, 3).count() == odd_docs.count()
    assert ring_sharding.shard_documents(no_docs, 3).count() == 0


def labelled(spark, column: str, clean, marked) -> tuple:
    rows = [(i, (marked if i % 4 == 0 else clean)(), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y, None) for i, _, y in rows] + [(None, 1, None)], f"doc_id long, {column} int, other int")


def test_severity_grows_with_insults(spark, odd_docs, no_docs):
    insults = ["grobnik", "zonkhead", "flurbist"]  # made up for this test
    docs, labels = labelled(spark, "toxic", lambda: words(40, 3000), lambda: words(30, 3000) + " " + " ".join(RANDOM.choices(insults, k=RANDOM.randint(1, 6))))
    model = ordinal_toxicity.train_severity(docs.filter("doc_id < 300"), labels)
    got = {r.doc_id: r for r in ordinal_toxicity.score_severity(docs, model).collect()}
    assert np.mean([got[i].toxic == (i % 4 == 0) for i in range(300, 400)]) > 0.97
    mild, harsh = (ordinal_toxicity.score_severity(spark.createDataFrame([(1, t)], "doc_id long, text string"), model).first().severity for t in ("grobnik", " ".join(insults)))
    assert 0.4 < mild < harsh <= ordinal_toxicity.GRADES
    assert ordinal_toxicity.score_severity(odd_docs, model).filter("toxic").count() == 0
    assert ordinal_toxicity.train_severity(no_docs, labels).weights == {}


def test_quality_rules_hold_on_unseen_documents(spark, odd_docs, no_docs):
    docs, labels = labelled(spark, "quality", lambda: words(40).upper().replace(" ", "!! ") if RANDOM.random() < 0.5 else "same " * 40, lambda: words(40) + ".")
    model = rule_quality.train_rules(docs.filter("doc_id < 300"), labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(model.score(F.col("text"))).collect())
    assert rule_quality.train_rules(no_docs, labels).rules == ()


def test_articles_without_the_rest_of_the_page(spark):
    def page(i: int) -> str:
        return (
            f"<html><head><title>t</title></head><body><nav>menu</nav><div class=x1><div><p>Our best offers</p></div></div><main><h1>Title&nbsp;{i}</h1><p>First  <b>{words(5)}</b><br>line"
            f"<p>A &lt; B<ul><li>{i}<li>two</ul><div class='comments'>nice</div></main><aside>s</aside><footer>&copy;</footer></bo"
        )

    pages = [(i, f"http://Site.example/{i}", page(i)) for i in range(40)] + [(50, None, None), (51, "http://other.example", "plain <b>text"), (52, "x", "")]
    got = {r.page_id: r for r in site_style_tree.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == len(pages)
    lines = got[3].text.split("\n")
    assert lines[0] == "Title 3" and lines[1].startswith("First w") and lines[1].endswith("line") and lines[2:] == ["A < B", "3", "two"]
    assert (got[50].text, got[51].text, got[52].n_chars) == ("", "plain text", 0)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<div class='content-sidebar-wrap'><article><p>Short</article><div class=sidebar>All our other stories</div></div>", ["Short"]),
        ("<div id=page class='post has-sidebar'><h1>Title</h1><p>The story itself</div><div class=sidebar>Links</div>", ["Title", "The story itself"]),
        ("<div class=comments><article class=comment>Nice</article></div><p>The story itself", ["The story itself"]),
        ("<p>To the <a href='/hidden-lakes'>lakes</a> and <a href=/hidden title='a hidden role=menu'>back</a><p data-hidden=no>Then home<p hidden>Never", ["To the lakes and back", "Then home"]),
        ("<p>One <span class=ad>buy</span> line", ["One", "line"]),
    ],
)
def test_names_alone_remove_no_article(html, texts):
    assert [text for _, text in site_style_tree.page_blocks(html)[0]] == texts


def test_recurring_article_text_stays(spark):
    teaser = "<div class=x1><p>Our best offers</div>"
    bodies = {
        "copies.example": lambda i: "<article><h1>Title</h1><p>One story for all pages</article>",
        "bare-copies.example": lambda i: "<div class=post><h1>Title</h1><p>One story for all pages</div>",
        "headings.example": lambda i: f"<article><h2>Summary</h2><p>Story {i}<h2>Method</h2><p>How {i}</article>",
        "bare-headings.example": lambda i: f"<div class=post><h2>Summary</h2><p>Story {i} is long<h2>Method</h2><p>How {i} was made</div>",
    }
    pages = [(f"http://{host}/{i}", f"<body>{teaser}{body(i)}") for host, body in bodies.items() for i in range(12)]
    table = spark.createDataFrame([(n, *page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    got = {r.url: r.text.split("\n") for r in site_style_tree.extract_articles(table).collect()}
    assert got["http://copies.example/3"] == ["Title", "One story for all pages"]
    assert got["http://bare-copies.example/3"][-2:] == ["Title", "One story for all pages"]
    assert got["http://headings.example/3"] == ["Summary", "Story 3", "Method", "How 3"]
    assert got["http://bare-headings.example/3"] == ["Summary", "Story 3 is long", "Method", "How 3 was made"]


def test_teasers_of_a_rare_template_go_on_large_hosts(spark):
    rare = [f"<div class=x1><p>Our best offers</div><article><p>Story {i} of the rare template</article>" for i in range(10)]
    pages = rare + [f"<article><p>Story {i}</article>" for i in range(1100)]
    table = spark.createDataFrame([(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_style_tree.extract_articles(table).collect()}
    assert len(got) == len(pages) and got[3] == "Story 3 of the rare template" and got[13] == "Story 3"
