"""Collocations, suffix-tree scores and tokenizer alignment against brute force on small tables made here."""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanwatch.llm import chunked_bpe, collocations, ngrams, suffix_tree_lm, tokenizer_alignment

DOCS = "doc_id long, text string, lang string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n: int, seed: int) -> list[tuple[int, str | None, str | None]]:
    """Random words with recurring phrases, odd spacing and punctuation, then missing, blank and very long texts."""
    draw = random.Random(seed)
    phrases = ["new York City", "in spite of the", "ça va bien", "x y", "a\tb  c", "the the the the"]
    rows: list[tuple[int, str | None, str | None]] = []
    for i in range(n):
        parts = [draw.choice(phrases) if draw.random() < 0.3 else f"w{int(draw.expovariate(0.2))}" for _ in range(draw.randrange(60))]
        text = "".join(p + draw.choice([" ", " ", " ", "  ", ", ", "\n", ". "]) for p in parts)
        rows.append((i, text, draw.choice(["en", "en", "fr", None])))
    rows += [(n, None, "en"), (n + 1, "", None), (n + 2, " \t\n", "fr"), (n + 3, "in spite of " * 5000, "en"), (n + 4, "q" * 70_000, "en"), (n + 5, "The\x00end ÀÉ 日本", "en")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_texts(400, 7)


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The made-up texts over several partitions, with columns whose names clash with those of the jobs."""
    return spark.createDataFrame(rows, DOCS).repartition(5).withColumns({name: F.lit("clash") for name in ("N", "id", "prefix", "rank", "row", "word_group", "copies", "held_out", "score")})


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def brute_collocations(rows: list[tuple], longest: int, frequent: int, reported: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            own = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, min(i + longest, len(own)) + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= frequent}
        inner = {q[i:j] for q, b in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and b >= phrases[q[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(out)


@pytest.mark.parametrize("reported", [2000, 7])
def test_collocations_equal_brute_force(rows, docs, reported):
    got = collocations.find_collocations(docs, frequent=5, reported=reported)
    want = brute_collocations(rows, 5, 5, reported)
    assert len(want) > 12 and sorted(map(tuple, got.collect())) == want


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000
    made = spark.createDataFrame([(big, 7 * big, [big + 1, big], [big + 3, big])], "n long, total long, lefts array<long>, rights array<long>")
    cut = made.select(F.expr(collocations.WEAKEST_CUT).alias("cut")).first().cut
    assert cut.score == 1000 * big * 7 * big // ((big + 1) * (big + 3))


def test_ngram_ids_depend_on_words_and_group_alone():
    words = collocations.SPLITTER.words
    made = [b"xx One two", b"one TWO", b"", b"one, two"]
    found = words(np.frombuffer(b"".join(made), np.uint8), np.cumsum([0, *map(len, made)]))
    assert found.text_of.tolist() == [0, 0, 0, 1, 1, 3, 3] and found.hashes[1] == found.hashes[3] == found.hashes[5]
    (_, prefix, suffix), (at, *pair) = found.ngrams(np.array([1, 1, 1, 2], np.uint64), 2)
    ids = ngrams.joined_ids(prefix, suffix)
    assert ids[1] == ids[3] != ids[5]
    assert at.tolist() == [0, 1, 3] and len(set(ngrams.joined_ids(*pair)[1:].tolist())) == 1


def test_id_filter_misses_nothing(spark):
    ids = np.random.default_rng(1).integers(-(2**63), 2**63, 3000)
    known = ngrams.IdFilter.of(spark.createDataFrame([(int(i),) for i in ids[:1000]], "id long"))
    held = known.may_hold(ids.view(np.uint64))
    assert held[:1000].all() and held[1000:].mean() < 0.01


def words_and_end(text: str | None) -> list[str | None]:
    return [*re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER)), None]


def test_base_scores_equal_word_frequencies(rows, docs):
    counts = Counter(token for i, text, _ in rows if zlib.crc32(str(i).encode()) % 5 != 1 for token in words_and_end(text))
    total = sum(counts.values())
    got = {r.doc_id: r for r in suffix_tree_lm.score_held_out(docs).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        own = words_and_end(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 1) and row.base_score == pytest.approx(base, rel=1e-9)


def test_tree_predicts_unseen_texts_better_than_frequencies(docs):
    unseen = suffix_tree_lm.score_held_out(docs).filter("held_out").agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert unseen[0] > unseen[1] + 0.1


class PlainTree:
    """The suffix tree by its definition, on dictionaries."""

    def __init__(self, texts: list[str]):
        docs = [words_and_end(t) for t in texts]
        self.words = Counter(w for d in docs for w in d)
        self.after = defaultdict(Counter)
        for d in docs:
            for i, w in enumerate(d):
                for k in range(1, min(i, suffix_tree_lm.DEPTH) + 1):
                    self.after[tuple(d[i - k : i])][w] += 1
        self.states = set()
        for context in sorted(self.after, key=len):
            counts = self.after[context]
            if counts.total() >= suffix_tree_lm.OCCURRENCES:
                total, known = counts.total(), {w: n for w, n in counts.items() if n >= suffix_tree_lm.AGAIN}
                suffix = {w: self.log_p(context[1:], w) for w in known}
                divergence = sum(n * (math.log(n / total) - suffix[w]) for w, n in known.items())
                if others := total - sum(known.values()):
                    divergence += others * math.log(others / total / (1 - sum(map(math.exp, suffix.values()))))
                if known and divergence >= suffix_tree_lm.PRICE * (1 + len(known)):
                    self.states.add(context)

    def log_p(self, context: tuple, word: str | None) -> float:
        """The word's log-probability in the longest state that the context ends in."""
        while context and context not in self.states:
            context = context[1:]
        if not context:
            return math.log((self.words[word] + 0.5) / (self.words.total() + 0.5 * (len(self.words) + 1)))
        counts = self.after[context]
        kept = {w: (n - suffix_tree_lm.DISCOUNT) / counts.total() for w, n in counts.items() if n >= suffix_tree_lm.AGAIN}
        return math.log(kept.get(word, 0) + (1 - sum(kept.values())) * math.exp(self.log_p(context[1:], word)))


@pytest.mark.parametrize("short_list", [0, 20, 1000])
def test_tree_scores_equal_their_definition(spark, short_list):
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["a b", "b a c", "c", "d a b", "e e f"]) for _ in range(draw.randrange(14))) for _ in range(80)]
    plain = PlainTree(texts)
    assert {len(s) for s in plain.states} >= {1, 2}
    for context in [("a",), ("d", "a"), ("new", "a", "b")]:  # next words and one unknown word share all probability
        assert sum(math.exp(plain.log_p(context, w)) for w in [*plain.words, "unseen"]) == pytest.approx(1)
    tree = suffix_tree_lm.grow_tree(spark.createDataFrame([(t, 0) for t in texts], "text string, word_group long"))
    scored = [*texts[:20], "d a b unseen a b", "", "unseen"]
    got = suffix_tree_lm.score_texts(spark.createDataFrame(list(enumerate(scored)), "doc_id long, text string"), tree, short_list=short_list)
    for r in got.collect():
        own = words_and_end(scored[r.doc_id])
        want = sum(plain.log_p(tuple(own[max(0, i - suffix_tree_lm.DEPTH) : i]), w) for i, w in enumerate(own))
        assert r.score == pytest.approx(want / math.log(10))


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_equals_brute_force(spark, rows, docs, no_docs):
    files = tokenizer_files()
    one, other = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    ranks, _ = pickle.loads(chunked_bpe.read_vocabulary(files[0]))
    spelled = {i: token for token, i in ranks.items()}
    extra = [(1000, "hello <|endoftext|> <s> </s> <0x41>", None), (1001, "under▁score", None), (1002, "  two  spaces\r\n", None), (1003, "naïve 🙂 日本語", None), (1004, "naïve 🙂 日本語", None)]
    table = docs.unionByName(spark.createDataFrame(extra, DOCS), allowMissingColumns=True)
    groups, links = {}, Counter()
    for i, text, _ in rows + extra:
        spaced = (" " + (text or "")).encode()
        a = one.encode(spaced.decode(), add_special_tokens=False).ids
        b = other.encode(text or "", num_threads=1)
        a_tokens = [spelled[t] for t in a]
        b_tokens = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(other.id_to_piece, b)]
        groups[i], done_a, done_b = [], 0, 0
        if text and b"".join(a_tokens) == b"".join(b_tokens) == spaced:
            a_ends, b_ends = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_tokens, b_tokens))
            for end in sorted(set(a_ends) & set(b_ends)):
                at_a, at_b = a_ends.index(end, done_a) + 1, b_ends.index(end, done_b) + 1
                groups[i].append((a[done_a:at_a], b[done_b:at_b]))
                links[a[at_a - 1], b[at_b - 1]] += 1
                done_a, done_b = at_a, at_b
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    got = {r.doc_id: tuple(r)[1:] for r in tokenizer_alignment.align_tokenizers(table, *files).collect()}
    for i, own in groups.items():
        ended = [(a[-1], b[-1]) for a, b in own]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        sizes = sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own)
        counts = sum(links[e] == best[e[1]] for e in ended), sum(links[e] for e in ended)
        assert got.pop(i) == (*sizes, *counts, hashlib.sha256(written.encode()).hexdigest() if own else "")
    assert not got and not groups[1001] and groups[1000]
    assert tokenizer_alignment.align_tokenizers(no_docs, *files).count() == 0


def test_empty_tables_give_no_rows(no_docs):
    assert collocations.find_collocations(no_docs).count() == 0
    assert suffix_tree_lm.score_held_out(no_docs).count() == 0
