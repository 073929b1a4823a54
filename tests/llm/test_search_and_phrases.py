"""Ranked search, phrase mining and host verdicts against plain versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from equity_trends.llm import collocations, host_verdicts, lexical_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = ["Alpha", "beta", "École", "Ö", "x1", "the", "new", "york", "STRASSE", "ſ"]


def _texts(seed: int, rows: int) -> list:
    rng = random.Random(seed)
    texts = [None, "", " ,.\n", "the " * 30_000, "new york new york! new\tyork", "new york new york! new\tyork"]
    for _ in range(rows):
        words = rng.choices(VOCABULARY, weights=range(10, 0, -1), k=rng.randint(1, 60))
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t", "-"]) for w in words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], "clash", i) for i, t in enumerate(_texts(1, 300))]
    rows += [(None, "the Alpha", "en", "clash", 0), (7, "Alpha x1", "en", "clash", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, n long").repartition(5)


def _terms(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _ranked(docs: list, items: list, k: int) -> list[tuple]:
    """The definition written out: every item against every document."""
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    documents, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
    found = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * documents // words
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


def _plain(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_ranked_search_matches_scoring_every_pair(spark, docs, monkeypatch):
    items = [(0, "The alpha ÉCOLE école"), (1, None), (2, "nowhere"), (3, "x1 " * 9), (3, "york"), (4, "ö, STRASSE ſ new")]
    asked = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, rank string")
    want = _plain(_ranked([(r.doc_id, r.text) for r in docs.collect()], items, 10))
    assert _plain(lexical_search.rank_documents(docs, asked).collect()) == want
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 8)
    assert len(list(lexical_search.item_blocks(asked.select("item_id", "text"), 8))) > 1
    blocks = list(lexical_search.item_blocks(asked.select("item_id", "text"), 8))
    monkeypatch.setattr(lexical_search, "item_blocks", lambda items: iter(blocks))
    assert _plain(lexical_search.rank_documents(docs, asked).collect()) == want


def test_tiles_stay_exact_with_very_large_weights(monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 3)
    rng = np.random.default_rng(2)
    repeats = [1, 10**6, 3, 10**7, 5]
    block = lexical_search.ItemBlock([1], {t: i for i, t in enumerate("abcde")}, [(0, i, c) for i, c in enumerate(repeats)])
    of_term = np.array([40_000, 39_999, 7, 123, 0])
    weights, terms = block.weights(of_term)
    assert weights.max() <= lexical_search.MOST_WEIGHT and len(terms) > 5
    ranker = lexical_search.Ranker(weights, terms, 10, 500, 3)
    counts = rng.integers(1, 50, 8)
    held = np.array([0, 1, 3, 4, 0, 1, 2, 4])
    got = ranker.scores(np.array([40, 60]), np.array([0, 4, 8]), held, counts)[0].tolist()
    m = [25 + 75 * 40 * 10 // 500, 25 + 75 * 60 * 10 // 500]
    impact = [10**9 * int(c) // (1000 * int(c) + 8 * m[i // 4]) for i, c in enumerate(counts)]
    parts = [repeats[t] * int(of_term[t]) * x for t, x in zip(held, impact)]
    assert got == [sum(parts[:4]), sum(parts[4:])]


def _mined(rows: list, least: int, reported: int) -> list[tuple]:
    """The definition written out, with every phrase of every text in one counter."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, count in counts.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in common.items():
            longer = [b for q, b in common.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if not any(100 * b >= 50 * a for b in longer):
                cuts = [(10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return result


@pytest.mark.parametrize("least,reported", [(10, 2000), (3, 7)])
def test_phrases_match_counting_everything(docs, least, reported):
    want = _mined([(r.lang, r.text) for r in docs.collect()], least, reported)
    got = collocations.find_collocations(docs, least=least, reported=reported).collect()
    assert _plain(got) == _plain(want) and want


def test_a_full_table_of_common_phrases_loses_none(docs, monkeypatch):
    want = _plain(collocations.find_collocations(docs).collect())
    monkeypatch.setattr(collocations, "FEWEST_BITS", 1 << 15)
    monkeypatch.setattr(collocations, "MOST_BITS", 1 << 15)
    monkeypatch.setattr(collocations, "TEXT_BYTES", 500)
    assert _plain(collocations.find_collocations(docs).collect()) == want


PAGES = [
    (1, "https://WWW.Example.org/en/12?x=1", None),
    (2, "http://a.example.org/en/2", '<a href="http://good.net/x">g</a>'),
    (3, "//no-scheme.org/", ""),
    (4, None, '<a href="https://bad.com/">'),
    (5, "x://bad.com/de/1#/fr/", "<p>"),
    (6, "http://friend-of-bad.net/y", "<A class='b' HREF=//BAD.com/z>z</A>"),
    (7, "http://good.net?q", None),
    (7, "http://good.net?q", None),
    (8, "http://b.com/fr/", None),
    (9, "http://notexample.org", None),
    (10, "http://lonely.net/de/", "<a href='/de/'>"),
]


def test_host_verdicts(spark):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, host string")
    rows = host_verdicts.judge_pages(pages).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(PAGES)
    assert found[1] == ("www.example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("a.example.org", "/en/2", "org/", "allow")
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5] == ("bad.com", "/de/1", "com/de/", "block")
    assert found[6] == ("friend-of-bad.net", "/y", None, "block")  # it links to a blocked host
    assert found[7] == ("good.net", "", None, "allow")  # an allowed host links to it
    assert found[8] == ("b.com", "/fr/", "com/fr/", "allow")
    assert found[9] == ("notexample.org", "", None, "allow")
    assert found[10][3] == "allow"


def test_ranks_match_a_dense_matrix(spark):
    rng = np.random.default_rng(5)
    size, damping = 7, host_verdicts.DAMPING
    links = sorted({(int(a), int(b)) for a, b in rng.integers(0, size, (20, 2)) if a != b})
    matrix = np.zeros((size, size))
    for a, b in links:
        matrix[b, a] = 1
    seeds = rng.random((size, 2)).round(2)
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in links], "source string, target string")
    given = spark.createDataFrame([(str(i), *map(float, s)) for i, s in enumerate(seeds)], "host string, trust double, distrust double")
    got = {int(r.host): (r.trust, r.distrust) for r in host_verdicts.spread(edges, given).collect()}
    for kind, moves in enumerate([matrix, matrix.T]):
        shares = moves / np.maximum(moves.sum(axis=0), 1)
        want = np.linalg.solve(np.eye(size) - damping * shares, (1 - damping) * seeds[:, kind])
        assert [got[i][kind] for i in range(size)] == pytest.approx(want, abs=2e-3)


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert collocations.find_collocations(docs.limit(0)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert host_verdicts.judge_pages(pages).count() == 0
