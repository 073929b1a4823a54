"""Near duplicates of texts and vectors against all pairs, on rows made here."""

import random
from collections import Counter

import numpy as np
import pytest

from equity_trends.llm import near_duplicates, vector_duplicates
from equity_trends.llm.components import components


def reachable(ids, links):
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200)]
    found = {r.vertex: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = reachable({x for link in links for x in link}, links)
    assert found == {v: low for v, low in want.items() if v != low}


def test_texts_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = []
    for _ in range(12):  # made-up originals, each with copies in which ever more words are changed
        original = rng.choices(words, k=rng.randint(40, 160))
        for changes in range(8):
            copy = list(original)
            for place in rng.sample(range(len(copy)), min(changes, len(copy))):
                copy[place] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + ["short one", "short one", "Short  ONE", "other", "", "", None, None]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, words string"))

    def bag(text):
        w = (text or "").lower().split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    bags = [bag(t) for t in texts]
    alike = lambda a, b: sum((a & b).values()) >= 0.8 * sum((a | b).values()) > 0
    links = [(i, j) for i in range(len(bags)) for j in range(i) if alike(bags[i], bags[j])]
    want = reachable(range(len(texts)), links)
    got = found.toPandas().set_index("doc_id")
    assert got["component_id"].to_dict() == want
    assert got["kept"].to_dict() == {i: low == i for i, low in want.items()}


def test_no_texts(spark):
    assert near_duplicates.find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over links."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1))
        if (low == label).all():
            return label
        label = low


@pytest.mark.parametrize("width", [32, 768])
def test_vector_links_match_all_pairs(spark, width):
    # Random directions, each with neighbours at every cosine about 0.9.
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(150, width))
    steps = rng.normal(size=(150, 6, width)) * np.linspace(0.1, 0.6, 6)[None, :, None]
    vectors = np.concatenate([centres, (centres[:, None] + steps).reshape(-1, width)]).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * width, [float("inf")] * width, [], [None] * width, [1.0, 2.0]]
    rows += [(5000 + i, v, "clash") for i, v in enumerate(odd)]
    found = vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, own string"))
    got = found.toPandas().set_index("vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    counts = got["n_links"].reindex(range(len(vectors))).to_numpy()
    assert (counts <= linked.sum(axis=1)).all()
    assert counts.sum() >= 0.99 * linked.sum()  # the index may miss a pair just above 0.9
    right = counts == linked.sum(axis=1)
    same = got["component_id"].reindex(range(len(vectors))).to_numpy() == _smallest_reached(linked)
    assert same[right].mean() >= 0.99
    assert (got.loc[5000:, "n_links"] == 0).all() and got.loc[5000:, "kept"].all() and len(got) == len(rows)


def test_no_vectors(spark):
    assert vector_duplicates.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
