"""Mixing, sharding, packing and exact search against brute force and round trips on small rows."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from equity_trends.llm import mixing, packing, sharding, vector_search
from equity_trends.llm import tokens as token_ids
from equity_trends.llm.tokens import PieceEncoder

# Made-up texts: nulls, blanks, repeats, one very long text and odd white space.
TEXTS = ["a b c", None, "", "  two  blanks\n\n here ", "x", "x", "x", "une école. Fin!\n", "word " * 6000, "a   b  c "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], [None, "b", "a", "a"][i % 4], "extra") for i in range(60)]
    return spark.createDataFrame(rows + [(None, "no id", "b", "extra")], "doc_id long, text string, source string, size string")


def test_subset_sum_reaches_the_best_total():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = np.unique(rng.integers(1, 30, 4))
        counts = rng.integers(0, 4, len(lengths))
        budget = int(rng.integers(1, 80))
        reach = {0}
        for length, count in zip(lengths, counts):
            reach = {r + int(length) * k for r in reach for k in range(count + 1)}
        taken = mixing.subset_sum(lengths, counts, budget)
        assert (taken <= counts).all()
        assert (taken * lengths).sum() == max(r for r in reach if r <= budget)


def test_mix_meets_targets_and_repeats(docs):
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == 61
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    assert mixed.loc[mixed["doc_id"] == 1, "size"].item() == 0
    by_source = mixed.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert by_source["target"].sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 6000).all()  # a length may not divide the rest
    again = mixing.mix_sources(docs).toPandas()
    key = ["doc_id", "taken"]
    assert sorted(map(str, mixed[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))


def test_targets_reshare_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 20  # stopped at twice its size; b and the null source share the rest 1 to 2
    assert found["b"] == pytest.approx((3015 - 20) / 3)
    assert found[None] == pytest.approx((3015 - 20) * 2 / 3)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert mixing.mix_sources(none).count() == 0
    assert sharding.shard_documents(none).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 7)) for i in range(4000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    assert sorted(placed["doc_id"]) == list(range(4000))
    size = placed.groupby("shard")["size"].sum()
    assert len(size) == 5 and size.max() - size.min() <= 0.03 * size.mean()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_many_empty_texts_are_numbered_in_parts(spark):
    rows = [(i, None if i % 3 else f"text {i}") for i in range(3000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, part_rows=100).toPandas()
    assert sorted(placed["doc_id"]) == list(range(3000))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])


def test_shards_take_nulls_and_few_rows(docs):
    placed = sharding.shard_documents(docs).toPandas()
    assert len(placed) == 61
    assert (placed.loc[placed["doc_id"] == 1, ["size", "text_crc32"]] == [1, 0]).all(axis=None)


def test_written_shards_hold_every_text(docs, scratch):
    sharding.write_shards(docs, f"{scratch}/shards", 4)
    back = docs.sparkSession.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))


def test_packing_is_an_exact_round_trip(docs):
    path = packing.default_tokenizer()
    pieces = packing.pack_documents(docs.where("doc_id IS NOT NULL").coalesce(2), path, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        text = TEXTS[doc_id % len(TEXTS)] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]
        assert [i for part in own["ids"] for i in part] == ids
        assert (own["doc_tokens"] == len(ids)).all()
    for row in pieces.itertuples():
        assert row.ids_crc32 == zlib.crc32(np.asarray(row.ids, dtype="<u4").tobytes())
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert (sequences["length"].sum() <= 2048).all()
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() for _, g in sequences)


def test_cuts_cost_as_little_as_any():
    rng = np.random.default_rng(5)
    for _ in range(30):
        positions = np.concatenate([[0], np.cumsum(rng.integers(1, 5, 12))])
        penalties = rng.integers(0, 6, 13)
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 8 - (positions[j] - positions[i]) + penalties[j] for i in range(j) if positions[j] - positions[i] <= 8)
        cuts = packing.choose_cuts(positions, penalties, 8)
        cost = sum(8 - (positions[b] - positions[a]) + penalties[b] for a, b in zip(cuts, cuts[1:]))
        assert cost == best[-1]


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (300, 6)) / 4
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [float("nan")] * 6), (1100, [None] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").where(vector_search.is_complete())
    whole = table.select("vec_id", vector_search.whole_terms().alias("terms"))
    found = vector_search.top_k_products(whole.where("vec_id % 50 = 0"), whole).toPandas()
    terms = np.floor(vectors * 1024).astype(int)
    assert sorted(found["query_id"].unique()) == [0, 50, 100, 150, 200, 250]
    for query, best in found.sort_values("rank").groupby("query_id"):
        scores = terms @ terms[query]
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        assert best["vec_id"].tolist() == want
        assert best["score"].tolist() == scores[want].tolist()


def test_encoding_takes_little_memory_beside_the_ids():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        tokens = PieceEncoder(file.read())
    texts = pa.array([" ".join(f"w{i % 50}x{k % 40}" for k in range(2_000)) for i in range(1_000)])
    tracemalloc.start()
    try:
        ids, counts = tokens.encode(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(counts) == len(texts) and counts.sum() == len(ids)
    assert most < 3 * ids.nbytes


def test_encoding_in_parts_with_few_kept_words_gives_the_same_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "PART_BYTES", 300)
    monkeypatch.setattr(token_ids, "KEPT_WORDS", 20)
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        tokens = PieceEncoder(file.read())
    texts = [" ".join(f"word{(i * k) % 37}" for k in range(i % 30)) + "\n" * (i % 3) for i in range(120)] + [None, "", "a  b"]
    ids, counts = tokens.encode(pa.array(texts))
    want = [f.ids for f in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_words_are_encoded_once_for_all_marks_that_close_them(monkeypatch):
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        tokens = PieceEncoder(file.read())
    joined, encode_joined = [], tokens._encode_joined
    monkeypatch.setattr(tokens, "_encode_joined", lambda words: joined.extend(words.to_pylist()) or encode_joined(words))
    marks = ["", ",", ".", "!!", ").", "'", "***"]
    words = [f"{word}{mark}" for word in ("école", "thing", "don't", "x86") for mark in marks]
    odd = ["»,", "…!", "a».", "...", "--", "<|endoftext|>", "x<|endoftext|>,", "end.\nNext,", "\u0301.", "語。", "語,"]
    texts = ["Start " + " ".join(words), "Then, " + " ".join(odd) + " thing;"]
    ids, counts = tokens.encode(pa.array(texts))
    want = [f.ids for f in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]
    assert len(joined) == len(set(joined))
    assert not {f"{word}{mark}" for word in ("école", "thing", "don't", "x86") for mark in marks[1:]} & set(joined)
