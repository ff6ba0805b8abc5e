"""Operators that compare documents or rows with each other, and the trained scores."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

import corpus_pipeline
from tickwise.llm import neighbours, quality, repeats, shards, simhash, toxicity


@pytest.mark.parametrize("count", [0, 1, 2, 5, 100])
def test_shards_are_even_and_gapless(spark, count):
    rows = shards.assign_shards(spark.range(count).selectExpr("id key", "'x' shard"), ["key"], 4).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(4)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert sum(map(len, sizes)) == count and max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_repeated_rows_are_sharded_once_each(spark):
    rows = shards.assign_shards(spark.createDataFrame([(1,), (1,), (None,), (None,)], "key int"), ["key"], 3)
    assert len({(r.shard, r.slot) for r in rows.collect()}) == 4


@pytest.mark.parametrize("group", [50, 20_000])
def test_near_codes_connect_all_links(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "LARGEST_GROUP", group)
    rng = np.random.default_rng(0)
    centres = rng.integers(-2**63, 2**63 - 1, 10)
    flips = np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 62, (10, 150, 3)), axis=2)
    codes = np.unique(centres[:, None] ^ flips)
    first, second = np.nonzero(np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= 4)
    want = np.arange(len(codes))
    simhash.join_sets(want, first, second)
    links = simhash.near_codes(spark.createDataFrame([(int(c),) for c in codes], "code long"))
    roots = dict(map(tuple, simhash.connected_components(links).collect()))
    assert [roots.get(c, c) for c in codes.tolist()] == codes[want].tolist()


def test_near_duplicates_of_odd_texts(spark):
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words).upper(), None, "", " \n", " ".join(words[::-1]), "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_near_copy_stays_whatever_the_ids(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in ("red", "green", "blue")]
    rows = [(None, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2])]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(path), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[2], None), (texts[1], 1), (texts[0], None)]


def plain_repeats(rows):
    seen, kept = set(), {}
    for name, text in sorted(rows):
        data = (text or "").encode()
        goes = np.zeros(len(data), bool)
        for at in range(len(data) - repeats.LENGTH + 1):
            part = data[at:at + repeats.LENGTH]
            goes[at:at + repeats.LENGTH] |= part in seen
            seen.add(part)
        kept[name] = bytes(np.frombuffer(data, np.uint8)[~goes])
    return kept


@pytest.mark.parametrize("piece", [500, 1_000_000])
def test_repeats_match_a_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(0)
    parts = ["".join(rng.choice("ab é") for _ in range(300)) for _ in range(5)] + ["x" * 250, "ab" * 120]
    rows = [(i, "".join(rng.choice(parts)[rng.choice([0, 0, 40]):] for _ in range(rng.randrange(5))))
            for i in range(60)] + [(70, None), (71, ""), (72, "a" * 99), (73, "a" * 101)]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: bytes(r.kept) for r in cut} == plain_repeats(rows)
    assert all(len((r.text or "").encode()) - len(r.kept) == r.n_removed for r in cut)


def test_rows_with_the_same_id_keep_one_copy_of_a_passage(spark):
    rng = random.Random(5)
    one, two = ("".join(rng.choices("abcdef ", k=400)) for _ in range(2))
    rows = [(1, one), (1, one), (None, two), (None, two), (2, one + two), (3, None)]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in cut)
    assert kept == [(0, ""), (0, two), (1, ""), (1, one), (2, ""), (3, "")]


def test_neighbours_reach_most_of_an_exact_search(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, "vec_id % 50 = 0").collect()
    hits = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert len(own) == 10 and all(abs(distance[r.vec_id] - r.score) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(distance)[1:11].tolist()))
    assert hits >= 0.9 * 300
    assert neighbours.nearest(table.limit(0), "vec_id = 0").count() == 0
    assert len(neighbours.nearest(table.limit(4), "vec_id = 0").collect()) == 3


@pytest.mark.parametrize("report, label, fold", [(toxicity.toxicity_report, "toxic", 0.95),
                                                 (quality.quality_report, "quality", 0.95)])
def test_scores_hold_on_documents_that_training_did_not_see(spark, sf_dir, report, label, fold):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held = report(spark, sf_dir).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r[label] for r in held) >= fold * len(held) > 0


def test_quality_tokens_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["hello", "hello", "", "hello hello you you", "you", "", "you"]

    def tokens(texts):
        return [part.tolist() for found, lengths in quality.tokens_of([pa.array(texts)])
                for part in np.split(found, np.cumsum(lengths)[:-1])]

    assert tokens(texts) == [tokens([text])[0] for text in texts]
    assert tokens(["hello hello"])[0][1] == quality.REPEATED


def test_cleaning_stages_keep_the_documents_own_columns(spark, tmp_path):
    # All made up, with columns that are called like those the operators add.
    names = ["items", "spans", "n_words", "hit_words", "_score", "document", "place", "doc"]
    words = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue")]
    texts = [words[0], words[0], words[1] + " me@example.com", None, words[2]]
    rows = [(i, text, *(f"{name} {i}" for name in names)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, words[2][:200])], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = str(tmp_path / f"stage{number}")
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
    want = [rows[0], (2, words[1] + " [EMAIL]", *rows[2][2:]), rows[3]]
    assert sorted(map(tuple, docs.collect())) == want


def test_every_word_is_compressed_thoroughly():
    rng = random.Random(0)
    # Made-up words from random syllables.
    parts = [c + v for c in "bdfgklmnprst" for v in "aeiou"]
    words = ["".join(rng.choices(parts, k=rng.randrange(2, 6))) for _ in range(6000)]
    shared, toxic, ordinary = (toxicity.framed(words[at:at + 700]) for at in (0, 700, 1400))
    pair = toxicity.DictionaryPair(shared, toxic, ordinary)
    pair.open()
    options = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=100, dict_size=len(shared) + toxicity.OWN_BYTES, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    own, other = (zstandard.ZstdCompressor(compression_params=options, dict_data=zstandard.ZstdCompressionDict(
        part + shared, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for part in (toxic, ordinary))
    for word in words[2100:]:
        window = shared[-60:] + toxicity.framed([word])
        saved = len(other.compress(window)) - len(own.compress(window))
        assert pair.advantage(word) == min(max(saved, 0), toxicity.MOST)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(model.score(docs.text)).collect()] == [0.0, 0.0]
