"""Corpus operators against brute force, exact round trips and odd rows; all texts here are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from graphweave.llm import vector_duplicates
from graphweave.llm.fingerprints import document_anchors, document_fingerprints
from graphweave.llm.jobs import default_tokenizer
from graphweave.llm.languages import language
from graphweave.llm.mixing import describe, mix
from graphweave.llm.near_duplicates import near_duplicates
from graphweave.llm.packing import best_fill, pack_documents
from graphweave.llm.quality import quality_score
from graphweave.llm.sharding import Interval, _capacity, assign_shards
from graphweave.llm.textbytes import text_chunks
from graphweave.llm.tokens import PieceEncoder
from graphweave.llm.toxicity import ClassModels, expressions, toxicity_score
from graphweave.llm.vector_duplicates import linked, near_duplicate_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row long"


def made_up_texts(n=120):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(n)]
    for _ in range(n // 3):  # near copies of earlier texts
        copy = rng.choice(texts).split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    odd = [None, "", "  \n ", "one", "one", "ONE", "中文 字　 a", "é\x85b <|endoftext|>", "a  b\n\nc", "long " * 30_000, "1234 5678"]
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, None, 1.0, 2) for i, t in enumerate(odd + made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(ids, links):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_match_brute_force(documents, texts, empty):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c = made_up_texts(20)[:3]
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (2, b), (3, c), (3, a + " " + c)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").toPandas()["text"]
    assert sorted(kept) == sorted([a, b, c, a + " " + c])


def test_stages_take_rows_for_themselves(spark, tmp_path):
    """Shared and missing ids and a column named like the stages' own one change nothing; `run` packs what is left."""
    texts, rng = made_up_texts(60)[:60], random.Random(3)
    rows = [(rng.choice([None, 1, 2]), t, rng.choice(["en", None]), "small" if i % 5 else "large", 77) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(3, None, None, None, 77)], "doc_id long, text string, lang string, source string, ROW_NUMBER int")
    drawn = corpus_pipeline.balanced_sources(spark, docs, "")
    chosen = mix(describe(docs.coalesce(1).withColumn("doc_id", F.monotonically_increasing_id())))
    assert drawn.columns == docs.columns and {r["ROW_NUMBER"] for r in drawn.collect()} == {77}
    assert 0.4 * 61 < drawn.count() < 61 and 0.4 * 61 < chosen.where("drawn").count() < 61
    assert corpus_pipeline.one_of_each(spark, docs, "").count() == 61
    assert corpus_pipeline.balanced_sources(spark, docs.limit(0), "").count() == 0

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < packed.where("start = 0").count() <= 61


def test_encoder_equals_plain_tokenizer(texts):
    encoder, plain = PieceEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    plain.encode_special_tokens = True
    whole = list(texts.values())
    for chunk in text_chunks(pa.array(whole)):
        ids, bounds = encoder.encode(chunk)
        for i in range(chunk.n):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == plain.encode(whole[chunk.first + i], add_special_tokens=False).ids


def test_packing_is_a_round_trip_without_padding(documents, texts, empty):
    rows = pack_documents(documents, default_tokenizer()).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    plain.encode_special_tokens = True
    for doc_id, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 1]
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in pieces:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048 and end & (end - 1) == 0
    assert pack_documents(empty, default_tokenizer()).count() == 0


def test_best_fill_matches_all_subsets():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        capacity = rng.randint(1, 90)
        sums = {sum(c) for k in range(9) for c in itertools.combinations(lengths, k)}
        chosen = best_fill({n: lengths.count(n) for n in lengths}, capacity)
        assert sum(chosen) == max(s for s in sums if s <= capacity)
        assert all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_shards(documents, texts, empty):
    rows = assign_shards(documents, 5).collect()
    assert len(rows) == len(texts)
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    for text in set(texts.values()) - {""}:
        assert len({r["shard"] for r in rows if texts[r["doc_id"]] == text}) == 1
    assert assign_shards(empty, 5).count() == 0


def test_shard_capacity_is_the_smallest():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 40) for _ in range(9)]
        best, worst, _ = _capacity([Interval(i, i, s, 1, s) for i, s in enumerate(sizes)], 3)
        cuts = itertools.combinations_with_replacement(range(10), 2)
        assert best == worst == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in cuts)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    x = np.concatenate([base, base[:60] + rng.normal(scale=0.25, size=(60, 16)), base[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert (linked(unit, unit) == near)[~np.isclose(unit @ unit.T, 0.95, atol=1e-12)].all()
    np.fill_diagonal(near, False)
    want = components(range(len(x)), list(zip(*np.nonzero(near))))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0]]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(x)] + [(1000 + i, v, 7) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long")).collect()}
    assert all((got[i]["n_links"], got[i]["component_id"]) == (near[i].sum(), want[i]) for i in range(len(x)))
    assert all((got[1000 + i]["n_links"], got[1000 + i]["kept"]) == (0, True) for i in range(len(odd)))


def test_no_link_is_lost_between_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE", 700)
    rng = np.random.default_rng(5)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    def at_cosine(x, cosine):
        """A vector at the given cosine to each of `x`."""
        side = rng.normal(size=x.shape)
        side = unit(side - (side * x).sum(axis=1, keepdims=True) * x)
        return cosine * x + np.sqrt(1 - cosine**2) * side

    base, centre = unit(rng.normal(size=(1500, 24))), unit(rng.normal(size=24))
    chain = [centre]  # each next vector is linked to the one before it only
    for _ in range(40):
        chain.append(at_cosine(chain[-1][None], 0.951)[0])
    family = np.concatenate([unit(centre + rng.normal(scale=s, size=(2500, 24))) for s in (0.02, 0.05)])
    x = np.concatenate([base, at_cosine(base, 0.9501), at_cosine(base, 0.9499), family, chain])
    x = x[rng.permutation(len(x))]
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    least = np.arange(len(x))
    while True:
        lower = np.array([min(least[i], least[row].min(initial=len(x))) for i, row in enumerate(near)])
        if (lower == least).all():
            break
        least = lower
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(rows).toPandas().sort_values("vec_id")
    assert near.sum() > 5_000_000
    assert (got["n_links"].to_numpy() == near.sum(axis=1)).all()
    assert (got["component_id"].to_numpy() == least).all()


def test_vectors_of_an_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_fingerprints_and_edited_texts(documents, texts, empty):
    rows = {r["doc_id"]: r for r in document_fingerprints(documents).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    assert rows[3]["fingerprint"] == rows[4]["fingerprint"] != rows[5]["fingerprint"]
    assert document_fingerprints(empty).count() == 0


def plain_anchors(text):
    """The closed syncmers of a text as {position: anchor}, by a walk over its words."""
    def hashed(values, seed=42):
        for value in values:
            seed = xxhash.xxh64_intdigest(value, seed=seed)
        return seed - (1 << 64) if seed >> 63 else seed

    unspaced = "\u0e00-\u109f\u1780-\u17ff\u2e80-\ud7ff"
    words = regex.split(f"(?V1)[\x20\x09-\x0d]+|(?<=[{unspaced}])", text)
    h = [hashed([w.encode()]) for w in words]
    if len(h) < 3:
        return {0: hashed([text.encode()])}
    return {i: hashed([x.to_bytes(8, "little", signed=True) for x in h[i : i + 3]])
            for i in range(len(h) - 2) if min(h[i], h[i + 2]) <= h[i + 1]}


def test_anchors_and_likeness_equal_a_plain_walk(spark):
    rng = random.Random(2)
    thai = "".join(rng.choices([chr(c) for c in range(0x0E01, 0x0E2F)], k=300))  # made up, not real Thai
    texts = ["", "one", "a b", "a b c", " a  b\nc d ", thai, "x " + thai[:40] + " y z", "文字" * 9 + " 字𠀀𠀁 end", *made_up_texts(20)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: {} for i in range(len(texts))}
    for r in document_anchors(documents).collect():
        found[r["doc_id"]][r["position"]] = r["anchor"]
    assert found == {i: plain_anchors(t) for i, t in enumerate(texts)}
    near = {r["doc_id"]: r["near_edited"] for r in document_fingerprints(documents).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        a, b = (set(plain_anchors(t).values()) for t in (text, text[: len(text) - half] + texts[i - 1][:half]))
        assert near[i] == pytest.approx(len(a & b) / len(a | b))
    assert near[5] > 0.3


def test_long_texts_keep_the_anchors_of_a_shared_passage(spark):
    rng = random.Random(7)
    a, b, shared = ([f"w{rng.randrange(10**9)}" for _ in range(n)] for n in (1950, 1950, 50))
    docs = spark.createDataFrame([(1, " ".join(a[:300] + shared + a[300:])), (2, " ".join(b[:900] + shared + b[900:]))], "doc_id long, text string")
    found = {i: {r["anchor"]: r["position"] for r in document_anchors(docs.where(f"doc_id = {i}")).collect()} for i in (1, 2)}
    common = found[1].keys() & found[2].keys()
    assert len(common) > 20 and {found[2][x] - found[1][x] for x in common} == {600}
    alike = len(common) / len(found[1].keys() | found[2].keys())
    assert [r["near_next"] for r in document_fingerprints(docs).collect()] == pytest.approx([alike, alike])


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = documents.where(held_out).join(labels, "doc_id").select(
        ((quality_score(documents, labels) >= 0.3).cast("int") == F.col("quality")).alias("q"),
        ((toxicity_score(documents, labels) >= 0.5).cast("int") == F.col("toxic")).alias("t"),
        (language(documents.where(~held_out))["lang"] == F.col("lang")).alias("l")).toPandas()
    assert found["q"].mean() > 0.95 and found["t"].mean() > 0.95 and found["l"].mean() > 0.97


def labelled(spark, texts):
    """Documents with these texts, of which those with an odd number are labelled toxic."""
    return (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
            spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, toxic int"))


def test_toxicity_reads_whole_words_and_their_order(spark):
    rng, words = random.Random(1), [a + b for a in "bcdfgklm" for b in ("ora", "ine", "ust", "elo")]
    ordinary = [" ".join(rng.choices(words, k=60)) for _ in range(1000)]
    documents, labels = labelled(spark, [t + " worthless" * (i % 2) for i, t in enumerate(ordinary)])
    score = toxicity_score(documents, labels)
    asked = spark.createDataFrame([(0, ordinary[0] + " worthy"), (1, ordinary[0] + " worthless")], "doc_id long, text string")
    assert [round(r[0]) for r in asked.orderBy("doc_id").select(score).collect()] == [0, 1]

    phrases = [f"{t[:150]} {'green apple' if i % 2 else 'apple green'} {t[150:]}" for i, t in enumerate(ordinary)]
    documents, labels = labelled(spark, phrases)
    right = (toxicity_score(documents, labels) >= 0.5).cast("int") == F.col("doc_id") % 2
    assert documents.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).agg(F.avg(right.cast("int"))).first()[0] > 0.97


def test_word_probabilities_equal_plain_kneser_ney():
    texts = [(0, "aaaab aaaac bbbb aaaab bbbb"), (1, "aaaab cccc dddd cccc dddd aaaad"), (0, "bbbb dddd"), (1, "cccc dddd")]
    chunk = next(text_chunks(pa.array([t for _, t in texts])))
    hashed, doc = expressions(chunk)
    alone, after = ClassModels([(y, hashed[doc == i]) for i, (y, _) in enumerate(texts)]).log_ratios(hashed, doc)
    kinds = {w[:4]: {v for _, t in texts for v in t.split() if v[:4] == w[:4]} for _, t in texts for w in t.split()}
    everything = sum(map(len, kinds.values()))
    used = Counter(p for _, t in texts for p in itertools.pairwise(t.split()))

    def probabilities(label, before, word):
        own = [t.split() for y, t in texts if y == label]
        count, pairs = Counter(sum(own, [])), Counter(p for t in own for p in itertools.pairwise(t))
        forms = Counter(w[:4] for w in count)
        free = 1 - sum(max(n - 0.75, 0) for n in forms.values()) / forms.total()
        begins = max(forms[word[:4]] - 0.75, 0) / forms.total() + free * (len(kinds[word[:4]]) + 0.5) / (everything + 0.5 * (len(kinds) + 1))
        free = 1 - sum(max(n - 0.75, 0) for n in count.values()) / count.total()
        single = max(count[word] - 0.75, 0) / count.total() + free * begins / (len(kinds[word[:4]]) + 1)
        if before is None:
            return single, single
        followers = {p: max(n - 0.75, 0) / count[before] for p, n in pairs.items() if p[0] == before and used[p] > 1}
        return single, followers.get((before, word), 0) + (1 - sum(followers.values())) * single

    want = []
    for _, text in texts:
        for before, word in itertools.pairwise([None, *text.split()]):
            toxic, clean = (probabilities(label, before, word) for label in (1, 0))
            want.append([np.log(t / c) for t, c in zip(toxic, clean)])
    assert np.allclose(np.column_stack([alone, after]), want, atol=1e-5)


def test_classifiers_take_odd_texts(spark, documents, empty):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)] + [(50, None, None)], "doc_id long, quality int, toxic int")
    rows = documents.select("doc_id", quality_score(documents, labels).alias("q"), toxicity_score(documents, labels).alias("t"),
                            language(documents)["lang"].alias("l")).collect()
    assert all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in rows)
    assert {r["doc_id"] for r in rows if r["l"] == "und"} == {0, 1, 2, 10}
    assert documents.select(language(empty)["lang"]).distinct().collect()[0][0] == "und"


def test_language_stage_drops_random_letters_and_unknown_languages(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang <> 'fr'").select("doc_id", "text", "lang")
    french = spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'fr'").select(F.col("doc_id") + 10**9, "text", F.lit(None))
    rng = random.Random(6)
    gibberish = [(2 * 10**9 + i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)), None) for i in range(50)]
    docs = known.union(french).union(spark.createDataFrame(gibberish, known.schema))
    kept = corpus_pipeline.known_language(spark, docs, folder).toPandas()["doc_id"]
    assert (kept < 10**9).sum() > 0.99 * known.count()
    assert ((kept >= 10**9) & (kept < 2 * 10**9)).sum() < 0.1 * french.count() and (kept >= 2 * 10**9).sum() == 0
    # Without any named language, every text with letters stays.
    unnamed = corpus_pipeline.known_language(spark, documents.withColumn("lang", F.lit(None).cast("string")), folder)
    assert {r["doc_id"] for r in documents.select("doc_id").subtract(unnamed.select("doc_id")).collect()} == {0, 1, 2, 10}


def test_mixing_keeps_the_budget(documents, empty):
    # One text holds most of all words; where it sits, even shares can't use up the budget.
    documents = documents.where("doc_id <> 9")
    drawn = mix(describe(documents), keep=0.5).toPandas()
    assert len(drawn) == documents.count() and drawn["probability"].between(0, 1).all()
    assert abs((drawn["probability"] * drawn["tokens"]).sum() / drawn["tokens"].sum() - 0.5) < 0.1
    assert mix(describe(empty)).count() == 0


def test_every_source_has_its_own_share(spark, documents, monkeypatch):
    """Thousands of small sources keep their tokens beside a thousand large ones."""
    sources = spark.range(4000).selectExpr(
        "id AS doc_id", "concat('s', id) AS source", "'en' AS lang", "'topic0' AS topic", "IF(id < 1000, 1000000L, 100000L) AS tokens")
    tail = mix(sources).where("doc_id >= 1000").agg(F.min("probability"), F.max("probability")).first()
    share = 0.7 * 1.3e9 * 10**2.5 / (1000 * 10**3 + 3000 * 10**2.5) / 1e5
    assert tail == pytest.approx((min(share, 1), min(share, 1)), rel=1e-3)

    described, given = describe(documents).cache(), {"lang": {"en": 1.0, None: 2.0}}
    monkeypatch.setattr("graphweave.llm.mixing.ROUNDS", 2)
    monkeypatch.setattr("graphweave.llm.mixing.DRIVER_CELLS", 0)
    many = [mix(described, targets=t).select("doc_id", "probability").toPandas() for t in (None, given)]
    monkeypatch.setattr("graphweave.llm.mixing.DRIVER_CELLS", 1000)
    few = [mix(described, targets=t).select("doc_id", "probability").toPandas() for t in (None, given)]
    for a, b in zip(few, many):
        assert np.allclose(a.sort_values("doc_id")["probability"], b.sort_values("doc_id")["probability"])


def test_many_hash_ranges_select_the_hashes_inside(spark):
    """Thousands of separate ranges of two widths still make a filter that Spark can plan."""
    from graphweave.llm.sharding import Interval, _inside

    ranges = [Interval(a, a + 3, 0, 2, 0) for a in range(-40_000, 0, 16)] + [Interval(a, a + 7, 0, 2, 0) for a in range(0, 40_000, 16)]
    hashes = spark.range(-40_000, 40_000).withColumnRenamed("id", "text_hash")
    assert hashes.where(_inside(ranges)).count() == 2500 * 4 + 2500 * 8
