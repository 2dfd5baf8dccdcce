"""Tokenising, token alignment and periodic runs against the tokenizers themselves and plain searches; texts are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphweave.llm.bpe import BacktrackingEncoder, byte_characters, decode_ids, encode_texts
from graphweave.llm.jobs import default_tokenizer
from graphweave.llm.periodic_runs import collapse_runs
from graphweave.llm.textbytes import text_chunks
from graphweave.llm.token_alignment import align_tokens, common_ends, link_support
from graphweave.llm.tokens import PIECES_AT_ONCE, PieceEncoder

PIECES = os.path.join(os.path.dirname(default_tokenizer()), "piece_bpe_32k.model")
ODD = [None, "", " ", "  \n ", "\n\n", "one", "one", "x<|endoftext|> y", "<|endof", "text|>", "\x00a\x85 b", "don't 'S 1234é", "中文 字　 a",
       "a▁b", "ab" * 4000, " " * 300, "long " * 20_000]
SCHEMA = "doc_id long, text string, ids long, links string"


def random_texts(n, letters="abet hino'sr.,-<|>0129\n é中😀́ "):
    rng = random.Random(7)
    return ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(ODD + random_texts(300)))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


def test_backtracking_gives_the_ids_of_merging():
    encoder, library = BacktrackingEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    texts = ["a" * n for n in range(1, 50)] + random_texts(2000) + random_texts(3000, "etaoinsr")
    got = []
    for chunk in text_chunks(pa.array(texts)):
        ids, bounds = encoder.encode(chunk)
        got += [ids[i:j].tolist() for i, j in zip(bounds[:-1], bounds[1:])]
    assert got == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_new_pieces_are_encoded_in_small_parts():
    encoder, library, sizes = PieceEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer()), []

    class Watched:
        def encode(self, pieces, **options):
            sizes.append(len(pieces))
            return library.encode(pieces, **options)

    encoder.tokenizer = Watched()
    text = " ".join(f"w{i}" for i in range(PIECES_AT_ONCE + 10))
    ids, _ = encoder.encode(next(text_chunks(pa.array([text]))))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(sizes) <= PIECES_AT_ONCE


def test_texts_survive_encoding_and_decoding(spark, documents, texts):
    library = Tokenizer.from_file(default_tokenizer())
    encoded = encode_texts(documents, default_tokenizer())
    rows = decode_ids(encoded, default_tokenizer()).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t or "" for i, t in texts.items()}
    assert all(np.frombuffer(r["ids"], np.uint32).tolist() == library.encode(texts[r["doc_id"]] or "").ids for r in rows)
    half = library.encode("😀").ids[:1]
    cut = spark.createDataFrame([(1, np.array(half, np.uint32).tobytes()), (None, None)], "doc_id long, ids binary")
    assert {(r["doc_id"], r["text"]) for r in decode_ids(cut, default_tokenizer()).collect()} == {(1, library.decode(half)), (None, "")}
    assert encode_texts(documents.limit(0), default_tokenizer()).count() == 0


def test_common_ends_equal_an_intersection():
    rng = np.random.default_rng(0)
    for _ in range(500):
        a, b = (np.union1d(rng.integers(1, 60, rng.integers(1, 40)), [0, 60]) for _ in range(2))
        assert np.array_equal(common_ends(a, b, np.array([0, len(a) - 1])), np.flatnonzero(np.isin(a, b)))


def plain_alignment(text, bytes_tokenizer, pieces):
    """(n_a, n_b, groups, links) by walking along both token sequences."""
    names, byte_of = {i: t for t, i in bytes_tokenizer.get_vocab().items()}, byte_characters()
    a = [(i, bytes(byte_of[c] for c in names[i])) for i in bytes_tokenizer.encode(" " + text).ids] if text else []
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
         for i in pieces.encode(text or "")]
    if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return 0, 0, [], []
    groups, links, sides, at, ends = [], [], ([], []), [0, 0], [0, 0]
    while at[0] < len(a) or at[1] < len(b):
        side = int(ends[0] > ends[1])
        token, raw = (a, b)[side][at[side]]
        at[side], ends[side] = at[side] + 1, ends[side] + len(raw)
        sides[side].append(token)
        if ends[0] == ends[1]:
            groups.append("|".join(",".join(map(str, s)) for s in sides))
            links.append((sides[0][-1], sides[1][-1]))
            sides = ([], [])
    return len(a), len(b), groups, links


def test_alignment_equals_a_plain_walk(documents, texts):
    library, pieces = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    plain = {i: plain_alignment(t, library, pieces) for i, t in texts.items()}
    counts, best = Counter(link for *_, links in plain.values() for link in links), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = {i: (n_a, n_b, len(groups), ";".join(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                sum(counts[x] for x in links)) for i, (n_a, n_b, groups, links) in plain.items()}
    rows = link_support(align_tokens(documents, default_tokenizer(), PIECES)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want
    assert link_support(align_tokens(documents.limit(0), default_tokenizer(), PIECES)).count() == 0


def plain_runs(words, min_words, min_repeats):
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[: len(run) - p] for p in range(1, period))
            if len(run) >= max(min_words, min_repeats * period) and not smaller:
                runs.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words,min_repeats", [(6, 4), (4, 2)])
def test_runs_equal_a_plain_search(spark, min_words, min_repeats):
    rng, texts = random.Random(2), [None, "", " \n ", "a", "a " * 3000, "b\x0bb  b\tb\nb b", "é é é é é é É"]
    for _ in range(400):
        words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 30))
        texts.append(" ".join(words + words[: rng.randint(1, 9)] * rng.randint(1, 8) + words[:4]))
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for row in collapse_runs(documents, min_words, min_repeats).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = [(0, 3000, 1)] if len(words) == 3000 else plain_runs(words, min_words, min_repeats)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs, words
        assert (row["n_words"], row["collapsed"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))
    assert collapse_runs(documents.limit(0)).count() == 0
