"""Token ids: equal to the libraries' own on whole texts, and back."""

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartlake.llm import byte_bpe, packing, token_ids, wavelet
from chartlake.llm.token_ids import encoder, read_vocabulary, vocabulary_path

PATH = vocabulary_path("byte_bpe_50k.json")
TEXTS = st.text(st.one_of(st.sampled_from(" \n\t\r.,'a1é\x1c "), st.characters(codec="utf-8")), max_size=60)


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_pieces_have_the_ids_of_the_whole(reference, text):
    found = encoder(read_vocabulary(PATH)).encode(text)
    assert np.frombuffer(found, "<u4").tolist() == reference(text)


def test_known_words_with_symbols_are_remembered(reference, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_PIECES", 2)
    text = "some word, word, word, other, other"
    encode = token_ids.TextEncoder(read_vocabulary(PATH))
    assert np.frombuffer(encode.encode(text), "<u4").tolist() == reference(text)
    assert "word," in encode and len(encode) <= 4


@settings(max_examples=800, deadline=None)
@given(st.lists(st.none() | TEXTS, max_size=8), st.integers(1, 200))
def test_columns_have_the_ids_of_each_text(reference, texts, part):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_ids, "PART_BYTES", part)
        found = list(encoder(read_vocabulary(PATH)).encode_all(pa.array(texts, pa.string())))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [reference(text) for text in texts]


def test_columns_encode_a_repeated_word_once(reference, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_PIECES", 0)
    encode, seen = token_ids.TextEncoder(read_vocabulary(PATH)), []
    word_ids = encode._word_ids
    monkeypatch.setattr(encode, "_word_ids", lambda word, *before: seen.append(word) or word_ids(word, *before))
    texts = ["a sesquipedalian word"] * 50
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.encode_all(pa.array(texts))] == [reference(texts[0])] * 50
    assert sorted(seen) == ["sesquipedalian", "word"]


def test_both_patterns_know_the_same_spaces():
    pairs = [chr(code) * 2 for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    found = pc.match_substring_regex(pa.array(pairs), token_ids._ARROW_SPACE_RUN).to_pylist()
    assert found == [bool(token_ids._SPACE_RUN.search(pair)) for pair in pairs]


@settings(max_examples=800, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_long_texts_are_cut_at_safe_places_only(text, part):
    bpe = byte_bpe.encoding(read_vocabulary(vocabulary_path("byte_bpe_multi_50k.tiktoken")))
    assert byte_bpe.encode(bpe, text, part) == bpe.encode_ordinary(text)


def test_bytes_come_back(odd_docs):
    rows = byte_bpe.encoded(odd_docs).collect()
    texts = dict(odd_docs.select("doc_id", "text").collect())
    lines = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text and row.ids == library.encode_ordinary(text)


@given(st.lists(st.integers(0, 70_000), max_size=300))
def test_wavelet_matrix_answers_like_a_list(ids):
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(np.array(ids, np.uint32)).to_bytes())
    assert matrix.values().tolist() == ids
    assert [matrix.access(i) for i in range(len(ids))] == ids
    for value in {*ids[:5], 3}:
        places = [i for i, other in enumerate(ids) if other == value]
        assert matrix.count(value) == len(places)
        assert matrix.count(value, len(ids) // 3, len(ids) // 2) == ids[len(ids) // 3 : len(ids) // 2].count(value)
        assert [matrix.select(value, k) for k in range(len(places))] == places


def test_token_table_comes_back(spark, odd_docs, no_docs, reference, tmp_path):
    wavelet.write_token_table(odd_docs, str(tmp_path / "tokens"), shard_tokens=500)
    found = {row.doc_id: row for row in wavelet.read_token_table(spark, str(tmp_path / "tokens")).collect()}
    start = 0
    for doc_id, text in odd_docs.select("doc_id", "text").orderBy("doc_id").collect():
        ids = np.array([*reference(text), 0], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    wavelet.write_token_table(no_docs, str(tmp_path / "none"))
    assert wavelet.read_token_table(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_token_once(odd_docs, no_docs, reference):
    rows = packing.packed(odd_docs.unionByName(odd_docs.where("doc_id > 9")), size=64).collect()
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        documents.setdefault(row.doc_id, []).append(row)
    for pieces in sequences.values():
        filled = 0
        for offset, length in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= 64
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        ids = np.array([*reference(text), 0], "<u4")
        times = 2 if doc_id > 9 else 1
        expected = [(k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64]), len(ids)) for k in range(0, len(ids), 64)] * times
        assert sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in documents[doc_id]) == sorted(expected)
    assert packing.packed(no_docs).count() == 0


def test_column_generation_beats_the_greedy_start():
    lengths, demand = np.array([200, 260, 350, 390, 420]), np.array([900.0, 700, 800, 600, 500])
    _, greedy = packing._greedy_patterns(lengths, demand, 1000)
    patterns, used = packing.cutting_plan(lengths, demand, 1000, gap=0)
    assert used.sum() < greedy.sum() - 1
    assert (patterns @ lengths <= 1000).all() and np.allclose(used @ patterns, demand)


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 400), max_size=12))
def test_plans_place_exactly_the_demand(histogram):
    placed = {}
    for pattern, times in packing.packing_plan(histogram, 50):
        assert sum(length * n for length, n in pattern.items()) <= 50
        for length, n in pattern.items():
            placed[length] = placed.get(length, 0) + n * times
    assert placed == histogram
