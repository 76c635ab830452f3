"""Token ids, packing, token files and token counts against the tokenizer libraries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from eventlake.llm.packing import OpenSequences, cut, pack_documents
from eventlake.llm.token_counts import PieceCounter, count_tokens, load_vocabulary, vocabulary_path
from eventlake.llm.token_files import compress, expand, read_token_files, rule_lengths, write_token_files
from eventlake.llm.token_ids import PieceEncoder, encoder, text_slices, tokenizer_path
from eventlake.llm.words import SEPARATORS


def plain_ids(tokenizers, texts, end_id):
    """Ids of whole texts straight from the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizers))
    tokenizer.encode_special_tokens = True
    return [[*x.ids, end_id] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(deadline=None)  # the first call loads the tokenizer
@given(st.lists(st.text(alphabet=st.sampled_from("ab ,'sé\n\t\r\x1c\x85 　​1$日")), max_size=5))
def test_pieces_give_the_ids_of_whole_texts(texts):
    coder = encoder(tokenizer_path())
    want = [x.ids for x in coder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids, bounds = coder.encode(pa.array(texts, pa.string()), 7)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [[*x, 7] for x in want]


def test_new_words_are_encoded_many_at_a_time():
    coder, texts = PieceEncoder(tokenizer_path()), []

    class Counted:
        def encode_batch_fast(self, batch, **options):
            texts.extend(batch)
            return library.encode_batch_fast(batch, **options)

    library, coder.tokenizer = coder.tokenizer, Counted()
    text = " ".join(f"w{i}é," for i in range(1000)) + " \n"
    ids, _ = coder.encode(pa.array([text, None, "w1"]), 7)
    assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 7, 7, *library.encode("w1").ids, 7]
    assert len(texts) < 20


def test_slices_keep_all_rows_and_bound_their_text(monkeypatch):
    monkeypatch.setattr("eventlake.llm.token_ids._SLICE_BYTES", 10)
    texts = ["abc", None, "defgh", "x" * 50, "", "ij", "k" * 9, "l"]
    slices = [part.column(0).to_pylist() for part in text_slices(pa.record_batch([pa.array(texts)], names=["text"]), 0)]
    assert sum(slices, []) == texts and len(slices) > 2
    assert all(sum(len(text or "") for text in part[:-1]) <= 10 for part in slices)
    assert not list(text_slices(pa.record_batch([pa.array([], pa.string())], names=["text"]), 0))


def test_rules_used_often_are_expanded_once():
    rules = np.array([[0, 1], [4, 2], [5, 5]], np.uint32)
    symbols = np.array([6, 3, 5, 4] * 10, np.uint32)
    assert rule_lengths(rules, 4).tolist() == [2, 3, 6]
    assert expand(symbols, rules, 4).tolist() == [0, 1, 2, 0, 1, 2, 3, 0, 1, 2, 0, 1] * 10


def test_packed_pieces_rebuild_every_document(docs, texts, tokenizers):
    rows = pack_documents(docs, tokenizer_path(tokenizers), 2).collect()
    found = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = found.setdefault(row.doc_id, [])
        assert row.start == len(ids) and row.length == len(row.ids) // 4
        ids += np.frombuffer(row.ids, "<u4").tolist()
    assert [found[i] for i in range(len(texts))] == plain_ids(tokenizers, texts, 2)
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024


def test_only_long_documents_are_cut():
    assert cut(1024, 1024) == [(0, 1024)] and cut(1, 1024) == [(0, 1)]
    assert cut(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)]


def test_best_fit_takes_the_fullest_place_and_closes_it_first():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert sequences.place(3) == (1, 7)  # fits both; sequence 1 is then full
    assert sequences.place(8) == (2, 0)
    assert sequences.place(9) == (3, 0)  # sequence 2 has least space left and closes
    assert sequences.place(2) == (0, 6)


@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=60), min_size=1, max_size=4))
def test_grammar_round_trip(documents):
    ids, bounds = np.array(sum(documents, []), np.uint32), np.cumsum([0, *map(len, documents)])
    symbols, begins, rules = compress(ids, bounds, 4, least=2)
    widths = np.concatenate((np.ones(4, int), rule_lengths(rules, 4)))[symbols]
    assert len(symbols) <= len(ids) and (np.concatenate(([0], np.cumsum(widths)))[begins] == bounds).all()
    assert [expand(symbols[a:b], rules, 4).tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)] == documents


@pytest.mark.parametrize("block_tokens", [50, 1 << 20])
def test_token_files_give_back_all_ids_in_order(spark, docs, texts, tokenizers, tmp_path, block_tokens):
    write_token_files(docs, f"{tmp_path}/ids", tokenizer_path(tokenizers), 0, block_tokens=block_tokens)
    rows = sorted(read_token_files(spark, f"{tmp_path}/ids").collect())
    want = plain_ids(tokenizers, texts, 0)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert [r.n_tokens for r in rows] == [*map(len, want)]
    few = read_token_files(spark, f"{tmp_path}/ids", only=[10, 0, 7, len(texts)]).collect()
    assert sorted(few) == [rows[0], rows[7], rows[10]]


def test_counts_equal_a_unigram_tokenizer(docs, texts, tokenizers):
    vocabulary = load_vocabulary(vocabulary_path(tokenizers))
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(SEPARATORS), "removed"), pre_tokenizers.Metaspace()])
    want = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]
    rows = sorted(count_tokens(docs, vocabulary_path(tokenizers)).collect())
    assert [row.n_tokens for row in rows] == want
    assert [row.n_words for row in rows] == [len((text or "").encode().split()) for text in texts]


@given(st.text("abc", min_size=1, max_size=12))
def test_ties_between_pieces_follow_the_tokenizer(word):
    vocabulary = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -2.0), ("▁a", -2.0), ("bab", -3.0)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    known = word.replace("c", "")
    if known:
        assert PieceCounter(vocabulary).count(known)[0] == len(tokenizer.encode(known, add_special_tokens=False).ids)


def test_empty_tables(spark, no_docs, tokenizers, tmp_path):
    assert pack_documents(no_docs, tokenizer_path(tokenizers), 2).count() == 0
    assert count_tokens(no_docs, vocabulary_path(tokenizers)).count() == 0
    write_token_files(no_docs, f"{tmp_path}/ids", tokenizer_path(tokenizers), 0)
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 0
