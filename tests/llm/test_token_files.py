import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from aislewise.llm import corpus, simple8b, tokenizing
from aislewise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_digests
from aislewise.llm.token_files import TokenFile, read_token_files, write_token_files
from aislewise.llm.tokenizing import PieceEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc_of,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)
from tests.support import settings as session_settings
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *"ab Zs'.,!)$#9\n\t\r\x0b\x1c\x85\xa0 　́éΣ日",
    "  ",
    "'ll",
    "<|endoftext|>",
]
RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=6)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, PieceEncoder(tokenizer.to_str())


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_encoding_matches_tokenizer(tokenizer_and_encoder, texts):
    assert_same_ids(*tokenizer_and_encoder, texts)


@settings(deadline=None, max_examples=300)
@given(st.data())
def test_encoding_matches_tokenizer_with_whitespace_around_added_tokens(
    tokenizer_and_encoder, data
):
    tokenizer, _ = tokenizer_and_encoder
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    fragments = st.sampled_from(
        [*added_tokens, *map(str.upper, added_tokens), "end.", "<"]
    )
    whitespace_runs = st.text(" \n\t\r\xa0", max_size=4)
    text = "".join(
        run + fragment
        for run, fragment in data.draw(st.lists(st.tuples(whitespace_runs, fragments)))
    )
    assert_same_ids(*tokenizer_and_encoder, [text + data.draw(whitespace_runs)])


def test_piece_cache_resets_when_full(tokenizer_and_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 256)
    monkeypatch.setattr(tokenizing, "_PIECES_AT_ONCE", 100)
    tokenizer, _ = tokenizer_and_encoder
    assert_same_ids(
        tokenizer,
        PieceEncoder(tokenizer.to_str()),
        [generate_text(0, 3000), *EDGE_CASE_TEXTS[:6]],
    )


def test_texts_are_not_split_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2, "t": 3}, [("a", " ")]))
    assert_same_ids(tokenizer, PieceEncoder(tokenizer.to_str()), ["a t a a"])


@settings(deadline=None)
@given(RUNS_STRATEGY, st.sampled_from([0, 4, 15, 32]))
def test_simple8b_round_trip_is_lossless(runs, inline_bits):
    rng = np.random.default_rng(0)
    ids = [n for bits, count in runs for n in rng.integers(1 << bits, size=count)]
    ids = np.array([*ids, 2**32 - 1], np.uint32)
    blocks = simple8b.encode(ids, inline_bits)
    assert simple8b.decode(blocks.words, blocks.escapes).tolist() == ids.tolist()
    assert (blocks.n_words.sum(), blocks.n_escapes.sum()) == (
        len(blocks.words),
        len(blocks.escapes),
    )


def test_selectors_pack_as_many_ids_as_fit():
    ids = np.array([0] * 60 + [20_000] * 4 + [40_000] * 240 + [1, 2], np.uint32)
    blocks = simple8b.encode(ids)
    assert (blocks.words >> 60).tolist() == [2, 12, 0, 14]
    assert blocks.words[-1] == 14 << 60 | 3 << 30 | 2 and len(blocks.escapes) == 240


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    output_dir = f"{tmp_path}/token files"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            write_token_files(
                make_edge_case_documents(spark),
                output_dir,
                tokenizer_path,
                end_id=2,
                file_ids=1,
            ).count()
            > 3
        )
    # Simulate a partial file left by a lost executor.
    (tmp_path / "token files/ids-0000000-00000-lost.s8b").write_bytes(b"half a file")
    rows = collect_sorted_tuples(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )

    doc_ids, texts = make_edge_case_rows()
    expected = [
        (doc_id, (*ids, 2))
        for doc_id, ids in zip(doc_ids, reference_token_ids(WORD_TOKENIZER, texts))
    ]
    actual = [
        (doc_id, tuple(np.frombuffer(ids, "<u4").tolist()))
        for _, doc_id, _, ids in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row[1] for row in rows] == [None, *sorted(doc_ids[:-1])]
    assert [row[0] for row in rows] == [0, *np.cumsum([row[2] for row in rows[:-1]])]
    with pytest.raises(FileExistsError):
        write_token_files(
            make_edge_case_documents(spark), output_dir, tokenizer_path, end_id=2
        )


def test_decodes_ranges_from_block_offsets_and_detects_corruption(spark, tmp_path):
    text = generate_text(0, 900, "bb")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        documents(spark, [text]), str(tmp_path), tokenizer_path, end_id=70_000
    )
    ids = [*reference_token_ids(WORD_TOKENIZER, [text])[0], 70_000]
    file_path = next(tmp_path.glob("*.s8b"))
    token_file = TokenFile(pa.BufferReader(file_path.read_bytes()))
    for start, stop in [(0, 1), (511, 513), (512, 1024), (700, 700), (1500, len(ids))]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop]
    for corrupt_bytes in (
        file_path.read_bytes()[:-2],
        b"something else entirely, long enough",
    ):
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(corrupt_bytes))


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == []


def test_query_matches_per_document_encoding(spark, small_shop):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            corpus.load(spark, small_shop, "documents"), "doc_id", "text"
        )
    )
    encoded = [[*ids, 2] for ids in reference_token_ids(WORD_TOKENIZER, texts)]
    start_offsets = np.cumsum([0, *map(len, encoded)])
    expected = list(
        zip(doc_ids, start_offsets, map(len, encoded), map(crc_of, encoded))
    )
    assert collect_sorted_tuples(token_file_digests(spark, small_shop)) == expected
