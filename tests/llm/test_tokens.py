"""Test token encoding and decoding against the SentencePiece library and with round trips."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from sentencepiece import SentencePieceProcessor

from marketlens.llm.piece_model import PieceModel
from marketlens.llm.queries import encoded_documents, read_table
from marketlens.llm.tokens import decode_tokens, encode_texts
from tests.helpers import collect_rows
from tests.llm.samples import LANGUAGES, collect_by_doc_id, generate_text

# Append these bytes to a serialized model to override its model type to unigram or word.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"


def generate_edge_case_texts():
    rng = random.Random(6)
    tokens = [
        *"aeinrst=-.1\n\t\0é山😀𐍈",
        "  ",
        " ",
        " ",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        " " * 17,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(300)]
    return (
        texts
        + [generate_text(0, 500, language) for language in LANGUAGES]
        + ["", " ", "=" * 99]
    )


def test_bpe_ids_match_sentencepiece_and_round_trip(corpus, piece_model):
    texts = [*generate_edge_case_texts(), generate_text("long", 150_000), "ab" * 50_000]
    round_trip_df = decode_tokens(encode_texts(corpus(texts), piece_model), piece_model)
    expected = SentencePieceProcessor(model_proto=piece_model.serialized).encode(texts)
    assert collect_rows(
        round_trip_df, "doc_id token_ids n_tokens round_trip decoded_text"
    ) == [
        (doc_id, ids, len(ids), True, text)
        for doc_id, (ids, text) in enumerate(zip(expected, texts))
    ]


def test_unigram_segmentation_has_optimal_score(piece_model):
    model = PieceModel(piece_model.serialized + AS_UNIGRAM)
    processor = SentencePieceProcessor(model_proto=model.serialized)
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(259, len(processor))
    }

    words = sorted(
        {
            " " + word
            for language in "aa bb".split()
            for word in generate_text(1, 900, language).split()
        }
    )
    for word, ids in zip(words, model.segment(words)):
        escaped_word, best_scores = word.replace(" ", "▁"), [0.0]
        for end in range(1, len(word) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(escaped_word[start:end], -1e18)
                    for start in range(end)
                )
            )
        assert "".join(processor.id_to_piece(ids)) == escaped_word
        assert sum(processor.get_score(ids)) == best_scores[-1]


def test_each_prefix_is_computed_once(piece_model):
    words = [" tea", " team", " teams", " ten", " to"]
    with mock.patch.object(piece_model, "_step", wraps=piece_model._step) as step_spy:
        batch_ids = list(piece_model.segment(words))
    assert step_spy.call_count == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )
    assert batch_ids == [ids for word in words for ids in piece_model.segment([word])]


def test_handles_edge_case_rows_and_column_name_collisions(table, piece_model):
    schema = "doc_id long, text string, n_tokens string"
    docs_df = table(schema, [(None, None, "x"), (None, None, "x"), (1, "a▁b", "x")])
    actual = collect_rows(
        encode_texts(docs_df, piece_model), "doc_id n_tokens round_trip"
    )
    assert actual == [(1, 2, False), (None, 0, True), (None, 0, True)]
    assert encode_texts(table(schema, []), piece_model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(table, piece_model):
    token_id_lists = [None, [], [1, 264, 2], [264, None, -1, 10**12], [3 + 0xFF]]
    decoded_df = decode_tokens(
        table("doc_id long, token_ids array<long>", enumerate(token_id_lists)),
        piece_model,
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == [
        "",
        "",
        "a",
        "a" + " ⁇ " * 3,
        "�",
    ]


def test_rejects_unsupported_model_types(piece_model):
    with pytest.raises(ValueError, match="only unigram and BPE"):
        PieceModel(piece_model.serialized + AS_WORD_MODEL)


def test_encoded_documents_match_sentencepiece(spark, sample_dir, piece_model):
    texts = [
        text or "" for text in collect_by_doc_id(read_table(spark, sample_dir), "text")
    ]
    expected = SentencePieceProcessor(model_proto=piece_model.serialized).encode(texts)
    assert (
        collect_by_doc_id(encoded_documents(spark, sample_dir), "token_ids") == expected
    )
