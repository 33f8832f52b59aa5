import hashlib
import random
from itertools import pairwise

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from farehouse.llm.pieces import (
    SentencePieceModel,
    decode_token_ids,
    encode_documents,
    piece_round_trip,
)
from farehouse.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_rows
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def content() -> bytes:
    return read_vocabulary("piece_bpe_32k.model")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_matches_sentencepiece(spark, corpus_dir, content):
    reference = SentencePieceProcessor(model_proto=content)
    expected = []
    for doc_id, text in sorted(read_rows(corpus_dir)):
        ids = reference.encode(text or "", add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(reference.decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(piece_round_trip(spark, corpus_dir)) == expected


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeezes", [False, True])
def test_ids_and_offsets_match_sentencepiece_for_each_normalization_rule(
    content, rule, squeezes
):
    normalizer = SentencePieceNormalizer(
        rule_name=rule or "identity",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeezes,
    )
    content += normalizer.serialized_model_proto()
    model = SentencePieceModel(content)
    reference = SentencePieceProcessor(model_proto=content)
    rng = random.Random(1)
    fragments = [*"aeZ  ▁\n\x01　ﬁ①㍿ｶﾞ¨é🚕", "́", "̣", "각", "word"]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)
    )
    for text in [*EDGE_CASE_TEXTS[1:], *random_texts]:
        ids, offsets = model.encode(text.encode())
        expected = reference.encode(text.encode(), return_type="offset_mapping")
        assert ids[:-1].tolist() == expected["ids"], repr(text)
        assert list(pairwise(offsets[:-1].tolist())) == expected["offsets"], repr(text)


def test_offsets_cover_source_and_ids_round_trip_with_nulls_and_duplicates(
    spark, content
):
    model = SentencePieceModel(content)
    rows = [(None, "Hello 🚕"), (1, "Hello 🚕"), (1, "Hello 🚕"), (2, None)]
    encoded_df = encode_documents(make_documents_df(spark, rows), model)
    actual = collect_sorted(
        encoded_df.select("doc_id", "offsets", decode_token_ids("ids", model))
    )
    expected = [0, 5, 6, 6, 6, 6, 10, 10], "Hello 🚕"
    assert actual == [
        (None, *expected),
        (1, *expected),
        (1, *expected),
        (2, [0, 0], ""),
    ]


def test_handles_empty_input(spark, content):
    assert encode_documents(
        make_documents_df(spark, []), SentencePieceModel(content)
    ).isEmpty()
