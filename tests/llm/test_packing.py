import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from farehouse.llm.byte_pairs import BytePairEncoder
from farehouse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
    pack_documents,
)
from farehouse.llm.packing_plan import (
    best_fit_decreasing,
    build_linear_groups,
    plan_packing,
)
from farehouse.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_rows
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def content() -> bytes:
    return read_vocabulary("byte_bpe_50k.json")


def count_sequences(plan):
    return sum(batch.sequences for batch in plan)


def test_pack_documents_matches_reference_tokenizer_and_packs_densely(
    spark, corpus_dir, content
):
    reference_tokenizer = Tokenizer.from_buffer(content)
    expected = []
    for doc_id, text in sorted(read_rows(corpus_dir)):
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    actual = collect_sorted(pack_documents(spark, corpus_dir))
    assert [row[:5] for row in actual] == expected

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_unicode_and_long_whitespace_runs(name):
    vocabulary = read_vocabulary(name)
    encoder = BytePairEncoder(vocabulary)
    reference_tokenizer = Tokenizer.from_buffer(vocabulary)
    unicode_text = "".join(f"a{chr(c)}'s  {chr(c)}1" for c in range(0, 0xD800, 7))
    for text in [*EDGE_CASE_TEXTS[1:], unicode_text, "a b " + "\n" * 1_100_000 + "c d"]:
        assert (
            encoder.encode(text).tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    assert build_linear_groups({9: 1, 8: 3, 7: 1, 5: 4}, groups=3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 7: 1, 5: 1},
        5: {5: 3},
    }


def test_plan_packing_outperforms_best_fit_decreasing_on_adversarial_inputs():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert count_sequences(best_fit_decreasing([], histogram, 1000)) == 11000
    assert count_sequences(plan_packing({400: 6000, 300: 12000}, 1000)) == 6000
    assert (
        count_sequences(best_fit_decreasing([], {400: 6000, 300: 12000}, 1000)) == 7000
    )
    assert count_sequences(plan_packing(histogram, 1000)) == 9000


@pytest.mark.parametrize("most", [1, 50, 10**10])
def test_plan_covers_histogram_exactly_and_has_bounded_size(most):
    rng = random.Random(most)
    for capacity in (1, 7, 64, 200):
        histogram = {
            rng.randint(1, capacity): rng.randint(1, most) for _ in range(capacity)
        }
        plan = plan_packing(histogram, capacity, groups=20)
        planned_counts = Counter()
        for batch in plan:
            assert 0 < sum(length * copies for length, copies in batch.runs) <= capacity
            for length, copies in batch.runs:
                planned_counts[length] += copies * batch.sequences
        assert planned_counts == histogram and len(plan) <= 4 * capacity


def test_assembles_sequences_from_null_empty_and_duplicate_rows(spark, content):
    rows = [(None, "a b c d e"), (1, "a"), (1, "a"), (2, None), (3, "")]
    packed = pack_sequences(
        tokenize_and_split(
            make_documents_df(spark, rows), BytePairEncoder(content), capacity=4
        ),
        capacity=4,
    )
    sequences = {row[0]: row[1] for row in assemble_sequences(packed).collect()}
    assert sorted(map(len, sequences.values())) == [16, 16, 16]
    for piece in packed.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_handles_column_name_collisions_invalid_lengths_and_empty_input(
    spark, integers, content
):
    pieces = integers("length rank row offset copies", [(3, 7, 8, 9, None)] * 2)
    assert collect_sorted(pack_sequences(pieces, capacity=6)) == [
        (3, 7, 8, None, 0, 0),
        (3, 7, 8, None, 0, 3),
    ]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(integers("length", [(None,), (0,), (7,), (6,)]), capacity=6)
    assert pack_sequences(
        tokenize_and_split(make_documents_df(spark, []), BytePairEncoder(content))
    ).isEmpty()
