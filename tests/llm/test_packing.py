"""Tests that sequence packing preserves every token, respects capacity and needs little padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import get_data_dir, rows
from tests.llm.corpus import make_docs, prose, make_docs_with_ids
from tillback.llm.packing import (
    assemble_sequences,
    assign_bins,
    pack_documents,
    pack_pieces,
)
from tillback.llm.queries import PACKING_TOKENIZER, packed_sequences, read_table
from tillback.llm.token_ids import TextEncoder, get_tokenizer_path


def reference_token_ids(texts, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"ab Z.,'s1\n\n\t\r  !é😀中\x00\x1c\x7f\x85\xa0   　", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4000)]
    encoder = TextEncoder(get_tokenizer_path(name))
    for batch in (texts, texts[:50], ["", ""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


def test_assign_bins_pairs_large_items_and_uses_best_fit_for_small_items():
    bins, offsets = assign_bins([60, 35, 40, 55, 90, 10, 7, 3], 100)
    items_by_bin = defaultdict(list)
    for _, item in sorted(zip(offsets, range(8), strict=True)):
        items_by_bin[bins[item]].append(item)
    assert sorted(items_by_bin.values()) == [[0, 2], [3, 1, 5], [4, 6, 7]]
    with pytest.raises(ValueError, match="from 1 to 100"):
        assign_bins([101], 100)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(40_000),
        *map(prose, range(1, 60)),
    ]
    packed_df = pack_documents(
        make_docs(spark, texts), get_tokenizer_path(PACKING_TOKENIZER), 64
    ).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(ids_by_doc.values()) == [
        [*ids, 0] for ids in reference_token_ids(texts)
    ]
    count_gapless_sequences(packed_df, 64)
    packed_df.unpersist()


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id DIV 50 AS length"
    )
    packed_df = pack_pieces(pieces_df, 4, 256)
    assert rows(packed_df) == rows(pack_pieces(pieces_df.repartition(7), 4, 256))
    assert count_gapless_sequences(packed_df, 256) <= 1.005 * 9000 * 90.5 / 256


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = make_docs_with_ids(spark, [(None, "a"), (1, None), (1, None)])
    docs = docs.withColumns(dict.fromkeys(("ids", "length", "offset"), F.lit("x")))
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    actual = rows(
        pack_documents(docs, tokenizer_path),
        "doc_id",
        "length",
        "sequence_id",
        "offset",
    )
    assert actual == [(None, 2, 0, 0), (1, 1, 0, 2), (1, 1, 0, 3)]
    assert pack_documents(docs.limit(0), tokenizer_path).collect() == []


def test_generated_documents_pack_near_lower_bound(spark):
    data_dir = get_data_dir("sf0.01")
    texts = [
        text
        for _, text in rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    ]
    expected_ids = [
        np.array([*token_ids, 0], "<u4") for token_ids in reference_token_ids(texts)
    ]
    packed_df = packed_sequences(spark, data_dir)
    pieces = rows(packed_df, "doc_id", "start", "length", "ids_crc32")
    assert all(
        zlib.crc32(expected_ids[doc_id][start : start + length]) == crc
        for doc_id, start, length, crc in pieces
    )
    assert sum(piece[2] for piece in pieces) == sum(map(len, expected_ids))
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= sum(map(len, expected_ids)) / 2048 + 3
    )
