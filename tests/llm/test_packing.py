"""Test that tokenization and packing round-trip exactly and that best fit matches a sequential reference."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderkiln.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from orderkiln.llm.queries import (
    TOKENIZER_FILE,
    packed_sequences,
    build_training_pieces,
)
from orderkiln.llm.tokenization import ID_TYPE, tokenize_pieces
from tests.llm.corpus import TextGenerator, make_documents
from tests.support import collect_sorted


def make_edge_case_texts():
    """Generate synthetic texts with every character class on either side of a potential split point."""
    fragments = [
        *"ab1é🙂.,'|<",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "\x1c",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]


def pack_sequentially(lengths, config):
    capacity = np.array([config.max_tokens, config.max_documents, config.max_attention])
    free_capacities = []
    placements = {}
    for piece in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[piece], 1, lengths[piece] ** 2])
        residuals = {
            n: (free - demand) / capacity * config.weights
            for n, free in enumerate(free_capacities)
            if all(free >= demand)
        }
        costs = {
            n: (
                residual * (residual if config.rule == "norm" else demand / capacity)
            ).sum()
            for n, residual in residuals.items()
        }
        if not costs:
            free_capacities.append(capacity.copy())
        best_bin = min(costs, key=costs.get, default=len(free_capacities) - 1)
        placements[piece] = best_bin, capacity[0] - free_capacities[best_bin][0]
        free_capacities[best_bin] -= demand
    return [placements[piece] for piece in range(len(lengths))]


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize(
    "limits", [(100, 50, 10_000), (100, 3, 10_000), (100, 50, 3_700)]
)
def test_best_fit_matches_sequential_reference(rule, limits):
    lengths = np.random.default_rng(0).integers(1, 61, 300)
    config = PackingConfig(*limits, (1, 0.5, 0.5), rule)
    assert list(zip(*pack_best_fit(lengths, config))) == pack_sequentially(
        lengths, config
    )


def test_oversized_piece_raises():
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_best_fit(np.array([11]), PackingConfig(max_attention=100))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_concatenated_pieces_match_tokenizer_output(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        *make_edge_case_texts(),
        None,
        "",
        " a" * 15,
        " a" * 16,
        TextGenerator().text(20_000),
    ]
    tokenizer = Tokenizer.from_file(path)
    token_ids_by_doc = [[] for _ in texts]
    for doc_id, piece, start, length, ids in collect_sorted(
        tokenize_pieces(make_documents(spark, texts), path, 2, 16)
    ):
        assert (
            start == len(token_ids_by_doc[doc_id])
            and length == len(ids) // 4
            and (length == 16 or piece == 0 < length < 16)
        )
        token_ids_by_doc[doc_id] += np.frombuffer(ids, ID_TYPE).tolist()
    assert token_ids_by_doc == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_sequences_contain_every_piece_at_its_offset(spark):
    generator = TextGenerator()
    texts = [
        *(generator.text(generator.randrange(900)) for _ in range(200)),
        "twice",
        "twice",
        None,
    ]
    pieces_df = build_training_pieces(
        make_documents(spark, texts, [*range(200), 7, 7, None])
    )
    name_collision_df = pieces_df.withColumns(
        dict.fromkeys(["offset", "serial", "row", "group"], F.lit("x"))
    )
    packed_df = pack_pieces(name_collision_df, PackingConfig(pieces_per_group=100))
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(rows) == pieces_df.count() and {row.serial for row in rows} == {"x"}
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in rows)
    assert sum(map(len, sequences.values())) == sum(4 * row.length for row in rows)
    assert max(map(len, sequences.values())) <= 4 * 1024


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(build_training_pieces(make_documents(spark, []))).collect() == []


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, medium_data):
    pieces = packed_sequences(spark, medium_data).collect()
    lower_bound = max(
        sum(row.length for row in pieces) / 1024,
        sum(row.length > 512 for row in pieces),
    )
    assert len({row.sequence_id for row in pieces}) <= 1.01 * lower_bound
