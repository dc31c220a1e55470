"""Tests for tokenisation, range coding and token file I/O."""

import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shortlist.llm import range_coder, token_files
from shortlist.llm.jobs import encoded_documents
from shortlist.llm.token_files import (
    CorruptBlockError,
    read_token_files,
    write_token_files,
)
from shortlist.llm.tokenizer import (
    DEFAULT_TOKENIZER,
    Encoder,
    load_encoder,
    resolve_vocabulary_path,
)
from shortlist.llm.word_cache import WordCache
from tests.helpers import collect_rows, run_sql
from tests.llm.corpus import documents, reference_token_ids, generate_text

PIECES = [*" \n\t\r\x00\x1c\x85\xa0\u2003\u3000'sléßž×.,1٣語🙂"]
PIECES += ["'ll", "the", "x" * 23, "<|endoftext|>"]


@pytest.fixture(scope="module")
def crowded_encoder() -> Encoder:
    """Return an encoder with a word cache small enough to force frequent evictions."""
    encoder = Encoder(
        resolve_vocabulary_path(None, DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    )
    encoder._cache = WordCache(slot_bits=4, max_ids=300)
    return encoder


@settings(deadline=None, max_examples=300)
@example(["\n\n", "next"])
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), max_size=4)
)
def test_cached_encoding_matches_reference_tokenizer(crowded_encoder, texts):
    ids, offsets = crowded_encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(reference_token_ids, texts)
    )


def test_load_encoder_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(spark, str(resolve_vocabulary_path(None, "word_bpe_49k.json")))


@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, range_coder.MAX_VOCABULARY])
@pytest.mark.parametrize("count", [1, 2, 17, 30_000])
def test_range_coder_round_trip(vocabulary, count):
    rng = np.random.default_rng(count)
    skewed_ids = vocabulary - np.minimum(rng.zipf(1.3, count), vocabulary)
    for ids in (rng.integers(vocabulary, size=count), skewed_ids):
        encoded = range_coder.encode(ids, vocabulary)
        assert np.array_equal(range_coder.decode(encoded, count, vocabulary), ids)


@pytest.mark.parametrize(("order", "most_bits"), [(0, 6.6), (1, 1.2), (2, 2.5)])
def test_range_coder_learns_each_context_order(order, most_bits):
    """Check compression of 64 equally frequent ids that depend on the previous `order` ids."""
    rng, ids = random.Random(1), [0, 1]
    shuffled = rng.sample(range(64), 64)
    for _ in range(200_000):
        ids.append(
            [rng.randrange(64), ids[-1] + 1, shuffled[ids[-1]] + ids[-2]][order] % 64
        )
    assert 8 * len(range_coder.encode(np.array(ids), 50_257)) / len(ids) < most_bits


def test_token_files_round_trip_in_order_with_independently_decodable_blocks(
    spark, tmp_path
):
    rows = [
        (None, None),
        (None, "no id"),
        (-4, ""),
        (1, "again"),
        (1, "again"),
        (1, "other"),
    ]
    rows += [(2, generate_text(2, 30_000)), (3, "\0!<|endoftext|>語🙂")]
    rows += [(doc_id, generate_text(doc_id, 40)) for doc_id in range(4, 60)]
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows[::-1]), path, shards=3, block_ids=500)

    ids = [reference_token_ids(text) + [0] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert (
        sorted(collect_rows(read_token_files(spark, path)), key=lambda row: row[1])
        == expected
    )

    files = sorted((tmp_path / "tokens").glob("part-*"))
    blocks = [
        block for file in files for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert len(files) == 3 and len(blocks) > 10
    stream = np.concatenate([token_files.unpack_block(block).ids for block in blocks])
    assert np.array_equal(stream, np.concatenate(ids))
    for offset in (0, 5, 12, 40, len(blocks[1]) - 1):
        # Simulate corruption by flipping a bit or truncating the block.
        corrupted = bytearray(blocks[1])
        corrupted[offset] ^= 1
        for block in (bytes(corrupted), blocks[1][:offset]):
            with pytest.raises(CorruptBlockError):
                token_files.unpack_block(block)

    write_token_files(documents(spark, []), path)
    assert read_token_files(spark, path).isEmpty()


def test_encoded_documents_job_reports_offset_length_and_checksum(spark, sample_dir):
    expected, start = [], 0
    texts = run_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
    for doc_id, text in texts:
        ids = np.array(reference_token_ids(text) + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(encoded_documents(spark, sample_dir))) == expected
