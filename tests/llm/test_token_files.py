"""Token files against ids that the tokenizers library gives for each whole text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dealscan.llm.token_files import BATCH, TokenFile, read_vocabulary, token_file_documents, write_token_files
from dealscan.session import work_path

# Made up for the test: composed and single accents, special tokens as text, odd blanks, a word longer than remembered ones.
TEXTS = ["It's A small text", None, "", "  \n\t ", "été ́x <|endoftext|> a<|endoftext|>b", "ΟΔΟΣ ὈΔΥΣΣΕΎΣ 12345 x y z\x1cw",
         "日本語のテキスト。" * 40, "word " * 9000, "👩‍🚒🔥 don't DON'T", "It's A small text", "x" * 700 + " end"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("word_bpe_49k.json")


def expected(vocabulary, texts):
    library = Tokenizer.from_str(vocabulary)
    return [np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], np.uint32) for t in texts]


@pytest.mark.parametrize("by_word", [True, False])
def test_files_hold_the_ids_of_every_text(spark, vocabulary, by_word):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows[::-1], "doc_id long, text string, ids string").repartition(3)
    manifest = write_token_files(frame, work_path(spark, "test_tokens"), vocabulary, 2, length=16, by_word=by_word)
    ids = expected(vocabulary, TEXTS)
    start = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).tolist()
    found = sorted(map(tuple, token_file_documents(manifest).collect()))
    assert found == [(i, start[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)]

    stream = []
    for row in manifest.orderBy("part").collect():
        file = TokenFile(row.file)
        assert len(file) == row.sequences
        for i in range(len(file)):
            sequence, mask = file[i]
            mask = mask.to_numpy(zero_copy_only=False)
            assert len(sequence) == len(mask) == 16
            assert mask.all() or i == len(file) - 1
            stream.append(sequence[mask])
    assert np.array_equal(np.concatenate(stream), np.concatenate(ids))


def test_sequences_are_views_of_the_mapped_file(spark, vocabulary):
    frame = spark.createDataFrame([(1, "a b c " * 40 * BATCH)], "doc_id long, text string")
    file = TokenFile(write_token_files(frame, work_path(spark, "test_tokens"), vocabulary, 2, length=32).first().file)
    before = pa.total_allocated_bytes()
    ids, mask = file[BATCH + 1]
    assert not ids.flags.owndata and ids.dtype == np.uint16 and len(mask) == 32
    assert pa.total_allocated_bytes() == before
    with pytest.raises(IndexError):
        file[len(file)]


def test_repeated_and_null_keys_and_empty_tables(spark, vocabulary):
    frame = spark.createDataFrame([(None, "a"), (5, "b c"), (5, "b c"), (5, "d")], "doc_id long, text string")
    found = token_file_documents(write_token_files(frame, work_path(spark, "test_tokens"), vocabulary, 2)).orderBy("start").collect()
    assert [r.key for r in found] == [None, 5, 5, 5]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    assert token_file_documents(write_token_files(frame.limit(0), work_path(spark, "test_tokens"), vocabulary, 2)).collect() == []
