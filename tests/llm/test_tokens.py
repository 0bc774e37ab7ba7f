import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from tokenizers import Tokenizer

from climalake.llm.pair_merging import decode_texts, encode_texts, merger
from climalake.llm.token_counts import count_tokens, tokenizer_version
from climalake.llm.token_files import read_token_files, with_checksums, write_token_files
from climalake.llm.words import WordTokens

PIECES, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


@pytest.fixture(scope="module")
def word_tokenizer():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_counts_equal_the_library(request, table, tokenizer_dir, scratch):
    docs = request.getfixturevalue(table)
    path = os.path.join(tokenizer_dir, PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, scratch).collect()}
    assert got == {r.doc_id: (len((r.text or "").encode()), len(library.encode(r.text or "")))
                   for r in docs.collect()}


def test_cache_holds_each_text_once_and_is_used_again(spark, odd_docs, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, PIECES)
    first = count_tokens(odd_docs, path, scratch).collect()
    stored = spark.read.parquet(scratch + "/tokenizer=" + tokenizer_version(path))
    texts = odd_docs.selectExpr("count(distinct coalesce(text, ''))").first()[0]
    assert stored.count() == texts
    assert sorted(count_tokens(odd_docs, path, scratch).collect()) == sorted(first)
    assert stored.sparkSession.read.parquet(scratch + "/tokenizer=" + tokenizer_version(path)).count() == texts


def test_counts_of_documents_without_an_id(spark, tokenizer_dir, scratch):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, "c"), (1, "c")], "doc_id long, text string")
    got = count_tokens(docs, os.path.join(tokenizer_dir, PIECES), scratch).collect()
    assert sorted((r.doc_id is None, r.n_bytes) for r in got) == [(False, 1), (True, 1), (True, 3), (True, 3)]


def test_counts_of_no_documents(no_docs, tokenizer_dir, scratch):
    assert count_tokens(no_docs, os.path.join(tokenizer_dir, PIECES), scratch).count() == 0


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_encoding_and_decoding_equal_the_library(request, table, tokenizer_dir, word_tokenizer):
    docs = request.getfixturevalue(table)
    path = os.path.join(tokenizer_dir, WORDS)
    got = {r.doc_id: (r.ids, r.decoded) for r in decode_texts(encode_texts(docs, path), path).collect()}
    for row in docs.collect():
        ids = word_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert got.pop(row.doc_id) == (ids, word_tokenizer.decode(ids, skip_special_tokens=False))
    assert not got


def test_merging_odd_words(tokenizer_dir, word_tokenizer):
    words = ["It's", "we'll'd", "ΑΣ", "a<|endoftext|>B", "é", "é", "x\x1cy", "数学123", "a" * 300,
             "ab" * 200, "!!!!!????", "👍🏽ok", "</w>", "ﬁne", "ẞß", "\x00", "%%%$$$", "<|startoftext|"]
    expected = [word_tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert merger(os.path.join(tokenizer_dir, WORDS)).encode_words(words) == expected


def test_word_memory_is_emptied_without_changing_results():
    words = WordTokens(lambda new: [[len(w)] for w in new], limit=2)
    for _ in range(3):
        assert words.of_texts(["a bb ccc", "", "dddd a"]) == [
            np.array(x, "<u4").tobytes() for x in ([1, 2, 3], [], [4, 1])]


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_token_files_hold_the_stream_in_order(spark, request, table, tokenizer_dir, word_tokenizer, scratch):
    docs = request.getfixturevalue(table)
    write_token_files(docs, os.path.join(tokenizer_dir, WORDS), scratch + "/ids")
    got = {r.doc_id: r[1:] for r in with_checksums(read_token_files(spark, scratch + "/ids")).collect()}
    start = 0
    for row in sorted(docs.select("doc_id", "text").collect()):
        ids = [*word_tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert got.pop(row.doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got
    plan = read_token_files(spark, scratch + "/ids").where("doc_id = 3") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,3)" in plan


def test_token_files_of_no_documents(spark, no_docs, tokenizer_dir, scratch):
    write_token_files(no_docs, os.path.join(tokenizer_dir, WORDS), scratch + "/ids")
    assert with_checksums(read_token_files(spark, scratch + "/ids")).count() == 0


def test_word_memory_gives_the_library_s_ids_for_mixed_punctuation(tokenizer_dir):
    path = os.path.join(tokenizer_dir, WORDS)
    library = Tokenizer.from_file(path)
    chance = random.Random(5)
    # Made-up fragments around endings, special strings, composed letters and odd white space.
    parts = ["a", "B", "don't", "'s", "'S", "&", "!", ".", ",", "<", "|", ">", "<|endoftext|>",
             "<|ENDOFTEXT|>", " ", "\n", "\x1c", "　", "é", "̸", "=", "İ", "Σ", "23", "中"]
    words = WordTokens(merger(path).encode_words, limit=50)
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of_texts([text])[0], "<u4").tolist() == ids, repr(text)


def test_words_whose_proposal_fails_are_merged_together(tokenizer_dir, word_tokenizer, monkeypatch):
    encoder = merger(os.path.join(tokenizer_dir, WORDS))
    chance = random.Random(7)
    # Made-up words of few letters, so that rules overlap.
    words = ["".join(chance.choices("aehst!-", k=chance.randint(1, 40))) for _ in range(3000)]
    expected = [word_tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    monkeypatch.setattr(encoder, "_merged", None)
    assert encoder.encode_words(words) == expected
