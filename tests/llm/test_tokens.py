"""Test token counts, token IDs and decoded text using the tokenizers library as the reference."""

import hashlib
import json
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, token_codec
from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.pretokens import END
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_counts import find_single_token_strings
from tests.llm.support import create_documents_df, random_text, read_sample_rows
from tests.support import collect_multiset, create_df, collect_tuples

TEXT_FRAGMENTS = [
    *"ae s'!<|>7\n\t\x1c\x85\xa0Σςİ́ẞ🙂日가",
    "<|endoftext|>",
    "'re",
    "the",
    "aaaaaaaaa",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


@cache
def both(path):
    return Vocabulary.load(path), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_token_ids(path, texts):
    vocabulary, tokenizer = both(path)
    pretokenized = vocabulary.splitter.mark(
        Texts.joining(text.encode() for text in texts)
    )
    tokens, offsets = vocabulary.encode(pretokenized)
    for text, ids in zip(texts, np.split(tokens // 2, offsets[1:-1])):
        assert ids.tolist() == reference_token_ids(tokenizer, text), ascii(text)


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_token_ids_match_reference(tokenizer_file, texts):
    assert_same_token_ids(tokenizer_file, texts)


def test_unicode_normalization_and_pretokenization_match_reference(tokenizer_file):
    code_points = [*range(0xD800), *range(0xE000, 0x10000), *range(0x1F000, 0x1FC00)]
    assert_same_token_ids(
        tokenizer_file,
        [f"a{chr(code)}1{chr(code)}! {chr(code)}" for code in code_points],
    )


@settings(deadline=None, max_examples=60)
@given(TEXTS, st.integers(1, 9))
def test_concatenated_leaves_match_reference_for_any_leaf_size(
    tokenizer_file, text, leaf_bytes
):
    vocabulary, tokenizer = both(tokenizer_file)
    [pretokenized] = vocabulary.splitter.mark(Texts.joining([text.encode()]))
    leaves = token_codec.split_into_leaves(pretokenized, leaf_bytes)
    merged, *rest = (vocabulary.encode(Texts.joining([leaf]))[0] for leaf in leaves)
    for tokens in rest:
        merged = token_codec.concatenate(vocabulary, merged, tokens)
    assert (merged // 2).tolist() == reference_token_ids(tokenizer, text)


def test_distributed_tree_encoding_preserves_all_rows(spark, tokenizer_file):
    vocabulary, tokenizer = both(tokenizer_file)
    unspaced_text = random_text(1, 900).replace(" ", "")
    rows = [
        *[(1, unspaced_text)] * 2,
        (1, "a" * 3001),
        (None, random_text(2, 300)),
        (3, " " * 999),
        (4, None),
    ]
    encoded_df = token_codec.encode(
        create_documents_df(spark, rows), vocabulary, leaf_bytes=150
    )
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in collect_tuples(encoded_df)
    ) == Counter(
        (doc_id, tuple(reference_token_ids(tokenizer, text))) for doc_id, text in rows
    )


def test_queries_match_reference(spark, corpus, tokenizer_file):
    _, tokenizer = both(tokenizer_file)
    counts, digests = Counter(), Counter()
    for doc_id, text in read_sample_rows(corpus, "documents", "doc_id", "text"):
        ids = reference_token_ids(tokenizer, text)
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        counts[doc_id, len((text or "").encode()), len(ids), len(ids) > 2048] += 1
        digests[
            doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in outputs)
        ] += 1
    assert (
        collect_multiset(queries.token_counts(spark, corpus, tokenizer_file)) == counts
    )
    assert (
        collect_multiset(queries.token_digests(spark, corpus, tokenizer_file))
        == digests
    )


def test_decode_skips_invalid_token_ids(spark, tokenizer_file):
    vocabulary, tokenizer = both(tokenizer_file)
    ids_df = create_df(
        spark, [([500, None, -1, 10**6, 127],), (None,)], "ids array<int>"
    )
    decoded = collect_tuples(ids_df.select(token_codec.decode("ids", vocabulary)))
    assert decoded == [(tokenizer.decode([500, 127]),), ("",)]


def test_single_token_strings_exclude_entries_unreachable_by_merges(tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_bytes())
    token_to_id = spec["model"]["vocab"]
    suffix = spec["model"]["end_of_word_suffix"] or ""
    token_to_id["qzqzqz" + suffix] = len(token_to_id)
    single_tokens = find_single_token_strings(Vocabulary(spec)).to_pylist()
    assert b"the" + END in single_tokens and b"qzqzqz" + END not in single_tokens


def test_rejects_unsupported_normalizer(tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_bytes())
    with pytest.raises(ValueError, match="NFKC"):
        Vocabulary(spec | {"normalizer": {"type": "NFKC"}})
