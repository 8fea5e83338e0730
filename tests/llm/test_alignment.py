"""Token alignment against a plain version of it."""

import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from depotline.llm import token_alignment

TEXTS = [
    None, "", " ", "a ", "  a  b \n c\n\n  d", "<s> <|endoftext|> <0x41> internationalisation", "a▁b", "é ﬁ　x  y", "\x00 a",
    "tab\t\t x\r\n  y ", "a  b\x1c c\x85 d", "🤗 🤗🤗  ", "word " * 30_000, "x" * 50_000, "unrecognisable words, unrecognisable!",
]


@given(st.lists(st.integers(1, 400), unique=True), st.lists(st.integers(1, 400), unique=True))
def test_common_ends(a, b):
    a, b = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    i, j = token_alignment.common_ends(a, b)
    assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_long_equal_stretches():
    a = np.arange(1, 5_000)
    i, j = token_alignment.common_ends(a, np.delete(a, [10, 11, 3_000]))
    assert len(i) == 4_996 and (np.unique(i - j) == [0, 2, 3]).all()


@pytest.fixture(scope="module")
def paths():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _plain(pair, text):
    """Groups and links of a text that is tokenised as a whole."""
    text = text or ""
    first, second = pair.bytes.encode(" " + text, add_special_tokens=False).ids, pair.pieces.encode(text)
    whole = b" " + text.encode()
    spelled = [b"".join(tokens[i] for i in ids) for tokens, ids in zip(pair.tokens, (first, second))]
    if not text or spelled != [whole, whole]:
        return "", []
    ends = [np.cumsum([len(tokens[i]) for i in ids]).tolist() for tokens, ids in zip(pair.tokens, (first, second))]
    places = [{end: at + 1 for at, end in enumerate(own)} for own in ends]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = places[0][end], places[1][end]
        groups.append(",".join(map(str, first[i:k])) + "|" + ",".join(map(str, second[j:m])))
        links.append((first[k - 1], second[m - 1]))
        i, j = k, m
    return ";".join(groups), links


def test_documents_equal_plain_alignment(spark, paths):
    docs = spark.createDataFrame([(i, text, "old", 1) for i, text in enumerate(TEXTS)] + [(14, TEXTS[14], "old", 1)], "doc_id long, text string, groups string, n_a int")
    pair = token_alignment.TokenPair(*paths)
    plain = {i: _plain(pair, text) for i, text in enumerate(TEXTS)}
    aligned = token_alignment.align_tokens(docs, *paths)
    rows = token_alignment.rate_links(aligned, *paths).collect()
    assert len(rows) == len(TEXTS) + 1
    counts = {}
    for link in [link for i in [*plain, 14] for link in plain[i][1]]:
        counts[link] = counts.get(link, 0) + 1
    highest = {}
    for (_, second), count in counts.items():
        highest[second] = max(count, highest.get(second, 0))
    for row in rows:
        groups, links = plain[row.doc_id]
        assert (row.groups, row.n_groups, row.count_sum) == (groups, len(links), sum(counts[link] for link in links))
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    assert {row.doc_id: row.n_a for row in rows}[0] == 0 and plain[6] == ("", [])


def test_no_documents(spark, paths):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.rate_links(token_alignment.align_tokens(none, *paths), *paths).collect() == []
