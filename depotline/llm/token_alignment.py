"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenisations are lists of the byte offsets at which tokens end.  Long stretches are
usually one-to-one: from some token on, the two lists hold the same offsets at a constant
shift between their positions.  The aligner measures such a stretch by comparing spans of
doubling length, and only where the lists differ does it step from token to token until
both end together again, which sets the new shift.

The token pairs that end together are counted over the whole corpus, which shows for each
token of the second tokenizer its usual counterpart in the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotline.llm.text import parts_by_size
from depotline.plans.storage import materialize

#: Neither tokenizer makes a token that spans the start of such a space, so the parts between them are encoded once.
BREAK = re.compile(r" (?<=\S )")
#: Bytes of parts and their alignments that one Python worker remembers before it starts afresh.
CACHE_BYTES = 200_000_000
#: Bytes that an entry takes besides its texts and links.
ENTRY_BYTES = 400
#: Characters of text that are handled together.
BATCH_CHARACTERS = 2_000_000
#: Parts given to the tokenizers in one call.
PARTS_PER_CALL = 200


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two ascending lists of offsets at which both hold the same offset."""
    a_bytes, b_bytes, width = a.tobytes(), b.tobytes(), a.itemsize
    a_list, b_list = a.tolist(), b.tolist()
    i, j, a_len, b_len = 0, 0, len(a), len(b)
    starts, lengths = [], []
    while i < a_len and j < b_len:
        if a_list[i] != b_list[j]:  # a group of several tokens: the side that lags behind moves on
            if a_list[i] < b_list[j]:
                i += 1
            else:
                j += 1
            continue
        run, step, grows, most = 1, 1, True, min(a_len - i, b_len - j)
        while step and run < most:
            x, y, span = (i + run) * width, (j + run) * width, step * width
            if step <= most - run and a_bytes[x : x + span] == b_bytes[y : y + span]:
                run += step
                step = 2 * step if grows else step // 2
            else:
                grows = False
                step //= 2
        starts.append((i, j))
        lengths.append(run)
        i += run
        j += run
    first = np.array(starts, np.int64).reshape(-1, 2)
    inside = np.arange(sum(lengths)) - np.repeat(np.cumsum(lengths) - lengths, lengths) if lengths else np.empty(0, np.int64)
    return tuple(np.repeat(first[:, side], lengths) + inside for side in (0, 1))


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every token of a byte-level vocabulary, whose files write each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    value = {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(hidden)}
    return [bytes(map(value.__getitem__, tokenizer.id_to_token(i))) for i in range(tokenizer.get_vocab_size())]


def _piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece; single bytes are written <0xHH> and spaces as U+2581."""
    text = lambda i: pieces.id_to_piece(i)
    return [bytes([int(text(i)[3:5], 16)]) if pieces.is_byte(i) else text(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


class Part(NamedTuple):
    """Alignment of a part of a text: tokens of both kinds, groups as text, and the pairs of tokens that end together."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


class TokenPair:
    """Aligned tokens of texts under both tokenizers, remembered per part of a text."""

    def __init__(self, byte_path: str, piece_path: str):
        self.bytes = Tokenizer.from_file(byte_path)
        self.bytes.encode_special_tokens = True  # their strings in a text are ordinary text
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.tokens = _byte_level_tokens(self.bytes), _piece_tokens(self.pieces)
        if any(b" " in token.lstrip(b" ") for token in self.tokens[1]):
            raise ValueError(f"{piece_path} has pieces that span words")
        self.lengths = tuple(np.array([len(token) for token in tokens], np.int64) for tokens in self.tokens)
        self.names = tuple([str(i) for i in range(len(tokens))] for tokens in self.tokens)
        self.link_type = "<u4" if len(self.tokens[0]) * len(self.tokens[1]) < 1 << 32 else "<u8"
        self.known: dict[str, Part | None] = {}
        self.held = 0

    def token_ids(self, text: str) -> list[np.ndarray] | None:
        """Ids of both for a space and the text; None if either doesn't spell it out."""
        (encoded,) = self.bytes.encode_batch_fast([" " + text], add_special_tokens=False)
        ids = encoded.ids, self.pieces.encode(text) or [self.pieces.piece_to_id("▁")]
        whole = b" " + text.encode()
        if any(b"".join(map(tokens.__getitem__, own)) != whole for tokens, own in zip(self.tokens, ids)):
            return None
        return [np.array(own, np.int64) for own in ids]

    def align(self, ids: list[np.ndarray], parts: list[str]) -> Iterator[Part]:
        """Align the tokens of some parts that were encoded together."""
        ends = [np.cumsum(length[own]) for length, own in zip(self.lengths, ids)]
        a, b = common_ends(*ends)
        links = (ids[0][a] * len(self.tokens[1]) + ids[1][b]).astype(self.link_type).tobytes()
        width = len(links) // len(a)
        cuts = np.searchsorted(ends[0][a], np.cumsum([1 + len(part.encode()) for part in parts])) + 1
        first, second = ([*map(names.__getitem__, own.tolist())] for names, own in zip(self.names, ids))
        a, b = [0, *(a + 1).tolist()], [0, *(b + 1).tolist()]
        groups = [f"{first[i]}|{second[k]}" if j - i == 1 == m - k else f"{','.join(first[i:j])}|{','.join(second[k:m])}" for i, j, k, m in zip(a, a[1:], b, b[1:])]
        for start, end in zip([0, *cuts.tolist()], cuts.tolist()):
            yield Part(a[end] - a[start], b[end] - b[start], ";".join(groups[start:end]), links[start * width : end * width])

    def learn(self, parts: list[str]) -> None:
        alone = [part for part in parts if not part or part[-1].isspace()]  # last parts of texts
        joined = [part for part in parts if part and not part[-1].isspace()]
        for at in range(0, len(joined), PARTS_PER_CALL):
            some = joined[at : at + PARTS_PER_CALL]
            ids = self.token_ids(" ".join(some))
            if ids is None:
                alone += some
            else:
                self.known.update(zip(some, self.align(ids, some)))
        for part in alone:
            ids = self.token_ids(part)
            self.known[part] = ids and next(self.align(ids, [part]))
        self.held += sum(ENTRY_BYTES + 8 * len(part) for part in parts)

    def align_texts(self, texts: list[str]) -> Iterator[Part]:
        """The alignment of every text; an empty text and one that a tokenizer doesn't spell out have no tokens."""
        split = [BREAK.split(text) for text in texts]
        if self.held > CACHE_BYTES:
            self.known, self.held = {}, 0
        self.learn(list(set().union(*split).difference(self.known)))
        for text, parts in zip(texts, split):
            found = [*map(self.known.__getitem__, parts)]
            if text and None not in found:
                n_a, n_b, groups, links = zip(*found)
                yield Part(sum(n_a), sum(n_b), ";".join(groups), b"".join(links))
            else:
                yield Part(0, 0, "", b"")


_PAIRS: dict[tuple[str, str], TokenPair] = {}


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer with those of a sentencepiece model.

    ``docs`` needs doc_id and text; other columns are ignored.  Both tokenise a space and the text.
    Returns, one row per input row, doc_id, n_a, n_b (tokens), n_groups, groups (ids of the tokens between two
    common ends, as ``a1,a2|b1;a3|b2,b3``) and links (the pairs that end together, sorted, as
    little-endian unsigned integers first * pieces + second, 32 bits where they fit, else 64).
    Null and empty texts, and texts that the tokens don't spell out byte for byte, have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_path, piece_path
        pair = _PAIRS[key] = _PAIRS.get(key) or TokenPair(*key)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for part in parts_by_size(texts, BATCH_CHARACTERS):
                found = [*pair.align_texts(texts[part])]
                links = [np.sort(np.frombuffer(own.links, pair.link_type)) for own in found]
                rows = [(own.n_a, own.n_b, len(linked), own.groups, linked.tobytes()) for own, linked in zip(found, links)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(),) * 3 + (pa.string(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start : part.stop], *columns], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def _sum_by_pair(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def rate_links(aligned: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Compare the links of each document with those of the whole corpus.

    Adds n_best (links whose pair is the most frequent one of its second token, ties included) and
    count_sum (corpus-wide counts of all links) to the columns of ``aligned``, without links.
    Tokens that end together spell out the same bytes, so one is the end of the other.  The
    vocabularies alone therefore bound the number of different pairs, at the sum of all their tokens' lengths;
    their counts are small enough for the driver and for every task.
    """
    table = materialize(aligned, "token_links")
    pair = TokenPair(byte_path, piece_path)
    kind, seconds = pair.link_type, len(pair.tokens[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = np.empty(0, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in parts_by_size(texts, 4 * BATCH_CHARACTERS):
                found, times = np.unique(np.frombuffer(b"".join(texts[part]), kind), return_counts=True)
                pairs, counts = _sum_by_pair(np.append(pairs, found.astype(np.int64)), np.append(counts, times))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])

    total = table.select("links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).toArrow()
    pairs, counts = _sum_by_pair(*(total.column(name).to_numpy() for name in ("pair", "links")))
    highest = np.zeros(seconds, np.int64)
    np.maximum.at(highest, pairs % seconds, counts)
    known = table.sparkSession.sparkContext.broadcast((pairs.astype(kind), counts, counts == highest[pairs % seconds]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            links = batch.column(batch.num_columns - 1).to_pylist()
            at = [np.searchsorted(pairs, np.frombuffer(own, kind)) for own in links]
            sums = [pa.array([int(values[own].sum()) for own in at], pa.int64()) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], names=[*batch.schema.names[:-1], "n_best", "count_sum"])

    kept = table.select(*[name for name in table.columns if name != "links"], "links")
    schema = kept.drop("links").schema.add("n_best", "long").add("count_sum", "long")
    return kept.mapInArrow(rate, schema)
