"""Packing of tokenised documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into as many full sequences as fit and then into
pieces whose lengths are the powers of two in the binary form of the rest.
Every piece is a sequence of its own, so no sequence crosses documents and none
needs padding.  Training batches take sequences of one length, which
``write_buckets`` puts into one folder each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from depotline.llm.text import utf8_values

#: Distinct words whose token ids one Python worker remembers before it starts afresh.
CACHE_WORDS = 1_600_000
#: Input rows whose pieces are handed on together.
ROWS_PER_BATCH = 500
#: Words given to the tokenizer in one call.
WORDS_PER_CALL = 100
#: Stands between them; a single token, and no part of ordinary text.
SEPARATOR = b" \x01 "
#: The same between words of the letters a to z only.
PLAIN_SEPARATOR = b" . "
PUNCTUATION = punctuation.encode()


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document, longest first; ``longest`` is a power of two."""
    rest = tokens % longest
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return [longest] * (tokens // longest) + powers


def _ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids  # without offsets, which cost time


def _plain_tokenizer(path: str) -> Tokenizer | None:
    """The tokenizer without the steps that leave words of the letters a to z as they are; None if a step changes them."""
    tokenizer = Tokenizer.from_file(path)
    normalizer, cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
    kept = normalizer is None or normalizer.normalize_str(ascii_lowercase) == ascii_lowercase
    if not kept or cutter is None or [part for part, _ in cutter.pre_tokenize_str(ascii_lowercase)] != [ascii_lowercase]:
        return None
    tokenizer.normalizer, tokenizer.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
    return tokenizer if len(_ids(tokenizer, PLAIN_SEPARATOR)) == 1 else None


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join or look across white space.

    Each distinct word goes through the tokenizer once; ids are kept as
    little-endian unsigned 32-bit integers.  Where the tokenizer always cuts between
    a letter or digit and the punctuation after it, words that differ only in
    their last punctuation, such as ``end.`` and ``end,``, share that one time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.plain = _plain_tokenizer(path)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        cutter = self.tokenizer.pre_tokenizer
        self.cuts = cutter is not None and all(
            [part for part, _ in cutter.pre_tokenize_str(last + mark)] == [last, mark] for last in ascii_letters + digits for mark in punctuation
        )

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        joined = b" ".join(words)
        if any(token in joined for token in self.special):
            whole = [word for word in words if any(token in word for token in self.special)]
            self._tokenize(whole)
            words = list(set(words).difference(whole))
        if not self.cuts:
            return self._tokenize(words)
        stems = [word.rstrip(PUNCTUATION) for word in words]
        ended = [(word, stem, word[len(stem) :]) for word, stem in zip(words, stems) if stem != word and stem[-1:].isalnum()]
        new = set(words).difference([word for word, _, _ in ended])
        new.update([stem for _, stem, _ in ended], {end for _, _, end in ended})
        self._tokenize([word for word in new if word not in self.known])
        self.known.update([(word, self.known[stem] + self.known[end]) for word, stem, end in ended])

    def _tokenize(self, words: list[bytes]) -> None:
        if self.plain is not None:
            self._spell(self.plain, PLAIN_SEPARATOR, [word for word in words if word.isalpha() and word.islower()])
            words = [word for word in words if not (word.isalpha() and word.islower())]
        self._spell(self.tokenizer, SEPARATOR, words)

    def _spell(self, tokenizer: Tokenizer, between: bytes, words: list[bytes]) -> None:
        (separator,) = _ids(tokenizer, between)
        for at in range(0, len(words), WORDS_PER_CALL):
            part = words[at : at + WORDS_PER_CALL]
            ids = np.array(_ids(tokenizer, between.join(part)), "<u4")
            cuts = np.flatnonzero(ids == separator)
            if len(cuts) == len(part) - 1:
                ends = [*(4 * cuts).tolist(), 4 * len(ids)]
                ids = ids.tobytes()
                self.known.update((word, ids[a:b]) for word, a, b in zip(part, [0, *(end + 4 for end in ends)], ends))
            else:  # a word holds the separator itself
                self.known.update((word, np.array(_ids(tokenizer, word), "<u4").tobytes()) for word in part)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if self.lowers:  # fewer distinct words; special tokens are found before letters are lowered
            lowered = [text.lower() for text in texts]
            texts = [text if any(token in low for token in self.special) else low for text, low in zip(texts, lowered)]
        split = [text.split() for text in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + 2 * len(new) > CACHE_WORDS:  # each may bring its stem
            self.known = {word: self.known[word] for word in words.difference(new)}
        self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _cutter(tokenizer_path: str, end_id: int, longest: int, id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _TOKENIZERS:
            _TOKENIZERS[tokenizer_path] = WordTokenizer(tokenizer_path)
        tokenizer = _TOKENIZERS[tokenizer_path]
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                rows, starts, lengths, pieces, totals = [], [], [], [], []
                for row, ids in enumerate(tokenizer.encode(utf8_values(batch.column(1)))):
                    ids += end
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        pieces.append(ids[4 * start : 4 * (start + length)])
                        totals.append(len(ids) // 4)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())).cast(id_type),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(pieces, pa.binary()),
                        pa.array(totals, pa.int64()),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return cut


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row
    per piece: doc_id, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit token ids), doc_tokens (with the end
    token), sequence_id and offset (always 0: a piece fills its sequence).

    A null text counts as empty and gives one piece, the end token.  Repeated
    rows and rows with a null doc_id are packed like any other row.  The
    tokenizer must treat white space as a word boundary and emit no token for it.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    pieces = narrow.mapInArrow(_cutter(tokenizer_path, end_id, longest, pa.int64()), schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, from which batches of equal length are read."""
    pieces.write.partitionBy("length").parquet(path)
