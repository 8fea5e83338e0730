"""Language-model scores of texts: word frequencies mixed with a self-attention model.

Word counts come from all training documents.  The frequent words go to every
task; counts of the others are joined to the documents that hold them.  The
attention model learns from all of them too: Spark counts which subwords follow
each other, and the other weights are fitted in rounds, in which every task
learns from its own documents and the weights of all tasks are averaged.

The attention model says which class of subwords follows the text so far.  From
there a word is either picked whole, by its frequency among the words that begin
with this class, or spelled subword by subword.  The probability of a word is a
mixture of both; a word that the training documents don't hold can only be spelled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm import attention
from depotline.llm.attention import AttentionModel
from depotline.llm.text import utf8_values
from depotline.plans.storage import materialize

#: Most frequent words that every task holds, some 5 MB; the others are joined, with the same result.
FREQUENT_WORDS = 200_000
#: Times that the weights of all tasks are averaged.
ROUNDS = 8
#: Windows of text to learn from at least; a smaller corpus is read several times.
LEAST_WINDOWS = 150_000
#: Pairs of subwords counted before a partition hands them on.
PAIRS_AT_ONCE = 2_000_000
#: Part of the mixture that picks whole words.
WHOLE_SHARE = 0.5
#: Distinct words counted before a partition hands them on, and remembered while scoring.
CACHE_WORDS = 300_000
#: Documents scored together.
DOCUMENTS_AT_ONCE = 100


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts in lower case, one text after another, and how many each text has."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, before = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    real = pc.not_equal(words, "")  # white space at the beginning or end leaves an empty part
    kept = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    ends = kept[before - before[0]]
    return words.filter(real).cast(pa.binary()).dictionary_encode(), np.diff(ends)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in utf8_values(batch.column(0)):
            counts.update(text.lower().split())
        if len(counts) > CACHE_WORDS:
            yield rows()
            counts.clear()
    yield rows()


@cache
def _subwords(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _subword_counter(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns word counts into counts of the subwords that spell the words, and of those that begin them.

    The latter are numbered on from the size of the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _subwords(path)
        size = model.get_piece_size()
        counts = np.zeros(2 * size, np.int64)
        for batch in batches:
            spelled, words = _spell(model, batch.column(0).to_pylist()), batch.column(1).to_numpy(zero_copy_only=False)
            np.add.at(counts, np.array([size + ids[0] for ids in spelled], np.int64), words)
            times = np.repeat(words, [len(ids) for ids in spelled])
            np.add.at(counts, np.fromiter(chain.from_iterable(spelled), np.int64, len(times)), times)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["subword", "n"])

    return count


def _spell(model: sentencepiece.SentencePieceProcessor, words: list[bytes]) -> list[list[int]]:
    return [ids or [model.unk_id()] for ids in model.encode([w.decode() for w in words], num_threads=1)]


class WordTable:
    """Subword ids and frequency of each word, numbered as they appear."""

    def __init__(self, path: str, frequent: dict[bytes, int]):
        self.model, self.frequent = _subwords(path), frequent
        self.clear()

    def clear(self) -> None:
        # Number 0 is the end of a text, which is no word.
        self.number: dict[bytes, int] = {}
        self.words = [b""]
        self.ids, self.lengths, self.counts = np.array([self.model.eos_id()], np.int32), np.ones(1, np.int64), np.zeros(1)
        self.starts = np.zeros(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        if not words:
            return
        spelled = _spell(self.model, words)
        self.number.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.words += words
        lengths = np.fromiter(map(len, spelled), np.int64, len(words))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(spelled), np.int32, int(lengths.sum())))
        self.counts = np.append(self.counts, [self.frequent.get(word, 0) for word in words])

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words and ends of some texts, one text after another, and how many each text has."""
        words, sizes = _split(texts)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.number]
        if len(self.number) + len(new) > CACHE_WORDS:
            self.clear()
            new = distinct
        self.learn(new)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        return np.insert(numbers[words.indices.to_numpy()], np.cumsum(sizes), 0), sizes + 1

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of some words, one word after another, and how many each word has."""
        lengths = self.lengths[numbers]
        shift = self.starts[numbers] - (np.cumsum(lengths) - lengths)
        return self.ids[np.arange(lengths.sum()) + np.repeat(shift, lengths)], lengths


def _scorer(path: str, shared: Broadcast, ends: int, space: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives for each row its number of tokens, the scores of its frequent words and end, and its other words.

    Each of the others comes with two natural logarithms: the share of the mixture that
    spells it, and the share that picks it whole, which is still to be multiplied by its count.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, model, first_counts = shared.value
        words_of_class = np.maximum(np.bincount(model.class_of, first_counts, len(model.class_counts)), 1)
        table = WordTable(path, frequent)
        for received in batches:
            for at in range(0, received.num_rows, DOCUMENTS_AT_ONCE):
                batch = received.slice(at, DOCUMENTS_AT_ONCE)
                word, sizes = table.look_up(batch.column(1))
                first = np.cumsum(sizes) - sizes
                subwords, subword_count = table.spell(word)
                start = np.cumsum(subword_count) - subword_count
                classes = model.score(subwords, np.add.reduceat(subword_count, first))
                spelled = np.add.reduceat(classes + model.share[subwords], start)
                count = table.counts[word]
                end = first + sizes - 1
                frequent_word = count > 0
                whole = classes[start] - np.log(words_of_class[model.class_of[subwords[start]]]) + np.log(WHOLE_SHARE)
                mixed = spelled + np.log(1 - WHOLE_SHARE)
                mixed[end] = spelled[end]
                known = frequent_word.copy()
                known[end] = True
                rare = np.flatnonzero(~known)
                rare_words = pa.StructArray.from_arrays(
                    [pa.array([table.words[i] for i in word[rare].tolist()], pa.binary()), pa.array(mixed[rare]), pa.array(whole[rare])],
                    names=["word", "spelled", "whole"],
                )
                rare_ends = np.searchsorted(rare, np.append(first, len(word)))
                mixed[frequent_word] = np.logaddexp(mixed[frequent_word], whole[frequent_word] + np.log(count[frequent_word]))
                count[end] = ends
                frequency = np.log10((count + 0.5) / space)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(sizes),
                        pa.array(np.add.reduceat(known.astype(np.int64), first)),
                        pa.array(np.add.reduceat(np.where(known, frequency, 0.0), first)),
                        pa.array(np.add.reduceat(np.where(known, mixed, 0.0), first) / np.log(10)),
                        pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), rare_words),
                    ],
                    names=["doc_id", "n_tokens", "n_frequent", "frequent_score", "known_score", "rare"],
                )

    return score


def _encoder(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns texts into subword ids, stored as 32-bit numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(path, {})
        for received in batches:
            for at in range(0, received.num_rows, DOCUMENTS_AT_ONCE):
                batch = received.slice(at, DOCUMENTS_AT_ONCE)
                numbers, sizes = table.look_up(batch.column(0))
                subwords, lengths = table.spell(numbers)
                ends = np.cumsum(lengths)[np.cumsum(sizes) - 1]
                ids = np.split(subwords.astype("<i4"), ends[:-1])
                windows = [-(-len(i) // attention.STRIDE) for i in ids]
                yield pa.RecordBatch.from_arrays([pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(windows, pa.int64()), batch.column(1)], names=["ids", "windows", "part"])

    return encode


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for received in batches:
        for at in range(0, received.num_rows, DOCUMENTS_AT_ONCE):
            values = received.column(0).slice(at, DOCUMENTS_AT_ONCE).to_pylist()
            yield np.frombuffer(b"".join(values), "<i4").astype(np.int64), np.array([len(v) // 4 for v in values])


def _pair_counter(subwords: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts which subwords follow each other; the first one of a text follows the end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs // subwords), pa.array(pairs % subwords), pa.array(n)], names=["before", "after", "n"])

        gathered, size = [np.zeros(0, np.int64)], 0
        for ids, _ in _sequences(batches):
            # Every text ends with the end token, so the one before it gives the first pair.
            gathered.append(np.append(end, ids[:-1]) * subwords + ids)
            size += len(ids)
            if size > PAIRS_AT_ONCE:
                yield rows()
                gathered, size = [np.zeros(0, np.int64)], 0
        yield rows()

    return count


def _follow_counter(input_of: np.ndarray, class_of: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums counts of pairs by input of the model and class that follows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((input_of.max() + 1) * attention.CLASSES, np.int64)
        for batch in batches:
            before, after, n = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            np.add.at(sums, input_of[before] * attention.CLASSES + class_of[after], n)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], names=["cell", "n"])

    return count


def _learner(shared: Broadcast, passes: int, rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fits the weights to the texts of a partition and gives them, with the number of windows they come from."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replace(shared.value)
        windows = attention.learn(model, _sequences(batches), passes, rate)
        if windows:
            values = np.concatenate([model.weights[name].ravel() for name in attention.fitted(model)]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), windows))], names=["place", "value", "windows"])

    return fit


def _filled(sums: DataFrame, size: int) -> np.ndarray:
    """An array from rows of place and value; other places are 0."""
    table, result = sums.toArrow(), np.zeros(size)
    result[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return result


def _fit(learned: DataFrame, counts: np.ndarray, path: str) -> AttentionModel:
    """Fit the attention model to all texts, given the counts of all subwords."""
    context, end, size = learned.sparkSession.sparkContext, _subwords(path).eos_id(), len(counts)
    parted = learned.select("text", (F.monotonically_increasing_id() % ROUNDS).alias("part"))
    encoded = materialize(parted.mapInArrow(_encoder(path), "ids binary, windows long, part long"), "subwords")
    pairs = encoded.select("ids").mapInArrow(_pair_counter(size, end), "before long, after long, n long")
    pairs = materialize(pairs.groupBy("before", "after").agg(F.sum("n").alias("n")), "subword_pairs")

    # Slots of a subword: the markers before it and any other, then the same after it.
    slots = attention.MARKERS + 1
    marker = F.array(*[F.lit(int(i)).cast("long") for i in attention.markers(counts)])
    slot = lambda of, name: (F.col(of) * 2 * slots + F.array_position(marker, F.col(name))).alias("cell")
    around = pairs.select(slot("after", "before"), "n").unionByName(pairs.select((slot("before", "after") + slots).alias("cell"), "n"))
    around = _filled(around.groupBy("cell").agg(F.sum("n")), size * 2 * slots).reshape(size, -1)

    model = attention.new_model(counts, around.astype(np.float32))
    input_of = model.input_of.copy()
    input_of[end] = model.padding - 1  # the beginning of a text
    shape = model.weights["next"].shape
    followed = pairs.mapInArrow(_follow_counter(input_of, model.class_of), "cell long, n long").groupBy("cell").agg(F.sum("n"))
    attention.set_next(model, _filled(followed, shape[0] * shape[1]).reshape(shape))

    windows = encoded.agg(F.sum("windows")).first()[0] or 0
    passes = -(-LEAST_WINDOWS // max(windows, 1))
    # Each round reads another part of a large corpus, and all of a small one.
    parts = max(1, ROUNDS // passes)
    for at in range(ROUNDS if windows else 0):
        shared = context.broadcast(model)
        texts = encoded.where(F.col("part") % parts == at % parts).select("ids")
        fit = _learner(shared, -(-passes * parts // ROUNDS), 0.01 * (1 - at / ROUNDS))
        weights = texts.mapInArrow(fit, "place long, value double, windows long").groupBy("place").agg(F.sum(F.col("value") * F.col("windows")) / F.sum("windows"))
        names = attention.fitted(model)
        sizes = [model.weights[name].size for name in names]
        values = _filled(weights, sum(sizes))
        if values.any():
            new = {name: value.reshape(model.weights[name].shape).astype(np.float32) for name, value in zip(names, np.split(values, np.cumsum(sizes)[:-1]))}
            model = replace(model, weights=model.weights | new)
        shared.destroy()
    return model


def _least_frequent(counts: DataFrame) -> int:
    """The smallest count such that at most ``FREQUENT_WORDS`` words have it or a larger one."""
    left, least = FREQUENT_WORDS, 2**62
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        left -= row.words
        if left < 0:
            break
        least = row.n
    return least


def score_texts(docs: DataFrame, training: Column, subword_model: str) -> DataFrame:
    """Score every text by word frequency and by the language model.

    ``docs`` needs doc_id and text; other columns are ignored.  The rows for
    which ``training`` holds teach the word counts and the model.  Texts are
    read as words with A to Z in lower case, followed by one end token.
    Returns, one row per input row: doc_id, n_tokens, n_known (tokens that the
    training texts hold), train_tokens, base_score (log10 probability from
    smoothed word frequencies) and score (log10 probability of the model).

    A null or empty text is only the end token.  Without a training document
    every token is unknown and the model knows no word.
    """
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = narrow.where("training").select("text")
    counts = materialize(learned.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = learned.count()
    total, distinct = words + texts, distinct + (texts > 0)
    space = total + 0.5 * (distinct + 1)
    top = {bytes(row.word): row.n for row in counts.where(F.col("n") >= _least_frequent(counts)).toLocalIterator()}
    found = np.zeros(2 * _subwords(subword_model).get_piece_size())
    for row in counts.mapInArrow(_subword_counter(subword_model), "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).collect():
        found[row.subword] = row.n
    subwords, first_counts = np.split(found, 2)
    subwords[_subwords(subword_model).eos_id()] += texts
    model = _fit(learned, subwords, subword_model)
    shared = docs.sparkSession.sparkContext.broadcast((top, model, first_counts))
    scorer = _scorer(subword_model, shared, texts, space)
    schema = "doc_id long, n_tokens long, n_frequent long, frequent_score double, known_score double, rare array<struct<word binary, spelled double, whole double>>"
    scored = narrow.select(F.col("doc_id").cast("long"), "text").mapInArrow(scorer, schema)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text_scores")
    rare = scored.select("row", F.inline("rare"))
    picked = F.col("whole") + F.log("n")
    # The logarithm of the sum of both shares, without leaving the range of numbers.
    mixed = F.greatest("spelled", picked) + F.log1p(F.exp(-F.abs(F.col("spelled") - picked)))
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / space)).alias("rare_frequency"),
        (F.sum(F.when(F.col("n") > 0, mixed).otherwise(F.col("spelled"))) / math.log(10)).alias("rare_score"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0))
    end_known = 0 if texts else -1
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + zero("rare_known") + end_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + zero("rare_frequency")).alias("base_score"),
        (F.col("known_score") + zero("rare_score")).alias("score"),
    )
