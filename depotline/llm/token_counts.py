"""Token counts of a unigram tokenizer, without building the tokens.

For each distinct word an Aho-Corasick automaton lists every vocabulary piece
that occurs in it, and dynamic programming carries the best score and its
number of pieces from one position to the next.  Ties fall as in the tokenizer:
of equally good ways to reach a position, the one with the longest last piece
stays.
"""

from __future__ import annotations

from collections import defaultdict
from math import log

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.text import utf8_values

#: Stands before every word in the vocabulary.
WORD_START = "▁"
#: A character without a piece scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts one Python worker remembers before it starts afresh.
CACHE_WORDS = 2_000_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with unigram scores.

    Models that carry no probabilities but merge ranks get them from the ranks:
    the piece of rank r counts as 1/(r+1) as frequent as the first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [(model.id_to_piece(i), model.get_score(i)) for i in normal]
    by_rank = all(score == int(score) for _, score in scores)
    return [(piece, -log(1.0 - score) if by_rank else score) for piece, score in scores]


class UnigramCounter(dict):
    """Number of tokens of each word (bytes), remembered per distinct word.

    A character that no piece covers counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        count = self[word] = self.count(WORD_START + word.decode())
        return count

    def count(self, text: str) -> int:
        """Pieces of the best segmentation of ``text``."""
        ending = defaultdict(list)
        single = set()
        for last, found in self.matches.iter(text):
            ending[last].append(found)
            if found[0] == 1:
                single.add(last)
        best, pieces = [0.0], [0]
        for last, char in enumerate(text):
            top, count = None, 0
            # The automaton lists longer matches first; only a better score replaces an earlier one.
            for length, score in ending.get(last, ()):
                score += best[last + 1 - length]
                if top is None or score > top:
                    top, count = score, pieces[last + 1 - length] + 1
            if last not in single:
                score = self.unknown + best[last]
                if top is None or score > top:
                    top, count = score, pieces[last] + len(char.encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]


_COUNTERS: dict[str, UnigramCounter] = {}


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of words and tokens of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Runs of white
    space (space, tab, line ends) separate words and give no token.  Returns
    doc_id, n_words and n_tokens, one row per input row; null and empty texts
    have none.
    """

    @F.arrow_udf("n_words long, n_tokens long")
    def counted(texts: pa.Array) -> pa.Array:
        if model_path not in _COUNTERS:
            _COUNTERS[model_path] = UnigramCounter(read_pieces(model_path))
        counter = _COUNTERS[model_path]
        words = [text.split() for text in utf8_values(texts)]
        tokens = [sum(map(counter.__getitem__, each)) for each in words]
        return pa.StructArray.from_arrays([pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())], names=["n_words", "n_tokens"])

    return docs.select("doc_id", counted.asNondeterministic()("text").alias("n")).select("doc_id", "n.*")
