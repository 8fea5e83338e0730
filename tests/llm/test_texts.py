"""The parts of the corpus operators that work on single texts, against plain versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from depotline.llm import attention, credentials, exact_duplicates, language_model, near_duplicates, packing, page_text, quality, source_mix, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def _texts(parts, count, longest=14, seed=1):
    chance = random.Random(seed)
    return ["".join(chance.choice(parts) for _ in range(chance.randint(0, longest))) for _ in range(count)]


def test_secret_spans_equal_separate_searches():
    # Made-up credentials.
    parts = ["token", "secret", "=", ":", " ", '"', "'", "api_key", "PassWord", "abcdef", "0123456789", "é", "AKIA", "ABCDEFGHIJKL", "f" * 31, "f" * 32, "\n", "ſecret"]
    patterns = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
        ("access", re.compile("(AKIA[A-Z0-9]+)"), 1, 16),
        ("hex", re.compile("([0-9a-f]+)"), 1, 32),
    ]
    finder = credentials.SecretFinder(credentials.BASE_RULES)
    for text in _texts(parts, 5000):
        expected = sorted((m.start(), order, m.end(), kind) for order, (kind, p, group, least) in enumerate(patterns) for m in p.finditer(text) if len(m[group]) >= least)
        assert finder.spans(text.encode()) == [(start, end, kind) for start, _, end, kind in expected], text


@needs_tokenizers
def test_token_counts_equal_the_tokenizer():
    pieces = token_counts.read_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")
    counter, tokenizer = token_counts.UnigramCounter(pieces), Tokenizer(models.Unigram([("<unk>", -1e9), *pieces], 0, False))
    for word in _texts(["th", "er", "a", "ing", "é", "ß", ".", "12", "X", "zz"], 3000):
        assert counter.count(token_counts.WORD_START + word) == len(tokenizer.encode(token_counts.WORD_START + word).ids), word


@needs_tokenizers
def test_word_ids_equal_whole_texts():
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = _texts(["don't", "Été", "'s", "É", "é", "<|endoftext|>", "a.", "...", "42nd", " ", "\n", " ", "ΣΑΣ", "\x01", "İ."], 3000)
    own, whole = packing.WordTokenizer(path), Tokenizer.from_file(path)
    assert own.encode([t.encode() for t in texts]) == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@needs_tokenizers
def test_words_with_other_last_punctuation_are_tokenized_once(monkeypatch):
    tokenizer = packing.WordTokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    given, ids = [], packing._ids
    monkeypatch.setattr(packing, "_ids", lambda tokenizer, text: given.append(text) or ids(tokenizer, text))
    tokenizer.encode([b"harbour harbour. harbour,", b"harbour?! <|endoftext|>"])
    assert b" ".join(given).count(b"harbour") == 1 and b" ".join(given).count(b"<|endoftext|>") == 1


def test_piece_lengths_are_powers_of_two():
    for tokens in (1, 7, 4095, 4096, 10_000):
        pieces = packing.piece_lengths(tokens, 4096)
        assert sum(pieces) == tokens and all(n & (n - 1) == 0 and n <= 4096 for n in pieces)
        assert len(set(pieces) - {4096}) == len([n for n in pieces if n != 4096])


def test_golomb_code_round_trip():
    chance = np.random.default_rng(1)
    for most, count in ((1, 3), (50, 40), (2**40, 1000), (2**40, 1)):
        values = np.sort(chance.integers(0, most, count))
        assert (exact_duplicates.golomb_decode(count, *exact_duplicates.golomb_encode(values)) == values).all()


def test_signatures_estimate_weighted_similarity():
    chance = np.random.default_rng(1)
    elements, a = chance.integers(0, 2**63, 300).astype(np.uint64), chance.random(300) * 3
    b = a * chance.uniform(0.5, 1.5, 300)
    one, other = near_duplicates.dart_minhash([elements, elements], 4000, [a, b])
    assert abs((one == other).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04
    assert near_duplicates.dart_minhash([elements[:1]], 120).all()


def test_repeated_words_equal_a_plain_count():
    for text in _texts(["a ", "b ", "c ", "d "], 2000, 12):
        words = text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
        assert quality.repeated_words(words) == (len(inside), len(set(words)))


def test_one_bad_vote_counts_as_far_as_other_rules_agree():
    """The first two rules fault the same documents, the third one stands alone."""
    patterns = np.array([[1, 1, 1, 1, 1], [-1, -1, 1, 1, 1], [-1, 0, 0, 0, 0], [1, 1, -1, 1, 1], [0, 0, -1, 0, 0]])
    accuracy, good = quality.fit_accuracies(patterns, np.array([900, 90, 3, 10, 3]))
    assert (good > 0.5).tolist() == [True, False, False, True, False]  # several good votes outweigh a lonely bad one
    assert accuracy[1, 0] > accuracy[1, 2]


def test_knapsack_fills_the_budget_as_far_as_possible():
    chance = random.Random(1)
    for _ in range(300):
        lengths, counts, budget = chance.sample(range(1, 12), 3), [chance.randint(0, 3) for _ in range(3)], chance.randint(0, 40)
        taken = source_mix.knapsack(lengths, counts, budget)
        sums = {a * lengths[0] + b * lengths[1] + c * lengths[2] for a in range(counts[0] + 1) for b in range(counts[1] + 1) for c in range(counts[2] + 1)}
        assert all(t <= n for t, n in zip(taken, counts))
        assert sum(t * n for t, n in zip(taken, lengths)) == max(s for s in sums if s <= budget)


def test_grammar_tells_plain_negated_reported_and_directed_insults():
    # Made-up sentences.
    kinds = lambda text: set(toxicity.match_clauses(text, toxicity.Lexicon({}), toxicity.clause_grammar())[1])
    assert kinds("What an idiot.") == {toxicity.INSULT}
    assert kinds("You are an idiot.") == {toxicity.DIRECTED}
    assert kinds("That is not stupid.") == {toxicity.NEGATED}
    assert kinds("They called it stupid.") == {toxicity.REPORTED}
    assert kinds("I will kill you.") == {toxicity.DIRECTED_THREAT}
    assert kinds("Kill the process. You win.") == set()


def test_attention_learns_from_all_sequences():
    chance = np.random.default_rng(1)
    lengths = np.full(2_000, 20)
    # The tenth subword before decides, which a table of neighbours can't tell.
    texts = chance.integers(0, 4, (2_000, 10))
    subwords = np.hstack([texts, texts]).ravel()
    counts = np.bincount(subwords, minlength=200).astype(float)
    model = attention.new_model(counts, np.zeros((200, 2 * attention.MARKERS + 2), np.float32))
    attention.set_next(model, np.zeros_like(model.weights["next"]))
    before = model.score(subwords, lengths).mean()
    assert attention.learn(model, iter([(subwords[:20_000], lengths[:1_000]), (subwords[20_000:], lengths[1_000:])]), 20, 0.01) == 4_000
    assert model.score(subwords, lengths).mean() > before + 0.1


@needs_tokenizers
def test_word_table_spells_like_separate_words(monkeypatch):
    monkeypatch.setattr(language_model, "CACHE_WORDS", 40)  # the table starts afresh several times
    texts = [None, "", " \n", *_texts(["The", "cat", "ÄÖ", "İ", "\u00a0", " ", " ", "\t", "\x0b", "\x1c", "\u2003", "x1"], 200)]
    table = language_model.WordTable(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), {b"the": 3})
    column = pa.array(["left out", *texts], pa.string()).slice(1)
    for at in range(0, len(texts), 7):
        split = [(text or "").encode().lower().split() for text in texts[at : at + 7]]
        numbers, sizes = table.look_up(column.slice(at, 7))
        words = [word for text in split for word in [*text, b""]]
        assert sizes.tolist() == [len(text) + 1 for text in split] and [table.words[n] for n in numbers] == words
        subwords, lengths = table.spell(numbers)
        alone = [table.model.encode(word.decode()) or [table.model.unk_id()] if word else [table.model.eos_id()] for word in words]
        assert subwords.tolist() == sum(alone, []) and lengths.tolist() == [len(ids) for ids in alone]
        assert table.counts[numbers].tolist() == [3 * (word == b"the") for word in words]


def test_attention_gradients_equal_differences_of_the_loss():
    chance = np.random.default_rng(1)
    subwords, lengths = chance.integers(0, 200, 2_000), np.full(50, 40)
    model = attention.new_model(np.bincount(subwords, minlength=200), np.zeros((200, 2 * attention.MARKERS + 2), np.float32))
    attention.set_next(model, chance.random(model.weights["next"].shape) * 50)
    windows, places = model.windows(subwords, lengths)
    classes = np.where(places >= 0, model.class_of[subwords[places]], -1)
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    gradients = attention._gradients(model, windows, classes, np.exp(model.weights["next"]))
    for name in attention.fitted(model):
        place = np.unravel_index(np.abs(gradients[name]).argmax(), gradients[name].shape)
        losses = []
        for step in (1e-3, -2e-3):
            model.weights[name][place] += step
            losses.append(-model.score(subwords, lengths).mean())
        model.weights[name][place] += 1e-3
        assert gradients[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02)


def test_page_blocks_leave_furniture_out():
    html = "<nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One<br>two<p>Three</article><footer>End"
    paths = {path for path, kind, *_ in page_text.style_nodes(html) if kind == "furniture"}
    assert page_text.page_blocks(html, frozenset(paths)) == ["A & B", "One two", "Three"]
    assert page_text.page_blocks("", frozenset()) == []


@pytest.mark.parametrize(
    "html",
    [
        "<body><form id=main><nav>Menu</nav><article>Text</article></form>",
        "<body><form id=main><nav>Menu</nav><h1>Text</h1></form>",
        "<body><div class='page has-sidebar'><div class=sidebar>Menu</div><p>Text</div>",
        "<body class=no-sidebar><div class='widget'><main>Text</main></div>",
        "<html><head><title>Title</title><body><p>Text",
        "<html><head><title>Title</title><p>Text",
        "<body><main>Text</main><div class=related><article>Other</article></div><form><p>Name</form>",
    ],
)
def test_wrappers_of_the_text_are_no_furniture(html):
    paths = {path for path, kind, *_ in page_text.style_nodes(html) if kind == "furniture"}
    assert page_text.page_blocks(html, frozenset(paths)) == ["Text"]
