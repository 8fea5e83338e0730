"""The corpus operators on small tables with odd rows."""

import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from depotline.llm import credentials, exact_duplicates, language_model, near_duplicates, packing, page_text, quality, source_mix, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, kept string, n long"
BASE = " ".join(f"word{i}" for i in range(100))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and repeated rows, copies and near copies, and columns named like results."""
    rows = [(1, BASE), (2, BASE), (3, BASE.replace("word50", "other")), (4, None), (5, ""), (6, "short"), (7, "x" * 200_000), (8, "a b c d e f g"), (8, "a b c d e f g"), (None, "no id")]
    return spark.createDataFrame([(i, text, "s" if i and i % 2 else None, "old", 1) for i, text in rows], SCHEMA).cache()


def test_exact_duplicates(docs):
    rows = exact_duplicates.mark_duplicates(docs).collect()
    assert len(rows) == 10 and sum(row.kept for row in rows) == 7
    found = {row.doc_id: row for row in rows if row.doc_id != 8}
    assert (found[1].keep_id, found[1].group_size, found[4].keep_id) == (2, 2, 5)
    assert found[1].text_sha256 == hashlib.sha256(BASE.encode()).hexdigest()
    left = exact_duplicates.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in left.collect()) == [0, 2, 3, 5, 6, 7, 8]


def test_near_duplicates(docs):
    rows = near_duplicates.mark_near_duplicates(docs).collect()
    classes = {row.doc_id: row.class_id for row in rows}
    assert len(rows) == 10 and classes[1] == classes[2] == classes[3] == 1 and classes[4] == classes[5] == 4
    assert sum(row.kept for row in rows) == len({row.class_id for row in rows})


def test_near_duplicates_are_dropped_by_row(spark):
    other = " ".join(f"another{i}" for i in range(100))
    near = BASE.replace("word50", "changed")
    rows = [(1, BASE), (1, near), (2, near), (2, other), (None, BASE), (None, "no id"), (None, "no id"), (3, None), (3, "")]
    docs = spark.createDataFrame([(i, text, "s", "old", n) for n, (i, text) in enumerate(rows)], SCHEMA)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    found = [(row.doc_id, row.text) for row in left.collect()]
    assert len(found) == 4 and (2, other) in found and (None, "no id") in found
    assert sum(i == 1 for i, _ in found) == 1 and sum(i == 3 for i, _ in found) == 1


def test_mix_takes_the_target_words(spark, docs):
    rows = source_mix.mix_report(docs).collect()
    assert len(rows) == 10 and all(row.taken <= 2 * row.size for row in rows)
    taken = {row.target: 0 for row in rows}
    for row in rows:
        taken[row.target] += row.taken
    assert all(abs(words - target) <= 100 for target, words in taken.items())
    assert source_mix.mix_documents(docs).columns == docs.columns


def test_operators_give_one_row_per_document(docs, monkeypatch):
    assert quality.score_quality(docs).where("kept").count() == 3
    assert quality.keep_good(docs).columns == docs.columns
    assert credentials.find_secrets(docs).count() == 10
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(scores) == 10 and all(0 <= row.score < 0.3 for row in scores)


def test_operators_with_tokenizers(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack_documents(docs, f"{folder}/word_bpe_49k.json", end_id=2)
    assert pieces.where("length(ids) != 4 * length").count() == 0
    assert pieces.where("start = 0").count() == 10
    assert token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model").where("n_tokens = 0").count() == 2
    scores = language_model.score_texts(docs, F.col("doc_id") != 6, f"{folder}/piece_bpe_32k.model").collect()
    assert len(scores) == 10 and all(row.score < 0 and row.n_known <= row.n_tokens for row in scores)
    assert {row.doc_id: row.n_known for row in scores}[6] == 1


@pytest.fixture(scope="module")
def subword_model(tmp_path_factory):
    """A small subword model of its own, so that no tokenizer folder is needed."""
    prefix = str(tmp_path_factory.mktemp("subwords") / "small")
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter([f"word{i} other short {i * i}" for i in range(500)]), model_prefix=prefix, vocab_size=200, model_type="bpe", hard_vocab_limit=False, minloglevel=2)
    return f"{prefix}.model"


def test_rare_words_count_like_frequent_ones(docs, subword_model, monkeypatch):
    score = lambda: sorted((row.doc_id or 0, row.n_known, row.base_score, row.score) for row in language_model.score_texts(docs, F.col("doc_id") != 6, subword_model).collect())
    everywhere = score()
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    for joined, expected in zip(score(), everywhere, strict=True):
        assert joined == pytest.approx(expected, rel=1e-4)


def test_model_learns_from_every_training_text(spark, subword_model, monkeypatch):
    sums, fill = [], language_model.attention.set_next
    monkeypatch.setattr(language_model.attention, "set_next", lambda model, followed: (sums.append(followed.sum()), fill(model, followed)))
    many = spark.range(4_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id")).alias("text"))
    scores = language_model.score_texts(many, F.lit(True), subword_model)
    subwords = sentencepiece.SentencePieceProcessor(model_file=subword_model)
    assert sums == [sum(len(subwords.encode(row.text)) + 1 for row in many.collect())]
    assert scores.where("score < 0").count() == 4_000


def _main_texts(spark, pages, url="http://shop.example/"):
    table = spark.createDataFrame([(i, url, html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return {row.page_id: row.text for row in page_text.main_text(table).collect()}


@pytest.mark.parametrize("url", ["http://shop.example/", None])
def test_copies_of_a_page_do_not_empty_the_site(spark, url):
    page = "<html><body><div><article><p>{}</p></article></div></body></html>"
    texts = ["same"] * 8 + ["one", "two"]
    assert _main_texts(spark, [page.format(text) for text in texts], url) == dict(enumerate(texts))
    plain = "<html><body><div><p>{}</p></div></body></html>"
    assert _main_texts(spark, [plain.format(text) for text in texts], url) == dict(enumerate(texts))


def test_repeated_notice_within_articles_is_cut(spark):
    page = "<html><body><article><h1>Title {0}</h1><p>Text {0}</p><div><b>Order</b> now</div></article></body></html>"
    assert _main_texts(spark, [page.format(i) for i in range(6)]) == {i: f"Title {i}\n\nText {i}" for i in range(6)}


def test_repeated_headings_stay(spark):
    page = "<html><body><article><h1>Dish {0}</h1><p>Text {0}</p><section><h2>Ingredients</h2><p>List {0}</p></section></article><nav><h2>Menu</h2></nav></body></html>"
    assert _main_texts(spark, [page.format(i) for i in range(9)]) == {i: f"Dish {i}\n\nText {i}\n\nIngredients\n\nList {i}" for i in range(9)}


def test_deeply_nested_page(spark):
    deep = "<article>" + "<div>" * 10_000 + "deep text" + "</div>" * 10_000 + "<p>end</p></article>"
    assert _main_texts(spark, [deep, "<b>" * 10_000 + "open", "", None]) == {0: "deep text\n\nend", 1: "open", 2: "", 3: ""}


def test_what_lies_within_a_sentence_does_not_part_it(spark):
    page = "<article><p>If <math><mi>x</mi><mo>=</mo><msup><mn>2</mn><mn>3</mn></msup></math> then<script>run('<p>')</script> un<wbr>broken<noscript><div>no</div></noscript>.</p></article>"
    assert _main_texts(spark, [page]) == {0: "If x=23 then unbroken."}


def test_buckets_hold_sequences_of_one_length(spark, tmp_path):
    pieces = spark.createDataFrame([(1, 0, 4), (1, 4, 2), (2, 0, 4)], "doc_id long, start long, length long")
    packing.write_buckets(pieces, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets" / "length=4")).count() == 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (exact_duplicates.mark_duplicates(none), exact_duplicates.drop_duplicates(none), near_duplicates.mark_near_duplicates(none), source_mix.mix_report(none), quality.score_quality(none), credentials.find_secrets(none), page_text.main_text(pages)):
        assert result.count() == 0
