import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paylake.llm import window_model
from paylake.llm.window_model import (
    AROUND, CLASSES, Trainer, _Numbers, initial, joined, log_likelihoods, score_corpus, score_documents, train, vocabulary, word_classes,
)


def sentences(draws):
    """A made-up text whose words follow a simple grammar."""
    some = lambda *words: draws.choice(words)
    return " ".join(
        f"{some('the', 'a')} {some('old', 'small', 'red')} {some('dog', 'cat', 'bird', 'fox')} {some('sees', 'hears', 'likes')}"
        f" {some('my', 'your')} {some('house', 'garden', 'tree')} {some('today', 'again')} ."
        for _ in range(draws.randrange(10, 40))
    )


@pytest.fixture(scope="module")
def trained(spark):
    """A model, and documents that it was not trained on."""
    draws = random.Random(8)
    docs = spark.createDataFrame([(i, sentences(draws)) for i in range(700)], "doc_id long, text string").repartition(3)
    seen = docs.where("doc_id >= 100")
    words = vocabulary(seen)
    return words, train(word_classes(seen, words)), docs.where("doc_id < 100")


def test_held_out_texts_score_above_shuffled_ones(spark, trained):
    words, model, held_out = trained
    draws = random.Random(4)
    shuffled = [(r.doc_id, " ".join(draws.sample(w := r.text.split(), len(w)))) for r in held_out.collect()]
    score = lambda docs: {r.doc_id: r.per_word for r in score_documents(word_classes(docs, words), model, words).collect()}
    real, mixed = score(held_out), score(spark.createDataFrame(shuffled, "doc_id long, text string"))
    assert all(real[i] > mixed[i] + 1 for i in real)
    untrained = {r.doc_id: r.per_word for r in score_documents(word_classes(held_out, words), initial(), words).collect()}
    assert np.mean(list(real.values())) > np.mean(list(untrained.values())) + 1


def test_given_documents(spark, data_dir):
    """Their words hardly depend on order, so most, not all, score above a shuffled copy."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    seen, held_out = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0 and length(text) > 300")
    words, draws = vocabulary(seen), random.Random(4)
    model = train(word_classes(seen, words))
    shuffled = [(r.doc_id, " ".join(draws.sample(w := r.text.split(), len(w)))) for r in held_out.collect()]
    score = lambda found: {r.doc_id: r.per_word for r in score_documents(word_classes(found, words), model, words).collect()}
    real, mixed = score(held_out), score(spark.createDataFrame(shuffled, "doc_id long, text string"))
    assert sum(real[i] > mixed[i] for i in real) >= 0.65 * len(real)


def test_likelihoods_against_single_places(trained):
    words, model, held_out = trained
    documents = [bytes(r.classes) for r in word_classes(held_out, words).limit(4).collect()] + [b"", b"\x05"]
    inner, bias, outer, base = model
    for document, found in zip(documents, log_likelihoods(documents, model, words)):
        padded, total = [CLASSES] * 2 + list(document) + [CLASSES] * 2, 0.0
        for at in range(2, len(padded) - 2):
            hidden = np.maximum(sum(inner[i][padded[at + s]] for i, s in enumerate(AROUND)) + bias, 0)
            scores = hidden @ outer + base
            total += scores[padded[at]] - np.log(np.exp(scores).sum())
            total -= np.log(max(words.others[padded[at] - 96], 1)) if padded[at] >= 96 else 0
        assert found == pytest.approx(total, rel=1e-3, abs=1e-3)


@pytest.mark.parametrize("common", [window_model.COMMON, 150, 0])
def test_words_of_one_ending_score_by_their_counts(spark, monkeypatch, common):
    monkeypatch.setattr(window_model, "COMMON", common)
    frequent = " ".join(f"word{i}" for i in range(96))
    seen = [(i, frequent + " manyxy" * (i < 20) + " somexy" * (i < 3) + " oncexy" * (i < 1)) for i in range(40)]
    words = vocabulary(spark.createDataFrame(seen, "doc_id long, text string"))
    assert sorted(words.others)[-2:] == [1, 20 + 3 + 1 + 1 + 1]
    texts = [f"word1 {word} word2" for word in ("manyxy", "somexy", "oncexy", "neverxy")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.log_likelihood for r in score_documents(word_classes(docs, words), initial(), words).collect()}
    assert [scores[i] - scores[3] for i in range(4)] == pytest.approx([np.log(20), np.log(3), 0, 0], abs=1e-4)


def test_other_words_are_numbered_by_their_endings_and_not_kept():
    known = _Numbers({b"the": 0, b"of": 1})
    numbers = [known[w.encode()] for w in ("of", "singen", "fragen", "grün", "kühn", "ü", "the")]
    assert numbers[0] == 1 and numbers[-1] == 0 and len(known) == 2
    assert numbers[1] == numbers[2] and all(2 + 96 <= n < 2 + CLASSES for n in numbers[1:-1])


def test_every_word_is_learned_from():
    draws = np.random.default_rng(2)
    documents = [bytes(draws.integers(0, CLASSES, n, np.uint8)) for n in (0, 1, 7, 5000, 300)]
    trainer, seen = Trainer(initial(), 0.05), []
    learn = trainer.learn
    trainer.learn = lambda line, places: (seen.extend(places.tolist()), learn(line, places))
    trainer.learn_all(documents, draws)
    assert trainer.places == len(seen) == len(set(seen)) == sum(map(len, documents))


@pytest.mark.parametrize("table", ["odd_documents", "clashing_documents", "no_documents"])
def test_odd_tables(request, table):
    docs = request.getfixturevalue(table)
    rows = score_corpus(docs).collect()
    assert len(rows) == docs.count()
    assert all((r.per_word is None and r.log_likelihood == 0) if not r.n_words else r.log_likelihood < 0 for r in rows)


def test_slopes_are_those_of_the_mean_loss():
    """Also where scores are far too large for exp."""
    draws = np.random.default_rng(5)
    line, places = joined([bytes(draws.integers(0, CLASSES, n, np.uint8)) for n in (1, 40, 300)])
    for size in (1, 3000):
        trainer = Trainer(initial(), 0.05)
        trainer.model[2] *= size
        inner, bias, outer, base = [part.astype(np.float64) for part in trainer.model]
        sums = sum(inner[i][line[places + shift]] for i, shift in enumerate(AROUND)) + bias
        hidden = np.maximum(sums, 0)
        scores = hidden @ outer + base
        chances = np.exp(scores - scores.max(1, keepdims=True))
        error = (chances / chances.sum(1, keepdims=True) - np.eye(CLASSES)[line[places]]) / len(places)
        back = error @ outer.T * (sums > 0)
        expected = [np.zeros_like(inner), back.sum(0), hidden.T @ error, error.sum(0)]
        for i, shift in enumerate(AROUND):
            np.add.at(expected[0][i], line[places + shift], back)
        for found, right in zip(trainer.slopes(line, places), expected):
            assert found == pytest.approx(right, rel=1e-3, abs=1e-4 * np.abs(right).max())


@pytest.mark.parametrize("held", [window_model._HELD_WORDS, 3])
def test_words_are_parted_at_ascii_white_space_only(monkeypatch, held):
    monkeypatch.setattr(window_model, "_HELD_WORDS", held)
    texts = ["".join(f"a{chr(i)}b" for i in range(128)), " the  old\tdog\n", "", " \r\n", "the old the dog the", "\x0bdog\x0c"]
    batches = [pa.RecordBatch.from_pydict({"text": some}) for some in (texts[:2], texts[2:4], texts[4:])]
    found = Counter()
    for batch in window_model._count_words(iter(batches)):
        for row in batch.to_pylist():
            found[row["word"].encode()] += row["count"]
    assert found == Counter(word for text in texts for word in text.encode().split())
    assert not list(window_model._count_words(iter([])))


def test_words_of_texts_with_odd_white_space(spark):
    texts = ["", "  ", " the  old\tdog\n", "gr\u00fcn\u00a0gras the\x0b", None, "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    words = window_model.Vocabulary(("the",), (1,) * 32, {"the": 6, "old": 4}, None)
    rows = {r.doc_id: r for r in word_classes(docs, words).collect()}
    ending = lambda word: 96 + zlib.crc32(word[-2:].encode()) % 32
    assert [list(rows[i].classes) for i in range(6)] == [[], [], [0, ending("old"), ending("dog")], [ending("gras"), 0], [], [0]]
    assert [rows[i].rare for i in range(6)] == ["", "", "dog", "gr\u00fcn\u00a0gras", "", ""]
    assert [rows[i].log_counts for i in range(6)] == pytest.approx([0, 0, np.log(4), 0, 0, 0])
