"""The recurrent network against plain arithmetic, and what it learns from, over invented words."""

import numpy as np
import pytest

from folio.llm import language_model
from folio.llm.recurrent import Network
from folio.llm.words import split_words


@pytest.fixture
def network():
    random = np.random.default_rng(3)
    made = Network.create(np.array([9.0, 8, 5, 4, 3, 2, 2, 1]), np.array([4.0, 0.0]), 3, 5, 1)
    weights = {k: (w + random.standard_normal(w.shape) * 0.4).astype(float) for k, w in made.weights.items()}
    return Network(made.edges, made.rest, made.hidden, weights)


def plain_log(network, text):
    """Log probability of a text, one word at a time."""
    w, edges = network.weights, network.edges.tolist()
    classes = [range(a, b) for a, b in zip(edges, edges[1:])] + [[edges[-1] + i] for i in range(network.rest)]
    logistic = lambda x: 1 / (1 + np.exp(-x))
    h, last, total = np.zeros(network.hidden), 0, 0.0
    for word in [*text, 0]:
        x, a = w["input"][:, last] + w["gate"][:, 0], h @ w["state"]
        keep, reset = logistic(x[0] + a[0]), logistic(x[1] + a[1])
        h = keep * h + (1 - keep) * np.tanh(x[2] + reset * a[2])
        group = next(i for i, c in enumerate(classes) if word in c)
        said = np.exp(h @ w["class"] + w["class_bias"])
        total += np.log(said[group] / said.sum())
        if len(classes[group]) > 1:
            inner = np.exp([w["word"][v] @ h + w["word_bias"][v] for v in classes[group]])
            total += np.log(inner[classes[group].index(word)] / inner.sum())
        last = word
    return total


def test_scores_equal_a_plain_forward_pass(network):
    random = np.random.default_rng(4)
    texts = [random.integers(1, 10, n) for n in (0, 1, 7, 7, 90)]
    for rows in (3, 16384):  # whenever probabilities are worked out
        assert network.score(texts, rows) == pytest.approx([plain_log(network, t) for t in texts], rel=1e-4)
    assert len(network.score([])) == 0


def test_probabilities_of_all_next_words_add_up(network):
    h = np.random.default_rng(1).standard_normal((1, 5))
    assert sum(np.exp(network.output(h, np.array([w]))[0][0]) for w in range(10)) == pytest.approx(1)


def test_gradients_equal_finite_differences(network):
    random = np.random.default_rng(6)
    now, then = random.integers(0, 10, (4, 3)), random.integers(0, 10, (4, 3))
    start = random.standard_normal((3, 5)) * 0.3

    def loss():
        h, total = start, 0.0
        for word, following in zip(now, then):
            h, _ = network.step(word, h * (word != 0)[:, None])
            total -= network.output(h, following)[0].sum()
        return total

    grads, _ = network.gradients(now, then, start)
    touched = grads.pop("touched")
    for name, got in grads.items():
        weights = network.weights[name].reshape(-1, network.weights[name].shape[-1])
        whole = np.zeros_like(weights)
        whole[touched if name == "input" else slice(None)] = got.reshape(-1, got.shape[-1])
        for i, j in {(random.integers(weights.shape[0]), random.integers(weights.shape[1])) for _ in range(12)}:
            before = weights[i, j]
            weights[i, j] = before + 1e-5
            more = loss()
            weights[i, j] = before - 1e-5
            less = loss()
            weights[i, j] = before
            assert whole[i, j] == pytest.approx((more - less) / 2e-5, rel=1e-3, abs=1e-4), name


@pytest.mark.parametrize("passes", [1, 3])
def test_every_training_document_is_read_as_often_as_asked(spark, passes):
    numbered = spark.range(0, 3000, 1, 3).selectExpr("xxhash64(id) AS turn", "unhex('00010201') AS words")
    start = Network.create(np.array([5.0, 5, 5]), np.array([1.0]), 2, 4, 1)
    learnt, n_read = language_model.learn(numbered, start, passes)
    assert n_read == 3000 * 4 * passes
    assert learnt.score([np.array([1, 2, 1])])[0] > 2 * start.score([np.array([1, 2, 1])])[0] / 3


def test_every_use_of_a_word_is_looked_up():
    texts = [b"", b" \n", b"b a b", b"rare \xc3\xa9 a", b"", b"B 7"]
    words = split_words(texts, lower=True)
    assert words.text.tolist() == [2, 2, 2, 3, 3, 3, 5, 5] and words.first.tolist() == [0, 0, 0, 3, 6, 6, 8]
    assert len({*words.key.tolist()}) == 5 and words.key[0] == words.key[2] == words.key[6]
    a, b = words.key[1], words.key[0]
    known = sorted([(a, 9, 1), (b, 4, 2)])
    vocabulary = language_model.Vocabulary(*map(np.array, zip(*known)), np.array([6, 9, 4]), np.ones((8, 2)))
    count, number = vocabulary.look_up(words)
    assert count.tolist() == [4, 9, 4, -1, -1, 9, 4, -1]
    assert number.tolist() == [2, 1, 2, 3, 4, 1, 2, 5]
    assert not len(vocabulary.look_up(split_words([b"", b" "]))[0])


def test_modelled_words_follow_their_share_and_columns_stay(spark):
    text = " ".join(f"w{i}" for i in range(200) for _ in range(200 // (i + 1)))
    docs = spark.createDataFrame([(1, text, 1, 2, 3), (2, None, 4, 5, 6)], "doc_id long, text string, plain int, rare int, Own int")
    counts = language_model.word_counts(docs)
    n = sorted((r.n for r in counts.collect()), reverse=True)
    for share in (0.3, 0.8):
        words = len(language_model.choose_words(counts, 2, share, 500).modelled) - 1
        assert sum(n[: words - 1]) < share * sum(n) <= sum(n[:words])
    got = language_model.score_documents(docs, "doc_id = 2")
    assert [(r.doc_id, r.plain, r.rare, r.Own) for r in got.orderBy("doc_id").collect()] == [(1, 1, 2, 3), (2, 4, 5, 6)]
