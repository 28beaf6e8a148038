"""Test the suffix tree language model against a dict-based reference and on held-out text."""

import math
import random
from collections import Counter

import pytest

from roamledger.llm import lm_scoring
from roamledger.session import BROADCAST_LIMIT_BYTES, overriding
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_on_whitespace
from tests.work import find_plan_nodes, recorded_plans

END_TOKEN = b""


class ReferenceTreeModel:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, depth, min_count):
        self.depth, self.counts = depth, Counter()
        for text in texts:
            for context, word in self.steps(text):
                self.counts.update(
                    (*context[i:], word) for i in range(len(context) + 1)
                )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)
        self.followers = {}
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.followers.setdefault(ngram[:-1], []).append(ngram[-1])
        divergent_contexts = [
            context for context in self.followers if self.diverges(context)
        ]
        self.states = {
            context[i:] for context in divergent_contexts for i in range(len(context))
        }

    def steps(self, text):
        tokens = [END_TOKEN, *split_on_whitespace(text), END_TOKEN]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.depth, 0) : i]), tokens[i]

    def chance(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.total + len(self.words) + 1)
        frequent_words = self.followers[context]
        backoff_prob = self.chance(context[1:], word)
        if word in frequent_words:
            weight = lm_scoring.SMOOTHING
            smoothed_count = self.counts[*context, word] + weight * backoff_prob
            return smoothed_count / (self.counts[context] + weight)
        residual_mass = [
            1 - sum(self.chance(c, w) for w in frequent_words)
            for c in (context, context[1:])
        ]
        return backoff_prob * residual_mass[0] / residual_mass[1]

    def diverges(self, context):
        words = [*self.words, None]
        prob_pairs = [
            (self.chance(context, word), self.chance(context[1:], word))
            for word in words
        ]
        assert sum(p for p, _ in prob_pairs) == pytest.approx(1)
        weighted_kl = self.counts[context] * sum(
            p * math.log(p / q) for p, q in prob_pairs
        )
        return weighted_kl > len(self.followers[context]) * math.log(self.total + 1) / 2

    def scores(self, text):
        steps, score = list(self.steps(text)), 0
        for context, word in steps:
            while context and context not in self.states:
                context = context[1:]
            score += math.log10(self.chance(context, word))
        base_score = sum(math.log10(self.chance((), word)) for _, word in steps)
        return (
            len(steps),
            sum((word,) in self.counts for _, word in steps),
            base_score,
            score,
        )


def sentence(seed):
    """Generate text in which predicting the word after 'b c' requires three words of context."""
    rng = random.Random(seed)
    phrases = ["A b c x", "d b c y", "b", "c", "e\te", f"rare{rng.randint(0, 150)}"]
    return " ".join(rng.choices(phrases, k=rng.randint(0, 8)))


@pytest.fixture(
    params=[2**24, 400, 0], ids=["all broadcast", "head broadcast", "all joined"]
)
def any_broadcast_limit(spark, request):
    with overriding(spark, {BROADCAST_LIMIT_BYTES: request.param}):
        yield


@pytest.mark.usefixtures("any_broadcast_limit")
def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_text(spark):
    train_texts = [*(sentence(seed) for seed in range(300)), None]
    held_out_texts = [
        *(sentence(seed) for seed in range(300, 340)),
        None,
        "new É words",
    ]
    min_count = math.ceil(
        0.002 * sum(len(split_on_whitespace(text)) + 1 for text in train_texts)
    )
    model = lm_scoring.train(
        make_documents_df(spark, enumerate(train_texts)), min_count=min_count
    )
    reference = ReferenceTreeModel(
        train_texts, lm_scoring.MAX_DEPTH, math.ceil(0.002 * model.n_tokens)
    )
    assert (b"a", b"b", b"c") in reference.states < set(reference.followers)

    actual = lm_scoring.score(
        make_documents_df(spark, enumerate(held_out_texts)), model
    ).collect()
    for row in actual:
        assert row[1:5] == pytest.approx(reference.scores(held_out_texts[row.doc_id]))
    assert sum(row.score for row in actual) > 0.75 * sum(
        row.base_score for row in actual
    )


def test_retains_context_seen_four_times_among_millions_of_tokens(spark):
    filler_docs = spark.range(50).selectExpr(
        "id AS doc_id", "repeat('a ', 100000) AS text"
    )
    rare_docs = spark.range(4).selectExpr("id AS doc_id", "'x y' AS text")
    model = lm_scoring.train(filler_docs.union(rare_docs), max_depth=1)
    actual = lm_scoring.score(make_documents_df(spark, [(1, "new x y")]), model).first()

    def log_prob_gain(count):
        unigram_prob = (count + 1) / (model.n_tokens + model.n_distinct + 1)
        weight = lm_scoring.SMOOTHING
        return math.log10((4 + weight * unigram_prob) / (4 + weight) / unigram_prob)

    # Every training text starts with 'a' or 'x', leaving little probability for the unseen word.
    start_backoff = math.log10(lm_scoring.SMOOTHING / (54 + lm_scoring.SMOOTHING))
    assert actual.mean_depth == 3 / 4
    assert actual.score - actual.base_score == pytest.approx(
        start_backoff + log_prob_gain(4) + log_prob_gain(54)
    )


def test_non_broadcast_keys_are_looked_up_without_explode(spark):
    docs = make_documents_df(spark, enumerate(map(sentence, range(100))))
    model = lm_scoring.train(docs, max_depth=1)
    expected = sorted(lm_scoring.score(docs, model).collect())
    with overriding(spark, {BROADCAST_LIMIT_BYTES: 0}), recorded_plans(spark) as plans:
        actual = sorted(lm_scoring.score(docs, model).collect())
    assert [*map(tuple, actual)] == [pytest.approx(tuple(row)) for row in expected]
    assert not [
        node
        for node in find_plan_nodes(plans, "Generate")
        if "explode" in node["simpleString"]
    ]


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    unigram_model = ReferenceTreeModel([text for _, text in EDGE_CASE_ROWS], 0, 1)
    actual = lm_scoring.score(docs, lm_scoring.train(docs, max_depth=1)).collect()
    expected = sorted(
        (*unigram_model.scores(text)[:3], str(doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert sorted((*row[1:4], str(row.doc_id)) for row in actual) == [
        *map(pytest.approx, expected)
    ]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_handles_empty_input(spark):
    model = lm_scoring.train(make_documents_df(spark, []))
    assert lm_scoring.score(
        make_documents_df(spark, [(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0, 0, 0)]
    assert lm_scoring.score(make_documents_df(spark, []), model).isEmpty()
