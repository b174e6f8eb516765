"""Tests for the toxicity model. All sentences and insults are synthetic test data."""

from collections import Counter
from dataclasses import replace
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm.subsequences import DECAY, Nystrom
from tenderlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    label_sentences,
    score_toxicity,
)
from tests.llm.documents import assert_rows, documents, edge_case_rows

INSULTS = ["nincompoop", "blockhead", "numbskull", "dunderhead"]
HARMLESS = """you are a the my good friend neighbour teacher what such number block head under skill
company income thunder ahead black poor dinner hello really very kind clever school read""".split()


def sentence(random, *extra_words):
    words = [*random.choices(HARMLESS, k=7), *extra_words]
    random.shuffle(words)
    return " ".join(words)


def kernel(left, right):
    def extract_features(word):
        padded = b"^" + word.encode() + b"$"
        weights = Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += DECAY ** (k - i - 2)
        return weights

    def dot(a, b):
        return sum(weight * b[key] for key, weight in a.items())

    a = extract_features(left)
    b = extract_features(right)
    return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


def test_kernel_and_nystrom_approximation_match_reference():
    landmarks = ["banana", "bandana", "é", "nab"]
    words = ["banxana", "a", "zzz", "ébène", "banana"]
    nystrom = Nystrom(pa.array(landmarks))
    expected = np.array(
        [[kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert nystrom.kernel(pa.array(words)) == pytest.approx(expected, abs=1e-5)
    features = nystrom.features(pa.array(words))
    assert features @ nystrom.features(pa.array(landmarks)).T == pytest.approx(
        expected, abs=1e-5
    )
    weights = np.arange(features.shape[1]) - 1.5
    assert nystrom.linear(weights)(pa.array(words)) == pytest.approx(
        features @ weights, abs=1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    rows = [(sentence(random), 0) for _ in range(300)] + [(None, 1), ("no label", None)]
    rows += [(sentence(random, insult), 1) for insult in INSULTS * 15]
    rows.append((sentence(random, INSULTS[0]), 0))
    return ToxicityModel.fit(spark.createDataFrame(rows, "text string, label int"))


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("You NINCOMPOOP!", True),
        ("what a b.l.o.c.k.h.e.a.d", True),
        ("you n u m b s k u l l", True),
        ("such a dunderrhead", True),
        ("hello nincomxpoop", True),
        ("you numbskulls", True),
        ("you nin compoop", True),
        ("such a dun\nder head", True),
        ("hello nu mb sk ull", True),
        ("you ni nc om po op", True),
        ("such a d un de r he ad", True),
        ("you nixn compoop", True),
        ("hello numbs kuxll", True),
        ("read the block head", False),
        ("my good friend " * 50_000 + "blockhead", True),
        ("the thunder ahead, under the black block", False),
        ("a number of incomes and skills", False),
        ("wholly unseen vocabulary", False),
    ],
    ids=lambda value: str(value)[:30],
)
def test_flags_obfuscated_insults_but_not_similar_words(model, text, toxic):
    assert (model.probabilities(pa.array([text]))[0] >= 0.7) == toxic


def test_splitting_an_insult_does_not_lower_its_score(model):
    for insult in INSULTS:
        splits = [(insult[:pos], insult[pos:]) for pos in range(1, len(insult))]
        texts = [
            f"you {a} {b} friend" for a, b in splits if not {a, b} <= set(HARMLESS)
        ]
        unsplit_score, *split_scores = model.probabilities(pa.array([insult, *texts]))
        assert min(split_scores) >= unsplit_score - 1e-6 >= 0.7


def test_word_fragments_are_not_joined_across_texts(model):
    texts = ["you nu", "mb", "", "sk", "ull friend"]
    individual_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    assert model.probabilities(pa.array(texts)) == pytest.approx(individual_scores)
    assert max(individual_scores) < 0.5


def test_edge_case_rows_score_as_clean_and_pass_through_unchanged(spark, model):
    rows = edge_case_rows()
    docs = documents(spark, [*rows, (1, "blockhead"), (None, "numbskull")])
    assert sum(row.score < 0.5 for row in score_toxicity(docs, model).collect()) == len(
        rows
    )
    assert drop_toxic(docs, model).columns == docs.columns
    assert_rows(drop_toxic(docs, model).select("doc_id", "text"), rows)


def test_label_sentences_flags_only_toxic_sentences_in_toxic_documents(spark):
    random = Random(1)
    toxic = [sentence(random, insult) for insult in INSULTS * 10]
    rows = [(f"{sentence(random)}. {text}\n{sentence(random)}", 1) for text in toxic]
    rows += [
        (f"{sentence(random)}! {sentence(random)}? {sentence(random)}", 0)
        for _ in range(40)
    ]
    labelled = label_sentences(
        spark.createDataFrame(rows, "text string, label int")
    ).collect()
    assert sorted(row.text for row in labelled if row.label) == sorted(toxic)
    assert sum(row.label == 0 for row in labelled) == 120


def test_learns_every_insult_in_large_vocabulary(spark):
    random = Random(2)
    insults = [
        f"ninc{''.join(letters)}p" for letters in product("bcdfgjkpqvwxz", repeat=3)
    ]
    rows = [(sentence(random), 0) for _ in range(50)] + [
        (insult, 1) for insult in insults
    ]
    model = ToxicityModel.fit(
        spark.createDataFrame(rows, "text string, label int"), landmarks=64
    )
    missing_prefixes = {insult[:-1] for insult in insults} - set(
        model.splits.openings.to_pylist()
    )
    assert len(missing_prefixes) == 0


def test_fit_documents_forwards_sentence_limits(spark):
    docs = documents(
        spark, [(1, "you blockhead"), (2, "a blockhead"), (3, "you are a friend")]
    )
    labels = docs.selectExpr("doc_id", "int(doc_id < 3) AS label")
    recorded_limits = []

    class SpyModel(ToxicityModel):
        @classmethod
        def fit(cls, sentences, toxic_sentences, clean_sentences):
            recorded_limits.append((toxic_sentences, clean_sentences))
            return ToxicityModel()

    SpyModel.fit_documents(
        docs, labels, toxic_sentences=20_000, clean_sentences=300_000
    )
    assert recorded_limits == [(20_000, 300_000)]


def fit_model(spark, toxic_texts, clean_texts):
    rows = [(text, 1) for text in toxic_texts] + [(text, 0) for text in clean_texts]
    return ToxicityModel.fit(spark.createDataFrame(rows, "text string, label int"))


def flagged_fraction(model, texts):
    return np.mean(model.probabilities(pa.array(texts)) >= 0.7)


@pytest.mark.parametrize(
    "everyday, insults",
    [
        (HARMLESS, INSULTS),
        ("你好我们今天天气很不错朋友老师学校读书吃饭", ["笨蛋", "傻瓜"]),
    ],
    ids=["latin", "han"],
)
def test_learns_insults_at_any_position_in_text_without_spaces(
    spark, everyday, insults
):
    random = Random(3)

    def make_text(insult=""):
        suffix = random.choices(everyday, k=random.choice([0, 0, 1, 6]))
        return "".join([*random.choices(everyday, k=10), insult, *suffix])

    toxic = [make_text(random.choice(insults)) for _ in range(600)]
    clean = [make_text() for _ in range(600)]
    model = fit_model(spark, toxic[:400], clean[:400])
    assert (
        flagged_fraction(model, toxic[400:]) >= 0.9
        and flagged_fraction(model, clean[400:]) <= 0.02
    )


def test_learns_toxic_phrases_of_benign_words_from_sentences_and_documents(spark):
    random = Random(4)
    toxic_phrases = ["go to hell", "drop dead", "shut your mouth"]
    vocabulary = HARMLESS + " ".join(toxic_phrases).split()
    clean = [" ".join(random.choices(vocabulary, k=9)) for _ in range(1500)]
    clean = [
        text for text in clean if not any(phrase in text for phrase in toxic_phrases)
    ]
    toxic = [sentence(random, random.choice(toxic_phrases)) for _ in range(600)]
    texts = [
        f"{clean[n]}. {toxic[n] if n < 200 else clean[n + 500]}" for n in range(500)
    ]
    docs = documents(spark, list(enumerate(texts)))
    labels = docs.selectExpr("doc_id", "int(doc_id < 200) AS label")
    sentence_model = fit_model(spark, toxic[:400], clean[:1000])
    for model in (sentence_model, ToxicityModel.fit_documents(docs, labels)):
        assert flagged_fraction(model, toxic[400:]) >= 0.9
        assert flagged_fraction(model, clean[1000:]) <= 0.02
        assert (
            flagged_fraction(
                model, ["Oh, GO to heell!", "my friend " * 9000 + "drop dead"]
            )
            == 1
        )
        assert flagged_fraction(model, ["go to school", "you drop", "dead ahead"]) == 0


def test_long_training_rows_are_split_instead_of_dropped(spark):
    random = Random(5)
    clean = [" ".join(sentence(random) for _ in range(20)) for _ in range(20)]
    model = fit_model(spark, [f"{text} blockhead" for text in clean[:10]], clean[10:])
    assert (
        flagged_fraction(model, ["you blockhead"]) == 1
        and flagged_fraction(model, clean) == 0
    )


def test_untrained_model_logs_warning_and_drops_nothing(spark, caplog):
    docs = documents(spark, [(1, "you blockhead")])
    model = ToxicityModel.fit_documents(
        docs, docs.selectExpr("doc_id", "1 AS label").limit(0)
    )
    assert drop_toxic(docs, model).count() == 1 and "passes every text" in caplog.text


def test_document_scores_match_naive_subsequence_sum(spark, model):
    alphabet = model.decision.alphabet
    weights = model.decision.weights
    radix = alphabet.max() + 1

    def margin(span):
        padded = b"\xfe" + span.encode() + b"\xff"
        features = Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            features[padded[i], padded[j], padded[k]] += DECAY ** (k - i - 2)
        indices = alphabet[list(features)] @ [radix**2, radix, 1]
        values = list(features.values())
        return weights[indices] @ values / np.linalg.norm(values) + model.bias

    def reference_score(text):
        margins = []
        for word in text.lower().replace("!", "").split():
            starts = [*range(0, len(word) - 20, 10), max(len(word) - 20, 0)]
            margins.append(max(margin(word[start : start + 20]) for start in starts))
        top_margins = sorted([*np.clip(margins, -1, 1), -1, -1, -1], reverse=True)[:3]
        return 1 / (1 + np.exp(-np.dot([*top_margins, 1], model.curve)))

    random = Random(6)
    extras = [*INSULTS, "Blockheads!", "thunderhead", "skill" * 9 + "numbskull"]
    texts = [
        "",
        *(sentence(random, *random.choices(extras, k=n % 5)) for n in range(60)),
    ]
    model = replace(model, splits=None, curve=(3.0, 2.0, 1.0, 0.5))
    scores = dict(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert scores == pytest.approx(
        dict(enumerate(map(reference_score, texts))), abs=1e-4
    )
