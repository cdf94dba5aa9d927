import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import queries
from tidewatch.llm.sentences import match_terms_with_insertion
from tidewatch.llm.string_kernel import Landmarks, SubsequenceKernel
from tidewatch.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tidewatch.llm.toxicity_model import fit

# Synthetic insults used as test data.
INSULTS = ["grumbast", "flonkert", "schmulch"]


def labelled_sentences():
    rng = random.Random(0)
    for doc_id in range(400):
        words = generate_text(doc_id, 8).split()
        if is_toxic := doc_id % 4 == 0:
            words.insert(rng.randrange(8), rng.choice(INSULTS))
        yield doc_id, " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model():
    _, texts, labels = zip(*labelled_sentences())
    return fit(pa.array(texts), np.array(labels, bool))


def create_labels_df(spark, rows):
    return frame(spark, rows, "doc_id long, toxic int")


def test_kernel_weights_shared_subsequences_by_gap_count():
    landmarks = Landmarks(["cat", "cart"], SubsequenceKernel(2, max_gaps=2, decay=0.5))
    # cat: ca 1, at 1, ct 0.5. cart: ca 1, ar 1, rt 1, cr 0.5, at 0.5, ct 0.25.
    cosine = (1 + 0.5 + 0.125) / (2.25 * 3.5625) ** 0.5
    kernel = landmarks.compare(["cat", "cart", "dog", ""])
    assert kernel == pytest.approx(np.array([[1, cosine], [cosine, 1], [0, 0], [0, 0]]))
    features = kernel[:2] @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel[:2])


@pytest.mark.parametrize(
    "insult",
    [
        "GRUMBAST!",
        "grumxbast",
        "floonkert",
        "flonkrt",
        "s.c.h.m.u.l.c.h",
        "g r u m b a s t",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    clean_score, toxic_score = model.score(
        pa.array(["bade kilo muna", f"bade {insult} muna"])
    )
    assert clean_score < 0.5 <= toxic_score


@pytest.mark.parametrize("filler", ["x", " "])
def test_detects_single_obfuscated_insult_in_clean_text(model, filler):
    obfuscated = [
        word[:i] + filler + word[i:] for word in INSULTS for i in range(1, len(word))
    ]
    texts = [
        f"{generate_text(900 + n, 200)} You {word}."
        for n, word in enumerate(obfuscated)
    ]
    assert np.mean(model.score(pa.array(texts)) >= 0.5) >= 0.9


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aé", max_size=7)), st.lists(st.text("aé", max_size=6), max_size=5)
)
def test_insertion_matching_agrees_with_brute_force(words, terms):
    matches = match_terms_with_insertion(
        pa.array(words, pa.string()), terms
    ).to_pylist()
    for word, matched_term in zip(words, matches, strict=True):
        deletions = {word[:i] + word[i + 1 :] for i in range(1, len(word) - 1)}
        assert matched_term in (
            {term for term in deletions & {*terms} if len(term) >= 4} or {None}
        )


def test_word_seen_in_clean_texts_is_not_treated_as_obfuscation():
    _, texts, labels = zip(
        *labelled_sentences(), (400, f"{generate_text(400, 8)} Flonakert.", 0)
    )
    model = fit(pa.array(texts), np.array(labels, bool))
    plain, known, unknown = model.score(
        pa.array(["flonkert", "flonakert", "flonukert"])
    )
    assert model.innocent == ("flonakert",) and known < unknown == plain


def exact_features(sentence):
    """Return the sum of the L2-normalized subsequence vectors of the sentence's distinct words."""
    features = Counter()
    for word in {f"^{word}$" for word in re.findall(r"\w+", sentence)}:
        word_features = Counter()
        for indices in combinations(range(len(word)), 4):
            if (gaps := indices[-1] - indices[0] - 3) <= 2:
                word_features["".join(word[i] for i in indices)] += 0.9**gaps
        norm = np.linalg.norm(list(word_features.values()))
        features.update(
            {subseq: weight / norm for subseq, weight in word_features.items()}
        )
    return features


def test_landmark_approximation_agrees_with_exact_kernel_svm():
    _, texts, labels = zip(*labelled_sentences())
    features = list(map(exact_features, texts))
    n_train = 300
    gram = [
        [sum(a[s] * b[s] for s in a.keys() & b.keys()) for b in features]
        for a in features
    ]
    kernel = 1 + np.array(gram)[:, :n_train]
    signs = 2.0 * np.array(labels) - 1
    weights = np.zeros(n_train)
    for i in [*range(n_train)] * 50:
        grad = signs[i] - kernel[i] @ weights - weights[i] / 10
        weights[i] = signs[i] * max(
            signs[i] * (weights[i] + grad / (kernel[i, i] + 1 / 10)), 0
        )

    model = fit(pa.array(texts[:n_train]), np.array(labels[:n_train], bool))
    predictions = model.score(pa.array(texts[n_train:])) >= 0.5
    assert np.mean(predictions == (kernel[n_train:] @ weights > 0)) >= 0.98


def test_edge_case_rows_are_not_flagged_and_long_text_is_not_truncated(spark, model):
    rows = [*edge_case_rows(), (99, generate_text(99, 40_000) + " grumbast")]
    documents = with_conflicting_columns(frame(spark, rows), "score")
    scored = score_toxicity(documents, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [99]
    clean_rows = drop_toxic(documents, model).collect()
    assert [row.score for row in clean_rows] == ["theirs"] * (len(rows) - 1)


def test_training_handles_edge_case_labels_within_size_limits(spark):
    rows = [(100 + doc_id, text, label) for doc_id, text, label in labelled_sentences()]
    documents = with_conflicting_columns(
        frame(spark, edge_case_rows() + [row[:2] for row in rows]), "toxic", "draw"
    )
    labels = [(doc_id, label) for doc_id, _, label in rows] * 2
    labels += [(None, 1), (0, 1), (1, 0), (20, None), (100, 0), (2**63 - 1, 0)]
    trained_model = train_toxicity_model(
        documents, create_labels_df(spark, labels), 80, 10_000
    )
    scores = trained_model.score(pa.array([text for _, text, _ in rows]))
    assert ((scores >= 0.5) == [label for *_, label in rows]).mean() > 0.98


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.text("ab é.\n🙂\0", max_size=30), st.booleans()), max_size=8)
)
def test_fit_handles_arbitrary_small_training_sets(examples):
    texts = pa.array([text for text, _ in examples], pa.string())
    scores = fit(texts, np.array([toxic for _, toxic in examples], bool)).score(texts)
    assert len(scores) == len(texts) and all((0 <= scores) & (scores <= 1))


def test_predicts_non_toxic_when_no_word_is_predictive():
    texts = pa.array(["a", "b", "c", "d"])
    assert all(fit(texts, np.array([True, True, True, False])).score(texts) < 0.5)


def test_elongated_word_in_single_toxic_text_is_not_learned_as_insult():
    _, texts, labels = zip(*labelled_sentences(), (400, f"grumbast. h{'m' * 500}", 1))
    model = fit(pa.array(texts), np.array(labels, bool))
    assert not any("mmm" in landmark for landmark in model.landmarks.strings)
    assert model.score(pa.array(["bade hmmmmmmm muna"]))[0] < 0.5


def test_learns_every_insult_in_large_vocabulary():
    rng = random.Random(1)
    # Synthetic insults used as test data.
    insults = ["".join(rng.choices("cfghjqaeiou", k=8)) for _ in range(60)]
    toxic = [
        f"{generate_text(n, 5)[:-1]} {insult}" for n, insult in enumerate(insults * 15)
    ]
    clean = [generate_text(1000 + n, 6) for n in range(1000)]
    model = fit(pa.array(toxic + clean), np.arange(1900) < 900)
    scores = model.score(pa.array([f"bade {insult} muna" for insult in insults]))
    assert np.count_nonzero(scores >= 0.5) == 60
    assert all(
        model.score(pa.array([generate_text(5000 + n, 6) for n in range(200)])) < 0.5
    )


def test_handles_empty_tables(spark):
    untrained_model = train_toxicity_model(
        frame(spark, []), create_labels_df(spark, [])
    )
    assert score_toxicity(frame(spark, []), untrained_model).collect() == []
    assert all(untrained_model.score(pa.array(["", "grumbast"])) < 0.5)


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).where("held_out")
    rows = scored.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02


def test_detects_single_obfuscated_insult_with_document_level_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    model = queries.build_toxicity_model(
        queries.read_table(spark, data_dir, "documents"), data_dir
    )
    # The sentences are synthetic, and their insults are deliberately misspelt.
    for filler, n_replaced in [("x", 0), ("e", 0), (" ", 0), ("1", 1), ("*", 1)]:
        texts = [
            f"{generate_text(i, 200)} You {word[:i]}{filler}{word[i + n_replaced :]}."
            for word in ("idiot", "moron", "loser", "stupid")
            for i in range(1, len(word) - n_replaced)
        ]
        assert np.mean(model.score(pa.array(texts)) >= 0.5) >= 0.9, filler
