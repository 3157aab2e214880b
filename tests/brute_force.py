"""Naive single-machine reference implementations of the features and models, used to verify the Spark jobs."""

import random
from collections import Counter

import numpy as np


class Vectorizer:
    """Build dense document-term matrices using a vocabulary fitted on the training texts."""

    def __init__(self, texts, lowercase=True, weighting="tfidf"):
        self.lowercase = lowercase
        self.weighting = weighting
        self.doc_freq = Counter(
            term for text in texts for term in set(self.split(text))
        )
        self.terms = sorted(self.doc_freq)
        self.idf = (
            np.log(
                (1 + len(texts))
                / (1 + np.array([self.doc_freq[term] for term in self.terms]))
            )
            + 1
        )

    def split(self, text):
        return ((text or "").lower() if self.lowercase else text or "").split()

    def matrix(self, texts):
        term_index = {term: index for index, term in enumerate(self.terms)}
        counts = np.zeros((len(texts), len(self.terms)))
        for row, text in enumerate(texts):
            for term in self.split(text):
                if term in term_index:
                    counts[row, term_index[term]] += 1
        if self.weighting == "counts":
            return counts
        weights = counts * self.idf
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
        )


def get_texts(rows):
    return [row["text"] for row in rows]


def get_signed_labels(rows):
    return np.array(
        [1.0 if row["sentiment_category"] == "negative" else -1.0 for row in rows]
    )


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def objective(x, y, weights, intercept, loss="logistic", penalty="l2", c=1):
    margins = y * (x @ weights + intercept)
    losses = (
        np.logaddexp(0, -margins) if loss == "logistic" else np.maximum(0, 1 - margins)
    )
    return c * losses.sum() + (
        np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    )


def solve_logistic_regression(x, y, penalty="l2", c=1, steps=600):
    """Fit weights and an intercept by accelerated proximal gradient descent, with ample steps to converge."""
    means = x.mean(axis=0)
    centred = x - means
    eigenvector = np.random.default_rng(0).random(x.shape[1])
    for _ in range(30):
        eigenvector = (
            centred.T
            @ (centred @ eigenvector)
            / max(np.linalg.norm(eigenvector), 1e-300)
        )
    rates = (
        3.5
        / c
        / np.append(np.full(x.shape[1], max(np.linalg.norm(eigenvector), 1)), len(x))
    )
    current = previous = np.zeros(x.shape[1] + 1)
    for step in range(steps):
        lookahead = current + step / (step + 3) * (current - previous)
        loss_grads = -c * y * sigmoid(-y * (centred @ lookahead[:-1] + lookahead[-1]))
        updated = lookahead - rates * np.append(
            centred.T @ loss_grads, loss_grads.sum()
        )
        shrunk = (
            np.sign(updated) * np.maximum(np.abs(updated) - rates, 0)
            if penalty == "l1"
            else updated / (1 + rates)
        )
        previous = current
        current = np.append(shrunk[:-1], updated[-1])
    return current[:-1], current[-1] - means @ current[:-1]


def fit_logistic_scorer(rows, weighting="tfidf"):
    """Fit L2 logistic regression on corpus rows and return a function that scores the polarity of texts."""
    vectorizer = Vectorizer(get_texts(rows), weighting=weighting)
    weights, intercept = solve_logistic_regression(
        vectorizer.matrix(get_texts(rows)), get_signed_labels(rows)
    )
    return lambda texts: sigmoid(vectorizer.matrix(texts) @ weights + intercept)


def kernel_matrix(kernel, gamma, a, b):
    if kernel == "poly":
        return (gamma * a @ b.T) ** 3
    if kernel == "rbf":
        return np.exp(
            -gamma
            * (np.add.outer((a * a).sum(axis=1), (b * b).sum(axis=1)) - 2 * a @ b.T)
        )
    return a @ b.T


def solve_svm_dual(gram, y, c=1):
    """Return an SVM's signed dual coefficients and intercept, using sequential minimal optimization (SMO)."""
    duals, gradient = np.zeros(len(y)), y.copy()
    low = np.minimum(0, c * y)
    high = np.maximum(0, c * y)
    while True:
        i = np.argmax(np.where(duals < high - 1e-12, gradient, -np.inf))
        j = np.argmin(np.where(duals > low + 1e-12, gradient, np.inf))
        if gradient[i] - gradient[j] < 1e-5:
            return duals, (gradient[i] + gradient[j]) / 2
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        step = min(
            high[i] - duals[i],
            duals[j] - low[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        duals[i], duals[j] = duals[i] + step, duals[j] - step
        gradient -= step * (gram[i] - gram[j])


def compute_optimal_objective(x, y, loss, penalty, c):
    """Return the objective value at the optimum."""
    if loss == "logistic":
        return objective(
            x,
            y,
            *solve_logistic_regression(x, y, penalty, c, steps=5000),
            loss,
            penalty,
            c,
        )
    duals, intercept = solve_svm_dual(x @ x.T, y, c)
    return objective(x, y, x.T @ duals, intercept, loss, penalty, c)


def compute_auc(rows, score_col):
    negative, positive = (
        np.array([row[score_col] for row in rows if row["label"] == label])
        for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(negative, positive)).mean() + 1) / 2


def compute_accuracy(rows):
    return np.mean([row["prediction"] == row["label"] for row in rows])


def make_small_corpus(size=150):
    """Generate a learnable synthetic corpus with noisy labels and duplicate, null, blank and very long texts."""
    rng = random.Random(3)
    lexicon = {
        "negative": ["sad", "Sad", "awful", "worries", "worried"],
        "positive": ["glad", "great", "Great", "hopes"],
    }
    filler = ["the", "and", "this", "vaccine,", *(f"word{i}" for i in range(40))]
    rows = []
    for _ in range(size):
        category = rng.choice(["negative", "negative", "positive"])
        words = rng.choices(lexicon[category], k=rng.randint(1, 3)) + rng.choices(
            filler, k=rng.randint(0, 6)
        )
        rows.append(
            (
                " ".join(words),
                category if rng.random() < 0.93 else rng.choice([None, *lexicon]),
            )
        )
    rows += [
        (None, "negative"),
        ("", "positive"),
        ("  \n", None),
        (" ".join(filler * 3), "Negative"),
        *rows[:8],
    ]
    return [
        {"row_id": 7 * n, "text": text, "sentiment_category": category}
        for n, (text, category) in enumerate(rows)
    ]
