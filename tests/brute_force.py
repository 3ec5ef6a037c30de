"""Brute-force reference implementations, written without Spark, to verify the library's results."""

import csv
import io
import math
import re
import string
import unicodedata
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pyarrow.parquet as pq

from newsift.functions.fields import MISSING_MARKERS

csv.field_size_limit(2**30)


@cache
def table(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def corpus(folder, *splits, labelled=False):
    return [
        row
        for row in table(folder, "corpus_splits")
        if (not splits or row.split in splits) and (not labelled or row.label in (0, 1))
    ]


def requests(folder):
    return {row.request_id: row for row in table(folder, "score_requests")}


def present(value):
    return None if value in MISSING_MARKERS else value


def label_of(value):
    """Parse a label as 0 or 1, returning None if missing and "invalid" if unrecognized."""
    if present(value) is None:
        return None
    normalized = value.strip(" ").encode().lower().decode()
    integer_part, point, decimals = normalized.partition(".")
    if integer_part in ("0", "1") and (not point or set(decimals) == {"0"}):
        return int(integer_part)
    return {"fake": 0, "false": 0, "true": 1, "real": 1}.get(normalized, "invalid")


def load_valid_claims(folder):
    return {
        row.row_id: (row.claim_text, label_of(row.verdict))
        for row in table(folder, "labelled_claims")
        if present(row.claim_text) is not None and label_of(row.verdict) in (0, 1)
    }


def load_article_texts(folder, fields=("title", "text", "subject")):
    return {
        (label, row.article_id): " ".join(
            present(getattr(row, f)) or "nan" for f in fields
        )
        for label, name in enumerate(["fake_articles", "real_articles"])
        for row in table(folder, name)
    }


def parse_upload_records(content):
    """Return valid (text, label) pairs and the overlong row count; None if a column is missing."""
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header, *records = [fields for fields in reader if fields] or [[]]
    if not {"text", "label"} <= set(header):
        return None
    valid = [
        fields + [""] * len(header) for fields in records if len(fields) <= len(header)
    ]
    pairs = [
        tuple(present(fields[header.index(n)]) for n in ("text", "label"))
        for fields in valid
    ]
    return pairs, len(records) - len(valid)


def expected_split_counts(labels):
    """Return the expected row count for each (label, split) of a stratified split."""

    def apportion(sizes, num_rows):
        quotas = {
            label: Fraction(size * num_rows, sizes.total())
            for label, size in sizes.items()
        }
        counts = Counter({label: math.floor(quota) for label, quota in quotas.items()})
        by_remainder = sorted(
            quotas, key=lambda label: (quotas[label] % 1, label), reverse=True
        )
        return counts + Counter(by_remainder[: num_rows - counts.total()])

    sizes = Counter(labels)
    holdout_size = math.ceil(Fraction(3, 10) * sizes.total())
    train = apportion(sizes, sizes.total() - holdout_size)
    val = apportion(sizes - train, holdout_size // 2)
    parts = {"train": train, "val": val, "test": sizes - train - val}
    return Counter(
        {(label, name): n for name, part in parts.items() for label, n in part.items()}
    )


def words(text):
    segments = []
    for line in (text or "").lower().split("\n"):
        runs = [
            re.split(r"(?:http://|https://|www\.).", run)[0] for run in line.split()
        ]
        *terminated, tail = " ".join(runs).split(">")
        segments += [segment.partition("<")[0] for segment in terminated] + [tail]
    runs = groupby(" ".join(segments), key=string.ascii_lowercase.__contains__)
    return ["".join(run) for is_word, run in runs if is_word]


def terms(text, clean=True):
    def is_token_char(character):
        return character == "_" or unicodedata.category(character)[0] in "LN"

    source = " ".join(words(text)) if clean else (text or "").lower()
    runs = [
        "".join(run) for is_token, run in groupby(source, key=is_token_char) if is_token
    ]
    tokens = [run for run in runs if len(run) > 1]
    return Counter(tokens + [" ".join(pair) for pair in pairwise(tokens)])


def fit_idf(texts):
    doc_freq = Counter(term for text in texts for term in terms(text))
    return {
        term: math.log((1 + len(texts)) / (1 + n)) + 1
        for term, n in doc_freq.items()
        if n >= 2
    }


def normalized_tfidf(text, idf, clean=True):
    values = {
        term: n * idf[term] for term, n in terms(text, clean).items() if term in idf
    }
    l2_norm = math.hypot(*values.values())
    return {term: value / l2_norm for term, value in values.items()}


def tfidf_matrix(texts, idf):
    columns = {term: column for column, term in enumerate(idf)}
    matrix = np.zeros((len(texts), len(idf)), np.float32)
    for row, text in enumerate(texts):
        for term, value in normalized_tfidf(text, idf).items():
            matrix[row, columns[term]] = value
    return matrix


@cache
def _load_word_vectors(folder):
    return {row.word: np.array(row.vector) for row in table(folder, "word_vectors")}


def mean_vectors(folder, texts):
    vectors = _load_word_vectors(folder)
    per_text = (
        [vectors[word] for word in words(text) if word in vectors] for text in texts
    )
    return np.array(
        [np.mean(vecs, axis=0) if vecs else np.zeros(100) for vecs in per_text]
    )


@cache
def _load_subword_vocab(folder):
    return {row.piece: row.piece_index for row in table(folder, "subword_vocab")}


def _pre_tokenize(segment):
    normalized = []
    for character in unicodedata.normalize("NFD", segment):
        category = unicodedata.category(character)
        is_ideograph = unicodedata.name(character, "").startswith("CJK UNIFIED")
        if character in "\t\n\r":
            normalized.append(" ")
        elif category[0] == "P" or character in string.punctuation or is_ideograph:
            normalized.append(f" {character} ")
        elif category not in ("Cc", "Cf", "Co", "Mn") and character != "\ufffd":
            normalized.append(character.lower())
    return "".join(normalized).split()


def _tokenize_wordpiece(word, vocab):
    pieces, rest = [], word if len(word) <= 100 else None
    while rest:
        prefix = "##" if pieces else ""
        end = max(
            (n for n in range(1, len(rest) + 1) if prefix + rest[:n] in vocab),
            default=0,
        )
        pieces.append(prefix + rest[:end])
        rest = rest[end:] if end else None
    return ["[UNK]"] if rest is None else pieces


@cache
def encode_subwords(folder, text):
    vocab, pieces = _load_subword_vocab(folder), []
    for index, segment in enumerate(
        re.split(r"(\[(?:PAD|UNK|CLS|SEP|MASK)\])", text or "")
    ):
        if index % 2:
            pieces.append(segment)
        else:
            pieces += [
                p
                for word in _pre_tokenize(segment)
                for p in _tokenize_wordpiece(word, vocab)
            ]
    return [vocab[piece] for piece in pieces]


def input_ids(folder, text, max_length):
    return [101, *encode_subwords(folder, text)[: max_length - 2], 102]


def load_saved_model(folder, name):
    return next(row for row in table(folder, "saved_models") if row.model_name == name)


def run_inference(folder, texts, name, max_length, network=None):
    session = onnxruntime.InferenceSession(
        network or load_saved_model(folder, "bert").network
    )
    batches = (np.array([input_ids(folder, text, max_length)]) for text in texts)
    feeds = ({"input_ids": ids, "attention_mask": np.ones_like(ids)} for ids in batches)
    return np.array([session.run([name], feed)[0][0] for feed in feeds], float)


def compute_saved_model_margins(folder, name, texts):
    """Compute a saved model's margins using the scoring jobs' default text preprocessing."""
    model = load_saved_model(folder, name)
    if name == "bert":
        return np.diff(run_inference(folder, texts, "logits", 256))[:, 0]
    if name == "glove_logreg":
        return mean_vectors(folder, texts) @ model.coefficients + model.intercept
    idf = {row.term: row.idf for row in table(folder, "saved_terms")}
    weights = {row.term: row.weight for row in table(folder, "saved_terms")}
    vectors = (normalized_tfidf(text, idf, clean=False) for text in texts)
    return (
        np.array([sum(weights[t] * x for t, x in v.items()) for v in vectors])
        + model.intercept
    )


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -np.asarray(margins)))


def objective(features, labels, weights, intercept, c=4.0):
    signed_margins = (features @ weights + intercept) * (2 * np.array(labels) - 1)
    return 0.5 * np.dot(weights, weights) + c * np.logaddexp(0, -signed_margins).sum()


def fit_logistic_regression(features, labels, c=4.0):
    """Solve for the exact weights and intercept by Newton's method in the features' row space."""
    eigvals, eigvecs = np.linalg.eigh((features @ features.T).astype(float))
    nonzero = eigvals > 1e-7 * eigvals.max()
    singular_values = np.sqrt(eigvals[nonzero])
    eigvecs = eigvecs[:, nonzero]
    design = np.column_stack([eigvecs * singular_values, np.ones(len(features))])
    penalty = np.append(np.ones(len(singular_values)), 0)
    params = np.zeros(design.shape[1])
    for _ in range(15):
        p = sigmoid(design @ params)
        hessian = c * (design.T * (p * (1 - p))) @ design + np.diag(penalty)
        params -= np.linalg.solve(
            hessian, c * design.T @ (p - labels) + penalty * params
        )
    return (eigvecs @ (params[:-1] / singular_values)).astype(
        features.dtype
    ) @ features, params[-1]


def fit_reference_model(train, featurise, c=4.0):
    """Fit on (text, label) pairs and return a function mapping feature rows to P(REAL)."""
    texts, labels = zip(*((text, label) for text, label in train if label in (0, 1)))
    weights, intercept = fit_logistic_regression(featurise(texts), labels, c)
    return lambda features: sigmoid(features @ weights + intercept)


def fit_reference_tfidf(train, c=4.0):
    """Fit a TF-IDF model on (text, label) pairs and return a function mapping texts to P(REAL)."""
    idf = fit_idf([text for text, _ in train])
    texts, labels = zip(*((text, label) for text, label in train if label in (0, 1)))
    weights, intercept = fit_logistic_regression(tfidf_matrix(texts, idf), labels, c)
    term_weights = dict(zip(idf, weights))

    def predict_proba(new_texts, clean=True):
        vectors = (normalized_tfidf(text, idf, clean) for text in new_texts)
        return sigmoid(
            [
                intercept + sum(term_weights[t] * x for t, x in v.items())
                for v in vectors
            ]
        )

    return predict_proba


def to_text_label_pairs(rows):
    return [(row.text, row.label) for row in rows]


def accuracy(predictions, rows):
    return np.mean(predictions == np.array([row.label for row in rows]))
