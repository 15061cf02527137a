"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Labels exist for whole documents only.  Words that toxic documents share and clean ones lack label the tokens
that the field learns from; it generalises over word beginnings and neighbouring tags.  Each line of a
text is one chain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text import utf8_texts
from tallyfold.session import ship_package

# Labelled documents to learn from.  Clean ones show which words toxic documents hold by chance, so there are more of them.
TOXIC_TEXTS = 600
CLEAN_TEXTS = 2_000
FEATURES = 1 << 18
BEGINNINGS = (3, 4, 5, 6, 7)
TEXTS_AT_ONCE = 200
_KNOWN_WORDS = 500_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_NO_LETTERS = re.compile(r"[\W\d_]+")


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: a constant, itself and its first three to seven letters."""
    letters = _NO_LETTERS.sub("", word.decode("utf-8", "replace").lower())
    beginnings = [letters[:n] if len(letters) >= n else "" for n in BEGINNINGS]
    return [0] + [1 + xxhash.xxh3_64_intdigest(f"{k}:{b}") % (FEATURES - 1) for k, b in enumerate([letters, *beginnings])]


@dataclass
class ToxicityModel:
    """Weights of the features and of tag pairs (clean 0, toxic 1), and of the score of a document."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 0.0
    offset: float = 0.0
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def evidence(self, word: bytes) -> float:
        """Log odds of the toxic tag that the word itself gives."""
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= _KNOWN_WORDS:
                self.known.clear()
            value = self.known[word] = float(self.weights[word_features(word)].sum())
        return value

    def tag(self, texts: list[bytes]) -> list[np.ndarray]:
        """Probability of the toxic tag for each word of each text."""
        chains = [[line.split() for line in text.split(b"\n")] for text in texts]
        lengths = [len(line) for lines in chains for line in lines]
        evidence = np.array([self.evidence(w) for lines in chains for line in lines for w in line])
        marginals, _ = chain_marginals(evidence, np.array(lengths), self.transitions)
        ends = np.cumsum([sum(map(len, lines)) for lines in chains])
        return np.split(marginals, ends[:-1])

    def score(self, expected: np.ndarray) -> np.ndarray:
        """Probability that a document with so many expected toxic words is toxic."""
        return _sigmoid(self.slope * np.log1p(expected) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def chain_marginals(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``evidence`` holds the chains one after another.  Returns the probability of tag 1 at every place, and
    the expected number of each pair of neighbouring tags.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")  # chains longer than each place
    (t00, t01), (t10, t11) = transitions
    forward, backward = evidence.copy(), np.zeros(len(evidence))
    for place in range(1, longest):
        here = starts[:active[place]] + place
        before = forward[here - 1]
        forward[here] += np.logaddexp(t01, t11 + before) - np.logaddexp(t00, t10 + before)
    for place in range(longest - 1, 0, -1):
        here = starts[:active[place]] + place
        after = evidence[here] + backward[here]
        backward[here - 1] = np.logaddexp(t10, t11 + after) - np.logaddexp(t00, t01 + after)
    follows = np.ones(len(evidence), bool)
    follows[starts[lengths > 0]] = False
    here = np.flatnonzero(follows)
    before, after = forward[here - 1], evidence[here] + backward[here]
    pairs = np.stack([np.full(len(here), t00), t01 + after, t10 + before, t11 + before + after])
    pairs = np.exp(pairs - pairs.max(axis=0, initial=-np.inf)) if len(here) else pairs
    expected = (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
    return _sigmoid(forward + backward), expected


def toxic_features(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """Features that at least 2 % and three of the toxic texts have, and clean texts hardly ever."""
    held: dict[bool, Counter] = {True: Counter(), False: Counter()}
    cache: dict[bytes, list[int]] = {}
    for text, label in zip(texts, toxic.tolist(), strict=True):
        held[label].update({f for w in set(text.split()) for f in (cache.get(w) or cache.setdefault(w, word_features(w)))})
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    empty = set(word_features(b""))
    chosen = np.zeros(FEATURES, bool)
    chosen[[f for f, n in held[True].items() if f not in empty and n >= max(3, 0.02 * n_toxic)
            and n / n_toxic >= 15 * (held[False][f] + 0.5) / n_clean]] = True
    return chosen


def train(texts: list[bytes], toxic: np.ndarray, rounds: int = 40, rate: float = 0.4, decay: float = 1e-4) -> ToxicityModel:
    """Fit the field to labelled words of ``texts``, then the document score to their labels.

    Ascends the likelihood of all chains by its gradient, smoothed and scaled for each weight (Adam).
    """
    model = ToxicityModel(np.zeros(FEATURES), np.zeros((2, 2)))
    if not toxic.any() or toxic.all():
        model.offset = 8.0 if toxic.any() else -8.0
        return model
    marked = toxic_features(texts, toxic)
    numbers: dict[bytes, int] = {}
    lines = [(line.split(), label) for text, label in zip(texts, toxic, strict=True) for line in text.split(b"\n")]
    words = np.array([numbers.setdefault(w, len(numbers)) for line, _ in lines for w in line])
    features = np.array([word_features(w) for w in numbers])
    lengths = np.array([len(line) for line, _ in lines])
    tags = marked[features].any(axis=1)[words] & np.repeat([label for _, label in lines], lengths)
    inner = np.ones(len(tags), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    here = np.flatnonzero(inner)
    observed = np.bincount(2 * tags[here - 1] + tags[here], minlength=4).reshape(2, 2)
    model.weights[0] = np.log((tags.sum() + 0.5) / len(tags))
    used = np.unique(features)
    features = np.searchsorted(used, features)
    weights = np.concatenate([model.weights[used], np.zeros(4)])  # of features, then of tag pairs
    steady, squares = np.zeros(len(weights)), np.zeros(len(weights))
    for k in range(1, rounds + 1):
        marginals, expected = chain_marginals(weights[features].sum(axis=1)[words], lengths, weights[-4:].reshape(2, 2))
        by_word = np.bincount(words, tags - marginals, minlength=len(features))
        slope = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), minlength=len(used))
        slope = np.concatenate([slope, (observed - expected).ravel()]) - decay * len(texts) * weights
        steady = 0.8 * steady + 0.2 * slope
        squares = 0.95 * squares + 0.05 * slope ** 2
        weights += rate * (steady / (1 - 0.8 ** k)) / np.sqrt(squares / (1 - 0.95 ** k) + 1e-6)
    model.weights[used], model.transitions = weights[:-4], weights[-4:].reshape(2, 2)
    expected = np.concatenate([[m.sum() for m in model.tag(texts[i:i + TEXTS_AT_ONCE])] for i in range(0, len(texts), TEXTS_AT_ONCE)])
    _fit_score(model, np.log1p(expected), toxic)
    model.known.clear()
    return model


def _fit_score(model: ToxicityModel, x: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression of the label on ``x``, with a slight pull towards zero, by Newton steps."""
    inputs, pull = np.stack([x, np.ones(len(x))], axis=1), np.diag([0.01, 0.01])
    weights = np.zeros(2)
    for _ in range(25):
        p = _sigmoid(inputs @ weights)
        slope = inputs.T @ (toxic - p) - pull @ weights
        weights += np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + pull, slope)
    model.slope, model.offset = map(float, weights)


def learn_toxicity(documents: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS,
                   clean_texts: int = CLEAN_TEXTS) -> ToxicityModel:
    """Train on at most ``toxic_texts`` toxic and ``clean_texts`` clean documents, chosen by a hash of the id.

    ``documents`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (null labels and ids are passed over).  The
    sample is all that reaches the driver.  With labels of one kind only, every text gets the same score.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    known = known.join(documents.select("doc_id"), "doc_id", "left_semi")
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label, most in ((0, clean_texts), (1, toxic_texts))]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = sorted((r.doc_id, r.toxic, (r.text or "").encode()) for r in sample.collect())
    return train([text for _, _, text in rows], np.array([toxic == 1 for _, toxic, _ in rows], bool))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for every row of ``documents`` (``doc_id``, ``text``).

    ``score`` is the probability that the text is toxic.  ``spans`` lists the words with a toxic marginal of at
    least 0.5 by their first character and the one after the last.  Null and empty texts have no spans and the score
    of a text without toxic words.  Repeated rows stay.
    """
    ship_package(documents.sparkSession)

    def spans(text: bytes, marginals: np.ndarray) -> list[dict]:
        if not len(marginals) or marginals.max() < 0.5:
            return []
        found, at, characters = [], 0, 0
        for match, p in zip(_WORD.finditer(text), marginals, strict=True):
            if p >= 0.5:
                characters += len(text[at:match.start()].decode())
                found.append({"start": characters, "end": characters + len(match[0].decode())})
                at = match.start()
        return found

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for large in batches:
            for start in range(0, large.num_rows, TEXTS_AT_ONCE):
                batch = large.slice(start, TEXTS_AT_ONCE)
                texts = utf8_texts(batch.column("text"))
                tagged = model.tag(texts)
                scores = model.score(np.array([m.sum() for m in tagged]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores), pa.array(list(map(spans, texts, tagged)), span_type)],
                    ["doc_id", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, spans array<struct<start:long,end:long>>")
