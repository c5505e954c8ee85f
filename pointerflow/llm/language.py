"""Language identification by sparse logistic regression on character n-grams.

A document is the TF-IDF vector of the two- and three-letter sequences of
its text, hashed to a fixed number of features.  Document frequencies come
from all training documents.  The multinomial regression is fitted on a
bounded sample of them by follow-the-regularised-leader with L1 and L2
penalties, which leaves most weights at zero.  A temperature, fitted on
sampled documents that the regression hasn't seen, turns its outputs into
honest probabilities.

The regression only knows the languages it was taught, and one of them is
always the likeliest.  So texts whose sequences are rare in all of them,
far more so than in the sampled documents, are taken for texts in another
language.  A text that mixes known languages isn't.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointerflow.functions.shipping import release, ship_by_value
from pointerflow.llm.sampling import spread_per

FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
UNKNOWN = "und"
# A text so many usual deviations stranger than known ones is as likely in another language as not.
STRANGE = 6.0


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur in a whole text, and how often: its hashed two- and three-letter sequences."""
    letters = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    # Line breaks, digits and punctuation count as blanks, of which only the first says something.
    letters = np.where((letters >= ord("a")) & (letters <= ord("z")) | (letters >= 0xAA), letters, np.uint32(32))
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
    pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + letters[2:] * np.uint32(0x27D4EB2F)
    counts = np.bincount(np.concatenate([pairs, triples]) >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    present = np.flatnonzero(counts)
    return present, counts[present]


@dataclass
class UsualTexts:
    """How surprising each sequence is in the language that uses it most, and how much that differs between texts."""

    surprise: np.ndarray
    expected: float
    between: float
    within: float

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray, int]], apart: list[tuple[np.ndarray, np.ndarray, int]],
           classes: int) -> UsualTexts:
        """Learn frequencies from ``rows`` (features, counts, class), and differences between texts from ``apart``."""
        seen = np.zeros((FEATURES, classes))
        for present, counts, language in rows:
            seen[present, language] += counts
        # A sequence that was never seen counts as half a one.
        surprise = -np.log(((seen + 0.5) / (seen + 0.5).sum(axis=0)).max(axis=1))
        share = seen.sum(axis=1) / max(seen.sum(), 1)
        expected = float(surprise @ share)
        # Each letter is part of five sequences, so they vary together.
        within = 5 * float(surprise ** 2 @ share - expected ** 2)
        usual = cls(surprise, expected, 0.0, within)
        excess = [usual.excess(present, counts) ** 2 - within / counts.sum()
                  for present, counts, _ in apart if len(counts)]
        usual.between = float(np.maximum(excess, 0).mean()) if excess else float("inf")
        return usual

    def excess(self, present: np.ndarray, counts: np.ndarray) -> float:
        """How much more surprising than usual the sequences of a text are on average."""
        return float(counts @ self.surprise[present] / max(counts.sum(), 1)) - self.expected

    def known(self, present: np.ndarray, counts: np.ndarray) -> float:
        """Chance that a text is written in a learned language; it falls with its strangeness for its length."""
        deviation = np.sqrt(self.between + self.within / max(counts.sum(), 1))
        return float(1 / (1 + np.exp(min(self.excess(present, counts) / deviation - STRANGE, 100.0))))


@dataclass
class LanguageModel:
    """Weights per feature and language, inverse document frequencies, the temperature and usual texts."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    usual: UsualTexts | None = None

    def vector(self, present: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of the present features, scaled to length 1."""
        values = (1 + np.log(counts)) * self.idf[present]
        return values / max(np.linalg.norm(values), 1e-12)

    def logits(self, present: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(present, counts) @ self.weights[present] + self.bias

    def likeliest(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language of a text, the probability that it is this one, and that it is any learned one."""
        present, counts = term_counts(text)
        chances = softmax(self.logits(present, counts) / self.temperature)
        known = self.usual.known(present, counts) if self.usual else 1.0
        return self.languages[chances.argmax()], float(chances.max()) * known, known


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row of outputs."""
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all documents (column ``text``) each feature occurs, and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        # Feature FEATURES stands for the documents themselves.
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[term_counts(text.as_py())[0]] += 1
                seen[FEATURES] += 1
        present = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(seen[present])], ["feature", "documents"])

    rows = texts.select("text").mapInArrow(count, "feature bigint, documents bigint") \
        .groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas()
    found = np.zeros(FEATURES + 1, np.int64)
    found[rows["feature"].to_numpy(np.int64)] = rows["documents"]
    return found[:FEATURES], int(found[FEATURES])


def sparse_documents(sample: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, features and counts of sampled documents, computed on the executors."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_counts(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang"), pa.array([r[0].astype("<i4").tobytes() for r in rows], pa.binary()),
                pa.array([r[1].astype("<i4").tobytes() for r in rows], pa.binary()),
            ], ["lang", "present", "counts"])

    rows = sample.select("text", "lang").mapInArrow(features, "lang string, present binary, counts binary").collect()
    return [(r.lang, np.frombuffer(r.present, "<i4"), np.frombuffer(r.counts, "<i4")) for r in rows]


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, *, passes: int = 4,
                      rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial regression over sparse rows (features, values, class).

    After each row, every weight is the minimiser of all gradients so far
    plus both penalties; the L1 penalty keeps weak weights at exactly zero.
    """
    gradients, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        z = gradients[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            present, values, target = rows[i]
            at, x = np.append(present, FEATURES), np.append(values, 1.0)
            weights = leader(at)
            error = softmax(x @ weights)
            error[target] -= 1
            step = np.outer(x, error)
            grown = squares[at] + step ** 2
            gradients[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    weights = leader(slice(None))
    return weights[:FEATURES], weights[FEATURES]


def best_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature under which the true classes are likeliest.

    As many rows can't prove that errors are rarer than one in their number,
    so every row counts as a little of each other class too.  Without that,
    rows that are all predicted correctly would ask for certainty.
    """
    if not len(targets):
        return 1.0
    classes = logits.shape[1]
    wanted = (np.eye(classes)[targets] * len(targets) + 1) / (len(targets) + classes)
    choices = np.geomspace(0.01, 20, 300)
    return float(min(choices, key=lambda t: -(wanted * np.log(softmax(logits / t) + 1e-12)).sum(axis=1).mean()))


def fit(documents: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn languages from ``documents`` (doc_id, text, lang); rows without text or language are ignored.

    At most ``per_language`` documents of each language reach the driver,
    as feature counts; a fifth of them sets the temperature.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    frequencies, total = document_frequencies(known)
    chosen = spread_per(known.select("doc_id", "lang"), "lang", "doc_id", per_language).select("doc_id")
    rows = sparse_documents(known.join(F.broadcast(chosen), "doc_id", "left_semi"))
    languages = sorted({r[0] for r in rows})
    model = LanguageModel(languages, np.log((1 + total) / (1 + frequencies)) + 1,
                          np.zeros((FEATURES, len(languages))), np.zeros(len(languages)))
    if not languages:
        return model
    rows = [(present, counts, languages.index(lang)) for lang, present, counts in sorted(
        rows, key=lambda r: zlib.crc32(r[1].tobytes()))]
    apart = len(rows) // 5
    model.weights, model.bias = follow_the_leader(
        [(p, model.vector(p, c), target) for p, c, target in rows[apart:]], len(languages))
    model.weights = model.weights.astype(np.float32)
    model.usual = UsualTexts.of(rows[apart:], rows[:apart], len(languages))
    logits = np.array([model.logits(p, c) for p, c, _ in rows[:apart]])
    model.temperature = best_temperature(logits, np.array([target for *_, target in rows[:apart]], int))
    return model


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred string, score double, known double>`` for each whole text.

    These are its likeliest language, the probability that it is written in
    this one, and the probability that it is written in any learned one.  A
    text that is null or has no letter has language ``und`` and 0 for both,
    as has every text if no language was learned.
    """

    def likeliest(texts: pa.Array) -> pa.Array:
        release()
        found = [model.likeliest(t.as_py()) for t in texts]
        columns = [pa.array([row[i] for row in found], kind)
                   for i, kind in enumerate([pa.string(), pa.float64(), pa.float64()])]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "known"])

    schema = "struct<lang_pred: string, score: double, known: double>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"))
    if not model.languages:
        return unknown
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, F.arrow_udf(likeliest, schema)(text)).otherwise(unknown)


ship_by_value(__name__)
