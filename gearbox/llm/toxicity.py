"""Toxicity scores from boosted trees over dense features of a text.

A lexicon is learned from labelled texts (words and word beginnings, so inflected forms
count too) on top of a short list of common insults.  Each text is then described by the
density of lexicon words, how many stand near a second person, and by its rates of
capitals, punctuation and disguised words.  Gradient-boosted trees turn these features
into a score, and isotonic regression on further labelled texts makes it a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.common import in_slices, read, stored

# Common insults in English, German, French and Spanish: the lexicon before any label is seen.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "dumbass", "bastard", "worthless",
           "dummkopf", "arschloch", "trottel", "abschaum", "connard", "imbécile", "salaud", "ordure",
           "idiota", "imbécil", "estúpido", "cabrón", "escoria")
SECOND_PERSON = frozenset(("you", "your", "yours", "you're", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                           "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "usted", "ustedes", "vosotros"))
# Digits and signs that stand in for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", ".": "", "-": "", "_": ""})
MARKS = ".,;:!?\"'()[]{}<>|#$%&*+-/=@\\^_`~¿¡«»“”„’…"
NEAR = 5
FEATURES = ("hits", "density", "weight", "strongest", "near_you", "capitals", "exclaims", "asks", "disguised", "disguised_hits",
            "marks", "words")
ROW = pa.list_(pa.float64())


def plain_word(word: str) -> tuple[str, bool]:
    """The word in small letters without outer marks, and whether it was disguised."""
    core = word.strip(MARKS).casefold()
    if not core or core.isalpha():
        return core, False
    bare = core.translate(DISGUISES)
    hidden = bare.isalpha() and any(c.isalpha() for c in core) and core.replace("-", "").replace("'", "") != bare
    return (bare, True) if hidden else (core, False)


def terms(word: str) -> list[str]:
    """What the lexicon may know a word by: itself, and its beginnings of 4 to 6 letters."""
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n)]


def text_terms(text: str) -> set[str]:
    return {t for w in set(text.split()) if (p := plain_word(w)[0]) for t in terms(p)}


class Describer:
    """Feature rows of Arrow arrays of texts.  Each distinct word is looked up once a batch."""

    def __init__(self, lexicon: Mapping[str, float]):
        self.lexicon = lexicon

    def _word(self, word: str) -> tuple[float, ...]:
        low, disguised = plain_word(word)
        weight = max((self.lexicon.get(t, 0.0) for t in terms(low)), default=0.0) if low else 0.0
        marks = sum(not c.isalnum() for c in word)
        return weight, low in SECOND_PERSON, len(word) > 1 and word.isupper(), word.count("!"), word.count("?"), disguised, marks

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.utf8_trim_whitespace(texts)
        words = pc.utf8_split_whitespace(texts)
        codes = words.flatten().dictionary_encode()
        table = np.array([self._word(w) for w in codes.dictionary.to_pylist()], dtype=np.float32).reshape(-1, 7)
        index, offsets = codes.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()

        def summed(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0.0], np.cumsum(flags, dtype=np.float64)])
            return (total[offsets[1:]] - total[offsets[:-1]]).round(6)

        weights = table[index, 0]
        at = np.flatnonzero(weights > 0)
        text = np.searchsorted(offsets, at, side="right") - 1
        # Second-person words up to NEAR places away; a neighbouring text's words don't count.
        you = np.concatenate([[0], np.cumsum(table[index, 1], dtype=np.int64)])
        near = you[np.minimum(at + NEAR + 1, offsets[text + 1])] > you[np.maximum(at - NEAR, offsets[text])]
        n, strongest = np.maximum(1, np.diff(offsets)), np.zeros(len(texts))
        np.maximum.at(strongest, text, weights[at])
        weight, caps, exclaims, asks, disguised, marks = (summed(table[index, k]) for k in (0, 2, 3, 4, 5, 6))
        count = lambda chosen: np.bincount(text[chosen], minlength=len(texts))
        hits, close, disguised_hits = count(slice(None)), count(near), count(table[index[at], 5] > 0)
        rows = np.column_stack([np.log1p(hits), hits / n, weight / n, strongest, np.log1p(close), caps / n, exclaims / n, asks / n,
                                disguised / n, np.log1p(disguised_hits), marks / n, np.log1p(np.diff(offsets) * (pc.binary_length(texts).to_numpy() > 0))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))


def features(text: Column, lexicon: Mapping[str, float]) -> Column:
    """``FEATURES`` of each text as an array; an empty or NULL text has zeros only."""

    @F.arrow_udf("array<double>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        describe = Describer(lexicon)
        for batch in batches:
            yield in_slices(batch, describe, ROW)

    return described(text)


def _count_terms(labelled: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each term stands, summed within a task first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held = text_terms(text or "")
                found.update(held if only is None else held & only)
        yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    return labelled.select("text").mapInArrow(counted, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame, least_texts: int = 3, least_weight: float = 2.0) -> dict[str, float]:
    """Terms that toxic texts hold far more often than clean ones, with the logarithm of how
    many times as often.  ``labelled`` is a bounded sample, and so is what comes back."""
    lexicon = dict.fromkeys(INSULTS, 5.0)
    texts = labelled.dropDuplicates(["text"])
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if toxic and clean:
        held = {r.term: r.n for r in _count_terms(texts.where("toxic = 1")).where(F.col("n") >= least_texts).collect()}
        among_clean = {r.term: r.n for r in _count_terms(texts.where("toxic = 0"), frozenset(held)).collect()}
        for term, n in held.items():
            weight = math.log((n + 0.5) / (toxic + 1)) - math.log((among_clean.get(term, 0) + 0.5) / (clean + 1))
            if weight >= least_weight:
                lexicon[term] = max(weight, lexicon.get(term, 0.0))
    return lexicon


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame, text: str = "text", out: str = "score") -> DataFrame:
        """``docs`` with a probability of being toxic in ``out``.  The calibrated steps are
        tilted by a hundredth of the trees' own probability, which keeps their order."""
        found = docs.withColumn("_features", features(F.col(text), self.lexicon))
        if self.trees is None:
            hits = F.expm1(F.col("_features")[0])
            return found.withColumn(out, hits / (hits + 1)).drop("_features")
        found = self.trees.transform(found.withColumn("_features", array_to_vector("_features")))
        found = found.withColumn("_raw", vector_to_array("_probability")[1])
        if self.calibration is None:
            return found.withColumn(out, F.col("_raw")).select(*[c for c in docs.columns if c != out], out)
        found = self.calibration.transform(found)
        return found.withColumn(out, 0.99 * F.col("_step") + 0.01 * F.col("_raw")).select(*[c for c in docs.columns if c != out], out)


def fit_toxicity(labelled: DataFrame, trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Learn from ``doc_id, text, toxic``, a bounded sample of labelled texts.

    By a hash of their id, half of the texts make the lexicon, a third the trees, and the
    rest the calibration, so no step is judged on what it has learned from.  With fewer
    than ten toxic or clean texts for the trees the lexicon alone decides.
    """
    split = F.pmod(F.xxhash64("doc_id"), F.lit(6))
    lexicon = learn_lexicon(labelled.where(split < 3))
    rows = stored(labelled.where(split >= 3).select(
        (split < 5).alias("fit"), F.col("toxic").cast("double").alias("toxic"), features(F.col("text"), lexicon).alias("_features")), "toxicity")
    rows = rows.withColumn("_features", array_to_vector("_features"))
    sizes = {(r.fit, r.toxic): r["count"] for r in rows.groupBy("fit", "toxic").count().collect()}
    if min(sizes.get((True, 0.0), 0), sizes.get((True, 1.0), 0)) < 10:
        return ToxicityModel(lexicon, None, None)
    model = GBTClassifier(labelCol="toxic", featuresCol="_features", predictionCol="_class", maxIter=trees, maxDepth=depth,
                          stepSize=0.2, minInstancesPerNode=5, seed=7).setRawPredictionCol("_margin").setProbabilityCol("_probability")
    model = model.fit(rows.where("fit"))
    if min(sizes.get((False, 0.0), 0), sizes.get((False, 1.0), 0)) < 10:
        return ToxicityModel(lexicon, model, None)
    judged = model.transform(rows.where("not fit")).withColumn("_raw", vector_to_array("_probability")[1])
    steps = IsotonicRegression(labelCol="toxic", featuresCol="_raw", predictionCol="_step").fit(judged)
    return ToxicityModel(lexicon, model, steps)


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """About ``most`` labelled texts to learn from, without the held-out ones.  The labels are
    bounded before they meet the texts, so they can be broadcast."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(max(1, usable.count()))) < most
    return docs.select("doc_id", "text").join(F.broadcast(usable.where(part)), "doc_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic and whether it was kept from learning."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_sample(docs, read(spark, base_dir, "labels")))
    return model.score(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))
