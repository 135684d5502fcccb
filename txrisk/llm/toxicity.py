"""Toxicity of documents by gradient-boosted trees with calibrated scores.

Each text becomes a few dense measures: how many of its words are insults, how many of those
stand near a word that addresses the reader, how many are disguised (``1d10t``,
``stuuupid``), and how much is shouted, exclaimed or made of symbols. Insults come from two
lists: a fixed one, and one of word stems that labelled toxic texts have far more often than
others, which covers languages and slang that the fixed list doesn't know.

Boosted trees learn from most of the labelled rows. The others calibrate: an isotonic
regression turns the trees' output into the share of toxic texts that was seen there.

Stems and trees are learnt from about ``most_rows`` labelled rows at most, chosen by a hash.

Defined cases: a null or empty text has measures of 0 and is scored like any other; rows without a
usable label (0 or 1) are scored but not learnt from; repeated labels count repeatedly; with fewer
than two classes to fit or to calibrate on, every score is 0.5; an empty table gives an empty
result. An existing score column is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.materialize import materialize

# Insults, by language: English, German, French, Spanish.
INSULTS = """
    idiot idiots moron morons imbecile imbeciles stupid dumb dumbass retard retarded fool fools loser losers scum
    scumbag trash garbage vermin filth filthy disgusting pathetic worthless useless clown clowns jerk creep freak pig
    bastard bitch asshole bullshit crap fuck fucking shit slut whore despicable vile
    dummkopf trottel depp vollidiot abschaum versager widerlich erbärmlich wertlos arschloch scheiße schwein
    crétin imbécile stupide ordure minable dégoûtant connard connasse salaud merde abruti
    idiota idiotas imbécil estúpido estúpida basura escoria asqueroso patético mierda cabrón puta
""".split()
# Words that address the reader, in the same languages.
ADDRESSES = "you your yours yourself u ur du dich dir dein deine ihr euch toi ton vous votre tú tu te ti usted ustedes".split()

MEASURES = ["log_words", "learnt_insults", "log_learnt_insults", "insults", "log_insults", "addresses", "addressed_insults", "disguised_insults",
            "disguised_words", "shouted", "capitals", "exclamations", "questions", "symbols", "repeated_marks"]
NEAR = 5  # words between an insult and a word that addresses the reader
INSULT, ADDRESS, DISGUISED, DISGUISED_INSULT, SHOUTED, LEARNT = 1, 2, 4, 8, 16, 32
STEM = 5  # letters
LETTER_FOR = str.maketrans("013457@$!|+", "oieastasiit")
MOST_REMEMBERED = 200_000
MOST_ROWS = 50_000


def _squeezed(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1", word)


def _bare(word: str) -> str:
    return re.sub(r"^\W+|\W+$", "", word)


class Words(dict):
    """What each word is, as a sum of the flags above; filled as words are met."""

    def __init__(self, stems: frozenset[str] = frozenset()):
        super().__init__()
        self.stems = stems
        self.insults, self.addresses = set(INSULTS), set(ADDRESSES)
        self.squeezed = {_squeezed(w) for w in INSULTS}

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[word] = flags = self._flags(word)
        return flags

    def _flags(self, word: str) -> int:
        bare = _bare(word)
        lower = bare.lower()
        flags = (SHOUTED if len(bare) > 2 and bare.isupper() else 0) | (LEARNT if lower[:STEM] in self.stems else 0)
        if lower in self.insults:
            return flags | INSULT
        if lower in self.addresses:
            return flags | ADDRESS
        inner = re.search(r"[^\W\d_][\d@$!|+*._-]+[^\W\d_]", word) is not None
        if inner or re.search(r"([^\W\d_])\1\1", lower):
            # Signs at the edges may stand for letters too, as in "$cum".
            plain = [re.sub(r"[\W\d_]+", "", w.lower().translate(LETTER_FOR)) for w in (word, bare)]
            flags |= DISGUISED
            if any(_squeezed(w) in self.squeezed for w in plain):
                flags |= DISGUISED_INSULT
        return flags


def measures(text: str | None, words: Words) -> list[float]:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    split = text.split()
    flags = np.fromiter(map(words.__getitem__, split), np.int64, len(split))
    n, n_chars, learnt = max(1, len(split)), max(1, len(text)), (flags & LEARNT > 0).sum()
    insults = np.flatnonzero(flags & (INSULT | DISGUISED_INSULT))
    addresses = np.flatnonzero(flags & ADDRESS)
    near = np.searchsorted(addresses, insults + NEAR, side="right") - np.searchsorted(addresses, insults - NEAR)
    count = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    return [np.log1p(len(split)), learnt / n, np.log1p(learnt), len(insults) / n, np.log1p(len(insults)), len(addresses) / n, (near > 0).sum() / n,
            (flags & DISGUISED_INSULT > 0).sum() / n, (flags & DISGUISED > 0).sum() / n, (flags & SHOUTED > 0).sum() / n,
            count[65:91].sum() / n_chars, count[ord("!")] / n_chars, count[ord("?")] / n_chars,
            count[list(b"#$%&*@^~|")].sum() / n_chars, (text.count("!!") + text.count("??")) / n_chars]


def _sampled(labels: DataFrame, id_col: str, most_rows: int) -> DataFrame:
    """``_id, label, place`` of about ``most_rows`` usable labels at most; those whose place
    is a multiple of four calibrate."""
    known = labels.where("label in (0, 1)").select(F.col(id_col).alias("_id"), F.col("label").cast("double").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("_id", F.lit("toxicity")), F.lit(1_000_000))
    return known.withColumn("place", place).where(F.col("place") < int(share * 1_000_000))


def learn_stems(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                most_rows: int = MOST_ROWS, most_stems: int = 1000, evidence: float = 25.0) -> frozenset[str]:
    """Beginnings of words that toxic texts have more often than others. ``evidence`` is the
    least likelihood ratio statistic of a stem. Equal texts count once."""
    sample = _sampled(labels, id_col, most_rows).where("place % 4 != 0")
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .join(F.broadcast(sample), F.col("id") == F.col("_id")).select("text", "label")
             .withColumn("hash", F.xxhash64("text")).dropDuplicates(["hash", "label"]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows = (Counter(), Counter()), [0, 0]
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows[int(label)] += 1
                seen[int(label)].update({_bare(w).lower()[:STEM] for w in set(text.split())})
            # The empty stem counts the texts themselves.
            for label in (0, 1):
                seen[label][""] = rows[label]
            stems = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_pydict({"stem": stems, "calm": [seen[0][w] for w in stems],
                                              "toxic": [seen[1][w] for w in stems]})

    counts = materialize(texts.select("text", "label").mapInArrow(counted, "stem string, calm long, toxic long")
                         .groupBy("stem").agg(F.sum("calm").alias("calm"), F.sum("toxic").alias("toxic")))
    total = counts.where("stem = ''").first()
    if not total or not total["calm"] or not total["toxic"]:
        return frozenset()
    base = total["toxic"] / (total["toxic"] + total["calm"])
    both = F.col("toxic") + F.col("calm")
    gain = lambda n, p: F.when(n > 0, n * F.log(n / both / p)).otherwise(0.0)
    found = counts.where((F.col("stem") != "") & (F.col("toxic") / both > base)).withColumn(
        "evidence", 2 * (gain(F.col("toxic"), base) + gain(F.col("calm"), 1 - base)))
    best = found.where(F.col("evidence") >= evidence).orderBy(F.col("evidence").desc(), "stem").limit(most_stems)
    return frozenset(r["stem"] for r in best.collect())


def with_measures(docs: DataFrame, stems: frozenset[str] = frozenset(), text_col: str = "text",
                  name: str = "measures") -> DataFrame:
    """The documents with the measures of their text, an array of doubles."""
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Words(stems)
        for texts in batches:
            yield pd.Series([measures(t, words) for t in texts], dtype=object)

    return docs.withColumn(name, measured(F.col(text_col)))


@dataclass(frozen=True)
class Toxicity:
    """Boosted trees and the regression that calibrates them; neither if there was nothing to learn."""

    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", most_rows: int = MOST_ROWS, rounds: int = 20,
        depth: int = 3) -> Toxicity:
    """Learn from the measured documents that ``labels`` (``id_col``, ``label``) marks 1 (toxic) or 0.
    A quarter of the labelled rows calibrates."""
    sample = F.broadcast(_sampled(labels, id_col, most_rows))
    rows = materialize(measured.join(sample, F.col(id_col) == F.col("_id"))
                       .select("label", array_to_vector("measures").alias("features"), "place"))
    training, calibrating = rows.where("place % 4 != 0"), rows.where("place % 4 = 0")
    if any(part.select("label").distinct().count() < 2 for part in (training, calibrating)):
        return Toxicity()
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(training)
    # Rows with the same output share one calibrated score, so few points remain.
    output = trees.transform(calibrating).select("label", "probability")
    return Toxicity(trees, IsotonicRegression(featuresCol="probability", featureIndex=1).fit(output))


def score_documents(measured: DataFrame, model: Toxicity, score_col: str = "score") -> DataFrame:
    """The measured documents with their score from 0 to 1; higher means more toxic."""
    if model.trees is None:
        return measured.withColumn(score_col, F.lit(0.5)).drop("measures")
    trees, calibration = model.trees.copy(), model.calibration.copy()
    trees.setFeaturesCol("_measures").setRawPredictionCol("").setPredictionCol("").setProbabilityCol("_trees")
    calibration.setFeaturesCol("_trees").setPredictionCol("_score")
    scored = calibration.transform(trees.transform(measured.withColumn("_measures", array_to_vector("measures"))))
    return scored.withColumn(score_col, F.col("_score")).drop("measures", "_measures", "_trees", "_score")
