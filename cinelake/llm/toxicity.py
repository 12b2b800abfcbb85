"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Features include the density of lexicon terms, their proximity to second-person pronouns, and rates of
capitalization, punctuation and obfuscation. The lexicon of words and stems is learned from the labelled
data, so it covers the same languages as that data.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cinelake.llm.batches import (
    TokenizedTexts,
    as_numpy,
    map_texts,
    split_words,
    with_text_metric,
)
from cinelake.llm.labelled import training_sample
from cinelake.sources import files
from cinelake.sources.workspace import ScratchSpace

# Common English insults and obscenities used to seed the lexicon.
INSULTS = """
    asshole bastard bitch cretin crap dumb dumbass fool fuck fucker fucking idiot idiots imbecile jerk loser
    losers moron morons pathetic prick scum scumbag shit slut stupid ugly whore worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre tú usted ustedes
""".split()
STEM_LENGTHS = (4, 5, 6)
# Lift is the ratio of a term's frequency in toxic texts to its frequency in clean texts.
LIFT_TIERS = (8, 16, 32, 128)
PROXIMITY_WINDOW = 4
CALIBRATION_SHARE = 4
# Isotonic calibration produces ties. Blending in the raw tree score with this weight preserves the ranking.
TIE_BREAK = 0.01

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|(?:^|\PL)(?:\pL[._-]){2}\pL|" + "|".join(
    c * 3 for c in string.ascii_lowercase
)
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")


def _normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and undo obfuscation such as "1d10t". Return the words and an obfuscation mask."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    decoded = [
        _REPEATED_CHARS.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(decoded, normalized.type)
    ), as_numpy(is_obfuscated)


def _terms_by_stem_length(normalized: pa.Array) -> dict[int, pa.Array]:
    """Map each stem length to the word prefixes of that length. Key 0 holds the full words."""
    return {0: normalized} | {
        length: pc.utf8_slice_codeunits(normalized, 0, length)
        for length in STEM_LENGTHS
    }


def _is_first_occurrence(words: TokenizedTexts, normalized: pa.Array) -> np.ndarray:
    """Flag the first occurrence of each normalized word in each text, since repeats add no evidence."""
    text_word_keys = (
        words.owners * len(normalized)
        + normalized.dictionary_encode().indices.to_numpy()[words.codes]
    )
    is_first = np.zeros(len(text_word_keys), bool)
    is_first[np.unique(text_word_keys, return_index=True)[1]] = True
    return is_first


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        normalized, _ = _normalize_words(words.vocabulary)
        is_first = _is_first_occurrence(words, normalized)
        labels = batch["label"].to_numpy()[words.owners[is_first]]
        for stem_length, terms in _terms_by_stem_length(normalized).items():
            encoded = terms.dictionary_encode()
            term_ids = encoded.indices.to_numpy()[words.codes[is_first]]
            n_toxic = np.bincount(term_ids, labels).astype(np.int64)
            columns = [
                np.full(len(n_toxic), stem_length),
                encoded.dictionary,
                n_toxic,
                np.bincount(term_ids) - n_toxic,
            ]
            yield pa.record_batch(columns, names=["stem", "term", "toxic", "clean"])


def _lift(
    n_toxic: np.ndarray | Column, n_clean: np.ndarray | Column, clean_odds: float
) -> np.ndarray | Column:
    """Compute lift with smoothed counts (toxic - 1, clean + 1), so that high lifts rarely arise by chance."""
    return (n_toxic - 1) / (n_clean + 1) * clean_odds


@dataclass(frozen=True)
class Lexicon:
    """Toxic and clean counts for each predictive term, the prior odds that a text is clean, and the seed insults."""

    terms: pa.Table
    clean_odds: float
    insults: Collection[str]

    def lifts(
        self,
        words: TokenizedTexts,
        normalized: pa.Array,
        train_labels: np.ndarray | None,
    ) -> np.ndarray:
        """Return the maximum lift of each word occurrence, over the full word and its stems.

        Pass `train_labels` for texts that the lexicon was trained on. Each text is then excluded from its
        own counts (leave-one-out), so that its features resemble those of unseen text.
        """
        max_lifts = np.zeros(len(words.codes))
        is_first = (
            None if train_labels is None else _is_first_occurrence(words, normalized)
        )
        for stem_length, terms in _terms_by_stem_length(normalized).items():
            lookup = self.terms.filter(pc.equal(self.terms["stem"], stem_length))
            rows = (
                pc.index_in(terms, lookup["term"].combine_chunks())
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            hits = np.flatnonzero(rows >= 0)
            n_toxic = lookup["toxic"].to_numpy()[rows[hits]]
            n_clean = lookup["clean"].to_numpy()[rows[hits]]
            if train_labels is not None:
                _, group_ids = np.unique(
                    words.owners[hits] * len(lookup) + rows[hits], return_inverse=True
                )
                n_in_text = np.bincount(group_ids, is_first[hits])[group_ids]
                label = train_labels[words.owners[hits]]
                n_toxic = n_toxic - n_in_text * label
                n_clean = n_clean - n_in_text * (1 - label)
            max_lifts[hits] = np.maximum(
                max_lifts[hits], _lift(n_toxic, n_clean, self.clean_odds)
            )
        return max_lifts


def learn_lexicon(
    sample: DataFrame, clean_odds: float, insults: Collection[str]
) -> Lexicon:
    """Build a lexicon of terms that can reach a lift tier. Each occurs at least twice, which bounds the lexicon size."""
    batch_counts = map_texts(
        sample.select("text", "label"),
        _count_document_frequencies,
        "stem long, term string, toxic long, clean long",
    )
    counts = batch_counts.groupBy("stem", "term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    max_lift = _lift(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), clean_odds
    )
    return Lexicon(
        counts.filter(max_lift >= min(LIFT_TIERS)).toArrow().combine_chunks(),
        clean_odds,
        insults,
    )


def _is_near_marked(words: TokenizedTexts, is_marked: np.ndarray) -> np.ndarray:
    """Flag words within `PROXIMITY_WINDOW` positions of a marked word in the same text."""
    is_near = np.zeros(len(is_marked), bool)
    for offset in range(1, PROXIMITY_WINDOW + 1):
        same_text = words.owners[offset:] == words.owners[:-offset]
        is_near[offset:] |= is_marked[:-offset] & same_text
        is_near[:-offset] |= is_marked[offset:] & same_text
    return is_near


def dense_features(
    texts: pa.Array, lexicon: Lexicon, train_labels: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Compute features over each full text, keyed by feature name. All are 0 for a text with no words."""
    words = split_words(texts)
    normalized, is_obfuscated = _normalize_words(words.vocabulary)
    lifts = lexicon.lifts(words, normalized, train_labels)

    def gather(vocabulary_values: pa.Array) -> np.ndarray:
        return as_numpy(vocabulary_values)[words.codes]

    def rate(flags: np.ndarray) -> np.ndarray:
        return words.per_text(flags) / np.maximum(words.counts, 1)

    is_insult = gather(
        pc.is_in(normalized, pa.array(list(lexicon.insults), normalized.type))
    )
    is_second_person = gather(
        pc.is_in(normalized, pa.array(SECOND_PERSON, normalized.type))
    )
    tier_masks = {tier: (lifts >= tier) | is_insult for tier in LIFT_TIERS}
    return {
        **{f"density_{tier}": rate(mask) for tier, mask in tier_masks.items()},
        **{f"hits_{tier}": words.per_text(mask) for tier, mask in tier_masks.items()},
        "insult_density": rate(is_insult),
        "second_person_rate": rate(is_second_person),
        "aimed_density": rate(
            tier_masks[min(LIFT_TIERS)] & _is_near_marked(words, is_second_person)
        ),
        "capitals_rate": rate(
            gather(pc.utf8_is_upper(words.vocabulary))
            & (gather(pc.utf8_length(normalized)) > 1)
        ),
        "exclamation_rate": rate(gather(pc.count_substring(words.vocabulary, "!"))),
        "question_rate": rate(gather(pc.count_substring(words.vocabulary, "?"))),
        "obfuscation_rate": rate(is_obfuscated[words.codes]),
    }


def _with_features(
    documents: DataFrame, lexicon: Lexicon, output_col: str, learned_from: bool = False
) -> DataFrame:
    def featurize(batch: pa.RecordBatch) -> pa.Array:
        features = dense_features(
            batch["text"], lexicon, batch["label"].to_numpy() if learned_from else None
        )
        matrix = np.column_stack(list(features.values())).astype(np.float64)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(features), matrix.ravel()
        )

    return with_text_metric(
        documents, output_col, ArrayType(DoubleType()), featurize
    ).withColumn(output_col, array_to_vector(output_col))


def _with_tree_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "tree_score", vector_to_array("probability")[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. Only `toxic_share` is set if the training sample lacked either class."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability that each row's full `text` is toxic, without a shuffle.

        Null or blank text is scored with all-zero features. Duplicate rows get identical scores. An existing
        `score` column is replaced and other columns pass through. If no trees were trained, every score is
        `toxic_share`, which is 0 for an empty sample.
        """
        if self.trees is None:
            return documents.drop("score").withColumn("score", F.lit(self.toxic_share))
        featurized = _with_features(documents, self.lexicon, "score")
        # Nest the input columns in a struct to avoid name collisions with the models' output columns.
        model_input = featurized.select(
            F.struct("*").alias("row"), F.col("score").alias("features")
        )
        scored = self.calibration.transform(_with_tree_score(model_input, self.trees))
        score = F.col("calibrated") + TIE_BREAK * (
            F.col("tree_score") - F.col("calibrated")
        )
        return scored.select(
            F.col("row").withField("score", score).alias("row")
        ).select("row.*")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new `folder`. The lexicon's `terms` are written as Parquet so they can be audited."""
        manifest = {"toxic_share": self.toxic_share, "lexicon": None}
        if self.trees is not None:
            spark.createDataFrame(self.lexicon.terms).write.parquet(f"{folder}/terms")
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
            manifest["lexicon"] = {
                "clean_odds": self.lexicon.clean_odds,
                "insults": sorted(self.lexicon.insults),
            }
        files.write_json_atomic(spark, f"{folder}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        manifest = files.read_json(spark, f"{folder}/manifest.json")
        if manifest["lexicon"] is None:
            return cls(manifest["toxic_share"])
        return cls(
            manifest["toxic_share"],
            Lexicon(
                spark.read.parquet(f"{folder}/terms").toArrow().combine_chunks(),
                **manifest["lexicon"],
            ),
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 12_000,
    max_bytes: int = 48 << 20,
    insults: Collection[str] = tuple(INSULTS),
    n_trees: int = 12,
    depth: int = 3,
) -> ToxicityModel:
    """Train a model to predict `labels` (`doc_id`, `label`) using only the text of `documents`.

    The sample is capped at `max_examples` untruncated texts and `max_bytes` in total; see `training_sample`.
    The trees are trained on three quarters of it and calibrated on the holdout. If either split would be
    missing a class, both steps use the full sample.
    """
    sample = training_sample(documents, labels, max_examples, max_bytes)
    toxic_share = sample.agg(F.avg("label")).first()[0] or 0.0
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)
    lexicon = learn_lexicon(sample, (1 - toxic_share) / toxic_share, insults)
    with ScratchSpace(documents.sparkSession) as scratch:
        featurized = _with_features(
            sample, lexicon, "features", learned_from=True
        ).drop("text")
        # Boosting runs one job per tree level. The feature data is small, so a single sorted file is fastest.
        examples = scratch.materialize(
            featurized.repartition(1).sortWithinPartitions("draw", "label")
        )
        is_holdout = F.pmod("draw", F.lit(CALIBRATION_SHARE)) == 0
        can_split = examples.select(is_holdout, "label").distinct().count() == 4
        train_set, calibration_set = (
            (examples.filter(~is_holdout), examples.filter(is_holdout))
            if can_split
            else [examples] * 2
        )
        trees = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.3, maxBins=256, seed=0
        ).fit(train_set)
        isotonic = IsotonicRegression(
            featuresCol="tree_score", predictionCol="calibrated"
        )
        return ToxicityModel(
            toxic_share,
            lexicon,
            trees,
            isotonic.fit(_with_tree_score(calibration_set, trees)),
        )
