"""Review-level and aspect-level sentiment classification, with labels derived from ratings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.analytics.audience import ASPECT_WORDS, AspectWords, find_aspect_keywords
from cinelake.functions.grammar import DEGREE_ADVERB, LINKING_VERB, NEGATION, WORD_END
from cinelake.functions.text import sentences
from cinelake.operators.reviews import is_favourable
from cinelake.sources import files
from cinelake.sources.workspace import materialize

TRAINING_CUTOFF = date(2024, 11, 1)
# Feature hashing keeps the model size independent of the vocabulary, so scoring needs no shuffle.
NUM_HASHED_FEATURES = 1 << 16
NEUTRAL_SCORE = 0.5


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words, prefixing negated ones: `isn't very good` yields `_good`."""
    negation = rf"{NEGATION}(?: +(?:{LINKING_VERB}|{DEGREE_ADVERB}|an?){WORD_END})*+ +(?=\p{{L}})"
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text), negation, " _"), F.lit(r"_?\p{L}+"), 0
    )


def featurize(df: DataFrame) -> DataFrame:
    """Replace `text` with `features`, a binary vector of hashed tokens."""
    hashing_tf = HashingTF(
        inputCol="text",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("text", tokens(F.col("text")))).drop(
        "text"
    )


@dataclass(frozen=True)
class SentimentModel:
    """Logistic regression on featurized text. Scores are neutral if the training data lacks either class."""

    regression: LogisticRegressionModel | None

    @classmethod
    def train(
        cls, train_df: DataFrame, iterations: int = 20, prior_strength: float = 20.0
    ) -> SentimentModel:
        """Fit on `features` and `label`. Regularisation is inversely proportional to the row count."""
        class_counts = [
            row["count"] for row in train_df.groupBy("label").count().collect()
        ]
        if len(class_counts) < 2:
            return cls(None)
        estimator = LogisticRegression(
            maxIter=iterations,
            regParam=prior_strength / sum(class_counts),
            standardization=False,
        )
        return cls(estimator.fit(train_df))

    def save(self, spark: SparkSession, path: str) -> None:
        if self.regression is None:
            files.write_text_atomic(
                spark,
                f"{path}/untrained",
                "The training rows lacked one of the two labels.\n",
            )
        else:
            self.regression.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        return cls(
            None
            if files.exists(spark, f"{path}/untrained")
            else LogisticRegressionModel.load(path)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability that the text is positive."""
        if self.regression is None:
            return df.withColumn("score", F.lit(NEUTRAL_SCORE))
        scored = self.regression.transform(df)
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def _label_reviews(
    latest_reviews: DataFrame, cutoff: date, content: Column
) -> DataFrame:
    """Derive each review's `label` from its rating and flag whether it belongs to the training set."""
    label = is_favourable().cast("int")
    in_training = (
        label.isNotNull() & F.coalesce(F.col("date") < cutoff, F.lit(False))
    ).alias("in_training")
    return latest_reviews.select(
        "ingest_seq", "pos", "movie_id", label.alias("label"), in_training, content
    )


def review_texts(
    latest_reviews: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return one labelled `text` per review, concatenating its summary and body."""
    return _label_reviews(
        latest_reviews,
        cutoff,
        F.concat_ws("\n", "review_summary", "review_text").alias("text"),
    )


def aspect_texts(
    latest_reviews: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    aspect_words: AspectWords = ASPECT_WORDS,
) -> DataFrame:
    """Return one labelled `text` per review and mentioned aspect, concatenating the matching sentences."""

    def tag_sentence(sentence: Column) -> Column:
        return F.struct(
            sentence.alias("text"),
            find_aspect_keywords(sentence, aspect_words).alias("found"),
        )

    def extract_passage(aspect: str) -> Column:
        keywords = F.lit(list(aspect_words[aspect]))
        relevant = F.filter(
            "sentences", lambda sentence: F.arrays_overlap(sentence["found"], keywords)
        )
        return F.struct(
            F.lit(aspect).alias("aspect"), relevant["text"].alias("relevant")
        )

    tagged = F.transform(sentences(F.col("review_text")), tag_sentence).alias(
        "sentences"
    )
    passages = _label_reviews(latest_reviews, cutoff, tagged).select(
        "*", F.inline(F.array(*map(extract_passage, aspect_words)))
    )
    texts = passages.withColumns(
        {"n_sentences": F.size("relevant"), "text": F.array_join("relevant", "\n")}
    )
    return texts.filter(F.col("n_sentences") > 0).drop("sentences", "relevant")


def train_and_score(texts: DataFrame, model_path: str) -> DataFrame:
    """Train on rows flagged `in_training`, save the model, and score all rows with the saved model."""
    spark = texts.sparkSession
    features = materialize(featurize(texts))
    SentimentModel.train(features.filter("in_training")).save(spark, model_path)
    return SentimentModel.load(spark, model_path).score(features).drop("features")
