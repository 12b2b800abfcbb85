"""Aspect-based sentiment analysis: extract aspect and opinion phrases from reviews and cluster related terms.

Only function words are predefined. Opinion phrases and aspect nouns are learned from annotated sentences,
when available, and from the reviews themselves. A word's polarity is inferred from the ratings of the
reviews that use it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.clauses import (
    CONTENT_WORD,
    NOUN_PHRASE,
    trailing_noun_phrases,
    split_noun_phrases,
    extract_clauses,
)
from cinelake.functions.grammar import DETERMINER
from cinelake.functions.numbers import plain_decimal
from cinelake.models.ratings import HIGHEST_RATING, LOWEST_RATING
from cinelake.operators.relational import join_lookup
from cinelake.operators.reviews import entries
from cinelake.schemas import INT, TEXT, record
from cinelake.sources.inputs import create_metadata_df
from cinelake.sources.workspace import materialize

# Smoothing pseudo-count: shrinks a word's strength as if it had this many extra uses at the mean rating.
PRIOR_COUNT = 10
# Words with an absolute strength below this many rating standard deviations are neutral.
NEUTRAL_BAND = 0.15
# A term is assigned to an aspect only if their agreement across films is this many standard errors above chance.
MIN_AGREEMENT = 2.0
# Use a broadcast join for up to this many opinion phrases and a shuffle join beyond that.
MAX_BROADCAST_PHRASES = 200_000


def _negation_sign(words: Column) -> Column:
    return F.when(words.contains("¬"), -1).otherwise(1)


def _explode_clauses(reviews: DataFrame, *columns: str) -> DataFrame:
    text = F.concat_ws("\n", "review_summary", "review_text")
    return reviews.select(
        *columns, "rating", F.explode(extract_clauses(text)).alias("clause")
    )


def extract_explicit_opinions(clauses: DataFrame) -> DataFrame:
    """Return one row per subject of a copular clause ("the plot is thin"), with the first opinion word and its `sign`."""
    predicate = F.regexp_extract(
        "clause", rf"(?:¬ )?=(?: ¬)?(?: an?)? {CONTENT_WORD}", 0
    )
    copular_clauses = clauses.filter(F.col("clause").contains("=")).withColumn(
        "said", predicate
    )
    subjects = F.when(
        F.col("said") != "", trailing_noun_phrases(F.substring_index("clause", "=", 1))
    )
    return copular_clauses.select(
        *clauses.drop("clause").columns,
        F.explode(split_noun_phrases(subjects)).alias("aspect_phrase"),
        F.substring_index("said", " ", -1).alias("opinion_word"),
        _negation_sign(F.col("said")).alias("sign"),
    )


def opinion_lexicon(opinions: DataFrame) -> DataFrame:
    """Compute each opinion word's `strength`: its smoothed mean rating lift, in standard deviations."""
    rating = F.when(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING), F.col("rating")
    )
    mean, stddev = opinions.select(F.avg(rating), F.stddev_pop(rating)).first()
    lift = F.col("sign") * (rating - (mean or 0.0)) / (stddev or 1.0)
    strength = F.coalesce(F.sum(lift), F.lit(0)) / (F.count(lift) + PRIOR_COUNT)
    return opinions.groupBy("opinion_word").agg(strength.alias("strength"))


def _with_signed_strength(opinions: DataFrame, lexicon: DataFrame) -> DataFrame:
    return join_lookup(opinions, lexicon, ["opinion_word"]).withColumn(
        "strength", F.col("sign") * F.col("strength")
    )


def explode_complete_labels(annotated: DataFrame, *columns: str) -> DataFrame:
    """Return one row per label, dropping labels with a null `aspect`, `opinion` or `polarity`."""
    return annotated.select(*columns, F.inline("labels")).dropna(
        subset=["aspect", "opinion", "polarity"]
    )


def _head_word(phrase_col: str) -> Column:
    return F.substring_index(phrase_col, " ", -1).alias("head")


def _vocabulary(
    clauses: DataFrame, annotated: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return opinion phrases with their `direction`, and aspect head nouns. Annotations take precedence over ratings."""
    labels = explode_complete_labels(annotated, "sentence")
    opinions = materialize(extract_explicit_opinions(clauses))
    direction = F.expr(
        "CASE polarity WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END"
    )
    matching_clauses = F.filter(
        extract_clauses(F.col("sentence")),
        lambda clause: clause.contains(F.col("opinion")),
    )
    votes = labels.select(
        F.col("opinion").alias("opinion_word"),
        (direction * _negation_sign(F.get(matching_clauses, 0))).alias("vote"),
    )
    majority_votes = votes.groupBy("opinion_word").agg(
        F.mode("vote", True).alias("taught")
    )
    rating_direction = F.when(F.abs("strength") >= NEUTRAL_BAND, F.signum("strength"))
    lexicon = majority_votes.join(
        opinion_lexicon(opinions), "opinion_word", "full"
    ).fillna(0.0, "strength")
    with_direction = lexicon.select(
        "opinion_word",
        F.coalesce("taught", rating_direction).alias("direction"),
        "strength",
    )
    phrases = materialize(with_direction.dropna())
    aspect_heads = join_lookup(opinions, phrases, ["opinion_word"], "left_semi").select(
        _head_word("aspect_phrase")
    )
    return phrases, materialize(
        aspect_heads.union(labels.select(_head_word("aspect"))).distinct()
    )


def _match_opinion_phrases(clauses: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per opinion phrase in a clause, with the words `before` and `after` it.

    If the phrase table is small enough to broadcast, clauses are matched without a shuffle. Otherwise
    individual words are shuffled, and only those that start a phrase are joined back to their clause.
    """
    words = F.col("words")
    tokenized = clauses.withColumn("words", F.split("clause", " ")).drop("clause")
    tokens = tokenized.select("*", F.posexplode_outer(words).alias("at", "first"))
    phrase_lookup = phrases.withColumns(
        {
            "first": F.substring_index("opinion_word", " ", 1),
            "size": F.size(F.split("opinion_word", " ")),
        }
    )
    if phrases.count() <= MAX_BROADCAST_PHRASES:
        candidates = tokens.join(F.broadcast(phrase_lookup), "first")
    else:
        candidates = join_lookup(
            tokens.select("clause_id", "at", "first"), phrase_lookup, ["first"]
        ).join(tokenized, "clause_id")
    offset, size = F.col("at"), F.col("size")
    matches = candidates.filter(
        F.array_join(F.slice(words, offset + 1, size), " ") == F.col("opinion_word")
    )
    before = F.slice(words, 1, offset)
    after = F.slice(words, offset + size + 1, F.size(words))
    return matches.withColumns(
        {"before": F.array_join(before, " "), "after": F.array_join(after, " ")}
    )


def extract_opinion_triples(
    reviews: DataFrame, annotated: DataFrame, *columns: str
) -> DataFrame:
    """Extract (aspect phrase, opinion phrase, polarity) triples from each review, keeping the given `columns`.

    A known opinion phrase is paired with an aspect in the same clause. In priority order, that is the following
    noun phrase ("a thin plot", "loved the music"), the subjects it describes ("plot and music are thin but fun"),
    or the preceding noun phrase ("found the plot thin"). Only subjects may have an out-of-vocabulary head noun.
    The opinion phrase excludes degree modifiers and negation; negation flips `polarity` and `strength`.
    """
    clauses = materialize(
        _explode_clauses(reviews, *columns).withColumn(
            "clause_id", F.monotonically_increasing_id()
        )
    )
    phrases, aspect_heads = _vocabulary(clauses, annotated)

    before, after = F.col("before"), F.col("after")
    before_copula = F.substring_index(before, "=", 1)
    predicate = F.substring_index(before, "=", -1)
    is_predicative = before.contains("=") & predicate.rlike(
        r"(?:^| and| but| yet| n?or)(?: ¬)?(?: an?)?$"
    )
    objects = F.regexp_extract(
        after, rf"^(?:{DETERMINER} )?({NOUN_PHRASE}(?: and the {NOUN_PHRASE})*+)", 1
    )
    matches = _match_opinion_phrases(clauses, phrases).withColumns(
        {"is_said": is_predicative, "objects": objects}
    )
    following = F.nullif(F.col("objects"), F.lit(""))
    preceding = F.when(
        F.col("is_said") | ~before.contains("="), trailing_noun_phrases(before_copula)
    )
    negation_scope = F.element_at(F.split(before, r"\b(?:but|yet)\b"), -1)
    pairs = matches.select(
        *columns,
        F.explode(split_noun_phrases(F.coalesce(following, preceding))).alias(
            "aspect_phrase"
        ),
        F.col("opinion_word").alias("opinion_phrase"),
        (following.isNull() & F.col("is_said")).alias("is_subject"),
        _negation_sign(F.when(before.contains("¬"), negation_scope)).alias("sign"),
        "direction",
        "strength",
    )
    with_head = pairs.select("*", _head_word("aspect_phrase"))
    candidates = join_lookup(
        with_head, aspect_heads.selectExpr("head", "true AS known"), ["head"], "left"
    )
    polarity = "CASE sign * direction WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS polarity"
    triples = candidates.filter("is_subject OR known")
    return triples.selectExpr(
        *columns,
        "aspect_phrase",
        "opinion_phrase",
        polarity,
        "sign * strength AS strength",
    )


def evaluate_extraction(train_set: DataFrame, test_set: DataFrame) -> DataFrame:
    """Compute exact-match precision and recall of triples, per polarity, on held-out annotated sentences."""
    labelled = test_set.filter("labels IS NOT NULL AND sentence IS NOT NULL")
    review_exprs = [
        "sentence AS review_text",
        "'' AS review_summary",
        "double(NULL) AS rating",
    ]
    triples = extract_opinion_triples(
        labelled.selectExpr("sentence", *review_exprs).distinct(), train_set, "sentence"
    )
    predicted = triples.drop("strength").distinct()
    expected = (
        explode_complete_labels(labelled, "sentence")
        .toDF(*predicted.columns)
        .distinct()
    )
    joined = predicted.withColumn("found", F.lit(True)).join(
        expected.withColumn("wanted", F.lit(True)), predicted.columns, "full"
    )
    counts = joined.groupBy("polarity").agg(
        F.count("wanted").alias("n_labelled"),
        F.count("found").alias("n_extracted"),
        F.count_if(F.col("found") & F.col("wanted")).alias("n_correct"),
    )
    denominators = {"precision": "n_extracted", "recall": "n_labelled"}
    return counts.withColumns(
        {
            metric: F.try_divide("n_correct", column)
            for metric, column in denominators.items()
        }
    )


def cluster_by_similarity(similarity: np.ndarray) -> list[list[int]]:
    """Run average-linkage clustering, choosing the number of clusters automatically.

    Clusters are merged while their mean similarity is positive and exceeds a quarter of the median
    nearest-neighbour similarity.
    """
    clusters = {item: [item] for item in range(len(similarity))}
    linkage = similarity.astype(float)
    np.fill_diagonal(linkage, -np.inf)
    threshold = max(np.median(linkage.max(axis=1)) / 4, 0) if clusters else 0
    while len(clusters) > 1 and linkage.max() > threshold:
        target, source = sorted(np.unravel_index(linkage.argmax(), linkage.shape))
        sizes = [len(clusters[target]), len(clusters[source])]
        linkage[target] = linkage[:, target] = np.average(
            linkage[[target, source]], axis=0, weights=sizes
        )
        linkage[source] = linkage[:, source] = -np.inf
        clusters[target] += clusters.pop(source)
    return list(clusters.values())


def _residual_correlations(residuals: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Compute pairwise correlations of sentiment residuals across films for a small set of terms."""
    vocabulary = create_metadata_df(
        residuals.sparkSession, enumerate(terms), record(slot=INT, term=TEXT)
    )
    residual_map = F.map_from_entries(
        F.collect_list(F.struct("slot", "surprise"))
    ).alias("by_slot")
    films = (
        residuals.join(F.broadcast(vocabulary), "term")
        .groupBy("imdb_id")
        .agg(residual_map)
    )
    term_indices = F.sequence(F.lit(0), F.lit(len(terms) - 1))
    profile = F.transform(
        term_indices, lambda index: F.coalesce(F.col("by_slot")[index], F.lit(0.0))
    )
    profiles = materialize(films.select(profile.alias("profile")))
    if profiles.count() < 2:
        return np.zeros((len(terms), len(terms)))
    matrix = Correlation.corr(
        profiles.select(array_to_vector("profile").alias("profile")), "profile"
    ).first()[0]
    return np.nan_to_num(matrix.toArray())


def _term_residuals(documents: DataFrame) -> DataFrame:
    """Return, per film and term, the opinion count `n` and the smoothed residual from the film's mean sentiment."""
    reviews = (
        entries(documents, "imdb_id").drop("pos", "helpful", "not_helpful").distinct()
    )
    parsed_reviews = reviews.withColumn("rating", plain_decimal(F.col("rating")))
    opinions = materialize(
        extract_explicit_opinions(_explode_clauses(parsed_reviews, "imdb_id"))
    )
    grouped = _with_signed_strength(opinions, opinion_lexicon(opinions)).groupBy(
        "imdb_id", F.col("aspect_phrase").alias("term")
    )
    term_stats = grouped.agg(F.count("*").alias("n"), F.sum("strength").alias("total"))
    film_means = term_stats.groupBy("imdb_id").agg(
        (F.sum("total") / F.sum("n")).alias("overall")
    )
    residual = f"(total - n * overall) / (n + {PRIOR_COUNT}) AS surprise"
    return materialize(
        join_lookup(term_stats, film_means, ["imdb_id"]).selectExpr(
            "imdb_id", "term", "n", residual
        )
    )


def discover_aspects(documents: DataFrame, n_anchors: int = 200) -> DataFrame:
    """Cluster all opinion targets in the reviews into aspects, each named after its most frequent term.

    Terms for the same aspect have correlated sentiment residuals: when a film's music gets above-average
    praise, so does its soundtrack. The `n_anchors` most frequent terms are clustered on this correlation.
    Every other term, however rare, is assigned to the aspect with the highest agreement across films that
    mention both, or becomes its own aspect if none reaches `MIN_AGREEMENT`. `cohesion` is the cosine
    similarity between a term and the other anchors of its aspect across those films.
    """
    residuals = _term_residuals(documents)
    term_counts = residuals.groupBy("term").agg(
        F.sum("n").alias("n_mentions"), F.count("*").alias("n_movies")
    )
    anchor_terms = [
        row.term
        for row in term_counts.orderBy(F.desc("n_mentions"), "term")
        .limit(n_anchors)
        .collect()
    ]
    clusters = cluster_by_similarity(_residual_correlations(residuals, anchor_terms))
    assignments = [
        (anchor_terms[index], anchor_terms[min(cluster)])
        for cluster in clusters
        for index in cluster
    ]
    anchors = F.broadcast(
        create_metadata_df(
            documents.sparkSession, assignments, record(term=TEXT, anchored=TEXT)
        )
    )

    with_anchors = residuals.join(anchors, "term", "left")
    aspect_groups = with_anchors.dropna(subset="anchored").groupBy(
        "imdb_id", F.col("anchored").alias("aspect")
    )
    term_aspect_pairs = join_lookup(
        with_anchors, aspect_groups.agg(F.sum("surprise").alias("side")), ["imdb_id"]
    )
    leave_one_out_sum = F.expr("side - IF(anchored IS NULL, 0, surprise)")
    candidates = term_aspect_pairs.filter(
        "anchored IS NULL OR anchored = aspect"
    ).withColumn("others", leave_one_out_sum)
    scores = candidates.groupBy("term", "aspect").agg(
        F.expr(
            "try_divide(sum(surprise * others), sqrt(sum(pow(surprise * others, 2)))) AS agreement"
        ),
        F.expr(
            "try_divide(sum(surprise * others), sqrt(sum(surprise * surprise) * sum(others * others))) AS cohesion"
        ),
        F.expr("bool_or(anchored IS NOT NULL) AS is_anchor"),
    )
    eligible = scores.filter(F.col("is_anchor") | (F.col("agreement") >= MIN_AGREEMENT))
    best_matches = eligible.groupBy("term").agg(
        F.max(F.struct("agreement", "aspect", "cohesion")).alias("best")
    )
    aspect = F.coalesce("best.aspect", "term").alias("aspect")
    return term_counts.join(best_matches, "term", "left").select(
        aspect, "term", "n_mentions", "n_movies", "best.cohesion"
    )
