"""Topic modeling for operator comments.

Comments are only a sentence or two long, too short for mixture models such as LDA to separate topics. Initial
assignments come from spectral clustering of a fixed-size co-occurrence matrix of hashed terms. The model itself
is a DataFrame holding each term's distribution over those initial clusters.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from skyledger.operators.joins import lookup_join
from skyledger.operators.ordering import first_per_key
from skyledger.reports.events import filter_comment_rows, extract_comments
from skyledger.runtime import materialize, get_parallelism

SKETCH_BUCKETS = 2048
# Fraction of the typical bucket weight added to every bucket, so that a rare phrase does not form its own topic.
REGULARIZATION = 0.05
LABEL_TERMS = 4
WORDLESS_TOPIC, WORDLESS_LABEL = -1, "(no words)"


def with_terms(df: DataFrame) -> DataFrame:
    """Tokenize ``message`` into ``terms``: distinct lowercase words in any script, excluding stop words."""
    words = regexp_extract_all(lower("message"), lit(r"\p{L}{2,}"), 0)
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return df.withColumn(
        "terms", F.filter(array_distinct(words), lambda word: ~word.isin(stop_words))
    )


def _cluster_buckets(cooccurrence: np.ndarray, themes: int) -> np.ndarray:
    """Assign each bucket a topic using the Damle-Minden-Ying pivoting method, which needs no random initialization."""
    degree = cooccurrence.sum(axis=1)
    scale = 1 / np.sqrt(degree + REGULARIZATION * np.average(degree, weights=degree))
    embedding = np.linalg.eigh(cooccurrence * np.outer(scale, scale)).eigenvectors[
        :, -themes:
    ]
    residual, pivots = embedding.copy(), []
    for _ in range(embedding.shape[1]):
        pivots.append(np.linalg.norm(residual, axis=1).argmax())
        direction = residual[pivots[-1]] / np.linalg.norm(residual[pivots[-1]])
        residual -= np.outer(residual @ direction, direction)
    u, _, vh = np.linalg.svd(embedding[pivots].T)
    return np.abs(embedding @ u @ vh).argmax(axis=1)


def _argmax(scores: Column) -> Column:
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _with_initial_cluster(documents_df: DataFrame, themes: int) -> DataFrame:
    """Add the initial assignment ``guess``: the cluster that contains the most of the row's hashed terms."""
    buckets = transform(
        "terms", lambda term: pmod(F.hash(term), lit(SKETCH_BUCKETS)).cast("string")
    )
    hashed_df = documents_df.withColumn("buckets", buckets)
    vocabulary = sorted(
        bucket
        for (bucket,) in hashed_df.select(explode("buckets")).distinct().collect()
    )
    if not vocabulary:
        return documents_df.withColumn("guess", lit(0))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="buckets", outputCol="vector", binary=True
    )
    vectors_df = MLUtils.convertVectorColumnsFromML(
        vectorizer.transform(hashed_df).select("vector")
    )
    clusters = _cluster_buckets(
        RowMatrix(vectors_df, numCols=len(vocabulary)).computeGramianMatrix().toArray(),
        themes,
    )

    def count_matches(topic: int) -> Column:
        topic_buckets = [
            bucket for bucket, cluster in zip(vocabulary, clusters) if cluster == topic
        ]
        return size(F.filter("buckets", lambda bucket: bucket.isin(topic_buckets)))

    return hashed_df.withColumn(
        "hits", array(*map(count_matches, range(themes)))
    ).withColumn("guess", _argmax(col("hits")))


@dataclass(frozen=True)
class TopicModel:
    """A topic model. ``affinities`` holds each ``term``, its count (``uses``) and topic distribution (``shares``)."""

    affinities: DataFrame
    labels: list[str]

    @classmethod
    def fit(cls, documents_df: DataFrame, themes: int) -> "TopicModel":
        """Fit up to ``themes`` topics on the ``terms`` column, labeling each with its most representative terms."""
        occurrences_df = _with_initial_cluster(documents_df, themes).select(
            "guess", explode("terms").alias("term")
        )
        topic_shares = array(
            *(avg((col("guess") == topic).cast("int")) for topic in range(themes))
        )
        affinities_df = materialize(
            occurrences_df.groupBy("term").agg(
                count("*").alias("uses"), topic_shares.alias("shares")
            )
        )

        sort_order = [desc(col("uses") * array_max("shares") ** 2), col("term")]
        term_topics_df = affinities_df.withColumn("theme", _argmax(col("shares")))
        top_terms = (
            first_per_key(term_topics_df, ["theme"], sort_order, LABEL_TERMS)
            .orderBy(sort_order)
            .collect()
        )
        labels = [
            ", ".join(row.term for row in top_terms if row.theme == topic)
            for topic in range(themes)
        ]
        return cls(affinities_df, labels)

    def tag(self, documents_df: DataFrame) -> DataFrame:
        """Add the dominant topic's ``topic_id``, ``topic_label`` and ``topic_share`` (mean over the row's terms)."""
        keyed_df = documents_df.withColumn("_wording", xxhash64("terms"))
        terms_df = keyed_df.select(
            "_wording", explode("terms").alias("term")
        ).distinct()
        # Round away floating-point noise caused by nondeterministic summation order across tasks.
        mean_shares = array(
            *(
                F.round(avg(col("shares")[topic]), 9)
                for topic in range(len(self.labels))
            )
        )
        mixtures_df = (
            lookup_join(terms_df, self.affinities, ["term"], "inner")
            .groupBy("_wording")
            .agg(mean_shares.alias("_means"))
        )
        dominant_topic = _argmax(col("_means"))
        topic_columns = {
            "topic_id": coalesce(dominant_topic, lit(WORDLESS_TOPIC)),
            "topic_label": coalesce(
                get(lit(self.labels), dominant_topic), lit(WORDLESS_LABEL)
            ),
            "topic_share": coalesce(array_max("_means"), lit(1.0)),
        }
        return (
            lookup_join(keyed_df, mixtures_df, ["_wording"])
            .withColumns(topic_columns)
            .drop("_wording", "_means")
        )


def tag_comments(user_log: DataFrame, themes: int = 6) -> DataFrame:
    """Tag each comment with its dominant topic, or ``(no words)`` if no terms remain after stop word removal."""
    # Text processing is CPU-intensive for its input size, so repartition to match the cluster's parallelism.
    repartitioned_df = filter_comment_rows(user_log).repartition(
        get_parallelism(user_log.sparkSession)
    )
    documents_df = materialize(with_terms(extract_comments(repartitioned_df)))
    return TopicModel.fit(documents_df, themes).tag(documents_df).drop("terms")
