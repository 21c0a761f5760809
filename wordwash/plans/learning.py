"""Jobs that train, save and apply machine learning models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.models import clusters, sentiment, tagger, vectors
from wordwash.models.subjects import SubjectModel, describe_subjects
from wordwash.operators.execution import materialize, temporary_tables
from wordwash.plans.inputs import load_posts_with_words, load_word_occurrences
from wordwash.session import new_shared_path
from wordwash.sources.tables import read_table, read_texts

_log = logging.getLogger(__name__)


def train_pos_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a part-of-speech tagger on 80% of the sentences and tag the rest for evaluation.

    Saves the ``tagger`` and a ``report`` comparing its accuracy with a lexicon baseline.
    """
    base_dir = output_dir or new_shared_path(spark, "tagger")
    sentences = read_texts(spark, data_dir, "tagged_sentences")
    is_held_out = F.col("sentence_id") % 5 == 0
    training = sentences.filter(~is_held_out)
    model = tagger.Tagger.train(training, f"{base_dir}/tagger")
    predictions = materialize(tagger.predict_tags(model, sentences.filter(is_held_out)))
    _write_report(tagger.accuracy_report(predictions, training), base_dir)
    return predictions


def lemmatize_in_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tagger, then lemmatize each post's content words by their part-of-speech tags."""
    base_dir = output_dir or new_shared_path(spark, "tagger")
    model = tagger.Tagger.train(
        read_texts(spark, data_dir, "tagged_sentences"), f"{base_dir}/tagger"
    )
    posts = read_texts(spark, data_dir, "posts").select("post_id", "text")
    inflections = read_table(spark, data_dir, "inflections")
    return tagger.lemmatize_in_context(posts, model, inflections).drop("text")


def train_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on 80% of the labelled posts and score the whole archive.

    Saves the ``model`` and a ``report`` with the confusion matrix for the held-out 20%.
    """
    base_dir = output_dir or new_shared_path(spark, "sentiment")
    labels = read_table(spark, data_dir, "post_labels")
    with temporary_tables(spark) as materializer:
        posts = materializer(_load_nonempty_posts(spark, data_dir))
        training = sentiment.training_posts(posts, labels)
        sentiment.SentimentModel.fit(training, materializer).save(f"{base_dir}/model")
        predictions = sentiment.SentimentModel.load(spark, f"{base_dir}/model").predict(
            posts
        )
        scored = materialize(
            sentiment.with_train_test_split(predictions, labels).select(
                "post_id", "role", "sentiment", "predicted", "confidence"
            )
        )
    _write_report(sentiment.confusion_counts(scored), base_dir)
    return scored


def topic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a topic model with 12 subjects, and assign each post its dominant subject."""
    with temporary_tables(spark) as materializer:
        posts = materializer(_load_nonempty_posts(spark, data_dir))
        model = SubjectModel.fit(posts, keep=materializer)
        model.save(output_dir or new_shared_path(spark, "subjects"))
        return describe_subjects(model.assign(posts))


def author_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the authors into ten clusters by the words they use."""
    return clusters.author_clusters(load_word_occurrences(spark, data_dir))


def word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's five nearest neighbours by embedding, to find synonyms and slang."""
    with temporary_tables(spark) as materializer:
        embeddings = vectors.train_word_vectors(
            load_posts_with_words(spark, data_dir), keep=materializer
        )
        return vectors.find_nearest_neighbours(embeddings)


def _load_nonempty_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = load_posts_with_words(spark, data_dir).select("post_id", "words")
    return posts.filter(F.array_size("words") > 0)


def _write_report(metrics: DataFrame, base_dir: str) -> None:
    path = f"{base_dir}/report"
    metrics.write.json(path)
    _log.info("held-out results are in %s", path)
