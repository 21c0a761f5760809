"""Evaluate models on held-out data or against reference implementations."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    rows,
    run_as_stream,
)
from wordwash import Tagger, lemmatize_in_context
from wordwash.functions.grammar import CONTENT_TAGS
from wordwash.models import vectors
from wordwash.models.sentiment import LABELS, SentimentModel
from wordwash.models.subjects import SubjectModel
from wordwash.models.tagger import predict_tags
from wordwash.plans import learning, sql, streams
from wordwash.plans.inputs import load_posts_with_words
from wordwash.sources.tables import SCHEMAS, read_table

WORD_LIST_SCHEMA = "words array<string>"


def read_report(output_dir) -> list[dict]:
    part_files = (output_dir / "report").glob("*.json")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def test_tagger_error_rate_is_under_half_of_lexicon_baseline(spark, medium, tmp_path):
    predictions = rows(learning.train_pos_tagger(spark, medium.path, str(tmp_path)))
    is_correct = [tag == predicted for *_, tag, predicted in predictions if tag]
    (metrics,) = read_report(tmp_path)
    assert metrics["accuracy"] == pytest.approx(sum(is_correct) / len(is_correct))
    assert 1 - metrics["accuracy"] < 0.5 * (1 - metrics["baseline_accuracy"])


def test_every_held_out_word_gets_a_known_tag(spark, odd):
    predictions_df = learning.train_pos_tagger(spark, odd.path)
    held_out_sql = """
        SELECT sentence_id, position, token.word, token.tag
        FROM (SELECT sentence_id, unnest(tokens) AS token,
                     generate_subscripts(tokens, 1) AS position
              FROM tagged_sentences WHERE sentence_id % 5 = 0)
        WHERE token.word IS NOT NULL"""
    assert_rows_equal(predictions_df.drop("predicted_tag"), odd.sql(held_out_sql))
    assert {row[-1] for row in rows(predictions_df)} <= {
        "DT",
        "PRP",
        "NNS",
        "VBZ",
        "NN",
        "VB",
        "JJ",
    }


def test_reloaded_tagger_uses_context_only_within_each_text(spark, tmp_path):
    examples = [
        [("the", "DT"), ("leaves", "NNS")],
        [("she", "PRP"), ("leaves", "VBZ")],
    ] * 10
    sentences_df = create_df(
        spark, list(enumerate(examples)), SCHEMAS["tagged_sentences"]
    )
    Tagger.train(sentences_df, f"{tmp_path}/tagger")
    tagger = Tagger.load(spark, f"{tmp_path}/tagger")

    def tag_texts(*texts):
        df = create_df(spark, [(words,) for words in texts], WORD_LIST_SCHEMA).coalesce(
            1
        )
        return [tags for _, tags in rows(tagger.tag(df))]

    assert tag_texts(["She", "leaves!"], None, [], ["the", "leaves"]) == [
        ("PRP", "VBZ"),
        None,
        (),
        ("DT", "NNS"),
    ]
    assert tag_texts(["she"], ["leaves"])[1] == tag_texts(["the"], ["leaves"])[1]
    assert tag_texts(None, []) == [None, ()]


def test_reloaded_tagger_preserves_large_tag_set_and_bucket_count(spark, tmp_path):
    examples = [[(f"{n:04}", f"T{n}")] for n in range(5_000)]
    sentences_df = create_df(
        spark, list(enumerate(examples)), SCHEMAS["tagged_sentences"]
    )
    Tagger.train(sentences_df, f"{tmp_path}/tagger", bucket_bits=24)
    predictions = rows(
        predict_tags(Tagger.load(spark, f"{tmp_path}/tagger"), sentences_df)
    )
    assert len(predictions) == 5_000 and all(
        tag == predicted for *_, tag, predicted in predictions
    )


def test_streaming_tagger_join_fallback_matches_broadcast(
    spark, small, tmp_path, monkeypatch
):
    sentences_df, posts_df, inflections_df = (
        read_table(spark, small.path, name)
        for name in ("tagged_sentences", "posts", "inflections")
    )
    rare_tag_rows = [
        (-n, [("the", f"X{n}"), (f"stray{n}", f"X{n}")]) for n in range(1, 100)
    ]
    sentences_df = sentences_df.union(
        create_df(spark, rare_tag_rows, SCHEMAS["tagged_sentences"])
    )
    posts_df = posts_df.select("post_id", F.col("text").alias("body"))
    broadcast_tagger = Tagger.train(sentences_df, f"{tmp_path}/tagger")
    expected_df = lemmatize_in_context(
        posts_df, broadcast_tagger, inflections_df, "body"
    )
    assert get_physical_plan(expected_df).count("ArrowEvalPython") == 1

    monkeypatch.setattr("wordwash.models.tagger.MAX_BROADCAST_BYTES", 0)
    join_tagger = Tagger.load(spark, f"{tmp_path}/tagger")
    actual = run_as_stream(
        posts_df,
        lambda df: lemmatize_in_context(df, join_tagger, inflections_df, "body"),
        tmp_path,
    )
    assert_rows_equal(actual, rows(expected_df))


@pytest.mark.parametrize("on_stream", [False, True], ids=["table", "stream"])
def test_tagger_disambiguates_known_words_by_context(spark, large, on_stream):
    tag_counts = defaultdict(Counter)
    tokens_df = read_table(spark, large.path, "tagged_sentences").select(
        F.inline("tokens")
    )
    for word, tag in rows(tokens_df):
        tag_counts[word].update([tag] if tag else [])
    if on_stream:
        tagged_df = streams.stream_lemmatize_in_context(spark, large.path)
    else:
        posts_df = read_table(spark, large.path, "posts")
        tagged_df = learning.lemmatize_in_context(spark, large.path).join(
            posts_df, "post_id"
        )
    is_correct = defaultdict(list)
    for text, tags in rows(tagged_df.select("text", "tags").dropna()):
        for prev_word, word, tag in zip(["", *text.split()], text.split(), tags):
            if tag_counts[word].total() >= 5:
                is_correct["any"].append(tag in tag_counts[word])
            if (
                prev_word in ("the", "to")
                and min(tag_counts[word]["NN"], tag_counts[word]["VB"]) >= 5
            ):
                is_correct[prev_word].append(
                    tag == {"the": "NN", "to": "VB"}[prev_word]
                )
    assert len(is_correct) == 3 and all(
        np.mean(cases) >= 0.9 for cases in is_correct.values()
    )


def test_lemmatization_uses_pos_tags(spark, odd):
    lemmas = {
        ("leaves", "n"): "leaf",
        ("leaves", "v"): "leave",
        ("trains", "n"): "train",
    }
    lemmas["walked", "v"] = "walk"
    content_tags = {tag for tags in CONTENT_TAGS.values() for tag in tags}
    texts = dict(rows(odd.sql("SELECT post_id, text FROM posts")))
    actual = rows(learning.lemmatize_in_context(spark, odd.path))
    assert sorted(row[0] for row in actual) == sorted(texts)
    for post_id, tags, content_text, lemm_text in actual:
        if texts[post_id] is None:
            assert tags is content_text is lemm_text is None
            continue
        tagged = list(zip(texts[post_id].split(), tags, strict=True))
        assert content_text == " ".join(
            ["", *(word for word, tag in tagged if tag in content_tags), ""]
        )
        lemma_keys = ((word, "v" if tag[0] == "V" else "n") for word, tag in tagged)
        assert lemm_text == " ".join(lemmas.get(key, key[0]) for key in lemma_keys)


def test_sentiment_beats_majority_baseline_on_held_out_posts(spark, medium, tmp_path):
    predictions = rows(learning.train_sentiment(spark, medium.path, str(tmp_path)))
    ((majority_label, _),) = Counter(
        row[2] for row in predictions if row[1] == "train"
    ).most_common(1)
    confusion = Counter(row[2:4] for row in predictions if row[1] == "test")
    correct = sum(
        count for (label, predicted), count in confusion.items() if label == predicted
    )
    baseline = sum(
        count for (label, _), count in confusion.items() if label == majority_label
    )
    assert correct - baseline >= 0.15 * confusion.total()
    assert {
        (r["sentiment"], r["predicted"]): r["count"] for r in read_report(tmp_path)
    } == confusion


def test_sentiment_matches_naive_bayes_fit_on_training_split(spark, odd):
    words = odd.cleaned_words()
    labels = {
        post_id: label
        for post_id, label in rows(odd.sql("FROM post_labels"))
        if label in LABELS
    }
    train_ids = [post_id for post_id in words if post_id in labels and post_id % 5]
    counts = {label: Counter() for label in LABELS}
    for post_id in train_ids:
        counts[labels[post_id]].update(words[post_id])
    vocab = {word for post_id in train_ids for word in words[post_id]}

    def log_joint(post_id, label):
        smoothed_total = counts[label].total() + len(vocab)
        log_likelihoods = (
            math.log((counts[label][w] + 1) / smoothed_total)
            for w in words[post_id]
            if w in vocab
        )
        return math.log(sum(labels[train_id] == label for train_id in train_ids)) + sum(
            log_likelihoods
        )

    expected = []
    for post_id in words:
        scores = np.array([log_joint(post_id, label) for label in LABELS])
        split = (
            "unlabelled"
            if post_id not in labels
            else "train" if post_id % 5 else "test"
        )
        confidence = float(1 / np.exp(scores - scores.max()).sum())
        expected.append(
            (post_id, split, labels.get(post_id), LABELS[scores.argmax()], confidence)
        )
    assert_rows_equal(learning.train_sentiment(spark, odd.path), expected)


def test_sentiment_model_predicts_with_empty_training_set(spark):
    model = SentimentModel.fit(
        create_df(spark, [], f"{WORD_LIST_SCHEMA}, sentiment string")
    )
    predictions_df = model.predict(create_df(spark, [(["unseen"],)], WORD_LIST_SCHEMA))
    assert_rows_equal(predictions_df.drop("words"), [("negative", 1 / 3)])


def mutual_information(words: dict[int, list[str]], subjects: dict[int, int]) -> float:
    def entropy(values):
        probabilities = np.array(list(Counter(values).values())) / len(values)
        return -(probabilities * np.log(probabilities)).sum()

    pairs = [(word, subjects[post_id]) for post_id in words for word in words[post_id]]
    return (
        entropy([word for word, _ in pairs])
        + entropy([s for _, s in pairs])
        - entropy(pairs)
    )


@pytest.mark.parametrize(("name", "least_gain"), [("medium", 0.3), ("odd", 0)])
def test_subject_model_improves_mutual_information_and_reloads(
    spark, request, tmp_path, name, least_gain
):
    tables = request.getfixturevalue(name)
    cleaned = tables.cleaned_words()
    doc_freq = Counter(word for words in cleaned.values() for word in set(words))
    corpus = {
        post_id: [word for word in words if doc_freq[word] >= 5]
        for post_id, words in cleaned.items()
    }
    corpus = {post_id: words for post_id, words in sorted(corpus.items()) if words}

    actual = rows(learning.topic_model(spark, tables.path, str(tmp_path)))
    subjects = {post_id: subject for post_id, _, subject, _ in actual}
    assert {post_id: size for post_id, size, *_ in actual} == {
        post_id: len(corpus[post_id]) for post_id in corpus
    }
    assert set(subjects.values()) <= set(range(12))
    for subject, top_words in {row[2:] for row in actual}:
        counts = Counter(
            word
            for post_id in corpus
            if subjects[post_id] == subject
            for word in corpus[post_id]
        )
        assert (
            top_words.split()
            == sorted(counts, key=lambda word: (-counts[word], word))[:10]
        )
    round_robin = {post_id: i % 12 for i, post_id in enumerate(corpus)}
    assert (
        mutual_information(corpus, subjects)
        >= mutual_information(corpus, round_robin) + least_gain
    )

    reassigned_df = SubjectModel.load(spark, str(tmp_path)).assign(
        load_posts_with_words(spark, tables.path)
    )
    assert dict(rows(reassigned_df.select("post_id", "subject"))) == subjects


@pytest.mark.parametrize(("name", "least_gain"), [("large", 1.15), ("odd", 0)])
def test_author_clusters(spark, request, name, least_gain):
    tables = request.getfixturevalue(name)
    counts = defaultdict(Counter)
    author_words_sql = (
        f"SELECT author_id, words FROM {sql.CLEANED_POSTS} WHERE author_id IS NOT NULL"
    )
    for author, words in rows(tables.sql(author_words_sql)):
        counts[author].update(words)
    author_freq = Counter(
        word for word_counts in counts.values() for word in word_counts
    )
    authors = sorted(author for author in counts if counts[author].total() >= 20)
    unit_vectors = []
    for author in authors:
        tfidf = {
            w: n * math.log(len(counts) / author_freq[w])
            for w, n in counts[author].items()
        }
        norm = math.hypot(*tfidf.values()) or 1
        unit_vectors.append({word: score / norm for word, score in tfidf.items()})

    def compute_similarities(clusters):
        sums = defaultdict(Counter)
        for vector, cluster_id in zip(unit_vectors, clusters):
            sums[cluster_id].update(vector)
        norms = {
            cluster_id: math.hypot(*total.values()) or 1
            for cluster_id, total in sums.items()
        }
        dot_products = (
            sum(v[word] * sums[c][word] for word in v)
            for v, c in zip(unit_vectors, clusters)
        )
        return np.array(list(dot_products)) / [
            norms[cluster_id] for cluster_id in clusters
        ]

    actual = sorted(rows(learning.author_clusters(spark, tables.path)))
    assert [row[:2] for row in actual] == [
        (author, counts[author].total()) for author in authors
    ]
    clusters = np.array([row[2] for row in actual])
    assert len(authors) < 10 or set(clusters) == set(range(10))
    assert [row[3] for row in actual] == pytest.approx(compute_similarities(clusters))
    baseline = compute_similarities(np.arange(len(authors)) % 10)
    assert compute_similarities(clusters).mean() >= least_gain * baseline.mean()


def test_words_with_similar_contexts_are_nearest_neighbours(spark):
    rng = random.Random(3)
    word_groups = {group: [f"{group}{n}" for n in range(6)] for group in "abcdef"}
    patterns = (rng.choice(["abc", "def"]) for _ in range(3000))
    word_lists = [
        [rng.choice(word_groups[group]) for group in pattern] for pattern in patterns
    ]
    posts_df = create_df(
        spark,
        [(words,) for words in [*word_lists, None, [], ["alone"]]],
        WORD_LIST_SCHEMA,
    )
    actual = rows(vectors.find_nearest_neighbours(vectors.train_word_vectors(posts_df)))
    assert len(actual) == 36 * 5
    assert all(
        word[0] == neighbour[0] and word != neighbour
        for word, _, neighbour, _ in actual
    )


def test_nearest_neighbours_cover_rare_words_with_high_recall(spark, monkeypatch):
    monkeypatch.setattr(vectors, "WORDS_PER_TILE", 500)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(4_000, 12))
    points[:1_500] += 6
    points[-1] = points[-2] + 0.01
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    values = [
        (str(n), 5 + 10**12 // (n + 1) ** 4, point.tolist())
        for n, point in enumerate(points)
    ]
    vectors_df = create_df(
        spark, values, "word string, count bigint, vector array<float>"
    )
    actual = rows(
        vectors.find_nearest_neighbours(vectors_df, limit=3).drop("similarity")
    )
    assert len(actual) == 12_000 and {("3998", 1, "3999"), ("3999", 1, "3998")} <= set(
        actual
    )

    cosines = points @ points.T
    np.fill_diagonal(cosines, -1)
    nearest = np.argsort(-cosines, axis=1)[:, :3]
    assert (
        np.mean([int(neighbour) in nearest[int(word)] for word, _, neighbour in actual])
        >= 0.97
    )


def test_subject_model_converges_and_preserves_bucket_count(spark, tmp_path, caplog):
    rng = random.Random(9)
    post_rows = [(rng.choices("abcde" if n % 2 else "vwxyz", k=6),) for n in range(200)]
    posts_df = create_df(spark, post_rows, WORD_LIST_SCHEMA)
    SubjectModel.fit(posts_df, subjects=2, buckets=999, tolerance=1e-4).save(
        str(tmp_path)
    )
    model = SubjectModel.load(spark, str(tmp_path))
    assert model.counts.shape == (2, 999) and "not converged" not in caplog.text
    assignments = {
        (words[0] < "f", subject) for words, subject in rows(model.assign(posts_df))
    }
    assert assignments in ({(True, 0), (False, 1)}, {(True, 1), (False, 0)})


def test_word_neighbours_handles_edge_cases(spark, odd):
    result_df = learning.word_neighbours(spark, odd.path)
    assert rows(result_df.groupBy("word").count().select("count").distinct()) == [(5,)]
    assert result_df.filter(~F.col("similarity").between(-1.001, 1.001)).isEmpty()
