"""Jobs that fit, apply and inspect the text features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import BIGRAM_DIMENSIONS, FEATURES, LABEL, TEXT, WORD_DIMENSIONS
from tonewire.execution import ensure_parallelism
from tonewire.functions.text import is_bigram
from tonewire.learning import embedding, features
from tonewire.learning.classifiers import Models
from tonewire.learning.store import ModelStore, ModelTables
from tonewire.operators import monitoring, prepare
from tonewire.operators.neighbours import find_nearest_terms
from tonewire.plans import inputs, sql
from tonewire.sources.storage import create_scratch_folder
from tonewire.sources.tables import Tables

_EMBEDDING_COLUMNS = (
    *[f"w{axis}" for axis in range(WORD_DIMENSIONS)],
    *[f"b{axis}" for axis in range(BIGRAM_DIMENSIONS)],
)


def _expand_vector_columns(vectors: DataFrame, name: str, dimensions: int) -> DataFrame:
    components = [F.get("vector", axis).alias(f"v{axis}") for axis in range(dimensions)]
    return vectors.select(F.col("term").alias(name), "occurrences", *components)


def word_embedding(spark: SparkSession, table_dir: str) -> DataFrame:
    """Learn a three-dimensional vector for every word in the training messages."""
    tables = Tables(spark, table_dir)
    vectors = embedding.learn_word_vectors(
        inputs.train_messages(tables), tables.stop_words()
    )
    return _expand_vector_columns(vectors, "word", WORD_DIMENSIONS)


def bigram_embedding(spark: SparkSession, table_dir: str) -> DataFrame:
    """Learn a six-dimensional vector for every bigram in the training messages."""
    vectors = embedding.learn_bigram_vectors(
        inputs.train_messages(Tables(spark, table_dir))
    )
    return _expand_vector_columns(vectors, "bigram", BIGRAM_DIMENSIONS)


def fit_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and save the nine shared features, and return their values for the training rows."""
    tables = Tables(spark, table_dir)
    raw_df = tables.read_spread("train_messages").withColumn(
        TEXT, F.col("sentiment_text")
    )
    train_df = prepare.filter_valid_labels(
        prepare.normalize_input(raw_df, TEXT, "sentiment")
    )
    feature_model, examples = features.fit_features(
        train_df, tables.stop_words(), "item_id", "sentiment_text", LABEL
    )
    ModelStore(spark, create_scratch_folder(spark, "models")).save(
        Models(feature_model, {})
    )
    return examples


def embed_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each message's mean word vector and mean bigram vector from the saved vectors."""
    tables = Tables(spark, table_dir)
    embedded = ModelTables(tables).embedding().transform(inputs.feed(tables))
    return embedded.select("message_id", *FEATURES).toDF(
        "message_id", *_EMBEDDING_COLUMNS
    )


EMBED_MESSAGES_SQL = f"""
SELECT message_id, {sql.list_to_columns("e", _EMBEDDING_COLUMNS)}
FROM {sql.with_embeddings("feed_messages")}"""


def minmax_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Min-max scale the feed's embeddings using ranges fitted on the training messages."""
    tables = Tables(spark, table_dir)
    embedding_model = ModelTables(tables).embedding()
    ranges = features.Ranges.fit(
        embedding_model.transform(ensure_parallelism(inputs.train_messages(tables)))
    )
    return ranges.transform(embedding_model.transform(inputs.feed(tables))).select(
        "message_id", *FEATURES
    )


MINMAX_SCALE_SQL = f"""
WITH ranges AS (
    SELECT i, min(x) AS low, max(x) AS high
    FROM (
        SELECT unnest(range(9)) AS i, unnest(e) AS x
        FROM {sql.with_embeddings("(SELECT sentiment_text AS sentences FROM train_messages)")})
    GROUP BY i),
scaled AS (
    SELECT message_id, list(if(high > low, (x - low) / (high - low), 0.5) ORDER BY i) AS f
    FROM (
        SELECT message_id, unnest(range(9)) AS i, unnest(e) AS x
        FROM {sql.with_embeddings("feed_messages")})
    LEFT JOIN ranges USING (i)
    GROUP BY message_id)
SELECT message_id, {sql.list_to_columns("f")} FROM scaled"""


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the label and the nine saved features for each hand-labelled message."""
    tables = Tables(spark, table_dir)
    features_df = (
        ModelTables(tables).features().transform(inputs.read_hand_labelled(tables))
    )
    return features_df.select("row_id", LABEL, *FEATURES)


ASSEMBLE_FEATURES_SQL = f"""
SELECT row_id, label, {sql.list_to_columns("f")} FROM {sql.with_features(sql.HAND_LABELLED)}"""


def vocabulary_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the out-of-vocabulary terms in each day's feed, to indicate when to retrain."""
    tables = Tables(spark, table_dir)
    embedding_model = ModelTables(tables).embedding()
    return inputs.cast_day_to_string(
        embedding_model.coverage(inputs.feed(tables), "day")
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH terms AS (
    SELECT message_id, block, term, term IN (SELECT term FROM saved_vectors) AS known
    FROM {sql.message_terms("feed_messages")})
SELECT day, block, count(term) AS terms, count(term) FILTER (NOT known) AS unknown_terms,
    count(DISTINCT term) FILTER (NOT known) AS distinct_unknown,
    count(DISTINCT message_id) - count(DISTINCT message_id) FILTER (known) AS blind_messages
FROM (SELECT day, message_id, unnest(['word', 'bigram']) AS block FROM {sql.DATED_FEED})
LEFT JOIN terms USING (message_id, block)
GROUP BY day, block"""


def feature_range_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize the feed's features per day and count values outside the training range."""
    tables = Tables(spark, table_dir)
    features_df = ModelTables(tables).features().transform(inputs.feed(tables))
    return inputs.cast_day_to_string(
        monitoring.compute_feature_drift(features_df, "day")
    )


FEATURE_RANGE_DRIFT_SQL = f"""
SELECT day, feature, count(*) AS messages, count(*) FILTER (x < 0) AS below,
    count(*) FILTER (x > 1) AS above, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM (
    SELECT day, unnest(range(9))::INTEGER AS feature, unnest(f) AS x
    FROM {sql.with_features(sql.DATED_FEED)})
GROUP BY day, feature"""


def approx_feature_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate the quantiles that split each training feature into 32 equal-frequency bins."""
    tables = Tables(spark, table_dir)
    features_df = (
        ModelTables(tables)
        .features()
        .transform(inputs.read_valid_train_messages(tables))
    )
    return monitoring.compute_feature_quantiles(features_df)


def similar_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find each saved word's five nearest words by cosine similarity, to inspect the embedding."""
    words = (
        Tables(spark, table_dir).read_spread("saved_vectors").filter(~is_bigram("term"))
    )
    return find_nearest_terms(words, WORD_DIMENSIONS).withColumnRenamed("term", "word")


SIMILAR_WORDS_SQL = """
WITH words AS (SELECT * FROM saved_vectors WHERE NOT contains(term, ' ')),
nearest AS (
    SELECT a.term AS word,
        min({'against': -list_cosine_similarity(a.vector, b.vector), 'term': b.term}, 5) AS best
    FROM words a JOIN words b ON a.term <> b.term
    GROUP BY a.term)
SELECT word, rank::INTEGER AS rank, best[rank].term AS neighbour, -best[rank].against AS cosine
FROM (SELECT *, unnest(generate_series(1, len(best))) AS rank FROM nearest)"""
