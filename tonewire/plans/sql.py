"""DuckDB SQL fragments used to build the jobs' ``_SQL`` queries."""

from collections.abc import Sequence

from tonewire.columns import FEATURES


def tokens(text: str) -> str:
    """Build an expression that splits ``text`` into lowercase tokens.

    Unicode lowercases the dotted capital I to i plus a combining dot. DuckDB omits the dot,
    so the character is replaced explicitly.
    """
    lowered = f"lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)))"
    return f"regexp_extract_all({lowered}, '[a-z0-9_]+(-[a-z0-9_]+)?', 0)"


def bigrams_expr(token_list: str) -> str:
    return f"[{token_list}[i] || ' ' || {token_list}[i + 1] FOR i IN range(1, len({token_list}))]"


def parse_number(value: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast = f"TRY_CAST(trim({value}) AS DOUBLE)"
    return f"if(regexp_full_match({value}, '{pattern}') AND isfinite({cast}), {cast}, NULL)"


def format_time(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def format_hour(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:00:00')"


def format_day(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d')"


def parse_timestamp(value: str) -> str:
    parsed = f"try_strptime({value}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN {format_time(parsed)} = {value} THEN {parsed} END)"


def percent(numerator: str, denominator: str) -> str:
    return f"100 * ({numerator})::DOUBLE / nullif({denominator}, 0)"


def f1(
    true_positives: str = "hits",
    support: str = "support",
    predicted_count: str = "predicted",
) -> str:
    return f"2 * nullif({true_positives}, 0)::DOUBLE / ({support} + {predicted_count})"


def list_to_columns(values: str, names: Sequence[str] = FEATURES) -> str:
    return ", ".join(
        f"{values}[{index}] AS {name}" for index, name in enumerate(names, start=1)
    )


def message_words(source: str, text: str = "sentences") -> str:
    """Explode each row of ``source`` into one row per distinct content ``word`` in its text."""
    return f"""(
        SELECT * FROM (SELECT *, unnest(list_distinct({tokens(text)})) AS word FROM {source})
        WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words))"""


def message_terms(source: str) -> str:
    """Explode ``sentences`` into one row per ``term``, with ``block`` set to word or bigram."""
    return f"""(
        WITH tokenized AS (SELECT *, {tokens("sentences")} AS t FROM {source})
        SELECT * FROM (SELECT * EXCLUDE (t), 'word' AS block, unnest(t) AS term FROM tokenized)
        WHERE term NOT IN (SELECT word FROM stop_words)
        UNION ALL
        SELECT * EXCLUDE (t), 'bigram', unnest({bigrams_expr("t")}) FROM tokenized)"""


def with_embeddings(source: str) -> str:
    """Add the unscaled nine-dimensional embedding of ``sentences`` as list column ``e``."""
    means = ", ".join(
        f"coalesce(avg(coalesce(vector[{dim + 1}], 0)) FILTER (block = '{block}'), 0)"
        for block, vector_size in (("word", 3), ("bigram", 6))
        for dim in range(vector_size)
    )
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source}),
        terms AS {message_terms("(SELECT row_no, sentences FROM numbered)")},
        means AS (
            SELECT row_no, [{means}] AS e
            FROM numbered LEFT JOIN terms USING (row_no) LEFT JOIN saved_vectors USING (term)
            GROUP BY row_no)
        SELECT * FROM numbered JOIN means USING (row_no))"""


def with_features(source: str) -> str:
    """Add the nine text features, min-max scaled with the saved ranges, as list column ``f``."""
    return f"""(
        SELECT * EXCLUDE (low, high),
            [(e[i] - low[i]) / (high[i] - low[i]) FOR i IN range(1, 10)] AS f
        FROM (
            SELECT *,
                (SELECT flatten(list(low ORDER BY block DESC)) FROM saved_ranges) AS low,
                (SELECT flatten(list(high ORDER BY block DESC)) FROM saved_ranges) AS high
            FROM {with_embeddings(source)}))"""


def _dense_layer_sql(model: str, layer: int, source: str, inputs: str) -> str:
    return f"""(
        SELECT row_no, list(bias + list_dot_product(weights, x) ORDER BY unit) AS v
        FROM (SELECT row_no, {inputs} AS x, '{model}' AS model, {layer} AS layer FROM {source})
        JOIN saved_weights USING (model, layer)
        GROUP BY row_no)"""


def _model_output_sql(model: str) -> str:
    if model == "RF":
        return """
            WITH RECURSIVE tree_nodes AS (
                SELECT tree_id, unnest(range(len(nodes))) AS node, unnest(nodes, recursive := true)
                FROM saved_trees),
            walk AS (
                SELECT row_no, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, 0 AS node
                FROM inputs
                UNION ALL
                SELECT row_no, tree_id, if(f[feature + 1] <= threshold, left_at, right_at)
                FROM walk JOIN tree_nodes USING (tree_id, node) JOIN inputs USING (row_no)
                WHERE feature IS NOT NULL)
            SELECT row_no, avg(share_one) - 0.5 AS margin, avg(share_one) AS score
            FROM walk JOIN tree_nodes USING (tree_id, node)
            GROUP BY row_no"""
    layer_sql = _dense_layer_sql(
        model, 1, "inputs", "[greatest(x, 0) FOR x IN f]" if model == "NB" else "f"
    )
    for layer in (2, 3, 4) if model == "ANN" else ():
        layer_sql = _dense_layer_sql(
            model, layer, layer_sql, "[1 / (1 + exp(-x)) FOR x IN v]"
        )
    margin = "v[2] - v[1]" if model in ("ANN", "NB") else "v[1]"
    return f"SELECT row_no, {margin} AS margin, 1 / (1 + exp(-margin)) AS score FROM {layer_sql}"


def with_predictions(source: str, models: Sequence[str] = ("RF", "LR", "ANN")) -> str:
    """Add ``margin``, ``score`` and ``prediction``, with one row per input row and ``model``."""
    model_outputs = " UNION ALL ".join(
        f"SELECT '{model}' AS model, * FROM ({_model_output_sql(model)})"
        for model in models
    )
    return f"""(
        WITH inputs AS MATERIALIZED {with_features(source)}
        SELECT * EXCLUDE (e, f), (margin > 0)::DOUBLE AS prediction
        FROM inputs JOIN ({model_outputs}) USING (row_no))"""


def predicted(source: str, models: Sequence[str] = ("RF", "LR", "ANN")) -> str:
    """Add one prediction column per saved model, named after the model in lowercase."""
    prediction_cols = ", ".join(
        f"max(prediction) FILTER (model = '{m}') AS {m.lower()}" for m in models
    )
    return f"""(
        SELECT * EXCLUDE (model, margin, score, prediction), {prediction_cols}
        FROM {with_predictions(source, models)} GROUP BY ALL)"""


def pad_missing_models(source: str, models: Sequence[str] = ("RF", "LR", "ANN")) -> str:
    """Union ``with_predictions`` with one placeholder row per model, null in all other columns."""
    placeholder_sql = f"SELECT unnest({list(models)}) AS model"
    return f"(SELECT * FROM {with_predictions(source, models)} UNION ALL BY NAME {placeholder_sql})"


def summarize_run(models: Sequence[str]) -> str:
    """Build a query for the word and prediction counts logged by a full run over the feed."""
    return f"""
    SELECT 'word' AS kind, word AS name, count(*) AS messages, NULL::BIGINT AS predicted_one
    FROM {message_words("feed_messages")} GROUP BY word
    UNION ALL
    SELECT 'model', model, count(prediction), count(*) FILTER (prediction = 1)
    FROM {pad_missing_models("feed_messages", models)} GROUP BY model"""


def unquote_field(field: str) -> str:
    unquoted = rf"""regexp_extract({field}, '^"((?:[^"\\]|\\.?)*)', 1)"""
    unescaped = rf"""regexp_replace({unquoted}, '\\(["\\])', '\1', 'g')"""
    return f"""nullif(if(starts_with({field}, '"'), {unescaped}, {field}), '')"""


SPLIT_TRAIN_LINES = r"""(
    SELECT *, line = 'ItemID,Sentiment,SentimentText' AS is_header,
        regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.?)*[^,]*|[^,]*)', 1) AS fields
    FROM train_lines)"""

VALID_TRAIN_MESSAGES = f"""(
    SELECT sentiment_text AS sentences, {parse_number("sentiment")} AS label
    FROM train_messages WHERE label IN (0, 1))"""

HAND_LABELLED = f"(SELECT row_id, sentences, {parse_number('label')} AS label FROM classified_messages)"

LABELLED_PREDICTIONS = f"""(
    SELECT * REPLACE ({parse_number("label")} AS label, {parse_number("prediction")} AS prediction)
    FROM classified_messages)"""

VALID_WORD_LOG = """(
    SELECT run_id, word, TRY_CAST(trim(word_count) AS INTEGER) AS count FROM word_log
    WHERE word <> '' AND regexp_full_match(word_count, ' *[+-]?[0-9]+ *') AND count IS NOT NULL)"""

DATED_FEED = f"(SELECT *, {format_day('received_at')} AS day FROM feed_messages)"

FEED_WORDS = message_words("feed_messages")
