"""DuckDB SQL fragments shared by the queries' SQL statements."""

from __future__ import annotations

from newsift.functions.fields import MISSING_MARKERS

WHITESPACE_CLASS = r"\t-\r\x1c-\x1f\x85\pZ"
LINK_PATTERN = rf"(https?://|www\.)[^{WHITESPACE_CLASS}]+"
TAG_PATTERN = "<.*?>"

TRAIN_ROWS = "(SELECT * FROM corpus_splits WHERE split = 'train')"
LABELLED_ROWS = "(SELECT * FROM corpus_splits WHERE label IN (0, 1))"
REQUESTS = "(SELECT DISTINCT * FROM score_requests)"

RUN_MARGINS = """(
    SELECT *, CASE WHEN len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
                   THEN logits[2]::DOUBLE - logits[1]::DOUBLE END AS z
    FROM eval_logits)"""
VALID_OUTPUTS = f"(SELECT * FROM {RUN_MARGINS} WHERE label IN (0, 1) AND z IS NOT NULL)"

# These expressions expect the margin in a column named z.
PREDICTION = "(z > 0)::INT"
SCORE = "1 / (1 + exp(-abs(z)))"
PREDICTION_COLUMNS = f"""{PREDICTION} AS prediction,
    CASE WHEN z > 0 THEN 'REAL' WHEN z <= 0 THEN 'FAKE' END AS label_name, {SCORE} AS score"""


def confusion_count_aggs(predicted_real: str = "z > 0") -> str:
    """Build the aggregate expressions for tp, fp, fn and tn."""
    return f"""
        count(*) FILTER (label = 1 AND {predicted_real}) AS tp,
        count(*) FILTER (label = 0 AND {predicted_real}) AS fp,
        count(*) FILTER (label = 1 AND NOT {predicted_real}) AS fn,
        count(*) FILTER (label = 0 AND NOT {predicted_real}) AS tn"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


REAL_F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
FAKE_F1 = safe_divide("2 * tn", "2 * tn + fp + fn")
REAL_METRICS = f"""{safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall,
    {REAL_F1} AS f1"""
ACCURACY = "(tp + tn) / nullif(tp + fp + fn + tn, 0)"


def present(column: str) -> str:
    """Build an expression that replaces missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"CASE WHEN {column} NOT IN ({markers}) THEN {column} END"


def concat_with_nan(*columns: str) -> str:
    """Build a space-separated concatenation of the columns, with 'nan' for missing values."""
    return " || ' ' || ".join(
        f"coalesce({present(column)}, 'nan')" for column in columns
    )


ARTICLES = f"""(
    SELECT 0 AS label, article_id, {concat_with_nan("title", "text", "subject")} AS text
    FROM fake_articles
    UNION ALL
    SELECT 1, article_id, {concat_with_nan("title", "text", "subject")} FROM real_articles)"""


def label_of(column: str) -> str:
    """Build an expression that parses a label string to 0 or 1, or null if unrecognized."""
    normalized = f"translate(trim({column}, ' '), 'AEFKLRSTU', 'aefklrstu')"
    return rf"""CASE WHEN regexp_full_match({normalized}, 'fake|false|0(\.0+)?') THEN 0
                     WHEN regexp_full_match({normalized}, 'true|real|1(\.0+)?') THEN 1 END"""


def utc_day(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def cleaned(text: str) -> str:
    """Build an expression that lowercases text and strips links, tags and non-letters."""
    without_links = (
        f"regexp_replace(lower(coalesce({text}, '')), '{LINK_PATTERN}', ' ', 'g')"
    )
    without_tags = f"regexp_replace({without_links}, '{TAG_PATTERN}', ' ', 'g')"
    return f"trim(regexp_replace({without_tags}, '[^a-z]+', ' ', 'g'))"


def words(text: str) -> str:
    """Build an expression that cleans text and splits it into a list of words."""
    return f"regexp_extract_all({cleaned(text)}, '[a-z]+')"


def word_count(text: str) -> str:
    """Build an expression that counts whitespace-separated words."""
    return f"len(regexp_extract_all({text}, '[^{WHITESPACE_CLASS}]+'))::INT"


def tokens(text: str) -> str:
    """Build an expression that extracts lowercase tokens of at least two characters."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\pL\pN_]{{2,}}')"


def term_counts(relation: str, id_columns: str, text: str, longest: int = 2) -> str:
    """Build a subquery that counts each row's n-grams of up to ``longest`` tokens."""
    ngram_exprs = ", ".join(
        " || ' ' || ".join(
            f"lead(token, {offset}) OVER in_text" for offset in range(length)
        )
        for length in range(1, longest + 1)
    )
    return f"""(
        WITH listed AS (SELECT {id_columns}, {tokens(text)} AS tokens FROM {relation}),
        placed AS (
            SELECT {id_columns}, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
            FROM listed),
        runs AS (
            SELECT {id_columns}, [{ngram_exprs}] AS terms FROM placed
            WINDOW in_text AS (PARTITION BY {id_columns} ORDER BY place))
        SELECT {id_columns}, term, count(*) AS occurrences
        FROM (SELECT {id_columns}, unnest(terms) AS term FROM runs)
        WHERE term IS NOT NULL GROUP BY ALL)"""


def train_frequencies(longest: int = 2) -> str:
    """Build a subquery of term, df, cf and idf for terms in at least two training documents."""
    return f"""(
        SELECT term, count(*) AS df, sum(occurrences)::BIGINT AS cf,
               ln((1 + (SELECT count(*) FROM {TRAIN_ROWS})) / (1 + count(*))) + 1 AS idf
        FROM {term_counts(TRAIN_ROWS, "doc_id", cleaned("text"), longest)}
        GROUP BY term HAVING count(*) >= 2)"""


def saved_tfidf_values(relation: str, id_column: str, text: str = "text") -> str:
    """Build a subquery of each row's in-vocabulary terms with weight and L2-normalized TF-IDF."""
    return f"""(
        SELECT *, occurrences * idf
                  / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY {id_column})) AS tfidf
        FROM {term_counts(relation, id_column, text)} JOIN saved_terms USING (term))"""


def _saved_model_value(column: str, model_name: str) -> str:
    return f"(SELECT {column} FROM saved_models WHERE model_name = '{model_name}')"


def score_tfidf(relation: str, id_column: str, text: str = "text") -> str:
    """Build a subquery that adds the saved TF-IDF model's margin as column z."""
    return f"""(
        SELECT *, coalesce(product, 0) + {_saved_model_value("intercept", "tfidf_logreg")} AS z
        FROM {relation} LEFT JOIN (
            SELECT {id_column}, sum(tfidf * weight) AS product
            FROM {saved_tfidf_values(relation, id_column, text)} GROUP BY ALL) USING ({id_column}))"""


def mean_vectors(relation: str, id_column: str) -> str:
    """Build a subquery that adds word_count, known_count and the mean word vector to each row."""
    return f"""(
        WITH listed AS (SELECT *, {words("text")} AS words FROM {relation}),
        cells AS (
            SELECT {id_column}, unnest(vector)::DOUBLE AS x, generate_subscripts(vector, 1) AS place
            FROM (SELECT {id_column}, unnest(words) AS word FROM listed)
            JOIN word_vectors USING (word)),
        means AS (
            SELECT {id_column}, max(known) AS known, list(x ORDER BY place) AS mean
            FROM (SELECT {id_column}, place, count(*) AS known, avg(x) AS x FROM cells GROUP BY ALL)
            GROUP BY ALL)
        SELECT *, len(words) AS word_count, coalesce(known, 0) AS known_count,
               coalesce(mean, list_resize([]::DOUBLE[], 100, 0)) AS vector
        FROM listed LEFT JOIN means USING ({id_column}))"""


def score_word_vectors(relation: str, id_column: str) -> str:
    """Build a subquery that adds the saved word-vector model's margin as column z."""
    return f"""(
        SELECT *, list_dot_product(vector, {_saved_model_value("coefficients", "glove_logreg")})
                  + {_saved_model_value("intercept", "glove_logreg")} AS z
        FROM {mean_vectors(relation, id_column)})"""
