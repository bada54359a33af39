"""Secret detection in text: a high-recall regex finds candidates, and a random forest filters out false positives.

The classifier follows Saha et al. (2020). It is trained with MLlib and evaluated as a column expression, so the scan
uses only built-in SQL functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from barcast.llm.frames import literal_table, evaluate_once
from barcast.llm.secret_examples import generate_labelled_findings
from barcast.llm.trees import Forest, fit_forest
from barcast.session import stage

# A candidate is a PEM block, a JSON web token, a URL password, any assigned value of 8+ characters, or any run of 20+
# key characters. A quoted password may also contain the punctuation that terminates other values.
ASSIGNMENT = r"""[=:][ \t]*+["']?+"""
URL_USER = r"://[^\s/:@]*+:"
REST_OF_URL = r"//|\d{1,5}/"
KEY_CHARACTER = r"[A-Za-z0-9+/_-]"
PEM_HEADER = r"(?:\s|\\[rn])++[A-Za-z][A-Za-z-]*+: (?:(?!-----)[^\r\n\\])*+"
PEM_BLOCK = rf"-----BEGIN [A-Z0-9 ]++-----(?:{PEM_HEADER})*+[A-Za-z0-9+/=\s\\]++-----END [A-Z0-9 ]++-----"
WEB_TOKEN = rf"(?<!{KEY_CHARACTER})eyJ[\w-]++\.[\w-]++\.[\w-]++"
URL_PASSWORD = rf"{URL_USER}[^\s/@]++(?=@)"
AFTER_PASSWORD_NAME = (
    r"""(?=[=:])(?<=(?i:passphrase|passwd|password|pwd|secret)["']?[ \t]?)"""
)
QUOTED_PASSWORD = (
    rf"""{AFTER_PASSWORD_NAME}[=:][ \t]*+(?:"[^\s"]{{8,}}+(?=")|'[^\s']{{8,}}+(?='))"""
)
ASSIGNED_VALUE = (
    rf"""{ASSIGNMENT}(?!{REST_OF_URL}|-----BEGIN )[^\s"'`,;:=&<>()\[\]]{{8,}}+=*+"""
)
LONG_TOKEN = rf"(?<!{KEY_CHARACTER}){KEY_CHARACTER}{{20,}}+(?:=++(?![^\s,;]))?"
# Cheap prefilter that every candidate passes. It avoids trying the full patterns at most positions in a text.
CANDIDATE_LOOKAHEAD = rf"(?=[-:=]|eyJ|(?<![a-z]){KEY_CHARACTER}{{20}})"
CANDIDATE = f"{CANDIDATE_LOOKAHEAD}(?:{PEM_BLOCK}|{WEB_TOKEN}|{URL_PASSWORD}|{QUOTED_PASSWORD}|{ASSIGNED_VALUE}|{LONG_TOKEN})"
# The part of a match that precedes the value.
VALUE_PREFIX = f"^(?:{URL_USER}|{ASSIGNMENT})?"
CONTEXT_CHARS = 40
REDACTION_MASK = "[REDACTED]"

# Words commonly found in placeholders and identifiers.
DICTIONARY_WORDS = (
    "access admin and api auth change client config data default demo dummy env environ example fake file for from get "
    "here insert key line live login name none null pass placeholder private public redacted replace request required "
    "sample secret self server set string test that the this todo token use user value with word xxx your"
).split()
# Context keywords that indicate a credential, and those that indicate a false positive.
CREDENTIAL_WORDS = "auth bearer credential key pass passphrase passwd password pwd secret token".split()
BENIGN_WORDS = (
    "base64 checksum commit digest etag example hash id integrity md5 sample sha1 sha256 sha512 uuid"
).split()
# Path keywords that indicate sample data rather than production config.
SAMPLE_PATH_WORDS = "doc docs example examples fixture fixtures lock mock sample samples spec test tests".split()
# API key prefixes of well-known services.
KEY_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ ghs_ github_pat_ glpat- sk_live_ xoxb- xoxp-".split()
)
PRIVATE_KEY = "-----BEGIN [A-Z0-9 ]*PRIVATE KEY"

FINDING_SCHEMA = "value string, before string, after string, path string, label boolean"


def create_synthetic_findings(spark: SparkSession) -> DataFrame:
    """Create synthetic labelled findings, for use when the corpus has no reviewed ones."""
    return literal_table(spark, generate_labelled_findings(), FINDING_SCHEMA)


def fit_secret_classifier(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 9,
    max_rows: int = 100_000,
) -> Forest:
    """Fit on at most `max_rows` rows in the `find_candidates` format, with a boolean `label` (true for secrets)."""
    features = _feature_columns()
    training_df = findings.select(
        *(column.alias(name) for name, column in features.items()), "label"
    )
    return fit_forest(training_df, list(features), num_trees, max_depth, max_rows)


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return each candidate's `doc_id`, `path`, `start` in code points, `value`, and `before` and `after` context.

    `version` is a hash of the text that distinguishes rows with the same id and path.
    """
    texts = documents.select(
        "doc_id", col(path_column).cast("string").alias("path"), "text"
    )
    matched = texts.select(
        "*",
        evaluate_once(regexp_extract_all("text", lit(CANDIDATE), 0)).alias("matches"),
    )
    matched = matched.filter("size(matches) > 0").select(
        "*", evaluate_once(split("text", CANDIDATE)).alias("gaps")
    )
    # Explode only the candidates and their context, so the full text is not copied once per match.
    context_expr = f"""transform(matches, (found, i) -> named_struct(
        'number', i,
        'found', found,
        'advance', length(gaps[i]) + length(found),
        'lead', right(concat_ws('', get(matches, i - 1), gaps[i]), {CONTEXT_CHARS}),
        'after', left(gaps[i + 1], {CONTEXT_CHARS})))"""
    keys = ["doc_id", "path", "version"]
    candidates = matched.withColumn("version", xxhash64("text")).select(
        *keys, inline(expr(context_expr))
    )
    end_offset = F.sum("advance").over(Window.partitionBy(*keys).orderBy("number"))
    candidates = candidates.distinct().withColumns(
        {"end": end_offset, "sign": regexp_extract("found", VALUE_PREFIX, 0)}
    )
    return candidates.selectExpr(
        *keys,
        "end - length(found) + length(sign) AS start",
        "substr(found, length(sign) + 1) AS value",
        "concat(lead, sign) AS before",
        "after",
    )


def score_candidates(candidates: DataFrame, classifier: Forest) -> DataFrame:
    """Add a `score` column with the predicted probability that each candidate is a secret."""
    features = array(*(column.cast("double") for column in _feature_columns().values()))
    with_features = candidates.select(
        struct("*").alias("row"), evaluate_once(features).alias("features")
    )
    scored = with_features.select(
        "row", evaluate_once(classifier.chance(col("features"))).alias("score")
    )
    return scored.select(
        col("row").withField("score", col("score")).alias("row")
    ).select("row.*")


def scan_secrets(
    documents: DataFrame,
    classifier: Forest,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return one row per candidate that scores at least `threshold`, omitting the secret itself.

    Columns are `doc_id`, `path`, `start` and `length` in code points, `preview` (the first fifth, capped at four
    characters), `score`, and `kind` (`private_key`, `web_token`, `service_key`, `url_password` or `other`).
    Null and empty texts have no findings, a null path is treated like any other path, and rows with the same id, path
    and text are deduplicated.
    """
    findings = score_candidates(
        find_candidates(documents, path_column), classifier
    ).filter(col("score") >= threshold)
    preview = "left(value, int(least(length(value) div 5, 4))) AS preview"
    with_kind = findings.withColumn("kind", _secret_type())
    return with_kind.selectExpr(
        "doc_id",
        "path",
        "start",
        "bigint(length(value)) AS length",
        preview,
        "score",
        "kind",
    )


def redact_secrets(
    documents: DataFrame,
    classifier: Forest,
    threshold: float = 0.5,
    path_column: str = "source",
    mask: str = REDACTION_MASK,
) -> DataFrame:
    """Replace every `scan_secrets` finding in the documents with `mask`.

    Preserves all rows, including duplicates, and all other columns. Null, empty and secret-free texts are unchanged.
    """
    scored = score_candidates(find_candidates(documents, path_column), classifier)
    predictions = array_sort(
        collect_list(struct("start", (col("score") >= threshold).alias("is_secret")))
    )
    secret_flags = scored.groupBy(struct("doc_id", "path", "version").alias("key")).agg(
        predictions.is_secret.alias("hidden")
    )
    join_key = struct(
        "doc_id",
        col(path_column).cast("string").alias("path"),
        xxhash64("text").alias("version"),
    )
    keyed_df = documents.select(struct("*").alias("row"), join_key.alias("key"))
    keyed_df = keyed_df.join(
        stage(secret_flags.filter(array_contains("hidden", True))), "key", "left"
    )

    def redact_match(match: Column, is_secret: Column) -> Column:
        return when(
            is_secret, concat(regexp_extract(match, VALUE_PREFIX, 0), lit(mask))
        ).otherwise(match)

    matches = zip_with(
        regexp_extract_all("row.text", lit(CANDIDATE), 0), "hidden", redact_match
    )
    segments = zip_with(
        split("row.text", CANDIDATE),
        matches,
        lambda gap, match: concat_ws("", gap, match),
    )
    text = when(isnull("hidden"), col("row.text")).otherwise(array_join(segments, ""))
    return keyed_df.select(
        evaluate_once(col("row").withField("text", text)).alias("row")
    ).select("row.*")


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(sorted(words, key=len, reverse=True))})"


def _secret_type() -> Column:
    value = col("value")
    return (
        when(value.rlike(f"^{PRIVATE_KEY}"), "private_key")
        .when(value.rlike(f"^{WEB_TOKEN}"), "web_token")
        .when(value.rlike(f"^{_regex_alternation(KEY_PREFIXES)}"), "service_key")
        .when(col("before").rlike(f"{URL_USER}$"), "url_password")
        .otherwise("other")
    )


def _feature_columns() -> dict[str, Column]:
    value = col("value")
    length = nullif(F.length("value"), lit(0))
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def has_word(text: Column, words: list[str]) -> Column:
        return text.rlike(f"(?<![a-z]){_regex_alternation(words)}(?![a-z])")

    num_runs = regexp_count(value, lit("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"))
    return {
        "length": length,
        "transitions": (num_runs - 1) / length,
        "repeats": regexp_count(value, lit(r"(.)(?=\1)")) / length,
        "digits": match_ratio("[0-9]"),
        "separators": match_ratio("[-_/.]"),
        "dictionary_coverage": match_ratio(
            f"(?i){_regex_alternation(DICTIONARY_WORDS)}"
        ),
        "known_prefix": value.rlike(
            f"^(?:{_regex_alternation(KEY_PREFIXES)}|{PRIVATE_KEY}|{WEB_TOKEN})"
        ),
        "is_block": value.startswith("-----BEGIN "),
        "sample_path": has_word(path, SAMPLE_PATH_WORDS),
        "named_credential": before.rlike(
            rf"{_regex_alternation(CREDENTIAL_WORDS)}s?(?:_id)?\W*$|{URL_USER}$"
        ),
        "named_harmless": before.rlike(
            rf"(?<![a-z]){_regex_alternation(BENIGN_WORDS)}\W*$"
        ),
        "credential_nearby": has_word(concat_ws(" ", before, after), CREDENTIAL_WORDS),
    }
