"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

A high-recall regex extracts candidates: assigned values, long tokens, passwords in URLs and private keys.
A random forest trained on labelled findings then filters out false positives, such as checksums,
identifiers and placeholders.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    get,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.forest import Forest

MAX_TRAINING_FINDINGS = 100_000
NUM_TREES = 21
MAX_DEPTH = 12
CONTEXT_LENGTH = 40
MASK = "[SECRET]"

# Token prefixes of well-known services.
ISSUER_PREFIXES = "AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()
# Keywords that precede a credential, and keywords that precede a harmless high-entropy value.
SECRET_WORDS = """apikey auth authorization bearer credential key pass passphrase passwd password pwd secret
    token""".split()
HARMLESS_WORDS = "build checksum commit digest etag hash id integrity md5 order revision sha sha1 sha256 uuid".split()
# Keywords that mark a value or path as an example, and path keywords that indicate live configuration.
SAMPLE_WORDS = "demo doc docs dummy example examples fake fixture fixtures mock placeholder sample test tests".split()
CONFIG_WORDS = (
    "conf config credentials deploy env prod production secrets settings".split()
)
# Common words in identifiers and placeholders.
DICTIONARY = """access account admin api application article auth base buffer cache change class client config
    connection content context controller create data database default delete demo document download dummy element
    enter environ error event example factory fake false field file format function get handler header here hidden
    image index info input insert item key list local login manager message model module name news none null number
    object optional output page param password path placeholder private process project provider public redacted
    release replace report request required response result sample secret server service session set setting static
    string system table test text token true type unknown update user util value version view your""".split()

_ISSUER = "|".join(map(re.escape, ISSUER_PREFIXES))
_KEY_LINES = r"(?:\s++[\w+/=]{16,}+)*+(?:[\s\w+/=]{0,40}-----END [A-Z ]++-----)?"
_PRIVATE_KEY = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_LINES
_URL_PASSWORD = r"(?<=:)(?!/)[^\s:@]{4,}+(?=@)"
_ASSIGNED_VALUE = r"""(?<=[=:>][ \t]{0,2}["']?)(?<![^=]>[ \t]{0,2}["']?)[^\s"'`,;&=:>/][^\s"'`,;&]{5,}+"""
_LONG_NON_WORD_LOOKAHEAD = rf"(?=[\w+/-]{{16}})(?={_ISSUER}|[\w+/-]*?(?:\d|[a-z][A-Z]))"
_TOKEN = (
    _LONG_NON_WORD_LOOKAHEAD + r"""[\w+/-]++(?:\.[\w-]{10,}+){0,2}(?:=++(?![\w"']))?"""
)
CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_TOKEN})"
)


def _contains_keyword(
    text: Column, keywords: Sequence[str], suffix_pattern: str = "(?![a-z])"
) -> Column:
    return lower(text).rlike(f"(?<![a-z])(?:{'|'.join(keywords)}){suffix_pattern}")


def extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Return a struct of the numeric features used to classify a candidate."""
    length = F.length(value)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    normalized_before = regexp_replace(before, "(?<=[a-z])(?=[A-Z])", " ")
    assignment_pattern = r"(?: is)?[^a-z0-9]{1,6}\z"
    features = {
        "length": length,
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        - 1 / length,
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./:]"),
        "foreign_signs": match_ratio(r"[^\x00-\x7f]|[<>{}()\[\]|]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        "issuer_prefix": value.rlike(f"^(?:{_ISSUER}|-----BEGIN)"),
        "sample_path": _contains_keyword(path, SAMPLE_WORDS),
        "settings_path": _contains_keyword(path, CONFIG_WORDS),
        "secret_word_before": _contains_keyword(
            normalized_before, SECRET_WORDS, assignment_pattern
        ),
        "harmless_word_before": _contains_keyword(
            normalized_before, HARMLESS_WORDS, assignment_pattern
        ),
        "sample_word_nearby": _contains_keyword(
            concat_ws(" ", normalized_before, after), SAMPLE_WORDS, r"(?!\.?[a-z])"
        ),
        "in_url_login": before.rlike(r"://[^\s/:]*:\z") & after.startswith("@"),
    }
    return struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


@dataclass(frozen=True)
class SecretModel:
    forest: Forest
    dictionary: Sequence[str]


def train(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretModel:
    """Fit the forest on findings with ``value``, ``before`` and ``after`` context, ``path`` and ``is_secret``.

    At most ``max_findings`` rows are sampled by hash. Rows with a null label or a null or empty value are
    dropped, and other nulls are treated as empty strings. Raises ``ValueError`` if no valid findings remain.
    """
    before, after, path = (
        coalesce(name, lit("")) for name in ("before", "after", "path")
    )
    context_len = lit(CONTEXT_LENGTH)
    features = extract_features(
        col("value"),
        right(before, context_len),
        left(after, context_len),
        path,
        dictionary,
    )
    valid_findings = findings.filter(
        col("is_secret").isNotNull() & (col("value") != "")
    )
    sample = valid_findings.orderBy(
        xxhash64("value", "before", "after", "path", "is_secret")
    ).limit(max_findings)
    if valid_findings.isEmpty():
        raise ValueError("There is no labelled finding to learn from.")
    examples = sample.select(
        features.alias("numbers"), col("is_secret").cast("int")
    ).select("numbers.*", "is_secret")
    return SecretModel(
        Forest.fit(examples, "is_secret", NUM_TREES, MAX_DEPTH), dictionary
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(n log n), doubling the offset at each step (Hillis-Steele scan)."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    return aggregate(
        sequence(lit(0), floor(log2(size(values) + 1)).cast("int")), values, add_shifted
    )


def _judged(docs: DataFrame, model: SecretModel, path_col: str | None) -> DataFrame:
    """Return each ``row`` with its ``candidates``, their ``scores`` and the surrounding text segments (``gaps``)."""
    text = col("row.text")
    values = col("values")
    gaps = col("gaps")
    context_len = lit(CONTEXT_LENGTH)
    source_path = (
        coalesce(col("row")[path_col].cast("string"), lit("")) if path_col else lit("")
    )

    def build_candidate(value: Column, i: Column) -> Column:
        before = right(
            concat_ws("", get(gaps, i - 1), get(values, i - 1), get(gaps, i)),
            context_len,
        )
        after = left(
            concat_ws("", get(gaps, i + 1), get(values, i + 1), get(gaps, i + 2)),
            context_len,
        )
        return struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            source_path.alias("path"),
        )

    def featurize(candidate: Column) -> Column:
        return extract_features(
            candidate["value"],
            candidate["before"],
            candidate["after"],
            candidate["path"],
            model.dictionary,
        )

    return (
        docs.select(struct("*").alias("row"))
        .withColumn(
            "values",
            regexp_extract_all(coalesce(text, lit("")), lit(CANDIDATE_PATTERN), 0),
        )
        .withColumn("gaps", when(size(values) > 0, split(text, CANDIDATE_PATTERN)))
        .withColumn("candidates", transform(values, build_candidate))
        .withColumn("numbers", transform("candidates", featurize))
        .withColumn(
            "scores",
            expr(f"transform(numbers, one -> {model.forest.share_sql('one')})"),
        )
    )


def scan(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_col: str | None = "source",
) -> DataFrame:
    """Scan each row's full ``text`` and add ``findings`` and ``redacted``, the text with secrets masked.

    Existing columns with those names are replaced. Each finding has a zero-based ``start`` in code points, the
    fields that ``train`` expects, and a ``score``, the fraction of trees that classify it as a secret.
    ``is_secret`` is true if the score is strictly above the threshold. ``path_col`` names the source path column,
    where null means unknown. Null and empty texts have no findings and are left unchanged. Rows are scored
    independently, so duplicate rows get identical results.
    """
    gaps = col("gaps")
    values = col("values")
    scores = col("scores")

    def build_finding(candidate: Column, i: Column) -> Column:
        with_start = candidate.withField(
            "start", get("ends", i) - F.length(candidate["value"])
        )
        return with_start.withField("score", get(scores, i)).withField(
            "is_secret", get(scores, i) > threshold
        )

    def redact_segment(gap: Column, i: Column) -> Column:
        return concat_ws(
            "", gap, when(get(scores, i) > threshold, MASK).otherwise(get(values, i))
        )

    segment_lengths = transform(
        values, lambda value, i: F.length(get(gaps, i)) + F.length(value)
    )
    scored = _judged(docs.drop("findings", "redacted"), model, path_col).withColumn(
        "ends", _prefix_sums(segment_lengths)
    )
    redacted = coalesce(array_join(transform(gaps, redact_segment), ""), "row.text")
    results = scored.withColumns(
        {"findings": transform("candidates", build_finding), "redacted": redacted}
    )
    return results.select("row.*", "findings", "redacted")


def redact(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_col: str | None = "source",
) -> DataFrame:
    """Mask every detected secret in ``text``, preserving all rows and columns."""
    source_path = (col(path_col) if path_col else lit("")).alias("path")
    scanned = scan(
        docs.select(struct("*").alias("document"), "text", source_path),
        model,
        threshold,
        "path",
    )
    return scanned.select(
        col("document").withField("text", col("redacted")).alias("document")
    ).select("document.*")
