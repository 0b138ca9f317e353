"""URL allowlist and blocklist filtering, using only built-in Spark expressions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
equi-joined to the rules on a short hash prefix, which is cheap to shuffle and to look up. Matches
are then verified against the full digests, and the longest matching rule takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from gridtally.operators.joins import attach
from gridtally.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAGE_KEYS = ["page_id", "host", "path"]


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_array))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _add_hashes(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add the SHA-256 `digest` of `expression`, and its leading bytes as the join key `prefix`."""
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    digest = unhex(sha2("expression", 256))
    return df.withColumn("digest", digest).withColumn("prefix", prefix)


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    path = coalesce("path", lit(""))
    is_valid = col("verdict").isin(ALLOW, BLOCK) & path.rlike("^(/|$)")
    error_message = concat_ws(
        " ", lit("Not a valid URL rule:"), "verdict", "host", "path"
    )
    normalized_rules = rules.dropna(subset=["verdict", "host"]).select(
        when(is_valid & ~col("host").contains("/"), col("verdict"))
        .otherwise(raise_error(error_message))
        .alias("verdict"),
        concat(_ascii_lower(col("host")), path).alias("expression"),
        size(split("host", r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )
    # Materialize so Spark knows the size of the rules and broadcasts them only below the threshold.
    return materialize(_add_hashes(normalized_rules, prefix_bytes), "url-rules")


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into one expression per host label count and path length in the rules."""
    label_counts, path_lengths = rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        value_array = lit(sorted(values)).cast("array<int>")
        return explode(F.filter(value_array, lambda value: value <= max_value))

    return (
        urls.withColumn(
            "labels", explode_up_to(label_counts, size(split("host", r"\.")))
        )
        .withColumn("path_length", explode_up_to(path_lengths, length("path")))
        .selectExpr(
            *_PAGE_KEYS,
            "substring_index(host, '.', -labels) || left(path, path_length) AS expression"
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Classify the `url` of every page using the rules (`verdict`, `host`, `path`).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to the rule with more host labels, then to a block rule.
    Returns `page_id`, `host`, `path`, `rule` and `verdict` for every input row, including
    duplicates and rows with a null ID. If no rule matches, `rule` is null and `verdict` is
    `default`. Other columns are ignored, and either DataFrame may be empty.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. A null URL, or one without ``://``, has an empty host and path. Regardless of its
    length, a URL expands to at most one expression per combination of the rules' label counts and
    path lengths. A rule with a null host or verdict is ignored, one without a path matches every
    path, and a malformed one raises an error.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = _compile_rules(rules, prefix_bytes)
    precedence = struct(
        length("rule"), "labels", col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        _add_hashes(_expand_url_expressions(urls, rules), prefix_bytes)
        .join(
            rules.withColumnsRenamed({"digest": "rule_digest", "expression": "rule"}),
            "prefix",
        )
        .groupBy(*_PAGE_KEYS)
        .agg(
            F.max(when(col("digest") == col("rule_digest"), precedence)).alias("winner")
        )
        .select(*_PAGE_KEYS, "winner.rule", "winner.verdict")
    )
    return attach(urls, best_matches, _PAGE_KEYS, "left").select(
        *_PAGE_KEYS, "rule", coalesce("verdict", lit(default)).alias("verdict")
    )
