"""Allow or block URLs by pattern rules, in built-in functions only.

Each rule is filed under the one of its literal tokens that is rarest among the URLs. The tokens of
a URL fetch the rules filed under them, and only those rules run their regular expression.

A pattern is matched against the host and all that follows it up to ``#``. It starts at the host or
at any of its labels, and may end anywhere: ``example.org/es/`` fits that folder on the host and on
its subdomains. ``*`` stands for any text, ``^`` for a character that is no letter or digit or for
either end, and a final ``$`` for the end. Hosts are lower-cased; paths keep their case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.llm.rows import unwrap_struct, wrap_in_struct
from wordwash.operators.execution import prepare_join_side, temporary_tables

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALPHANUMERIC = "A-Za-z0-9"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# A token next to a wildcard or at the open end may be just a part of the URL's token.
_WHOLE_TOKEN = rf"(?<![*{_ALPHANUMERIC}])[{_ALPHANUMERIC}]++(?=[^*])"
# Rules without a whole token are filed under this one, which every URL has.
_CATCH_ALL_TOKEN = ""

# The replacements, in order, that turn a pattern into a regular expression.
_REGEX_REPLACEMENTS = (
    (r"[\\.+?()\[\]{}|]|\$(?!\z)", r"\\$0"),
    (r"\$\z", r"\\z"),
    (r"\*+", ".*"),
    (r"\^", rf"(?:[^{_ALPHANUMERIC}]|\\A|\\z)"),
)
_HOST_LABEL_ANCHOR = r"(?s)\A(?:[^/?]*\.)?"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add or replace ``host, path, rule, verdict`` by rules ``pattern, action[, priority]``.

    Of the rules that fit a row's ``url``, the one with the highest priority wins, then the longest,
    then ``block`` before ``allow``. ``rule`` is its pattern and ``verdict`` its action; if none
    fits, they are null and ``default``. A URL that is null or has no ``://`` has an empty host and
    path. All rows stay, and a repeated URL is judged alike. Rules with a null pattern or action are
    ignored, and a null or missing priority is 0.
    """
    subject = F.concat(url_host("url"), url_path("url"), _extract_url_part("url", 3))
    subjects = pages.select(subject.alias("subject"))
    strength = F.struct(
        "priority", F.length("pattern").alias("length"), "action", "pattern"
    )
    with temporary_tables(pages.sparkSession) as set_aside:
        tokens = set_aside(subjects.distinct()).withColumn(
            "token", F.explode(_tokenize("subject"))
        )
        winners = prepare_join_side(
            tokens.join(
                prepare_join_side(index_rules(rules, tokens), set_aside), "token"
            )
            .filter(F.rlike("subject", "regex"))
            .groupBy("subject")
            .agg(F.max(strength).alias("winner"))
        )
    return unwrap_struct(
        wrap_in_struct(pages, subject=subject).join(winners, "subject", "left"),
        host=url_host("row.url"),
        path=url_path("row.url"),
        rule=F.col("winner.pattern"),
        verdict=F.coalesce("winner.action", F.lit(default)),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """``pattern, action, priority, token, regex``: each rule under its rarest whole token.

    ``url_tokens`` has a row ``token`` for each URL that holds it. Of equally rare tokens the
    longest is taken, as the likeliest to be rare in other URLs too.
    """
    priority = F.col("priority") if "priority" in rules.columns else F.lit(None)
    rules = rules.select(
        "pattern", "action", F.coalesce(priority, F.lit(0)).alias("priority")
    )
    literals = F.explode_outer(F.regexp_extract_all("pattern", F.lit(_WHOLE_TOKEN), 0))
    rarity = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rules.dropna()
        .withColumn("token", literals)
        .join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("pattern", "action", "priority")
        .agg(F.coalesce(F.min(rarity)["token"], F.lit(_CATCH_ALL_TOKEN)).alias("token"))
        .withColumn("regex", _pattern_to_regex(F.col("pattern")))
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _tokenize(subject: str) -> Column:
    return F.array_union(
        F.split(subject, f"[^{_ALPHANUMERIC}]+"), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _pattern_to_regex(pattern: Column) -> Column:
    for special, replacement in _REGEX_REPLACEMENTS:
        pattern = F.regexp_replace(pattern, special, replacement)
    return F.concat(F.lit(_HOST_LABEL_ANCHOR), pattern)
