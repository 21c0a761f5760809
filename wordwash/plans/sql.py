"""DuckDB SQL fragments for cleaning and decoding, used to build the jobs' SQL statements.

No patterns or rules are shared with the Spark expressions, so the two cross-check each other.
"""

WORD = r"[\pL\pN_]"
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
LINK_PATTERN = rf"https?://(www.)?{WORD}+\.{WORD}+(/{WORD}+)*/?"
IS_CONTENT_TAG = "regexp_full_match(tag, 'NN(P|PS|S)?|JJ[RS]?|VB[DGNPZ]?')"
LEMMA = "coalesce(nullif(lemma, ''), word)"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to UTC wall-clock time."""
    return f"make_timestamp(epoch_us({timestamp}))"


def lower(text: str) -> str:
    """Lowercase Unicode text, adding the final sigma and dotted capital I rules DuckDB lacks."""
    case_ignorable = r"\p{Cf}\p{Mn}\p{Me}\p{Lm}\p{Sk}.:\x27’"
    final_sigma_pattern = rf"([\p{{Lu}}\p{{Ll}}][{case_ignorable}]*)Σ([{case_ignorable}]*([^\p{{Lu}}\p{{Ll}}{case_ignorable}]|$))"
    with_final_sigma = rf"regexp_replace({text}, '{final_sigma_pattern}', '\1ς\2', 'g')"
    return f"lower(replace({with_final_sigma}, chr(304), 'i' || chr(775)))"


def delete(text: str, *patterns: str) -> str:
    """Remove all matches of each pattern from the text, applying the patterns in order."""
    for pattern in patterns:
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
    return text


def split(text: str) -> str:
    """Split text on whitespace into a list of tokens."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def split_char_runs(text: str) -> str:
    """Split text into alternating runs of word and non-word characters."""
    return rf"regexp_extract_all({text}, '{WORD}+|[^\pL\pN_]+')"


def unnest_words(words: str) -> str:
    """Build SELECT expressions that unnest a list into ``word`` and its 1-based index ``place``."""
    return f"unnest({words}) AS word, generate_subscripts({words}, 1) AS place"


def extract_prefixed_names(prefix: str, text: str) -> str:
    """Extract the names that follow ``prefix`` (``@`` or ``#``), ignoring those inside links."""
    return f"regexp_extract_all({delete(lower(text), LINK_PATTERN)}, '{prefix}({WORD}+)', 1)"


def strip_features(text: str) -> str:
    """Lowercase text, remove links, mentions, punctuation and digits, and split it into tokens."""
    return split(
        delete(lower(text), LINK_PATTERN, f"@{WORD}+", "[[:punct:]]", r"\p{Nd}")
    )


def join_plain_words(words: str) -> str:
    """Keep the words consisting of three or more letters a-z and join them with spaces."""
    plain_words = f"list_filter({words}, lambda w: regexp_full_match(w, '[a-z]{{3,}}'))"
    return f"array_to_string({plain_words}, ' ')"


def expand_abbreviations(text: str) -> str:
    """Expand the built-in abbreviations in lowercase text. The result is not trimmed."""
    expanded_tokens = f"""list_transform({split_char_runs(f"replace({text}, 'wtf', 'what the fuck')")}, lambda r:
        CASE WHEN r = 'thats' THEN 'that is' WHEN r = 'ive' THEN 'i have' WHEN r = 'im' THEN 'i am'
             WHEN r = 'ya' THEN 'yeah' WHEN r = 'cant' THEN 'can not' WHEN r = 'dont' THEN 'do not'
             WHEN r = 'wont' THEN 'will not' WHEN r = 'id' THEN 'i would'
             WHEN r = 'wth' THEN 'what the hell' WHEN r = 'r' THEN 'are' WHEN r = 'u' THEN 'you'
             WHEN r = 'k' THEN 'OK' WHEN r = 'sux' THEN 'sucks'
             WHEN regexp_full_match(r, 'no+') THEN 'no'
             WHEN regexp_full_match(r, 'coo+') THEN 'cool' ELSE r END)"""
    return rf"regexp_replace(array_to_string({expanded_tokens}, ''), 'rt([^\pL\pN_]|$)', '\1', 'g')"


def with_words(relation: str, text: str = "text", list_name: str = "english") -> str:
    """Build a subquery that adds the cleaned tokens as a list (``words``) and text (``cleaned``)."""
    tokens = split(
        expand_abbreviations(join_plain_words(strip_features(f"coalesce({text}, '')")))
    )
    return f"""(
        SELECT *, array_to_string(words, ' ') AS cleaned
        FROM (
            SELECT * EXCLUDE (stops),
                   list_filter({tokens}, lambda w: NOT list_contains(stops, w)) AS words
            FROM {relation},
                 (SELECT coalesce(list(word), []) AS stops
                  FROM stop_words WHERE list_name = '{list_name}')))"""


def with_nonempty_words(
    relation: str, text: str = "text", list_name: str = "english"
) -> str:
    """Apply :func:`with_words` and drop rows that have no cleaned words."""
    return (
        f"(SELECT * FROM {with_words(relation, text, list_name)} WHERE len(words) > 0)"
    )


def content_lemmas(relation: str, columns: str) -> str:
    """Build a subquery selecting ``columns`` and ``lemm_text`` for each row with a content word."""
    tokenized = with_words(relation, delete("text", r"[^\x01-\x7e]"))
    return f"""(
        SELECT {columns}, string_agg({LEMMA}, ' ' ORDER BY place) AS lemm_text
        FROM (SELECT *, {unnest_words("words")} FROM (SELECT *, row_number() OVER () AS n FROM {tokenized}))
        JOIN lexicon USING (word)
        WHERE {IS_CONTENT_TAG}
        GROUP BY n, {columns})"""


def _decode_records(relation: str) -> str:
    return f"""(
        SELECT * REPLACE ({to_utc("record_time")} AS record_time),
               payload ->> '$.author_id' AS author_id, payload ->> '$.text' AS text
        FROM (
            SELECT *, CASE WHEN try(json_type(utf8)) = 'OBJECT' THEN utf8 END AS payload
            FROM (SELECT *, try(decode(value)) AS utf8 FROM {relation})))"""


POSTS = f"(SELECT * REPLACE ({to_utc('posted_at')} AS posted_at) FROM posts)"
CLEANED_POSTS = with_nonempty_words(POSTS)
POST_WORDS = (
    f"(SELECT *, posted_at::DATE AS day, {unnest_words('words')} FROM {CLEANED_POSTS})"
)
WORD_COUNTS = f"(SELECT word, count(*) AS count FROM {POST_WORDS} GROUP BY word)"

# DELIVERIES contains every row of the topic, including redeliveries; RECORDS is deduplicated.
DELIVERIES = _decode_records("topic_records")
RECORDS = _decode_records("(SELECT DISTINCT * FROM topic_records)")
CLEANED_DELIVERIES = with_nonempty_words(DELIVERIES)
CLEANED_RECORDS = with_nonempty_words(RECORDS)
