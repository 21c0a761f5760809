"""Regular expressions (Java syntax) for words, whitespace and URLs.

Java's default ``\\w`` and ``\\s`` match only ASCII, and its Unicode ``\\w`` includes combining
marks, so the character classes are defined explicitly.
"""

WORD_CHAR = r"[\p{L}\p{N}_]"
NOT_WORD_CHAR = r"[^\p{L}\p{N}_]"

# Unicode whitespace and the four ASCII separator control characters.
WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NOT_WHITESPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"

# The 32 ASCII punctuation marks, and the decimal digits of every script.
PUNCTUATION = r"\p{Punct}"
DIGIT = r"\p{Nd}"

# Matches a URL scheme, a two-label host (group 1) and plain path segments. The path quantifier is
# possessive because Java otherwise recurses per segment and overflows the stack on long paths.
LINK = rf"https?://((?:www[^\n])?{WORD_CHAR}+\.{WORD_CHAR}+)(?:/{WORD_CHAR}+)*+/?"
MENTION = rf"@({WORD_CHAR}+)"
HASHTAG = rf"#({WORD_CHAR}+)"

# Tokens retained by cleaning: three or more letters a-z, delimited by whitespace or string ends.
PLAIN_WORD = rf"(?<!{NOT_WHITESPACE})[a-z]{{3,}}(?!{NOT_WHITESPACE})"
