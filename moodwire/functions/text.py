"""Clean and tokenize post text.

The two cleaning functions intentionally differ. `clean_for_counts` removes repost markers and preserves
whitespace. `clean_for_training` normalizes whitespace, removes emoji and keeps `RT`.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.sql import ColumnOrName

# Match runs of Unicode whitespace and non-whitespace. With (?U), Java's \s misses only the four ASCII
# separators; listing all the ranges explicitly makes matching ten times slower.
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
# Patterns removed during cleaning: user mentions, links (up to the next whitespace) and emoji.
MENTION_PATTERN = r"@[A-Za-z0-9]+"
LINK_PREFIX_PATTERN = r"(?:@|htt://|https?://|www)"
EMOJI_PATTERN = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}]"

# The 179 English stop words, in alphabetical order.
STOP_WORDS = tuple("""
    a about above after again against ain all am an and any are aren aren't as at be because been before
    being below between both but by can couldn couldn't d did didn didn't do does doesn doesn't doing don
    don't down during each few for from further had hadn hadn't has hasn hasn't have haven haven't having
    he her here hers herself him himself his how i if in into is isn isn't it it's its itself just ll m ma
    me mightn mightn't more most mustn mustn't my myself needn needn't no nor not now o of off on once only
    or other our ours ourselves out over own re s same shan shan't she she's should should've shouldn
    shouldn't so some such t than that that'll the their theirs them themselves then there these they this
    those through to too under until up ve very was wasn wasn't we were weren weren't what when where which
    while who whom why will with won won't wouldn wouldn't y you you'd you'll you're you've your yours
    yourself yourselves
    """.split())


def strip_mentions(text: ColumnOrName) -> Column:
    """Remove `@` followed by ASCII letters and digits, including inside email addresses."""
    return F.regexp_replace(text, MENTION_PATTERN, "")


def strip_links(text: ColumnOrName) -> Column:
    """Remove everything from a URL scheme, `www` or a remaining `@` up to the next whitespace, even mid-word."""
    # The first-character lookahead avoids trying all four alternatives at most positions.
    return F.regexp_replace(text, f"(?=[@hw]){LINK_PREFIX_PATTERN}{TOKEN_PATTERN}", "")


def strip_emoji(text: ColumnOrName) -> Column:
    """Remove emoji (pictographs and dingbats)."""
    return F.regexp_replace(text, EMOJI_PATTERN, "")


def strip_repost_marker(text: ColumnOrName) -> Column:
    """Remove every `RT`, including inside words: `ALERT` becomes `ALE`."""
    return F.replace(text, F.lit("RT"))


def normalize_hashtags(text: ColumnOrName) -> Column:
    """Convert hashtags to plain words: `#stay_safe` becomes `stay safe`."""
    return F.replace(F.replace(text, F.lit("#")), F.lit("_"), F.lit(" "))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of Unicode whitespace to a single space."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def clean_for_counts(text: ColumnOrName) -> Column:
    """Remove mentions, links and repost markers, and normalize hashtags."""
    return strip_repost_marker(normalize_hashtags(strip_links(strip_mentions(text))))


def clean_for_training(text: ColumnOrName) -> Column:
    """Remove mentions, links and emoji, and normalize whitespace and hashtags."""
    return normalize_hashtags(
        strip_emoji(normalize_whitespace(strip_links(strip_mentions(text))))
    )


def split_on_space(text: ColumnOrName) -> Column:
    """Split on single spaces, keeping empty tokens. Line breaks are not delimiters."""
    return F.split(text, " ")


def split_on_white_space(text: ColumnOrName) -> Column:
    """Split on Unicode whitespace into non-empty tokens, keeping punctuation."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def contains_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of `keywords` as a whole word, ignoring ASCII case.

    The keyword `covid19` matches `#COVID19` and `covid19,` but not `covid19_update` or `postcovid19`.
    """
    keyword_pattern = "|".join(map(re.escape, keywords))
    if not keyword_pattern:
        return F.lit(False)
    return F.rlike(text, F.lit(f"(?i)(?<![a-z0-9_])(?:{keyword_pattern})(?![a-z0-9_])"))
