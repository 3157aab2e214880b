"""Porter stemmer, following the original rules in M. F. Porter, "An algorithm for suffix stripping" (1980)."""

from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.sql import ColumnOrName

# Suffix replacement rules, grouped by their step in the paper.
_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEM_CACHE_SIZE = 1 << 18


def stem_tokens(tokens: ColumnOrName) -> Column:
    """Stem every element of a non-null array of lowercase tokens.

    Each task caches the stems of distinct tokens and looks up repeats in Arrow, so no shuffle is needed.
    """
    return F.arrow_udf(_stem_batches, "array<string>")(tokens)


def stem(word: str) -> str:
    """Return the stem of a lowercase token. Tokens of one or two characters are returned unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_verb_ending(_replace_suffix(word, _STEP_1A, least_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _STEP_2, least_measure=1)
    word = _replace_suffix(word, _STEP_3, least_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _STEP_4, least_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
    for batch in batches:
        tokens = batch.flatten().dictionary_encode()
        stems = pa.array(
            map(cached_stem, tokens.dictionary.to_pylist()), tokens.dictionary.type
        )
        offsets = pc.subtract(batch.offsets, batch.offsets[0])
        yield pa.ListArray.from_arrays(offsets, stems.take(tokens.indices))


def _consonant_vowel_pattern(word: str) -> str:
    """Encode vowels as `v` and all other characters as `c`; `y` counts as a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Return whether `word` is a short stem like `hop` or `fil`, for which a final `e` is kept or restored."""
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: Mapping[str, str], least_measure: int) -> str:
    """Replace the longest matching suffix if the remaining stem's Porter measure is at least `least_measure`."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    return base + rules[suffix] if suffix and _measure(base) >= least_measure else word


def _strip_verb_ending(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, least_measure=1)
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    ends_with_double_consonant = base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(
        base
    ).endswith("c")
    return base[:-1] if ends_with_double_consonant and base[-1] not in "lsz" else base
