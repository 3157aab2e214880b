"""Small test corpora and reference implementations for the operators. All text is synthetic."""

import random
import re
import string

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "score",
    "size",
    "kept",
    "items",
    "salt",
    "node",
    "a.b",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni ma mu ru se".split(),
    "bb": "sch ung ver ein lich keit ß ü st ge be ach".split(),
    "cc": "eau oi ment é è que ou ier ç le pa vi".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "\n\n",
    "12 345",
    "---",
    "x",
    "Élan ÉLAN élan 😷",
    "a\x00b\x1cc\x0bd\r\n",
]


def generate_text(seed, n_words, lang="aa"):
    """Generate `n_words` random words in a synthetic language."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Apply `n_edits` random word substitutions, insertions or deletions to a text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**6)}"
        words[i : i + 1] = rng.choice([[new_word], [words[i], new_word], []])
    return " ".join(words)


def make_document_records(texts, **fields):
    """Build one document record per text, with sequential IDs starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, **fields} for doc_id, text in enumerate(texts)
    ]


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that exercise name collisions."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return create_df(
        spark,
        [dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine") | row for row in rows],
        f"{DOCUMENTS_SCHEMA}, {extra_ddl}",
    ).coalesce(2)


def spaced_words(text, lower=True):
    """Tokenize on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def plain_words(text):
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
