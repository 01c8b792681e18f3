"""Small test corpora. All text is synthetic."""

import random
import re
import string

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ko mi tu ren sol dra fe gu wyn lo pi".split()
_VOCABULARY = _SYLLABLES + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES
]

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key count copy block shard slot score labels spans leaks digest kept x group serial "
    "verdict document position peers N_WORDS Rule odd.name"
).split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(
        _VOCABULARY, [1 / (rank + 8) for rank in range(len(_VOCABULARY))], k=n_words
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with random vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(_VOCABULARY)
    return " ".join(words)


def lower(text):
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER_CASE)


def words_of(text):
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
    )


def collect_by_id(df, key="doc_id"):
    """Collect the rows into a dict indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "one\u00a0two\x1cthree\x85four",
    "Ünï ÇÖDÉ İ ß 漢字 🙂 \x00 nul",
    "a a a a a a a a a a a a a a a a a a a a a a a a",
    "line\nline\r\n\n \nline\n \n",
    "x" * 5000,
]
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None),
    (None, generate_text("no id", 60), "en", None),
    (-5, generate_text("long", 200_000), None, "web"),
    (20, generate_text("repeated", 60), "en", "web"),
    (20, generate_text("repeated", 60), "en", "web"),
    (20, generate_text("same id", 60), "", ""),
]
