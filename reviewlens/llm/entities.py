"""Detect personally identifiable information (PII) in text with native Spark expressions.

A *mention* consists of an optional cue (a prefix that is preserved) and a value to replace.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. A name is replaced by another from the same group.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma "
        "Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía "
        "Margaret Maria Marie Mary María Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah "
        "Sofia Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel "
        "David Diego Francisco François George Hans Jacques James Javier John Joseph José Juan "
        "Jürgen Kevin Klaus Luis Lukas Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre "
        "Richard Robert Stefan Steven Thomas William Wolfgang"
    ),
    (
        "Cyrillic",
        "female",
    ): "Алина Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Sir Herr Frau Monsieur Madame Mme Señor Señora Sra"
# Words preserved within a name or an address: name particles and street types.
PARTICLES = "da de del della der des di du la le van von"
STREETS_AFTER_NAME = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive"
STREETS_BEFORE_NAME = "rue avenue boulevard Rue Calle Avenida"
STREET_SUFFIXES = "straße strasse gasse allee platz weg"
BIRTH_CUES = (
    "born on|born|date of birth|dob|geboren am|née le|né le|nacido el|nacida el"
)
NAME = "name"
STREET = "street"
BIRTH_DATE = "birth_date"


class EntityPattern(NamedTuple):
    """One format of an entity type. ``cue`` and ``value`` are Java regexes with no capture groups."""

    kind: str
    cue: str
    value: str


def any_of(words: str) -> str:
    """Build a regex that matches any of the space-separated words."""
    return f"(?:{'|'.join(words.split())})"


_ALNUM = r"\p{L}\p{N}"
_WORD_START = rf"(?<![{_ALNUM}])"
_END = rf"(?![{_ALNUM}])"
_LOWER = "[a-zß-öø-ÿ]"
_OPENING_WORDS = " ".join(
    [*(cue.split()[0] for cue in BIRTH_CUES.split("|")), STREETS_BEFORE_NAME]
)
# The only all-lowercase words that can start a mention are in _OPENING_WORDS. Rejecting the rest up
# front avoids trying every pattern at most positions in the text.
_PLAIN_WORD = rf"(?!{any_of(_OPENING_WORDS)} ){_LOWER}*[.,]?\s[^=]"
_START = f"(?<!{_LOWER})(?!{_PLAIN_WORD}){_WORD_START}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"(?::{_HEX}{{1,4}})"
_SECRET_CHAR = r"""[^\s"',;&]"""
_SECRET_WORDS = (
    "(?i:password|passwd|passwort|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
_NAME_WORD = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_PARTICLES = f"(?:{any_of(PARTICLES)} ){{0,2}}"
_STREET_NAME = f"{any_of(STREETS_BEFORE_NAME)}(?: {_PARTICLES}{_NAME_WORD}){{1,3}}"
_HOUSE_NUMBER = r"\d{1,4}(?![.:-]\w| \d{3,4}\b|@)"
_BIRTH_WORDS = f"(?i:{BIRTH_CUES})"
_YEAR = r"(?:19|20)\d\d"

# Order matters: if several patterns match at the same position, the first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
    ),
    EntityPattern(
        "secret",
        rf"""{_SECRET_WORDS}["']?(?: ?= ?|: ?(?=["']|{_SECRET_CHAR}{{0,63}}\d))["']?""",
        f"{_SECRET_CHAR}{{5,}}[{_ALNUM}]",
    ),
    EntityPattern("secret", "A[KS]IA", "[A-Z0-9]{16}"),
    EntityPattern("secret", "(?:Bearer )?eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    EntityPattern(
        "secret",
        "gh[pousr]_|xox[abpr]-|[sr]k_(?:live|test)_|sk-|AIza|Bearer ",
        r"[\w-]{20,}",
    ),
    EntityPattern(
        "secret", r"PRIVATE KEY-----\r?\n", r"[A-Za-z0-9+/=\r\n]{40,}[A-Za-z0-9=]"
    ),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
    ),
    EntityPattern(
        "card",
        r"(?<!\d[.,])",
        r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    ),
    EntityPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("mac", "", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX})"),
    EntityPattern(
        "ipv6", "", rf"{_HEX}{{4}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})"
    ),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone",
        r"\+\d{1,3}[ .-]|\+[17]|\+\d\d",
        r"\(?\d{1,4}\)?(?:[ .-]?\d){6,10}(?!\.\d)",
    ),
    EntityPattern(
        BIRTH_DATE,
        f"{_BIRTH_WORDS}:? ",
        rf"{_YEAR}-\d\d-\d\d|\d\d(?:\.\d\d\.|/\d\d/){_YEAR}",
    ),
    EntityPattern(
        STREET, "", rf"\d{{1,5}}(?: {_NAME_WORD}){{1,3}} {any_of(STREETS_AFTER_NAME)}"
    ),
    EntityPattern(
        STREET, "", rf"\d{{1,4}},? {_STREET_NAME}|{_STREET_NAME},? {_HOUSE_NUMBER}"
    ),
    EntityPattern(
        STREET,
        "",
        rf"\p{{Lu}}\p{{Ll}}{{5,30}}+(?= \d)(?<={any_of(STREET_SUFFIXES)}) {_HOUSE_NUMBER}",
    ),
)

_IDENTIFIERS = "|".join(
    f"(?:{entity.cue})(?:{entity.value})" for entity in ENTITY_PATTERNS
)
_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE = rf"{any_of(TITLES)}\.? "
_BETWEEN_NAMES = rf"(?:\p{{Lu}}\. ){{0,3}}{_PARTICLES}"
_TWO_CAPITALS = rf"(?=\p{{Lu}}\p{{Ll}}++\.? {_PARTICLES}\p{{Lu}})"
_PERSON_CUE = f"(?:(?:{_TITLE}){{1,3}}+|(?=(?:{_GIVEN_NAME_PATTERN}) ))"
_NAME_PART = f"{_BETWEEN_NAMES}{_NAME_WORD}"
# A longer run of capitalized words is treated as a heading rather than part of the name.
_LAST_PART = rf"(?: (?!{_TITLE}){_NAME_PART}(?! \p{{Lu}}))?"
_FULL_NAME = f"{_TWO_CAPITALS}{_PERSON_CUE}((?:(?:{_GIVEN_NAME_PATTERN}) ){{0,3}}{_NAME_PART}{_LAST_PART})"


def has_entity(text: Column) -> Column:
    """Return whether the text contains any PII mention."""
    return text.rlike(f"{_START}(?:{_IDENTIFIERS}|{_FULL_NAME}){_END}")


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every mention in the text.

    A person is detected by a title or a known given name followed by a capitalized word. Each word
    of that name then counts as a mention anywhere in the text, even on its own or before the full
    name appears. Initials and particles are preserved.
    """
    full_names = F.regexp_extract_all(text, F.lit(f"{_START}{_FULL_NAME}{_END}"), 1)
    name_words = F.array_distinct(
        F.regexp_extract_all(F.array_join(full_names, " "), F.lit(_NAME_WORD), 0)
    )
    longer_first = F.sort_array(name_words, asc=False)
    alternatives = F.concat_ws("|", F.lit(_IDENTIFIERS), longer_first)
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind`` and ``value``; text before the value is the cue."""
    result = F.struct(F.lit(NAME).alias("kind"), mention.alias("value"))
    for entity in reversed(ENTITY_PATTERNS):
        pattern = rf"\A(?:{entity.cue})({entity.value})\z"
        value = F.regexp_extract(mention, pattern, 1).alias("value")
        parsed = F.struct(F.lit(entity.kind).alias("kind"), value)
        result = F.when(mention.rlike(pattern), parsed).otherwise(result)
    return result
