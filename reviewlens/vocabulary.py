"""Default keywords, categories and labels for the study.

Labels and terms share one pattern syntax: a term matches case-insensitively at the start of a word,
``*`` matches the rest of a word and a space matches any run of whitespace.
"""

from typing import NamedTuple

# The coding agents whose pull requests are studied.
AGENTS = ("OpenAI_Codex", "Copilot", "Devin", "Cursor", "Claude_Code")

# The repository languages that refactoring detectors can analyse.
LANGUAGES = ("Java", "Python")


class Keyword(NamedTuple):
    """A lexicon label with the category and refactoring type used in reports."""

    label: str
    category: str
    type: str


# Refactoring keywords. Matched labels are reported in this order.
LEXICON = (
    Keyword("Add*", "Changement structurel", "Ajout / extension"),
    Keyword("Chang*", "Changement structurel", "Modification / restructuration"),
    Keyword("Chang* the name", "Nommage / lisibilite", "Renommage"),
    Keyword("Cleanup", "Code mort / nettoyage", "Nettoyage de code"),
    Keyword("Clean* up", "Code mort / nettoyage", "Nettoyage de code"),
    Keyword("Code clarity", "Nommage / lisibilite", "Amelioration de lisibilite"),
    Keyword("Code clean*", "Code mort / nettoyage", "Nettoyage de code"),
    Keyword("Code organization", "Organisation du code", "Reorganisation du code"),
    Keyword("Code review", "Autre", "Autre / a verifier"),
    Keyword("Clean code", "Code mort / nettoyage", "Nettoyage de code"),
    Keyword("Creat*", "Changement structurel", "Creation / extraction"),
    Keyword("Customiz*", "Remplacement / migration", "Remplacement / adaptation"),
    Keyword(
        "Easier to maintain", "Nommage / lisibilite", "Amelioration de maintenabilite"
    ),
    Keyword("Encapsulat*", "Organisation du code", "Encapsulation"),
    Keyword("Enhanc*", "Autre", "Amelioration"),
    Keyword("Extend*", "Changement structurel", "Extension"),
    Keyword("Extract*", "Changement structurel", "Extraction"),
    Keyword("Fix*", "Autre", "Correction"),
    Keyword("Inlin*", "Changement structurel", "Inline"),
    Keyword("Improv*", "Autre", "Amelioration"),
    Keyword("Improv* code quality", "Code mort / nettoyage", "Amelioration de qualite"),
    Keyword("Introduc*", "Changement structurel", "Introduction de structure"),
    Keyword("Merg*", "Organisation du code", "Fusion"),
    Keyword("Modif*", "Autre", "Modification"),
    Keyword("Modulariz*", "Organisation du code", "Modularisation"),
    Keyword("Migrat*", "Remplacement / migration", "Migration"),
    Keyword("Mov*", "Organisation du code", "Deplacement"),
    Keyword("Organiz*", "Organisation du code", "Organisation"),
    Keyword("Polish*", "Nommage / lisibilite", "Polissage / finition"),
    Keyword("Reduc*", "Duplication / simplification", "Reduction / simplification"),
    Keyword("Refactor*", "Changement structurel", "Refactorisation"),
    Keyword("Refin*", "Nommage / lisibilite", "Raffinement"),
    Keyword("Remov*", "Code mort / nettoyage", "Suppression"),
    Keyword(
        "Remov* redundant code",
        "Duplication / simplification",
        "Suppression de duplication",
    ),
    Keyword("Renam*", "Nommage / lisibilite", "Renommage"),
    Keyword(
        "Remov* unused dependencies",
        "Code mort / nettoyage",
        "Suppression de dependances inutiles",
    ),
    Keyword("Reorganiz*", "Organisation du code", "Reorganisation"),
    Keyword("Replac*", "Remplacement / migration", "Remplacement"),
    Keyword("Restructur*", "Organisation du code", "Restructuration"),
    Keyword("Rework*", "Changement structurel", "Reecriture / rework"),
    Keyword("Rewrit*", "Changement structurel", "Reecriture"),
    Keyword("Simplif*", "Duplication / simplification", "Simplification"),
    Keyword("Split*", "Changement structurel", "Decoupage / split"),
)
LABELS = tuple(keyword.label for keyword in LEXICON)

# Two exceptions to the pattern syntax: whole-word terms, and words matched by their stem.
WHOLE_WORD_TERMS = ("cleanup",)
WORD_STEMS = {"dependencies": "dependenc*"}

# Fallback report values for labels outside the lexicon and for comments without labels.
OTHER_CATEGORY = "Autre"
OTHER_TYPE = "Autre / a verifier"
NO_CATEGORY = "Aucune"
NO_TYPE = "Aucun type detecte"

# Ordered rules that assign one category per comment: the first group with a matching term wins.
CATEGORY_RULES = {
    "Changements structurels": (
        "extract*",
        "inlin*",
        "split*",
        "merg*",
        "restructur*",
        "rework*",
        "rewrit*",
        "refactor*",
        "mov*",
        "migrat*",
        "modulariz*",
    ),
    "Nommage / lisibilité": (
        "renam*",
        "code clarity",
        "clean code",
        "code clean*",
        "easier to maintain",
        "simplif*",
        "refin*",
        "polish*",
        "organiz*",
    ),
    "Code mort / nettoyage": (
        "remov* unused dependenc*",
        "remov* redundant code",
        "cleanup",
        "clean* up",
        "remov*",
        "reduc*",
    ),
    "Organisation du code": (
        "code organization",
        "reorganiz*",
        "code review",
        "modif*",
        "organiz*",
    ),
    "Duplication": (
        "duplic*",
        "repeat*",
        "redundant*",
        "reuse*",
        "common*",
        "share*",
        "consolid*",
    ),
    "Remplacement / migration": (
        "replac*",
        "migrat*",
        "upgrad*",
        "switch*",
        "convert*",
        "transform*",
        "port*",
    ),
}
CATEGORIES = (*CATEGORY_RULES, OTHER_CATEGORY)

# The detected refactoring types that confirm a suggestion with a given label was applied.
EXPECTED_TYPES = {
    "Extract*": ("Extract Method", "Extract Class"),
    "Inlin*": ("Inline Method", "Inline Variable"),
    "Renam*": ("Rename Method", "Rename Variable"),
}

# Possible outcomes of a suggestion.
APPLIED_CONFIRMED = "Appliqué (confirmé)"
APPLIED_UNCONFIRMED = "Appliqué (non confirmé)"
NOT_APPLIED = "Non appliqué"
ABANDONED = "PR abandonnée"
OUTCOMES = (APPLIED_CONFIRMED, APPLIED_UNCONFIRMED, NOT_APPLIED, ABANDONED)

# Human annotation labels for whether a comment requests a refactoring.
YES = "OUI"
NO = "NON"
