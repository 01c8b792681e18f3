"""Check the vocabulary against a copy, since the reference SQL shares it and cannot catch typos."""

from reviewlens.vocabulary import CATEGORY_RULES, LEXICON

# Expected lexicon entries: label | category | type.
LABELS = """
Add* | Changement structurel | Ajout / extension
Chang* | Changement structurel | Modification / restructuration
Chang* the name | Nommage / lisibilite | Renommage
Cleanup | Code mort / nettoyage | Nettoyage de code
Clean* up | Code mort / nettoyage | Nettoyage de code
Code clarity | Nommage / lisibilite | Amelioration de lisibilite
Code clean* | Code mort / nettoyage | Nettoyage de code
Code organization | Organisation du code | Reorganisation du code
Code review | Autre | Autre / a verifier
Clean code | Code mort / nettoyage | Nettoyage de code
Creat* | Changement structurel | Creation / extraction
Customiz* | Remplacement / migration | Remplacement / adaptation
Easier to maintain | Nommage / lisibilite | Amelioration de maintenabilite
Encapsulat* | Organisation du code | Encapsulation
Enhanc* | Autre | Amelioration
Extend* | Changement structurel | Extension
Extract* | Changement structurel | Extraction
Fix* | Autre | Correction
Inlin* | Changement structurel | Inline
Improv* | Autre | Amelioration
Improv* code quality | Code mort / nettoyage | Amelioration de qualite
Introduc* | Changement structurel | Introduction de structure
Merg* | Organisation du code | Fusion
Modif* | Autre | Modification
Modulariz* | Organisation du code | Modularisation
Migrat* | Remplacement / migration | Migration
Mov* | Organisation du code | Deplacement
Organiz* | Organisation du code | Organisation
Polish* | Nommage / lisibilite | Polissage / finition
Reduc* | Duplication / simplification | Reduction / simplification
Refactor* | Changement structurel | Refactorisation
Refin* | Nommage / lisibilite | Raffinement
Remov* | Code mort / nettoyage | Suppression
Remov* redundant code | Duplication / simplification | Suppression de duplication
Renam* | Nommage / lisibilite | Renommage
Remov* unused dependencies | Code mort / nettoyage | Suppression de dependances inutiles
Reorganiz* | Organisation du code | Reorganisation
Replac* | Remplacement / migration | Remplacement
Restructur* | Organisation du code | Restructuration
Rework* | Changement structurel | Reecriture / rework
Rewrit* | Changement structurel | Reecriture
Simplif* | Duplication / simplification | Simplification
Split* | Changement structurel | Decoupage / split
"""

# Expected categories and their terms, in evaluation order. The first match takes precedence.
RULES = """
Changements structurels: extract*, inlin*, split*, merg*, restructur*, rework*, rewrit*,
refactor*, mov*, migrat*, modulariz*

Nommage / lisibilité: renam*, code clarity, clean code, code clean*, easier to maintain, simplif*,
refin*, polish*, organiz*

Code mort / nettoyage: remov* unused dependenc*, remov* redundant code, cleanup, clean* up,
remov*, reduc*

Organisation du code: code organization, reorganiz*, code review, modif*, organiz*

Duplication: duplic*, repeat*, redundant*, reuse*, common*, share*, consolid*

Remplacement / migration: replac*, migrat*, upgrad*, switch*, convert*, transform*, port*
"""


def test_lexicon_matches_expected_entries():
    assert [" | ".join(keyword) for keyword in LEXICON] == LABELS.strip().splitlines()


def test_category_rules_match_expected_terms_and_order():
    actual_rules = [
        f"{category}: {', '.join(terms)}" for category, terms in CATEGORY_RULES.items()
    ]
    assert actual_rules == [" ".join(rule.split()) for rule in RULES.split("\n\n")]
