"""Classify comment authors as humans or bots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import SPACE, or_empty

# Substrings that identify a bot login.
BOT_LOGIN_PATTERN = r"\[bot\]|github-actions"


def is_human_type(user_type: Column | str) -> Column:
    """Return whether the author type is ``user``, ignoring case and surrounding whitespace."""
    return _matches_user_type(user_type, "user")


def is_bot_type(user_type: Column | str) -> Column:
    """Return whether the author type is ``bot``, ignoring case and surrounding whitespace."""
    return _matches_user_type(user_type, "bot")


def declared_type(user_type: Column | str) -> Column:
    """Normalize the author type to ``human`` or ``bot``, or ``other`` if unknown or null."""
    return (
        F.when(is_human_type(user_type), "human")
        .when(is_bot_type(user_type), "bot")
        .otherwise("other")
    )


def has_bot_login(login: Column | str) -> Column:
    """Return whether the login matches the case-sensitive bot pattern; false for null."""
    return or_empty(login).rlike(BOT_LOGIN_PATTERN)


def _matches_user_type(user_type: Column | str, expected_type: str) -> Column:
    return or_empty(user_type).rlike(rf"\A{SPACE}*(?iu:{expected_type}){SPACE}*\z")
