"""Code-review analytics on PySpark.

Measures how often review comments on pull requests opened by coding agents ask for a
refactoring, and whether later commits deliver it.
"""

from reviewlens.scope import Scope
from reviewlens.session import build_session

__all__ = ["Scope", "build_session"]
