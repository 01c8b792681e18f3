"""Extract the repository name and PR number from a pull request URL."""

import os
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import strip

DEFAULT_HOST = "github.com"
HOST_ENV_VAR = "REVIEWLENS_HOST"

# Captures the last path segment if it follows "pull", otherwise the one after the first "pull".
_PR_NUMBER_PATTERN = r"(?s)\A(?:(?:.*/)?pull/(?=[^/]+/*\z)|(?:.*?/)??pull/)([^/]*)"


def repository_name(url: Column | str, host: str | None = None) -> Column:
    """Extract ``owner/name`` from a URL whose authority contains ``host``, else an empty string.

    ``host`` defaults to the environment variable named by ``HOST_ENV_VAR``, then ``DEFAULT_HOST``.
    """
    host = host or os.environ.get(HOST_ENV_VAR, DEFAULT_HOST)
    pattern = rf"\A[^/]*/[^/]*/[^/]*{re.escape(host)}[^/]*/([^/]*/[^/]*)"
    return F.regexp_extract(strip(url), pattern, 1)


def pull_request_number(url: Column | str) -> Column:
    """Extract the raw PR number with any ``#`` or ``?`` suffix, or an empty string if absent."""
    return F.regexp_extract(strip(url), _PR_NUMBER_PATTERN, 1)
