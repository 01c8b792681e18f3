"""Source table schemas and column aliases."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """Schema specification for a source table.

    ``ddl`` declares the schema for streaming reads; stored tables may have additional columns.
    ``identity`` is the deduplication key. ``required`` and ``optional`` map each canonical column
    name to its accepted source names, in priority order.
    """

    ddl: str
    identity: tuple[str, ...] = ()
    required: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    optional: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    other_names: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """The declared type of each column."""
        return dict(column.split() for column in self.ddl.split(", "))


def _without_aliases(*columns: str) -> dict[str, tuple[str, ...]]:
    return {column: (column,) for column in columns}


# Accepted source column names for a pull request's repository, the author type and the verdict.
REPOSITORY_COLUMNS = ("repo_id", "base_repo_id", "repository_id")
AUTHOR_TYPE_COLUMNS = (
    "user_type",
    "user_type_comment",
    "user_type_inline",
    "author_association",
)
VERDICT_COLUMNS = ("consensus_final", "Consensus Final")

# Columns of the tagged-comment export, all of string type.
TAGGED_COLUMNS = (
    "pr_id",
    "id_inline",
    "agent",
    "html_url",
    "user_inline",
    "user_type_inline",
    "path",
    "body_inline",
    "matched_keywords",
)

TABLES = {
    "repository": TableSpec(
        "id long, full_name string, language string, stars int",
        identity=("id",),
        required=_without_aliases("id", "full_name", "language"),
    ),
    "pull_request": TableSpec(
        "id long, number long, repo_id long, agent string, user_login string, title string, "
        "body string, state string, merged boolean, created_at string, closed_at string, "
        "html_url string",
        identity=("id",),
        required={**_without_aliases("id", "agent"), "repo_id": REPOSITORY_COLUMNS},
        optional={"user_login": ("user_login", "user")},
    ),
    "pr_reviews": TableSpec(
        "id long, pr_id long, user_login string, state string, submitted_at string, body string",
        identity=("id",),
        required=_without_aliases("id", "pr_id"),
        optional={"user_login": ("user_login", "user")},
    ),
    "pr_review_comments": TableSpec(
        "id long, pull_request_review_id long, in_reply_to_id long, user_login string, "
        "user_type string, path string, body string, created_at string",
        identity=("id",),
        required={
            **_without_aliases("id", "pull_request_review_id", "body"),
            "user_type": AUTHOR_TYPE_COLUMNS,
        },
        optional={"user_login": ("user_login", "user")},
        other_names=("pr_review_comments_v2",),
    ),
    "pr_timeline": TableSpec(
        "seq long, pr_id long, event string, commit_id string, created_at string, actor string",
        identity=("seq",),
        required=_without_aliases("pr_id", "event", "commit_id", "created_at"),
    ),
    "pr_commits": TableSpec(
        "sha string, pr_id long, author string, message string",
        identity=("pr_id", "sha"),
        required=_without_aliases("sha", "pr_id"),
    ),
    "pr_commit_details": TableSpec(
        "sha string, pr_id long, path string, previous_path string, status string, "
        "additions int, deletions int",
        identity=("pr_id", "sha", "path"),
        required={**_without_aliases("sha", "pr_id"), "path": ("path", "filename")},
        optional={"previous_path": ("previous_path", "previous_filename")},
    ),
    "tagged_comments": TableSpec(
        ", ".join(f"{column} string" for column in TAGGED_COLUMNS),
        identity=("id_inline",),
        required=_without_aliases(*TAGGED_COLUMNS),
    ),
    "comment_annotations": TableSpec(
        "comment_id long, rater_a string, rater_b string, consensus_final string",
        required={**_without_aliases("comment_id"), "consensus_final": VERDICT_COLUMNS},
    ),
    "pr_annotations": TableSpec(
        "pr_id long, consensus_final string",
        required={**_without_aliases("pr_id"), "consensus_final": VERDICT_COLUMNS},
    ),
    "detector_runs": TableSpec(
        "run_id long, pr_id long, sha string, finished_at timestamp, content string",
        identity=("run_id",),
        required=_without_aliases("run_id", "pr_id", "sha", "finished_at", "content"),
    ),
    "detector_checkpoints": TableSpec(
        "checkpoint_id long, saved_at timestamp, content string",
        identity=("checkpoint_id",),
        required=_without_aliases("checkpoint_id", "saved_at", "content"),
    ),
}

# These tables do not exist until a detector has run, so they are read as empty when missing.
EMPTY_IF_ABSENT = ("detector_runs", "detector_checkpoints")
