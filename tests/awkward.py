"""Small synthetic source tables with many ties, nulls, duplicates, orphan keys and unusual text.

The data is skewed: one PR holds about a third of the rows of every table. All logins, comments and
detector output here, including the deliberately malformed documents, are synthetic test data.
"""

import datetime
import json
import random

from reviewlens.vocabulary import AGENTS, LABELS

HOT_PR_ID = 1

PHRASES = (
    "Please extract this",
    "RENAME it",
    "inline and change  the\nname",
    "clean\xa0up",
    "cleanups",
    "Cleanup.",
    "remove unused dependency",
    "code organization",
    "fix the duplicate",
    "replace it",
    "wrong address",
    "auto_fix",
    "éadd",
    "𝐀add",
    "😀add",
    "prefix",
    "duplicate",
    "looks good",
    "modify\x1fcode\x1creview",
    'say "NA", \\ ok\r\n',
    "\x00\x0b",
    "simplify and move",
    "了解",
)
PATHS = (
    "a.py",
    "a.py",
    "b.py",
    "B.py",
    " c.py ",
    "é.java",
    "😀.py",
    "\uffee.py",
    "",
    None,
)
AGENT_TEXTS = ("Copilot", "Devin", "Devin ", "copilot") * 9 + ("a.`b", "", None)
LOGINS = ("ann", " ann ", "Ann", "bob", "ci[bot]", "github-actions", "tob", "", None)
USER_TYPES = ("User", "User", " user\xa0", "Bot", "BOT\t", "Organization", "", None)
REFACTORING_TYPES = (
    "Extract Method",
    "Rename Variable",
    "Inline Method",
    "Move Class",
    "",
    None,
)
INVALID_TIMESTAMPS = (
    None,
    None,
    "",
    "unknown",
    "2025-02-30T00:00:00Z",
    "2025-03-01 10:00:00",
    "2025-03-01",
    "2025-03-01T10:00:00",
    "2025-03-01T10:00:00.5Z",
    "2025-03-01T10:00:00Z\n",
    "2025-03-01T24:00:00Z",
)
URLS = (
    "https://forge.example/o/r/pull/7",
    " https://forge.example/o/pull/pull/7/files ",
    "https://api.forge.example/o/r/pull/7#x//",
    "forge.example/o/r/pull/7",
    "pull//3",
    "pull/",
    "https://other.example/o/r/pull/8",
    "https://forge.example/o",
    "https://forge.example/o/",
    None,
)
MALFORMED_JSON = (
    None,
    "",
    "busy",
    '{"commits": [',
    "[]",
    "null",
    "{} {}",
    "{}]",
    "{'commits': []}",
)


def generate_edge_case_tables(seed):
    """Generate the source tables as a mapping from table name to a list of row dicts."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_pr_id():
        return HOT_PR_ID if rng.random() < 1 / 3 else rng.randint(-2, 32)

    def random_sha(pr_id):
        owner_pr_id = pr_id + choice((0,) * 14 + (1,))
        return f"{rng.randrange(16 if pr_id == HOT_PR_ID else 3):x}a{owner_pr_id}"

    def random_timestamp(valid_rate=0.8):
        if rng.random() > valid_rate:
            return choice(INVALID_TIMESTAMPS)
        day = choice(("01-31", "03-28", "03-31", "04-01", "07-01"))
        return f"2025-{day}T{choice(('00', '23'))}:00:00{choice(('Z', 'Z', '+01:00', '-01:00'))}"

    def random_parent_id(comment_id):
        return (
            comment_id - 1
            if comment_id > 320
            else choice((None, 3, rng.randint(-9, 400)))
        )

    def random_datetime():
        return datetime.datetime(
            2025, 8, rng.randint(1, 3), tzinfo=datetime.timezone.utc
        )

    def random_body():
        return (
            None
            if rng.random() < 0.05
            else " ".join(rng.sample(PHRASES, rng.randint(0, 2)))
        )

    def random_nullable_list(factory, max_size):
        return choice(
            (None, *[[factory() for _ in range(rng.randint(0, max_size))]] * 9)
        )

    def make_document(pr_id):
        def make_locations():
            return random_nullable_list(
                lambda: choice(({}, *({"filePath": path} for path in PATHS))), 3
            )

        def make_refactoring():
            sides = {
                "leftSideLocations": make_locations(),
                "rightSideLocations": make_locations(),
            }
            return {
                "type": choice(REFACTORING_TYPES),
                "description": choice(("x", 'y "é"', None)),
                **sides,
            }

        def make_commit():
            return {
                "sha1": random_sha(pr_id),
                "refactorings": random_nullable_list(make_refactoring, 3),
            }

        return {"commits": random_nullable_list(make_commit, 3)}

    def maybe_corrupt(text):
        return choice(MALFORMED_JSON + (text[:-1],)) if rng.random() < 0.25 else text

    def make_checkpoint():
        keys = [
            choice((random_pr_id(), random_pr_id(), f"0{random_pr_id()}", "unknown"))
            for _ in range(rng.randint(0, 5))
        ]
        entries = (
            f'"{key}": {json.dumps(choice((None, {}, make_document(2))))}'
            for key in keys
        )
        return "{" + ", ".join(entries) + "}"

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(all_rows, len(all_rows))

    ratings = ("OUI", "OUI", "OUI", "NON", "NON", "NON", "oui", " NON", None)
    commits = sorted(
        {(pr_id, random_sha(pr_id)) for pr_id in (random_pr_id() for _ in range(150))}
    )
    events = ("committed",) * 8 + ("commented",) * 6 + ("Committed", "merged", "closed")
    languages = ("Java", "Python", "Java", "Python", "java", "", None, *"ABCDEFGH")
    return {
        "repository": [
            {"id": i, "full_name": f"o/r{i % 3}", "language": language}
            for i, language in enumerate(languages)
        ],
        "pull_request": [
            {
                "id": pr_id,
                "number": rng.randint(1, 40),
                "repo_id": (
                    0
                    if pr_id == HOT_PR_ID
                    else choice((*range(4),) * 6 + (*range(17), None))
                ),
                "agent": (
                    "Devin"
                    if pr_id == HOT_PR_ID
                    else choice(AGENTS * 4 + ("copilot", "", None))
                ),
                "title": random_body(),
                "body": choice((random_body(), "\x00" * 9 + "😀" * 32_770)),
                "merged": choice((True, False, None)),
                "created_at": random_timestamp(),
                "closed_at": random_timestamp(),
                "html_url": choice(URLS),
            }
            for pr_id in range(-2, 30)
        ],
        "pr_reviews": [
            {
                "id": i,
                "pr_id": random_pr_id(),
                "submitted_at": random_timestamp(),
                "body": random_body(),
            }
            for i in range(120)
        ],
        "pr_review_comments": with_duplicates(
            [
                {
                    "id": i,
                    "pull_request_review_id": choice((None, *range(124))),
                    "in_reply_to_id": random_parent_id(i),
                    "user_login": choice(LOGINS),
                    "user_type": choice(USER_TYPES),
                    "path": choice(PATHS),
                    "body": random_body(),
                    "created_at": random_timestamp(),
                }
                for i in range(-5, 400)
            ]
        ),
        "pr_timeline": [
            {
                "seq": seq,
                "pr_id": choice((pr_id,) * 12 + (None,)),
                "event": choice(events),
                "commit_id": choice((random_sha(pr_id),) * 5 + (None,)),
                "created_at": random_timestamp(
                    valid_rate=0.1 if pr_id % 4 == 1 else 0.5
                ),
            }
            for seq, pr_id in (
                (seq, random_pr_id())
                for seq in rng.sample(range(-(10**12), 10**12), 500)
            )
        ],
        "pr_commits": with_duplicates(
            [{"pr_id": pr_id, "sha": sha} for pr_id, sha in commits]
        ),
        "pr_commit_details": with_duplicates(
            [
                {
                    "pr_id": pr_id,
                    "sha": sha,
                    "path": path,
                    "previous_path": choice(PATHS + (None,) * 50),
                    "additions": choice((None, 1, 2**31 - 1)),
                    "deletions": choice((None, 5)),
                }
                for pr_id, sha in commits
                for path in rng.sample(PATHS[1:], 3)
            ]
        ),
        "tagged_comments": with_duplicates(
            [
                {
                    "pr_id": choice((str(random_pr_id()),) * 8 + (" 9", "", None)),
                    "id_inline": str(i),
                    "agent": choice(AGENT_TEXTS),
                    "html_url": choice(URLS),
                    "user_inline": choice(LOGINS),
                    "user_type_inline": choice(USER_TYPES),
                    "path": choice(PATHS),
                    "body_inline": random_body(),
                    "matched_keywords": choice(
                        (
                            None,
                            "",
                            " ;",
                            "Zzz; fix*;Fix*;Fix*",
                            ";".join(rng.sample(LABELS, 2)),
                        )
                    ),
                }
                for i in range(150)
            ]
        ),
        "comment_annotations": with_duplicates(
            [
                {
                    "comment_id": rng.randint(-5, 420),
                    "rater_a": choice(ratings),
                    "rater_b": choice(ratings),
                    "consensus_final": choice(ratings),
                }
                for _ in range(400)
            ]
        ),
        "detector_runs": [
            {
                "run_id": i,
                "pr_id": pr_id,
                "sha": choice((None, random_sha(pr_id))),
                "finished_at": random_datetime(),
                "content": maybe_corrupt(
                    json.dumps(make_document(pr_id), indent=choice((None, 1)))
                ),
            }
            for i, pr_id in ((i, random_pr_id()) for i in range(90))
        ],
        "detector_checkpoints": [
            {
                "checkpoint_id": i,
                "saved_at": random_datetime(),
                "content": maybe_corrupt(make_checkpoint()),
            }
            for i in range(20)
        ],
        "pr_annotations": with_duplicates(
            [
                {"pr_id": random_pr_id(), "consensus_final": choice(ratings)}
                for _ in range(90)
            ]
        ),
    }
