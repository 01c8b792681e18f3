"""Study scope configuration."""

from dataclasses import dataclass, replace

from reviewlens.vocabulary import AGENTS, LABELS, LANGUAGES


@dataclass(frozen=True)
class Scope:
    """The agents and languages a study covers, and the labels used to flag comments.

    ``detections_dir`` is a detector job output directory whose results are read in addition to the
    ``detector_runs`` table. ``fill_rule`` controls how missing commit timestamps are imputed:
    ``forward`` uses the nearest earlier event if there is one, while ``backward`` uses only the
    nearest later event.
    """

    agents: tuple[str, ...] = AGENTS
    languages: tuple[str, ...] = LANGUAGES
    labels: tuple[str, ...] = LABELS
    detections_dir: str | None = None
    fill_rule: str = "forward"

    def with_detections_in(self, output_dir: str) -> "Scope":
        """Return a copy with ``detections_dir`` defaulting to ``output_dir`` if it is unset."""
        return replace(self, detections_dir=self.detections_dir or output_dir)


DEFAULT_SCOPE = Scope()
