"""Run an external detector in a child process so that a hang or crash fails only one call."""

import contextlib
import json
import multiprocessing
import os
import signal
import subprocess
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from multiprocessing.connection import Connection

# Takes a repository's full name and a PR number or commit SHA, and returns a document as a JSON
# string or a mapping. It may raise TimeoutError to report its own timeout.
Detector = Callable[[str, int | str], str | Mapping]


@dataclass(frozen=True)
class CommandDetector:
    """A detector that runs a command-line tool and reads the document from its stdout.

    The ``{repository}`` and ``{target}`` placeholders are replaced with the call arguments. These
    values come from the input data, so do not embed them in a script that a shell interprets.
    """

    command: Sequence[str]

    def __call__(self, repository: str, target: int | str) -> str:
        args = [
            arg.replace("{target}", str(target)).replace("{repository}", repository)
            for arg in self.command
        ]
        result = subprocess.run(
            args, capture_output=True, encoding="utf-8", errors="replace"
        )
        if result.returncode:
            raise RuntimeError(f"exit status {result.returncode}: {result.stderr}")
        return result.stdout


class Sandbox:
    """A child process that serves detector calls and is killed when a call times out."""

    def __init__(self, detector: Detector, timeout: float):
        self._detector = detector
        self._timeout = timeout
        self._process = None
        self._pipe = None

    def call(self, repository: str, target: int | str) -> tuple[str, str]:
        """Return ``("detected", document)``, ``("error", reason)`` or ``("timeout", reason)``."""
        if self._process is None:
            self._start()
        try:
            self._pipe.send((repository, target))
            if self._pipe.poll(self._timeout):
                return self._pipe.recv()
            failure = "timeout", f"no answer within {self._timeout} seconds"
        except (EOFError, OSError):
            failure = "error", "the detector's process died"
        self.close()
        return failure

    def close(self) -> None:
        """Kill the child's process group, including any subprocesses it spawned."""
        if self._process is not None:
            with contextlib.suppress(ProcessLookupError):
                os.killpg(self._process.pid, signal.SIGKILL)
            self._process.join()
            self._pipe.close()
            self._process = None

    def _start(self) -> None:
        context = multiprocessing.get_context("fork")
        self._pipe, child_conn = context.Pipe()
        self._process = context.Process(target=self._serve, args=(child_conn,))
        self._process.start()
        os.setpgid(self._process.pid, self._process.pid)
        child_conn.close()

    def _serve(self, child_conn: Connection) -> None:
        self._pipe.close()
        with contextlib.suppress(EOFError, OSError):
            while True:
                child_conn.send(self._attempt(*child_conn.recv()))

    def _attempt(self, repository: str, target: int | str) -> tuple[str, str]:
        try:
            document = self._detector(repository, target)
            text = document if isinstance(document, str) else json.dumps(document)
            # Invalid Unicode must fail here rather than when the whole batch is written.
            return "detected", text.encode().decode()
        except (TimeoutError, subprocess.TimeoutExpired) as exc:
            return "timeout", repr(exc)
        except Exception as exc:
            return "error", repr(exc)
