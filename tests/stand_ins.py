"""A fake text model that logs calls to a file so tests can count them across processes."""

import time
from pathlib import Path

from tenderlake.models.function import FunctionModel
from tenderlake.models.labeller import Labeller


class CountingModel:
    """Fake model that echoes the notice text.

    Prompts containing 'broken' always fail; those containing 'flaky' fail on the first attempt.
    """

    def __init__(self, log_dir: Path, calls_per_second: float | None = None) -> None:
        log = self.log = log_dir / "calls.log"
        log.touch()

        def respond(prompt: str) -> str:
            with log.open("a") as file:
                file.write(f"{time.time()} {prompt}\n")
            if "broken" in prompt or (
                "flaky" in prompt and log.read_text().count(prompt) == 1
            ):
                raise RuntimeError("refused")
            return prompt

        self.labeller = Labeller(
            FunctionModel(respond, calls_per_second), template="{text}"
        )

    @property
    def prompts(self) -> list[str]:
        return sorted(
            line.partition(" ")[2] for line in self.log.read_text().splitlines()
        )

    @property
    def times(self) -> list[float]:
        return sorted(
            float(line.partition(" ")[0]) for line in self.log.read_text().splitlines()
        )
