"""Fault injection that operators can enable to test ingestion recovery."""

from dataclasses import dataclass

READ, ENTITY_STEP, COMMIT = STEPS = ("read", "entities", "commit")


class WorkerStopped(Exception):
    """A simulated worker crash: ingestion aborts without recording any further state."""


@dataclass(frozen=True)
class InjectedFault:
    """An error injected just before a source's ``step``, or a simulated worker crash if ``stops_worker`` is set."""

    source: str
    step: str
    stops_worker: bool = False

    def __post_init__(self) -> None:
        if self.step not in STEPS:
            raise ValueError(f"step must be one of {', '.join(STEPS)}")

    def strike(self) -> None:
        error_cls = WorkerStopped if self.stops_worker else OSError
        raise error_cls(f"rehearsed fault in the {self.step} step of {self.source}")
