"""Expressions that map verdicts to validation steps and outcomes."""

from eventsluice.functions.sql import first_match, literals
from eventsluice.verdicts import DISCARD_VERDICTS, VERDICTS


def verdict_to_step(verdict: str) -> str:
    """Return a verdict's position in the validation order, from 1 to 12 (``accepted``)."""
    return f"int(array_position(array({literals(VERDICTS)}), {verdict}))"


def step_to_verdict(step: str) -> str:
    """Invert ``verdict_to_step``; return null for a null step."""
    return f"get(array({literals(VERDICTS)}), int({step}) - 1)"


def verdict_to_outcome(verdict: str) -> str:
    """Return ``load`` if accepted, ``discard`` if a quality check failed, otherwise ``error``."""
    return first_match(
        [
            (f"{verdict} = 'accepted'", "'load'"),
            (f"{verdict} IN ({literals(DISCARD_VERDICTS)})", "'discard'"),
        ],
        "'error'",
    )
