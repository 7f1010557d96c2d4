"""Answer-speed analytics for question-and-answer sites, on Apache Spark."""

from answerpace.operators.leaderboard import build_leaderboard
from answerpace.rules import DEFAULT, SINGLE_FILE, STAGED, WHOLE_SECONDS, Rules

__all__ = [
    "DEFAULT",
    "SINGLE_FILE",
    "STAGED",
    "WHOLE_SECONDS",
    "Rules",
    "build_leaderboard",
]
