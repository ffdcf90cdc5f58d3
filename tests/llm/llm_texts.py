"""Random prose for tests."""

from __future__ import annotations

import random

WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("dar", "fen", "gil", "tos", "rup") for c in ("", "a", "en", "ing", "ol")]


def prose(seed: int, n: int) -> str:
    """``n`` random words, made up for the test."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))
