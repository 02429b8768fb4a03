"""Column expressions shared by the sources, operators and plans."""

from cinerank.functions.columns import (
    ascii_blanks,
    digits_only,
    epoch_day,
    half_star_scale,
    hash_uniform,
    leaderboard_key,
    month_start,
    strip_blanks,
    usable_prediction,
)

__all__ = [
    "ascii_blanks",
    "digits_only",
    "epoch_day",
    "half_star_scale",
    "hash_uniform",
    "leaderboard_key",
    "month_start",
    "strip_blanks",
    "usable_prediction",
]
