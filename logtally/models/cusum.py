"""Two-sided CUSUM detection of level shifts in a url's daily hits (Page, 1954).

The upper sum accumulates daily hits above a tolerance band around the baseline, and the lower sum
accumulates the shortfall below it. Both are floored at 0. An abrupt change is therefore detected
immediately, and a gradual drift after several days.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from statistics import median_low
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CusumConfig:
    """Parameters of the CUSUM detector.

    The baseline is the low median of daily hits over the preceding ``baseline_days``. The tolerance band
    extends ``tolerance * baseline + slack`` hits to either side of it. A cumulative sum that exceeds
    ``baseline + alarm`` emits a level shift and is reset.
    """

    baseline_days: int = 7
    tolerance: float = 0.5
    slack: float = 1.0
    alarm: float = 5.0

    def __post_init__(self) -> None:
        if (
            self.baseline_days < 1
            or self.slack <= 0
            or min(self.tolerance, self.alarm) < 0
        ):
            raise ValueError(
                "baseline_days and slack must be positive, and tolerance and alarm not negative"
            )


class LevelShift(NamedTuple):
    """A cumulative sum exceeding its threshold on ``day``, given in days since the Unix epoch."""

    day: int
    direction: str
    hits: int
    usual_hits: int
    score: float


@dataclass
class CusumState:
    """Per-url state: the next ``day`` to evaluate, both cumulative sums, and the daily ``hits`` still needed."""

    day: int
    up: float = 0.0
    down: float = 0.0
    hits: dict[int, int] = field(default_factory=dict)

    @property
    def is_idle(self) -> bool:
        """Whether the state is empty, i.e. equivalent to that of an unseen url."""
        return not (self.hits or self.up or self.down)

    def judge_until(self, end_day: int, config: CusumConfig) -> list[LevelShift]:
        """Evaluate all days before ``end_day`` and return their shifts, skipping no-op stretches in one step."""
        shifts = []
        while self.day < end_day:
            if (
                self.up
                or self.down
                or self.day in self.hits
                or self._has_usual_level(config)
            ):
                shifts += self._judge_day(config)
            else:
                self.day = min([end_day] + [day for day in self.hits if day > self.day])
                self.hits = {
                    day: hits
                    for day, hits in self.hits.items()
                    if day >= self.day - config.baseline_days
                }
        return shifts

    def next_eventful_day(self, config: CusumConfig) -> int:
        """Return the first day that emits a shift or leaves the state idle, assuming no further hits."""
        simulated = replace(self, hits=dict(self.hits))
        while not (
            simulated.judge_until(simulated.day + 1, config) or simulated.is_idle
        ):
            pass
        return simulated.day - 1

    def _has_usual_level(self, config: CusumConfig) -> bool:
        """Return whether the baseline is positive. If not, days without hits cannot increase it or either sum."""
        return (
            len([day for day in self.hits if day < self.day])
            > config.baseline_days // 2
        )

    def _judge_day(self, config: CusumConfig) -> Iterator[LevelShift]:
        hits = self.hits.get(self.day, 0)
        window_start = self.day - config.baseline_days
        baseline = median_low(
            [self.hits.get(day, 0) for day in range(window_start, self.day)]
        )
        band = config.tolerance * baseline + config.slack
        self.up, self.down = max(self.up + hits - baseline - band, 0.0), max(
            self.down + baseline - hits - band, 0.0
        )
        if self.up > baseline + config.alarm:
            yield LevelShift(self.day, "up", hits, baseline, self.up)
            self.up = 0.0
        if self.down > baseline + config.alarm:
            yield LevelShift(self.day, "down", hits, baseline, self.down)
            self.down = 0.0
        self.hits.pop(window_start, None)
        self.day += 1
