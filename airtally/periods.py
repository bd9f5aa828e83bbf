"""Date arithmetic for job parameters. Weeks run Monday to Sunday and are identified by their Sunday."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple, Self

SUNDAY = 7

# The oldest week in the twelve-week lookback ends 77 days before the cutoff; the full lookback spans 84 days.
LOOKBACK_DAYS = 77
QUARTER_DAYS = 84
# A subscriber is considered lapsed after this many days without a recharge.
LAPSE_DAYS = 28


class Band(NamedTuple):
    """A four-week lookback band, bounded by the ages in days of its newest and oldest Sundays."""

    name: str
    newest: int
    oldest: int

    def covers(self, age_column: str) -> str:
        """Return a SQL predicate that checks whether the week age in `age_column` falls within the band."""
        return f"{age_column} BETWEEN {self.newest} AND {self.oldest}"


# Short, medium and long term.
BANDS = (Band("x1", 0, 21), Band("x2", 28, 49), Band("x3", 56, 77))


@dataclass(frozen=True)
class Period:
    """A date range from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def ending(cls, last: date, num_days: int) -> Self:
        """Return the period of `num_days` days ending on `last`, inclusive."""
        return cls(last - timedelta(num_days - 1), last)

    @classmethod
    def following(cls, day: date, num_days: int) -> Self:
        """Return the period of `num_days` days starting the day after `day`."""
        return cls(day + timedelta(1), day + timedelta(num_days))

    @classmethod
    def month_before(cls, day: date) -> Self:
        """Return the full calendar month before the one containing `day`."""
        month_end = day.replace(day=1) - timedelta(1)
        return cls(month_end.replace(day=1), month_end)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [self.first + timedelta(offset) for offset in range(len(self))]

    def sundays(self) -> list[date]:
        """Return all Sundays in the period in ascending order."""
        return [day for day in self.days() if day.isoweekday() == SUNDAY]

    def covers(self, column: str) -> str:
        """Return a SQL predicate that checks whether `column` is in the period, using literals to allow pruning."""
        return f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'"


def last_sunday_before(day: date) -> date:
    """Return the last Sunday strictly before `day`, which ends the latest complete week as of that day."""
    return day - timedelta(day.isoweekday())


def require_sunday(cutoff: date) -> date:
    """Return `cutoff`, or raise ValueError if it is not a Sunday."""
    if cutoff.isoweekday() != SUNDAY:
        raise ValueError(f"a cutoff must be a Sunday, but {cutoff} is a {cutoff:%A}")
    return cutoff
