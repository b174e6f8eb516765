"""Job arguments, defaults and validation."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import product

DEFAULT_MODALITY = 1
DEFAULT_ALERT_DAYS = 7
DEFAULT_LABEL_LIMIT = 50
DEFAULT_CALLS_PER_SECOND = 2.5

MAX_SCANS_PER_REQUEST = 100_000


def to_naive_utc(as_of: datetime | None) -> datetime:
    """Convert `as_of` to naive UTC. Naive input is assumed to be UTC; None means now."""
    as_of = as_of or datetime.now(UTC)
    return as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of


def format_as_of(as_of: datetime | None, offset_days: int = 0) -> str:
    """Format `as_of` plus `offset_days` as yyyy-MM-ddTHH:mm:ss for comparison with date strings."""
    return (to_naive_utc(as_of) + timedelta(days=offset_days)).isoformat(
        timespec="seconds"
    )


def validate_count(name: str, value: int, at_least: int = 0) -> None:
    """Raise ValueError unless `value` is an integer >= `at_least`."""
    if isinstance(value, bool) or not isinstance(value, int) or value < at_least:
        raise ValueError(
            f"{name} must be a whole number of at least {at_least}, not {value!r}"
        )


def parse_compact_date(text: str) -> date:
    """Parse a window bound, which must be a valid yyyyMMdd date."""
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"a window bound must be written as yyyyMMdd, not {text!r}")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class Request:
    """Source query parameters: an inclusive publication window and procurement methods.

    `modality` is one method or a tuple of them. None fields apply no filter and are not sent.
    """

    start: str | None = None
    end: str | None = None
    modality: int | tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        bounds = [
            parse_compact_date(bound)
            for bound in (self.start, self.end)
            if bound is not None
        ]
        if bounds != sorted(bounds):
            raise ValueError(f"the window {self.period} starts after it ends")
        for modality in self.modalities:
            validate_count("modality", modality, at_least=1)

    @classmethod
    def daily(
        cls,
        as_of: datetime | None = None,
        start: str | None = None,
        end: str | None = None,
        modality: int | tuple[int, ...] = DEFAULT_MODALITY,
    ) -> "Request":
        """Build a daily run's request. `start` defaults to yesterday and `end` to today."""
        today = to_naive_utc(as_of).date()
        return cls(
            f"{today - timedelta(days=1):%Y%m%d}" if start is None else start,
            f"{today:%Y%m%d}" if end is None else end,
            modality,
        )

    @property
    def modalities(self) -> tuple[int, ...]:
        """The distinct procurement methods, in input order."""
        if isinstance(self.modality, tuple):
            return tuple(dict.fromkeys(self.modality))
        return () if self.modality is None else (self.modality,)

    def scans(
        self, run_id: int, first_scan_id: int, split_by_day: bool = True
    ) -> list[dict]:
        """Build one numbered scan per day and modality. Open-ended windows are not split by day."""
        windows, modalities = [(self.start, self.end)], self.modalities or (None,)
        if split_by_day and None not in windows[0]:
            first_day, last_day = (
                parse_compact_date(bound).toordinal() for bound in windows[0]
            )
            if (last_day - first_day + 1) * len(modalities) > MAX_SCANS_PER_REQUEST:
                raise ValueError(
                    f"a request may come to at most {MAX_SCANS_PER_REQUEST} scans"
                )
            days = (
                date.fromordinal(day).isoformat()
                for day in range(first_day, last_day + 1)
            )
            windows = [(day.replace("-", ""),) * 2 for day in days]
        return [
            dict(
                scan_id=scan_id,
                run_id=run_id,
                data_inicial=start,
                data_final=end,
                modalidade=modality,
            )
            for scan_id, ((start, end), modality) in enumerate(
                product(windows, modalities), first_scan_id
            )
        ]

    @property
    def name(self) -> str:
        """The request identifier used in run names."""
        modalities = "-".join(map(str, self.modalities))
        return "_".join(part or "any" for part in (self.start, self.end, modalities))

    @property
    def period(self) -> str:
        return f"{self.start} → {self.end}"
