"""Campaign specifications: which accounts a campaign selects and as of when."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

from outreach import rules

# The run time used when a caller gives none; jobs never read the clock.
DEFAULT_AS_OF = datetime(2026, 12, 31, 9, 30)


@dataclass(frozen=True)
class CampaignSpec:
    """Audience of a telecom campaign.

    stages / origins: names or group names (`Todo`, `0 - 30`, `Especiales`, ...); `None`
    origins means no origin restriction. due_dates: `None` for all due dates, else the dates
    to keep. discount_class: `Con Descuento`, `Sin Descuento` or anything else for both.
    line_class: `Celular`, `Fijo` or anything else for both (IVR and dialer lists).
    amount_min / amount_max: inclusive bounds on the amount the job tests; `None` for no bound.
    """

    as_of: datetime = DEFAULT_AS_OF
    stages: tuple[str, ...] = ("Todo",)
    origins: tuple[str, ...] | None = ("Todo",)
    due_dates: tuple[date, ...] | None = None
    discount_class: str = "Todas"
    line_class: str = "Celular"
    amount_min: int | None = None
    amount_max: int | None = None
    dialer: bool = False

    def with_(self, **changes) -> "CampaignSpec":
        return replace(self, **changes)

    def stage_set(self) -> tuple[str, ...]:
        return expand_stages(self.stages, dialer=self.dialer)

    def origin_set(self) -> tuple[str, ...] | None:
        if self.origins is None:
            return None
        out: list[str] = []
        for name in self.origins:
            for o in rules.ORIGIN_GROUPS.get(name, (name,)):
                if o.upper() not in out:
                    out.append(o.upper())
        return tuple(out)


def expand_stages(names: tuple[str, ...] | list[str], dialer: bool = False) -> tuple[str, ...]:
    """Lower-case stage names selected by stage names and group names.

    Selecting potencial, prepotencial or otros also selects the stage those accounts are
    re-labelled with; the dialer list has no `otros` and no such additions.
    """
    out: list[str] = []
    for name in names:
        for stage in rules.STAGE_GROUPS.get(name, (name,)):
            stage = stage.strip().lower()
            if dialer and stage == "otros":
                continue
            if stage not in out:
                out.append(stage)
    if not dialer:
        for base, added in rules.STAGE_ADDITIONS.items():
            if base in out and added not in out:
                out.append(added)
    return tuple(out)


DEFAULT_SPEC = CampaignSpec()
DEFAULT_IVR_SPEC = CampaignSpec(line_class="Todas")
DEFAULT_DIALER_SPEC = CampaignSpec(line_class="Todas", dialer=True)
# Auto-loan lists: the portfolio's own origins, so no telecom origin restriction.
DEFAULT_AUTO_SPEC = CampaignSpec(origins=None, line_class="Celular")
