"""Parameters of the trade panel and of the diversion scoring.

Everything the jobs treat as a business rule lives in one frozen object, so a
caller can score another country, another basket size or another year range
without touching the operators. Country membership (customs union, FOB
reporters, excluded territories, ...) is not listed here: it comes from the
``country_groups`` table, and only the group names are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Rules:
    # Years of the annual panel that harmonization and filling cover.
    years: tuple[int, ...] = (2016, 2017, 2018, 2019, 2020, 2021, 2022)
    # Country whose exports are scored.
    focal: str = "Canada"
    # Number of headings in the yearly export basket, and headings kept out of it.
    basket_size: int = 30
    excluded_headings: tuple[str, ...] = ("9999",)
    # An incumbent is material when its heading sales to the market exceed this
    # share of the largest single supplier's sales there.
    threshold_share: float = 0.10
    # Group names used in the country_groups table.
    excluded_group: str = "excluded"
    customs_union_group: str = "customs_union"
    former_member_group: str = "former_member"
    fob_reporter_group: str = "fob_reporter"
    bypass_group: str = "bypass"
    # Source names used in the country_aliases table.
    flows_source: str = "flows"
    tariffs_source: str = "tariffs"
    freight_source: str = "freight"
    # Number of salt buckets used to spread one product's pair expansion over
    # several tasks; the output is the same for any value >= 1.
    pair_salt: int = 16
    # Rows kept per year by the top-diversions report.
    top_k: int = 100
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def with_focal(self, focal: str) -> "Rules":
        return replace(self, focal=focal)

    def with_years(self, years) -> "Rules":
        return replace(self, years=tuple(sorted(set(int(y) for y in years))))


DEFAULT_RULES = Rules()
