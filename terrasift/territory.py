"""The territory a harvest keeps rows for, built from a gazetteer table.

A gazetteer row is one commune: `code`, `name`, `postal_codes`, `department`, `epci`,
`in_territory`. Commune codes and postal codes are both 5-digit strings and the two
spaces collide, so the territory keeps the code sets of the whole gazetteer as well
as those of its members.

The gazetteer is configuration: one department or region, bounded in size. It is
read once (with a row limit that is checked) and turned into literal sets, which
Spark evaluates as hash-set lookups inside generated code; no data table is ever
joined to it or shuffled for it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.text import name_norm

# Largest gazetteer accepted (a whole country has about 35,000 communes).
MAX_GAZETTEER_ROWS = 100_000


@dataclass(frozen=True)
class Territory:
    member_codes: frozenset[str]
    member_postal: frozenset[str]
    all_codes: frozenset[str]
    all_postal: frozenset[str]
    member_names: frozenset[str]
    # name_norm -> commune code over the whole gazetteer (used to arbitrate collisions)
    name_to_code: dict[str, str]
    # "code|postal" pairs over the whole gazetteer
    code_postal_pairs: frozenset[str]
    # "name_norm|postal" pairs of member communes
    member_name_postal: frozenset[str]
    # name_norm -> smallest code of the member communes of that name
    member_name_to_code: dict[str, str]
    department: str
    epci: str
    department_codes: frozenset[str] = field(default_factory=frozenset)
    constituencies: tuple[str, ...] = ()
    # lon_min, lat_min, lon_max, lat_max
    bbox: tuple[float, float, float, float] = (-180.0, -90.0, 180.0, 90.0)
    region_zone: str | None = None
    # Literal columns built once per set (building hundreds of literals is slow on the driver).
    _literals: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    @staticmethod
    def from_gazetteer(
        communes: DataFrame,
        *,
        epci: str | None = None,
        department: str | None = None,
        constituencies: tuple[str, ...] = (),
        bbox: tuple[float, float, float, float] = (-180.0, -90.0, 180.0, 90.0),
        region_zone: str | None = None,
        max_rows: int = MAX_GAZETTEER_ROWS,
    ) -> "Territory":
        """Read the gazetteer (checked to hold at most `max_rows` rows) into a territory.

        `epci` and `department` default to the single value shared by the members.
        """
        rows = (
            communes.select(
                "code", "postal_codes", "department", "epci", "in_territory",
                name_norm(F.col("name")).alias("name_norm"),
            )
            .limit(max_rows + 1)
            .collect()
        )
        if len(rows) > max_rows:
            raise ValueError(f"gazetteer holds more than {max_rows} rows; split it by department")
        members = [r for r in rows if r.in_territory]
        if epci is None:
            values = {r.epci for r in members if r.epci}
            if len(values) != 1:
                raise ValueError(f"members do not share one EPCI code: {sorted(values)}")
            epci = values.pop()
        if department is None:
            values = {r.department for r in members if r.department}
            if len(values) != 1:
                raise ValueError(f"members do not share one department: {sorted(values)}")
            department = values.pop()
        name_to_code = {}
        for r in rows:
            name_to_code[r.name_norm] = r.code
        dep3 = department.lstrip("0").zfill(3) if department.lstrip("0") else "000"
        return Territory(
            member_codes=frozenset(r.code for r in members),
            member_postal=frozenset(p for r in members for p in (r.postal_codes or [])),
            all_codes=frozenset(r.code for r in rows),
            all_postal=frozenset(p for r in rows for p in (r.postal_codes or [])),
            member_names=frozenset(r.name_norm for r in members),
            name_to_code=name_to_code,
            code_postal_pairs=frozenset(f"{r.code}|{p}" for r in rows for p in (r.postal_codes or [])),
            member_name_postal=frozenset(f"{r.name_norm}|{p}" for r in members for p in (r.postal_codes or [])),
            member_name_to_code={r.name_norm: r.code for r in sorted(members, key=lambda r: r.code, reverse=True)},
            department=department,
            epci=epci,
            department_codes=frozenset({dep3}),
            constituencies=tuple(constituencies),
            bbox=bbox,
            region_zone=region_zone,
        )

    # Literal helpers -------------------------------------------------------

    def _lits(self, values) -> list[Column]:
        key = values if isinstance(values, (frozenset, tuple)) else tuple(values)
        got = self._literals.get(key)
        if got is None:
            got = [F.lit(v) for v in sorted(values)]
            self._literals[key] = got
        return got

    def is_in(self, c: Column, values) -> Column:
        """Membership in a literal set; Spark evaluates it as a hash-set lookup (InSet)."""
        lits = self._lits(values)
        if not lits:
            return F.lit(False)
        return F.coalesce(c.isin(*lits), F.lit(False))

    def is_member_code(self, c: Column) -> Column:
        return self.is_in(c, self.member_codes)

    def is_member_postal(self, c: Column) -> Column:
        return self.is_in(c, self.member_postal)

    def is_any_code(self, c: Column) -> Column:
        return self.is_in(c, self.all_codes)

    def is_any_postal(self, c: Column) -> Column:
        return self.is_in(c, self.all_postal)

    def is_member_name(self, norm: Column) -> Column:
        return self.is_in(norm, self.member_names)

    def code_of_name(self, norm: Column) -> Column:
        """Commune code of a normalised name anywhere in the gazetteer, else null."""
        return self._look_up("name_to_code", norm)

    def member_code_of_name(self, norm: Column) -> Column:
        """Code of the member commune of a normalised name, else null."""
        return self._look_up("member_name_to_code", norm)

    def _look_up(self, table: str, key: Column) -> Column:
        m = self._literals.get(table)
        if m is None:
            names = sorted(getattr(self, table))
            m = F.map_from_arrays(F.array(*[F.lit(k) for k in names]).cast("array<string>"),
                                  F.array(*[F.lit(getattr(self, table)[k]) for k in names]).cast("array<string>"))
            self._literals[table] = m
        return F.try_element_at(m, key)

    def is_code_postal_pair(self, code: Column, postal: Column) -> Column:
        return self.is_in(F.concat(code, F.lit("|"), postal), self.code_postal_pairs)

    def is_member_name_postal(self, norm: Column, postal: Column) -> Column:
        return self.is_in(F.concat(norm, F.lit("|"), postal), self.member_name_postal)

    def in_bbox(self, lat: Column, lon: Column) -> Column:
        lon_min, lat_min, lon_max, lat_max = self.bbox
        return F.coalesce(lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max), F.lit(False))
