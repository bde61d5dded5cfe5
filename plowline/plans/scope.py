"""Row-level scope: which organizations' rows a caller may see.

A caller's role maps to a :class:`Scope` of one of four types:

* ``CITY`` - the city administration sees every row, including trips without a ticket.
* ``KGU`` - an agency sees tickets it issued and the work of its own active
  contractors (organizations of type ``CONTRACTOR`` whose parent is the agency,
  one level only).
* ``CONTRACTOR`` - a contractor, or a landfill operator, sees its own rows.
* ``TECHNICAL`` - telemetry-only access; it sees no trips, tickets or contracts.

Scope is applied as a filter inside the plan; the agency's contractor list is a
small slice of the ``organizations`` dimension joined by id, never a list
collected to the driver.  Scope is not a security boundary: anyone holding the
SparkSession can read the inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE_TYPES = ("CITY", "KGU", "CONTRACTOR", "TECHNICAL")

# Role name -> scope type.  Landfill roles (and the legacy TOO_ADMIN role) see
# only their own organization, like a contractor.
ROLE_SCOPES = {
    "AKIMAT_ADMIN": "CITY",
    "AKIMAT_USER": "CITY",
    "KGU_ZKH_ADMIN": "KGU",
    "KGU_ZKH_USER": "KGU",
    "CONTRACTOR_ADMIN": "CONTRACTOR",
    "LANDFILL_ADMIN": "CONTRACTOR",
    "LANDFILL_USER": "CONTRACTOR",
    "TOO_ADMIN": "CONTRACTOR",
}

# Roles that may not open the technical (camera telemetry) report.
NO_TECHNICAL_REPORT = ("CONTRACTOR_ADMIN",)


class ScopeError(ValueError):
    """An invalid scope: unknown type, or a KGU / CONTRACTOR scope without an org."""


class AccessDenied(PermissionError):
    """The caller's role may not open analytics (or this report)."""


@dataclass(frozen=True)
class Scope:
    type: str
    org_id: int | str | None = None

    def __post_init__(self):
        if self.type not in SCOPE_TYPES:
            raise ScopeError(f"unknown scope type {self.type!r}")
        if self.type in ("KGU", "CONTRACTOR") and self.org_id is None:
            raise ScopeError(f"{self.type} scope needs an organization id")

    @classmethod
    def city(cls) -> Scope:
        return cls("CITY")

    @classmethod
    def technical(cls) -> Scope:
        return cls("TECHNICAL")

    @property
    def sees_all(self) -> bool:
        return self.type == "CITY"


def validate(scope: Scope) -> Scope:
    if not isinstance(scope, Scope):
        raise ScopeError(f"not a scope: {scope!r}")
    return scope


def resolve_role(role: str, org_id: int | str | None) -> Scope:
    """Map a caller's role and organization to a scope; unknown roles and drivers are denied."""
    scope_type = ROLE_SCOPES.get(role)
    if scope_type is None:
        raise AccessDenied(f"role {role!r} may not open analytics")
    if scope_type == "CITY":
        return Scope.city()
    return Scope(scope_type, org_id)


def active_children(organizations: DataFrame, org_id) -> DataFrame:
    """Active contractor organizations directly under ``org_id``: one column ``child_id``."""
    return (
        organizations
        .where((F.col("parent_org_id") == F.lit(org_id))
               & (F.col("type") == F.lit("CONTRACTOR"))
               & F.col("is_active"))
        .select(F.col("id").alias("child_id"))
    )


def scope_organizations(organizations: DataFrame) -> DataFrame:
    """For every agency, contractor and landfill operator, the organizations it covers.

    Columns ``scope_org_id, covered_org_id``.  An agency covers itself and its
    active contractor children; a contractor or landfill operator covers
    itself.  The city sees everything and has no rows.
    """
    orgs = organizations.select("id", "type", "parent_org_id", "is_active")
    selves = (
        orgs.where(F.col("type").isin("KGU", "CONTRACTOR", "LANDFILL"))
        .select(F.col("id").alias("scope_org_id"), F.col("id").alias("covered_org_id"))
    )
    kgus = orgs.where(F.col("type") == "KGU").select(F.col("id").alias("scope_org_id"))
    children = (
        orgs.where((F.col("type") == "CONTRACTOR") & F.col("is_active"))
        .select(F.col("parent_org_id").alias("scope_org_id"), F.col("id").alias("covered_org_id"))
    )
    return selves.unionByName(children.join(kgus, "scope_org_id", "left_semi")).distinct()


def _owned(df: DataFrame, scope: Scope, organizations: DataFrame | None,
           contractor_col: str, creator_col: str, kgu_children: bool) -> DataFrame:
    """Filter rows of ``df`` by ownership columns under ``scope``."""
    validate(scope)
    if scope.type == "CITY":
        return df
    if scope.type == "TECHNICAL":
        return df.where(F.lit(False))
    org = F.lit(scope.org_id)
    if scope.type == "CONTRACTOR":
        return df.where(F.col(contractor_col) == org)
    if not kgu_children:
        return df.where(F.col(creator_col) == org)
    children = active_children(organizations, scope.org_id)
    marked = df.join(children, F.col(contractor_col) == F.col("child_id"), "left")
    return marked.where((F.col(creator_col) == org) | F.col("child_id").isNotNull()).drop("child_id")


def scope_predicate_rows(df: DataFrame, scope: Scope, organizations: DataFrame,
                         contractor_col: str = "contractor_id",
                         creator_col: str = "created_by_org_id") -> DataFrame:
    """The trip scope rule on rows that carry their own ownership columns.

    Used for trips already joined to their tickets and for stored daily rollups.
    Rows with NULL ownership columns survive only under CITY.
    """
    return _owned(df, scope, organizations, contractor_col, creator_col, kgu_children=True)


def scope_rollups(rollup: DataFrame, scope: Scope, organizations: DataFrame) -> DataFrame:
    """Apply the trip scope rule to a daily rollup using its own ownership columns."""
    return scope_predicate_rows(rollup, scope, organizations)


def scope_tickets(tickets: DataFrame, scope: Scope) -> DataFrame:
    """Tickets a scope may see; an agency sees only the tickets it issued."""
    return _owned(tickets, scope, None, "contractor_id", "created_by_org_id", kgu_children=False)


def scope_contracts(contracts: DataFrame, scope: Scope) -> DataFrame:
    """Contracts a scope may see (by issuing agency or contractor); ``is_active`` is ignored."""
    return _owned(contracts, scope, None, "contractor_id", "created_by_org", kgu_children=False)


def scope_trips(trips: DataFrame, tickets: DataFrame, organizations: DataFrame,
                scope: Scope) -> DataFrame:
    """Trips a scope may see, judged by their ticket's ownership columns.

    CITY keeps every trip, including those without or with a dangling ticket;
    other scopes need the ticket.  Returns the trip rows unchanged.
    """
    validate(scope)
    if scope.type == "CITY":
        return trips
    if scope.type == "TECHNICAL":
        return trips.where(F.lit(False))
    owners = tickets.select(
        F.col("id").alias("_ticket_id"), F.col("contractor_id").alias("_contractor_id"),
        F.col("created_by_org_id").alias("_created_by_org_id"),
    )
    owners = scope_predicate_rows(owners, scope, organizations, "_contractor_id",
                                  "_created_by_org_id")
    return trips.join(owners.select("_ticket_id"), F.col("ticket_id") == F.col("_ticket_id"),
                      "left_semi")



# Reference SQL (DuckDB) stating what each scope keeps; tests compare with it.

SCOPE_ORGANIZATIONS_SQL = """
SELECT id AS scope_org_id, id AS covered_org_id FROM organizations WHERE type IN ('KGU', 'CONTRACTOR', 'LANDFILL')
UNION
SELECT k.id, c.id FROM organizations k JOIN organizations c
  ON c.parent_org_id = k.id AND c.type = 'CONTRACTOR' AND c.is_active
WHERE k.type = 'KGU'
"""

SCOPE_TRIPS_SQL = """
SELECT tr.id FROM trips tr LEFT JOIN tickets tk ON tr.ticket_id = tk.id WHERE ({SCOPE})
"""

SCOPE_TICKETS_SQL = "SELECT id FROM tickets WHERE ({TICKET_SCOPE})"

SCOPE_CONTRACTS_SQL = "SELECT id FROM contracts WHERE ({CONTRACT_SCOPE})"
