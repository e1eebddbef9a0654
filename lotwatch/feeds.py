"""Definitions of the four incident feeds: schemas, event-time columns and location columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed. Location comes from either the ``address`` column or the two ``coordinates`` columns."""

    name: str
    columns: Mapping[str, str]
    event_time: str
    count_column: str
    address: str | None = None
    coordinates: tuple[str, str] | None = None
    delimiter: str = ","

    @property
    def record_id(self) -> str:
        """The name of the record id column. Ids are not unique: an amended record reuses its id."""
        return next(iter(self.columns))

    @property
    def identity(self) -> tuple[str, str]:
        """SQL expressions for ``feed`` and ``record_id``, which identify a record across feeds."""
        return f"'{self.name}' AS feed", f"{self.record_id} AS record_id"

    @property
    def schema(self) -> str:
        """The feed's schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def extension(self) -> str:
        """The file extension of the feed's delimited files."""
        return "tsv" if self.delimiter == "\t" else "csv"


# Raw DataFrames keyed by feed. Jobs accept any subset of the feeds.
Feeds = Mapping[Feed, DataFrame]

MONEY_COLUMNS = (
    "fine_amt",
    "admin_fee",
    "state_fee",
    "late_fee",
    "clean_up_cost",
    "judgment_amt",
)
MAILING_COLUMNS = ("mailing_state", "mailing_city", "mailing_zip_code")

VIOLATIONS = Feed(
    name="violations",
    columns={
        "ticket_id": "bigint",
        "recorded_at": "timestamp_ntz",
        "issued_at": "timestamp_ntz",
        "violation_code": "string",
        "description": "string",
        "violation_street_number": "int",
        "violation_street_name": "string",
        "violation_address": "string",
        "mailing_address": "string",
        "mailing_city": "string",
        "mailing_state": "string",
        "mailing_zip_code": "string",
        **dict.fromkeys(MONEY_COLUMNS, "string"),
        "payment_status": "string",
    },
    event_time="issued_at",
    count_column="violations_count",
    address="violation_address",
)

PERMITS = Feed(
    name="demolition_permits",
    columns={
        "permit_id": "bigint",
        "recorded_at": "timestamp_ntz",
        "issued_at": "timestamp_ntz",
        "building_use": "string",
        "contractor": "string",
        "site_location": "string",
        "estimated_cost": "string",
    },
    event_time="issued_at",
    count_column="demolition_count",
    address="site_location",
    delimiter="\t",
)

CALLS = Feed(
    name="service_calls",
    columns={
        "call_id": "bigint",
        "recorded_at": "timestamp_ntz",
        "opened_at": "timestamp_ntz",
        "issue_type": "string",
        "description": "string",
        "lat": "string",
        "lng": "string",
        "rating": "string",
    },
    event_time="opened_at",
    count_column="calls_count",
    coordinates=("lat", "lng"),
)

CRIMES = Feed(
    name="crimes",
    columns={
        "incident_id": "bigint",
        "recorded_at": "timestamp_ntz",
        "occurred_at": "timestamp_ntz",
        "category": "string",
        "precinct": "int",
        "lat": "double",
        "lon": "double",
    },
    event_time="occurred_at",
    count_column="crimes_count",
    coordinates=("lat", "lon"),
)

FEEDS = (VIOLATIONS, PERMITS, CALLS, CRIMES)
